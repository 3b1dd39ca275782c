"""Very long number texts, missing keys, empty matrices and template braces, on made-up rows."""

import pytest

from scorekit.operators import matrix, series


def test_numbers_of_a_hundred_thousand_digits(spark):
    from pyspark.sql import functions as F

    from scorekit.functions import numbers

    long_one = "0." + "1" * 100_000
    rows = [(long_one, 0.1111111111111111, None), ("0" * 100_000 + "7", 7.0, 7), ("1_" * 50_000 + "x", None, None), ("1_000", 1000.0, 1000), ("1__0", None, None), ("_1", None, None), ("1_", None, None), ("1_.5", None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "t string, f double, i long")
    got = df.select(numbers.number_value(F.col("t")), numbers.integer_value(F.col("t")), "f", "i").collect()
    assert [r[0] for r in got] == [r[2] for r in got] and [r[1] for r in got] == [r[3] for r in got]


def test_sequences_keep_rows_without_key_or_time(spark):
    df = spark.sql("select * from values (1, timestamp'2026-01-01', 1), (1, null, 2), (null, timestamp'2026-01-01', 3), (null, timestamp'2026-01-03', 4) as t(k, ts, id)")
    got = {r.id: r.seq for r in series.sequence_within(df, ["k"], "ts", ["id"]).collect()}
    assert got == {2: 1, 1: 2, 3: 1, 4: 2}


def test_centring_keeps_suites_without_columns(spark):
    df = spark.createDataFrame([(1, "none", []), (2, "two", [1, 3]), (3, "two", [3, 5])], "row_id long, suite string, vals array<long>")
    assert {r.row_id: r.centered for r in matrix.center_columns(df).collect()} == {1: [], 2: [-1.0, -1.0], 3: [1.0, 1.0]}
