"""Properties that hold for any input: bounded normalisation, centred columns averaging 0,
transpose round trips, missing counts adding up, and results independent of partitioning."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorekit.operators import matrix, profile, scaling
from scorekit.operators.current import current_runs

SETTINGS = settings(max_examples=12, deadline=None)

scores = st.lists(st.one_of(st.none(), st.just(float("nan")),
                            st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1, max_size=30)


@SETTINGS
@given(values=scores, groups=st.integers(min_value=1, max_value=3))
def test_data_bounded_normalisation_stays_in_unit_interval(spark, values, groups):
    rows = [(i % groups, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g bigint, x double")
    for r in scaling.normalise(df, "x", by=["g"], out="n").collect():
        if r["x"] is None or math.isnan(r["x"]):
            assert r["n"] is None
        else:
            assert -1e-12 <= r["n"] <= 1 + 1e-12


matrices = st.integers(min_value=1, max_value=6).flatmap(
    lambda w: st.lists(st.lists(st.one_of(st.none(), st.integers(0, 100)), min_size=w, max_size=w),
                       min_size=1, max_size=12))


@SETTINGS
@given(rows=matrices)
def test_centred_columns_average_zero_and_transpose_round_trips(spark, rows):
    grid = spark.createDataFrame([(i, "s", v) for i, v in enumerate(rows)], "row_id bigint, suite string, vals array<bigint>")
    centred = matrix.center_columns(grid).collect()
    width = len(rows[0])
    for p in range(width):
        col = [r["centered"][p] for r in centred if r["centered"][p] is not None]
        if col:
            assert abs(sum(col)) <= 1e-9 * max(1.0, len(col)) * 100
    cells = matrix.transpose_cells(grid)
    back = cells.select("suite", F.col("col").alias("row_id"), F.col("row").alias("pos"), "value")
    original = matrix.cells(grid).select("suite", "row_id", "pos", "value")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)


@SETTINGS
@given(values=scores)
def test_missing_plus_present_is_the_row_count(spark, values):
    df = spark.createDataFrame([(i, v, None if i % 3 else "t") for i, v in enumerate(values)],
                               "id bigint, x double, t string")
    missing = {r["column_name"]: r["n_missing"] for r in profile.missing_counts(df).collect()}
    info = {r["column_name"]: (r["non_missing"], r["n_rows"]) for r in profile.table_info(df).collect()}
    for name, n_missing in missing.items():
        present, total = info[name]
        assert n_missing + present == total == len(values)


runs = st.lists(st.tuples(st.integers(1, 8), st.integers(0, 5), st.floats(0, 1, allow_nan=False)),
                min_size=1, max_size=40)


@SETTINGS
@given(deliveries=runs, parts=st.integers(min_value=1, max_value=7))
def test_current_runs_do_not_depend_on_partitioning(spark, deliveries, parts):
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    rows = [(run_id, 1, "qa", 1, acc, 10, 1, 1, base, base + dt.timedelta(minutes=k), None)
            for run_id, k, acc in deliveries]
    # Deliveries of one run at one time are identical copies, as the tables promise.
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[9]), r)
    rows = [by_key[(r[0], r[9])] for r in rows]
    from scorekit.sources.schemas import EVAL_RUNS
    df = spark.createDataFrame(rows, EVAL_RUNS)
    one = sorted(map(tuple, current_runs(df.coalesce(1)).collect()))
    many = sorted(map(tuple, current_runs(df.repartition(parts)).collect()))
    assert one == many
    assert len(one) == len({r[0] for r in rows})
