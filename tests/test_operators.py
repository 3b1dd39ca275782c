"""Operators on small hand-built tables: worked examples of each operator and
the edge cases where Spark's obvious expression would give another answer."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekit.functions import gates, numbers, text
from scorekit.operators import matrix, nested, profile, ranking, scaling, series
from scorekit.sources.readers import nan_to_null

NAN = float("nan")

EXPERIMENTS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("epochs", T.LongType()),
])


@pytest.fixture
def experiments(spark):
    rows = [("Model A", 0.82, 95, 10), ("Model B", 0.76, 120, 15), ("Model C", NAN, 110, 12),
            ("Model D", 0.91, 80, 20), ("Model E", 0.68, 150, 8), ("Model F", 0.85, 90, 18)]
    return spark.createDataFrame(rows, EXPERIMENTS)


def scores_df(spark, values, series_name="s"):
    schema = "series string, pos bigint, score double"
    return spark.createDataFrame([(series_name, i + 1, v) for i, v in enumerate(values)], schema)


def col_values(df, name):
    return [r[name] for r in df.collect()]


# ---------------------------------------------------------------- table analysis


def test_pass_flag_is_two_valued(experiments):
    out = ranking.add_pass_flag(experiments, "accuracy", 0.8, out="passed").orderBy("model")
    assert col_values(out, "passed") == [True, False, False, True, False, True]


def test_leaderboard_skips_nan_and_orders_best_first(experiments):
    out = ranking.leaderboard(experiments, "accuracy", ["model"], 0.8).orderBy("rank")
    assert col_values(out, "model") == ["Model D", "Model F", "Model A"]
    assert col_values(out, "rank") == [1, 2, 3]


def test_leaderboard_with_limit_is_a_top_k(experiments):
    out = ranking.leaderboard(experiments, "accuracy", ["model"], 0.0, limit=2).orderBy("rank")
    assert col_values(out, "model") == ["Model D", "Model F"]


def test_missing_counts_and_table_info(experiments):
    missing = profile.missing_counts(experiments).orderBy("position")
    assert col_values(missing, "n_missing") == [0, 1, 0, 0]
    info = profile.table_info(experiments).orderBy("position")
    assert col_values(info, "non_missing") == [6, 5, 6, 6]
    assert col_values(info, "data_type") == ["string", "double", "bigint", "bigint"]
    assert set(col_values(info, "n_rows")) == {6}


def test_describe_matches_the_pandas_profile(experiments):
    out = {r["column_name"]: r for r in profile.describe(experiments).collect()}
    acc, lat, ep = out["accuracy"], out["latency_ms"], out["epochs"]
    assert acc["count"] == 5 and acc["mean"] == pytest.approx(0.804)
    assert acc["std"] == pytest.approx(0.087920, abs=1e-6)
    assert (acc["q25"], acc["q50"], acc["q75"]) == pytest.approx((0.76, 0.82, 0.85))
    assert lat["std"] == pytest.approx(25.248762, abs=1e-6)
    assert (lat["q25"], lat["q50"], lat["q75"]) == pytest.approx((91.25, 102.5, 117.5))
    assert ep["mean"] == pytest.approx(13.833333, abs=1e-6)
    assert (ep["q25"], ep["q50"], ep["q75"]) == pytest.approx((10.5, 13.5, 17.25))
    assert "model" not in out


def test_describe_quartiles_interpolate_and_single_value_has_no_sample_deviation(spark):
    two = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    r = profile.describe(two).collect()[0]
    assert (r["q25"], r["q50"], r["q75"]) == pytest.approx((1.25, 1.5, 1.75))
    one = spark.createDataFrame([(3.0,)], "x double")
    assert profile.describe(one).collect()[0]["std"] is None
    assert profile.score_stats(one, "x").collect()[0]["std_pop"] == 0.0


# ---------------------------------------------------------------- score lists


def test_normalise_from_data_and_constant_lists(spark):
    out = scaling.normalise(scores_df(spark, [12.0, 18.0, 25.0, 40.0]), "score", out="n").orderBy("pos")
    assert col_values(out, "n") == pytest.approx([0.0, 6 / 28, 13 / 28, 1.0])
    flat = scaling.normalise(scores_df(spark, [5.0, 5.0, 5.0, 5.0]), "score", out="n")
    assert col_values(flat, "n") == [0.0, 0.0, 0.0, 0.0]


def test_normalise_with_bounds_is_not_clamped(spark):
    df = scores_df(spark, [12.0, 18.0, 25.0, 40.0, 60.0])
    out = scaling.normalise(df, "score", minimum=0, maximum=50, out="n").orderBy("pos")
    assert col_values(out, "n") == pytest.approx([0.24, 0.36, 0.5, 0.8, 1.2])
    rev = scaling.normalise_bounds(scores_df(spark, [10.0]), "score", 50, 0, out="n")
    assert col_values(rev, "n") == pytest.approx([0.8])


def test_normalise_with_one_bound_and_missing_values(spark):
    out = scaling.normalise(scores_df(spark, [10.0, 20.0]), "score", minimum=0, out="n").orderBy("pos")
    assert col_values(out, "n") == pytest.approx([0.5, 1.0])
    with_null = scores_df(spark, [5.0, 5.0, None])
    assert col_values(scaling.normalise(with_null, "score", out="n").orderBy("pos"), "n") == [0.0, 0.0, None]


def test_normalise_by_group_keeps_the_null_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 2.0), (None, 4.0)], "g string, x double")
    out = scaling.normalise(df, "x", by=["g"], out="n").orderBy("g", "x")
    assert col_values(out, "n") == [0.0, 1.0, 0.0, 1.0]


def test_summarise_scores_examples(spark):
    r = profile.summarise_scores(scores_df(spark, [0.65, 0.72, 0.81, 0.87]), "score").collect()[0]
    assert (r["n"], r["mean"], r["minimum"], r["maximum"], r["above_threshold"]) == (
        4, pytest.approx(0.7625), 0.65, 0.87, 2)
    r = profile.summarise_scores(scores_df(spark, [0.90, 0.85, 0.95]), "score").collect()[0]
    assert (r["n"], r["above_threshold"]) == (3, 3) and r["mean"] == pytest.approx(0.9)
    empty = spark.createDataFrame([], "series string, pos bigint, score double")
    r = profile.summarise_scores(empty, "score").collect()[0]
    assert (r["n"], r["mean"], r["minimum"], r["maximum"], r["above_threshold"]) == (0, None, None, None, 0)
    assert profile.summarise_scores(empty, "score", by=["series"]).count() == 0
    one = profile.summarise_scores(scores_df(spark, [0.8]), "score").collect()[0]
    assert one["above_threshold"] == 1


def test_score_stats_use_the_population_deviation(spark):
    r = profile.score_stats(scores_df(spark, [0.65, 0.72, 0.78, 0.81, 0.87, 0.91]), "score").collect()[0]
    assert r["mean"] == pytest.approx(0.79)
    assert r["std_pop"] == pytest.approx(0.087369, abs=1e-6)
    assert (r["minimum"], r["maximum"]) == (0.65, 0.91)


def test_filter_at_least_keeps_the_boundary_and_drops_missing(spark):
    df = scores_df(spark, [0.65, 0.72, 0.81, 0.87, 0.8, NAN, None])
    assert sorted(col_values(ranking.filter_at_least(df, "score", 0.8), "score")) == [0.8, 0.81, 0.87]


def test_number_epochs_score_map_and_learning_curve(spark):
    df = scores_df(spark, [0.65, 0.72, 0.81, 0.84, 0.85, 0.85])
    numbered = series.number_epochs(df, ["pos"], by=["series"], out="epoch").orderBy("epoch")
    assert col_values(numbered, "epoch") == [1, 2, 3, 4, 5, 6]
    m = series.score_by_epoch(numbered.where("epoch <= 4"), "epoch", "score", ["series"]).collect()[0]["scores"]
    assert m == {1: 0.65, 2: 0.72, 3: 0.81, 4: 0.84}
    curve = series.learning_curve(numbered, "epoch", "score", ["series"]).orderBy("epoch")
    gains = col_values(curve, "gain")
    assert gains[0] is None
    assert gains[1:] == pytest.approx([0.07, 0.09, 0.03, 0.01, 0.0])
    plateau = series.plateau_epoch(curve, "epoch", "gain", ["series"], 0.02).collect()[0]["plateau"]
    assert plateau == 4


@pytest.mark.parametrize("values, expected", [
    ([0.65, 0.72, 0.81, 0.84, 0.85, 0.85], 4),
    ([0.1, 0.5, 0.9], None),
    ([0.5, 0.5, 0.5], 1),
    ([0.7], None),
])
def test_plateau_rule(spark, values, expected):
    df = scores_df(spark, values).withColumnRenamed("pos", "epoch")
    curve = series.learning_curve(df, "epoch", "score", ["series"])
    assert series.plateau_epoch(curve, "epoch", "gain", ["series"], 0.02).collect()[0]["plateau"] == expected


def test_plateau_tolerance_changes_the_epoch(spark):
    df = scores_df(spark, [0.65, 0.72, 0.81, 0.84, 0.85, 0.85]).withColumnRenamed("pos", "epoch")
    curve = series.learning_curve(df, "epoch", "score", ["series"])
    assert series.plateau_epoch(curve, "epoch", "gain", ["series"], 0.01).collect()[0]["plateau"] == 5


def test_repeated_epoch_fails_the_score_map(spark):
    df = spark.createDataFrame([("s", 1, 0.5), ("s", 1, 0.6)], "series string, epoch bigint, score double")
    with pytest.raises(Exception):
        series.score_by_epoch(df, "epoch", "score", ["series"]).collect()


def test_sequence_within_matches_a_plain_window(spark):
    rows = [(k % 3, i, 1_700_000_000 + (i * 7919) % 40_000, float((i * 31) % 97) / 97) for i, k in
            zip(range(300), range(300))]
    df = spark.createDataFrame(rows, "k bigint, id bigint, t bigint, v double") \
        .withColumn("ts", F.timestamp_seconds("t"))
    out = series.sequence_within(df, ["k"], "ts", ["id"], running_max="v", bucket_micros=3_600_000_000)
    got = {(r["k"], r["id"]): (r["seq"], r["best_so_far"]) for r in out.collect()}
    expected = {}
    for k in range(3):
        ordered = sorted([r for r in rows if r[0] == k], key=lambda r: (r[2], r[1]))
        best = -1.0
        for n, r in enumerate(ordered, 1):
            best = max(best, r[3])
            expected[(k, r[1])] = (n, best)
    assert got == expected


@pytest.mark.parametrize("whole_key_rows", [100, 3, 0])
def test_sequence_within_is_the_same_for_whole_and_split_keys(spark, whole_key_rows):
    # Key, hour, id and value: one key fills several hours, and keys and times may be missing.
    rows = [(1, 0, 1, 0.5), (1, 0, 2, 0.4), (1, 5, 3, None), (1, 5, 9, 0.9), (1, 7, 4, None), (1, None, 5, 0.1),
            (None, 2, 6, 0.3), (None, 9, 7, 0.2), (2, 1, 8, 0.7)]
    df = spark.createDataFrame(rows, "k bigint, hour bigint, id bigint, v double").select(
        "k", F.timestamp_seconds(F.col("hour") * 3600).alias("ts"), "id", "v")
    out = series.sequence_within(df, ["k"], "ts", ["id"], running_max="v", neighbours=["id", "v"], whole_key_rows=whole_key_rows)
    columns = ["seq", "best_so_far", "before_id", "before_v", "after_id", "after_v"]
    assert {r["id"]: tuple(r[c] for c in columns) for r in out.collect()} == {
        5: (1, 0.1, None, None, 1, 0.5), 1: (2, 0.5, 5, 0.1, 2, 0.4), 2: (3, 0.5, 1, 0.5, 3, None),
        3: (4, 0.5, 2, 0.4, 9, 0.9), 9: (5, 0.9, 3, None, 4, None), 4: (6, 0.9, 9, 0.9, None, None),
        6: (1, 0.3, None, None, 7, 0.2), 7: (2, 0.3, 6, 0.3, None, None), 8: (1, 0.7, None, None, None, None)}


def test_sequence_within_moves_rows_of_small_keys_once(spark):
    df = spark.range(100).selectExpr("id % 5 as k", "id", "timestamp_seconds(id * 9999) as ts")
    plan = series.sequence_within(df, ["k"], "ts", ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_scale_multiplies_each_value_and_array_element(spark):
    out = scaling.scale(scores_df(spark, [0.71, 0.83, 0.93, NAN]), "score", 100, out="x").orderBy("pos")
    assert col_values(out, "x")[:3] == pytest.approx([71.0, 83.0, 93.0])
    assert col_values(out, "x")[3] is None
    arr = spark.createDataFrame([([0.71, 0.83],)], "v array<double>")
    assert scaling.scale(arr, "v", 100, out="x").collect()[0]["x"] == pytest.approx([71.0, 83.0])


# ---------------------------------------------------------------- decisions


@pytest.mark.parametrize("acc, lat, standard, strict", [
    (0.87, 120, "too slow", "keep training"),
    (0.91, 240, "too slow", "ship it"),
    (0.85, 100, "ship it", "keep training"),
    (0.9, 300, "too slow", "accurate but too slow"),
    (0.95, None, "keep training", "accurate but too slow"),
    (NAN, 50, "keep training", "keep training"),
    (None, 50, "keep training", "keep training"),
    (0.5, -1, "keep training", "keep training"),
    (0.95, -1, "ship it", "ship it"),
])
def test_release_gates(spark, acc, lat, standard, strict):
    df = spark.createDataFrame([(acc, lat)], "accuracy double, latency_ms bigint")
    r = df.select(gates.release_gate(F.col("accuracy"), F.col("latency_ms")).alias("a"),
                  gates.release_gate_strict(F.col("accuracy"), F.col("latency_ms")).alias("b")).collect()[0]
    assert (r["a"], r["b"]) == (standard, strict)


@pytest.mark.parametrize("acc, flag, status", [
    (0.8, True, "fail"), (0.9, True, "pass"), (0.79, False, "fail"), (NAN, False, "fail"), (None, False, "fail"),
])
def test_pass_flag_and_status(spark, acc, flag, status):
    df = spark.createDataFrame([(acc,)], "accuracy double")
    r = df.select(gates.pass_flag(F.col("accuracy")).alias("f"), gates.pass_status(F.col("accuracy")).alias("s")) \
        .collect()[0]
    assert (r["f"], r["s"]) == (flag, status)


# ---------------------------------------------------------------- number text


def parse_all(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["v"] for r in df.select("i", expr(F.col("t")).alias("v")).orderBy("i").collect()]


def test_to_float_follows_python_number_syntax(spark):
    # Made-up metric text, including dirty forms seen in logs.
    texts = ["1.43", "N/A", "1_000", " 0.81\t", "1d", "0x1p3", "", None, "81%", "0,81", "٠٫٨", "０.８",
             "1e-3", ".5", "5.", "+2", "-inf", "Infinity", "1__0", "_1", "1_", "—"]
    got = parse_all(spark, texts, numbers.to_float)
    assert got == [1.43, 0.0, 1000.0, 0.81, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
                   0.001, 0.5, 5.0, 2.0, -math.inf, math.inf, 0.0, 0.0, 0.0, 0.0]
    nans = parse_all(spark, ["nan", "-nan", "NaN"], numbers.to_float)
    assert all(math.isnan(v) for v in nans)


def test_strict_parsers_pass_null_and_fail_on_bad_text(spark):
    assert parse_all(spark, ["0.87", None], numbers.strict_double) == [0.87, None]
    assert parse_all(spark, [" 15", "+15", "1_0", None], numbers.strict_long) == [15, 15, 10, None]
    for bad_text, parser in [("12.5", numbers.strict_long), ("fifteen", numbers.strict_long),
                             ("N/A", numbers.strict_double), ("99999999999999999999", numbers.strict_long)]:
        with pytest.raises(Exception):
            parse_all(spark, [bad_text], parser)


def test_truncation_and_percent(spark):
    assert parse_all(spark, [None], lambda c: numbers.truncate_int(F.lit(87.9))) == [87]
    df = spark.createDataFrame([(87.9,), (-87.9,), (NAN,), (None,), (float("inf"),)], "x double")
    assert col_values(df.select(numbers.truncate_int(F.col("x")).alias("v")), "v") == [87, -87, None, None, None]
    df = spark.createDataFrame([(0.87,), (0.29,), (-1.0,), (83.4,), (NAN,)], "x double")
    assert col_values(df.select(numbers.percent_int(F.col("x")).alias("v")), "v") == [87, 28, -100, 8340, None]


def test_safe_divide(spark):
    df = spark.createDataFrame([(10, 2), (10, 0), (None, 2), (3, None), (5, 4)], "n bigint, d bigint")
    out = col_values(df.select(numbers.safe_divide(F.col("n"), F.col("d")).alias("r")), "r")
    assert out == [5.0, 0.0, 0.0, 0.0, 1.25]


# ---------------------------------------------------------------- percentage text


@pytest.mark.parametrize("x, pct0, pct4", [
    (0.87, "87%", " 87.0000%"), (0.125, "12%", " 12.5000%"), (0.375, "38%", " 37.5000%"),
    (15.0, "1500%", " 1500.0000%"), (-1.0, "-100%", "-100.0000%"), (NAN, None, None), (None, None, None),
    (-0.0, "-0%", "-0.0000%"), (-4e-7, "-0%", "-0.0000%"), (0.0, "0%", " 0.0000%"),
])
def test_format_percent(spark, x, pct0, pct4):
    df = spark.createDataFrame([(x,)], "x double")
    r = df.select(text.format_percent(F.col("x"), 0).alias("a"),
                  text.format_percent(F.col("x"), 4, sign_space=True).alias("b")).collect()[0]
    assert (r["a"], r["b"]) == (pct0, pct4)


def test_format_percent_agrees_with_python_near_ties(spark):
    values = [k / 800 for k in range(-200, 1600)] + [k / 2000 + 1e-12 for k in range(0, 400)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", text.format_percent(F.col("x"), 0).alias("a"),
                    text.format_percent(F.col("x"), 4, sign_space=True).alias("b")).collect()
    for r in got:
        assert r["a"] == f"{r['x']:.0%}"
        assert r["b"] == f"{r['x']: .4%}"


def test_report_line_template(spark):
    df = spark.createDataFrame([("Model A", 0.82, 10), ("Model B", None, 5)], "m string, a double, e bigint")
    out = col_values(df.select(text.report_line(F.col("m"), F.col("a"), F.col("e")).alias("l")), "l")
    assert out == ["Model Model A reached 82% accuracy after 10 epoches.", None]


def test_text_key_folds_case_width_and_space(spark):
    df = spark.createDataFrame([("ｑａ",), (" qa",), ("QA",), ("q a",), (None,)], "t string")
    assert col_values(df.select(text.text_key(F.col("t")).alias("k")), "k") == ["qa", "qa", "qa", "q a", None]


# ---------------------------------------------------------------- arrays, records and matrices


def test_filter_array_and_length(spark):
    df = spark.createDataFrame([(1, [65, 81, 72, 87, 81, None]), (2, None), (3, [1])], "id bigint, v array<bigint>")
    out = nested.filter_array(df, "v", 80, out="k").orderBy("id")
    assert col_values(out, "k") == [[81, 87, 81], None, []]
    feats = spark.createDataFrame([(["age", "income", "region"],), ([],), (None,)], "f array<string>")
    assert col_values(nested.array_length(feats, "f", out="n"), "n") == [3, 0, None]


def test_pack_kinds_and_label_set(spark):
    df = spark.createDataFrame([("cat", "dog", "bird", "cat", 1)], "a string, b string, c string, d string, n bigint")
    assert nested.pack(df, ["a", "b", "c", "d"], "set").collect()[0]["packed"] == ["bird", "cat", "dog"]
    mixed = nested.pack(df, ["a", "n"], "list").collect()[0]["packed"]
    assert mixed == ["cat", "1"]
    rec = nested.pack(df, ["a", "n"], "record").collect()[0]["packed"]
    assert (rec["a"], rec["n"]) == ("cat", 1)
    with pytest.raises(ValueError):
        nested.pack(df, ["a"], "bag")


def test_distinct_labels_are_exact_strings(spark):
    df = spark.createDataFrame([("v", ["cat", "Cat", "dog ", "cat", None]), ("v", ["1"]), (None, ["cat"]),
                                ("t", None), ("t", [])], "family string, labels array<string>")
    out = {(r["family"], r["label"]) for r in nested.explode_distinct(df, "labels", by=["family"]).collect()}
    assert out == {("v", "cat"), ("v", "Cat"), ("v", "dog "), ("v", "1"), (None, "cat")}


def test_lookup_record_and_map(spark):
    df = spark.createDataFrame([(("m", 0.91, 0.9),)], "config struct<model:string,accuracy:double,threshold:double>")
    assert nested.lookup(df, "config", "threshold").collect()[0]["threshold"] == 0.9
    with pytest.raises(KeyError):
        nested.lookup(df, "config", "absent")
    m = spark.createDataFrame([({1: 0.5},)], "m map<bigint,double>")
    assert nested.lookup(m, "m", 1, out="v").collect()[0]["v"] == 0.5
    with pytest.raises(Exception):
        nested.lookup(m, "m", 2, out="v").collect()


MATRIX = [(0, [70, 75, 80, 85]), (1, [72, 78, 82, 88]), (2, [68, 74, 79, 90])]


@pytest.fixture
def score_matrix(spark):
    return spark.createDataFrame([(i, "m", v) for i, v in MATRIX], "row_id bigint, suite string, vals array<bigint>")


def test_column_means_and_centring(score_matrix):
    means = {r["pos"]: r["mean"] for r in matrix.column_means(score_matrix).collect()}
    assert [means[p] for p in range(4)] == pytest.approx([70, 227 / 3, 241 / 3, 263 / 3])
    centred = {r["row_id"]: r["centered"] for r in matrix.center_columns(score_matrix).collect()}
    assert centred[0] == pytest.approx([0, -2 / 3, -1 / 3, -8 / 3])
    assert centred[1] == pytest.approx([2, 7 / 3, 5 / 3, 1 / 3])
    assert centred[2] == pytest.approx([-2, -5 / 3, -4 / 3, 7 / 3])


def test_shape_and_transpose(score_matrix):
    shape = matrix.matrix_shape(score_matrix).collect()[0]
    assert (shape["n_rows"], shape["n_cols"], shape["n_ragged"], shape["n_null"]) == (3, 4, 0, 0)
    packed = {r["row"]: r["vals"] for r in matrix.transpose_packed(score_matrix).collect()}
    assert len(packed) == 4 and packed[0] == [70, 72, 68]


def test_ragged_and_null_rows_are_set_aside(spark):
    rows = [(0, "m", [1, 2, 3]), (1, "m", [4, 5, 6]), (2, "m", [7, 8]), (3, "m", None), (4, "m", [1, None, 3]),
            (5, "n", [1, 2]), (6, "n", [3, 4, 5])]
    grid = spark.createDataFrame(rows, "row_id bigint, suite string, vals array<bigint>")
    shapes = {r["suite"]: (r["n_rows"], r["n_cols"], r["n_ragged"], r["n_null"])
              for r in matrix.matrix_shape(grid).collect()}
    assert shapes == {"m": (3, 3, 1, 1), "n": (1, 2, 1, 0)}
    kept = sorted(r["row_id"] for r in matrix.kept_rows(grid).collect())
    assert kept == [0, 1, 4, 5]
    reasons = {r["row_id"]: r["reason"] for r in matrix.rejected_rows(grid).collect()}
    assert reasons == {2: "ragged", 3: "null", 6: "ragged"}
    centred = {r["row_id"]: r["centered"] for r in matrix.center_columns(matrix.kept_rows(grid)).collect()}
    assert centred[4][1] is None and centred[4][0] == pytest.approx(-1.0)


def test_ragged_rows_fail_centring(spark):
    rows = [(0, "m", [1, 2]), (1, "m", [1, 2, 3])]
    grid = spark.createDataFrame(rows, "row_id bigint, suite string, vals array<bigint>")
    with pytest.raises(Exception):
        matrix.center_columns(grid).collect()


def test_safe_divide_decides_from_the_schema(spark):
    text = spark.createDataFrame([("hello", 2), ("10", 2)], "n string, d bigint")
    assert col_values(scaling.safe_divide(text, "n", "d"), "ratio") == [0.0, 0.0]
    nums = spark.createDataFrame([(10, 2), (10, 0), (3, 4)], "n bigint, d bigint")
    nums = nums.withColumn("b", F.lit(True))
    assert col_values(scaling.safe_divide(nums, "n", "d"), "ratio") == [5.0, 0.0, 0.75]
    assert col_values(scaling.safe_divide(nums, "b", "d"), "ratio") == [0.5, 0.0, 0.25]


def test_nan_to_null_only_touches_floating_columns(spark):
    df = spark.createDataFrame([(NAN, 1, "nan")], "a double, b bigint, c string")
    assert tuple(nan_to_null(df).collect()[0]) == (None, 1, "nan")


# ---------------------------------------------------------------- DataFrame-level operators


def test_decision_operators_add_one_column(experiments):
    from scorekit.operators import decisions

    df = decisions.pass_flag(experiments, "accuracy")
    df = decisions.pass_status(df, "accuracy", 0.9)
    df = decisions.release_gate(df, "accuracy", "latency_ms", out="gate")
    df = decisions.release_gate_strict(df, "accuracy", "latency_ms", out="strict")
    rows = {r["model"]: (r["passed"], r["status"], r["gate"], r["strict"]) for r in df.collect()}
    assert rows["Model A"] == (True, "fail", "keep training", "keep training")
    assert rows["Model C"] == (False, "fail", "keep training", "keep training")
    assert rows["Model D"] == (True, "pass", "ship it", "ship it")
    assert rows["Model F"] == (True, "fail", "ship it", "keep training")


def test_text_key_agrees_with_python_on_assigned_characters(spark):
    import unicodedata

    chars = [chr(c) for c in range(0x20, 0x10000)
             if not 0xD800 <= c <= 0xDFFF and unicodedata.category(chr(c)) != "Cn"]
    texts = chars + [f" {c}Ab{c} " for c in chars[::7]] + ["ΟΔΟΣ ΟΔΟΣ", "　ｑａ ", "\x1cqa\x1f"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r["i"]: r["k"] for r in df.select("i", text.text_key(F.col("t")).alias("k")).collect()}
    wrong = [t for i, t in enumerate(texts) if got[i] != unicodedata.normalize("NFKC", t).strip().lower()]
    assert wrong == []


def test_to_float_agrees_with_python_float_on_random_ascii_text(spark):
    import random

    rng = random.Random(7)
    alphabet = "0123456789._eE+- \tnaifINFty"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9))) for _ in range(3000)]
    texts += ["infinity", "-Infinity", "+nan", "1_000.000_1", "1e1_0", "_1", "1__0", "1e", "e1", ".", "+", "..1"]

    def python(t):
        try:
            return float(t)
        except ValueError:
            return 0.0

    got = parse_all(spark, texts, numbers.to_float)
    for t, v in zip(texts, got):
        want = python(t)
        assert (math.isnan(v) and math.isnan(want)) or v == want, t


def test_integer_parse_agrees_with_python_int_on_random_ascii_text(spark):
    import random

    rng = random.Random(11)
    alphabet = "0123456789_+- \t.e"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8))) for _ in range(3000)]
    texts += ["9223372036854775807", "-9223372036854775808", "9223372036854775808", "1_0", " +15 "]

    def python(t):
        try:
            v = int(t)
        except ValueError:
            return None
        return v if -2**63 <= v < 2**63 else None

    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", numbers.integer_value(F.col("t")).alias("v"),
                                              numbers.is_integer(F.col("t")).alias("ok")).collect()
           if r["ok"]}
    for i, t in enumerate(texts):
        assert got.get(i) == python(t), t


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_operators_give_the_same_answers_with_ansi_on_and_off(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = ["1d", "0x1p3", "", None, "1_000", "nan", "12.5", "1e400"]
        got = parse_all(spark, texts, numbers.to_float)
        assert got[:5] == [0.0, 0.0, 0.0, 0.0, 1000.0] and math.isnan(got[5]) and got[6:] == [12.5, math.inf]
        ints = spark.createDataFrame([("12.5",), ("99999999999999999999",), ("7",)], "t string")
        assert col_values(ints.select(numbers.integer_value(F.col("t")).alias("v")), "v") == [None, None, 7]
        df = spark.createDataFrame([(1e30, 0), (-87.9, 2), (float("nan"), 0)], "x double, d bigint")
        out = df.select(numbers.truncate_int(F.col("x")).alias("t"), numbers.percent_int(F.col("x")).alias("p"),
                        numbers.safe_divide(F.col("x"), F.col("d")).alias("r")).collect()
        assert [(r["t"], r["p"], r["r"]) for r in out][:2] == [(None, None, 0.0), (-87, -8790, -43.95)]
        assert out[2]["t"] is None and out[2]["r"] == 0.0
        flat = scaling.normalise(scores_df(spark, [5.0, 5.0, None]), "score", out="n").orderBy("pos")
        assert col_values(flat, "n") == [0.0, 0.0, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_single_series_operators_match_their_windowed_form(spark):
    rows = [("s", (i * 37) % 101, float((i * 13) % 17) / 17) for i in range(101)]
    df = spark.createDataFrame(rows, "series string, epoch bigint, score double").repartition(5)
    alone = {r["epoch"]: r["n"] for r in series.number_epochs(df, ["epoch"], out="n").collect()}
    assert alone == {e: e + 1 for e in range(101)}
    one = {r["epoch"]: r["gain"] for r in series.learning_curve(df, "epoch", "score").collect()}
    grouped = {r["epoch"]: r["gain"] for r in series.learning_curve(df, "epoch", "score", ["series"]).collect()}
    assert one == grouped and one[0] is None
