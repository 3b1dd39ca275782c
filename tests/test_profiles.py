"""The leaderboard and quartiles on rows made up for the tests, worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from scorekit.operators import profile
from scorekit.plans import evaluation
from scorekit.sources.schemas import SCHEMAS

NOTE = "  Größe geprüft\n" * 3000


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, hour)


def test_leaderboard_shows_every_column_of_current_runs(spark, tmp_path):
    runs = [
        (7, 1, " QA", 3, 0.8, 120, 80, 100, at(1), at(2), NOTE),
        (7, 1, " QA", 3, 0.8, 120, 80, 100, at(1), at(2), NOTE),  # delivered twice
        (3, 2, None, None, 0.95, None, None, None, at(3), at(3), None),
        (9, 2, "code", 5, 0.99, 10, 99, 100, at(4), at(4), "first"),
        (9, 2, "code", 5, 0.8, 11, 80, 100, at(4), at(9), ""),  # corrected
        (4, 2, "qa", 5, 0.9, 10, 9, 10, at(4), at(5), None),
        (4, 2, "qa", 5, 0.7, 10, 7, 10, at(4), at(6), None),  # corrected below the threshold
        (5, 3, "qa", 5, float("nan"), 10, 9, 10, at(4), at(5), None),
        (6, 3, "qa", 5, None, 10, 9, 10, at(4), at(5), None),
        (8, 3, "qa", 5, 83.4, 10, 834, 1000, at(4), at(5), None),
    ]
    spark.createDataFrame(runs, SCHEMAS["eval_runs"]).write.parquet(f"{tmp_path}/eval_runs.parquet")
    board = evaluation.leaderboard(spark, str(tmp_path))
    assert board.columns == ["rank", *SCHEMAS["eval_runs"].fieldNames()]
    assert [tuple(r) for r in board.orderBy("rank").collect()] == [
        (1, *runs[9]), (2, *runs[2]), (3, *runs[0]), (4, *runs[4])]


def test_quartiles_of_values_spread_over_many_tasks(spark):
    draw = random.Random(2)
    groups = {"even": [draw.gauss(0, 9) for _ in range(1000)], "odd": [draw.randrange(40) / 4 for _ in range(333)], None: [1.0, 2.0], "one": [5.0], "far": [1.0, float("inf"), float("inf")]}
    rows = [(k, v) for k, some in groups.items() for v in some]
    counts = profile.value_counts(spark.createDataFrame(rows, "k string, v double").repartition(5), F.col("v"), ["k"])
    got = {r.k: r.q for r in profile.spread_quantiles(counts, (0.25, 0.5, 0.75, 1.0), ["k"]).collect()}
    for key in ("even", "odd"):
        expected = [*statistics.quantiles(groups[key], n=4, method="inclusive"), max(groups[key])]
        assert all(abs(a - b) < 1e-12 for a, b in zip(got.pop(key), expected, strict=True))
    assert got == {None: [1.25, 1.5, 1.75, 2.0], "one": [5.0] * 4, "far": [float("inf")] * 4}
    assert profile.spread_quantiles(counts.limit(0), (0.5,), ["k"]).count() == 0
