"""Comparison jobs on a few rows, made up for the tests, whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from scorekit.plans import comparisons, curves
from scorekit.sources.schemas import SCHEMAS


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(days=n)


def run(run_id, task, accuracy, latency, correct, ts, received=None):
    return (run_id, 1, task, 10, accuracy, latency, correct, 100, ts, received or ts, None)


RUNS = [
    run(1, "qa", 0.2, 50, 10, day(0)), run(1, "qa", 0.9, 50, 90, day(0), day(9)),  # a correction
    run(2, " QA", 0.9, 60, 70, day(1)), run(2, " QA", 0.9, 60, 70, day(1)),  # a repeat
    run(3, "qa", 0.9, 200, 68, day(2)),
    run(4, None, 0.95, None, 100, day(3)), run(5, None, 0.5, 40, 100, day(4)),
]
NAN = float("nan")
CURVES = [(1, 1, 0.5, 0.9), (1, 2, 0.6, 0.6), (1, 3, NAN, 0.4), (1, 4, 0.7, 0.39), (2, 1, 0.3, 0.5), (2, 2, 0.3, 0.5), (2, 3, 0.3, 0.6), (3, 0, 0.3, 0.5), (4, 7, 0.4, NAN)]
TABLES = {
    "eval_runs": RUNS,
    "epoch_scores": [(train, 1, epoch, score, loss, day(epoch)) for train, epoch, score, loss in CURVES],
    "run_checkpoints": [(1, 1, 2), (2, 1, 3), (3, 1, None)],
    "example_results": [(1, 1, 1, "cat", "dog"), (2, 1, 1, "CAT", "cat "), (3, 1, 2, "cat", None), (4, 1, 3, None, "cat"), (5, 2, 1, "dog", "dog")],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2] if r[1] is not None else (r[0], ""))


def test_class_accuracy_counts_the_last_line_of_each_example(spark, tables):
    cat, dog = rows(comparisons.class_accuracy_report(spark, tables))
    assert cat == (1, "cat", 2, 1, 0.5, pytest.approx(0.094529, abs=1e-5), pytest.approx(0.905471, abs=1e-5))
    assert dog == (1, "dog", 1, 1, 1.0, pytest.approx(0.206543, abs=1e-5), 1.0)


def test_checkpoint_gap_uses_the_exact_epoch(spark, tables):
    assert rows(comparisons.checkpoint_curve_gap(spark, tables)) == [
        (1, 1, 1, 2, 0.9, 0.6, pytest.approx(-0.3)), (2, 1, 1, 3, 0.9, None, None), (3, 1, 1, None, 0.9, None, None)]


def test_regressions_compare_with_the_run_before(spark, tables):
    assert rows(comparisons.accuracy_regressions(spark, tables)) == [(2, 1, "qa", 1, 0.7, 0.9, pytest.approx(3.5355339))]


def test_history_joins_runs_with_the_same_decision(spark, tables):
    assert rows(comparisons.release_status_history(spark, tables)) == [
        (1, 1, "ship it", 2, day(0), day(2)), (1, 2, "too slow", 1, day(2), day(3)), (1, 3, "keep training", 2, day(3), None)]


def test_runs_without_a_model_have_no_runs_before_them(spark, tmp_path):
    runs = [(n, None, *run(n, "qa", 0.9, 50, 90 - 40 * n, day(n))[2:]) for n in (0, 1)]
    spark.createDataFrame(runs, SCHEMAS["eval_runs"]).write.parquet(f"{tmp_path}/eval_runs.parquet")
    assert comparisons.accuracy_regressions(spark, str(tmp_path)).collect() == []
    assert rows(comparisons.release_status_history(spark, str(tmp_path)).drop("model_id")) == [
        (1, "ship it", None, day(0), None), (2, "ship it", None, day(1), None)]


def test_frontier_keeps_unbeaten_runs_of_each_task(spark, tables):
    assert rows(comparisons.accuracy_latency_frontier(spark, tables)) == [(1, "qa", 1, 0.9, 50), (5, None, 1, 0.5, 40)]


def test_loss_and_score_have_plateaus_of_their_own(spark, tables):
    assert rows(comparisons.loss_plateau_epoch(spark, tables)) == [(1, 1, 3, None), (2, 1, 1, 1), (4, 1, None, None)]


def test_forecast_keeps_runs_without_early_points(spark, tables):
    late = {r["train_id"]: r for r in curves.final_accuracy_forecast(spark, tables).collect()}[4]
    assert (late["n_points"], late["n_early"], late["forecast"], late["actual_best"]) == (1, 0, None, 0.4)
