"""Jobs over runs and curves on a few rows, made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from scorekit.plans import curves, evaluation
from scorekit.sources.schemas import SCHEMAS

NAN = float("nan")


def at(day: int, hour: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, 1 + day, hour, 0, second)


def run(run_id, model_id, task, accuracy, latency, correct, n, ts, received):
    return (run_id, model_id, task, 5, accuracy, latency, correct, n, ts, received, None)


RUNS = [
    run(1, 1, "qa", 0.9, 90, 90, 100, at(0, 10), at(0, 11)),
    *2 * [run(2, 1, " QA", 0.8, 300, 70, 100, at(0, 12), at(0, 14))],  # delivered twice
    run(3, 1, "qa", 0.5, 50, 50, 100, at(1), at(1, 1)), run(3, 1, "qa", 0.9, 100, 120, 100, at(1), at(3)),  # corrected
    run(4, 2, None, NAN, -1, None, 0, at(1, 5), at(2, 6)),  # a day late
    run(5, 2, "ｑａ", 83.4, 10, 834, 1000, at(1, 6), at(1, 6)),  # written as a percentage
    run(6, 3, "code", 0.95, 400, 95, 100, at(1, 7), at(1, 7, 1)),
]
MODELS = [(1, "m1", "text", None, None, ("adam", 0.1, 0.85), None, at(0)), (2, "m2", None, None, None, None, None, at(0))]
CURVES = [
    *[(1, 1, epoch, score, 0.1, at(day)) for epoch, score, day in [
        (0, 1.0, 0), (1, 0.5, 0), (2, 0.6, 0), (2, 0.6, 0), (4, 0.3, 0), (4, 0.85, 1), (5, 0.84, 0), (6, NAN, 0)]],
    (2, 9, 1, 0.8, 0.1, at(0)), (3, 1, 0, 0.5, 0.1, at(0)),
]
KEEP, SHIP = "keep training", "ship it"
DAY0, DAY1 = at(0).date(), at(1).date()

EXPECTED = {
    evaluation.accuracy_count_check: [
        (2, 0.8, 70, 100, 0.7, "mismatch"), (3, 0.9, 120, 100, 1.2, "over_count"), (5, 83.4, 834, 1000, 0.834, "mismatch")],
    evaluation.best_run_per_model: [(1, 1, "qa", 0.9, 90, at(0, 10), 3), (3, 6, "code", 0.95, 400, at(1, 7), 1)],
    evaluation.pass_rate_by_model: [(1, "m1", "text", 3, 3, 3, 1.0), (2, "m2", None, 2, 0, 0, None), (3, None, None, 1, 1, 1, 1.0)],
    evaluation.config_threshold_status: [
        (1, 1, 0.9, 0.85, "pass"), (2, 1, 0.8, 0.85, "fail"), (3, 1, 0.9, 0.85, "pass"), (4, 2, None, 0.9, "fail"),
        (5, 2, 83.4, 0.9, "pass"), (6, 3, 0.95, 0.9, "pass")],
    evaluation.daily_task_summary: [
        (DAY0, "qa", 2, 2, 0.85, 0.8, 0.9, 2), (DAY1, "qa", 2, 1, 0.9, 0.9, 0.9, 1), (DAY1, "code", 1, 1, 0.95, 0.95, 0.95, 1),
        (DAY1, None, 1, 0, None, None, None, 0)],
    evaluation.model_accuracy_profile: [(1, 3, 2.6 / 3, 0.0577350269, 0.8, 0.85, 0.9, 0.9, 0.9), (3, 1, 0.95, None, 0.95, 0.95, 0.95, 0.95, 0.95)],
    evaluation.late_report_audit: [(DAY0, 2, 0, 7200, 0), (DAY1, 4, 1, 90_000, 1)],
    evaluation.latency_percentiles_by_task: [("qa", 4, 95.0, 240.0, 294.0, 300), ("code", 1, 400.0, 400.0, 400.0, 400)],
    evaluation.correction_audit: [(3, 2, at(1, 1), at(3), 0.5, 0.9, 50, 100, 0.4)],
    evaluation.model_run_counts_top20: [(1, 1, "m1", 3, 1 / 2), (2, 2, "m2", 2, 1 / 3), (3, 3, None, 1, 1 / 6)],
    evaluation.latest_release_status: [
        (1, 3, at(1), 0.9, 100, SHIP, SHIP), (2, 5, at(1, 6), None, 10, KEEP, KEEP), (3, 6, at(1, 7), 0.95, 400, "too slow", "accurate but too slow")],
    evaluation.gate_outcome_counts: [
        *[("qa", gate, decision, 2) for gate in ("standard", "strict") for decision in (SHIP, KEEP)],
        (None, "standard", KEEP, 1), (None, "strict", KEEP, 1), ("code", "standard", "too slow", 1), ("code", "strict", "accurate but too slow", 1)],
    evaluation.task_leaderboard_top10: [("qa", 1, 1, 1, 0.9, 90), ("qa", 2, 3, 1, 0.9, 100), ("qa", 3, 2, 1, 0.8, 300), ("code", 1, 6, 3, 0.95, 400)],
    curves.curve_quality_check: [(1, 8, 1, 1, 1, 1, 6, 1), (2, 1, 0, 0, 0, 0, 1, 0), (3, 1, 0, 0, 1, 0, None, 0)],
    curves.best_vs_final_epoch: [(1, 1, 4, 0.85, 5, 0.84, 0.01), (2, 9, 1, 0.8, 1, 0.8, 0.0)],
    curves.epochs_to_target: [(1, 1, 4, 4, 0.85), (2, 9, 1, 1, 0.8)],
    curves.plateau_by_family: [("text", 4, 1), (None, None, 1)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in {"eval_runs": RUNS, "models": MODELS, "epoch_scores": CURVES}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_gives_the_rows_worked_out_by_hand(spark, tables, job):
    plain = lambda row: tuple(round(v, 9) if isinstance(v, float) else v for v in row)
    got = sorted((plain(r) for r in job(spark, tables).collect()), key=str)
    expected = sorted(map(plain, EXPECTED[job]), key=str)
    assert len(got) == len(expected)
    for a, b in zip(got, expected, strict=True):
        assert a == tuple(pytest.approx(v, abs=1e-8) if isinstance(v, float) else v for v in b)
