"""Sinks and ingest: replacing earlier output, reruns, re-merged batches and quarantine.

The evaluation reports below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from compare import plain
from scorekit.plans import curves, ingest
from scorekit.sources.readers import read_table
from scorekit.sources.schemas import EVAL_RUNS
from scorekit.sources.sinks import write_report, write_table

T0 = dt.datetime(2026, 2, 1, 8, 0, 0)


def report(run_id, accuracy, latency, minutes, task="qa"):
    return (run_id, 3, task, 5, accuracy, latency, 8, 10, T0, T0 + dt.timedelta(minutes=minutes), None)


def rows_of(df):
    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=repr)


def test_write_report_replaces_a_larger_earlier_result(spark, small_dir, out_dir):
    big = read_table(spark, small_dir, "epoch_scores")
    write_table(big.unionByName(big), out_dir)
    back = curves.write_report(spark, small_dir, out_dir)
    assert back.schema == big.schema
    assert rows_of(back) == rows_of(big)


def test_write_report_keeps_nan_nulls_and_repeats(spark, out_dir):
    df = spark.createDataFrame([(1, float("nan"), None), (1, float("nan"), None), (2, 0.5, 1.5)],
                               "k bigint, s double, l double")
    back = write_report(df, out_dir)
    assert len(back.collect()) == 3 and back.where("isnan(s)").count() == 2


def test_ingest_rerun_gives_the_same_table_and_quarantines(spark, small_dir, out_dir):
    first = rows_of(ingest.ingest_eval_runs(spark, small_dir, out_dir))
    second = rows_of(ingest.ingest_eval_runs(spark, small_dir, out_dir))
    assert first == second and len(first) > 0
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantine.where("reason IS NULL").count() == 0
    ids = {r[0] for r in first}
    assert not ids & {r["run_id"] for r in quarantine.collect()}


def test_merging_batches_twice_or_out_of_order_changes_nothing(spark, tmp_path):
    day1 = spark.createDataFrame([report(1, 0.8, 50, 0), report(1, 0.8, 50, 0), report(2, float("nan"), 20, 1),
                                  report(3, 0.9, 30, 2)], EVAL_RUNS)
    day2 = spark.createDataFrame([report(1, 0.6, 40, 1500), report(3, 1.5, 30, 1501), report(4, 0.7, -1, 1502)],
                                 EVAL_RUNS)
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    ingest.merge_batches([("d1", day1), ("d2", day2)], a)
    once = rows_of(ingest.read_current(spark, a))
    ingest.merge_batches([("d2", day2), ("d1", day1), ("d2", day2)], b, parallel=2)
    assert rows_of(ingest.read_current(spark, b)) == once
    assert {r[0]: r[4] for r in once} == {1: 0.6, 2: None}
    quarantined = {r["run_id"]: r["reason"] for r in ingest.read_quarantine(spark, a).collect()}
    assert quarantined == {3: "accuracy outside [0, 1]", 4: "negative latency_ms"}
    compacted = spark.read.parquet(ingest.compact(spark, a))
    assert compacted.count() == 4
    assert rows_of(ingest.read_current(spark, a)) == once


def test_reads_after_compaction_use_the_snapshot_and_newer_batches(spark, tmp_path):
    day1 = spark.createDataFrame([report(1, 0.8, 50, 0), report(2, 0.5, 20, 1)], EVAL_RUNS)
    day2 = spark.createDataFrame([report(1, 0.6, 40, 1500), report(3, 0.9, 10, 1501)], EVAL_RUNS)
    day3 = spark.createDataFrame([report(2, -1.0, 20, 3000), report(4, 0.7, 5, 3001)], EVAL_RUNS)
    full, store = str(tmp_path / "full"), str(tmp_path / "store")
    ingest.merge_batches([("d1", day1), ("d2", day2), ("d3", day3)], full)
    ingest.merge_batches([("d1", day1), ("d2", day2)], store)
    ingest.compact(spark, store)
    ingest.merge_batches([("d1", day1), ("d3", day3)], store)
    plan = ingest.read_current(spark, store)._jdf.queryExecution().executedPlan().toString()
    assert any("d1" in line and "d2" in line for line in plan.split("PartitionFilters: ")[1:])
    assert rows_of(ingest.read_current(spark, store)) == rows_of(ingest.read_current(spark, full))
    ingest.compact(spark, store)
    assert rows_of(ingest.read_current(spark, store)) == rows_of(ingest.read_current(spark, full))
    assert {r[0] for r in ingest.read_current(spark, store).collect()} == {1, 3, 4}


def test_jobs_write_their_side_outputs(spark, small_dir, tmp_path):
    from scorekit.plans import evaluation, matrices, metrics

    base = str(tmp_path)
    flagged = evaluation.experiment_analysis(spark, small_dir, f"{base}/ea")
    n_current = flagged.count()
    assert {r["column_name"] for r in spark.read.parquet(f"{base}/ea/profile").collect()} == {
        "accuracy", "latency_ms", "checkpoint_epoch"}
    assert spark.read.parquet(f"{base}/ea/missing").count() == 11
    board = spark.read.parquet(f"{base}/ea/leaderboard")
    assert board.count() == flagged.where("pass").count() and board.agg({"rank": "max"}).first()[0] == board.count()

    cells = matrices.matrix_centering_report(spark, small_dir, f"{base}/mc")
    shapes = spark.read.parquet(f"{base}/mc/shapes").collect()
    assert all(r["t_rows"] == r["n_cols"] and r["t_cols"] == r["n_rows"] for r in shapes)
    rejected = spark.read.parquet(f"{base}/mc/rejected")
    assert rejected.count() == sum(r["n_ragged"] + r["n_null"] for r in shapes)
    assert cells.select("row_id").distinct().count() == sum(r["n_rows"] for r in shapes)

    points = curves.accuracy_curve_report(spark, small_dir, f"{base}/ac")
    assert spark.read.parquet(f"{base}/ac/plateaus").count() == points.select("train_id").distinct().count()

    parsed = metrics.parse_float(spark, small_dir, f"{base}/pf")
    quarantine = spark.read.parquet(f"{base}/pf")
    assert quarantine.where("value_text IS NULL").count() == 0
    total = read_table(spark, small_dir, "metric_text").where("metric IN ('accuracy', 'f1')").count()
    assert parsed.count() + quarantine.count() == total

    decisions = evaluation.release_decisions(spark, small_dir, f"{base}/rd")
    assert decisions.count() == n_current == spark.read.parquet(f"{base}/rd").count()
