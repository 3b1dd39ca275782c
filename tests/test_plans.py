"""Physical plans: filters reach the Parquet scan, no Python step over the rows, and no
global statistic through an unpartitioned window."""

from __future__ import annotations

from scorekit.plans import comparisons, evaluation, matrices


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filter_at_least_pushes_its_comparison_into_the_scan(spark, small_dir):
    plan = executed(evaluation.filter_at_least(spark, small_dir))
    assert "PushedFilters: [IsNotNull(accuracy), GreaterThanOrEqual(accuracy,0.8)]" in plan


def test_jobs_keep_python_out_of_the_row_plan(spark, small_dir):
    for job in (evaluation.task_leaderboard_top10, evaluation.gate_outcome_counts, evaluation.leaderboard,
                evaluation.describe, matrices.center_columns):
        plan = executed(job(spark, small_dir))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_global_bounds_are_broadcast_not_windowed(spark, small_dir):
    for job in (evaluation.normalise, matrices.center_columns):
        plan = optimized(job(spark, small_dir))
        assert "Window" not in plan, job.__name__


def test_no_task_holds_all_values_for_exact_quartiles(spark, small_dir):
    assert "percentile(" not in executed(evaluation.describe(spark, small_dir))


def test_approximate_profile_is_one_aggregate(spark, small_dir):
    plan = executed(evaluation.describe(spark, small_dir, approx=True))
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 1


def test_leaderboard_sorts_without_long_notes(spark, small_dir, monkeypatch):
    from scorekit.operators import ranking

    seen = []
    rank = ranking.leaderboard
    monkeypatch.setattr(ranking, "leaderboard", lambda df, *a: seen.append(executed(df)) or rank(df, *a))
    evaluation.leaderboard(spark, small_dir)
    assert "FileScan" in seen[0] and "notes" not in seen[0]


def test_columns_are_pruned_at_the_scan(spark, small_dir):
    plan = executed(evaluation.normalise(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("notes" not in line for line in scans)


def test_small_sides_are_broadcast_only_within_their_bounds(spark):
    from pyspark.sql import functions as F

    from scorekit.operators.joins import join_small, measure

    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k").withColumn("name", F.lit("x" * 100))
    rows, size = measure(small)
    assert rows == 10 and size >= 10 * 108
    # Spark's own size-based broadcast is switched off so that only the hint decides.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in executed(join_small(big, small, "k"))
        by_rows = executed(join_small(big, small, "k", max_rows=5))
        by_bytes = executed(join_small(big, small, "k", max_bytes=500))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    for plan in (by_rows, by_bytes):
        assert "BroadcastHashJoin" not in plan


def test_regressions_meet_the_run_before_without_a_join(spark, small_dir):
    assert "Join" not in executed(comparisons.accuracy_regressions(spark, small_dir))
