"""Jobs that compare evaluation runs: with earlier runs, with rivals on the same task, with
their training curves, and example by example.

A model can hold a large share of all runs, so runs are put in order by
:func:`~scorekit.operators.series.sequence_within`, which spreads large models over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.functions import gates
from scorekit.functions.text import text_key
from scorekit.operators.current import clean_current_runs, curve_points, current_runs, latest_per_key
from scorekit.operators.joins import join_small
from scorekit.operators.series import plateau_rule, sequence_within
from scorekit.session import materialize
from scorekit.sources.readers import read_table


def class_accuracy_report(spark: SparkSession, data_dir: str, z: float = 1.96) -> DataFrame:
    """Per model and true class: examples, correct ones, accuracy and its Wilson interval.

    An example that a run scored again counts with its last line.  Labels are compared by
    their text key; a missing prediction is wrong, and examples without a true label are
    left out.  Lines are counted per run before the run's model is looked up.
    """
    lines = latest_per_key(read_table(spark, data_dir, "example_results"), ["run_id", "example_id"], [F.col("line_id").desc()])
    labelled = lines.where("true_label is not null").select(
        "run_id", text_key(F.col("true_label")).alias("class_label"), text_key(F.col("predicted_label")).alias("_predicted"))
    per_run = labelled.groupBy("run_id", "class_label").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("class_label") == F.col("_predicted")).alias("_k"))
    model_of = read_table(spark, data_dir, "eval_runs").groupBy("run_id").agg(F.max_by("model_id", "received_at").alias("model_id"))
    counts = per_run.join(model_of, "run_id", "left").groupBy("model_id", "class_label").agg(
        F.sum("_n").alias("n_examples"), F.sum("_k").alias("n_correct"))
    n, k, p = F.col("n_examples"), F.col("n_correct"), F.col("accuracy")
    middle = p + z * z / (2 * n)
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return counts.withColumn("accuracy", k / n).select(
        "model_id", "class_label", "n_examples", "n_correct", "accuracy",
        F.when(k == 0, 0.0).otherwise((middle - half) / (1 + z * z / n)).alias("ci_low"),
        F.when(k == n, 1.0).otherwise((middle + half) / (1 + z * z / n)).alias("ci_high"))


def checkpoint_curve_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluated checkpoint: the run's reported accuracy, the validation score of the
    training run at the epoch of the checkpoint, and how far the score lies above."""
    cur = clean_current_runs(read_table(spark, data_dir, "eval_runs")).select("run_id", "model_id", "accuracy")
    logged = read_table(spark, data_dir, "epoch_scores").where(F.col("epoch") >= 1)
    curve = latest_per_key(logged, ["train_id", "epoch"], [F.col("logged_at").desc()]).select(
        "train_id", "epoch", F.nanvl("score", F.lit(None).cast("double")).alias("curve_score"))
    links = read_table(spark, data_dir, "run_checkpoints")
    return links.join(cur, "run_id", "left").join(curve, ["train_id", "epoch"], "left").select(
        "run_id", "model_id", "train_id", "epoch", "accuracy", "curve_score",
        (F.col("curve_score") - F.col("accuracy")).alias("gap"))


def accuracy_regressions(spark: SparkSession, data_dir: str, z: float = 1.96) -> DataFrame:
    """Current runs whose share of correct examples is significantly below that of the same
    model's run before on the same task, by a two-proportion z test."""
    k, n = F.col("n_correct"), F.col("n_examples")
    countable = (n > 0) & k.between(0, n) & F.col("model_id").isNotNull()
    counted = current_runs(read_table(spark, data_dir, "eval_runs")).where(countable).select(
        "run_id", "model_id", text_key(F.col("task")).alias("task_key"), "n_correct", "n_examples", "ts")
    ordered = sequence_within(counted, ["model_id", "task_key"], "ts", ["run_id"], neighbours=["run_id", "n_correct", "n_examples"])
    k0, n0 = F.col("before_n_correct"), F.col("before_n_examples")
    p = (k + k0) / (n + n0)
    error = F.sqrt(p * (1 - p) * (F.lit(1.0) / n + F.lit(1.0) / n0))
    compared = ordered.where("seq > 1").select(
        "run_id", "model_id", "task_key", F.col("before_run_id").alias("previous_run_id"), (k / n).alias("share"),
        (k0 / n0).alias("previous_share"), ((k0 / n0 - k / n) / F.nullif(error, F.lit(0.0))).alias("z"))
    return compared.where(F.col("z") >= z)


def release_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the successive periods in which its runs got the same release decision,
    with the number of runs and the time at which the next period began."""
    cur = clean_current_runs(read_table(spark, data_dir, "eval_runs"), latency=True).select(
        "run_id", "model_id", "ts", gates.release_gate(F.col("accuracy"), F.col("latency_ms")).alias("gate"))
    known = F.col("model_id").isNotNull()  # a run without a model stands alone, with no neighbours
    ordered = materialize(sequence_within(cur, ["model_id"], "ts", ["run_id"], neighbours=["gate"]).select(
        "model_id", "run_id", "ts", "gate", "seq", F.when(known, F.col("before_gate")).alias("_before")))
    first = ordered.where(~F.col("gate").eqNullSafe(F.col("_before"))).drop("_before")
    periods = sequence_within(first, ["model_id"], "ts", ["run_id"], seq="period", neighbours=["ts", "seq"])
    totals = ordered.groupBy("model_id").agg(F.max("seq").alias("_runs"))
    return join_small(periods, totals, "model_id", small_is_derived=True).select(
        "model_id", "period", "gate", (F.coalesce(F.when(known, F.col("after_seq")), F.col("_runs") + 1) - F.col("seq")).alias("n_runs"),
        F.col("ts").alias("valid_from"), F.when(known, F.col("after_ts")).alias("valid_to"))


def accuracy_latency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, the current runs that no other run beats on accuracy and latency together.

    A run stays if it's the most accurate at its latency and more accurate than every faster
    one.  Only one row per task and whole millisecond is put in order to find that out.
    """
    cur = clean_current_runs(read_table(spark, data_dir, "eval_runs")).where("accuracy is not null and latency_ms >= 1")
    cur = materialize(cur.select("run_id", text_key(F.col("task")).alias("task_key"), "model_id", "accuracy", "latency_ms"))
    best = cur.groupBy("task_key", "latency_ms").agg(F.max("accuracy").alias("accuracy"))
    faster = Window.partitionBy("task_key").orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, -1)
    frontier = best.withColumn("_faster", F.max("accuracy").over(faster)).where("_faster is null or accuracy > _faster").drop("_faster")
    keys = ["task_key", "latency_ms", "accuracy"]
    return join_small(cur, frontier, keys, "inner", small_is_derived=True, null_safe=True).select(
        "run_id", "task_key", "model_id", "accuracy", "latency_ms")


def loss_plateau_epoch(spark: SparkSession, data_dir: str, tolerance: float = 0.02) -> DataFrame:
    """Per training run, the epochs after which its loss stops falling and its score stops
    rising by at least ``tolerance``.  Each curve leaves out its own missing values."""
    lines = curve_points(read_table(spark, data_dir, "epoch_scores"), keep_nan=True)
    earlier = Window.partitionBy("train_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)

    def finite(c: Column) -> Column:
        return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)

    points = lines.select("train_id", "model_id", "epoch", finite(F.col("loss")).alias("loss"), finite(F.col("score")).alias("score"))
    points = points.withColumns({
        "_loss_gain": F.last("loss", ignorenulls=True).over(earlier) - F.col("loss"),
        "_score_gain": F.col("score") - F.last("score", ignorenulls=True).over(earlier),
    })

    def at(value: str, how) -> Column:
        return how(F.when(F.col(value).isNotNull(), F.col("epoch")))

    def plateau(value: str) -> Column:
        reached = F.max(F.when(F.col(f"_{value}_gain") >= tolerance, F.col("epoch")))
        return plateau_rule(reached, at(value, F.max), at(value, F.min), F.count(value)).alias(f"{value}_plateau")

    return (
        points.where("loss is not null or score is not null").groupBy("train_id")
        .agg(F.first("model_id").alias("model_id"), plateau("loss"), plateau("score"))
    )
