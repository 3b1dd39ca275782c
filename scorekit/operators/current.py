"""Latest-version selection: current evaluation runs and cleaned training curves.

Reports are delivered more than once: identical repeats, and corrections that arrive
later with the same run.  The current version of a key is its row with the latest arrival
time.  ``row_number() = 1`` over the key lets Spark insert a partial group limit before the
shuffle, so repeats are dropped map-side and only one row per key and map task moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.sources.readers import nan_to_null


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first in ``order`` (give descending columns for 'latest')."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_runs(runs: DataFrame) -> DataFrame:
    """Per run_id the delivery with the latest received_at; NaN accuracy becomes NULL.

    Deliveries of one run share received_at only when they are identical, so the pick is
    deterministic.
    """
    latest = latest_per_key(runs, ["run_id"], [F.col("received_at").desc()])
    return nan_to_null(latest, ["accuracy"])


def valid_accuracy(accuracy: Column) -> Column:
    """Accuracy that is NaN or outside [0, 1] (percent forms, -1 sentinels) becomes NULL."""
    return F.when(~F.isnan(accuracy) & accuracy.between(0.0, 1.0), accuracy)


def valid_latency(latency: Column) -> Column:
    """Negative latency (the -1 sentinel) becomes NULL."""
    return F.when(latency >= 0, latency)


def clean_current_runs(runs: DataFrame, latency: bool = False) -> DataFrame:
    """Current runs with out-of-range accuracy as NULL (and negative latency too, if asked)."""
    cur = current_runs(runs).withColumn("accuracy", valid_accuracy(F.col("accuracy")))
    if latency:
        cur = cur.withColumn("latency_ms", valid_latency(F.col("latency_ms")))
    return cur


def curve_points(epoch_scores: DataFrame, keep_nan: bool = False) -> DataFrame:
    """Training-curve points: epochs >= 1, per (train_id, epoch) the latest logged line,
    then NaN scores dropped (unless ``keep_nan``).

    Rows are hash-partitioned by train_id once; every later per-run step (windows and
    aggregates keyed by train_id) reuses that partitioning instead of shuffling again.
    """
    pts = epoch_scores.where(F.col("epoch") >= 1).repartition("train_id")
    pts = latest_per_key(pts, ["train_id", "epoch"], [F.col("logged_at").desc()])
    if not keep_nan:
        pts = pts.where(~F.isnan("score"))
    return pts
