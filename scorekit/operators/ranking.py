"""Leaderboards: qualifying rows best first, global and per group.

A global rank must not go through an unpartitioned window (that moves every row into one
task).  :func:`global_rank` sorts with Spark's range partitioning, writes the sorted rows to
the shared checkpoint folder, and numbers them from per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.gates import pass_flag
from scorekit.session import materialize


def filter_at_least(df: DataFrame, col: str, threshold: float = 0.8) -> DataFrame:
    """Rows whose ``col`` is at least ``threshold``; NaN and NULL never qualify.

    The comparison is on the raw column so Parquet can skip row groups with it.
    """
    return df.where((F.col(col) >= F.lit(threshold)) & ~F.isnan(col))


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` (which must be total).

    Sorting range-partitions the rows, so partition ``i`` holds an interval of the order.
    After materialising, each row's rank is its index inside its partition plus the row
    count of all earlier partitions, a table with one row per partition.  The sorted rows
    are written once to the shared checkpoint folder so that the counts and the numbering
    see the very same partitions (recomputing the sort for each would let column pruning
    and adaptive coalescing give the two uses different partition layouts).
    """
    ordered = materialize(df.orderBy(*order))
    local = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: an unpartitioned window over it is cheap and bounded.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = local.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(out, (F.col("_off") + F.col("_idx") + 1).cast("long")).drop("_pid", "_idx", "_off")


def leaderboard(df: DataFrame, col: str, tie_break: Sequence[str], threshold: float = 0.8,
                limit: int | None = None, out: str = "rank") -> DataFrame:
    """Rows reaching ``threshold`` in ``col``, best first, ties by ``tie_break`` ascending,
    with a 1-based unique ``rank``.  With ``limit`` only the first ``limit`` ranks are kept
    (a top-k report, planned as a map-side top-k)."""
    order = [F.col(col).desc(), *[F.col(c).asc() for c in tie_break]]
    qualifying = filter_at_least(df, col, threshold)
    if limit is not None:
        top = qualifying.orderBy(*order).limit(limit)
        w = Window.orderBy(*order)  # at most ``limit`` rows reach this window
        return top.withColumn(out, F.row_number().over(w).cast("long"))
    return global_rank(qualifying, order, out)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Spark plans ``row_number() <= k`` with a partial group limit before the shuffle, so at
    most ``k`` rows per group leave each map task, however large the group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def add_pass_flag(df: DataFrame, col: str, threshold: float = 0.8, out: str = "passed") -> DataFrame:
    """Add a two-valued flag: ``col >= threshold``, false for NaN and NULL."""
    return df.withColumn(out, pass_flag(F.col(col), threshold))
