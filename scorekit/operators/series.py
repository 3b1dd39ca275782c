"""Ordered series: epoch numbering, score maps, learning curves and plateaus.

Spark needs an explicit order where a list has positions.  Per-training-run windows are
small (one run has at most a few hundred epochs).  Per-model sequences need not be: one model
can hold a large share of all runs, so :func:`sequence_within` splits the rows of large models
into time buckets, numbers rows inside a bucket, and adds the row counts of earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.operators.joins import join_small
from scorekit.session import materialize

#: Width of the time buckets that split one key's rows (one hour, in microseconds).
BUCKET_MICROS = 3_600_000_000
#: Most rows of one key that are put in order as a whole; larger keys are split by time.
WHOLE_KEY_ROWS = 100_000


def sequence_within(df: DataFrame, by: Sequence[str], ts: str, ties: Sequence[str],
                    running_max: str | None = None, bucket_micros: int = BUCKET_MICROS,
                    seq: str = "seq", best: str = "best_so_far", neighbours: Sequence[str] = (),
                    whole_key_rows: int = WHOLE_KEY_ROWS) -> DataFrame:
    """Add ``seq``, the 1-based position of each row within ``by`` ordered by ``ts`` then
    ``ties``; with ``running_max``, also ``best``, the running maximum of that column; with
    ``neighbours``, also ``before_<column>`` and ``after_<column>``: those columns of the rows
    next to it, NULL at the ends.

    Keys of up to ``whole_key_rows`` rows are put in order as a whole, which moves each row
    only once.  Larger keys are split into buckets of ``bucket_micros`` of ``ts``, so no task
    ever holds more than one bucket of them, however large they are.
    """
    by, order = list(by), [F.col(ts), *[F.col(c) for c in ties]]
    # Both the counts and the numbering read the rows; writing them once to the checkpoint
    # folder keeps the input (often itself a shuffle) from being computed twice.
    rows = materialize(df)
    counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    # One key per ``whole_key_rows`` rows of input at most.
    large = materialize(counts.where(F.col("_n") > whole_key_rows).select(*by))
    if large.isEmpty():
        return _in_order(rows, by, order, running_max, seq, best, neighbours)
    whole = join_small(rows, large, by, "left_anti", null_safe=True)
    split = join_small(rows, large, by, "left_semi", null_safe=True).withColumn(
        "_bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)))
    return _in_order(whole, by, order, running_max, seq, best, neighbours).unionByName(
        _in_order_by_bucket(split, by, order, running_max, seq, best, neighbours))


def _in_order(df: DataFrame, by: list[str], order: list[Column], running_max: str | None,
              seq: str, best: str, neighbours: Sequence[str]) -> DataFrame:
    """The columns of :func:`sequence_within`, from one window per key."""
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn(seq, F.row_number().over(w).cast("long"))
    if running_max:
        out = out.withColumn(best, F.max(running_max).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return out.withColumns({f"before_{c}": F.lag(c).over(w) for c in neighbours}
                           | {f"after_{c}": F.lead(c).over(w) for c in neighbours})


def _in_order_by_bucket(df: DataFrame, by: list[str], order: list[Column], running_max: str | None,
                        seq: str, best: str, neighbours: Sequence[str]) -> DataFrame:
    """The columns of :func:`sequence_within` for keys split by ``_bucket``.

    Rows are put in order inside their bucket.  Windows over a table with one row per bucket
    give what a bucket takes over from those around it: counts, maxima and end rows.
    """
    keys = [*by, "_bucket"]
    aggs = [F.count(F.lit(1)).alias("_n")]
    if running_max:
        aggs.append(F.max(running_max).alias("_max"))
    for c in neighbours:
        aggs += [F.min_by(c, F.struct(*order)).alias(f"_first_{c}"), F.max_by(c, F.struct(*order)).alias(f"_last_{c}")]
    buckets = Window.partitionBy(*by).orderBy("_bucket")
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    outside = {"_n": F.col("_n"), "_offset": F.coalesce(F.sum("_n").over(earlier), F.lit(0))}
    if running_max:
        outside["_prior_max"] = F.max("_max").over(earlier)
    for c in neighbours:
        outside |= {f"_before_{c}": F.lag(f"_last_{c}").over(buckets), f"_after_{c}": F.lead(f"_first_{c}").over(buckets)}
    around = df.groupBy(*keys).agg(*aggs).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], *[c.alias(name) for name, c in outside.items()])
    # Rows with a NULL key or time are a group of their own and keep their place in the order.
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    inside = _in_order(df, keys, order, running_max, seq, best, neighbours)
    out = inside.join(around, same).drop(*[f"_of_{k}" for k in keys])
    whole = {seq: F.col(seq) + F.col("_offset")}
    if running_max:
        whole[best] = F.greatest(best, "_prior_max")
    for c in neighbours:
        whole[f"before_{c}"] = F.when(F.col(seq) == 1, F.col(f"_before_{c}")).otherwise(F.col(f"before_{c}"))
        whole[f"after_{c}"] = F.when(F.col(seq) == F.col("_n"), F.col(f"_after_{c}")).otherwise(F.col(f"after_{c}"))
    return out.withColumns(whole).drop("_bucket", *outside)


def number_epochs(df: DataFrame, order_by: Sequence[str], by: Sequence[str] = (),
                  out: str = "epoch") -> DataFrame:
    """Number the rows of each series from 1 in ``order_by`` order (unique within a series).

    With ``by`` each series is one window partition (for many short series; see
    :func:`sequence_within` for long ones).  Without it the whole table is one series and
    is numbered by a range-partitioned sort, never in a single task.
    """
    if not by:
        from scorekit.operators.ranking import global_rank

        return global_rank(df, [F.col(c) for c in order_by], out)
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(out, F.row_number().over(w).cast("long"))


def score_by_epoch(df: DataFrame, epoch: str, score: str, by: Sequence[str],
                   out: str = "scores") -> DataFrame:
    """One map from epoch to score per series; a repeated epoch is an error."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(epoch).alias("k"), F.col(score).alias("v"))))
    return df.groupBy(*by).agg(F.map_from_entries(entries).alias(out))


def learning_curve(df: DataFrame, epoch: str, score: str, by: Sequence[str] = (),
                   out: str = "gain") -> DataFrame:
    """Each point with its rise from the previous point of the series; NULL for the first.

    Without ``by`` the table is one series: points are numbered by a range-partitioned sort
    and joined to the point one position earlier, so no task holds the whole series.
    """
    if not by:
        from scorekit.operators.ranking import global_rank

        ranked = global_rank(df, [F.col(epoch)], "_pos")
        prev = ranked.select((F.col("_pos") + 1).alias("_pos"), F.col(score).alias("_prev"))
        joined = ranked.join(prev, "_pos", "left")
        return joined.withColumn(out, F.col(score) - F.col("_prev")).drop("_pos", "_prev")
    w = Window.partitionBy(*by).orderBy(epoch)
    return df.withColumn(out, F.col(score) - F.lag(score).over(w))


def plateau_rule(gain_epoch: Column, last_epoch: Column, first_epoch: Column, n_points: Column) -> Column:
    """The plateau epoch from per-series aggregates.

    ``gain_epoch`` is the last epoch whose gain reached the tolerance (NULL if none).  A
    series still improving at its last point, or with one point, has no plateau (NULL); one
    that never improves by the tolerance plateaus at its first epoch.
    """
    return (
        F.when(n_points <= 1, F.lit(None).cast("long"))
        .when(gain_epoch.isNull(), first_epoch)
        .when(gain_epoch == last_epoch, F.lit(None).cast("long"))
        .otherwise(gain_epoch)
    )


def plateau_epoch(curve: DataFrame, epoch: str, gain: str, by: Sequence[str],
                  tolerance: float = 0.02, out: str = "plateau", extra: Sequence[Column] = ()) -> DataFrame:
    """Per series, the epoch after which the curve stops improving by at least ``tolerance``."""
    agg = curve.groupBy(*by).agg(
        F.max(F.when(F.col(gain) >= F.lit(tolerance), F.col(epoch))).alias("_gain_epoch"),
        F.max(epoch).alias("_last"), F.min(epoch).alias("_first"), F.count(F.lit(1)).alias("_n"),
        *extra,
    )
    return agg.withColumn(out, plateau_rule(F.col("_gain_epoch"), F.col("_last"), F.col("_first"), F.col("_n"))) \
              .drop("_gain_epoch", "_last", "_first", "_n")
