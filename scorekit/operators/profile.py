"""Column profiles: score summaries, descriptive statistics, missing cells and structure.

Every profile is one aggregate over all requested columns (partial aggregation on the map
side, one small shuffle), reshaped afterwards with ``inline``; no job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekit.operators.joins import join_small
from scorekit.session import materialize

QUARTILES = (0.25, 0.5, 0.75)


def _clean(df: DataFrame, col: str) -> Column:
    """The column with NaN treated as missing."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast("double"))
    return c


def summarise_scores(df: DataFrame, col: str, threshold: float = 0.8, by: Sequence[str] = ()) -> DataFrame:
    """count, mean, minimum, maximum and above_threshold (inclusive) of the non-missing scores.

    Without ``by``, empty input gives one row 0, NULL, NULL, NULL, 0.
    """
    c = _clean(df, col)
    aggs = [
        F.count(c).alias("n"), F.avg(c).alias("mean"), F.min(c).alias("minimum"),
        F.max(c).alias("maximum"), F.count_if(c >= F.lit(threshold)).alias("above_threshold"),
    ]
    return df.groupBy(*by).agg(*aggs)


def score_stats(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """mean, population standard deviation, minimum and maximum of the non-missing scores."""
    c = _clean(df, col)
    return df.groupBy(*by).agg(
        F.avg(c).alias("mean"), F.stddev_pop(c).alias("std_pop"),
        F.min(c).alias("minimum"), F.max(c).alias("maximum"),
    )


def quantiles(c: Column, probs: Sequence[float], approx: bool = False, accuracy: int = 10000) -> Column:
    """Interpolated quantiles (position q(n-1), linear between neighbours) as an array.

    ``approx`` uses Spark's mergeable sketch instead: each result is a value of the column
    whose rank is within about n/accuracy of the exact rank.
    """
    if approx:
        return F.percentile_approx(c.cast("double"), list(probs), accuracy)
    return F.percentile(c.cast("double"), F.array(*[F.lit(p) for p in probs]))


def value_counts(df: DataFrame, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group and distinct value: the ``by`` columns, ``value`` and ``n``.

    Exact quantiles need all values of a group in one place.  Counting first spreads that
    work over all tasks, and leaves one row per distinct value for :func:`counted_quantiles`.
    """
    return df.groupBy(*by, value.alias("value")).agg(F.count(F.lit(1)).alias("n"))


def counted_quantiles(probs: Sequence[float]) -> Column:
    """Interpolated quantiles over the rows of :func:`value_counts`, as an array."""
    return F.percentile(F.col("value").cast("double"), F.array(*[F.lit(p) for p in probs]), F.col("n"))


def spread_quantiles(counts: DataFrame, probs: Sequence[float], by: Sequence[str]) -> DataFrame:
    """The ``by`` columns and ``q``, the interpolated quantiles of each group, as an array.

    For groups of any number of distinct values: no task holds all of them.  The rows of
    :func:`value_counts` are range-partitioned and written once.  From the totals of each
    partition follows which ones hold the wanted positions, and only those are put in order.
    """
    keys, total = list(by), F.col("_total")
    spread = materialize(counts.repartitionByRange(*keys, "value")).withColumn("_part", F.spark_partition_id())
    in_order = Window.partitionBy(*keys).orderBy("_part")  # one row per group and partition
    parts = spread.groupBy(*keys, "_part").agg(F.sum("n").alias("_size")).withColumns({
        "_until": F.sum("_size").over(in_order),
        "_total": F.sum("_size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    positions = [F.lit(p) * (total - 1) for p in probs]
    wanted = F.inline(F.array(*[
        F.struct(F.lit(k).alias("_k"), at.alias("_at"), end(at).cast("long").alias("_rank"))
        for k, at in enumerate(positions) for end in (F.floor, F.ceil)
    ]))
    before = F.col("_until") - F.col("_size")
    wanted = parts.select(*keys, "_part", before.alias("_before"), "_until", wanted).where(F.col("_rank").between(F.col("_before"), F.col("_until") - 1))
    near = join_small(spread, wanted.drop("_until").distinct(), [*keys, "_part"], "inner", small_is_derived=True, null_safe=True)
    running = F.sum("n").over(Window.partitionBy(*keys, "_part", "_k", "_rank").orderBy("value")) + F.col("_before")
    hits = near.withColumn("_end", running).where((F.col("_rank") < F.col("_end")) & (F.col("_rank") >= F.col("_end") - F.col("n")))
    low, high, share = F.min("value").cast("double"), F.max("value").cast("double"), F.first("_at") - F.min("_rank")
    points = hits.groupBy(*keys, "_k").agg(F.when(low == high, low).otherwise((1 - share) * low + share * high).alias("_v"))
    return points.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("_k", "_v"))), lambda x: x["_v"]).alias("q"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType)]


def describe(df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, interpolated quartiles, max.

    One row per column (``column_name``); statistics are doubles.  ``approx`` swaps the
    exact quartiles, for which values are counted in a second pass, for a sketch.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for i, name in enumerate(cols):
        c = _clean(df, name).cast("double")
        aggs += [
            F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"), F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}"),
        ]
        if approx:
            aggs.append(quantiles(c, QUARTILES, approx=True).alias(f"q{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"), (F.col(f"q{i}") if approx else F.lit(None)).alias("q"),
        )
        for i, name in enumerate(cols)
    ])
    stats = wide.select(F.inline(rows))
    if not approx:
        values = df.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("column_name"), _clean(df, name).cast("double").alias("x")) for name in cols
        ]))).where(F.col("x").isNotNull())
        quartiles = spread_quantiles(value_counts(values, F.col("x"), ["column_name"]), QUARTILES, ["column_name"])
        stats = stats.drop("q").join(quartiles, "column_name", "left")
    return stats.select("column_name", "count", "mean", "std", "min", *[F.col("q")[k].alias(q) for k, q in enumerate(("q25", "q50", "q75"))], "max")


def _missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing cells (NULL, and NaN in floating columns) per column, in schema order."""
    aggs = [F.count_if(_missing(df, name)).alias(f"m{i}") for i, name in enumerate(df.columns)]
    rows = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"), F.col(f"m{i}").alias("n_missing"))
        for i, name in enumerate(df.columns)
    ])
    return df.agg(*aggs).select(F.inline(rows))


def table_info(df: DataFrame) -> DataFrame:
    """Per column: 0-based position, name, Spark SQL type name, non-missing count, row total."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~_missing(df, name)).alias(f"c{i}") for i, name in enumerate(df.columns)]
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("position"), F.lit(name).alias("column_name"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_missing"), F.col("_rows").alias("n_rows"),
        )
        for i, name in enumerate(df.columns)
    ])
    return df.agg(*aggs).select(F.inline(rows))


def distinct_labels(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """The distinct non-NULL values of ``col`` per group, in no order."""
    return df.where(F.col(col).isNotNull()).select(*by, col).distinct()
