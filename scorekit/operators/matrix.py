"""Score matrices: one matrix per test suite, one array row per model and suite.

A suite's width is its most common row length (ties: the smaller); rows of another length
or with NULL vals are set aside.  Column statistics come from exploding rows into
``(suite, pos, value)`` cells and aggregating by ``(suite, pos)``: partial aggregation keeps
the shuffle at one row per suite, position and map task, however many rows a suite has.
Per-suite results that go back to every row (widths, mean vectors) are a few rows per
suite and are joined behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.operators.joins import join_small


def row_lengths(grid: DataFrame, suite: str = "suite", vals: str = "vals") -> DataFrame:
    """Rows per suite and vals length (NULL length for NULL vals)."""
    return grid.groupBy(suite, F.size(vals).alias("_len")).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_len", F.when(F.col("_len") >= 0, F.col("_len")))


def suite_widths(grid: DataFrame, suite: str = "suite", vals: str = "vals") -> DataFrame:
    """Each suite's width: its most common non-NULL vals length, ties to the smaller."""
    lens = row_lengths(grid, suite, vals).where(F.col("_len").isNotNull())
    return lens.groupBy(suite).agg(
        F.max_by("_len", F.struct(F.col("_n"), -F.col("_len"))).cast("int").alias("width")
    )


def matrix_shape(grid: DataFrame, suite: str = "suite", vals: str = "vals") -> DataFrame:
    """Per suite: n_rows (rows of the suite's width), n_cols (the width), n_ragged, n_null.

    Computed from the small table of row counts per suite and length, never from the rows.
    """
    lens = row_lengths(grid, suite, vals)
    widths = suite_widths(grid, suite, vals)
    joined = lens.join(widths, suite, "left")
    return joined.groupBy(suite).agg(
        F.sum(F.when(F.col("_len") == F.col("width"), F.col("_n")).otherwise(0)).cast("long").alias("n_rows"),
        F.first("width", ignorenulls=True).alias("n_cols"),
        F.sum(F.when(F.col("_len").isNotNull() & (F.col("_len") != F.col("width")), F.col("_n")).otherwise(0))
        .cast("long").alias("n_ragged"),
        F.sum(F.when(F.col("_len").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("n_null"),
    )


def with_width(grid: DataFrame, suite: str = "suite", vals: str = "vals") -> DataFrame:
    """``grid`` with each suite's ``width`` attached."""
    return join_small(grid, suite_widths(grid, suite, vals), on=suite, how="left", small_is_derived=True)


def kept_rows(grid: DataFrame, suite: str = "suite", vals: str = "vals") -> DataFrame:
    """Rows that belong to their suite's matrix (non-NULL vals of the suite's width)."""
    return with_width(grid, suite, vals).where(F.size(vals) == F.col("width")).drop("width")


def rejected_rows(grid: DataFrame, suite: str = "suite", vals: str = "vals") -> DataFrame:
    """Rows set aside, with ``reason`` 'null' or 'ragged'."""
    w = with_width(grid, suite, vals)
    return w.where(F.col(vals).isNull() | (F.size(vals) != F.col("width"))).withColumn(
        "reason", F.when(F.col(vals).isNull(), F.lit("null")).otherwise(F.lit("ragged"))
    ).drop("width")


def cells(rows: DataFrame, suite: str = "suite", vals: str = "vals", keep=("row_id",)) -> DataFrame:
    """One row per element: ``suite``, kept columns, ``pos`` (0-based int) and ``value``."""
    return rows.select(suite, *keep, F.posexplode(vals).alias("pos", "value"))


def column_means(rows: DataFrame, suite: str = "suite", vals: str = "vals") -> DataFrame:
    """Mean (double) and count of the non-NULL elements at each position of each suite."""
    return cells(rows, suite, vals, keep=()).groupBy(suite, "pos").agg(
        F.avg(F.col("value").cast("double")).alias("mean"), F.count("value").alias("n")
    )


def column_stats(rows: DataFrame, suite: str = "suite", vals: str = "vals") -> DataFrame:
    """Per suite and position: n, mean, population std, min and max of the non-NULL elements."""
    v = F.col("value")
    return cells(rows, suite, vals, keep=()).groupBy(suite, "pos").agg(
        F.count(v).alias("n"), F.avg(v.cast("double")).alias("mean"),
        F.stddev_pop(v.cast("double")).alias("std_pop"), F.min(v).alias("min"), F.max(v).alias("max"),
    )


def mean_vectors(rows: DataFrame, suite: str = "suite", vals: str = "vals") -> DataFrame:
    """One position-ordered array of column means per suite."""
    means = column_means(rows, suite, vals)
    ordered = F.array_sort(F.collect_list(F.struct("pos", "mean")))
    return means.groupBy(suite).agg(F.transform(ordered, lambda e: e["mean"]).alias("_means"))


def center_columns(rows: DataFrame, suite: str = "suite", vals: str = "vals", out: str = "centered") -> DataFrame:
    """Subtract each suite's column means from its rows' elements (doubles; NULL stays NULL).

    The rows must form rectangular matrices (see :func:`kept_rows`): a row whose length
    differs from its suite's number of columns fails the job instead of being padded.
    """
    joined = join_small(rows, mean_vectors(rows, suite, vals), on=suite, how="left", small_is_derived=True)
    means = F.coalesce("_means", F.array().cast("array<double>"))  # a suite without columns has none
    centered = F.zip_with(F.col(vals), means, lambda v, m: v.cast("double") - m)
    ragged = F.size(vals) != F.size(means)
    checked = F.when(ragged, F.raise_error(F.concat(F.lit("ragged matrix row in suite "), F.col(suite)))
                     .cast("array<double>")).otherwise(centered)
    return joined.withColumn(out, checked).drop("_means")


def transpose_cells(rows: DataFrame, row_id: str = "row_id", suite: str = "suite", vals: str = "vals") -> DataFrame:
    """The transpose as cells: ``row`` is the test position, ``col`` the source row id."""
    return cells(rows, suite, vals, keep=(row_id,)).select(
        suite, F.col("pos").alias("row"), F.col(row_id).alias("col"), "value"
    )


def transpose_packed(rows: DataFrame, row_id: str = "row_id", suite: str = "suite", vals: str = "vals") -> DataFrame:
    """The transpose as arrays: one row per suite and position, values in source-row order.

    Builds one array per matrix column, so use it only for matrices with bounded row counts.
    """
    tc = transpose_cells(rows, row_id, suite, vals)
    ordered = F.array_sort(F.collect_list(F.struct("col", "value")))
    return tc.groupBy(suite, "row").agg(F.transform(ordered, lambda e: e["value"]).alias("vals"))
