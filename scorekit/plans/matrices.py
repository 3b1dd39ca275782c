"""Jobs over score matrices (``score_grid``): shapes, column statistics, centring, transposes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.operators import matrix
from scorekit.operators.joins import join_small
from scorekit.operators.nested import filter_array as keep_at_least
from scorekit.session import output_dir
from scorekit.sources.readers import read_table
from scorekit.sources.sinks import read_back, write_table


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_grid")


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.matrix_shape(grid(spark, data_dir)).select("suite", "n_rows", "n_cols", "n_ragged", "n_null")


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.column_means(matrix.kept_rows(grid(spark, data_dir))).select("suite", "pos", "mean", "n")


def suite_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.column_stats(matrix.kept_rows(grid(spark, data_dir))).select(
        "suite", "pos", "n", "mean", "std_pop", "min", "max")


def center_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = matrix.kept_rows(grid(spark, data_dir))
    return matrix.center_columns(rows).select("row_id", "suite", "centered")


def transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.transpose_cells(matrix.kept_rows(grid(spark, data_dir)))


def filter_array(spark: SparkSession, data_dir: str, threshold: float = 80) -> DataFrame:
    return keep_at_least(grid(spark, data_dir), "vals", threshold, out="kept").select("row_id", "kept")


def model_suite_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per suite and model: kept rows, non-NULL cells and the mean centred cell.

    Each row's cells are summed with array functions, so only one row per matrix row
    reaches the aggregate.
    """
    centered = matrix.center_columns(matrix.kept_rows(grid(spark, data_dir)))
    present = F.filter("centered", lambda x: x.isNotNull())
    per_row = centered.select("suite", "model_id", F.size(present).alias("_cells"),
                              F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x).alias("_sum"))
    agg = per_row.groupBy("suite", "model_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("_cells").cast("long").alias("n_cells"), F.sum("_sum").alias("_total"))
    return agg.select("suite", "model_id", "n_rows", "n_cells",
                      F.when(F.col("n_cells") > 0, F.col("_total") / F.col("n_cells")).alias("advantage"))


def suite_model_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per test suite, the ``k`` models scoring furthest above the suite's column averages
    (mean centred cell), best first, ties by smaller model_id; models without a non-NULL
    cell are not ranked."""
    adv = model_suite_advantage(spark, data_dir).where(F.col("advantage").isNotNull())
    w = Window.partitionBy("suite").orderBy(F.col("advantage").desc(), F.col("model_id").asc())
    ranked = adv.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("suite", "rank", "model_id", "n_rows", "n_cells", "advantage")


def matrix_centering_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shape check, column means and centred cells per suite.

    Writes ``shapes`` (rows, columns and transposed shape per suite), ``rejected`` (ragged
    and NULL rows with the reason) and ``cells`` (one row per kept row and position with the
    column mean and centred value) under the output folder; returns the cells read back.
    """
    base = output_dir(spark, "matrix_centering_report", out_dir)
    g = grid(spark, data_dir)
    shapes = matrix.matrix_shape(g).withColumn("t_rows", F.col("n_cols")).withColumn("t_cols", F.col("n_rows"))
    write_table(shapes, f"{base}/shapes")
    write_table(matrix.rejected_rows(g), f"{base}/rejected")
    rows = matrix.kept_rows(g)
    means = matrix.column_means(rows).select("suite", "pos", F.col("mean").alias("column_mean"))
    cells = join_small(matrix.cells(rows), means, ["suite", "pos"], "left", small_is_derived=True)
    out = cells.select("suite", "row_id", "pos", "value", "column_mean",
                       (F.col("value").cast("double") - F.col("column_mean")).alias("centered"))
    path = write_table(out, f"{base}/cells")
    return read_back(spark, path, out.schema)

