"""Sinks: replace-on-write Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path``, creating the folder and replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a folder written by :func:`write_table`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Store a result table in ``path`` (replacing what was there) and return it read back."""
    write_table(df, path)
    return read_back(df.sparkSession, path, df.schema)
