"""Intermediate tables in the folder that all executors share, and constants of plans."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.session import checkpoint_dir


def constant(value: list, kind: str) -> Column:
    """A nested constant of SQL type ``kind``.  Spark reads it once, while it plans."""
    return F.from_json(F.lit(json.dumps(value)), kind)


class Scratch:
    """Intermediate Parquet tables of one operator call.

    A written table cuts the lineage: if an executor is lost later, its tasks reread the
    table instead of recomputing what came before.  ``drop`` removes a table that this
    object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark)}/scorekit-{job}-{uuid.uuid4().hex[:12]}"
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, *folders_by: str) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads it back.

        Rows that differ in the columns ``folders_by`` lie in separate folders, so that a
        filter on these columns reads no others.
        """
        path = f"{self.folder}/{len(self._written)}"
        df.write.partitionBy(*folders_by).parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._written.append((back, path))
        return back

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables written by this object; their DataFrames can't be read afterwards."""
        jvm = self.spark.sparkContext._jvm
        for back, path in self._written:
            if any(back is t for t in tables):
                at = jvm.org.apache.hadoop.fs.Path(path)
                at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)
