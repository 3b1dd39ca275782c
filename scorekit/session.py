"""Session helpers: the shared checkpoint folder and where jobs put their output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the context).
    Jobs that cut lineage or write intermediate tables use it, so a lost executor never
    takes away data another stage still needs.  Only a single-machine session
    (``local[...]`` master) without the setting gets a fresh temporary folder; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="scorekit-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The folder a job writes to: ``out_dir`` when given, else a fresh folder under the
    shared checkpoint folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_dir(spark)}/scorekit-output/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, cutting its lineage.

    Used where a later step must see exactly the same rows and partition layout as an
    earlier one (global ranks, small statistics tables joined back to a big table).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
