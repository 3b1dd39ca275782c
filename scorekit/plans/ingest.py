"""Ingesting evaluation reports into a current-runs table.

``ingest_eval_runs`` is the full load.  The incremental path keeps the target table as a
merge-on-read store: every merged batch is appended under ``deliveries/batch=<key>`` (its
own folder, overwritten if the same batch is merged again, so re-merging is a no-op), and
the current table is read as "per run_id the delivery with the latest received_at, unless
that delivery is invalid".  A merge therefore costs the size of its batch, not of the
table, and :func:`compact` folds the log into a snapshot when reads get slow.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekit.operators.current import current_runs, latest_per_key
from scorekit.session import output_dir
from scorekit.sources.readers import nan_to_null, read_table
from scorekit.sources.schemas import EVAL_RUNS
from scorekit.sources.sinks import read_back, write_table

COLUMNS = EVAL_RUNS.fieldNames()
VALID = "_valid"


def validity():
    """A delivery is valid unless accuracy is outside [0, 1] or latency is negative (NULLs are valid)."""
    accuracy, latency = F.col("accuracy"), F.col("latency_ms")
    bad_acc = accuracy.isNotNull() & ~accuracy.between(0.0, 1.0)
    bad_lat = latency.isNotNull() & (latency < 0)
    return ~(bad_acc | bad_lat)


def invalid_reason():
    acc, lat = F.col("accuracy"), F.col("latency_ms")
    return F.when(acc.isNotNull() & ~acc.between(0.0, 1.0), "accuracy outside [0, 1]").when(
        lat.isNotNull() & (lat < 0), "negative latency_ms")


def ingest_eval_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full load: one current row per valid run, invalid runs to ``quarantine`` with a reason.

    Reads eval_runs with its declared schema (mismatching files are rejected), keeps the
    latest delivery per run_id, turns NaN accuracy into NULL, and replaces ``clean`` and
    ``quarantine`` under the output folder, so a rerun gives the same table.
    """
    base = output_dir(spark, "ingest_eval_runs", out_dir)
    cur = current_runs(read_table(spark, data_dir, "eval_runs", check=True))
    staged = read_back(spark, write_table(cur.withColumn(VALID, validity()), f"{base}/staged"))
    write_table(staged.where(~F.col(VALID)).withColumn("reason", invalid_reason()).drop(VALID), f"{base}/quarantine")
    clean = staged.where(F.col(VALID)).select(*COLUMNS)
    path = write_table(clean, f"{base}/clean")
    return read_back(spark, path, EVAL_RUNS)


# ---------------------------------------------------------------- merge-on-read store


def merge_batch(batch: DataFrame, target_dir: str, batch_key: str) -> None:
    """Merge one batch of deliveries into the store at ``target_dir``.

    One job writes the batch's deliveries with their validity under
    ``deliveries/batch=<batch_key>/kind=log`` and the invalid ones, with a reason, under
    ``.../kind=quarantine``.  The write is narrow (no shuffle): which delivery of a run is
    current is decided when the store is read.  Merging the same batch again replaces the
    same folder with the same rows, so the target does not change.
    """
    rows = nan_to_null(batch.select(*COLUMNS), ["accuracy"]).withColumn(VALID, validity())
    log = rows.withColumn("reason", F.lit(None).cast("string")).withColumn("kind", F.lit("log"))
    quarantined = rows.where(~F.col(VALID)).withColumn("reason", invalid_reason()).withColumn("kind", F.lit("quarantine"))
    write_table(log.unionByName(quarantined), f"{target_dir}/deliveries/batch={batch_key}", partition_by=["kind"])


_SNAPSHOT_SCHEMA = T.StructType([*EVAL_RUNS.fields, T.StructField(VALID, T.BooleanType()),
                                 T.StructField("upto", T.StringType())])
_COVERED_SCHEMA = T.StructType([T.StructField("batch", T.StringType())])
_STORE_SCHEMA = T.StructType([*EVAL_RUNS.fields, T.StructField(VALID, T.BooleanType()),
                              T.StructField("reason", T.StringType()), T.StructField("batch", T.StringType()),
                              T.StructField("kind", T.StringType())])


def _deliveries(spark: SparkSession, target_dir: str, kind: str) -> DataFrame | None:
    from pyspark.sql.utils import AnalysisException

    try:
        return spark.read.schema(_STORE_SCHEMA).parquet(f"{target_dir}/deliveries").where(F.col("kind") == kind)
    except AnalysisException:
        return None


def _batch_keys(df: DataFrame, column: str) -> list[str]:
    """The values of a partition column, from the file listing alone (no job runs)."""
    marker = f"/{column}="
    return sorted({f.split(marker, 1)[1].split("/", 1)[0] for f in df.inputFiles() if marker in f})


def _latest_snapshot(spark: SparkSession, target_dir: str) -> tuple[DataFrame, list[str]] | None:
    """The newest compacted snapshot and the batch keys it covers (one per merge), if any."""
    from pyspark.sql.utils import AnalysisException

    try:
        snaps = spark.read.schema(_SNAPSHOT_SCHEMA).parquet(f"{target_dir}/snapshot")
    except AnalysisException:
        return None
    versions = _batch_keys(snaps, "upto")
    if not versions:
        return None
    upto = versions[-1]
    covered = spark.read.schema(_COVERED_SCHEMA).parquet(f"{target_dir}/covered/upto={upto}")
    return snaps.where(F.col("upto") == upto).drop("upto"), [r["batch"] for r in covered.collect()]


def _store(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """Every delivery that decides the current table: the newest snapshot plus the merged
    batches it does not cover."""
    parts = []
    log = _deliveries(spark, target_dir, "log")
    snapshot = _latest_snapshot(spark, target_dir)
    if snapshot is not None:
        snap, covered = snapshot
        parts.append(snap.select(*COLUMNS, VALID))
        if log is not None:
            log = log.where(~F.col("batch").isin(covered))  # on the partition column: their files stay closed
    if log is not None:
        parts.append(log.select(*COLUMNS, VALID))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_quarantine(spark: SparkSession, target_dir: str) -> DataFrame:
    """Every invalid delivery merged into the store, with its reason and batch."""
    q = _deliveries(spark, target_dir, "quarantine")
    if q is None:
        return spark.createDataFrame([], T.StructType([*EVAL_RUNS.fields, T.StructField("reason", T.StringType())]))
    return q.select(*COLUMNS, "reason", "batch")


def read_current(spark: SparkSession, target_dir: str) -> DataFrame:
    """The target table: per run_id the latest merged delivery, absent when it is invalid.

    Deliveries of one run share received_at only when they are identical, so the pick is
    the same whatever order batches were merged in.
    """
    store = _store(spark, target_dir)
    if store is None:
        return spark.createDataFrame([], EVAL_RUNS)
    latest = latest_per_key(store, ["run_id"], [F.col("received_at").desc()])
    return latest.where(F.col(VALID)).select(*COLUMNS)


def compact(spark: SparkSession, target_dir: str) -> str:
    """Fold everything merged so far into a snapshot with one row per run_id, and return its
    path.

    The snapshot is written under ``snapshot/upto=<last batch key>``, and the keys of the
    batches it folds in under ``covered/upto=...``.  Later reads take the newest snapshot and
    only the batches it does not cover, so their cost no longer grows with every merge.
    Re-merging a covered batch changes nothing, and a batch merged during compaction is read
    from the log.  Earlier snapshots stay in place for readers that are still using them.
    """
    log = _deliveries(spark, target_dir, "log")
    if log is None:
        raise ValueError(f"nothing merged into {target_dir}")
    keys = _batch_keys(log, "batch")
    store = _store(spark, target_dir)
    latest = latest_per_key(store, ["run_id"], [F.col("received_at").desc()]).select(*COLUMNS, VALID)
    upto = keys[-1]
    covered = spark.createDataFrame([(k,) for k in keys], _COVERED_SCHEMA)
    snap_path = f"{target_dir}/snapshot/upto={upto}"
    write_table(latest, snap_path)
    write_table(covered, f"{target_dir}/covered/upto={upto}")
    return snap_path


def _arrival_day() -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))


def merge_batches(batches: list[tuple[str, DataFrame]], target_dir: str, parallel: int = 1) -> None:
    """Merge ``(batch_key, batch)`` pairs into the store, in list order.

    Merges commute (each writes only its own batch folders, and the store's read rule picks
    the latest delivery whatever the order), so with ``parallel > 1`` up to that many merges
    run as concurrent Spark jobs; they are still submitted in list order.
    """
    if parallel <= 1:
        for key, batch in batches:
            merge_batch(batch, target_dir, key)
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for fut in [pool.submit(merge_batch, batch, target_dir, key) for key, batch in batches]:
            fut.result()


def upsert_eval_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     parallel: int = 8) -> DataFrame:
    """Merge eval_runs batch by batch (one batch per UTC date of received_at, in date order)
    into a current-runs table keyed by run_id and return the target after the last batch.

    Up to ``parallel`` merges run at once.  The result is the same, but someone who reads the
    table meanwhile may see a day before an earlier one; ``parallel=1`` rules that out.

    The reports are first landed as daily arrival folders (``arrivals/day=...``, one pass
    over the table), as a daily feed would deliver them; each merge then reads only its own
    day's folder.
    """
    base = output_dir(spark, "upsert_eval_runs", out_dir)
    raw = read_table(spark, data_dir, "eval_runs")
    arrivals = f"{base}/arrivals"
    # Rebalancing gives each day a few files of a fair size, not one from every input task.
    write_table(raw.withColumn("day", _arrival_day()).hint("rebalance", "day"), arrivals, partition_by=["day"])
    landed = spark.read.schema(T.StructType([*EVAL_RUNS.fields, T.StructField("day", T.DateType())])).parquet(arrivals)
    # One value per calendar day with arrivals: a bounded list of batch keys.
    days = sorted(r[0] for r in landed.select("day").distinct().collect())
    target = f"{base}/target"
    batches = [(d.isoformat(), landed.where(F.col("day") == F.lit(d)).drop("day")) for d in days]
    merge_batches(batches, target, parallel)
    return read_current(spark, target)
