"""Jobs over logged metric text (``metric_text``): lenient and strict parsing, failures,
quarantine and reconciliation with the reported accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.numbers import integer_value, is_integer, is_number, number_value
from scorekit.functions.numbers import to_float as to_float_expr
from scorekit.operators.current import current_runs, latest_per_key, valid_accuracy
from scorekit.session import output_dir
from scorekit.sources.readers import read_table
from scorekit.sources.sinks import read_back, write_table



def _text():
    return F.col("value_text")


def metric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_text")


def to_float(spark: SparkSession, data_dir: str, default: float = 0.0) -> DataFrame:
    """Every line's value as a double; text that is not a number gets ``default``."""
    return metric_text(spark, data_dir).select("line_id", "metric", "value_text",
                                               to_float_expr(_text(), default).alias("value"))


def _split(df: DataFrame, ok, value, quarantine_dir: str | None, spark: SparkSession, job: str,
           reason: str = "not a number") -> DataFrame:
    """Write lines failing ``ok`` to a quarantine folder and return the parsed others."""
    good = ok | _text().isNull()
    bad = df.where(~good).select("line_id", "run_id", "metric", "value_text",
                                 F.lit(reason).alias("reason"))
    write_table(bad, output_dir(spark, f"{job}_quarantine", quarantine_dir))
    return df.where(good).withColumn("value", value)


def parse_float(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """accuracy and f1 lines parsed strictly; lines that are not numbers go to quarantine."""
    df = metric_text(spark, data_dir).where(F.col("metric").isin("accuracy", "f1"))
    out = _split(df, is_number(_text()), number_value(_text()), quarantine_dir, spark, "parse_float")
    return out.select("line_id", "run_id", "metric", "value")


def parse_int(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """epochs lines parsed strictly as 64-bit integers; other text goes to quarantine."""
    df = metric_text(spark, data_dir).where(F.col("metric") == "epochs")
    out = _split(df, is_integer(_text()), integer_value(_text()), quarantine_dir, spark, "parse_int",
                 "not a 64-bit whole number")
    return out.select("line_id", "run_id", "value")


def metric_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric name: all lines, NULL text, text that is not a number, NaN, and the rest."""
    df = metric_text(spark, data_dir)
    num = is_number(_text())
    nan = num & F.isnan(number_value(_text()))
    return df.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(_text().isNull()).alias("n_null"),
        F.count_if(~num).alias("n_bad"), F.count_if(nan).alias("n_nan"),
        F.count_if(num & ~nan).alias("n_ok"))


def metric_text_cleaning(spark: SparkSession, data_dir: str, default: float = 0.0) -> DataFrame:
    """One value per (run_id, metric): the latest line (ties: larger line_id), parsed leniently."""
    df = metric_text(spark, data_dir)
    latest = latest_per_key(df, ["run_id", "metric"], [F.col("logged_at").desc(), F.col("line_id").desc()])
    return latest.select("run_id", "metric", "line_id", "value_text", to_float_expr(_text(), default).alias("value"))


def logged_vs_reported_accuracy(spark: SparkSession, data_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Current runs whose reported accuracy differs by more than ``tolerance`` from the latest
    accuracy their metric log wrote as a (non-NaN) number."""
    lines = metric_text(spark, data_dir).where((F.col("metric") == "accuracy") & is_number(_text()))
    lines = lines.withColumn("logged", number_value(_text())).where(~F.isnan("logged"))
    latest = latest_per_key(lines, ["run_id"], [F.col("logged_at").desc(), F.col("line_id").desc()])
    cur = current_runs(read_table(spark, data_dir, "eval_runs")).where(F.col("accuracy").isNotNull())
    joined = cur.select("run_id", "accuracy").join(latest.select("run_id", "line_id", "logged"), "run_id")
    diff = F.abs(F.col("accuracy") - F.col("logged"))
    return joined.select("run_id", "accuracy", "line_id", "logged", diff.alias("diff")).where(F.col("diff") > tolerance)


def repair_missing_accuracy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a table of current runs in which a missing or invalid accuracy is recovered.

    The first source that gives a value in [0, 1] counts: the accuracy as ``reported``, taken
    as a ``percent``, from the ``counts`` of examples, or the latest valid one of the metric
    ``log``; else the value is NULL and its source ``none``.
    """
    cur = current_runs(read_table(spark, data_dir, "eval_runs")).select("run_id", "accuracy", "n_correct", "n_examples")
    lines = metric_text(spark, data_dir).where(F.col("metric") == "accuracy").select("run_id", "logged_at", "line_id", valid_accuracy(number_value(_text())).alias("logged"))
    logged = lines.where("logged is not null").groupBy("run_id").agg(F.max_by("logged", F.struct("logged_at", "line_id")).alias("logged"))
    share = F.when(F.col("n_examples") > 0, F.col("n_correct") / F.col("n_examples"))
    values = {"reported": F.col("accuracy"), "percent": F.col("accuracy") / 100, "counts": share, "log": F.col("logged")}
    found = F.coalesce(*[F.when(valid_accuracy(v).isNotNull(), F.struct(v.alias("accuracy"), F.lit(k).alias("source"))) for k, v in values.items()])
    repaired = cur.join(logged, "run_id", "left").withColumn("found", found).select("run_id", "found.accuracy", F.coalesce("found.source", F.lit("none")).alias("source"))
    path = write_table(repaired, output_dir(spark, "repaired_accuracy", out_dir))
    return read_back(spark, path, repaired.schema)


#: The metric names the evaluation log writes, in the column order of the wide table.
METRICS = ["accuracy", "f1", "latency_ms", "epochs", "throughput"]


def run_metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run with each metric's latest logged value as a column.

    Per run and metric, the line with the latest logged_at (ties: larger line_id) among
    those whose text is a number other than NaN; NULL where a run logged no such line for a
    metric.  The pivot names its values, so Spark runs no extra job to find them.
    """
    lines = metric_text(spark, data_dir).where(is_number(_text())).withColumn("v", number_value(_text()))
    lines = lines.where(~F.isnan("v"))
    latest = F.max_by("v", F.struct("logged_at", "line_id"))
    return lines.groupBy("run_id").pivot("metric", METRICS).agg(latest).select("run_id", *METRICS)
