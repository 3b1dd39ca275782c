"""Jobs over logged training curves (``epoch_scores``).

A curve is one training run's points: epochs >= 1, the latest logged line per epoch, NaN
scores dropped.  The points are hash-partitioned by train_id once; the dedupe window, the
gain window and the per-run aggregates all reuse that partitioning.  A training run has a
bounded number of epochs, so per-run windows stay small even for a model with many runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.numbers import truncate_int as truncate_expr
from scorekit.operators.current import curve_points, latest_per_key
from scorekit.operators.joins import join_small
from scorekit.operators.series import learning_curve as gains
from scorekit.operators.series import plateau_epoch as plateau_of
from scorekit.operators.series import score_by_epoch as scores_map
from scorekit.session import output_dir
from scorekit.sources.readers import read_table
from scorekit.sources.schemas import EPOCH_SCORES
from scorekit.sources.sinks import read_back, write_report as store, write_table

TOLERANCE = 0.02


def epoch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epoch_scores")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve_points(epoch_scores(spark, data_dir))


def write_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every epoch_scores row in a report folder (replacing earlier output) and read it back."""
    return store(epoch_scores(spark, data_dir), output_dir(spark, "epoch_report", out_dir))


def truncate_int(spark: SparkSession, data_dir: str) -> DataFrame:
    df = epoch_scores(spark, data_dir)
    return df.select("train_id", "epoch", "logged_at", "loss", truncate_expr(F.col("loss")).alias("loss_int"))


def score_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    m = scores_map(points(spark, data_dir), "epoch", "score", ["train_id"])
    return m.select("train_id", "scores", F.size("scores").alias("n_points"))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return gains(points(spark, data_dir), "epoch", "score", ["train_id"]).select("train_id", "epoch", "score", "gain")


def plateaus(pts: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per training run: train_id, model_id, n_points and plateau."""
    curve = gains(pts, "epoch", "score", ["train_id"])
    extra = [F.first("model_id").alias("model_id"), F.count(F.lit(1)).alias("n_points")]
    return plateau_of(curve, "epoch", "gain", ["train_id"], tolerance, extra=extra)


def plateau_epoch(spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE) -> DataFrame:
    return plateaus(points(spark, data_dir), tolerance).select("train_id", "model_id", "plateau")


def accuracy_curve_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          tolerance: float = TOLERANCE) -> DataFrame:
    """Curve points with gains and each run's plateau epoch, written to a report folder.

    Writes ``points`` (one row per point, with plateau_epoch) and ``plateaus`` (one row per
    run) under the output folder; returns the points read back.
    """
    base = output_dir(spark, "accuracy_curve_report", out_dir)
    curve = gains(points(spark, data_dir), "epoch", "score", ["train_id"])
    curve_path = write_table(curve, f"{base}/curve")
    curve = read_back(spark, curve_path)
    per_run = plateau_of(curve, "epoch", "gain", ["train_id"], tolerance).withColumnRenamed("plateau", "plateau_epoch")
    write_table(per_run, f"{base}/plateaus")
    report = curve.join(read_back(spark, f"{base}/plateaus"), "train_id").select(
        "train_id", "model_id", "epoch", "score", "gain", "plateau_epoch")
    path = write_table(report, f"{base}/points")
    return read_back(spark, path, report.schema)


def best_vs_final_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the best score and its earliest epoch, the final epoch and its score, and the drop."""
    pts = points(spark, data_dir)
    per_run = pts.groupBy("train_id").agg(
        F.first("model_id").alias("model_id"),
        F.max_by(F.struct("score", "epoch"), F.struct(F.col("score"), -F.col("epoch"))).alias("b"),
        F.max_by(F.struct("epoch", "score"), "epoch").alias("f"))
    return per_run.select(
        "train_id", "model_id", F.col("b.epoch").alias("best_epoch"), F.col("b.score").alias("best_score"),
        F.col("f.epoch").alias("final_epoch"), F.col("f.score").alias("final_score"),
        (F.col("b.score") - F.col("f.score")).alias("drop"))


def epochs_to_target(spark: SparkSession, data_dir: str, target: float = 0.8) -> DataFrame:
    """Per run, the first epoch whose score reaches ``target`` and that score."""
    pts = points(spark, data_dir)
    hit = F.min(F.when(F.col("score") >= F.lit(target), F.struct("epoch", "score")))
    per_run = pts.groupBy("train_id").agg(
        F.first("model_id").alias("model_id"), F.count(F.lit(1)).alias("n_points"), hit.alias("h"))
    return per_run.select("train_id", "model_id", "n_points", F.col("h.epoch").alias("first_epoch"),
                          F.col("h.score").alias("score_at_target"))


def plateau_by_family(spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Training runs per model family and plateau epoch."""
    per_run = plateaus(points(spark, data_dir), tolerance)
    families = read_table(spark, data_dir, "models").select("model_id", "family")
    joined = join_small(per_run, families, "model_id", "left")
    return joined.groupBy("family", "plateau").agg(F.count(F.lit(1)).alias("n_runs"))


def curve_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training run: lines, identical repeats, conflicting re-logs, bad epochs, NaN scores, gaps.

    All three aggregation levels (distinct rows, epochs, runs) are keyed by train_id and run
    on one hash partitioning by train_id.
    """
    df = epoch_scores(spark, data_dir).repartition("train_id")
    # groupBy treats NaN as equal to NaN and NULL as equal to NULL, as identical rows need.
    distinct = df.groupBy(*EPOCH_SCORES.fieldNames()).agg(F.count(F.lit(1)).alias("_c"))
    per_epoch = distinct.groupBy("train_id", "epoch").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_c").alias("_lines"),
        F.count_if(F.isnan("score")).alias("_nan"))
    good = F.col("epoch") >= 1
    per_run = per_epoch.groupBy("train_id").agg(
        F.sum("_lines").alias("n_lines"),
        F.sum(F.col("_lines") - F.col("_versions")).alias("n_repeats"),
        F.count_if(good & (F.col("_versions") >= 2)).alias("n_relogged"),
        F.coalesce(F.sum(F.when(~good, F.col("_lines"))), F.lit(0)).alias("n_bad_epoch"),
        F.sum("_nan").alias("n_nan"),
        F.max(F.when(good, F.col("epoch"))).alias("max_epoch"),
        F.count_if(good).alias("_epochs"))
    return per_run.select(
        "train_id", F.col("n_lines").cast("long"), F.col("n_repeats").cast("long"), "n_relogged",
        F.col("n_bad_epoch").cast("long"), "n_nan", "max_epoch",
        F.coalesce(F.col("max_epoch") - F.col("_epochs"), F.lit(0)).cast("long").alias("n_gaps"))


def ingest_epoch_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean curves: epoch < 1 to quarantine, one row per (train_id, epoch), NaN score as NULL.

    Writes ``quarantine`` and ``curves`` under the output folder, replacing earlier output,
    so rerunning on the same input gives the same table.
    """
    base = output_dir(spark, "ingest_epoch_scores", out_dir)
    raw = epoch_scores(spark, data_dir)
    write_table(raw.where(F.col("epoch") < 1).withColumn("reason", F.lit("epoch below 1")), f"{base}/quarantine")
    kept = latest_per_key(raw.where(F.col("epoch") >= 1), ["train_id", "epoch"], [F.col("logged_at").desc()])
    kept = kept.withColumn("score", F.nanvl("score", F.lit(None).cast("double"))).select(*EPOCH_SCORES.fieldNames())
    path = write_table(kept, f"{base}/curves")
    return read_back(spark, path, kept.schema)


def final_accuracy_forecast(spark: SparkSession, data_dir: str, early_epochs: int = 5) -> DataFrame:
    """Forecast each run's final (plateau) score from its first ``early_epochs`` points.

    The early points are fitted by least squares to ``score = a + b / epoch``, a curve that
    rises and levels off; its limit ``a`` is the forecast, kept within [0, 1] and never
    below the best early score.  With fewer than two early points the forecast is the last
    early score.  ``actual_best`` (the best score over the whole curve) and ``abs_error``
    make the forecast checkable on held-out epochs.  All sums are one aggregate per run.
    A run without early points has no forecast.
    """
    pts = points(spark, data_dir)
    early = F.col("epoch") <= early_epochs
    x, y = F.when(early, F.lit(1.0) / F.col("epoch").cast("double")), F.when(early, F.col("score"))
    fit = pts.groupBy("train_id").agg(
        F.first("model_id").alias("model_id"), F.max("score").alias("actual_best"), F.count(F.lit(1)).alias("n_points"),
        F.count_if(early).alias("n_early"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.max(y).alias("early_best"),
        F.max_by(y, F.when(early, F.col("epoch"))).alias("early_last"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    limit = F.col("my") - slope * F.col("mx")
    raw = F.when((F.col("n_early") >= 2) & slope.isNotNull(), limit).otherwise(F.col("early_last"))
    forecast = F.when(F.col("n_early") > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("early_best"), raw)))
    return fit.withColumn("forecast", forecast).select("train_id", "model_id", "n_points", "n_early", "early_best", "forecast", "actual_best",
                      F.abs(F.col("forecast") - F.col("actual_best")).alias("abs_error"))


def _finite_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(spark, data_dir).where(F.abs("score") < F.lit(float("inf")))


def early_stopping_savings(spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE, patience: int = 3) -> DataFrame:
    """Per training run, what stopping early would have saved and cost.

    Training stops after ``patience`` points in a row that don't beat the last mark by at
    least ``tolerance``; a point that does is the next mark.  The first point is a mark.
    Returns the epoch of the stop (the last one if training never stops), the epochs saved,
    the best score until then and how much the whole curve's best lies above it.
    """
    curve = F.array_sort(F.collect_list(F.struct("epoch", "score")))
    runs = _finite_points(spark, data_dir).groupBy("train_id").agg(F.first("model_id").alias("model_id"), F.max("score").alias("best"), curve.alias("curve"))
    never = F.lit(float("-inf"))
    start = F.struct(never.alias("mark"), F.lit(0).alias("misses"), F.lit(None).cast("long").alias("stop"), never.alias("kept"))

    def step(seen, point):
        beats = point["score"] - seen["mark"] >= F.lit(tolerance)
        misses = F.when(beats, 0).otherwise(seen["misses"] + 1)
        after = F.struct(
            F.when(beats, point["score"]).otherwise(seen["mark"]).alias("mark"), misses.alias("misses"),
            F.when(misses == patience, point["epoch"]).alias("stop"), F.greatest(seen["kept"], point["score"]).alias("kept"))
        return F.when(seen["stop"].isNotNull(), seen).otherwise(after)

    last = F.element_at("curve", -1)["epoch"]
    return runs.withColumn("end", F.aggregate("curve", start, step)).select(
        "train_id", "model_id", F.coalesce("end.stop", last).alias("stop_epoch"), (last - F.coalesce("end.stop", last)).alias("saved_epochs"),
        F.col("end.kept").alias("kept_score"), (F.col("best") - F.col("end.kept")).alias("lost_score"))


def training_settings_report(spark: SparkSession, data_dir: str, target: float = 0.8) -> DataFrame:
    """Per model family, optimizer and power of ten of the learning rate: models, training
    runs, the mean of the runs' best scores and the runs that reached ``target``.

    What the registry doesn't know is NULL.  Runs are added up per model before the registry
    is joined.
    """
    best = _finite_points(spark, data_dir).groupBy("train_id").agg(F.first("model_id").alias("model_id"), F.max("score").alias("best"))
    per_model = best.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), F.sum("best").alias("total"), F.count_if(F.col("best") >= target).alias("reached"))
    rate = F.col("config.learning_rate")
    rate = F.when((rate > 0) & (rate < F.lit(float("inf"))), rate)
    near = F.floor(F.log10(rate)).cast("int")  # rounding may put it one off
    power = F.coalesce(*[F.when(F.concat(F.lit("1e"), near + k).try_cast("double") <= rate, near + k) for k in (1, 0, -1)])
    settings = read_table(spark, data_dir, "models").select("model_id", "family", "config.optimizer", power.alias("lr_exponent"))
    return join_small(per_model, settings, "model_id", "left").groupBy("family", "optimizer", "lr_exponent").agg(
        F.count(F.lit(1)).alias("n_models"), F.sum("n").alias("n_runs"), (F.sum("total") / F.sum("n")).alias("mean_best"), F.sum("reached").alias("n_reached"))
