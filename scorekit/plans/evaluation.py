"""Jobs over evaluation reports (``eval_runs``): gates, profiles, leaderboards and audits.

Most jobs work on *current runs*: per run_id the delivery with the latest received_at.
Grouping by task uses the task key (NFKC, trimmed, lower-cased), since about one report in
a hundred spells its task with a different case, width or padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.functions import gates
from scorekit.functions.numbers import percent_int as percent_expr
from scorekit.functions.text import format_percent as percent_text
from scorekit.functions.text import report_line, with_text_key
from scorekit.operators import profile, ranking, scaling
from scorekit.operators.current import clean_current_runs, current_runs
from scorekit.operators.joins import join_small
from scorekit.operators.series import sequence_within
from scorekit.session import output_dir
from scorekit.sources.readers import nan_to_null, read_table
from scorekit.sources.sinks import read_back, write_table



def _acc():
    return F.col("accuracy")


def _lat():
    return F.col("latency_ms")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_runs")


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "models")


def _copied(df: DataFrame, *cols: str) -> DataFrame:
    """run_id, received_at and the given columns, accuracy with NaN shown as NULL."""
    return df.select("run_id", "received_at", *[
        F.nanvl(_acc(), F.lit(None).cast("double")).alias("accuracy") if c == "accuracy" else F.col(c)
        for c in cols
    ])


# ---------------------------------------------------------------- row-level jobs


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """eval_runs as a typed table, every row kept, NaN accuracy as NULL."""
    return nan_to_null(runs(spark, data_dir), ["accuracy"])


def filter_at_least(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Rows with accuracy at least ``threshold`` as stored; the filter reaches the scan."""
    return ranking.filter_at_least(runs(spark, data_dir), "accuracy", threshold)


def pass_flag(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    df = runs(spark, data_dir).withColumn("passed", gates.pass_flag(_acc(), threshold))
    return _copied(df, "accuracy", "passed")


def pass_status(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    df = runs(spark, data_dir).withColumn("status", gates.pass_status(_acc(), threshold))
    return _copied(df, "accuracy", "status")


def release_gate(spark: SparkSession, data_dir: str, min_accuracy: float = 0.85, max_latency: float = 100) -> DataFrame:
    df = runs(spark, data_dir).withColumn("decision", gates.release_gate(_acc(), _lat(), min_accuracy, max_latency))
    return _copied(df, "accuracy", "latency_ms", "decision")


def release_gate_strict(spark: SparkSession, data_dir: str, min_accuracy: float = 0.9,
                        max_latency: float = 300) -> DataFrame:
    df = runs(spark, data_dir).withColumn(
        "decision", gates.release_gate_strict(_acc(), _lat(), min_accuracy, max_latency))
    return _copied(df, "accuracy", "latency_ms", "decision")


def normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency min-max scaled with the table's own smallest and largest latency."""
    df = scaling.normalise(runs(spark, data_dir), "latency_ms", out="latency_norm")
    return df.select("run_id", "received_at", "latency_ms", "latency_norm")


def normalise_bounds(spark: SparkSession, data_dir: str, minimum: float = 50, maximum: float = 300) -> DataFrame:
    df = scaling.normalise_bounds(runs(spark, data_dir), "latency_ms", minimum, maximum, out="latency_scaled")
    return df.select("run_id", "received_at", "latency_ms", "latency_scaled")


def safe_divide(spark: SparkSession, data_dir: str, default: float = 0.0) -> DataFrame:
    df = scaling.safe_divide(runs(spark, data_dir), "n_correct", "n_examples", default, out="ratio")
    return df.select("run_id", "received_at", "n_correct", "n_examples", "ratio")


def percent_int(spark: SparkSession, data_dir: str) -> DataFrame:
    df = runs(spark, data_dir).withColumn("percent", percent_expr(_acc()))
    return _copied(df, "accuracy", "percent")


def scale(spark: SparkSession, data_dir: str, factor: float = 100) -> DataFrame:
    df = scaling.scale(runs(spark, data_dir), "accuracy", factor, out="scaled")
    return _copied(df, "accuracy", "scaled")


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    df = runs(spark, data_dir).withColumn("pct0", percent_text(_acc(), 0)).withColumn(
        "pct4", percent_text(_acc(), 4, sign_space=True))
    return _copied(df, "accuracy", "pct0", "pct4")


# ---------------------------------------------------------------- profiles

MEASURES = ["accuracy", "latency_ms", "checkpoint_epoch", "n_correct", "n_examples"]


def describe(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of the measure columns."""
    return profile.describe(runs(spark, data_dir), MEASURES, approx=approx)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(runs(spark, data_dir))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_info(runs(spark, data_dir))


def summarise_scores(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Per task (exact text): count, mean, minimum, maximum and count reaching ``threshold``."""
    cur = current_runs(runs(spark, data_dir))
    return profile.summarise_scores(cur, "accuracy", threshold, by=["task"])


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_runs(runs(spark, data_dir))
    return profile.score_stats(cur, "accuracy", by=["model_id"])


def _task_keyed(df: DataFrame) -> DataFrame:
    return with_text_key(df, "task", "task_key")


def daily_task_summary(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Per UTC day of ts and task key: runs, scored runs, mean/min/max and runs reaching 0.8."""
    cur = _task_keyed(clean_current_runs(runs(spark, data_dir)))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return cur.groupBy(day.alias("day"), "task_key").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count(_acc()).alias("n_scored"), F.avg(_acc()).alias("mean"),
        F.min(_acc()).alias("minimum"), F.max(_acc()).alias("maximum"),
        F.count_if(_acc() >= F.lit(threshold)).alias("above_threshold"),
    )


def model_accuracy_profile(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """Per model with a valid accuracy: n, mean, sample std, min, interpolated quartiles, max."""
    cur = clean_current_runs(runs(spark, data_dir)).where(_acc().isNotNull())
    stats = [
        F.count(_acc()).alias("n"), F.avg(_acc()).alias("mean"), F.stddev_samp(_acc()).alias("std"),
        F.min(_acc()).alias("min"), F.max(_acc()).alias("max"),
    ]
    if approx:
        rows = cur.groupBy("model_id").agg(*stats, profile.quantiles(_acc(), profile.QUARTILES, approx=True).alias("_q"))
    else:
        counts = profile.value_counts(cur, _acc(), ["model_id"])
        quartiles = profile.spread_quantiles(counts, profile.QUARTILES, ["model_id"]).withColumnRenamed("q", "_q")
        rows = cur.groupBy("model_id").agg(*stats).join(quartiles, "model_id")
    return rows.select("model_id", "n", "mean", "std", "min", F.col("_q")[0].alias("q25"),
             F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def latency_percentiles_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated p50, p90 and p99 of non-negative latency per task key."""
    cur = _task_keyed(clean_current_runs(runs(spark, data_dir), latency=True)).where(_lat().isNotNull())
    counts, q = profile.value_counts(cur, _lat(), ["task_key"]), profile.counted_quantiles((0.5, 0.9, 0.99))
    return counts.groupBy("task_key").agg(F.sum("n").alias("n"), q.alias("_q"), F.max("value").alias("max")).select(
        "task_key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max")


def approx_accuracy_quartiles_by_task(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Accuracy quartiles per task key from a mergeable quantile sketch (rank error ~ n/accuracy)."""
    cur = _task_keyed(clean_current_runs(runs(spark, data_dir))).where(_acc().isNotNull())
    q = F.percentile_approx(_acc(), [0.25, 0.5, 0.75], accuracy)
    return cur.groupBy("task_key").agg(F.count(_acc()).alias("n"), q.alias("_q")).select(
        "task_key", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def approx_latency_percentiles_by_model(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    cur = clean_current_runs(runs(spark, data_dir), latency=True).where(_lat().isNotNull())
    q = F.percentile_approx(_lat(), [0.5, 0.9, 0.99], accuracy)
    return cur.groupBy("model_id").agg(F.count(_lat()).alias("n"), q.alias("_q")).select(
        "model_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_models_per_task(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct models per task key estimated with HyperLogLog++ (relative std error ``rsd``)."""
    df = _task_keyed(runs(spark, data_dir))
    return df.groupBy("task_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("model_id", rsd).cast("double").alias("n_models_est"),
    )


# ---------------------------------------------------------------- rankings


def leaderboard(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Current runs with accuracy >= 0.8 and all their columns.  ``rank`` numbers them from 1,
    best first, ties by run_id.

    Only ids and accuracies are sorted.  The other columns, long notes among them, join the
    ranks where current runs were picked, so they are shuffled once.
    """
    cur = current_runs(runs(spark, data_dir))
    ranks = ranking.leaderboard(cur.select("run_id", "accuracy"), "accuracy", ["run_id"], threshold).select("run_id", "rank")
    return cur.join(ranks, "run_id").select("rank", *cur.columns)


def task_leaderboard_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    cur = _task_keyed(clean_current_runs(runs(spark, data_dir))).where(_acc().isNotNull())
    top = ranking.top_k_per_group(cur, ["task_key"], [_acc().desc(), F.col("run_id").asc()], k)
    return top.select("task_key", "rank", "run_id", "model_id", "accuracy", "latency_ms")


def best_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, its highest-accuracy current run (ties: earliest ts, then smallest run_id).

    An aggregate, not a window: each map task keeps one best row per model, so a model
    with a large share of runs costs no more than any other.
    """
    cur = clean_current_runs(runs(spark, data_dir)).where(_acc().isNotNull())
    order = F.struct(_acc(), -F.unix_micros("ts"), -F.col("run_id"))
    best = F.max_by(F.struct("run_id", "task", "accuracy", "latency_ms", "ts"), order)
    return cur.groupBy("model_id").agg(best.alias("b"), F.count(F.lit(1)).alias("n_scored")).select(
        "model_id", "b.run_id", "b.task", "b.accuracy", "b.latency_ms", "b.ts", "n_scored")


def model_run_counts_top20(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` models with most current runs, their share of all current runs, and names."""
    counts = current_runs(runs(spark, data_dir)).groupBy("model_id").agg(F.count(F.lit(1)).alias("n_runs"))
    total = counts.agg(F.sum("n_runs").alias("_total"))
    top = counts.orderBy(F.col("n_runs").desc(), F.col("model_id").asc()).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_runs").desc(), F.col("model_id").asc())))
    # ``top`` has at most k rows: it is broadcast to pick the registry names, and the k
    # names (a registry miss gives NULL) are joined back to it.
    names = models(spark, data_dir).select("model_id", "model_name").join(
        F.broadcast(top.select("model_id")), "model_id")
    out = top.join(F.broadcast(names), "model_id", "left").crossJoin(F.broadcast(total))
    return out.select("rank", "model_id", "model_name", "n_runs", (F.col("n_runs") / F.col("_total")).alias("share"))


def model_running_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, scored current runs numbered in (ts, run_id) order with the best accuracy so far."""
    cur = clean_current_runs(runs(spark, data_dir)).where(_acc().isNotNull())
    seq = sequence_within(cur.select("model_id", "run_id", "ts", "accuracy"), ["model_id"], "ts", ["run_id"],
                          running_max="accuracy")
    return seq.select("model_id", "seq", "run_id", "ts", "accuracy", "best_so_far")


def number_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, current runs numbered 1..n in (ts, run_id) order."""
    cur = current_runs(runs(spark, data_dir)).select("model_id", "run_id", "ts")
    return sequence_within(cur, ["model_id"], "ts", ["run_id"]).select("model_id", "run_id", "ts", "seq")


# ---------------------------------------------------------------- decisions


def _decisions(df: DataFrame) -> DataFrame:
    return df.withColumn("gate", gates.release_gate(_acc(), _lat())).withColumn(
        "strict_gate", gates.release_gate_strict(_acc(), _lat()))


def gate_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current runs per task key, gate ('standard', 'strict') and decision."""
    cur = _decisions(_task_keyed(clean_current_runs(runs(spark, data_dir), latency=True)))
    both = F.explode(F.array(
        F.struct(F.lit("standard").alias("gate"), F.col("gate").alias("decision")),
        F.struct(F.lit("strict").alias("gate"), F.col("strict_gate").alias("decision")),
    ))
    return cur.select("task_key", both.alias("g")).groupBy("task_key", "g.gate", "g.decision").agg(
        F.count(F.lit(1)).alias("n_runs"))


def latest_release_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, both gates' decisions for its latest current run (ts, then larger run_id)."""
    cur = clean_current_runs(runs(spark, data_dir), latency=True)
    latest = F.max_by(F.struct("run_id", "ts", "accuracy", "latency_ms"), F.struct(F.unix_micros("ts"), "run_id"))
    per_model = cur.groupBy("model_id").agg(latest.alias("r")).select(
        "model_id", "r.run_id", "r.ts", "r.accuracy", "r.latency_ms")
    return _decisions(per_model)


def release_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both gates and the pass status for every current run, written to a decision table."""
    cur = current_runs(runs(spark, data_dir))
    dec = _decisions(cur).withColumn("status", gates.pass_status(_acc(), 0.9)).select(
        "run_id", "accuracy", "latency_ms", "gate", "strict_gate", "status")
    path = write_table(dec, output_dir(spark, "release_decisions", out_dir))
    return read_back(spark, path, dec.schema)


def config_threshold_status(spark: SparkSession, data_dir: str, default: float = 0.9) -> DataFrame:
    """Pass or fail against the model's own configured threshold (``default`` where unknown)."""
    cur = current_runs(runs(spark, data_dir)).select("run_id", "model_id", "accuracy")
    thresholds = models(spark, data_dir).select("model_id", F.col("config.threshold").alias("_t"))
    joined = join_small(cur, thresholds, "model_id", "left")
    t = F.coalesce(F.col("_t"), F.lit(default))
    return joined.select("run_id", "model_id", "accuracy", t.alias("threshold"),
                         F.when(F.coalesce(_acc() >= t, F.lit(False)), "pass").otherwise("fail").alias("status"))


def pass_rate_by_model(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    cur = clean_current_runs(runs(spark, data_dir))
    per_model = cur.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count(_acc()).alias("n_scored"),
        F.count_if(_acc() >= F.lit(threshold)).alias("n_pass"))
    reg = models(spark, data_dir).select("model_id", "model_name", "family")
    joined = per_model.join(reg, "model_id", "left")
    rate = F.when(F.col("n_scored") > 0, F.col("n_pass") / F.col("n_scored"))
    return joined.select("model_id", "model_name", "family", "n_runs", "n_scored", "n_pass", rate.alias("pass_rate"))


def normalised_accuracy_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _task_keyed(clean_current_runs(runs(spark, data_dir)))
    normed = scaling.normalise(cur, "accuracy", by=["task_key"], out="norm")
    return normed.select("run_id", "task_key", "accuracy", "norm")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence per current run: model name, whole percentage and checkpoint epochs."""
    cur = current_runs(runs(spark, data_dir)).select("run_id", "model_id", "accuracy", "checkpoint_epoch")
    names = models(spark, data_dir).select("model_id", "model_name")
    joined = join_small(cur, names, "model_id", "left")
    return joined.select("run_id", report_line(F.col("model_name"), _acc(), F.col("checkpoint_epoch")).alias("line"))


# ---------------------------------------------------------------- audits


def accuracy_count_check(spark: SparkSession, data_dir: str, tolerance: float = 0.0005) -> DataFrame:
    """Current runs whose accuracy disagrees with n_correct / n_examples."""
    cur = current_runs(runs(spark, data_dir)).where(
        _acc().isNotNull() & F.col("n_correct").isNotNull() & (F.col("n_examples") > 0))
    ratio = F.col("n_correct").cast("double") / F.col("n_examples").cast("double")
    reason = F.when(F.col("n_correct") > F.col("n_examples"), "over_count").when(
        F.abs(_acc() - ratio) > F.lit(tolerance), "mismatch")
    return cur.select("run_id", "accuracy", "n_correct", "n_examples", ratio.alias("ratio"),
                      reason.alias("reason")).where(F.col("reason").isNotNull())


def late_report_audit(spark: SparkSession, data_dir: str, late_after_s: int = 86_400) -> DataFrame:
    """Per UTC day of evaluation: runs, runs first reported late, the largest delay, corrected runs.

    Distinct deliveries of a run have distinct received_at, so a run is corrected exactly
    when its earliest and latest received_at differ.
    """
    per_run = runs(spark, data_dir).groupBy("run_id").agg(
        F.min_by("ts", "received_at").alias("ts"), F.min("received_at").alias("first"),
        F.max("received_at").alias("last"))
    # Whole seconds, truncated toward zero.
    delay = ((F.unix_micros("first") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("long")
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return per_run.select(day.alias("day"), delay.alias("delay"), (F.col("first") < F.col("last")).alias("corr")) \
        .groupBy("day").agg(
            F.count(F.lit(1)).alias("n_runs"), F.count_if(F.col("delay") > late_after_s).alias("n_late"),
            F.max("delay").alias("max_delay_s"), F.count_if("corr").alias("n_corrected"))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with two or more distinct deliveries: first and latest accuracy and latency."""
    df = nan_to_null(runs(spark, data_dir), ["accuracy"])
    row = F.struct("received_at", "accuracy", "latency_ms")
    per_run = df.groupBy("run_id").agg(
        F.count_distinct("received_at").alias("n_versions"),
        F.min_by(row, "received_at").alias("f"), F.max_by(row, "received_at").alias("l"))
    return per_run.where(F.col("n_versions") >= 2).select(
        "run_id", "n_versions", F.col("f.received_at").alias("first_received"),
        F.col("l.received_at").alias("last_received"), F.col("f.accuracy").alias("first_accuracy"),
        F.col("l.accuracy").alias("last_accuracy"), F.col("f.latency_ms").alias("first_latency_ms"),
        F.col("l.latency_ms").alias("last_latency_ms"),
        (F.col("l.accuracy") - F.col("f.accuracy")).alias("accuracy_change"))


# ---------------------------------------------------------------- combined report


def experiment_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        threshold: float = 0.8) -> DataFrame:
    """Profile the current runs, write their leaderboard and missing counts, and flag every run.

    Side outputs under the output folder: ``profile`` (describe of accuracy, latency_ms and
    checkpoint_epoch), ``missing`` (missing cells per column), ``leaderboard`` (runs at
    ``threshold`` or better, best first) and ``flagged`` (every current run with ``pass``).
    The current runs are written once and every output reads them back.
    """
    base = output_dir(spark, "experiment_analysis", out_dir)
    cur_path = write_table(current_runs(runs(spark, data_dir)), f"{base}/current")
    cur = read_back(spark, cur_path)
    write_table(profile.describe(cur, ["accuracy", "latency_ms", "checkpoint_epoch"]), f"{base}/profile")
    write_table(profile.missing_counts(cur), f"{base}/missing")
    write_table(ranking.leaderboard(cur, "accuracy", ["run_id"], threshold), f"{base}/leaderboard")
    flagged = ranking.add_pass_flag(cur, "accuracy", threshold, out="pass").select(
        "run_id", "model_id", "task", "accuracy", "latency_ms", "checkpoint_epoch", "pass")
    path = write_table(flagged, f"{base}/flagged")
    return read_back(spark, path, flagged.schema)


# ---------------------------------------------------------------- trends


def accuracy_by_checkpoint_epoch(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Per task key and checkpoint epoch of the evaluated model: current runs, scored runs,
    mean accuracy and the share of scored runs reaching ``threshold`` (NULL when none is
    scored).  Shows how far training must go before a task's accuracy levels off."""
    cur = _task_keyed(clean_current_runs(runs(spark, data_dir)))
    per_epoch = cur.groupBy("task_key", "checkpoint_epoch").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count(_acc()).alias("n_scored"), F.avg(_acc()).alias("mean"),
        F.count_if(_acc() >= F.lit(threshold)).alias("_n_pass"))
    rate = F.when(F.col("n_scored") > 0, F.col("_n_pass") / F.col("n_scored"))
    return per_epoch.select("task_key", "checkpoint_epoch", "n_runs", "n_scored", "mean", rate.alias("pass_rate"))


def weekly_task_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task key and UTC week of ts (starting Monday): current runs, scored runs, mean
    accuracy, and its change from the task's previous week with runs (NULL for the first).

    The change is a window over the weekly rows of one task, a few dozen rows per task.
    """
    cur = _task_keyed(clean_current_runs(runs(spark, data_dir)))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    week = F.next_day(F.date_sub(day, 7), "Mon")
    weekly = cur.groupBy(week.alias("week_start"), "task_key").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count(_acc()).alias("n_scored"), F.avg(_acc()).alias("mean"))
    prev = F.lag("mean").over(Window.partitionBy("task_key").orderBy("week_start"))
    return weekly.select("week_start", "task_key", "n_runs", "n_scored", "mean", (F.col("mean") - prev).alias("change"))


def family_gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model family (NULL when the model or its family is unknown): current runs, and the
    share of them that ship under the standard and the strict release gate.

    Runs are counted per model first, so the registry is joined to one row per model.
    """
    cur = _decisions(clean_current_runs(runs(spark, data_dir), latency=True))
    per_model = cur.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("gate") == "ship it").alias("_ship"),
        F.count_if(F.col("strict_gate") == "ship it").alias("_ship_strict"))
    families = models(spark, data_dir).select("model_id", "family")
    joined = join_small(per_model, families, "model_id", "left")
    per_family = joined.groupBy("family").agg(
        F.sum("_n").alias("n_runs"), F.sum("_ship").alias("_ship"), F.sum("_ship_strict").alias("_strict"))
    return per_family.select(
        "family", F.col("n_runs").cast("long"), (F.col("_ship") / F.col("n_runs")).alias("ship_share"),
        (F.col("_strict") / F.col("n_runs")).alias("strict_ship_share"))


def latency_outliers(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Current runs slower than their task's interpolated ``q`` latency quantile (negative
    latency counts as missing), with that quantile.  The per-task quantiles are one
    aggregate, joined back behind a size check."""
    cur = _task_keyed(clean_current_runs(runs(spark, data_dir), latency=True)).where(_lat().isNotNull())
    counts = profile.value_counts(cur, _lat(), ["task_key"])
    limits = counts.groupBy("task_key").agg(profile.counted_quantiles((q,))[0].alias("limit"))
    joined = join_small(cur, limits, "task_key", "inner", small_is_derived=True, null_safe=True)
    return joined.where(_lat() > F.col("limit")).select(
        "run_id", "task_key", "model_id", "latency_ms", F.col("limit").alias("p99"))


def report_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task key: how late each run's first report arrived, in whole seconds after ts
    (truncated toward zero): run count, interpolated p50, p90 and p99, and the largest delay.

    A run's task and ts are those of its earliest delivery.
    """
    first = F.min_by(F.struct("task", "ts"), "received_at")
    per_run = runs(spark, data_dir).groupBy("run_id").agg(first.alias("f"), F.min("received_at").alias("first"))
    delays = per_run.select(
        F.col("f.task").alias("task"),
        ((F.unix_micros("first") - F.unix_micros(F.col("f.ts"))) / F.lit(1_000_000)).cast("long").alias("delay_s"))
    keyed = _task_keyed(delays)
    counts, q = profile.value_counts(keyed, F.col("delay_s"), ["task_key"]), profile.counted_quantiles((0.5, 0.9, 0.99))
    return counts.groupBy("task_key").agg(F.sum("n").alias("n_runs"), q.alias("_q"),
                                          F.max("value").alias("max_delay_s")).select(
        "task_key", "n_runs", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"), "max_delay_s")
