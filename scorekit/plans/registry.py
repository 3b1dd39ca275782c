"""Jobs over the model registry (``models``) and its links to the other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.text import with_text_key
from scorekit.operators.current import clean_current_runs
from scorekit.operators.nested import array_length as length_of
from scorekit.operators.nested import explode_distinct, label_set
from scorekit.operators.nested import lookup as lookup_key
from scorekit.sources.readers import read_table


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "models")


def array_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_of(models(spark, data_dir), "features", out="n_features").select("model_id", "n_features")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (family, label) pairs over all models' class labels, labels as exact text."""
    return explode_distinct(models(spark, data_dir), "class_labels", by=["family"], out="label")


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models declaring each feature name (a name repeated in one list counts once)."""
    m = models(spark, data_dir).select(F.explode(F.array_distinct("features")).alias("feature"))
    return m.where(F.col("feature").isNotNull()).groupBy("feature").agg(F.count(F.lit(1)).alias("n_models"))


def lookup(spark: SparkSession, data_dir: str, key: str = "threshold") -> DataFrame:
    return lookup_key(models(spark, data_dir), "config", key).select("model_id", key)


def pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: a record (name, family, threshold), the input shape as a list, the label set."""
    m = models(spark, data_dir)
    info = F.struct(F.col("model_name").alias("name"), F.col("family"), F.col("config.threshold").alias("threshold"))
    s = F.col("input_shape")
    shape = F.when(s.isNotNull(), F.array(s["height"], s["width"], s["channels"]))
    return m.select("model_id", info.alias("info"), shape.alias("shape"), label_set(F.col("class_labels")).alias("label_set"))


def model_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name keys (NFKC, trimmed, lower-cased) held by two or more registry ids."""
    m = models(spark, data_dir).where(F.col("model_name").isNotNull())
    keyed = with_text_key(m.select("model_name", "model_id"), "model_name", "name_key")
    agg = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("n_models"),
                                         F.array_sort(F.collect_list("model_id")).alias("model_ids"))
    return agg.where(F.col("n_models") >= 2)


def _counts_by_model(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("model_id").agg(F.count(F.lit(1)).alias(name))


def model_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered model with its evaluation, training and score-matrix activity.

    Each activity table is reduced to one row per model before any join.
    """
    m = models(spark, data_dir).select("model_id", "model_name", "family")
    cur = clean_current_runs(read_table(spark, data_dir, "eval_runs"))
    evals = cur.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_eval_runs"), F.max("accuracy").alias("best_accuracy"))
    train = read_table(spark, data_dir, "epoch_scores").select("model_id", "train_id").distinct() \
        .groupBy("model_id").agg(F.count(F.lit(1)).alias("n_train_runs"))
    grid = _counts_by_model(read_table(spark, data_dir, "score_grid"), "n_grid_rows")
    out = m.join(evals, "model_id", "left").join(train, "model_id", "left").join(grid, "model_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("model_id", "model_name", "family", F.coalesce("n_eval_runs", zero).alias("n_eval_runs"),
                      "best_accuracy", F.coalesce("n_train_runs", zero).alias("n_train_runs"),
                      F.coalesce("n_grid_rows", zero).alias("n_grid_rows"))


def orphan_model_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referencing table: rows, rows whose model_id is not registered, and such ids.

    Each table is first counted per model_id, so the anti-join sees one row per id.
    """
    registered = models(spark, data_dir).select("model_id").distinct()
    parts = []
    for name in ("eval_runs", "epoch_scores", "score_grid"):
        per_id = _counts_by_model(read_table(spark, data_dir, name), "_n")
        tagged = per_id.join(registered.withColumn("_known", F.lit(True)), "model_id", "left")
        parts.append(tagged.agg(
            F.lit(name).alias("source_table"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_orphan_rows"),
            F.count_if(F.col("_known").isNull()).alias("n_orphan_ids"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
