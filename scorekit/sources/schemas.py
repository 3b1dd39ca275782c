"""Declared schemas of the evaluation tables.

Jobs read with these schemas instead of inferring them, and reject files whose own
schema disagrees, so a changed upstream writer fails loudly instead of producing NULLs.
"""

from pyspark.sql import types as T

MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("input_shape", T.StructType([
        T.StructField("height", T.LongType()),
        T.StructField("width", T.LongType()),
        T.StructField("channels", T.LongType()),
    ])),
    T.StructField("config", T.StructType([
        T.StructField("optimizer", T.StringType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ])),
    T.StructField("class_labels", T.ArrayType(T.StringType())),
    T.StructField("registered_at", T.TimestampType()),
])

EVAL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("checkpoint_epoch", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("n_correct", T.LongType()),
    T.StructField("n_examples", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

EPOCH_SCORES = T.StructType([
    T.StructField("train_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

METRIC_TEXT = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

SCORE_GRID = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("suite", T.StringType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("vals", T.ArrayType(T.LongType())),
    T.StructField("recorded_at", T.TimestampType()),
])

RUN_CHECKPOINTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("train_id", T.LongType()),
    T.StructField("epoch", T.LongType()),
])

EXAMPLE_RESULTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("example_id", T.LongType()),
    T.StructField("true_label", T.StringType()),
    T.StructField("predicted_label", T.StringType()),
])

SCHEMAS = {
    "models": MODELS,
    "eval_runs": EVAL_RUNS,
    "epoch_scores": EPOCH_SCORES,
    "metric_text": METRIC_TEXT,
    "score_grid": SCORE_GRID,
    "run_checkpoints": RUN_CHECKPOINTS,
    "example_results": EXAMPLE_RESULTS,
}
