"""Training of classifiers on bounded samples of labelled texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_labelled(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int, featurise: Callable, schema: str,
    fit: Callable[[pd.DataFrame], Any], id_col: str = "doc_id", text_col: str = "text",
) -> Any:
    """The model that ``fit`` makes from at most ``limit`` labelled documents, in a fixed order.

    ``learn`` says which rows of ``labels`` may be learned from.  The sample is drawn by a hash
    of the id, so it's the same in each run.  ``featurise`` turns a text into the columns of
    ``schema``, beside the label ``y``.  As the sample is bounded, one task holds it for
    ``fit``; only the model reaches the driver.
    """
    chosen = (
        labels.where(learn & F.col(label).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "y")
        .limit(limit)
    )
    names = [c.split()[0] for c in schema.split(", ")]

    def features(batches):
        for batch in batches:
            rows = [featurise(t) for t in batch["text"]]
            yield pd.concat([batch[["doc_id", "y"]].reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    joined = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "y", "text")

    def train(batches):
        parts = [b for b in batches if len(b)]
        sample = pd.concat(parts) if parts else pd.DataFrame(columns=["doc_id", "y", *names])
        yield pd.DataFrame({"model": [pickle.dumps(fit(sample.sort_values("doc_id", kind="stable", ignore_index=True)))]})

    sample = joined.mapInPandas(features, f"doc_id long, y int, {schema}").repartition(1)
    models = sample.mapInPandas(train, "model binary").collect()
    return pickle.loads(models[0]["model"] if models else next(train([]))["model"][0])
