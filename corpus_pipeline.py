"""Turn raw documents into an encoded training corpus.

Each stage reads what the one before it kept.  Its result is written to the shared
checkpoint folder and read back, so a lost executor costs one stage's tasks at most.  Only the
last result stays there.
"""

from pyspark.sql import DataFrame, SparkSession

from scorekit.llm import jobs
from scorekit.llm.store import Scratch

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("quality", jobs.drop_poor),
    ("near_duplicates", jobs.drop_copies),
    ("decontamination", jobs.drop_leaks),
    ("encoding", jobs.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the last one's result."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, scratch.write(stage(spark, docs, sf_dir))
        scratch.drop(before)
    return docs
