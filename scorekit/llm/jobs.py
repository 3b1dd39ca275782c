"""Jobs over whole tables of a text corpus, one function of ``(spark, data_dir)`` per job.

``data_dir`` holds ``documents.parquet``, ``labels.parquet``, ``benchmark.parquet``,
``pages.parquet`` and ``embeddings.parquet``.  Tokenizer files are taken from
``tokenizer_dir``, by default the folder that the environment variable ``TOKENIZER_DIR``
names; it must be at the same path on every executor.
"""

from __future__ import annotations

import os
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm import bpe, covertree, licenses, minhash, packing, phrases, quality, tiling, token_counts, toxicity, urls, warc, whitening
from scorekit.llm.store import Scratch
from scorekit.session import output_dir

SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
"""Sites with their subdomains, and paths that start alike; the longest rule decides."""

GOOD, TOXIC = 0.3, 0.7
"""Scores from which a text counts as good or as toxic."""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's fold for testing classifiers, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in documents: doc_id, passage, license and its likeness."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids bit-packed to ``out_dir`` and check them by reading
    back: doc_id, start, n_tokens and the checksum of its ids as unsigned 32-bit integers."""
    path = output_dir(spark, "token_ids", out_dir)
    packing.write_token_ids(_table(spark, data_dir, "documents"), path, _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    return packing.read_token_ids(spark, path, lambda ids: crc32(ids.astype("<u4").tobytes()), "ids_crc32")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item: doc_id, item_id, coverage, tiles."""
    return tiling.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens and digests of ids and decoded text."""
    return _bpe_digests(_table(spark, data_dir, "documents"), tokenizer_dir)


def _bpe_digests(docs: DataFrame, tokenizer_dir: str | None, *more: str) -> DataFrame:
    file = _tokenizer(tokenizer_dir, "word_bpe_49k.json")
    return bpe.encode_and_decode(docs, file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for testing."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train_quality(docs, _table(spark, data_dir, "labels"), fold(5) != 0)
    return _scores(docs, fold(5) == 0, model.column(F.col("text")), GOOD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for testing."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, data_dir, "labels"), fold(3) != 1)
    return _scores(docs, fold(3) == 1, model.column(F.col("text")), TOXIC)


def _scores(docs: DataFrame, held_out: Column, score: Column, least: float) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the site rules, else by words that mark spam."""
    rules = [urls.site_rule(*r) for r in SITE_RULES] + [urls.word_rule(w) for w in urls.SPAM_WORDS]
    return urls.judge_urls(_table(spark, data_dir, "pages"), rules)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Exact token counts of every document, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return covertree.near_vectors(_table(spark, data_dir, "embeddings"))


def web_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every page to web archives in ``out_dir`` and read them back: page_id, payload_bytes,
    payload_digest, record_type and, for repeated payloads, refers_to, the page that has it."""
    path = output_dir(spark, "web_archive", out_dir)
    warc.write_warc(_table(spark, data_dir, "pages"), path)

    def page(uri: str) -> Column:
        return F.substring_index(uri, ":", -1).try_cast("long")

    return warc.read_warc(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """The first principal components of every embedding, scaled to unit variance: one row per
    vector and component, with the component's share of the variance.  ``deviation`` is NULL
    where it passes 64 bits, and ``whitened`` where the vectors don't differ."""
    vectors = _table(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(vectors, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.element_at(F.array(*[F.lit(e) for e in model.explained]), F.col("component"))
    return (
        model.apply(vectors).select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "w"))
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "w")
        .select("vec_id", "component", "n", "deviation", F.when(explained > 0, F.col("w")).alias("whitened"), explained.alias("explained"),
                F.lit(model.identity_error(vectors)).alias("identity_error"))
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most above chance."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that don't count as toxic.  A NULL or empty text stays."""
    model = toxicity.train_toxicity(docs, _table(spark, data_dir, "labels"), fold(3) != 1)
    return docs.where(model.column(F.col("text")) < TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that count as good.  A NULL or empty text is judged by its structure."""
    model = quality.train_quality(docs, _table(spark, data_dir, "labels"), fold(5) != 0)
    return docs.where(model.column(F.col("text")) >= GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest doc_id.

    Rows count one by one, also if they share a doc_id or have none.  Their keys are written
    with them, as numbering them again could give others.
    """
    key = "_".join(["row", *docs.columns])  # longer than any column's name
    keyed = Scratch(spark, "rows").write(docs.withColumn(key, F.monotonically_increasing_id()))
    groups = minhash.near_duplicates(keyed, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))
    kept = groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(first.alias("first")).select(f"first.{key}")
    return keyed.join(kept, key, "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    return tiling.without_leaks(docs, _table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The remaining documents as token ``ids`` to train on, after the columns of ``bpe_round_trip``."""
    return _bpe_digests(docs, tokenizer_dir, "ids")
