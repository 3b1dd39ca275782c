"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.graph import components
from scorekit.llm.store import Scratch
from scorekit.llm.words import Forest, runs_of, shingle_set

BANDS, ROWS = 40, 5
"""At similarity 0.75, two sets share none of 40 bands of 5 minima with a chance of 2 in
100,000; at 0.8 and more, of less than 1 in a million."""

ROUGH = 0.57
"""Signatures of truly similar texts (0.75) agree in fewer than this share of their 200
minima with a chance below 1 in 10 million."""

BLOCK = 192
"""Texts on each side of one comparison task's unit of work."""

FAR = 50
"""Of one bit per minimum, those of truly similar texts differ in more than this many of 200
with a chance below 1 in a million (25 are expected at similarity 0.75)."""

_SIGNATURE = "doc_id long, n_shingles long, set_id binary, minima binary, bits array<long>, bands array<long>"


def near_duplicates(
    docs: DataFrame, percent: int = 75, size: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least ``percent`` % alike.

    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest doc_id reachable over links, itself included) and ``kept``
    (true for the document that stands for its group).

    Words are runs without ASCII white space, with A-Z lower-cased.  Documents with fewer
    than ``size`` words have one shingle, the whole sequence.  NULL, empty and blank texts
    have none and link with nothing.  Rows with a repeated doc_id each get a row, and links
    of one hold for all.  A row without doc_id never names a group; it takes the component
    of documents with the same shingles, if there are any, and else NULL.

    1. Every text gets 200 minima under universal hash functions (``BANDS`` x ``ROWS``) and
       a digest of its exact shingle set.  Documents with equal sets become one class.
    2. Classes that agree on a band meet in its bucket.  Each member is compared with the
       bucket's smallest id by signature, which costs one row per member, not per pair.
    3. Members of a bucket that are still in different clusters are compared pairwise by
       signature, so no similar pair is lost because both differ from the smallest.  Most of
       these pairs are ruled out by a few bits while they are joined.
    4. Clusters are cut into blocks of bounded size.  Each pair of blocks is one unit of
       work, which compares full shingle sets and returns the links it needs to connect
       its members, at most one per member.
    5. Alternating large-star and small-star steps turn links into components.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = scratch.write(texts.mapInPandas(_signer(size), _SIGNATURE))
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min_by(F.struct("minima", "bits", "bands"), "doc_id").alias("s"), F.min("doc_id").alias("first_id"))
        .select("set_id", "first_id", "s.*")
    )
    classes = scratch.write(classes)

    bucket = Window.partitionBy("bucket")
    met = (
        classes.select("first_id", F.explode("bands").alias("bucket"))
        .withColumn("lead", F.min("first_id").over(bucket))
        .withColumn("n", F.count("*").over(bucket))
        .where("n > 1")
        .select("bucket", "first_id", "lead")
    )
    met = scratch.write(met)
    minima = classes.select("first_id", "minima")
    stars = _alike(met.where("first_id <> lead").select(F.col("lead").alias("a"), F.col("first_id").alias("b")).distinct(), minima)
    clusters = scratch.write(components(stars, scratch))

    placed = met.join(clusters.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "bucket", "first_id", F.coalesce("component", "first_id").alias("cluster")
    )
    spread = placed.groupBy("bucket").agg(F.min("cluster").alias("lo"), F.max("cluster").alias("hi")).where("lo < hi")
    split = placed.join(spread.select("bucket"), "bucket", "left_semi").join(classes.select("first_id", "bits"), "first_id")
    split = scratch.write(split)
    other = split.select("bucket", F.col("first_id").alias("b"), F.col("cluster").alias("cluster_b"), F.col("bits").alias("bits_b"))
    differ = " + ".join(f"bit_count(bits[{k}] ^ bits_b[{k}])" for k in range(4))
    crossing = (
        split.join(other, "bucket").where(f"cluster < cluster_b and {differ} <= {FAR}")
        .select(F.least("first_id", "b").alias("a"), F.greatest("first_id", "b").alias("b"))
        .distinct()
    )
    crossing = _alike(crossing, minima)

    units = scratch.write(_units(clusters, crossing))
    links = (
        texts.join(units.hint("shuffle_hash"), "doc_id")
        .repartition("unit")
        .sortWithinPartitions("unit")
        .mapInPandas(_confirmer(percent, size), "a long, b long")
    )
    groups = components(links, scratch)
    first = classes.select("set_id", "first_id").join(
        groups.withColumnRenamed("node", "first_id"), "first_id", "left"
    ).select("set_id", F.coalesce("component", "first_id").alias("group_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(first, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def _signer(size: int):
    """Minima, bands and set digest of each text."""

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw = np.random.default_rng(7)
        times = draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        plus = draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
        names = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles = shingle_set(text, size)
                if not len(shingles):
                    rows.append((doc_id, 0, b"", b"", [], []))
                    continue
                least = np.full(BANDS * ROWS, 2**64 - 1, dtype=np.uint64)
                for at in range(0, len(shingles), 2048):
                    values = np.multiply.outer(times, shingles[at : at + 2048])
                    values += plus[:, None]
                    np.minimum(least, values.min(axis=1), out=least)
                key = names.copy()
                for part in least.reshape(BANDS, ROWS).T:
                    key = (key ^ part) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(31)
                rows.append((
                    doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                    (least >> np.uint64(24)).astype(np.uint16).tobytes(),
                    np.packbits(np.pad((least >> np.uint64(40) & np.uint64(1)).astype(bool), (0, 256 - len(least)))).view(np.int64),
                    key.view(np.int64),
                ))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "minima", "bits", "bands"])
            yield out.astype({"doc_id": "Int64"})

    return sign


def _alike(pairs: DataFrame, minima: DataFrame) -> DataFrame:
    """Pairs (a, b) whose signatures agree in at least ``ROUGH`` of their minima."""

    def agree(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch[c]), dtype=np.uint16).reshape(len(batch), -1) for c in ("x", "y"))
                yield batch.loc[(x == y).mean(axis=1) >= ROUGH, ["a", "b"]]

    return (
        pairs.join(minima.select(F.col("first_id").alias("a"), F.col("minima").alias("x")), "a")
        .join(minima.select(F.col("first_id").alias("b"), F.col("minima").alias("y")), "b")
        .mapInPandas(agree, "a long, b long")
    )


def _units(clusters: DataFrame, crossing: DataFrame) -> DataFrame:
    """Spread clusters over units of work: (unit, side, doc_id).

    A cluster of n texts has ceil(n / BLOCK) blocks, and each pair of blocks is a unit.
    Within a unit, texts of side 0 are compared with those of side 1 (or with each other
    when there is only side 0).  Single pairs between clusters are units of their own.
    """
    members = clusters.select("component", F.col("node").alias("doc_id")).unionByName(
        clusters.select("component", F.col("component").alias("doc_id")).distinct()
    )
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    spread = (
        members.join(sizes, "component")
        .withColumn("own", own)
        .select("component", "doc_id", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .select(
            F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            "doc_id",
        )
    )
    pairs = crossing.select(
        F.xxhash64("a", "b", F.lit("pair")).alias("unit"),
        F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("a").alias("doc_id")), F.struct(F.lit(1).alias("side"), F.col("b").alias("doc_id")))).alias("m"),
    ).select("unit", "m.side", "m.doc_id")
    return spread.unionByName(pairs)


def _confirmer(percent: int, size: int):
    """Compare full shingle sets within each unit; return links that connect its members."""

    def confirm(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in runs_of(batches, "unit"):
            unit = unit.sort_values(["side", "doc_id"])
            ids, side = unit["doc_id"].to_numpy(), unit["side"].to_numpy()
            sets = [shingle_set(t, size) for t in unit["text"]]
            if min(map(len, sets)) == 0:  # repeated ids may bring a blank text
                full = [k for k, s in enumerate(sets) if len(s)]
                ids, side, sets = ids[full], side[full], [sets[k] for k in full]
            if len(sets) < 2:
                continue
            _, flat = np.unique(np.concatenate(sets), return_inverse=True)
            sizes = np.array([len(s) for s in sets])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            has = np.zeros(flat.max() + 1, dtype=np.int32)
            forest, first_other = Forest(len(sets)), int(np.searchsorted(side, 1))
            for i in range(first_other):
                j0 = first_other if first_other < len(sets) else i + 1
                if j0 >= len(sets):
                    break
                own = flat[starts[i] : starts[i] + sizes[i]]
                has[own] = 1
                shared = np.add.reduceat(has[flat[starts[j0] :]], starts[j0:] - starts[j0])
                has[own] = 0
                for j in np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[j0:] - shared)) + j0:
                    forest.join(i, int(j))
            root = forest.labels()
            away = np.flatnonzero(root != np.arange(len(root)))
            if len(away):
                yield pd.DataFrame({"a": ids[root[away]], "b": ids[away]})

    return confirm
