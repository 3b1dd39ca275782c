"""Phrases whose words stand together more often than chance, by dynamic itemset counting."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.store import Scratch
from scorekit.llm.words import run_hashes, word_hashes
from scorekit.operators.joins import join_small

SHARDS = 4
"""Parts of the corpus that are scanned in turn."""

FILTER_SIZE = 1 << 24
"""Bytes of the table that tells tasks which phrases are frequent; a power of two, 2^15 to 2^32."""

_BREAK = b"\xff"  # stands in no UTF-8 text
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * _BREAK)
_CHUNK = 4 << 20
_COUNTS = "key long, size int, start int, n long, seen int, lang string, phrase string"
_NEVER = 255


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language, ranked by how much more often than chance they occur.

    Words, pieces and frequent phrases are those of ``frequent_phrases``.  A phrase of 2 words
    or more that occurs ``a`` times is cut in two where that makes it least surprising: its
    ``score`` is the smallest floor(1000 a n / (l r)) over all cuts, where ``l`` and ``r`` count
    the parts, and ``n`` all words of the language.  Ties go to the shortest first part.  A
    phrase that never occurs outside a longer one is left out.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, by falling score, then falling ``a``,
    then phrase.
    """
    found = frequent_phrases(docs, least, longest, text_col=text_col, lang_col=lang_col)
    known = found.where("size > 0").select("lang", "phrase", F.col("n").alias("f"))
    longer = found.where("size > 2").withColumn("w", F.split("phrase", " "))
    ends = F.explode(F.array(F.expr("slice(w, 1, size - 1)"), F.expr("slice(w, 2, size - 1)")))
    # If any longer phrase is as frequent, so is one that has just one more word.
    around = longer.select("lang", "n", ends.alias("w")).groupBy("lang", F.array_join("w", " ").alias("phrase")).agg(F.max("n").alias("around"))
    own = found.where("size > 1").withColumnRenamed("n", "a").join(around, ["lang", "phrase"], "left").where("around is null or around < a")

    cuts = own.withColumn("w", F.split("phrase", " ")).select("lang", "phrase", "a", "w", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.expr("slice(w, 1, k)"), " ").alias("first"), F.array_join(F.expr("slice(w, k + 1, size - k)"), " ").alias("rest"))
    counted = parts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    counted = counted.join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    counted = join_small(counted, found.where("size = 0").select("lang", "n"), "lang", "inner")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "anlr"}  # their products pass 64 bits
    score = F.expr("(1000 * a_ * n_) div (l_ * r_)")
    scored = counted.withColumns({f"{c}_": wide[c] for c in wide}).select("lang", "phrase", "a", "n", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def frequent_phrases(
    docs: DataFrame, least: int = 100, longest: int = 5, shards: int = SHARDS, filter_size: int = FILTER_SIZE,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    Only A-Z are lower-cased.  Punctuation ``.,;:!?`` and line ends split texts into pieces,
    spaces and tabs split those into words, and phrases lie within a piece.  NULL texts are
    empty, a NULL language is ``und``, and repeated rows count each.  Returns ``lang``,
    ``size``, ``phrase`` (words joined by spaces) and ``n``; the row of size 0 has the number
    of all words of the language.

    The corpus is scanned shard by shard, round and round.  Words are counted from the start.
    A longer phrase is counted from the shard after both its parts, which lack its last or its
    first word, have turned out frequent, until it is frequent itself or has seen each shard
    once.  So all lengths are counted side by side, and hardly any rare phrase is.  A frequent
    phrase then completes one full round in which it is counted by its text.

    Tasks know frequent phrases by a table of ``filter_size`` bytes, whatever the size of the
    corpus.  It can take others for frequent, never the reverse; they cost time and drop out
    at the end.  A phrase that it takes for frequent before its parts is counted once those
    are known.  Between shards, only counts stay that are likely to matter: a phrase below
    ``least / (2 shards)`` a shard is forgotten, and if it comes back, it counts as if it had
    just missed that.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = scratch.write(texts.withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int")), "shard")
    since, slack = np.full(filter_size, _NEVER, dtype=np.uint8), least // (2 * shards)
    tables, step, end = [], 0, shards
    while step < end:
        every = texts.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(_counter(since, step, shards, longest), _COUNTS)
        if tables:
            every = every.unionByName(tables[-1].where(F.col("phrase").isNull() & (F.col("n") < least)).withColumn("seen", F.lit(1)))
        missed = F.when(F.col("phrase").isNull() & (F.max("seen") == 0), slack * (step - F.col("start"))).otherwise(0)
        total = every.groupBy("key", "size", "start", "lang", "phrase").agg((F.sum("n") + missed).alias("n"))
        passed = step + 1 - F.col("start")  # shards that have counted the phrase
        matters = (F.col("n") >= least) | (F.col("n") >= slack * passed) & (passed < shards)
        tables.append(scratch.write(total.where(F.col("phrase").isNotNull() | matters)))
        if _mark(tables[-1].where(F.col("phrase").isNull() & (F.col("n") >= least)), since, step):
            end = step + 1 + shards
        step += 1
    named = reduce(DataFrame.unionByName, [t.where("phrase is not null").select("lang", "size", "phrase", "n") for t in tables])
    found = scratch.write(named.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0)))
    scratch.drop(texts, *tables)
    return found


def _mark(frequent: DataFrame, since: np.ndarray, step: int) -> bool:
    """Note the phrases found frequent in a step; returns whether there are any.

    Each has two places in the table.  Spark gathers them as bitmaps of 32,768 bits, so the
    driver gets an eighth of the table's size at most.
    """
    last = len(since) - 1
    places = F.array(F.col("key").bitwiseAND(last) + 1, F.shiftrightunsigned("key", 32).bitwiseAND(last) + 1)
    spread = frequent.select(F.explode(places).alias("place"))
    maps = spread.groupBy(F.bitmap_bucket_number("place")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect()
    for part, bits in maps:
        own = since[(part - 1) << 15 : part << 15]
        new = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little")[: len(own)].astype(bool)
        own[new & (own == _NEVER)] = step
    return bool(maps)


def _when(since: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The step in which each phrase was found frequent, or ``_NEVER``."""
    last = np.uint64(len(since) - 1)
    return np.maximum(since[keys & last], since[keys >> np.uint64(32) & last]).astype(np.int16)


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of some texts in one language, with a ``_BREAK`` between pieces."""
    for batch in batches:
        for lang, part in batch.to_pandas().groupby("lang", sort=False):
            data, start = "\n".join(part["text"]).encode("utf-8", "surrogatepass").translate(_PLAIN), 0
            while start < len(data):
                stop = data.find(_BREAK, start + _CHUNK)
                stop = len(data) if stop < 0 else stop
                words = data[start:stop].replace(_BREAK, b" \xff ").split()
                if words:
                    yield lang, words
                start = stop


def _counter(since: np.ndarray, step: int, shards: int, longest: int):
    """Counts what is due in a step: by key, or by text what is known to be frequent."""
    packed = zlib.compress(since.tobytes(), 1)  # mostly empty, so a fraction of its size

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
        stop = word_hashes([_BREAK])[0]
        for lang, words in _pieces(batches):
            hashes = word_hashes(words)
            at = np.flatnonzero(hashes != stop)  # where phrases begin
            keys, start = run_hashes(hashes[at] ^ word_hashes([lang.encode()]), 1), np.zeros(len(at), dtype=np.int16)
            if step < shards:
                yield _rows(0, n=[len(at)], lang=lang, phrase=[""])
            for size in range(1, longest + 1):
                found = np.maximum(_when(since, keys), start - 1)  # clashes may show a phrase before its parts
                now = np.flatnonzero((found == _NEVER) & (start <= step) & (step < start + shards))
                if len(now):
                    unique, first, n = np.unique(keys[now], return_index=True, return_counts=True)
                    yield _rows(size, n, key=unique.view(np.int64), start=start[now][first])
                now = np.flatnonzero((found != _NEVER) & (step <= found + shards))
                if len(now):
                    _, first, n = np.unique(keys[now], return_index=True, return_counts=True)
                    yield _rows(size, n, lang=lang, phrase=[b" ".join(words[i : i + size]).decode("utf-8", "surrogatepass") for i in at[now[first]]])
                known = np.flatnonzero(found != _NEVER)
                both = known[:-1][(np.diff(known) == 1) & (np.diff(at[known]) == 1)]  # two parts, one word apart
                if size == longest or not len(both):
                    break
                start = np.maximum(found[both], found[both + 1]) + 1
                keys, at = run_hashes(np.stack([keys[both], hashes[at[both] + size]]).T.ravel(), 2)[::2], at[both]

    return count


def _rows(size: int, n, key=None, start=None, lang: str | None = None, phrase: list | None = None) -> pa.RecordBatch:
    k = len(n)
    numbers = [np.zeros(k) if key is None else key, np.full(k, size), np.zeros(k) if start is None else start, n, np.zeros(k)]
    columns = [pa.array(np.asarray(x).astype(t)) for x, t in zip(numbers, ("i8", "i4", "i4", "i8", "i4"), strict=True)]
    texts = [pa.array([lang] * k), pa.array(phrase)] if phrase else [pa.nulls(k, pa.string())] * 2
    return pa.RecordBatch.from_arrays([*columns, *texts], [c.split()[0] for c in _COUNTS.split(", ")])
