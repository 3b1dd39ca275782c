"""Token ids as bit-packed tables: every id takes only the bits that the vocabulary needs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 16
"""A block is closed by the first document that brings it to this many ids."""

_BLOCKS = "shard int, block int, width int, n_ids long, doc_ids array<long>, ends array<long>, packed binary"

_PIECES_KEPT, _CHARACTERS_AT_ONCE = 800_000, 1 << 24


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Store ids in ``width`` bits each, lowest bit first."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of a block, without reading the others."""
    first = start * width // 8
    part = np.frombuffer(packed, dtype=np.uint8)[first : -(-stop * width // 8)]
    bits = np.unpackbits(part, bitorder="little")[start * width - 8 * first :][: (stop - start) * width]
    full = np.zeros((stop - start, 32), dtype=np.uint8)
    full[:, :width] = bits.reshape(-1, width)
    return np.packbits(full, axis=1, bitorder="little").view("<u4").ravel()


def write_token_ids(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode texts with a byte-level tokenizer and write their ids to ``path``, ordered by id.

    ``tokenizer_file`` is a tokenizer of the ``tokenizers`` library, at the same path on
    every executor.  No special tokens are added; ``end_id`` closes each document.  NULL and
    empty texts have only that.  Documents with the same id follow each other, ordered by
    a hash of their texts; those without an id come first.

    The table has one row per block, a run of whole documents: ``shard`` and ``block`` order
    the blocks, ``width`` is the number of bits per id, ``packed`` has the ids, ``ends`` the
    position in the block after each document of ``doc_ids``.  One document can be read
    without unpacking the others.  Spark's writer publishes only finished tasks, so lost
    executors leave no partial blocks.
    """
    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
        .mapInPandas(_packer(tokenizer_file, end_id), _BLOCKS)
        .write.parquet(path)
    )


def read_token_ids(
    spark: SparkSession, path: str, summary: Callable[[np.ndarray], int] | None = None, summary_name: str = "summary"
) -> DataFrame:
    """Read documents back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, or in their place ``summary`` of each document's ids, a long."""
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per written task
    starts = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    within = blocks.select("shard", "block", "n_ids").select(
        "shard", "block", (F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")).alias("block_start")
    )
    placed = within.join(starts, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("block_start"))
    column = f"{summary_name} long" if summary else "ids array<long>"

    def unpack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                ends = np.asarray(b.ends, dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack_ids(b.packed, b.width, 0, int(b.n_ids))
                parts = [ids[i:j] for i, j in zip(starts, ends, strict=True)]
                yield pd.DataFrame({
                    "doc_id": pd.array(b.doc_ids, dtype="Int64"), "start": starts + b.block_start, "n_tokens": ends - starts,
                    column.split()[0]: [summary(p) for p in parts] if summary else [p.astype(np.int64) for p in parts],
                })

    return blocks.join(placed, ["shard", "block"]).mapInPandas(unpack, f"doc_id long, start long, n_tokens long, {column}")


def split_pieces(texts: Iterable[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Cut texts into pieces that a byte-level tokenizer encodes independently of each other.

    Such a tokenizer never joins a space to a character before it that isn't white space, nor
    a comma or full stop to a letter before it.  Returns the pieces of all texts, and the
    position among them at which each text begins, with the end of the last.
    """
    column = pa.array(texts, type=pa.large_string())
    _, offsets, characters = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[: len(column) + 1]
    data = np.frombuffer(characters or b"", dtype=np.uint8)[: ends[-1]]
    cut = np.zeros(len(data) + 1, dtype=bool)
    at = np.flatnonzero(data[2:] == ord(" ")) + 2
    before = data[at - 1]
    # White space beyond ASCII has one of these bytes before its last; few other characters have.
    wide = (before >= 0x80) & np.isin(data[at - 2], [0xC2, 0x80, 0x81, 0x9A])
    cut[at[(before > ord(" ")) & ~wide]] = True
    at = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    cut[at[(data[at - 1] | 0x20) - ord("a") < 26]] = True
    cut[ends] = True
    edges = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), characters])
    return pieces, np.searchsorted(edges, ends)


class PieceCoder:
    """Encodes texts by their distinct pieces, remembering the ids of pieces as bytes."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest = max(self._tokenizer.get_vocab().values())
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        pieces, ends = split_pieces(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([p for p in distinct if p not in self._known])
        ids = [self._known[p] for p in distinct]
        if len(self._known) > _PIECES_KEPT:  # what these texts don't need is encoded again when it returns
            self._known = dict(zip(distinct, ids, strict=True))
        table = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, ids)]) // 4, np.frombuffer(b"".join(ids), dtype=np.uint32))
        found = table.take(coded.indices)
        ends, values = found.offsets.to_numpy()[ends], found.values.to_numpy()
        return [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _learn(self, pieces: list[str]) -> None:
        for k in range(0, len(pieces), 10_000):
            some = pieces[k : k + 10_000]
            encoded = self._tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, dtype=np.uint32).tobytes()
            ends = 4 * np.searchsorted(encoded.word_ids, np.arange(len(some) + 1))
            self._known.update((p, ids[a:b]) for p, a, b in zip(some, ends[:-1].tolist(), ends[1:].tolist(), strict=True))


@lru_cache(maxsize=1)
def piece_coder(tokenizer_file: str) -> PieceCoder:
    """The coder of this Python process, which outlives the task that made it."""
    return PieceCoder(tokenizer_file)


def _packer(tokenizer_file: str, end_id: int):
    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = piece_coder(tokenizer_file)
        width = max(coder.largest.bit_length(), int(end_id).bit_length(), 1)
        end, block, count = np.array([end_id], dtype=np.uint32), 0, 0
        doc_ids: list = []
        held: list[np.ndarray] = []
        ends: list[int] = []
        shard = 0

        def closed() -> pd.DataFrame:
            return pd.DataFrame([(shard, block, width, count, doc_ids, ends, pack_ids(np.concatenate(held), width))], columns=[c.split()[0] for c in _BLOCKS.split(", ")])

        for batch in (part for b in batches for _, part in b.groupby(b["text"].str.len().cumsum() // _CHARACTERS_AT_ONCE)):
            for doc_id, ids, shard in zip(batch["doc_id"], coder.encode(batch["text"]), batch["shard"], strict=True):
                ids = np.concatenate([ids, end])
                held.append(ids)
                count += len(ids)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ends.append(count)
                if count >= BLOCK_IDS:
                    yield closed()
                    block, count, doc_ids, held, ends = block + 1, 0, [], [], []
        if held:
            yield closed()

    return pack
