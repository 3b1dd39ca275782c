"""Byte-pair encoding of whole partitions at a time, and decoding."""

from __future__ import annotations

import heapq
import json
import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_CONTROL = re.compile("[\x1c-\x1f]")
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
_WORDS_KEPT = 250_000
_TEXTS_AT_ONCE = 4_096
_NONE = np.empty(0, dtype=np.int32)
_ENCODED = "doc_id long, ids array<int>"


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text; returns one row per row: ``doc_id`` and ``ids`` (array<int>).

    ``tokenizer_file`` is a JSON tokenizer of the ``tokenizers`` library, at the same path
    on every executor, whose model is BPE with word ends and whose texts are lower-cased
    and split at white space.  Special tokens written in a text are recognised, none are
    added.  NULL and empty texts have no ids.
    """
    return _texts(docs, id_col, text_col).mapInArrow(_encoder(tokenizer_file), _ENCODED)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text that the tokenizer gives for each row's ``ids``, special
    tokens included.  A tokenizer without a decoder gives its tokens with a space between."""
    schema = encoded.select("doc_id", "ids").schema.add("decoded", "string")
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(tokenizer_file), schema)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one step: ``doc_id``, ``ids`` and ``decoded``.

    Each task needs one Python process instead of two, and its ids leave that process once.
    """
    encode, decode = _encoder(tokenizer_file), _decoder(tokenizer_file)
    return _texts(docs, id_col, text_col).mapInArrow(lambda batches: decode(encode(batches)), f"{_ENCODED}, decoded string")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))


def _encoder(tokenizer_file: str):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(tokenizer_file)
        for batch in (b[k : k + _TEXTS_AT_ONCE] for b in batches for k in range(0, len(b), _TEXTS_AT_ONCE)):
            pa.default_memory_pool().release_unused()  # what earlier batches and tasks left in this process
            ids = coder.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)])
            for a, b in _slices(ends):
                part = pa.array(np.concatenate([_NONE, *ids[a:b]]), type=pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(ends[a : b + 1] - ends[a], type=pa.int32()), part)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], lists], ["doc_id", "ids"])

    return encode


def _decoder(tokenizer_file: str):
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _tokens(tokenizer_file)
        for batch in batches:
            flat, ends = batch.column("ids").flatten().to_numpy(), batch.column("ids").offsets.to_numpy()
            ends = ends - ends[0]
            for a, b in _slices(ends):
                texts = [" ".join(table[flat[i:j]]) for i, j in zip(ends[a:b], ends[a + 1 : b + 1], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch[a:b].columns, pa.array(texts, type=pa.string())], ["doc_id", "ids", "decoded"])

    return decode


@lru_cache(maxsize=1)
def _tokens(tokenizer_file: str) -> np.ndarray:
    """The text of every token, by its id."""
    spec = _spec(tokenizer_file)
    tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return np.array([tokens.get(i, "") for i in range(max(tokens) + 1)], dtype=object)


@lru_cache(maxsize=1)
def word_coder(tokenizer_file: str) -> WordCoder:
    """The coder of this Python process, which outlives the task that made it."""
    return WordCoder(tokenizer_file)


class WordCoder:
    """Encodes lists of texts, remembering the ids of words it has seen as bytes."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        spec = _spec(tokenizer_file)
        library = Tokenizer.from_file(tokenizer_file)
        self._normalise, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_at = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        self._pairs = PairIndex(spec["model"])
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self._known) > _WORDS_KEPT:  # they are encoded again when they return
            self._known.clear()
        new: set[str] = set()
        for text in texts:
            new.update(w for w in _split(text) if w not in self._known)
        self._learn(list(new))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, _split(t))), dtype=np.int32) for t in texts]

    def _learn(self, words: list[str]) -> None:
        units = list({u for w in words for u in self._parts(w) if isinstance(u, str)})
        ids = dict(zip(units, self._pairs.encode(units), strict=True))
        for word in words:
            self._known[word] = b"".join(ids[u] if isinstance(u, str) else u.to_bytes(4, sys.byteorder) for u in self._parts(word))

    def _parts(self, word: str) -> list[str | int]:
        """Units that merges stay within, in the tokenizer's byte alphabet; ids of special tokens."""
        if self._special_at and "<" in word and self._special_at.search(word):
            return [u for p in self._special_at.split(word) if p for u in ([self._special[p]] if p in self._special else self._parts(p))]
        if word.isascii() and word.isprintable():
            return _ASCII_WORDS.findall(word.lower())
        return [u for u, _ in self._split(self._normalise(word))]


class PairIndex:
    """BPE merges applied to many words at once.

    The index maps each adjacent pair of symbols, by its merge rank, to all positions where
    it occurs in any of the words.  Ranks that occur are taken in ascending order.  A merge
    changes all its positions together, and the pairs that this creates are filed under
    their own ranks.
    """

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._size = max(vocab.values()) + 1
        self._left = np.array([vocab[a] for a, _ in merges])
        self._right = np.array([vocab[b] for _, b in merges])
        self._merged = np.array([vocab[a + b] for a, b in merges])
        keys = self._left * self._size + self._right
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        letters = [t for t in vocab if len(t) == 1]
        self._inner = np.full(max(map(ord, letters)) + 1, -1)
        self._last = self._inner.copy()
        for letter in letters:
            self._inner[ord(letter)], self._last[ord(letter)] = vocab[letter], vocab[letter + suffix]

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; -1 for pairs that don't merge."""
        key = a * self._size + b
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._order[at], -1)

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, 32 bits each."""
        if not words:
            return []
        ends = np.cumsum([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        symbol = self._inner[letters]
        symbol[ends - 1] = self._last[letters[ends - 1]]
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        after[ends - 1] = -1
        before[np.concatenate([[0], ends[:-1]])] = -1

        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file(at: np.ndarray) -> None:
            ranks = self._ranks(symbol[at], symbol[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, part in zip(ranks[np.concatenate([[0], cuts])].tolist(), np.split(at, cuts), strict=True):
                if rank not in where:
                    where[rank] = []
                    heapq.heappush(active, rank)
                where[rank].append(part)

        file(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            at = np.unique(np.concatenate(where.pop(rank)))
            at = at[(symbol[at] == self._left[rank]) & (after[at] >= 0)]
            at = at[symbol[after[at]] == self._right[rank]]
            if self._left[rank] == self._right[rank]:
                at = _leftmost(at, after)
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbol[at], symbol[gone], after[at] = self._merged[rank], -1, following
            inner = following >= 0
            before[following[inner]] = at[inner]
            previous = before[at]
            file(np.concatenate([previous[previous >= 0], at[inner]]))
        alive = symbol >= 0
        kept = [0, *(4 * np.cumsum(alive)[ends - 1]).tolist()]
        ids = symbol[alive].astype(np.int32).tobytes()
        return [ids[a:b] for a, b in zip(kept[:-1], kept[1:], strict=True)]


def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs in runs like "aaa", every other one from the left."""
    chosen: list[int] = []
    taken = -1
    for k in at.tolist():
        if k != taken:
            chosen.append(k)
            taken = int(after[k])
    return np.array(chosen, dtype=at.dtype)


def _split(text: str) -> list[str]:
    """Words between white space, to which the control characters 1C to 1F don't belong."""
    return [w for w in _SPACE.split(text) if w] if _CONTROL.search(text) else text.split()


def _slices(ends: np.ndarray, most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most`` ids each, or one row."""
    a = 0
    while a < len(ends) - 1:
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + most, side="right")) - 1)
        yield a, b
        a = b


def _spec(tokenizer_file: str) -> dict:
    with open(tokenizer_file, encoding="utf-8") as f:
        return json.load(f)
