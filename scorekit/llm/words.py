"""Word splitting and hashing shared by the text operators, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION = str.maketrans({c: " " for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"})


def ascii_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with only A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def plain_words(text: str | None) -> list[str]:
    """Lower-cased words without ASCII punctuation."""
    return text.lower().translate(_PUNCTUATION).split() if text else []


def word_hashes(words: list) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for every run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + n]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's ``size``-word shingles.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes = word_hashes(ascii_words(text))
    if not len(hashes):
        return hashes
    return np.unique(run_hashes(hashes, min(size, len(hashes))))


def runs_of(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Consecutive rows with the same ``key``, from batches of rows sorted by it."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        cuts = np.flatnonzero(batch[key].to_numpy()[1:] != batch[key].to_numpy()[:-1]) + 1
        edges = [0, *cuts.tolist(), len(batch)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a == b:
                continue
            part = batch.iloc[a:b]
            if held and held[-1][key].iloc[0] != part[key].iloc[0]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


class Forest:
    """Union-find over the positions 0 to n-1; every root is the smallest of its group."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return int(i)

    def join(self, i: int, j: int) -> None:
        a, b = self.find(i), self.find(j)
        self.root[max(a, b)] = min(a, b)

    def labels(self) -> np.ndarray:
        """The root of every position."""
        root = self.root
        while (root[root] != root).any():
            root = root[root]
        self.root = root
        return root
