"""Benchmark passages in texts, found as tiles of common words even if reordered."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm.store import Scratch
from scorekit.llm.words import plain_words, run_hashes, word_hashes

SLICE_CHARS = 32_000_000
"""Benchmark text that is held in each task at once; a larger benchmark is taken in slices."""

LEAKS = "array<struct<item_id:long,coverage:double,tiles:int>>"


def leak_columns(
    benchmark: DataFrame, text: Column, least: float = 0.75, run: int = 5, id_col: str = "item_id", text_col: str = "text"
) -> list[Callable[[], Column]]:
    """Makers of columns that list the benchmark items contained in ``text``, one per slice.

    An item is contained if tiles cover at least the share ``least`` of its words.  A tile
    is a run of at least ``run`` words that both texts have, and no word belongs to two
    tiles, so passages count even if their parts are reordered or interrupted.  Words are
    lower-cased and without ASCII punctuation.  Items of fewer than ``run`` words can't be
    told from chance and match nothing, as do NULL and empty texts.  Repeated items are each
    listed.  An empty benchmark gives no columns.

    The benchmark's size is measured first.  A slice of about ``SLICE_CHARS`` is read when its
    column is made, and sent to the tasks; documents are neither shuffled nor joined.  Whoever
    uses one column up before making the next holds one slice at a time.
    """
    items = benchmark.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = -(-chars // SLICE_CHARS)

    def column(k: int) -> Column:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).orderBy("item_id", "text").collect()
        return _finder([tuple(r) for r in part], least, run)(text)

    return [partial(column, k) for k in range(slices)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id``, ``item_id``,
    ``coverage`` (share of the item's words in tiles) and ``tiles`` (their number).

    See ``leak_columns`` for what counts and for ``options``.  Repeated rows each give theirs.
    With several benchmark slices, the leaks of each are written before the next is read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    slices = leak_columns(benchmark, F.col("text"), **options) or [lambda: F.array().cast(LEAKS)]
    leaks = lambda found: texts.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")
    if len(slices) == 1:
        return leaks(slices[0]())
    scratch = Scratch(docs.sparkSession, "leaks")
    return reduce(DataFrame.unionByName, [scratch.write(leaks(found())) for found in slices])


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    With several benchmark slices, what each leaves is written before the next is read.
    """
    slices = leak_columns(benchmark, F.col(text_col), **options)
    if len(slices) == 1:
        return docs.where(F.size(slices[0]()) == 0)
    scratch = Scratch(docs.sparkSession, "leaks")
    for found in slices:
        before, docs = docs, scratch.write(docs.where(F.size(found()) == 0))
        scratch.drop(before)
    return docs


def _finder(items: list[tuple], least: float, run: int):
    """A function of texts that compares them with the items they share seeds with."""

    @F.pandas_udf(LEAKS)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashed = [word_hashes(plain_words(t)) for _, t in items]
        sizes = np.array([len(h) for h in hashed], dtype=np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1  # items lie in a row, with a gap after each
        runs_of_items = [run_hashes(h, run) for h in hashed]
        seeds = np.concatenate([np.empty(0, dtype=np.uint64), *runs_of_items])
        places = np.concatenate([np.empty(0, dtype=np.int64), *(s + np.arange(len(r)) for s, r in zip(starts, runs_of_items, strict=True))])
        order = np.argsort(seeds)
        seeds, places = seeds[order], places[order]
        shift = np.uint64(64 - max(20, len(seeds).bit_length() + 2))
        rare = np.zeros(1 << 64 - int(shift), dtype=bool)  # most runs of a text are ruled out by a few bits
        rare[seeds >> shift] = True

        def of(text: str | None) -> list[dict]:
            runs = run_hashes(word_hashes(plain_words(text)), run)
            at = np.flatnonzero(rare[runs >> shift])
            i, j, size = matches(seeds, places, runs[at], at, run)
            item = np.searchsorted(starts, i, side="right") - 1
            order = np.argsort(item, kind="stable")
            out = []
            for part in np.split(order, np.flatnonzero(np.diff(item[order])) + 1) if len(order) else ():
                k = item[part[0]]
                if size[part].sum() < least * sizes[k]:
                    continue
                covered, tiles = tile(i[part], j[part], size[part], run)
                if covered >= least * sizes[k]:
                    out.append({"item_id": items[k][0], "coverage": covered / int(sizes[k]), "tiles": tiles})
            return out

        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype=object)

    return leaks


def matches(
    seeds: np.ndarray, places: np.ndarray, runs: np.ndarray, at: np.ndarray, run: int, at_once: int = 1 << 20
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal common passages of two texts: first word in each, and number of words.

    ``seeds`` are the sorted hashes of one text's runs of ``run`` words and ``places`` where
    they start; ``runs`` and ``at`` are those of the other.  Texts that repeat themselves
    share very many pairs of places, so about ``at_once`` of them are held at a time, until
    those that continue each other are one passage.
    """
    low = np.searchsorted(seeds, runs, side="left")
    often = np.searchsorted(seeds, runs, side="right") - low
    low, often, at = low[often > 0], often[often > 0], at[often > 0]
    portion = np.cumsum(often) // at_once
    found = [(np.empty(0, dtype=np.int64),) * 3]
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(portion)) + 1):
        n = often[part]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        i = places[np.repeat(low[part], n) + within]
        found.append(_continued(np.repeat(at[part], n) - i, i, i + 1))
    diagonal, first, stop = _continued(*map(np.concatenate, zip(*found, strict=True)))
    return first, first + diagonal, stop - first + run - 1


def _continued(diagonal: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges that follow each other without a gap on the same diagonal."""
    order = np.lexsort((first, diagonal))
    diagonal, first, stop = diagonal[order], first[order], stop[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (diagonal[1:] != diagonal[:-1]) | (first[1:] != stop[:-1])
    return diagonal[new], first[new], stop[np.roll(new, -1)]


def tile(i: np.ndarray, j: np.ndarray, size: np.ndarray, run: int) -> tuple[int, int]:
    """Greedy string tiling of two texts: (words covered, number of tiles).

    Their common passages start at words ``i`` and ``j``.  The longest becomes a tile, the
    first of them if several are as long.  Its words are cut out of all others, of which
    parts of at least ``run`` words stay, until none is left.
    """
    covered = tiles = 0
    while len(size):
        longest = np.flatnonzero(size == size.max())
        best = longest[np.lexsort((j[longest], i[longest]))[0]]
        tile_i, tile_j, n = i[best], j[best], size[best]
        covered, tiles = covered + int(n), tiles + 1
        i, j, size = _without(i, j, size, tile_i - i, n, run)
        i, j, size = _without(i, j, size, tile_j - j, n, run)
    return covered, tiles


def _without(i: np.ndarray, j: np.ndarray, size: np.ndarray, start: np.ndarray, n: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What is left of passages before and after the ``n`` words from their word ``start`` on."""
    before, after = np.clip(start, 0, size), np.clip(start + n, 0, size)
    i, j, size = np.concatenate([i, i + after]), np.concatenate([j, j + after]), np.concatenate([before, size - after])
    long = size >= run
    return i[long], j[long], size[long]
