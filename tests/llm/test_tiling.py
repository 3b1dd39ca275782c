"""Greedy tiling of made-up word sequences against a search through all pairs of places."""

import random
import tracemalloc

import numpy as np
import pytest

from scorekit.llm import tiling
from scorekit.llm.words import run_hashes, word_hashes


def brute_force(item, text, run):
    """(words covered, tiles): mark the longest common passage of free words until none is left."""
    free_i, free_j, tiles = [True] * len(item), [True] * len(text), 0
    while True:
        best = (run - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and free_i[i + n] and free_j[j + n] and item[i + n] == text[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < run:
            return free_i.count(False), tiles
        free_i[i : i + n], free_j[j : j + n] = [False] * n, [False] * n
        tiles += 1


def tiled(item, text, run, at_once=1 << 20):
    seeds, runs = (run_hashes(word_hashes(words), run) for words in (item, text))
    places = np.argsort(seeds)
    return tiling.tile(*tiling.matches(seeds[places], places, runs, np.arange(len(runs)), run, at_once), run)


@pytest.mark.parametrize("letters", ["a", "ab", "abcd", "abcdefghijklmnop"])
def test_tiles_equal_brute_force(letters):
    rnd = random.Random(len(letters))
    for _ in range(40):
        item, text = (rnd.choices(letters, k=rnd.randint(0, 30)) for _ in range(2))
        cut = rnd.randint(0, len(item))
        text = rnd.choice([text, item[cut:] + text + item[:cut]])
        for run in (1, 3, 5):
            expected = brute_force(item, text, run)
            assert tiled(item, text, run) == tiled(item, text, run, at_once=7) == expected


def test_long_repetitive_texts_need_little_memory():
    tracemalloc.start()
    assert tiled(["la"] * 100, ["la"] * 300_000, 5) == (100, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
