"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from scorekit.llm import minhash
from scorekit.llm.graph import components
from scorekit.llm.minhash import near_duplicates
from scorekit.llm.store import Scratch

SCHEMA = "doc_id long, text string, set_id string, bucket long"


def brute_force(rows, percent=75, size=5):
    """(n_shingles, component) per document, by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets[doc_id] = runs or ({tuple(words)} if words else set())
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), find(d)) for d in ids}


def made_up_texts(seed=3):
    """Invented texts: families of edited copies, exact copies, short and blank texts."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdefghij", k=4))
    texts = []
    for family in range(12):
        base = [word() for _ in range(rnd.choice([3, 5, 9, 60, 150, 400]))]
        for _ in range(rnd.choice([1, 2, 5, 40])):
            copy = list(base)
            for _ in range(rnd.randrange(0, max(1, len(base) // 25) + 1)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "One two", "one TWO", "one two\x0bthree", "Éa b c d e", "éa b c d e", texts[0], "x " * 30000]
    rnd.shuffle(texts)
    return [(10 + 3 * k, t) for k, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(d, t, "clash", 1) for d, t in rows], SCHEMA)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    expected = brute_force(rows)
    assert {d: (r.n_shingles, r.component_id) for d, r in got.items()} == expected
    assert all(r.kept == (d == r.component_id) for d, r in got.items())


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", "", 1), (4, "a b c", "", 1), (4, "a b c", "", 1), (2, None, "", 1)], SCHEMA)
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 1, 4, False), (4, 1, 4, True), (4, 1, 4, True), (2, 0, 2, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5), (None, 3), (260, 199), (259, 260)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()}
    assert {k: v for k, v in got.items() if 100 < k <= 140} == {i: 100 for i in range(101, 141)}
    assert {k: v for k, v in got.items() if k >= 199} == {k: 7 for k in range(199, 261)}
    assert 5 not in got and 3 not in got


def test_one_large_group_is_split_into_units(spark):
    base = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(base[: k % 190] + [f"x{k}"] + base[k % 190 + 1 :])) for k in range(900)]
    docs = spark.createDataFrame([(d, t, "", 0) for d, t in rows], SCHEMA)
    assert near_duplicates(docs).agg(F.countDistinct("component_id"), F.sum("n_shingles")).first() == (1, 900 * 196)


def test_groups_of_many_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 3)
    rows = made_up_texts(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame([(d, t, "", 1) for d, t in rows], SCHEMA)).collect()}
    assert got == brute_force(rows)
