"""Frequent phrases and collocations against counting every phrase."""

import random
import re
from collections import Counter

import pytest

from scorekit.llm.phrases import collocations, frequent_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, size int, n long"


def made_up_texts():
    """Invented texts: common words, fixed phrases of several lengths, and odd characters."""
    rnd = random.Random(8)
    words = [*"abcdefghij", "Éa", "x\x1cy", "\xa0", "日本"]
    fixed = ["New York City", "as soon as possible now", "a b a b a b", "k l"]
    texts = []
    for _ in range(150):
        parts = [rnd.choice(fixed) if rnd.random() < 0.2 else rnd.choice(words) for _ in range(rnd.randrange(30))]
        texts.append("".join(p + rnd.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b"]) for p in parts))
    texts += [None, "", " .,\n", "one", "k l " * 400, texts[5], texts[5]]
    return [(k, t, rnd.choice(["en", "en", "de", None])) for k, t in enumerate(texts)]


def every_phrase(rows, longest=5):
    """How often each phrase occurs, by language."""
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        total[lang] += 0
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts, total


def expected_collocations(rows, least, top):
    counts, total = every_phrase(rows)
    inside = {(lang, w[i:j]) for (lang, w), f in counts.items() if f >= least for i in range(len(w)) for j in range(i + 1, len(w) + 1) if j - i < len(w) and f >= counts[lang, w[i:j]]}
    found = {}
    for (lang, w), a in counts.items():
        if len(w) > 1 and a >= least and (lang, w) not in inside:
            score, _, l, r = min((1000 * a * total[lang] // (counts[lang, w[:k]] * counts[lang, w[k:]]), k, counts[lang, w[:k]], counts[lang, w[k:]]) for k in range(1, len(w)))
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return sorted((lang, k, p.decode(), -a, l, r, total[lang], -score) for lang, some in found.items() for k, (score, a, p, l, r) in enumerate(sorted(some)[:top], 1))


@pytest.fixture(scope="module")
def docs(spark):
    rows = made_up_texts()
    return rows, spark.createDataFrame([(*r, "clash", 0, 0) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("shards, filter_size", [(1, 1 << 20), (3, 1 << 15)])
def test_frequent_phrases_equal_counting_all(docs, shards, filter_size):
    rows, table = docs
    counts, total = every_phrase(rows)
    got = {(r.lang, r.phrase): r.n for r in frequent_phrases(table, 16, shards=shards, filter_size=filter_size).collect()}
    assert got == {(lang, " ".join(w)): n for (lang, w), n in counts.items() if n >= 16} | {(lang, ""): n for lang, n in total.items()}


def test_phrases_that_clash_with_others_are_counted_whole(spark):
    """A small table that many frequent phrases fill takes some phrases for frequent before their parts."""
    sentences = [" ".join(f"w{5 * k + i}" for i in range(5)) for k in range(300)]
    rows = [(k, ".".join(random.Random(k).sample(sentences, 150)), "en") for k in range(48)]
    counts, _ = every_phrase(rows)
    table = spark.createDataFrame([(*r, "made up", 0, 0) for r in rows], SCHEMA).repartition(3)
    got = {r.phrase: r.n for r in frequent_phrases(table, 8, filter_size=1 << 15).where("size > 0").collect()}
    assert got == {" ".join(w): n for (_, w), n in counts.items() if n >= 8}


def test_collocations_equal_brute_force(docs):
    rows, table = docs
    got = sorted(map(tuple, collocations(table, 8, top=25).collect()))
    assert len(got) > 30 and got == expected_collocations(rows, 8, 25)


def test_no_documents(docs):
    assert collocations(docs[1].limit(0)).count() == 0
    assert collocations(docs[1]).where("a < 100").count() == 0
