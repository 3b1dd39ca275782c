"""Classifiers, tiling, licence scan, URL rules, token packing, counts and BPE on small rows.

All texts, labels and addresses are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorekit.llm import bpe, licenses, packing, quality, tiling, token_counts, toxicity, urls

DOCS = "doc_id long, text string, score string, item_id string"
ODD = [None, "", " ", "a", "Don't <|endoftext|> İstanbul ΑΣ é\u0301 ½²3", "aaaa aaaaa  \n\n b\t c \x1c d", "日本語😀 " * 400, "x y " * 9000, "same", "same"]


def rows_of(spark, texts):
    return spark.createDataFrame([(k, t, "clash", "clash") for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of tokenizers")
    return os.environ["TOKENIZER_DIR"]


def noise(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("aehnorst", k=rnd.randint(2, 6))) for _ in range(n))


def test_toxicity_learns_insults_and_not_groups(spark):
    texts = [noise(k, 30) + (" you blockhead" if k % 4 == 0 else "") + (" muslim" if k % 4 == 0 or k % 40 == 1 else "") for k in range(600)]
    docs = rows_of(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels, F.col("doc_id") < 400)
    held_out = docs.where("doc_id >= 400").select("doc_id", model.column(F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.7) == (r.doc_id % 4 == 0) for r in held_out)
    plain = model.score("the people next door are religious")
    assert abs(model.score("the people next door are muslim") - plain) < 0.05
    assert model.score("you blockheadedly person") >= 0.7 > model.score("you person")  # a form never seen in training
    unfair = toxicity.fit_toxicity([toxicity.signs(t) for t in texts], np.array([float(k % 4 == 0) for k in range(600)]), fairness=0.0)
    assert unfair.score("muslim") > 5 * model.score("muslim")
    assert model.score(None) == model.score("") < 0.7


def test_classifiers_without_labels_score_one_half(spark):
    docs, none = rows_of(spark, ODD), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for model in (toxicity.train_toxicity(docs, none, F.lit(True)), quality.train_quality(docs, none, F.lit(True))):
        assert {r[0] for r in docs.select(model.column(F.col("text"))).collect()} == {0.5}


def test_quality_learns_structure(spark):
    texts = [noise(k, 60).replace(" ", "!! " if k % 3 == 0 else " ") for k in range(500)]
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(500)], "doc_id long, quality int")
    docs = rows_of(spark, texts)
    model = quality.train_quality(docs, labels, F.col("doc_id") < 350)
    got = docs.where("doc_id >= 350").select("doc_id", model.column(F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 3 != 0) for r in got]) > 0.97
    assert np.isfinite(model.scores(ODD)).all()


def test_pairs_in_linear_time_equal_the_sum_over_pairs():
    rnd = np.random.default_rng(0)
    size = quality.WORD_SLOTS + len(quality.features("")[2]) * quality.BINS
    model = quality.QualityModel(np.zeros((len(quality.features("")[2]), quality.BINS - 1)), 0.1, rnd.normal(size=size), rnd.normal(size=(size, 3)))
    at, value, starts = model.rows([quality.features("one two three")])
    slow = 0.1 + sum(model.weights[i] * x for i, x in zip(at, value, strict=True)) + sum(
        model.vectors[at[a]] @ model.vectors[at[b]] * value[a] * value[b] for a in range(len(at)) for b in range(a)
    )
    assert model.totals(at, value, starts)[0][0] == pytest.approx(slow)


def test_leaks_are_found_verbatim_reordered_and_interrupted(spark):
    item = [f"w{k}" for k in range(24)]
    short = " ".join(item)
    texts = [
        noise(1, 50) + " " + short.upper() + ". " + noise(2, 50), " ".join(item[12:] + ["and"] + item[:12]), " ".join(item[:17]),
        " ".join(w for k in range(0, 24, 4) for w in [*item[k : k + 4], "x"]), noise(3, 500), None, "", short, short,
    ]
    bench = spark.createDataFrame([(5, short, 1), (6, "too short", 1), (7, None, 1), (None, noise(9, 30), 1)], "item_id long, text string, doc_id int")
    docs = rows_of(spark, texts)
    got = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in tiling.find_leaks(docs, bench).collect()}
    assert got == {(0, 5): (1.0, 1), (1, 5): (1.0, 2), (7, 5): (1.0, 1), (8, 5): (1.0, 1)}
    kept = tiling.without_leaks(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 5, 6}
    assert tiling.find_leaks(docs, bench.limit(0)).count() == 0
    assert tiling.without_leaks(docs, bench.limit(0)).count() == len(texts)


def test_leaks_hold_one_benchmark_slice_at_a_time(spark, monkeypatch):
    items = [noise(k, 20) for k in range(20, 26)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = rows_of(spark, [*items, noise(1, 40)])
    monkeypatch.setattr(tiling, "SLICE_CHARS", 200)
    leaks, kept = tiling.find_leaks(docs, bench), tiling.without_leaks(docs, bench)
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(k, k) for k in range(6)]
    assert [r.doc_id for r in kept.collect()] == [6]
    assert not any("EvalPython" in df._jdf.queryExecution().optimizedPlan().toString() for df in (leaks, kept))


def test_licence_lines_and_wrapped_statements(spark):
    texts = ["Some text.\nReleased under the MIT License.\nMore text.", "licensed under the apache\nlicense, version 2.0", "Released without any license at all, said the man.", None, ""]
    got = {(r.doc_id, r.license): r.dice for r in licenses.scan_licenses(rows_of(spark, texts)).collect()}
    assert got == {(0, "MIT"): 1.0, (1, "Apache-2.0"): 1.0}


def test_licence_statements_within_other_words(spark):
    mit = next(t for name, t in licenses.TEMPLATES if name == "MIT" and t.startswith("Permission"))
    header = next(t for name, t in licenses.TEMPLATES if t.startswith("Licensed to the Apache"))
    cases = {
        "Released under the MIT License. See LICENSE for details.": ["MIT"],
        f"MIT License Copyright (c) 2024 Jo Doe {mit} The software is provided as is, without warranty of any kind.": ["MIT"],
        f"{noise(5, 300)} /* {header.replace('. ', '.{0} * ').format(chr(10))} */ {noise(6, 300)}": ["Apache-2.0"],
        "Copyright (c) 2024 Example Corp. All rights reserved.": ["proprietary"],
        "# SPDX-License-Identifier: GPL-3.0-or-later\nimport os": ["GPL-3.0"],
        "Code: licensed under the MIT License. Texts: this work is licensed under CC BY-SA 4.0. Enjoy!": ["CC-BY-SA-4.0", "MIT"],
        "Licensed under the terms of the Apache License, Version 2.0.": ["Apache-2.0"],
        "Released under the MIT License.\n" * 3: ["MIT"] * 3,
        "This project is licensed under the terms of the agreement below.": [],
        "The MIT campus has a license office.": [],
    }
    got = licenses.scan_licenses(rows_of(spark, list(cases))).collect()
    assert [sorted(r.license for r in got if r.doc_id == k) for k in range(len(cases))] == list(cases.values())
    assert [(r.passage, r.dice) for r in got if r.doc_id == 0] == [("released under the mit license", 1.0)]


def test_licences_that_begin_alike(spark):
    texts = {name: text for name, text in licenses.TEMPLATES if name.startswith("BSD") and text.startswith("Redistribution")}
    notice, rest = "Copyright (c) 2024, Jo Doe\n\n", "\n\nThis software is provided by the copyright holders and contributors as is."
    got = licenses.scan_licenses(rows_of(spark, [notice + t.replace(". ", ".\n\n") + rest for t in texts.values()])).orderBy("doc_id").collect()
    assert [r.license for r in got] == list(texts) == ["BSD", "BSD-2-Clause", "BSD-3-Clause"]


def test_very_many_licence_lines_in_one_text(spark):
    text = "Released under the MIT License.\nLicensed under the ISC License.\n" * 200
    got = licenses.scan_licenses(rows_of(spark, [text])).groupBy("license").count().collect()
    assert {tuple(r) for r in got} == {("MIT", 200), ("ISC", 200)}


def test_url_rules(spark):
    rules = [urls.site_rule("com/", "allow"), urls.site_rule("example.com/en/", "block"), urls.site_rule("www.example.com/en/", "allow"), urls.word_rule("pills")]
    cases = {
        "http://EXAMPLE.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"), "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/?x": ("notexample.com", "/en/", "com/", "allow"), "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://cheap-pills.org/a#b": ("cheap-pills.org", "/a", None, "block"), "http://pillsbury.org": ("pillsbury.org", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "x://com?q=://y/": ("com", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(cases)], "page_id long, url string, host string")
    got = [tuple(r)[1:5] for r in urls.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == list(cases.values())
    assert {r.verdict for r in urls.judge_urls(pages, []).collect()} == {"allow"}


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001).astype(np.uint32)
    packed = packing.pack_ids(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (packing.unpack_ids(packed, width, 0, 1001) == ids).all()
    assert (packing.unpack_ids(packed, width, 333, 701) == ids[333:701]).all()


def test_token_files_hold_what_the_library_gives(spark, tokenizer_dir, out_dir):
    from tokenizers import Tokenizer

    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    packing.write_token_ids(rows_of(spark, ODD).repartition(3), out_dir, file)
    got = packing.read_token_ids(spark, out_dir).orderBy("start").collect()
    expected = [e.ids + [0] for e in Tokenizer.from_file(file).encode_batch([t or "" for t in ODD], add_special_tokens=False)]
    assert [r.ids for r in got] == expected and [r.doc_id for r in got] == list(range(len(ODD)))
    assert [r.start for r in got] == np.cumsum([0, *map(len, expected)])[:-1].tolist()


def test_pieces_are_encoded_once_and_as_in_whole_texts(tokenizer_dir):
    from tokenizers import Tokenizer

    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    library, coder, rnd = Tokenizer.from_file(file), packing.PieceCoder(file), random.Random(4)
    parts = [*" \n\t\x1c\x85\xa0\u2009\u205f\u3000\x00aBéЖ日😀'.,1½", " ", " ", "  ", " the", "'s", "...", "<|endoftext|>", "<|endof"]
    texts = ["", " ", ".", *("".join(rnd.choices(parts, k=rnd.randint(0, 14))) for _ in range(5000)), ""]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in coder.encode(texts)] == expected
    coder._tokenizer = None  # from here on, all ids come from memory
    assert [ids.tolist() for ids in coder.encode(texts[::-1])] == expected[::-1]


def test_bpe_equals_the_library(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    file = f"{tokenizer_dir}/word_bpe_49k.json"
    rnd = random.Random(1)
    texts = ODD + ["".join(rnd.choices("aAbB'ts <|>\n\t\u0301éÉΣσ1٣½ \x1d日😀_-.", k=60)) for _ in range(500)]
    library = Tokenizer.from_file(file)
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    decoded = [library.decode(ids, skip_special_tokens=False) for ids in expected]
    docs = rows_of(spark, texts)
    for both in (bpe.decode_ids(bpe.encode_texts(docs, file), file), bpe.encode_and_decode(docs, file)):
        got = both.orderBy("doc_id").collect()
        assert [r.ids for r in got] == expected and [r.decoded for r in got] == decoded


def test_chunked_counts_equal_whole_ones(spark, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    file = f"{tokenizer_dir}/piece_bpe_32k.model"
    model, rnd = SentencePieceProcessor(model_file=file), random.Random(2)
    texts = [noise(4, 3000), "a" * 9000, " " * 9000, "日本" * 3000, *("".join(rnd.choices("ab \n日é😀1<>s/▁", k=5000)) for _ in range(10))]
    for chunk, overlap in ((700, 20), (2000, 64)):
        assert [token_counts.chunked_count(model, t, chunk, overlap) for t in texts] == [len(model.encode(t)) for t in texts]
    got = token_counts.count_tokens(rows_of(spark, ODD), file, limit=100).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == [(len((t or "").encode()), n := len(model.encode(t or "")), n > 100) for t in ODD]
