"""Corpus jobs over small tables made up for the tests, with NULLs, blanks and repeated rows."""

import hashlib
import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from scorekit.llm import jobs

GOOD = "The committee met on Tuesday to discuss the new library, and most members were in favour of its plans."
TEXTS = [GOOD, None, "", GOOD, " \t\n", "x", *[f"{GOOD} Part {k} follows here after a short break for tea." for k in range(12)]]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": ([(k, t, "en" if k % 2 else None, "web", len(t or "")) for k, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, k % 2, 0) for k in range(10)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, "which planet of the solar system has the largest number of moons today"), (2, None)], "item_id long, text string"),
        "pages": ([(4, "http://a.com/", "<p>é</p>" * 30), (2, "http://www.example.com/en/x", "<p>é</p>" * 30), (7, None, None)], "page_id long, url string, html string"),
        "embeddings": ([(k, [float(x) for x in v], 0) for k, v in enumerate(np.random.default_rng(3).normal(size=(40, 5)))] + [(99, None, 0)], "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_web_archive(spark, corpus):
    page = ("<p>é</p>" * 30).encode()
    digest = hashlib.sha256(page).hexdigest()
    got = jobs.web_archive(spark, corpus)
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, got.collect())) == [
        (2, len(page), digest, "response", None), (4, len(page), digest, "revisit", 2), (7, 0, hashlib.sha256(b"").hexdigest(), "response", None)]


def test_whitened_vectors(spark, corpus):
    got = jobs.whitened_vectors(spark, corpus)
    assert dict(got.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}
    rows = got.collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(v, c) for v in range(40) for c in range(1, 6)]
    assert sum({r.component: r.explained for r in rows}.values()) == pytest.approx(1)
    assert all(r.n == 40 and r.identity_error < 1e-9 for r in rows)
    assert np.mean([r.whitened**2 for r in rows]) == pytest.approx(1)


def test_phrase_collocations(spark, corpus):
    got = jobs.phrase_collocations(spark, corpus)
    assert dict(got.dtypes) == {"phrase": "string", "lang": "string"} | dict.fromkeys(["rank", "a", "l", "r", "n", "score"], "bigint")
    assert got.count() == 0  # nothing occurs a hundred times


def test_classifiers_hold_labels_out_by_the_checksum_of_the_id(spark, corpus):
    for job, parts, out, least in ((jobs.quality_scores, 5, 0, 0.3), (jobs.toxicity_scores, 3, 1, 0.7)):
        rows = job(spark, corpus).collect()
        assert len(rows) == len(TEXTS)
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == out) for r in rows)
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= least) for r in rows)


def test_site_rules(spark, corpus):
    assert {r.page_id: (r.rule, r.verdict) for r in jobs.url_verdicts(spark, corpus).collect()} == {
        4: ("com/", "allow"), 2: ("www.example.com/en/", "allow"), 7: (None, "allow")}


def test_checksums_and_digests_equal_the_libraries(spark, corpus, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    try:
        files = [jobs._tokenizer(None, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]
    except KeyError:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of tokenizers")
    by_bytes, by_words = map(tokenizers.Tokenizer.from_file, files)
    by_words.no_truncation()
    start = 0
    for r in jobs.token_ids(spark, corpus).orderBy("doc_id").collect():
        ids = [*by_bytes.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    for r in jobs.bpe_round_trip(spark, corpus).collect():
        ids = by_words.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(by_words.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_pipeline_keeps_one_of_each_group(spark, corpus, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of tokenizers")
    monkeypatch.setattr(jobs, "GOOD", 0.0)  # too few labels to judge quality by
    monkeypatch.setattr(jobs, "TOXIC", 1.1)
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert all(r.ids_sha256 == hashlib.sha256(" ".join(map(str, r.ids)).encode()).hexdigest() for r in rows)
    kept = {r.doc_id for r in rows}
    assert 0 in kept and 3 not in kept and {1, 2, 4, 5} <= kept
