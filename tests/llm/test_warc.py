"""Web archives: round trips, and ranges of any size against reading a file from its start."""

import gzip
import hashlib
import io

import pytest

from scorekit.llm.warc import compress, members, parse, read_warc, record, write_warc

SCHEMA = "page_id long, url string, html string, first string, digest long"
LONG = "<p>ñandú</p>" * 20


def made_up_archive():
    """Records made up for the test; one payload is itself an archive, stored as it is."""
    inner = b"".join(gzip.compress(record(f"urn:inner:{k}", None, b"inner", "", "2026-01-01T00:00:00Z"), 0) for k in range(3))
    payloads = [b"", b"x" * 5000, inner, b"\x1f\x8b\x08" * 9, bytes(range(256)) * 30, b"a\r\n\r\nWARC/1.1\r\n\r\n"]
    return payloads, [compress(record(f"urn:page:{k}", "http://a/b c\n", p, "", "2026-01-01T00:00:00Z")) for k, p in enumerate(payloads)]


@pytest.mark.parametrize("step", [1, 7, 64, 1000, 10**9])
def test_every_record_belongs_to_one_range(step):
    payloads, parts = made_up_archive()
    archive = b"".join(parts)
    found = [x for k in range(0, len(archive), step) for x in members(io.BytesIO(archive), k, k + step)]
    assert [at for at, _ in found] == [sum(map(len, parts[:k])) for k in range(len(parts))]
    read = [r for _, data in found for r in parse(data)]
    assert [(r[0], r[2], r[4], r[-1]) for r in read] == [(f"urn:page:{k}", "http://a/b%20c%0A", len(p), p) for k, p in enumerate(payloads)]


def test_damaged_records_are_left_out():
    _, parts = made_up_archive()
    damaged = parts[1][:40] + b"\xff\xff\xff\xff" + parts[1][44:]
    archive = parts[0] + damaged + parts[3] + parts[4][:-20]
    assert [next(parse(data))[0] for _, data in members(io.BytesIO(archive), 0, len(archive))] == ["urn:page:0", "urn:page:3"]


def test_pages_round_trip_with_revisits(spark, out_dir):
    rows = [(5, "http://a", LONG), (3, None, LONG), (9, "http://c", LONG), (9, "http://c", LONG), (None, "http://n", LONG),
            (1, "http://d", "short"), (2, "http://e", "short"), (4, "http://f", None), (6, "http://g", "y" * 100), (7, "http://h", "y" * 100), (8, "", "y" * 99)]
    write_warc(spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA).repartition(3), out_dir)
    got = sorted((tuple(r) for r in read_warc(spark, out_dir, range_bytes=50).collect()), key=str)
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        first = {LONG: 3, "y" * 100: 6}.get(html)
        revisit = first is not None and first != page_id
        expected.append((f"urn:page:{'' if page_id is None else page_id}", "revisit" if revisit else "response", url or None, f"urn:page:{first}" if revisit else None,
                         len(payload), hashlib.sha256(payload).hexdigest(), None if revisit else bytearray(payload)))
    assert got == sorted(expected, key=str)
    assert "payload" not in read_warc(spark, out_dir, payloads=False).columns


def test_no_pages(spark, out_dir):
    write_warc(spark.createDataFrame([], SCHEMA), out_dir)
    assert read_warc(spark, out_dir).count() == 0
