"""Web archives: pages written as compressed WARC records, and a reader that splits large files."""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm.store import Scratch
from scorekit.operators.joins import join_small

RANGE_BYTES = 64 << 20
"""Bytes of an archive that one task reads."""

_MAGIC = b"\x1f\x8b\x08"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame, path: str, least: int = 100, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    id_prefix: str = "urn:page:",
) -> None:
    """Write one record per page to gzip-compressed archives in the folder ``path``.

    Of pages with the same payload of at least ``least`` bytes, the one with the smallest id
    is a ``response``; the others are ``revisit`` records, which name it and hold no payload.
    All other pages are responses.  NULL payloads are empty, a NULL url is left out, and rows
    with the same id as the response are responses too.  The record id is ``id_prefix`` with
    the page's id, nothing for NULL.

    Only digests are shuffled.  Each task writes one file beside its final name and then moves
    it, so a task that is lost leaves no partial archive, and its repetition replaces the file.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    keyed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = keyed.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    repeated = Scratch(pages.sparkSession, "warc").write(repeated.where("n > 1").select("digest", "first"))
    store, folder = _store(path)
    store.create_dir(folder, recursive=True)
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _store(path)
        name = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        unfinished, n = f"{folder}/_{uuid.uuid4().hex}", 0
        with store.open_output_stream(unfinished, compression=None) as out:
            for batch in batches:
                for page in batch.itertuples(index=False):
                    first = None if pd.isna(page.first) else f"{id_prefix}{page.first}"
                    out.write(compress(record(f"{id_prefix}{'' if pd.isna(page.id) else page.id}", page.url, page.payload, page.digest, written_at, first)))
                    n += 1
        if n:
            store.move(unfinished, name)
        else:
            store.delete_file(unfinished)
        yield pd.DataFrame({"n": [n]})

    linked = join_small(keyed, repeated, "digest")
    ids = [F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("first"), F.col("id").cast("string").alias("id")]
    linked.select(*ids, "url", "payload", "digest").mapInPandas(write, "n long").write.format("noop").mode("overwrite").save()


def record(record_id: str, url: str | None, payload: bytes, digest: str, date: str, refers_to: str | None = None) -> bytes:
    """A WARC record of a page; one that ``refers_to`` another holds only the HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Profile": _SAME_PAYLOAD if refers_to else None, "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def compress(data: bytes) -> bytes:
    """One gzip member.  Where the data hold a member's first bytes, as archives within
    archives do, they are torn apart, so that no reader takes them for a record's start."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    *before, last = data.split(_MAGIC)
    out = [deflate.compress(part + _MAGIC[:1]) + deflate.flush(zlib.Z_SYNC_FLUSH) + deflate.compress(_MAGIC[1:]) for part in before]
    return b"".join([*out, deflate.compress(last), deflate.flush()])


def read_warc(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """Read the records of all ``*.warc.gz`` files in a folder, large files in many tasks.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, unless ``payloads`` is false, ``payload``.  Size and digest
    (SHA-256) are those of the payload as read; a revisit has none, so its own headers tell.

    Each task gets a range of bytes.  It looks for the first bytes of a gzip member, takes a
    place for a record's start if a WARC header can be decoded from there, and reads on
    record by record.  A record belongs to the range in which it starts, and is read to its
    end.  Damaged or unfinished records are left out, and reading goes on at the next start.
    Foreign archives may hold other archives uncompressed; a range that begins within such
    a payload takes its records for the file's own.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path).where("length > 0").select("path", "length")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    columns = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", *["payload"] * payloads]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                store, name = _store(path)
                rows, size = [], 0
                with store.open_input_file(name) as file:
                    for _, data in members(io.BufferedReader(file, 1 << 20), start, start + range_bytes):
                        for found in parse(data):
                            rows.append(found[: len(columns)])
                            size += len(found[-1] or b"") if payloads else 1000
                        if size > _BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    kinds = {"payload_bytes": "long", "payload": "binary"}
    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))


def members(file: BinaryIO, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
    """Place and content of every gzip member with WARC records that starts in a range."""
    at = start
    while at < stop:
        data, end = _member(file, at)
        if data:
            yield at, data
        at = end if data else _next_magic(file, at + 1, stop)


def _member(file: BinaryIO, at: int) -> tuple[bytes, int]:
    """The member that starts at a place and where it ends; nothing if none does."""
    file.seek(at)
    inflate, parts, size = zlib.decompressobj(31), [], 0
    while not inflate.eof:
        packed = file.read(1 << 14)
        try:
            part = inflate.decompress(packed)
        except zlib.error:
            return b"", at
        if not packed or not size and part and not part.startswith(b"WARC/"[: len(part)]):
            return b"", at
        parts.append(part)
        size += len(part)
    return b"".join(parts), file.tell() - len(inflate.unused_data)


def _next_magic(file: BinaryIO, at: int, stop: int) -> int:
    """The next place before ``stop`` at which a gzip member could start, else ``stop``."""
    while at < stop:
        file.seek(at)
        block = file.read(1 << 20)
        found = block.find(_MAGIC)
        if found >= 0:
            return min(at + found, stop)
        if len(block) < len(_MAGIC):
            break
        at += len(block) - len(_MAGIC) + 1
    return stop


def parse(data: bytes) -> Iterator[tuple]:
    """The records in a member, each with the columns that ``read_warc`` returns."""
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields.get("content-length", 0))
        block, data = rest[:length], rest[length:].lstrip(b"\r\n")
        http = {}
        if fields.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            http = _fields(head)
        kind = fields.get("warc-type")
        if kind == "revisit":
            size, digest, block = http.get("content-length"), fields.get("warc-payload-digest", "").rpartition(":")[2] or None, None
        else:
            size, digest = len(block), hashlib.sha256(block).hexdigest()
        yield (_bare(fields.get("warc-record-id")), kind, fields.get("warc-target-uri"), _bare(fields.get("warc-refers-to")), None if size is None else int(size), digest, block)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _bare(uri: str | None) -> str | None:
    return uri and uri.strip("<>")


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store that a URI names, and the path in it."""
    if re.match("file:|/", uri):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
