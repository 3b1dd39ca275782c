"""Exact token counts of whole texts, huge ones chunk by chunk."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK, OVERLAP = 32_768, 256
"""Characters of a chunk and the first try for its overlap with the next."""

_BYTE = re.compile("<0x[0-9A-F]{2}>")


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens that a sentencepiece BPE model gives for every whole text.

    ``model_file`` is at the same path on every executor; its normaliser must leave texts as
    they are.  Returns one row per row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  NULL and empty texts have none of either.

    A text longer than ``CHUNK`` is encoded in overlapping chunks, see ``chunked_count``.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            texts = batch["text"].tolist()
            counts = [len(model.encode(t)) if len(t) <= CHUNK else chunked_count(model, t) for t in texts]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    counted = texts.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def chunked_count(model, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, from chunks that are spliced where their encodings agree.

    Two neighbouring chunks are spliced at a token that both have at the same place in
    their overlap.  Then every two adjacent tokens of the spliced sequence are adjacent in
    the encoding of some chunk.  A BPE encoding is the only token sequence in which all
    adjacent tokens are compatible in that way, so the spliced one is the encoding of the
    whole.  If the overlap has no common token, it is doubled, at last to the whole text.
    The tokens at a chunk's cut ends may differ from the whole and never count as common.
    """
    encode = lambda a, b: model.encode(text[a:b], out_type=str)
    total, begin, skip, end = 0, 0, 0, min(chunk, len(text))
    pieces = encode(0, end)
    while end < len(text):
        width = overlap
        while True:
            after = max(begin, end - width)
            stop = min(len(text), after + max(chunk, 2 * width))
            following = encode(after, stop)
            if after == begin:  # no way to align them: this encodes both chunks as one
                break
            if common := _common(pieces, following, skip, after, end):
                total, skip, begin = total + common[0] - skip, common[1], after
                break
            width *= 2
        pieces, end = following, stop
    return total + len(pieces) - skip


def _common(left: list[str], right: list[str], skip: int, after: int, end: int) -> tuple[int, int] | None:
    """Positions in both lists of the last token that both have at the same place.

    The left chunk ends at character ``end``, the right one begins at ``after``.  Tokens of
    single bytes stand for a part of a character and don't count as common.
    """
    places, at = {}, after - 1  # the library puts a space before every text
    for k, piece in enumerate(right):
        if at >= end:
            break
        if not _BYTE.match(piece):
            places[at, piece] = k
        at += _width(piece)
    at = end
    for k in range(len(left) - 1, skip, -1):
        at -= _width(left[k])
        if at < after:
            return None
        if (at, left[k]) in places:
            return k, places[at, left[k]]
    return None


def _width(piece: str) -> int:
    """Characters of a token; of a character's single bytes, the first counts for it."""
    if _BYTE.match(piece):
        return int(not 0x80 <= int(piece[3:5], 16) < 0xC0)
    return len(piece)
