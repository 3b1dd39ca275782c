"""Licence statements in texts, by their likeness to known templates."""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import ceil
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm.license_templates import TEMPLATES
from scorekit.llm.store import constant

_SLOTS = 4096
_TEMPLATE = "array<struct<name:string,pairs:array<string>,marks:array<string>,n:int,short:int,long:int>>"
_FOUND = "array<struct<gain:double,dice:double,license:string,start:int,stop:int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    least: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the licence statements in texts, wherever they stand.

    Texts and templates are normalised alike: lower case, and only letters and digits count.
    A run of words matches a template if the Dice coefficient of their sets of word pairs,
    2 |A and B| / (|A| + |B|), is at least ``least``, and if it has one of the pairs that the
    fewest other licences use, so that common phrases alone don't name a licence.  Line
    breaks and the words around a statement don't matter.  Returns one row per statement: the
    id, ``passage`` (its normalised words), ``license`` and ``dice``.  Of matches that
    overlap, the one that shares most pairs beyond what ``least`` asks for counts, then the
    closest, then the last by name.  NULL and empty texts match nothing.  Repeated rows each give theirs.

    The coefficient can reach ``least`` only if a run has at least least / (2 - least) of the
    template's pairs.  So a match must have one of a few rare pairs, its marks, and one
    pattern rules out the texts without any.  In the others, the runs near a mark are
    compared that begin and end with a pair of the template, each text within its own row.
    """
    ratio = least / (2 - least)
    known = _known(templates, ratio)
    marks = sorted({m for t in known for m in t["marks"]})
    if not marks:
        return docs.select(F.col(id_col), F.lit("").alias("passage"), F.lit("").alias("license"), F.lit(0.0).alias("dice")).limit(0)
    index = _index(marks)

    clean = F.regexp_replace(F.lower(F.concat(F.lit(" "), text_col, F.lit(" "))), r"[^\p{L}\p{N}]+", " ")
    texts = _once(docs.select(F.col(id_col), F.col(text_col)), id_col, clean=clean).where(F.col("clean").rlike(f" {_any_of(marks)} "))
    texts = _once(texts, id_col, words=F.split(F.trim("clean"), " "))
    texts = _once(texts, id_col, "words", pairs=F.zip_with(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1), lambda a, b: F.concat(a, F.lit(" "), b)))
    places = F.filter(
        F.transform("pairs", lambda p, i: F.struct(p.alias("pair"), i.alias("at"))),
        lambda m: F.array_contains(F.get(index, F.pmod(F.crc32(m["pair"]), F.lit(_SLOTS)).cast("int")), m["pair"]),
    )
    texts = _once(texts, id_col, "words", "pairs", places=places)
    near = F.filter(constant(known, _TEMPLATE), lambda t: F.arrays_overlap(t["marks"], F.col("places.pair")))
    found = F.flatten(F.transform(near, lambda t: _matches(t, least)))
    texts = _once(texts, id_col, "words", found=_apart(found))
    return texts.select(id_col, "words", F.explode("found").alias("f")).select(
        id_col, F.concat_ws(" ", F.slice("words", F.col("f.start") + 1, F.col("f.stop") - F.col("f.start") + 2)).alias("passage"), "f.license", "f.dice"
    )


def _matches(t: Column, least: float) -> Column:
    """The closest run from each place where a match with template ``t`` can start.

    Marks are taken together by stretches as long as the longest match, so a match lies
    within one such stretch and its neighbours.
    """
    pairs = F.col("pairs")
    cells = F.array_distinct(F.transform(F.filter("places", lambda m: F.array_contains(t["marks"], m["pair"])), lambda m: F.floor(m["at"] / t["long"]).cast("int")))

    def shared_places(cell: Column) -> Column:
        first = F.greatest((cell - 1) * t["long"], F.lit(0))
        around = F.slice(pairs, first + 1, 3 * t["long"])
        return F.filter(F.transform(around, lambda p, i: F.when(F.array_contains(t["pairs"], p), first + i)), lambda i: i.isNotNull())

    def compare(start: Column, stop: Column) -> Column:
        run = F.array_distinct(F.slice(pairs, start + 1, stop - start + 1))
        measured = F.transform(F.array(run), lambda r: F.struct(F.size(F.array_intersect(r, t["pairs"])).alias("shared"), F.size(r).alias("size"), F.arrays_overlap(r, t["marks"]).alias("marked")))
        return F.get(F.transform(measured, lambda m: F.struct(
            F.when(m["marked"], 2.0 * m["shared"] / (m["size"] + t["n"])).otherwise(0.0).alias("dice"), (2.0 * m["shared"] - least * (m["size"] + t["n"])).alias("gain"), t["name"].alias("license"), start.alias("start"), stop.alias("stop")
        )), F.lit(0))

    def closest(places: Column) -> Column:
        return F.transform(places, lambda i: F.array_max(F.transform(F.filter(places, lambda j: (j - i + 1).between(t["short"], t["long"])), lambda j: compare(i, j))))

    runs = F.flatten(F.transform(F.filter(F.transform(cells, shared_places), lambda s: F.size(s) >= t["short"]), closest))
    return F.transform(
        F.filter(runs, lambda r: r["dice"] >= least),
        lambda r: F.struct(r["gain"].alias("gain"), r["dice"].alias("dice"), r["license"].alias("license"), r["start"].alias("start"), r["stop"].alias("stop")),
    )


def _apart(found: Column) -> Column:
    """Of runs that have a word in common, only the best.

    Runs in order of place fall into groups that share no word, and only those of a group are
    compared.
    """
    kind = f"struct<stop:int,open:{_FOUND},done:array<{_FOUND}>>"
    none = F.array().cast(_FOUND)
    by_place = F.array_sort(F.transform(found, lambda r: F.struct(r["start"].alias("start"), r.alias("run"))))

    def add(seen: Column, at: Column) -> Column:
        run = at["run"]
        near, one = run["start"] <= seen["stop"] + 1, F.array(run)
        return F.struct(
            F.greatest(seen["stop"], run["stop"]).alias("stop"), F.when(near, F.concat(seen["open"], one)).otherwise(one).alias("open"),
            F.when(near, seen["done"]).otherwise(F.concat(seen["done"], F.array(seen["open"]))).alias("done"))

    start = F.struct(F.lit(-2).alias("stop"), none.alias("open"), F.array().cast(f"array<{_FOUND}>").alias("done")).cast(kind)
    groups = F.aggregate(by_place, start, add, lambda seen: F.concat(seen["done"], F.array(seen["open"])))
    return F.flatten(F.transform(groups, lambda group: F.aggregate(
        F.reverse(F.array_sort(group)).cast(_FOUND), none,
        lambda kept, r: F.when(F.exists(kept, lambda k: (k["start"] <= r["stop"] + 1) & (r["start"] <= k["stop"] + 1)), kept).otherwise(F.concat(kept, F.array(r))),
    )))


def _once(df: DataFrame, *keep: str, **column: Column) -> DataFrame:
    """Add a column that later filters read but don't compute again, as they would after
    ``withColumn``, where Spark merges the expression into every place that uses it."""
    (name, value), = column.items()
    return df.select(*keep, F.explode(F.array(value)).alias(name))


def _known(templates: Iterable[tuple[str, str]], ratio: float) -> list[dict]:
    """Templates with their word pairs, marks, and the fewest and most pairs of a match.

    Marks are pairs that the fewest licences use.  If a template has more of them than a
    match can lack, that many and one are enough; long words are the rarest in other texts.
    """
    known = [(name, _pairs(text)) for name, text in templates]
    users: dict[str, set[str]] = {}
    for name, pairs in known:
        for pair in pairs:
            users.setdefault(pair, set()).add(name)
    out = []
    for name, pairs in known:
        if pairs:
            fewest = min(len(users[p]) for p in pairs)
            rare = sorted((p for p in pairs if len(users[p]) == fewest), key=lambda p: (-len(p), p))
            n = len(pairs)
            marks = rare[: int(n * (1 - ratio) + 1e-9) + 1]
            out.append({"name": name, "pairs": sorted(pairs), "marks": marks, "n": n, "short": ceil(n * ratio - 1e-9), "long": int(n / ratio + 1e-9)})
    return out


def _pairs(text: str) -> set[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}


def _any_of(texts: Iterable[str]) -> str:
    """A pattern for any of ``texts`` that tries each common beginning only once."""
    tails: dict[str, list[str]] = {}
    for text in texts:
        tails.setdefault(text[:1], []).append(text[1:])
    ends = tails.pop("", None)
    parts = [head + _any_of(rest) for head, rest in tails.items()]
    if not parts:
        return ""
    return f"(?:{'|'.join(parts)}){'?' if ends else ''}" if ends or len(parts) > 1 else parts[0]


def _index(pairs: Iterable[str]) -> Column:
    """Slots of word pairs by checksum, so that a lookup takes the same time for any number."""
    slots: list[list[str]] = [[] for _ in range(_SLOTS)]
    for pair in pairs:
        slots[crc32(pair.encode()) % _SLOTS].append(pair)
    return constant(slots, "array<array<string>>")
