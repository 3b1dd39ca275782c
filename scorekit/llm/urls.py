"""Allow and block rules for page addresses, found through an index of their rarest tokens."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm.store import constant

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SPAM_WORDS = ("casino", "pills", "porn", "spam", "viagra", "xxx")
"""Words that block an address by default when one of them stands alone in it."""


@dataclass(frozen=True)
class UrlRule:
    """A Java regular expression over host and path, and tokens that every match contains."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for ``host/path``: it fits the host, its subdomains and paths that start alike.

    Longer rules outrank shorter ones.
    """
    literal = site if "/" in site else f"{site}/"
    host, _, path = literal.partition("/")
    literal = f"{host.lower()}/{path}"
    # A last token that the rule leaves open ("/en" also fits "/english") can't serve as key.
    whole = re.sub("[A-Za-z0-9]+$", "", literal)
    return UrlRule(literal, rf"^(?:[^/]*\.)?\Q{literal}\E", _tokens(whole), verdict, len(literal))


def word_rule(word: str, verdict: str = "block") -> UrlRule:
    """A rule for addresses that contain ``word`` between separators.  Site rules outrank it."""
    return UrlRule(f"*{word}*", rf"(?i)(?<![a-z0-9])\Q{word}\E(?![a-z0-9])", _tokens(word), verdict, 0)


def judge_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Judge every page address by the highest-ranking rule that matches it.

    Returns one row per row: the id, ``host`` (A-Z lower-cased), ``path``, ``rule`` (the
    site rule that decided, else NULL), ``verdict`` and ``pattern`` (the word rule that
    decided, else NULL).  An address that is NULL or has no ``://`` has an empty host and
    path and gets the default verdict.  Rules of equal rank are ordered by name.

    Each rule is filed under whichever of its tokens is rarest in the addresses at hand.
    An address looks up only its own tokens in that index and runs the regular expressions
    of the rules it finds there.  The index is a constant of the plan, as large as the rule
    list that the caller passes, so pages are neither shuffled nor joined.
    """
    rules = list(rules)
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url_col, parts, 1), _UPPER, _LOWER)
    judged = pages.select(
        F.col(id_col),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(url_col, parts, 2), F.lit("")).alias("path"),
    )
    address = F.concat("host", "path")
    tokens = F.array_distinct(F.split(F.translate(address, _UPPER, _LOWER), "[^a-z0-9]+"))
    if not rules:
        best = F.lit(None).cast("struct<rank:int,name:string,verdict:string>")
    else:
        index = _index(rules, _counts(judged, tokens, {t for r in rules for t in r.tokens}))
        found = F.flatten(F.transform(tokens, lambda t: F.filter(_slot(index, t, len(rules)), lambda r: r["token"] == t)))
        fitting = F.filter(found, lambda r: F.regexp_like(address, r["pattern"]))
        best = F.array_max(F.transform(fitting, lambda r: F.struct(r["rank"].alias("rank"), r["name"].alias("name"), r["verdict"].alias("verdict"))))
    return judged.withColumn("best", best).select(
        F.col(id_col), "host", "path",
        F.when(F.col("best.rank") > 0, F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("best.rank") == 0, F.col("best.name")).alias("pattern"),
    )


def _tokens(text: str) -> tuple[str, ...]:
    found = tuple(re.findall("[a-z0-9]+", text.lower()))
    if not found:
        raise ValueError(f"a rule needs a whole word to be found by: {text!r}")
    return found


def _counts(pages: DataFrame, tokens: Column, wanted: set[str]) -> dict[str, int]:
    """How many addresses contain each of the rules' tokens."""
    known = F.array(*map(F.lit, sorted(wanted)))
    rows = pages.select(F.explode(F.array_intersect(tokens, known)).alias("token")).groupBy("token").count().collect()
    return {r["token"]: r["count"] for r in rows}


def _index(rules: list[UrlRule], counts: dict[str, int]) -> Column:
    """An array of slots; a rule lies in the slot of its rarest token's checksum."""
    slots: list[list[dict]] = [[] for _ in rules]
    for rule in rules:
        key = min(rule.tokens, key=lambda t: (counts.get(t, 0), t))
        slots[crc32(key.encode()) % len(rules)].append({"token": key, **asdict(rule)})
    return constant(slots, "array<array<struct<token:string,name:string,pattern:string,verdict:string,rank:int>>>")


def _slot(index: Column, token: Column, size: int) -> Column:
    return F.get(index, F.pmod(F.crc32(token), F.lit(size)).cast("int"))
