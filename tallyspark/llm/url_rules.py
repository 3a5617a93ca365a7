"""Allow and block rules for urls, found through an index of literal tokens.

Every rule is a regular expression over ``host + path`` plus the literal
tokens that any url it fits must contain.  The rule is filed under the one
of its tokens that the fewest urls of the corpus hold.  A url looks up its
own tokens in that index, and only the rules found there run their
expression.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import free_name, let

ALLOW, BLOCK = "allow", "block"
TOKEN_BREAK = "[^a-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
INDEX_SLOTS = 4096


@dataclass(frozen=True)
class UrlRule:
    """``rank`` orders the rules that fit one url: the highest wins."""

    name: str
    action: str
    regex: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(host: str, path: str, action: str) -> UrlRule:
    """Fits ``host`` and its subdomains where the url's path starts with ``path``."""
    closed = bool(re.search("[^a-z0-9]$", path)) or not path
    tokens = [t for t in re.split(TOKEN_BREAK, f"{host}{path}") if t]
    if not closed:
        tokens = tokens[:-1]
    regex = f"^([^/]*[.])?{re.escape(host)}" + (re.escape(path) if path else "(/|$)")
    return UrlRule(f"{host}{path}", action, regex, tuple(tokens), len(host) + len(path))


def phrase_rule(phrase: str, action: str = BLOCK) -> UrlRule:
    """Fits urls that hold the words of ``phrase`` next to each other, as whole tokens."""
    tokens = tuple(phrase.split())
    regex = f"(^|[^a-z0-9]){'[^a-z0-9]+'.join(map(re.escape, tokens))}([^a-z0-9]|$)"
    return UrlRule(phrase, action, regex, tokens, len(phrase))


# Phrases of spam, gambling, adult and piracy sites.
BLOCKED_PHRASES = (
    "cheap pills", "buy pills", "online pharmacy", "viagra", "cialis", "casino", "online casino",
    "poker", "betting", "slots", "payday loans", "free money", "porn", "xxx", "sex", "nude",
    "escort", "torrent", "warez", "crack", "keygen", "replica watches", "phishing", "malware",
)
PHRASE_RULES = tuple(phrase_rule(p) for p in BLOCKED_PHRASES)


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(place: Column) -> Column:
    """Distinct tokens of a lower-cased ``host + path``; the empty token stands for rules without any."""
    return F.array_distinct(F.array_append(F.split(place, TOKEN_BREAK), F.lit("")))


def rule_index(urls: DataFrame, place: Column, rules: Sequence[UrlRule]) -> dict[str, list[UrlRule]]:
    """Rules by the token of theirs that the fewest urls hold.

    Only the counts of tokens that occur in rules reach the driver.
    """
    wanted = sorted({t for r in rules for t in r.tokens})
    seen = {}
    if wanted:
        known = F.array_intersect(url_tokens(place), F.lit(wanted))
        counts = urls.select(F.explode(known).alias("token")).groupBy("token").count()
        seen = {r["token"]: r["count"] for r in counts.collect()}
    index: dict[str, list[UrlRule]] = {}
    for r in rules:
        index.setdefault(min(r.tokens, key=lambda t: (seen.get(t, 0), t), default=""), []).append(r)
    return index


def _index_column(index: dict[str, list[UrlRule]]) -> Column:
    """The index as one constant array of slots, so that a token reaches its rules in one step."""
    schema = "array<array<struct<token:string,regex:string,rank:int,name:string,action:string>>>"
    tokens = sorted(index)
    slots: list[list[dict]] = [[] for _ in range(INDEX_SLOTS)]
    for token in tokens:
        for r in index[token]:
            slots[_slot(token)].append(
                {"token": token, "regex": r.regex, "rank": r.rank, "name": r.name, "action": r.action}
            )
    return F.from_json(F.lit(json.dumps(slots)), schema)


def _slot(token: str) -> int:
    """CRC-32 modulo the number of slots, as Spark computes it."""
    import zlib

    return zlib.crc32(token.encode()) % INDEX_SLOTS


def best_rule(place: Column, index: dict[str, list[UrlRule]]) -> Column:
    """The winning rule of a url as a struct of rank, name and action; null if none fits."""

    def fetch(slots: Column) -> Column:
        found = F.transform(
            url_tokens(place),
            lambda t: F.filter(
                F.get(slots, (F.crc32(t.cast("binary")) % INDEX_SLOTS).cast("int")), lambda r: r["token"] == t
            ),
        )
        fits = F.filter(F.flatten(found), lambda r: F.rlike(place, r["regex"]))
        return F.array_max(F.transform(fits, lambda r: F.struct(r["rank"], r["name"], r["action"])))

    return let(_index_column(index), fetch)


def judge_urls(
    pages: DataFrame,
    site_rules: Sequence[UrlRule],
    phrase_rules: Sequence[UrlRule] = PHRASE_RULES,
    url: str = "url",
    name: str = "judged",
) -> DataFrame:
    """``pages`` with a struct column of host, path, rule and verdict.

    The longest fitting site rule decides.  Where none fits, a fitting
    phrase rule does, and a url that nothing fits is allowed.  A null url or
    one without ``://`` has an empty host and path and is allowed.  Every
    row is kept, repeated ones too; if ``pages`` has a column called
    ``name``, underscores are added to the new one.  The rules are
    arguments and travel with the plan, so nothing is shuffled.
    """
    name = free_name(pages, name)
    place = F.concat(url_host(F.col(url)), url_path(F.col(url)))
    lower = F.lower(place)
    site = best_rule(place, rule_index(pages, lower, site_rules)) if site_rules else None
    phrase = best_rule(lower, rule_index(pages, lower, phrase_rules)) if phrase_rules else None
    none = F.lit(None).cast("struct<rank:int,name:string,action:string>")
    both = F.struct(
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
        (none if site is None else site).alias("site"),
        (none if phrase is None else phrase).alias("phrase"),
    )
    return pages.withColumn(
        name,
        let(
            both,
            lambda b: F.struct(
                b["host"].alias("host"),
                b["path"].alias("path"),
                b["site"]["name"].alias("rule"),
                F.coalesce(b["site"]["action"], b["phrase"]["action"], F.lit(ALLOW)).alias("verdict"),
                b["phrase"]["name"].alias("phrase"),
            ),
        ),
    )
