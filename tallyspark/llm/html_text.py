"""Main text of web pages by template deduction over the pages of a host.

A page is a sequence of tokens: its elements, named by their path, and its
runs of text.  Tokens that occur equally often on the same articles of a
host share an occurrence vector and form an equivalence class.  A class that
covers most of the host's articles belongs to the template if the element it
stands in does too.  Text of the template is dropped, and so are elements
that hold menus, notices and the like; the slots that remain are the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyspark.llm.frames import free_name, stored
from tallyspark.llm.url_rules import url_host

# Elements whose content is never shown as text, and those that hold other things than the article.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "math", "object", "xmp"}
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "param",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr", "acronym", "input",
}
# Words of class, id and role that name such things when the element itself does not.
HINTS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "banner", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "alert", "popup", "modal", "overlay",
    "sidebar", "side", "widget", "widgets", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs",
    "header", "masthead", "footer", "comment", "comments", "reply", "replies", "disqus", "respond", "related",
    "recommended", "share", "sharing", "social", "newsletter", "subscribe", "signup", "login", "search", "pagination",
    "pager", "toolbar", "copyright", "legal", "complementary", "contentinfo",
}
MAIN = {"article", "main"}
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>" + "|".join(sorted(RAW)) + r")\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
SPACES = re.compile(r"\s+")
# A class must cover this share of a host's different articles, and so many of them.
MIN_SHARE, MIN_ARTICLES = 0.5, 5
# An element marked as article is the page's article from this share of its text on.
MIN_ARTICLE = 0.1


def _hinted(attributes: str) -> bool:
    return any(
        HINTS.intersection(re.split(r"[^a-z]+", value.lower())) for _, value in NAMES.findall(attributes)
    )


def page_runs(page: str | None) -> list[tuple[int, str, str, bool]]:
    """Text runs outside of menus and the like: block number, element path, raw text, inside an article.

    An article that starts inside an unclosed menu, header, footer or form
    ends it.  An element that only its class, id or role names as a menu or
    the like is left out unless it holds the page's article or, on a page
    without one, most of the text.
    """
    runs, block = [], 0
    # Of each open element: tag, left out, inside an article, numbers of the hinted elements and of the articles around.
    stack: list[tuple[str, bool, bool, tuple[int, ...], tuple[int, ...]]] = [("", False, False, (), ())]
    hints_of: dict[int, tuple[int, ...]] = {}
    for number, m in enumerate(TOKEN.finditer(page or "")):
        text = m["text"]
        if text is not None:
            if not stack[-1][1]:
                runs.append((block, "/".join(s[0] for s in stack[-4:]), text, *stack[-1][2:]))
            continue
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        if tag not in INLINE:
            block += 1
        elif tag in ("br", "img", "wbr") and not stack[-1][1]:
            runs.append((block, "", " ", *stack[-1][2:]))
        if m["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in VOID or m["attributes"].endswith("/") and tag not in MAIN:
            continue
        if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and stack[-1][0] == tag:
            stack.pop()
        _, dropped, main, hints, articles = stack[-1]
        hinted = tag not in ("html", "body") and _hinted(m["attributes"])
        if tag in MAIN and dropped and not hinted and not any(s[0] == "aside" for s in stack):
            dropped = any(s[1] and s[0] not in ASIDE for s in stack)
        if tag in ASIDE:
            dropped = True
        elif hinted:
            hints = (*hints, number)
        if tag in MAIN and not dropped:
            main, articles = True, (*articles, number)
            hints_of[number] = hints
        stack.append((tag, dropped, main, hints, articles))
    passed = _passed_hints(runs, hints_of)
    return [run[:4] for run in runs if passed.issuperset(run[4])]


def _passed_hints(runs: list[tuple], hints_of: dict[int, tuple[int, ...]]) -> set[int]:
    """The hinted elements that hold the page's article or, without one, most of its text."""
    if not any(run[4] for run in runs):
        return set()
    sizes: Counter[int] = Counter()
    total = 0
    for _, _, text, _, hints, articles in runs:
        size = len(text.strip())
        total += size
        for number in {*hints, *articles}:
            sizes[number] += size
    # Hints around an article speak against it, as those around comments do.
    articles = [a for a in hints_of if sizes[a] >= MIN_ARTICLE * total]
    if articles:
        return set(hints_of[max(articles, key=lambda a: sizes[a] / 4 ** len(hints_of[a]))])
    return {number for number, size in sizes.items() if 2 * size > total}


def blocks_of(runs: list[tuple[int, str, str, bool]]) -> list[tuple[str, str, bool]]:
    """Runs joined to blocks: path, text with single spaces, inside an article."""
    out: list[tuple[str, str, bool]] = []
    i = 0
    while i < len(runs):
        j = i
        while j < len(runs) and runs[j][0] == runs[i][0]:
            j += 1
        text = SPACES.sub(" ", html.unescape("".join(r[2] for r in runs[i:j]))).strip()
        if text:
            out.append((runs[i][1], text, runs[i][3]))
        i = j
    return out


def _hash(values: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(values, dtype=object), categorize=False).view(np.int64)


def page_tokens(page: str | None) -> tuple[str, list[tuple[str, str]]]:
    """The page's longest block, which identifies its article, and its tokens with the element each stands in."""
    blocks = blocks_of(page_runs(page))
    article = max((b[1] for b in blocks), key=len, default="")
    return article, [t for path, text, _ in blocks for t in ((path, ""), (f"{path}\n{text}", path))]


def host_templates(pages: DataFrame, host: str, content: str) -> DataFrame:
    """``host`` and ``texts``, the hashes of the text blocks of its template.

    Copies of an article count once, so that an article published often on a
    host is not taken for template.  Only sums and counts per token are
    shuffled; no task holds a host.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (h, article, token, parent)
                for h, page in zip(batch["h"], batch["c"])
                for article, found in [page_tokens(page)]
                for token, parent in [("", ""), *found]
            ]
            columns = list(zip(*rows)) or [()] * 4
            hashed = {n: _hash(list(c)) for n, c in zip(("article", "token", "parent"), columns[1:])}
            yield pd.DataFrame({"h": list(columns[0]), **hashed})

    found = pages.select(F.col(host).alias("h"), F.col(content).alias("c")).mapInPandas(
        tokens, "h string, article long, token long, parent long"
    )
    per_article = found.groupBy("h", "token", "parent", "article").agg(F.count(F.lit(1)).alias("n"))
    # The occurrence vector of a token, as an order-free sum of hashes of (article, times).
    vector = F.sum(F.xxhash64("article", "n").cast("decimal(20,0)")).alias("vector")
    counted = per_article.groupBy("h", "token", "parent").agg(F.count(F.lit(1)).alias("articles"), vector)
    counted = stored(counted.filter(F.col("articles") >= MIN_ARTICLES), "html_tokens")
    root = F.lit(int(_hash([""])[0]))
    totals = counted.filter((F.col("token") == root) & (F.col("parent") == root)).select(
        "h", F.col("articles").alias("all_articles")
    )
    classes = counted.groupBy("h", "vector").agg(
        F.max("articles").alias("support"), F.collect_set(F.struct("token", "parent")).alias("members")
    )
    valid = classes.join(totals, "h").filter(F.col("support") >= MIN_SHARE * F.col("all_articles"))
    members = valid.select("h", F.explode("members").alias("m")).select("h", "m.token", "m.parent")
    elements = members.select("h", F.col("token").alias("parent")).distinct()
    nested = members.filter(F.col("parent") != root).join(elements, ["h", "parent"], "left_semi")
    return nested.groupBy("h").agg(F.collect_set("token").alias("texts"))


def main_text(page: str | None, template: set[int]) -> str:
    """The page's blocks outside of the template."""
    blocks = blocks_of(page_runs(page))
    if template and blocks:
        hashes = _hash([f"{path}\n{text}" for path, text, _ in blocks]).tolist()
        blocks = [b for b, h in zip(blocks, hashes) if h not in template]
    return "\n".join(text for _, text, _ in blocks)


def extract_text(pages: DataFrame, url: str = "url", content: str = "html", name: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page in place of its HTML, as column ``name``.

    Null and empty pages give an empty text.  Pages without a host share
    one template group.  Broken markup never fails a page.  All other
    columns are kept; if one is called ``name``, the new one gets
    underscores.
    """
    name, host, texts = (free_name(pages, n) for n in (name, "page_host", "template_texts"))
    hosted = pages.withColumn(host, url_host(F.col(url)))
    templates = stored(host_templates(hosted, host, content), "templates")
    templates = templates.select(F.col("h").alias(host), F.col("texts").alias(texts))
    joined = hosted.join(templates, host, "left").drop(host)
    kept = [c for c in pages.columns if c != content]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = zip(batch.pop(content), batch.pop(texts))
            yield batch.assign(**{name: [main_text(p, set() if t is None else set(t)) for p, t in pairs]})

    fields = [pages.schema[c] for c in kept]
    schema = StructType([*fields, StructField(name, StringType())])
    return joined.select(*kept, content, texts).mapInPandas(extract, schema)
