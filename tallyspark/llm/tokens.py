"""Token counts and token ids of whole texts with public tokenizer files."""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Entries a task keeps of counts it has worked out; the table is emptied when full.
CACHE_ENTRIES = 400_000


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _parts(spec: dict, kind: str) -> list[dict]:
    return spec.get(kind) or [spec]


class WordCounter:
    """Counts tokens of a byte-pair tokenizer with word ends, without merging whole words.

    The vocabulary is tested once: a string that encodes alone as one token
    counts as one wherever it stands as a pre-token.  Only other pre-tokens
    are merged, and their counts are remembered.  White space separates
    pre-tokens, so a text is the sum of its parts between spaces.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        split = next(p for p in _parts(spec["pre_tokenizer"], "pretokenizers") if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        # Control characters and special tokens are left to the tokenizer itself.
        self.unusual = re.compile("|".join([r"[\x00-\x1f\x7f-\x9f]", *map(re.escape, self.special)]))
        end = spec["model"]["end_of_word_suffix"] or ""
        words = [t[: -len(end)] for t in spec["model"]["vocab"] if t.endswith(end) and t.isascii()]
        alone = self.merged([w for w in words if self.pattern.fullmatch(w) and w == w.lower()])
        self.counts = {w: 1 for w, n in alone.items() if n == 1}
        self.whole = dict(self.counts)
        self.parts: dict[str, int] = {}

    def merged(self, pieces: list[str]) -> dict[str, int]:
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return {p: len(e) for p, e in zip(pieces, encoded)}

    def pre_tokens(self, part: str) -> list[str]:
        part = part if part.isascii() else unicodedata.normalize("NFC", part)
        # One character at a time: a final sigma is lowered like any other.
        lower = part.lower() if part.isascii() else "".join(c.lower() for c in part)
        return self.pattern.findall(lower)

    def learn(self, parts: set[str]) -> None:
        """Work out the counts of parts not seen before, in one batch."""
        if len(self.parts) + len(parts) > CACHE_ENTRIES:
            self.parts, self.counts = {}, dict(self.whole)
            return self._learn(parts)
        return self._learn({p for p in parts if p not in self.parts})

    def _learn(self, new: set[str]) -> None:
        odd = [p for p in new if self.unusual.search(p)]
        cut = {p: self.pre_tokens(p) for p in new.difference(odd)}
        rest = {t for tokens in cut.values() for t in tokens if t not in self.counts}
        self.counts.update(self.merged(list(rest)))
        self.parts.update(self.merged(odd))
        counts = self.counts
        self.parts.update({p: sum([counts[t] for t in tokens]) for p, tokens in cut.items()})

    def count(self, texts: list[str]) -> list[int]:
        split = [t.split(" ") for t in texts]
        self.learn(set().union(*split))
        known = self.parts
        return [sum([known[p] for p in parts]) for parts in split]


@functools.lru_cache(maxsize=2)
def word_counter(definition: str) -> WordCounter:
    return WordCounter(definition)


def _groups(texts: list[str], characters: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cuts a list into runs of about so many characters; a longer text is a run of its own."""
    start, held = 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t) > characters:
            yield start, i
            start, held = i, 0
        held += len(t)
    if start < len(texts):
        yield start, len(texts)


def read_definition(spark, path: str) -> str:
    """A tokenizer's JSON file, read on the driver; any path that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    A null text counts as empty and has no tokens.  Special strings inside a
    text count as the tokenizer treats them by default.  Rows are neither
    merged nor reordered, and other columns are not read.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = word_counter(definition.value)
        for batch in batches:
            texts = ["" if t is None else t for t in batch["t"]]
            n = [c for a, b in _groups(texts) for c in counter.count(texts[a:b])]
            yield pd.DataFrame({"k": batch["k"], "n_bytes": [len(t.encode()) for t in texts], "n_tokens": n})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.selectExpr(f"`{key}` AS k", f"`{text}` AS t")
    return rows.mapInPandas(count, f"k {kind}, n_bytes long, n_tokens long").withColumnRenamed("k", key)


def byte_encoding(definition: str) -> tiktoken.Encoding:
    """A byte-level tokenizer file as a tiktoken encoding with the same ids.

    Such files write each byte as a printable character: printable Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on.
    """
    spec = json.loads(definition)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def cached_encoding(definition: str) -> tiktoken.Encoding:
    return byte_encoding(definition)
