"""Packing documents into sequences of a fixed length by fitted length patterns.

Documents become pieces of at most one sequence.  The histogram of piece
lengths is all that is needed to plan the packing: patterns of two or three
lengths that fill a sequence exactly are fitted to it by non-negative least
squares, their repeat counts are rounded, and what remains is packed by best
fit.  The plan is then dealt out to the pieces by their rank within their
length.  The plan's size depends on the sequence length only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import stored
from tallyspark.llm.tokens import cached_encoding, read_definition
from tallyspark.operators.relational import number_rows

SEQUENCE = 1024
STEPS = 300


def exact_patterns(size: int) -> np.ndarray:
    """All pairs and triples of lengths, longest first, that add up to ``size``; 0 fills a pair up."""
    a, b = np.meshgrid(np.arange(1, size), np.arange(1, size), indexing="ij")
    c = size - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative least squares of pattern repeats against the histogram, by accelerated projected gradient."""
    x = np.zeros(len(patterns))
    y, t = x, 1.0
    target = histogram.astype(float)
    target[0] = 0.0
    used = np.bincount(patterns.ravel(), minlength=len(target)).astype(float)
    rate = 1.0 / (3.0 * used[1:].max())
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), weights=np.repeat(y, 3), minlength=len(target))
        short = target - made
        short[0] = 0.0
        new = np.maximum(0.0, y + rate * short[patterns].sum(axis=1))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def _best_fill(free: np.ndarray, space: int) -> list[int]:
    """Lengths still available that fill ``space`` best: exactly by one or two, else the longest that fits."""
    fill: list[int] = []
    while space > 0:
        if free[space] > 0:
            return [*fill, space]
        low = np.arange(1, space // 2 + 1)
        pair = low[(free[low] > 0) & (free[space - low] > (low == space - low))]
        if len(pair):
            return [*fill, space - int(pair[0]), int(pair[0])]
        fits = np.flatnonzero(free[1 : space + 1])
        if not len(fits):
            return fill
        fill.append(int(fits[-1]) + 1)
        free[fill[-1]] -= 1
        space -= fill[-1]
    return fill


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with repeat counts that use up ``histogram`` (counts by length, 0 to the sequence).

    The fitted repeats are rounded down.  Placing only half of them leaves
    more lengths to choose from for the rest, so both plans are made and the
    one with fewer sequences is taken.
    """
    size = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    full = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    patterns = exact_patterns(size)
    if not left.any() or not len(patterns):
        return full + _pack_rest(left)
    fitted = fit_repeats(patterns, left)
    plans = [_rounded_plan(patterns, (share * fitted).astype(np.int64), left.copy()) for share in (1.0, 0.5)]
    return full + min(plans, key=lambda plan: sum(n for _, n in plan))


def _rounded_plan(patterns: np.ndarray, repeats: np.ndarray, left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    plan = []
    for i in np.flatnonzero(repeats):
        lengths = tuple(int(n) for n in patterns[i] if n)
        n = min([int(repeats[i]), *(int(left[m]) // lengths.count(m) for m in lengths)])
        if n > 0:
            plan.append((lengths, n))
            for m in lengths:
                left[m] -= n
    return plan + _pack_rest(left)


def _pack_rest(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best fit for what the patterns leave over, longest pieces first."""
    plan, size = [], len(left) - 1
    for longest in range(size, 0, -1):
        while left[longest] > 0:
            free = left.copy()
            free[longest] -= 1
            lengths = (longest, *_best_fill(free, size - longest))
            n = min(int(left[m]) // lengths.count(m) for m in lengths)
            plan.append((lengths, n))
            for m in lengths:
                left[m] -= n
    return plan


def plan_slots(plan: list[tuple[tuple[int, ...], int]], size: int) -> pd.DataFrame:
    """For each length, runs of ranks with the sequence and offset of their first piece."""
    next_rank = np.zeros(size + 1, np.int64)
    rows, sequence = [], 0
    for lengths, n in plan:
        offset = 0
        for m in lengths:
            rows.append((m, int(next_rank[m]), sequence, offset))
            next_rank[m] += n
            offset += m
        sequence += n
    slots = pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64")
    return slots.sort_values(["length", "rank"], ignore_index=True)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end: int, key: str, text: str) -> DataFrame:
    """Each document's ids and the end token, cut into pieces; only the first may be short."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = cached_encoding(definition.value)
        for batch in batches:
            rows = []
            for k, t in zip(batch["k"], batch["t"]):
                ids = np.append(encoding.encode_to_numpy(t or "", allowed_special="all"), end).astype("<u4")
                first = (len(ids) - 1) % size + 1
                ends = range(first, len(ids) + 1, size)
                start = 0
                for piece, stop in enumerate(ends):
                    rows.append((k, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start = stop
            columns = list(zip(*rows)) or [()] * 5
            key_column = pd.Series(columns[0], dtype=batch["k"].dtype)
            yield pd.DataFrame({"k": key_column, **dict(zip(("piece", "start", "length", "ids_crc32"), columns[1:]))})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.selectExpr(f"`{key}` AS k", f"`{text}` AS t")
    return rows.mapInPandas(cut, f"k {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Returns ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  A null or empty text is one piece that
    holds the end token only; repeated rows are packed as often as they
    occur; an empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, size, end, key, text), "pieces")
    histogram = np.zeros(size + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        histogram[r["length"]] = r["count"]
    slots = plan_slots(packing_plan(histogram), size)
    # One sorted number per run: its length above, its first rank below.
    table = docs.sparkSession.sparkContext.broadcast(
        ((slots["length"].to_numpy() << 48) + slots["rank"].to_numpy(), slots["sequence"].to_numpy(), slots["offset"].to_numpy())
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, sequence, offset = table.value
        for batch in batches:
            wanted = (batch["length"].to_numpy() << 48) + batch.pop("rank").to_numpy() - 1
            run = np.searchsorted(runs, wanted, side="right") - 1
            yield batch.assign(sequence_id=sequence[run] + wanted - runs[run], offset=offset[run])

    ranked = number_rows(pieces, ["length"], [F.col("ids_crc32")], name="rank")
    ranked = ranked.select("k", "piece", "start", "length", "ids_crc32", F.col("rank").cast("long"))
    kind = docs.schema[key].dataType.simpleString()
    schema = f"k {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInPandas(place, schema).withColumnRenamed("k", key)
