"""Vector compression to short codes: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are fitted by rounds of assigning every part to its nearest entry
and moving the entries to the middle of their parts.  Most parts keep their
entry from round to round, which bounds on distances prove without measuring
any: every part carries its closest entries with a lower bound for each, one
outer bound for all others, and an upper bound for its own.  Only parts whose
bounds leave it open are measured again, in whole numbers, so the result is
the same as if all distances were measured in every round.  How many closest
entries a part carries follows from how many the last round needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import passing_tables, stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
# The share of parts whose next assignment the carried entries should settle.
SETTLED = 0.95
# Bounds are kept in single precision; this much covers their rounding.
ROUNDING = 1e-6


@dataclass
class Codebooks:
    """The entries of every part position and how far each just moved.

    ``held`` is how many closest entries the parts carried last, ``carried``
    how many they shall carry next.
    """

    entries: list[np.ndarray]
    carried: list[int]
    held: list[int] = field(default_factory=list)
    moved: list[np.ndarray] = field(default_factory=list)

    def digest(self) -> str:
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.ravel().tolist()).encode()).hexdigest()


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows to all entries."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)


def closest_entries(distances: np.ndarray, entries: np.ndarray, carried: int) -> tuple[np.ndarray, np.ndarray]:
    """Own entry and ``carried`` next ones of each row with their bounds, ties to the lower index.

    ``entries`` names the entry of each column.  The last bound is for what is not carried.
    """
    order = np.lexsort([entries, distances], axis=1)
    near = np.take_along_axis(entries, order, 1)
    bounds = np.sqrt(np.take_along_axis(distances, order, 1).astype(float))
    outer = bounds[:, carried + 1 : carried + 2] if bounds.shape[1] > carried + 1 else np.full((len(near), 1), np.inf)
    return near[:, : carried + 1], np.hstack([bounds[:, : carried + 1], outer])


def assign(
    x: np.ndarray, entries: np.ndarray, moved: np.ndarray | None, near: np.ndarray | None, bounds: np.ndarray | None, carried: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closest entries and bounds of every part after its codebook moved, and how many carried ones each part needed.

    Parts that no carried entry settles are measured against all entries;
    they need one more than there are.
    """
    everything = np.broadcast_to(np.arange(len(entries)), (len(x), len(entries)))
    if near is None:
        return *closest_entries(squared_distances(x, entries), everything, carried), np.zeros(len(x), np.int64)
    held = near.shape[1] - 1
    upper = bounds[:, 0] + moved[near[:, 0]]
    lower = np.hstack([bounds[:, 1:-1] - moved[near[:, 1:]], bounds[:, -1:] - moved.max()])
    # A bound holds for all entries behind it as well.
    lower = np.maximum(np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1], 0)
    needed = (upper[:, None] >= lower).sum(axis=1)
    bounds = np.hstack([upper[:, None], lower])
    some = np.flatnonzero((needed > 0) & (needed <= held))
    if len(some):
        own = x[some][:, None, :] - entries[near[some]]
        near[some], found = closest_entries((own * own).sum(axis=2), near[some], held)
        bounds[some, :-1] = found[:, :-1]
    if carried < held:
        bounds = np.hstack([bounds[:, : carried + 1], bounds[:, carried + 1 :].min(axis=1, keepdims=True)])
        near = near[:, : carried + 1]
    everywhere = np.flatnonzero(needed > held)
    if len(everywhere):
        near[everywhere], bounds[everywhere] = closest_entries(squared_distances(x[everywhere], entries), everything[everywhere], carried)
    return near, bounds, np.where(needed > held, len(entries), needed)


def _rows(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).ravel(), kind))


def _slices(widths: list[int]) -> list[slice]:
    ends = np.cumsum(widths)
    return [slice(int(e - w), int(e)) for e, w in zip(ends, widths)]


def _assigned(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` with the closest entries of all parts under ``books``.

    The first row of every batch also holds the batch's sums: for each
    position the summed parts of every entry, their counts, and how many
    parts needed how many carried entries.
    """
    sizes = [e.shape[1] for e in books.entries]
    parts, width = _slices(sizes), sum(sizes)
    first = not books.moved

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column("x"), width).astype(np.int64)
            if not first:
                old_near = _rows(batch.column("near"), sum(b + 1 for b in books.held)).astype(np.int64)
                old_bounds = _rows(batch.column("bounds"), sum(b + 2 for b in books.held)).astype(float)
                near_at, bounds_at = _slices([b + 1 for b in books.held]), _slices([b + 2 for b in books.held])
            near, bounds, sums, error = [], [], [], np.zeros(len(x), np.int64)
            for p, entries in enumerate(books.entries):
                own = x[:, parts[p]]
                state = (None, None, None) if first else (books.moved[p], old_near[:, near_at[p]], old_bounds[:, bounds_at[p]])
                n, b, needed = assign(own, entries, *state, books.carried[p])
                b[:, 0] *= 1 + ROUNDING
                b[:, 1:] *= 1 - ROUNDING
                member = (n[:, 0] == np.arange(len(entries))[:, None]).astype(np.int64)
                sums += [(member @ own).ravel(), member.sum(axis=1), np.bincount(needed, minlength=len(entries) + 1)]
                error += ((own - entries[n[:, 0]]) ** 2).sum(axis=1)
                near.append(n)
                bounds.append(b)
            total = np.concatenate(sums).tolist()
            columns = [
                batch.column("k"),
                batch.column("l"),
                batch.column("x"),
                _lists(np.hstack(near), pa.int8()),
                _lists(np.hstack(bounds).astype(np.float32), pa.float32()),
                pa.array(error, pa.int64()),
                pa.array([total] + [None] * (len(x) - 1), pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["k", "l", "x", "near", "bounds", "error", "sums"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"k {kinds['k']}, l {kinds['l']}, x array<int>, near array<tinyint>, bounds array<float>, error long, sums array<long>"
    return rows.mapInArrow(work, schema)


def _moved(assigned: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after every entry went to the middle of its parts; entries without parts stay.

    Reads one number for each component of the codebooks, however many vectors there are.
    """
    places = assigned.filter("sums IS NOT NULL").select(F.posexplode("sums").alias("place", "n"))
    total = places.groupBy("place").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect()
    sums = [int(r["n"]) for r in sorted(total, key=lambda r: r["place"])]
    entries, moved, wanted, start = [], [], [], 0
    for old, held in zip(books.entries, books.carried):
        count, size = old.shape
        summed, counts, needed = np.split(np.array(sums[start : start + count * (size + 2) + 1], object), [count * size, count * (size + 1)])
        start += count * (size + 2) + 1
        new = old.copy()
        for i, n in enumerate(counts):
            if n:
                new[i] = [s // n for s in summed[i * size : (i + 1) * size]]
        entries.append(new)
        moved.append(np.sqrt(((new - old) ** 2).sum(axis=1).astype(float)) * (1 + ROUNDING))
        covered = np.cumsum(needed.astype(float)) >= SETTLED * float(needed.sum())
        wanted.append(max(1, min(held, int(np.argmax(covered)))) if books.moved else held)
    return Codebooks(entries, wanted, books.carried, moved)


def compress_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``label``, ``code``, ``error`` and ``codebooks_sha256`` of every usable vector.

    Components become whole numbers, ``floor(4096 * x)``.  Vectors are cut
    into 8 consecutive parts of equal length (if that is impossible, the
    first ones are longer by one).  Each codebook starts as the parts of the
    16 vectors with the smallest keys, or of all if there are fewer.
    ``code`` names each part's entry by two hex digits, ``error`` is the
    squared distance from the entries, and ``codebooks_sha256`` is a digest
    of all entries.

    Left out are vectors that are null, empty or hold null or non-finite
    components, and those of another length than the one with the smallest
    key.  Repeated rows count as often as they occur.  An empty table gives
    no rows.  Components so large that squared distances would exceed a long
    count as the largest that do not (about 90,000 for 64 components).
    """
    def ends(x: Column) -> Column:
        return F.greatest(F.lit(-largest), F.least(F.lit(largest), x))

    number = F.transform(vector, lambda x: x.cast("double"))
    usable = rows.select(F.col(key).alias("k"), F.col(label).alias("l"), number.alias("v"))
    usable = usable.filter((F.size("v") > 0) & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    order = F.struct(F.col("k").isNull().alias("last"), "k")
    head = usable.agg(F.min(F.struct(order, F.size("v").alias("n")))["n"]).first()[0]
    width = head or 1
    largest = int((2**60 / width) ** 0.5)
    whole = F.transform("v", lambda x: F.floor(ends(x * SCALE)).cast("int"))
    with passing_tables() as lasting:
        table = stored(usable.filter(F.size("v") == width).select("k", "l", whole.alias("x")), "whole_vectors")
        smallest = [r["x"] for r in table.select(order.alias("o"), "x").orderBy("o", "x").limit(ENTRIES).collect()]
        entries = np.array_split(np.array(smallest, np.int64).reshape(-1, width), PARTS, axis=1)
        books = Codebooks(entries, [max(0, min(ENTRIES // 4, len(smallest) - 1))] * PARTS)
        for _ in range(ROUNDS if smallest else 0):
            table = stored(_assigned(table, books), "assigned_parts", instead_of=table)
            books = _moved(table, books)
        code = F.concat_ws("", F.transform("near", lambda n: F.lpad(F.lower(F.hex(n)), 2, "0")))
        last = _assigned(table, replace(books, carried=[0] * PARTS)) if smallest else table.select("*", F.array(F.lit(0)).alias("near"), F.lit(0).alias("error"))
        codes = lasting(last.select("k", "l", code.alias("code"), F.col("error").cast("long").alias("error")), "codes")
    return codes.select(F.col("k").alias(key), F.col("l").alias(label), "code", "error", F.lit(books.digest()).alias("codebooks_sha256"))
