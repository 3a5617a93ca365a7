"""Removal of passages that an earlier document already holds, by merged suffix indexes.

A passage counts from 50 bytes on.  Every 50-byte window is filed under the
smallest hash of its 24-byte grams, so equal windows meet under one key.
Keys seen in a single document are passed over.  For the others the text
around the key is indexed: each shard's suffixes are sorted once into a
Burrows-Wheeler transform, and the transforms are merged by refining their
interleave one symbol at a time.  After 50 refinements, suffixes in one block
share their first 50 bytes, and the block's smallest document keeps them.
Texts under different keys share no window, so they are merged a few keys at
a time, and the work for a text does not depend on the size of the corpus.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.near_duplicates import GOLDEN, mix

WINDOW = 50
# Long grams seldom repeat by chance, so that most repeated keys belong to repeated passages; but longer ones mean
# more keys.
GRAM = 24
CHUNK = 1 << 20
GROUP_BYTES = 4_000_000
HALF = np.uint64(32)
BUCKETS_PER_PARTITION = 4
GROUPS_PER_BUCKET = 2
# What is merged at once should fit a processor's cache, as every refinement goes through it in random order.
MERGE_BYTES = 1 << 16
SHARD_BYTES = 1 << 14
SEGMENT_COLUMNS = ["g", "bucket", "k", "i", "start", "length", "key", "text"]
SEGMENTS = "g long, bucket int, k binary, i binary, start binary, length binary, key binary, text binary"
SEGMENT_NUMBERS = {"k": np.int64, "i": np.uint32, "start": np.uint32, "length": np.uint32, "key": np.uint32}


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A polynomial hash of every gram, put together from those of lengths that are powers of two."""
    h, size, factor = data.astype(np.uint64) + np.uint64(1), 1, int(GOLDEN)
    total, done = np.zeros(len(data) + 1, np.uint64), 0
    while True:
        if GRAM & size:
            grams = len(data) - done - size + 1
            total, done = total[:grams] * np.uint64(factor) + h[done : done + grams], done + size
        if 2 * size > GRAM:
            return total
        h = h[:-size] * np.uint64(factor) + h[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)


def window_keys(data: np.ndarray) -> np.ndarray:
    """For each 50-byte window, the smallest hash of the grams in it."""
    if len(data) < WINDOW:
        return np.zeros(0, np.uint64)
    if len(data) > CHUNK + WINDOW:
        return np.concatenate([window_keys(data[i : i + CHUNK + WINDOW - 1]) for i in range(0, len(data) - WINDOW + 1, CHUNK)])
    h, width, size = mix(gram_hashes(data)), WINDOW - GRAM + 1, 1
    while 2 * size <= width:
        h, size = np.minimum(h[:-size], h[size:]), 2 * size
    return np.minimum(h[: len(h) - width + size], h[width - size :])


def key_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows under one key: key, first window, number of windows."""
    keys = window_keys(data)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], starts, np.diff(np.append(starts, len(keys)))


def _slots(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key and its low half as one number; equal keys share it, others hardly ever do."""
    return (keys >> HALF) % np.uint64(buckets) << HALF | keys & np.uint64(0xFFFFFFFF)


def _group_slots(buckets: int, table: pa.Table) -> pa.Table:
    """Slots of the keys in a group of texts, by bucket, with a bit for those of several texts."""
    rows = table.select(["g", "t"]).to_pandas()
    own = [np.unique(_slots(key_runs(np.frombuffer(t, np.uint8))[0], buckets)) for t in rows["t"]]
    slots, texts = np.unique(np.concatenate(own), return_counts=True)
    bucket, first = np.unique(slots >> HALF, return_index=True)
    cuts = list(zip(first, [*first[1:], len(slots)]))
    low = slots.astype(np.uint32)
    return pa.table(
        {
            "g": np.full(len(bucket), rows["g"].iloc[0]),
            "bucket": bucket.astype(np.int32),
            "slots": pa.array([low[a:b].tobytes() for a, b in cuts], pa.binary()),
            "several": pa.array([np.packbits(texts[a:b] > 1).tobytes() for a, b in cuts], pa.binary()),
        }
    )


def _repeated_slots(rows: pd.DataFrame) -> pd.DataFrame:
    """For each group of texts, those of its slots in one bucket that several texts of the corpus hold."""
    ends = np.cumsum(rows["slots"].map(len).to_numpy() // 4)
    low = np.frombuffer(b"".join(rows["slots"]), np.uint32)
    bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=len(s) // 4) for s, b in zip(rows["slots"], rows["several"])]
    _, place = np.unique(low, return_inverse=True)
    repeated = (np.bincount(place, weights=1 + np.concatenate(bits)) > 1)[place]
    slots = low | np.uint64(rows["bucket"].iloc[0]) << HALF
    found = [s[r].tobytes() for s, r in zip(np.split(slots, ends[:-1]), np.split(repeated, ends[:-1]))]
    out = pd.DataFrame({"g": rows["g"].to_numpy(), "slots": found})
    return out[out["slots"].map(len) > 0]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the text's rotations in the order of their first 64 symbols.

    The first sort compares as many symbols as fit one number, each further
    one twice as many as before.
    """
    key, size, bits = text.astype(np.uint64), 1, 8 * text.itemsize
    while size * bits < 64:
        key = key << np.uint64(size * bits) | np.roll(key, -size)
        size *= 2
    order = np.argsort(key)
    while size < 64:
        ordered, rank = key[order], np.empty_like(key)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        top = rank[order[-1]] + np.uint64(1)
        if top == len(text):
            break
        key = rank * top + np.roll(rank, -size)
        order = np.argsort(key)
        size *= 2
    return order


def merge_transforms(transforms: list[np.ndarray], depth: int = WINDOW) -> list[np.ndarray]:
    """Block numbers of every shard's suffixes, in the shard's own order, after merging all shards.

    The interleave says which shard each place of the merged order belongs
    to.  One refinement sorts the places by the symbol before their suffix,
    which gives the order by one symbol more.  Suffixes share a block as long
    as all symbols compared so far are equal.
    """
    symbols = np.concatenate(transforms)
    numbers = np.arange(len(transforms)).astype(np.min_scalar_type(len(transforms)))
    shard = np.repeat(numbers, [len(t) for t in transforms])
    block, blocks = np.zeros(len(symbols), np.int32), 0
    for _ in range(depth):
        before = np.empty_like(symbols)
        before[np.argsort(shard, kind="stable")] = symbols
        order = np.argsort(before, kind="stable")
        shard, before, block = shard[order], before[order], block[order]
        new = (before[1:] != before[:-1]) | (block[1:] != block[:-1])
        block = np.concatenate([[0], np.cumsum(new, dtype=np.int32)]).astype(np.int32)
        if block[-1] == blocks:
            break
        blocks = int(block[-1])
    return np.split(block[np.argsort(shard, kind="stable")], np.cumsum([len(t) for t in transforms])[:-1])


def window_classes(shards: list[list[bytes]]) -> list[list[np.ndarray]]:
    """For each text of each shard, a class number per window: equal numbers, equal windows."""
    orders, transforms = [], []
    for texts in shards:
        text = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8)
        # Zero ends a text.  UTF-8 has no byte 255, so the others fit a byte; broken text may need more.
        text = text + (np.uint8(1) if text.max() < 255 else np.uint16(1))
        text[np.cumsum([len(t) + 1 for t in texts]) - 1] = 0
        order = suffix_order(text)
        orders.append(order)
        transforms.append(text[order - 1])
    out = []
    for texts, order, block in zip(shards, orders, merge_transforms(transforms)):
        classes = np.empty(len(order), np.int64)
        classes[order] = block
        ends = np.cumsum([len(t) + 1 for t in texts])
        out.append([classes[e - len(t) - 1 : e - WINDOW] for t, e in zip(texts, ends)])
    return out


def _group_segments(buckets: int, table: pa.Table, slots_table: pa.Table) -> pa.Table:
    """Texts around repeated keys by bucket; in buckets below 0 the ranges that the group settles itself."""
    rows, repeated = table.select(["g", "k", "p", "t"]).to_pandas(), slots_table.to_pandas()
    kinds = (pa.int64(), pa.int32(), *[pa.binary()] * 6)
    schema = pa.schema(list(zip(SEGMENT_COLUMNS, kinds)))
    known = np.sort(np.frombuffer(b"".join(repeated["slots"]), np.uint64))
    if not len(known):
        return schema.empty_table()
    held, settled = defaultdict(list), []
    first_of: dict[bytes, int] = {}
    for i, (k, t) in enumerate(rows.sort_values(["k", "p"])[["k", "t"]].itertuples(index=False)):
        keys, starts, counts = key_runs(np.frombuffer(t, np.uint8))
        slots = _slots(keys, buckets)
        hit = known[np.minimum(np.searchsorted(known, slots), len(known) - 1)] == slots
        spots = zip(keys[hit].tolist(), starts[hit].tolist(), (counts[hit] + WINDOW - 1).tolist())
        for key, start, length in spots:
            text = t[start : start + length]
            if first_of.setdefault(text, k) == k:
                held[(key >> 32) % buckets].append((k, i, start, length, key & 0xFFFFFFFF, text))
            else:
                settled.append((i, start, start + length))
    if settled:
        ranges = _joined(np.zeros(len(settled), np.int64), *np.array(settled, np.int64).T)
        held[-1 - int(rows["g"].iloc[0]) % buckets] = [(0, i, start, stop - start, 0, b"") for _, i, start, stop in ranges.itertuples(index=False)]
    out = []
    for bucket, found in held.items():
        *numbers, texts = zip(*found)
        packed = [np.array(n, kind).tobytes() for n, kind in zip(numbers, SEGMENT_NUMBERS.values())]
        out.append((rows["g"].iloc[0], bucket, *packed, b"".join(texts)))
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*out), schema.types)], schema=schema) if out else schema.empty_table()


def _joined(g: np.ndarray, i: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pd.DataFrame:
    """Byte ranges per text ``i`` of group ``g``, with ranges that touch or overlap joined."""
    rows = pd.DataFrame({"g": g, "i": i, "start": start, "stop": stop}, dtype=np.int64).sort_values(["g", "i", "start"])
    if not len(rows):
        return rows
    reach = rows.groupby(["g", "i"])["stop"].cummax().shift(fill_value=-1).to_numpy()
    owner = rows[["g", "i"]].to_numpy()
    same = np.concatenate([[False], (owner[1:] == owner[:-1]).all(axis=1)])
    first = np.flatnonzero(~(same & (rows["start"].to_numpy() <= reach)))
    out = rows.iloc[first].copy()
    out["stop"] = np.maximum.reduceat(rows["stop"].to_numpy(), first)
    return out


def _merges(keys: np.ndarray, sizes: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Texts to merge together, as shards of their indexes: whole keys, of about ``MERGE_BYTES`` unless one has more."""
    order = np.argsort(keys, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    merge = np.repeat(before[first] // MERGE_BYTES, np.diff(np.append(first, len(order))))
    for members in np.split(np.arange(len(order)), np.flatnonzero(np.diff(merge)) + 1):
        shard = (before[members] - before[members[0]]) // SHARD_BYTES
        yield np.split(order[members], np.flatnonzero(np.diff(shard)) + 1)


def _repeated_ranges(bucket: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges of a bucket's documents that a smaller document holds too."""
    k, i, start, length, key = (np.frombuffer(b"".join(bucket[c]), kind) for c, kind in SEGMENT_NUMBERS.items())
    g = np.repeat(bucket["g"].to_numpy(), bucket["k"].map(len).to_numpy() // 8)
    start, stop = start.astype(np.int64), start.astype(np.int64) + length
    if bucket["bucket"].iloc[0] < 0:
        return pd.DataFrame({"g": g, "i": i.astype(np.int64), "start": start, "stop": stop})
    # Equal texts are indexed once.
    text_of: dict[bytes, int] = {}
    numbers = []
    for blob, lengths in zip(bucket["text"], bucket["length"]):
        at = 0
        for n in np.frombuffer(lengths, np.uint32).tolist():
            numbers.append(text_of.setdefault(blob[at : at + n], len(text_of)))
            at += n
    texts, number = list(text_of), np.array(numbers)
    smallest = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(smallest, number, k)
    key_of = np.empty(len(texts), np.uint32)
    key_of[number] = key
    # A key with a single text has nothing to merge with.
    _, place, count = np.unique(key_of, return_inverse=True, return_counts=True)
    several = count[place] > 1
    alone = ~several[number] & (smallest[number] < k)
    found = [(g[alone], i[alone], start[alone], stop[alone])]
    # Where each text's segments lie among all segments, ordered by text.
    by_text = np.argsort(number, kind="stable")
    ends = np.cumsum(np.bincount(number, minlength=len(texts)))
    mixed = np.flatnonzero(several)
    for shards in _merges(key_of[mixed], np.array([len(texts[t]) for t in mixed])) if len(mixed) else ():
        shards = [mixed[s] for s in shards]
        members = np.concatenate(shards)
        flat = [c for classes in window_classes([[texts[t] for t in s] for s in shards]) for c in classes]
        sizes = np.array([len(c) for c in flat])
        merged = np.concatenate(flat)
        least = np.full(merged.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, merged, np.repeat(smallest[members], sizes))
        least = least[merged]
        copies = ends[members] - np.concatenate([[0], ends])[members]
        spots = by_text[np.repeat(ends[members] - np.cumsum(copies), copies) + np.arange(copies.sum())]
        n = np.repeat(sizes, copies)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        spot = np.repeat(spots, n)
        repeated = least[np.repeat(np.repeat(np.cumsum(sizes) - sizes, copies), n) + within] < k[spot]
        # Only the edges of a run of repeated windows matter.
        edge = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
        cut = (within == 0) & repeated
        first = np.flatnonzero((edge[:-1] > 0) | cut)
        last = np.append(first, len(repeated))[1:]
        held = np.concatenate([[0], np.cumsum(repeated)])
        begin = start[spot[first]] + within[first]
        found.append((g[spot[first]], i[spot[first]], begin, begin + held[last] - held[first] + WINDOW - 1))
    return _joined(*[np.concatenate(c) for c in zip(*found)])


def cut_ranges(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of ``data`` without the sorted ranges, and how many separate runs were removed."""
    parts, reached, runs, last = [], 0, 0, -1
    for start, stop in ranges:
        if start > last:
            runs += 1
        if start > reached:
            parts.append(data[reached:start])
        reached = max(reached, stop)
        last = max(last, stop)
    return b"".join([*parts, data[reached:]]), runs


def _cut_texts(rows: pa.Table, found: pa.Table) -> Iterator[tuple[bytes | None, int]]:
    """What is left of every text of a group, and how many runs it lost."""
    ranges = defaultdict(list)
    for i, start, stop in sorted(zip(*[found[c].to_pylist() for c in ("i", "start", "stop")])):
        ranges[i].append((start, stop))
    # Texts are numbered as they were when their segments were cut out.
    number = rows.select(["k", "p"]).to_pandas().sort_values(["k", "p"]).index.argsort() if ranges else range(len(rows))
    for i, t in zip(number, rows["t"].to_pylist()):
        yield cut_ranges(t, ranges.get(i, [])) if t is not None else (None, 0)


def _without_repeated_ranges(
    docs: DataFrame, key: str, text: str, rest: list[str], cut: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``cut`` of every group of rows and the byte ranges in it that a smaller document holds too.

    A group's rows have ``k``, ``p`` (a hash of the text), ``t`` (its bytes)
    and ``rest`` (a struct of the columns named so).  Texts are dealt into
    groups of about ``GROUP_BYTES``, for which they are shuffled once.  The
    keys of all groups meet by bucket, and every group gets back those of its
    own that are repeated anywhere, so no task and no broadcast holds the
    corpus's keys.  Rows that can neither remove nor lose anything are cut
    where they lie.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).cast("long").alias("k"), F.xxhash64(text).alias("p"), F.col(text).cast("binary").alias("t"), F.struct(*rest).alias("rest")
    )
    indexed = F.coalesce(F.col("k").isNotNull() & (F.length("t") >= WINDOW), F.lit(False))
    groups = 1 + (rows.filter(indexed).agg(F.sum(F.length("t"))).first()[0] or 0) // GROUP_BYTES
    buckets = max(BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")), groups // GROUPS_PER_BUCKET)
    # The row number deals copies of one row to different groups.
    dealt = rows.filter(indexed).withColumn("g", F.pmod(F.xxhash64("k", "p", F.monotonically_increasing_id()), F.lit(groups)))
    slots = dealt.groupBy("g").applyInArrow(lambda rows: _group_slots(buckets, rows), "g long, bucket int, slots binary, several binary")
    repeated = slots.groupBy("bucket").applyInPandas(_repeated_slots, "g long, slots binary")
    segments = dealt.groupBy("g").cogroup(repeated.groupBy("g")).applyInArrow(
        lambda rows, repeated: _group_segments(buckets, rows, repeated), SEGMENTS
    )
    found = segments.groupBy("bucket").applyInPandas(_repeated_ranges, "g long, i long, start long, stop long")
    done = dealt.groupBy("g").cogroup(found.groupBy("g")).applyInArrow(lambda rows, found: cut(rows, found), schema)
    nothing = pa.table({c: pa.array([], pa.int64()) for c in ("g", "i", "start", "stop")})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cut(pa.Table.from_batches([batch]), nothing).to_batches()

    return done.union(rows.filter(~indexed).mapInArrow(whole, schema))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every row.

    A byte goes if it lies in a 50-byte string that also starts in a document
    with a smaller key.  Null and short texts stay whole; a null key neither
    removes nor loses anything; rows with equal keys do not affect each
    other.
    """

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        sizes, left = [len(t or b"") for t in rows["t"].to_pylist()], list(_cut_texts(rows, found))
        lost = [n - len(t or b"") for n, (t, _) in zip(sizes, left)]
        digests = [hashlib.sha256(t or b"").hexdigest() for t, _ in left]
        keys = rows["rest"].combine_chunks().field(0)
        columns = [keys, pa.array(sizes, pa.int64()), pa.array(lost, pa.int64()), pa.array([runs for _, runs in left], pa.int64())]
        return pa.table([*columns, pa.array(digests, pa.string())], ["k", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = f"k {docs.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _without_repeated_ranges(docs, key, text, [key], cut, schema).withColumnRenamed("k", key)


def cut_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated bytes taken out of the text; all other columns stay.

    Where a cut splits a character, its other bytes go too.  A null text
    stays null.
    """
    columns = docs.columns
    rest = [c for c in columns if c != text]

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        held = rows["rest"].combine_chunks()
        texts = [t if t is None else t.decode(errors="ignore") for t, _ in _cut_texts(rows, found)]
        fields = {c: held.field(i) for i, c in enumerate(rest)} | {text: pa.array(texts, pa.string())}
        return pa.table([fields[c] for c in columns], columns)

    return _without_repeated_ranges(docs, key, text, rest, cut, docs.schema)
