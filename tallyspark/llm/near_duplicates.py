"""Near-duplicate documents by weighted MinHash of word shingles.

Signatures follow the dart-throwing scheme: hashed darts fall on the regions
that a document's shingles cover in proportion to their counts, and each
coordinate of the signature keeps its earliest dart.  Two documents agree on
a coordinate with the probability of their weighted Jaccard similarity.
Bands of coordinates gather candidates, and every link between candidates is
then checked on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.frames import free_name, passing_tables, stored

SHINGLE = 5
SIMILARITY = 0.8
# With these, two texts at the similarity limit share a band with probability 0.9998.
BANDS, ROWS = 28, 6
TILE = 256
PIVOTS = 16
GOLDEN, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX
    return x ^ (x >> np.uint64(29))


def weighted_shingles(text: str | None) -> np.ndarray:
    """Hashes of a text's five-word shingles, sorted; the n-th copy of a shingle is an element of its own.

    White space only separates words.  A text of fewer words is one shingle;
    a text without words has none.
    """
    words = (text or "").split()
    if not words:
        return np.zeros(0, np.uint64)
    w = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = min(SHINGLE, len(w))
    h = np.full(len(w) - n + 1, n, np.uint64)
    for i in range(n):
        h = mix(h * GOLDEN + w[i : len(w) - n + 1 + i])
    h.sort()
    first = np.concatenate([[True], h[1:] != h[:-1]])
    copy = np.arange(len(h)) - np.maximum.accumulate(np.where(first, np.arange(len(h)), 0))
    return np.sort(mix(h + copy.astype(np.uint64) * GOLDEN))


def dart_signature(elements: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart on every coordinate.

    Darts hit each element's unit region at random times, one per unit of
    time on average.  Darts are followed up to a time by which every
    coordinate has most likely been hit; if one has not, further.
    """
    limit = size * (np.log(size) + 2) / len(elements)
    while True:
        time, alive, throw = np.zeros(len(elements)), elements, 0
        darts, times = [], []
        while len(alive):
            throw += 1
            dart = mix(alive * GOLDEN + np.uint64(throw))
            time = time - np.log(((mix(dart + GOLDEN) >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
            hit = time < limit
            alive, time = alive[hit], time[hit]
            darts.append(dart[hit])
            times.append(time)
        dart, when = np.concatenate(darts), np.concatenate(times)
        order = np.argsort(-when)
        signature = np.zeros(size, np.uint64)
        place = (dart[order] % np.uint64(size)).astype(np.int64)
        signature[place] = dart[order]
        if len(np.unique(place)) == size:
            return signature
        limit *= 2


def band_hashes(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(BANDS, ROWS)
    h = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        h = mix(h * GOLDEN + rows[:, i])
    return h.view(np.int64)


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [weighted_shingles(t) for t in batch.pop("t")]
        yield batch.assign(bands=[band_hashes(dart_signature(e)) if len(e) else None for e in found])


def _elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(elements=[weighted_shingles(t).tobytes() for t in batch.pop("t")])


def similar_pairs(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Which texts of ``a`` and ``b`` have at least the wanted weighted Jaccard similarity."""
    sizes = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    rows = [np.repeat(np.arange(len(s)), s) for s in sizes]
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    places = [np.searchsorted(shared, np.concatenate(x)) for x in (a, b)]
    common = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(shared), 8192):
        width = min(8192, len(shared) - start)
        parts = []
        for x, place, row, n in zip((a, b), places, rows, (len(a), len(b))):
            part = np.zeros((n, width), np.float32)
            near = (place >= start) & (place < start + width)
            near[near] = shared[place[near]] == np.concatenate(x)[near]
            part[row[near], place[near] - start] = 1
            parts.append(part)
        common += parts[0] @ parts[1].T
    return common >= SIMILARITY * (sizes[0][:, None] + sizes[1][None, :] - common) - 1e-6


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """As few (row, column) entries of a link matrix as keep everything linked together."""
    edges, rows, columns = [], np.ones(len(linked), bool), np.ones(linked.shape[1], bool)
    for first in range(len(linked)):
        queue = [first] if rows[first] else []
        rows[first] = False
        while queue:
            i = queue.pop()
            for j in np.flatnonzero(linked[i] & columns):
                columns[j] = False
                more = np.flatnonzero(linked[:, j] & rows)
                rows[more] = False
                queue.extend(more)
                edges.extend([(i, j), *((m, j) for m in more)])
    return edges


def _links(tile: pd.DataFrame) -> pd.DataFrame:
    """Links between two tiles of candidates, as few as keep linked texts together."""
    e = [np.frombuffer(x, np.uint64) for x in tile["elements"]]
    ids, side = tile["id"].to_numpy(), tile["side"].to_numpy()
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    if not len(left) or not len(right):
        return pd.DataFrame(columns=["a", "b"], dtype="int64")
    linked = similar_pairs([e[i] for i in left], [e[i] for i in right])
    edges = [(ids[left[i]], ids[right[j]]) for i, j in spanning_links(linked)]
    return pd.DataFrame([(a, b) for a, b in edges if a != b], columns=["a", "b"], dtype="int64")


def pivot_links(members: DataFrame) -> DataFrame:
    """Links of all texts in parts of several tiles to about ``PIVOTS`` texts of their part, which has ``n``."""
    dealt = members.withColumn("tiles", F.ceil(F.col("n") / TILE).cast("int"))
    own = dealt.withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int")).withColumn("side", F.lit(1))
    pivots = dealt.filter(F.pmod(F.xxhash64("id", F.lit(1)), "n") < PIVOTS)
    pivots = pivots.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumn("side", F.lit(0))
    return own.unionByName(pivots).drop("n", "tiles").groupBy("part", "tile").applyInPandas(_links, "a long, b long")


def large_part_links(members: DataFrame) -> DataFrame:
    """Links that connect the similar texts of parts that take several tiles.

    All texts are first compared with a few pivots.  The largest class found
    so is the part's core.  Pairs within the core need no further check, as
    they are connected already.  All other pairs are checked in tiles, each
    pair of tiles in a task of its own.  Within a tile, side 2 stands for
    both sides.
    """
    near = stored(pivot_links(members), "pivot_links")
    classes = members.select("id", "part").join(connected_components(near), "id")
    counts = classes.groupBy("part", "component").agg(F.count(F.lit(1)).alias("n"))
    cores = counts.groupBy("part").agg(F.max_by("component", F.struct("n", "component")).alias("component"))
    core = stored(classes.join(cores, ["part", "component"]).select("id", F.lit(True).alias("core")), "core")
    marked = members.join(core, "id", "left").withColumn("core", F.coalesce("core", F.lit(False)))
    rest, inner = F.count_if(~F.col("core")), F.count_if("core")
    sizes = marked.groupBy("part").agg(
        F.ceil(rest / TILE).cast("int").alias("rest"), F.ceil(inner / TILE).cast("int").alias("inner")
    )
    # Tiles of the core are numbered after those of the rest and meet only the latter.
    tiles = F.when(F.col("core"), F.col("inner")).otherwise(F.col("rest"))
    first = F.when(F.col("core"), F.col("rest")).otherwise(0)
    met = F.when(F.col("core"), F.col("rest")).otherwise(F.col("rest") + F.col("inner"))
    open_parts = stored(sizes.filter("rest > 0"), "open_parts")
    dealt = marked.join(open_parts, "part").withColumn("tile", (first + F.pmod(F.xxhash64("id"), tiles)).cast("int"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    tile, own = F.col("tile"), F.col("other")
    placed = other.select(
        "id",
        "elements",
        "part",
        F.least(tile, own).alias("low"),
        F.greatest(tile, own).alias("high"),
        F.when(tile == own, 2).when(tile < own, 0).otherwise(1).alias("side"),
    )
    return near.union(placed.groupBy("part", "low", "high").applyInPandas(_links, "a long, b long"))


def checked_links(texts: DataFrame) -> DataFrame:
    """Links that connect the similar texts among those of ``id``, ``part`` and ``t`` in the same part.

    Nearly all parts hold few texts, whose pairs are all compared in one go.
    """
    elements = stored(texts.mapInPandas(_elements, "id long, part long, elements binary"), "elements")
    large = stored(elements.groupBy("part").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > TILE), "large_parts")
    small = elements.join(large, "part", "left_anti").withColumn("side", F.lit(2))
    return small.groupBy("part").applyInPandas(_links, "a long, b long").union(large_part_links(elements.join(large, "part")))


def candidate_links(texts: DataFrame) -> DataFrame:
    """Links that connect all texts sharing a band, from their ``id`` and ``bands``.

    The first text of a band leads it.  Every text is linked to the smallest
    of its leaders, and that one to the text's other leaders, so texts that
    share many bands add few different links.
    """
    banded = texts.select("id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    led = banded.join(leaders, "band").groupBy("id").agg(F.collect_set("leader").alias("leaders"))
    ends = led.select(F.explode(F.array_union(F.array("id"), "leaders")).alias("a"), F.array_min("leaders").alias("b"))
    return ends.filter("a <> b").distinct()


def row_prints(key: str, text: str) -> list[Column]:
    """Two hashes that only rows with equal keys and texts share."""
    return [F.xxhash64(key, text), F.xxhash64(F.lit(1), key, text)]


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``class_id``, ``class_size`` and ``kept`` for every row of ``docs``.

    Documents are linked from a weighted Jaccard similarity of 0.8 on; a
    class holds what is linked directly or through others.  ``class_id`` is
    the smallest key of the class and ``kept`` marks exactly one of its
    rows.  Null and wordless texts are classes of their own.  Repeated rows
    are copies of each other.
    """
    return judged_rows(docs, key, text).drop("i", "j")


def judged_rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The classes of near duplicates with the hashes ``i`` and ``j`` of each row."""
    key_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("t"))
    prints = (F.xxhash64("t").alias("p"), F.xxhash64("t", F.lit(1)).alias("q"))
    own = [c.alias(n) for c, n in zip(row_prints("key", "t"), "ij")]
    schema = f"row long, key {key_type}, i long, j long, p long, q long, bands array<long>"
    with passing_tables() as lasting:
        signed = stored(rows.select("row", "key", *own, *prints, "t").mapInPandas(_bands, schema), "signatures")

        # Equal texts are one node, named by its first row.
        first = F.struct(F.col("key").isNull().alias("last"), "key", "row")
        worded = signed.filter("bands IS NOT NULL")
        texts = stored(
            worded.groupBy("p", "q").agg(
                F.min("row").alias("id"), F.min(first).alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("bands").alias("bands")
            ),
            "texts",
        )
        parts = stored(connected_components(candidate_links(texts)), "parts")

        wanted = stored(texts.join(parts, "id").select("p", "q", "id", F.col("component").alias("part")), "wanted")
        # Candidates grow with the corpus, so they are never sent to every task.
        found = rows.select(*prints, "t").join(wanted.hint("merge"), ["p", "q"])
        classes = stored(connected_components(checked_links(found.groupBy("id", "part").agg(F.any_value("t").alias("t")))), "classes")

        labelled = texts.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id"))
        heads = labelled.groupBy("class").agg(F.min("first").alias("head"), F.sum("n").alias("size"))
        members = labelled.select("p", "q", "class").join(heads, "class").select("p", "q", "head", "size")
        joined = signed.drop("bands").join(stored(members, "members"), ["p", "q"], "left")
        found = joined.select(
            "i",
            "j",
            "key",
            F.when(F.col("head").isNull(), F.col("key")).otherwise(F.col("head.key")).alias("class_id"),
            F.coalesce("size", F.lit(1)).alias("class_size"),
            (F.col("head").isNull() | (F.col("head.row") == F.col("row"))).alias("kept"),
        )
        return lasting(found, "near_duplicates").withColumnRenamed("key", key)


def distinct_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class of near duplicates, with its own columns.

    The documents to keep are found again by hashes of key and text, so no
    copy of the corpus is stored.  Of rows equal in both, one stays.
    """
    i, j = free_name(docs, "print_i"), free_name(docs, "print_j")
    kept = judged_rows(docs, key, text).filter("kept").select(F.col("i").alias(i), F.col("j").alias(j))
    first, second = row_prints(key, text)
    found = docs.withColumn(i, first).withColumn(j, second).join(kept, [i, j], "left_semi")
    return found.dropDuplicates([i, j]).select(*docs.columns)
