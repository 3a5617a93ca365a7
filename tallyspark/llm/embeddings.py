"""Near-duplicate embeddings by neighbour-graph descent.

A first graph comes from cells that random hyperplanes cut: every vector is
compared with its cell.  The graph is then refined, since neighbours of a
neighbour are likely neighbours.  Only the lists that the refinement follows
are cut to the nearest; every link at the wanted similarity that a comparison
sees counts for the components, in which every pair is compared.

Vectors are then audited against all rows until enough of them had links.
If the components lack links of too many, more cells, refinement and an
audit of other vectors follow.  Where links are rare the audit asks more
vectors, in the end all of them, which finds every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.frames import stored

SIMILARITY = 0.98
NEIGHBOURS = 6
# Stands for the similarity of two vectors that a chain of links connects.
JOINED = 2.0
CELL = 512
TREES = 4
TILE = 512
RECALL = 0.995
# Vectors compared with all others at a time, and how many with links an audit must see: if it misses none of
# them, the recall is reached with 95 % confidence.
AUDITED, LINKED = 4096, 600


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def _unit_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scale to length 1 in double precision; null for vectors that can link with nothing."""
    for batch in batches:
        out = []
        for v in batch.pop("v"):
            v = np.asarray([] if v is None else v, np.float64)
            top = np.abs(v).max(initial=0.0)
            usable = np.isfinite(top) and top > 0
            out.append((v / top) / np.linalg.norm(v / top) if usable else None)
        yield batch.assign(v=out)


def _best(own: np.ndarray, other: np.ndarray, similarity: np.ndarray, n: int) -> pd.DataFrame:
    """The ``n`` most similar others of each row, and every vector itself left out."""
    similarity[own[:, None] == other[None, :]] = -2
    n = min(n, similarity.shape[1])
    top = np.argpartition(-similarity, n - 1, axis=1)[:, :n]
    found = pd.DataFrame(
        {"a": np.repeat(own, n), "b": other[top].ravel(), "s": np.take_along_axis(similarity, top, 1).ravel()}
    )
    return found[found["s"] > -2]


def _smallest_reachable(near: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric link matrix reaches."""
    first = np.arange(len(near))
    while True:
        reached = np.minimum(first, np.where(near, first, len(near)).min(axis=1))
        reached = reached[reached]
        if (reached == first).all():
            return first
        first = reached


def _compare_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """The nearest of each vector; where those leave links out, also ``JOINED`` rows between what links connect."""
    v, ids = _matrix(cell["v"]), cell["id"].to_numpy()
    similarity = v @ v.T
    near = similarity >= SIMILARITY
    best = _best(ids, ids, similarity, NEIGHBOURS)
    if near.sum(axis=1).max() <= NEIGHBOURS:
        return best
    joined = pd.DataFrame({"a": ids, "b": ids[_smallest_reachable(near)], "s": JOINED})
    return pd.concat([best, joined[joined["a"] != joined["b"]]])


def _links(found: DataFrame) -> DataFrame:
    """Pairs that belong to one component, from the rows of compared cells."""
    return found.filter(F.col("s") >= SIMILARITY).select("a", "b")


def _cuts(largest: int) -> int:
    """How many cuts of a label of ``largest`` vectors bring nearly every pair at the wanted similarity into one cell."""
    depth = math.ceil(math.log2(max(1.0, largest / CELL)))
    if not depth:
        return 1
    together = (1 - math.acos(SIMILARITY) / math.pi) ** depth
    return max(TREES, math.ceil(math.log(1 - RECALL) / math.log1p(-together)))


def _cell_links(vectors: DataFrame, seeds: range) -> DataFrame:
    """Neighbours within cells of about ``CELL`` vectors of one label, cut by random hyperplanes once for each seed."""
    counts = vectors.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    sized = vectors.select("id", "label", "v").join(counts, "label").withColumn("bits", F.ceil(F.log2(F.greatest(F.lit(1.0), F.col("n") / CELL))).cast("int"))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [
                [int("1" + "".join("1" if x > 0 else "0" for x in v @ _planes(len(v), seed)[:, :bits]), 2) for seed in seeds]
                for v, bits in zip(batch["v"], batch["bits"])
            ]
            yield batch.drop(columns="bits").assign(codes=codes)

    coded = sized.select("id", "label", "v", "bits").mapInPandas(code, "id long, label string, v array<double>, codes array<long>")
    coded = stored(coded, "cells")
    # A cell that many like vectors crowd is cut further, by chance.
    cell = ["label", "cut", "code"]
    shares = coded.select("label", F.posexplode("codes").alias("cut", "code")).groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / (2 * CELL)).alias("shares"))
    placed = coded.select("id", "v", "label", F.posexplode("codes").alias("cut", "code")).join(shares, cell)
    cells = placed.withColumn("share", F.pmod(F.xxhash64("id", F.col("cut") + seeds.start), "shares"))
    return cells.select("id", "v", *cell, "share").groupBy(*cell, "share").applyInPandas(
        lambda cell: _compare_cell(cell), "a long, b long, s double"
    )


@cache
def _planes(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, 48))


def _shortest_lists(links: DataFrame) -> DataFrame:
    """The best ``NEIGHBOURS`` of every vector, from links found in several ways."""
    ranked = links.filter(F.col("s") < JOINED).groupBy("a", "b").agg(F.max("s").alias("s")).groupBy("a")
    best = ranked.agg(F.slice(F.sort_array(F.collect_list(F.struct("s", "b")), asc=False), 1, NEIGHBOURS).alias("best"))
    return best.select("a", F.explode("best").alias("x")).select("a", "x.b", "x.s")


def _descend(vectors: DataFrame, graph: DataFrame) -> DataFrame:
    """Compare the neighbours of every vector with each other, whichever side named the other."""
    named = graph.select(F.col("a").alias("id"), F.col("b").alias("centre"))
    naming = graph.select(F.col("b").alias("id"), F.col("a").alias("centre"))
    members = named.union(naming).distinct()
    # A vector that very many name has its neighbours compared in several groups.
    shares = members.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("shares"))
    dealt = members.join(shares, "centre").withColumn("share", F.pmod(F.xxhash64("id"), "shares"))
    keyed = dealt.join(vectors.select("id", "v"), "id")
    groups = F.pmod(F.xxhash64("centre", "share"), F.lit(1 << 40))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            rows = pd.concat([held, batch]) if len(held) else batch
            last = rows["g"] == rows["g"].iloc[-1]
            held = rows[last]
            yield from compared(rows[~last])
        yield from compared(held)

    def compared(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        found = [_compare_cell(g) for _, g in rows.groupby("g", sort=False) if len(g) > 1] if len(rows) else []
        if found:
            yield pd.concat(found)

    ordered = keyed.select("id", "v", groups.alias("g")).repartition("g").sortWithinPartitions("g")
    return ordered.mapInPandas(compare, "a long, b long, s double")


def _audited_links(placed: DataFrame, start: int) -> tuple[DataFrame, int | None]:
    """Compare the next ``AUDITED`` vectors, by hash from ``start`` on, with all of their label.

    Returns the ``asked`` vectors that have links, with the components ``a``
    and ``b`` at both ends, and where to go on; none when all were asked.
    """
    order = F.xxhash64("id")
    asked = placed.filter(order >= start).orderBy(order).limit(AUDITED).withColumn("place", order).toPandas()
    groups = {key: (_matrix(g["v"]), g["id"].to_numpy(), g["component"].to_numpy()) for key, g in asked.groupby(["label", asked["v"].map(len)])}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby(["label", batch["v"].map(len)]):
                if key not in groups:
                    continue
                v, ids, components = groups[key]
                near = _matrix(rows["v"]) @ v.T >= SIMILARITY
                near &= rows["id"].to_numpy()[:, None] != ids[None, :]
                i, j = np.nonzero(near)
                yield pd.DataFrame({"asked": ids[j], "a": rows["component"].to_numpy()[i], "b": components[j]}).drop_duplicates()

    links = stored(placed.mapInPandas(search, "asked long, a long, b long"), "audit")
    return links, int(asked["place"].iloc[-1]) + 1 if len(asked) == AUDITED else None


def _count_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """How many rows each vector of the first side links with on the other side, and the reverse."""
    v, ids, n, side = _matrix(tile["v"]), tile["id"].to_numpy(), tile["n"].to_numpy(), tile["side"].to_numpy()
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    near = v[left] @ v[right].T >= SIMILARITY
    near[ids[left][:, None] == ids[right][None, :]] = False
    counts = [pd.DataFrame({"id": ids[left], "links": near @ n[right]})]
    if (side != 2).any():
        counts.append(pd.DataFrame({"id": ids[right], "links": n[left] @ near}))
    return pd.concat(counts)


def _count_links(vectors: DataFrame, components: DataFrame) -> DataFrame:
    """``id`` and ``links``: compares all pairs of every component, tile by tile, and keeps counts only."""
    members = stored(vectors.join(components, "id").select("id", "v", "n", "component"), "members")
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    dealt = members.join(sizes, "component").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    side = F.when(F.col("tile") == F.col("other"), 2).when(F.col("tile") < F.col("other"), 0).otherwise(1)
    placed = other.select(
        "id", "v", "n", "component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), side.alias("side")
    )
    counted = placed.groupBy("component", "low", "high").applyInPandas(_count_tile, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def linked_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors of one label link from a cosine of 0.98 on.  Rows with a null
    label, and vectors that are null, zero or hold null or non-finite
    numbers, link with nothing.  Equal vectors are compared once and count
    as often as they occur.  ``component_id`` is the smallest key reachable
    by links; a row without links is its own component.
    """
    given = rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(label).cast("string").alias("label"), F.col(vector).alias("v")
    )
    whole = F.col("label").isNotNull() & ~F.exists(F.coalesce("v", F.array()), lambda x: x.isNull())
    key_type = rows.schema[key].dataType.simpleString()
    named = given.withColumn("v", F.when(whole, F.col("v"))).withColumn("p", F.xxhash64("label", "v")).withColumn("q", F.xxhash64("v", F.lit(1)))
    schema = f"row long, key {key_type}, label string, p long, q long, v array<double>"
    units = stored(named.select("row", "key", "label", "p", "q", "v").mapInPandas(_unit_vectors, schema), "vectors")
    vectors = stored(
        units.filter("v IS NOT NULL").groupBy("p", "q", "label").agg(
            F.min("row").alias("id"), F.min("key").alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("v").alias("v")
        ),
        "distinct_vectors",
    )
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    cuts, seed, start = _cuts(largest), 0, -(1 << 63)
    graph = links = None
    while True:
        found = stored(_cell_links(vectors, range(seed, seed + cuts)), "cell_links")
        seed += cuts
        graph = stored(_shortest_lists(found if graph is None else graph.union(found)), "graph")
        refined = stored(_descend(vectors, graph), "refined_links")
        graph = stored(_shortest_lists(graph.union(refined)), "graph")
        seen = _links(found).union(_links(refined))
        links = seen if links is None else links.union(seen)
        components = connected_components(links)
        placed = vectors.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        placed = stored(placed.select("id", "v", "label", "component"), "placed")
        linked = lost = 0
        while start is not None and linked < LINKED:
            audited, start = _audited_links(placed, start)
            between = F.col("a") != F.col("b")
            some, missed = audited.agg(F.count_distinct("asked"), F.count_distinct(F.when(between, F.col("asked")))).first()
            linked, lost = linked + some, lost + missed
            if missed:
                links = links.union(audited.filter(between).select("a", "b"))
        if lost:
            components = connected_components(links)
        if start is None or lost <= (1 - RECALL) * linked:
            break
    counts = stored(_count_links(vectors, components), "link_counts")
    placed = vectors.join(components, "id", "left").join(counts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    heads = placed.groupBy("component").agg(F.min("first").alias("head"))
    own = placed.join(heads, "component").select("p", "q", "head", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"))
    joined = units.withColumn("p", F.when(F.col("v").isNotNull(), F.col("p"))).drop("v").join(stored(own, "own"), ["p", "q"], "left")
    component = F.coalesce("head", "key")
    return joined.select(
        F.col("key").alias(key),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"),
    )
