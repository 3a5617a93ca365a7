"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words, so every document of it gets the
same expected number of copies.  Whole copies are taken as they are.  The
fractions left over are rounded by duels: two documents exchange expected
words until one of them has a whole number of copies, and the other goes on
to the next duel.  Blocks of documents are settled in parallel; what each
block leaves over meets in the next level of blocks, until one document per
source remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.frames import WORD, free_name, join_null_safe, let, stored, unit_random
from tallyspark.operators.relational import number_rows

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK = 128
DRAWS = 8


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words.

    Sources in code-point order, null last, take the weights in turn and
    share the total of all sizes in that proportion.  No target exceeds
    ``max_repeats`` times the source's size; what a source cannot take is
    shared among the others by weight.  ``target = min(cap, level * weight)``
    for one common level: the sources are ordered by the level at which they
    reach their cap, and the level follows from running sums.
    """
    everything = Window.partitionBy()
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighed = per_source.withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), (place % len(weights)).cast("int"))
    ).withColumn("cap", F.col("source_size") * float(max_repeats))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    lighter = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - capped) / (F.sum("weight").over(everything) - lighter)
    own = F.col("cap") / F.col("weight")
    levels = weighed.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= own, F.struct(own.alias("own"), "level"))).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(reached["level"] * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _duels(units: Column, draw: Column) -> Column:
    """Settle a block one by one; gives the settled documents and the one left over.

    A duel moves expected words, not copies, so the expected total of the
    source stays the same whatever the two sizes are.  Blocks are ordered
    from long to short documents: the short ones at the end settle what the
    long ones leave over, so that the last one, which has to be rounded, is
    seldom long.
    """

    def duel(state: Column, b: Column) -> Column:
        a = state["left"]
        up = F.least(a["size"] * (1 - a["p"]), b["size"] * b["p"])
        down = F.least(a["size"] * a["p"], b["size"] * (1 - b["p"]))
        gain = unit_random(a["id"], b["id"], b["level"], draw) * (up + down) < down
        moved = F.when(gain, up).otherwise(-down)
        pa, pb = a["p"] + moved / a["size"], b["p"] - moved / b["size"]
        # The side that reached its bound is settled, whatever rounding error says.
        first = F.when(gain, a["size"] * (1 - a["p"]) <= b["size"] * b["p"]).otherwise(
            a["size"] * a["p"] <= b["size"] * (1 - b["p"])
        )

        def unit(x: Column, p: Column) -> Column:
            p = F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))
            return F.struct(x["id"].alias("id"), x["size"].alias("size"), p.alias("p"), x["level"].alias("level"))

        settled = F.when(first, unit(a, F.round(pa))).otherwise(unit(b, F.round(pb)))
        left = F.when(first, unit(b, pb)).otherwise(unit(a, pa))
        return F.struct(F.array_append(state["done"], settled).alias("done"), left.alias("left"))

    start = F.struct(F.slice(units, 1, 0).alias("done"), F.get(units, F.lit(0)).alias("left"))
    return F.aggregate(F.slice(units, F.lit(2), F.size(units)), start, duel)


def _best_duels(units: Column) -> Column:
    """Of several independent runs of duels, the one whose last document loses least by rounding."""

    def judged(run: Column) -> Column:
        left = run["left"]
        lost = F.abs(F.round(left["p"]) - left["p"]) * left["size"]
        return F.struct(lost.alias("lost"), run["done"].alias("done"), left.alias("left"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.lit(DRAWS)), lambda draw: let(_duels(units, draw), judged)))


def round_fractions(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """``id`` and ``extra`` (0 or 1) for units of ``id``, ``source``, ``size`` and fraction ``p``.

    ``units`` must be a stored table.  Per source the extra words come to
    the sum of ``size * p``, give or take half the size of one document.
    """
    largest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled, level = [], 0
    while largest > 1:
        # Blocks per source follow the source's own count, so their sizes stay near ``block``.
        counts = units.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
        dealt = join_null_safe(units, counts, "source").select(
            "source",
            F.pmod(F.xxhash64("id", F.lit(level)), F.col("blocks")).alias("block"),
            F.struct(
                (-F.col("size")).alias("order"), "id", "size", "p", F.lit(level).alias("level")
            ).alias("unit"),
        )
        blocks = dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list("unit")).alias("units"))
        plain = F.transform("units", lambda u: F.struct(u["id"], u["size"], u["p"], u["level"]))
        folded = stored(blocks.select("source", _best_duels(plain).alias("result")), "mixing")
        settled.append(folded.select(F.explode("result.done").alias("u")).select("u.id", F.col("u.p").alias("extra")))
        units = folded.select("source", "result.left.id", "result.left.size", "result.left.p")
        largest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        level += 1
    out = units.select("id", F.round("p").alias("extra"))
    for part in settled:
        out = out.union(part)
    return out.select("id", F.col("extra").cast("long").alias("extra"))


def named_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with an ``id`` made of their two hashes ``p`` and ``q``, and a counter for rows with equal ones.

    However the rows are split over files and tasks, they get the same ids
    and so the same draws.  Only rows with equal hashes need numbering.
    """
    repeated = stored(rows.groupBy("p", "q").count().filter("count > 1").drop("count"), "repeated")
    single = rows.join(repeated, ["p", "q"], "left_anti").withColumn("copy", F.lit(0))
    several = number_rows(rows.join(repeated, ["p", "q"], "left_semi"), ["p", "q"], [], name="copy")
    return single.unionByName(several).withColumn("id", F.struct("p", "q", "copy")).drop("p", "q", "copy")


def mix_plan(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    text: str = "text",
    source: str = "source",
    key: str | None = None,
    same: Sequence[str] | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``key`` (if named), ``source``,
    ``size`` in words, ``source_size``, ``target`` of the source, ``copies``
    and ``taken`` = copies * size.  Null and empty texts have size 0 and are
    taken 0 times; a null source is a source of its own; repeated rows are
    documents of their own.  The draws follow from the columns ``same`` of
    each row (by default key, source and text), so the same rows give the
    same mix, however they are stored.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    given = [F.col(key).alias("key")] if key else []
    told = same or [c for c in (key, source, text) if c]
    prints = [F.xxhash64(*told).alias("p"), F.xxhash64(F.lit(1), *told).alias("q")]
    rows = stored(docs.select(*prints, *given, F.col(source).alias("source"), size.alias("size")), "hashed")
    sizes = stored(named_rows(rows), "sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "targets")
    shared = join_null_safe(sizes, targets, "source")
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shared = shared.withColumn("whole", F.floor(ratio + 1e-12)).withColumn(
        "p", F.greatest(F.lit(0.0), ratio - F.col("whole"))
    )
    units = shared.filter("p > 0").select("source", "id", F.col("size").cast("double").alias("size"), "p")
    extra = round_fractions(stored(units, "units"))
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return shared.join(extra, "id", "left").select(
        "id",
        *(["key"] if key else []),
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: each document as many times as the plan takes it, with its own columns."""
    row = free_name(docs, "row_of_mix")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "mix")
    plan = mix_plan(numbered, weights, max_repeats, key=row, same=docs.columns).filter("copies > 0")
    taken = plan.select(F.col("key").alias(row), F.col("copies").cast("int").alias("copies"))
    times = free_name(docs, "copies")
    joined = numbered.join(taken.withColumnRenamed("copies", times), row)
    return joined.withColumn(row, F.explode(F.array_repeat(F.lit(1), F.col(times)))).select(*docs.columns)
