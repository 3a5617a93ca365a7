"""Relational building blocks whose semantics differ from Spark's defaults.

The reports need pandas-like behaviour in a few places: selections that
can match null, sums that give 0 on empty input, "first" values decided by
source order, and listings numbered per group.  These helpers express those
semantics with built-in DataFrame operations so that Catalyst keeps pushing
filters and pruning columns through them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import TOTAL_TYPE, sum0
from tallyspark.session import checkpoint_dir

SOURCE_ORDER = ("src_file", "src_row")


def cols(names: Iterable[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def in_selection(c: Column, values: Sequence | None) -> Column:
    """Predicate for a multi-choice selector.

    ``None`` selects everything, an empty list nothing, and a ``None`` entry
    in the list selects null values.
    """
    if values is None:
        return F.lit(True)
    wanted = [v for v in values if v is not None]
    pred = c.isin(wanted) if wanted else F.lit(False)
    if any(v is None for v in values):
        pred = pred | c.isNull()
    return pred


def filter_in(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    return df if values is None else df.filter(in_selection(F.col(column), values))


def in_period(c: Column, start=None, end=None) -> Column:
    """Whole days, both ends included; null dates never match.

    An omitted bound means "from the earliest" or "to the latest" date, which
    is the same as only requiring a date.
    """
    pred = c.isNotNull()
    if start is not None:
        pred = pred & (c >= F.lit(start).cast("date"))
    if end is not None:
        pred = pred & (c <= F.lit(end).cast("date"))
    return pred


def grouped_sums(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    count_as: str | None = None,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Sums per group, 0 for all-null groups.

    With ``drop_null_keys`` a row with any null key is left out, as a pandas
    ``groupby`` does; otherwise null is a group of its own.
    """
    if drop_null_keys and keys:
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        df = df.filter(not_null)
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [sum0(m).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs)


def nulls_last(c: str | Column) -> list[Column]:
    """Sort key parts that put nulls after every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def order_key(*parts: str | Column, nulls_last_cols: Sequence[str] = ()) -> Column:
    """A struct that orders rows as the listed columns do.

    Columns named in ``nulls_last_cols`` sort their nulls last.  Used with
    ``min_by``/``max_by`` to pick a row by an explicit order.
    """
    fields = []
    for i, p in enumerate(parts):
        c = F.col(p) if isinstance(p, str) else p
        if isinstance(p, str) and p in nulls_last_cols:
            fields.append(c.isNull().alias(f"_n{i}"))
        fields.append(c.alias(f"_k{i}"))
    return F.struct(*fields)


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    name: str = "row_no",
    running: dict[str, str] | None = None,
    group_first: dict[str, tuple[str, Sequence[str]]] | None = None,
    number_type: str = "int",
) -> DataFrame:
    """Number rows from 1 within each group of ``by`` in ``order``.

    ``df`` is written once, so it should hold no other columns than needed.

    ``running`` maps output names to measures whose running sum (this row
    included) is wanted as well.  ``group_first`` maps output names to
    ``(column, order columns)``: the column's value on the group's first row
    by that other order, repeated on every row.  ``order`` must make ties
    impossible except between identical rows.

    The rows are range-partitioned on the group, the order and a unique
    tie-breaker together, so a group holding a large share of all rows, even
    one made of copies of a single row, is cut into several slices that are
    numbered in parallel.  The sliced rows are checkpointed to the shared
    checkpoint folder, so the numbering and the per-slice counts read the
    same slices.  A small table of per-slice counts then gives each slice
    its offset within the group.  No task ever holds a whole hot group.
    Group keys must be non-null.
    """
    running = running or {}
    group_first = group_first or {}
    keys = cols(by)
    spark = df.sparkSession
    checkpoint_dir(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A unique tie-breaker ends the range key: identical rows are
    # interchangeable, so copies of one row may be spread over slices too.
    order = [*order, F.col("_tie")]
    # The sliced rows are written once: both the per-slice numbering and
    # the per-slice counts below must see the same slice of every row.
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(slices, *keys, *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy(*keys, F.col("_slice")).orderBy(*order)
    cum_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_no", F.row_number().over(local_w))
    for out, measure in running.items():
        local = local.withColumn(
            f"_local_{out}", F.sum(F.coalesce(F.col(measure), F.lit(0))).over(cum_w)
        )

    slice_aggs = (
        [F.count(F.lit(1)).alias("_n")]
        + [F.sum(F.coalesce(F.col(m), F.lit(0))).alias(f"_s_{out}") for out, m in running.items()]
        + [
            F.min(F.struct(*[F.col(o) for o in first_order], F.col(value).alias("_v"))).alias(f"_f_{out}")
            for out, (value, first_order) in group_first.items()
        ]
    )
    sizes = ranged.groupBy(*keys, F.col("_slice")).agg(*slice_aggs)
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        *keys,
        "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[
            F.coalesce(F.sum(f"_s_{out}").over(before), F.lit(0)).alias(f"_off_{out}")
            for out in running
        ],
        *[
            F.min(f"_f_{out}").over(Window.partitionBy(*keys)).getField("_v").alias(out)
            for out in group_first
        ],
    )
    joined = local.join(offsets, [*by, "_slice"], "inner")
    out = joined.withColumn(name, (F.col("_off_n") + F.col("_local_no")).cast(number_type))
    for o in running:
        out = out.withColumn(o, (F.col(f"_off_{o}") + F.col(f"_local_{o}")).cast(TOTAL_TYPE))
    helper = ["_slice", "_tie", "_local_no", "_off_n"] + [
        c for o in running for c in (f"_local_{o}", f"_off_{o}")
    ]
    return out.drop(*helper)


def first_seen_order(
    df: DataFrame,
    group: str,
    value: str,
    order: Sequence[str] = SOURCE_ORDER,
    name: str = "seen_order",
) -> DataFrame:
    """Distinct values per ``group``, numbered by the position of their first row.

    Null is a value of its own.  Each distinct value is reduced to its first
    position with a partial aggregation before anything is sorted.
    """
    firsts = df.groupBy(group, value).agg(F.min(F.struct(*order)).alias("_first"))
    return number_rows(
        firsts,
        [group],
        [F.col(f"_first.{o}") for o in order],
        name=name,
    ).drop("_first")


def append_total(
    lines: DataFrame,
    label_col: str,
    blank_cols: Sequence[str],
    measures: Sequence[str],
    only_if_lines: bool = False,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Lines followed by a ``Total`` row holding the sums of ``measures``.

    In the total row the label column reads ``Total``, ``blank_cols`` hold
    empty strings and every other column is null.  With ``only_if_lines``
    an empty listing gets no total row either.  The total is a global
    aggregate with partial sums per task, not a window over the listing.
    It is taken from ``sums`` if given: partial sums of the same lines that
    are cheaper to read.
    """
    aggs = [sum0(m).alias(m) for m in measures] + [F.count(F.lit(1)).alias("_lines")]
    total = (lines if sums is None else sums).agg(*aggs)
    if only_if_lines:
        total = total.filter(F.col("_lines") > 0)
    types = {f.name: f.dataType for f in lines.schema.fields}

    def total_value(c: str) -> Column:
        if c == label_col:
            return F.lit("Total")
        if c in blank_cols:
            return F.lit("")
        if c in measures:
            return F.col(c).cast(types[c])
        return F.lit(None).cast(types[c])

    columns = lines.columns if "is_total" in lines.columns else [*lines.columns, "is_total"]
    total = total.select(
        *[(F.lit(True) if c == "is_total" else total_value(c)).alias(c) for c in columns]
    )
    body = lines.select(
        *[(F.lit(False) if c == "is_total" else F.col(c)).alias(c) for c in columns]
    )
    return body.unionByName(total)


def share_of_total(df: DataFrame, measure: str, name: str = "pct", within: Sequence[str] = ()) -> DataFrame:
    """Each row's measure as a percentage of the total over its partition.

    The input must already be aggregated (one row per group), so the window
    runs over a handful of rows.  A zero total gives a null share.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(F.col(measure)).over(w).cast("double")
    return df.withColumn(name, F.try_divide(F.col(measure).cast("double"), total) * F.lit(100.0))
