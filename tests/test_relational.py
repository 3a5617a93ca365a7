"""Operators: selections with null, numbering of hot groups, totals and shares."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.operators.relational import (
    append_total,
    filter_in,
    first_seen_order,
    number_rows,
    share_of_total,
)


def test_filter_in_null_and_empty_selections(spark):
    df = spark.createDataFrame([("SDIT",), ("TKAE",), (None,)], "unit string")
    got = lambda sel: sorted(r[0] or "" for r in filter_in(df, "unit", sel).collect())
    assert got([]) == []
    assert got([None]) == [""]
    assert got(["SDIT", None]) == ["", "SDIT"]
    assert got(None) == ["", "SDIT", "TKAE"]


def _skewed(spark, n=5000):
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else f"g{rnd.randrange(40)}"
        rows.append((g, f"f{rnd.randrange(9)}", rnd.randrange(1000), rnd.randrange(-50, 100)))
    return spark.createDataFrame(rows, "g string, f string, r int, amount int")


def test_number_rows_matches_a_plain_window_on_a_hot_group(spark):
    df = _skewed(spark)
    order = [F.col("f"), F.col("r"), F.col("amount")]
    got = number_rows(df, ["g"], order, running={"bal": "amount"})
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("row_no", F.row_number().over(w)).withColumn(
        "bal", F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,2)")
    )
    cols = ["g", "row_no", "f", "r", "amount", "bal"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_number_rows_is_stable_under_repartitioning(spark):
    df = _skewed(spark, 2000)
    order = [F.col("f"), F.col("r"), F.col("amount")]
    a = number_rows(df, ["g"], order).select("g", "row_no", "f", "r", "amount")
    b = number_rows(df.repartition(7).orderBy(F.rand(5)), ["g"], order).select(
        "g", "row_no", "f", "r", "amount"
    )
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_first_seen_order_keeps_null_as_a_value(spark):
    df = spark.createDataFrame(
        [("b", 3, "x"), ("a", 1, None), ("a", 2, "y"), ("a", 5, "x"), ("a", 4, None)],
        "src_file string, src_row int, value string",
    ).withColumn("selector", F.lit("s"))
    got = {r["value"]: r["seen_order"] for r in first_seen_order(df, "selector", "value").collect()}
    assert got == {None: 1, "y": 2, "x": 3}


def test_append_total_only_when_there_are_lines(spark):
    lines = spark.createDataFrame([], "txn_date string, holder_name string, credit decimal(38,2), src_file string, src_row bigint")
    assert append_total(lines, "txn_date", ("holder_name",), ("credit",), only_if_lines=True).count() == 0
    total = append_total(lines, "txn_date", ("holder_name",), ("credit",)).collect()
    assert len(total) == 1 and total[0]["txn_date"] == "Total" and total[0]["holder_name"] == ""
    assert total[0]["credit"] == 0 and total[0]["is_total"] is True


def test_share_of_a_zero_total_is_null(spark):
    df = spark.createDataFrame([("SDIT", 0), ("TKAE", 0)], "unit string, revenue int")
    assert [r["pct"] for r in share_of_total(df, "revenue").collect()] == [None, None]


def test_exclude_keys_keeps_null_keys(spark):
    from tallyspark.operators.joins import exclude_keys

    big = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("b", 4)], "f string, v int")
    side = spark.createDataFrame([("b",), (None,), ("b",), ("z",)], "f string")
    assert sorted(r.v for r in exclude_keys(big, side, "f").collect()) == [1, 3]
    assert exclude_keys(big, side.limit(0), "f").count() == 4


def test_number_rows_spreads_a_group_of_copies(spark):
    copies = [("hot", "f1", 7, 5)] * 3000 + [("hot", "f0", 1, 2), ("cold", "f2", 3, 4)]
    df = spark.createDataFrame(copies, "g string, f string, r int, amount int").repartition(6)
    got = number_rows(df, ["g"], [F.col("f"), F.col("r")], running={"bal": "amount"})
    hot = sorted((r.row_no, r.f, r.bal) for r in got.filter("g = 'hot'").collect())
    assert [n for n, _, _ in hot] == list(range(1, 3002))
    assert hot[0][1] == "f0" and hot[-1][2] == 2 + 5 * 3000
    slices = got.sparkSession.conf.get("spark.sql.shuffle.partitions")
    assert int(slices) > 1
