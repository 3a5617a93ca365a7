"""Updating tables bucket by bucket: current bills and the history of their states."""

import os

from pyspark.sql import functions as F

from tallyspark.plans import bill_analytics as BA
from tallyspark.plans import bill_history as H
from tallyspark.plans.bills import normalize_bills
from tallyspark.sources.keyed import KeyedTable
from tests.compare import normalized
from tests.rows import bill, bill_rows

# Made-up states of one bill, as paid and outstanding in thousands, by workbook.
OPEN, HALF, SETTLED = ("0", "100,000", "Belum"), ("50,000", "50,000", "Belum"), ("100,000", "0", None)


def exported(spark, *states, **kw):
    rows = [
        bill(i, src_file=f"tagihan_{month}.xls", paid_raw=paid, outstanding_raw=left, unpaid_flag=flag, **kw)
        for i, (month, (paid, left, flag)) in enumerate(states, 2)
    ]
    return normalize_bills(bill_rows(spark, rows))


def versions(history):
    return [(r.version, r.valid_from[8:14], (r.valid_to or "")[8:14], int(r.arrears)) for r in history.orderBy("version").collect()]


def test_a_returning_state_is_a_new_version(spark, scratch):
    bills = exported(spark, ("202407", OPEN), ("202408", OPEN), ("202409", SETTLED), ("202410", OPEN), ("202410", OPEN))
    want = [(1, "202407", "202409", 100000), (2, "202409", "202410", 0), (3, "202410", "", 200000)]
    assert versions(H.record_bill_history(bills, scratch)) == want


def test_newer_workbooks_only_end_latest_versions_and_add_new_ones(spark, scratch):
    first = H.record_bill_history(exported(spark, ("202407", OPEN), ("202408", HALF)), scratch)
    before = normalized(first.collect())
    after = H.record_bill_history(exported(spark, ("202409", SETTLED)), scratch)
    kept = after.withColumn("valid_to", F.when(F.col("valid_to") != "tagihan_202409.xls", F.col("valid_to")))
    assert normalized(kept.filter("version < 3").collect()) == before
    assert versions(after)[1:] == [(2, "202408", "202409", 50000), (3, "202409", "", 0)]


def test_late_and_repeated_workbooks_find_their_place(spark, scratch):
    H.record_bill_history(exported(spark, ("202407", OPEN), ("202409", OPEN)), scratch)
    for _ in range(2):
        got = H.record_bill_history(exported(spark, ("202408", HALF)), scratch)
    assert versions(got) == [(1, "202407", "202408", 100000), (2, "202408", "202409", 50000), (3, "202409", "", 100000)]
    assert [int(r.arrears) for r in H.bills_as_of(got, "tagihan_202408.xls").collect()] == [50000]
    assert H.bills_as_of(got, "tagihan_202406.xls").count() == 0


def test_history_in_two_runs_equals_one_and_ends_in_the_current_arrears(spark, data_dir, scratch):
    bills = normalize_bills(spark.read.parquet(os.path.join(data_dir, "odd", "bill_export.parquet")))
    whole = H.record_bill_history(bills, f"{scratch}/whole")
    odd_ones = F.pmod(F.xxhash64("src_file"), F.lit(2)) == 1
    H.record_bill_history(bills.filter(odd_ones), f"{scratch}/parts")
    parts = H.record_bill_history(bills.filter(~odd_ones), f"{scratch}/parts")
    assert normalized(parts.collect()) == normalized(whole.collect())
    owed = BA.current_bills(bills).filter("unpaid_flag = 'Belum'").agg(F.sum("outstanding")).first()[0]
    assert whole.filter("valid_to IS NULL").agg(F.sum("arrears")).first()[0] == owed


def test_an_update_leaves_other_buckets_alone(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/current", BA.BILL_KEY, buckets=8)
    many = [bill(i, student_id=str(i)) for i in range(40)] + [bill(99, student_id=None, bill_name=None)]
    BA.update_current_bills(normalize_bills(bill_rows(spark, many)), table)
    before = table.versions()
    newer = bill(1, student_id="7", src_file="tagihan_202412.xls", unpaid_flag=None, paid_flag="Lunas")
    got = BA.update_current_bills(normalize_bills(bill_rows(spark, [newer])), KeyedTable(spark, f"{scratch}/current", BA.BILL_KEY))
    assert len(before) == 8 and len(set(before.items()) - set(table.versions().items())) == 1
    assert got.count() == 41 and [r.paid_flag for r in got.filter("student_id = '7'").collect()] == ["Lunas"]


def test_a_failed_update_changes_nothing(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/current", ["id"], buckets=2)
    rows = spark.range(10)
    table.upsert(rows, lambda current, new: new)
    try:
        table.upsert(rows, lambda current, new: new.withColumn("id", F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("lost")))))
    except Exception as error:
        assert "lost" in str(error)
    else:
        raise AssertionError("the update should fail")
    assert table.read(rows.schema).count() == 10
    assert table.upsert(rows.limit(0), lambda current, new: new).count() == 0
