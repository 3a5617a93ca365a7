"""Laws the reports keep on the sample tables."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans import bills as B
from tallyspark.plans import ledger as L


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def total(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_normalizing_bills_keeps_every_row(spark, root):
    assert jobs.bills(spark, root).count() == jobs.bill_raw(spark, root).count()


def test_normalizing_the_ledger_drops_only_rejected_workbooks(spark, root):
    raw = jobs.ledger_raw(spark, root)
    rejected = L.ledger_rejected_files(raw)
    dropped = total(rejected, "total_rows")
    assert jobs.ledger(spark, root).count() == raw.count() - dropped


def test_unit_shares_sum_to_one_hundred(spark, root):
    pct = [r.pct for r in jobs.unit_revenue_share(spark, root).collect()]
    assert abs(sum(pct) - 100.0) < 1e-9


def test_statement_total_is_the_sum_of_its_lines(spark, root):
    rows = jobs.revenue_statement(spark, root).collect()
    lines, last = rows[:-1], rows[-1]
    assert last.is_total and not any(r.is_total for r in lines)
    assert last.credit == sum((r.credit or Decimal(0)) for r in lines)
    mm = jobs.minimart_statement(spark, root).collect()
    assert mm[-1].debit == sum((r.debit or Decimal(0)) for r in mm[:-1])


def test_group_sums_equal_the_table_sums(spark, root):
    bills = jobs.bills(spark, root)
    by_year = jobs.bills_by_academic_year(spark, root)
    for c in ("total", "paid", "outstanding"):
        assert total(by_year, c) == total(bills, c)
    assert total(by_year, "bills") == bills.count()
    ledger = jobs.ledger(spark, root)
    cats = jobs.ledger_category_totals(spark, root)
    assert total(cats, "credit") == total(ledger, "credit")
    assert total(cats, "movements") == ledger.count()


def test_occurrences_sum_to_the_ledger_rows(spark, root):
    assert total(jobs.unique_movements(spark, root), "occurrences") == jobs.ledger(spark, root).count()


def test_last_running_balance_is_the_holder_total(spark, root):
    bal = jobs.holder_running_balance(spark, root)
    last = bal.groupBy("holder_name").agg(F.max_by("balance", "seq").alias("b"), F.sum("delta").alias("d"))
    assert last.filter(F.col("b") != F.col("d")).count() == 0


def test_current_bills_is_idempotent(spark, root):
    from tallyspark.plans.bill_analytics import current_bills

    once = current_bills(jobs.bills(spark, root))
    twice = current_bills(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == once.distinct().count()


def test_repartitioned_input_gives_the_same_listing(spark, root):
    raw = jobs.bill_raw(spark, root)
    a = B.student_recap(B.normalize_bills(raw))
    b = B.student_recap(B.normalize_bills(raw.repartition(5).orderBy(F.rand(3))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
