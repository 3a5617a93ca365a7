"""Statement files, dashboard batches and report folders."""

import csv
import os

from tallyspark import jobs
from tests.rows import bill, bill_rows, ledger_rows


def test_dashboard_batches_write_what_the_reports_give(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "bills")
    counts = {r.report: r.rows for r in jobs.bills_dashboard_batch(spark, root, out).collect()}
    assert counts["arrears_ranking"] == jobs.arrears_ranking(spark, root).count()
    assert counts["student_recap"] == jobs.student_recap(spark, root).count()
    assert counts["bill_summary"] == 1
    assert sorted(os.listdir(out)) == sorted(["bills", *counts])
    lout = os.path.join(scratch, "ledger")
    lcounts = {r.report: r.rows for r in jobs.ledger_dashboard_batch(spark, root, lout).collect()}
    assert lcounts["revenue_statement"] == jobs.revenue_statement(spark, root).count()
    assert lcounts["minimart_statement"] == jobs.minimart_statement(spark, root).count()
    assert "rejected_files" in os.listdir(lout) and "ledger" in os.listdir(lout)


def test_normalized_tables_are_written_and_returned(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    got = jobs.normalize_ledger(spark, root, scratch)
    assert spark.read.parquet(os.path.join(scratch, "ledger")).count() == got.count() == jobs.ledger(spark, root).count()
    rejected = spark.read.parquet(os.path.join(scratch, "rejected_workbooks"))
    assert rejected.count() == jobs.ledger_rejected_files(spark, root).count()
    for job, name in ((jobs.normalize_bills, "bills"), (jobs.current_bills, "current_bills"), (jobs.bill_status_mismatch, "quarantined_bills")):
        assert job(spark, root, scratch).count() == spark.read.parquet(os.path.join(scratch, name)).count()


def test_category_report_file_holds_the_lines_in_order(spark, scratch):
    rows = [
        bill(1, bill_name="SPP BULAN AGUSTUS"),
        bill(2, bill_name='SPP BULAN JULI "A", ', paid_raw="1,234,567.5", outstanding_raw="-2,000"),
        bill(3, bill_name="SPP SUSULAN"),
        bill(4, bill_name="INFAQ", outstanding_raw=None),
    ]
    bill_rows(spark, rows).write.parquet(os.path.join(scratch, "bill_export.parquet"))
    lines = jobs.export_bill_category_report(spark, scratch, scratch).orderBy("line_no").collect()
    with open(os.path.join(scratch, "Rekap Tagihan per Kategori.csv"), newline="", encoding="utf-8") as f:
        got = list(csv.DictReader(f))
    assert [(r["category"], r["bill_name"], r["is_total"], r["paid"], r["outstanding"]) for r in got] == [
        ("INFAQ", "", "true", "0", "0"),
        ("INFAQ", "INFAQ", "false", "0", "0"),
        ("SPP", "", "true", "1,234,568", "198,000"),
        ("SPP", 'SPP BULAN JULI "A", ', "false", "1,234,568", "-2,000"),
        ("SPP", "SPP BULAN AGUSTUS", "false", "0", "100,000"),
    ]
    assert [str(r.line_no) for r in lines] == [r["line_no"] for r in got] == ["1", "2", "3", "4", "5"]
