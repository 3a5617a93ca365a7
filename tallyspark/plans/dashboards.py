"""Batch entry points that compute every dashboard report in one run.

The raw export is normalized once and written as a table; every report
then reads that table, is written to its own folder, and is counted from
what was written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans import bills as B
from tallyspark.plans import ledger as L
from tallyspark.sources.export import write_report

BILL_REPORTS: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = (
    ("bill_summary", B.bill_summary),
    ("bill_period_series", B.bill_period_series),
    ("bill_category_totals", B.bill_category_totals),
    ("bill_category_breakdown", B.bill_category_breakdown),
    ("bill_status_roster", B.bill_status_roster),
    ("arrears_ranking", B.arrears_ranking),
    ("student_arrears_summary", B.student_arrears_summary),
    ("student_arrears_lines", B.student_arrears_lines),
    ("student_recap", B.student_recap),
)

LEDGER_REPORTS: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = (
    ("ledger_period", L.ledger_period),
    ("unit_revenue_share", L.unit_revenue_share),
    ("account_totals", L.account_totals),
    ("account_description_totals", L.account_description_totals),
    ("revenue_statement", L.revenue_statement),
    ("minimart_statement", L.minimart_statement),
)


def _run_reports(spark: SparkSession, base: DataFrame, reports, out_dir: str) -> DataFrame:
    counts = []
    for name, report in reports:
        path = write_report(report(base), out_dir, name)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def bills_dashboard_batch(spark: SparkSession, bill_raw: DataFrame, out_dir: str) -> DataFrame:
    """Normalize the bills once, then write every bills report with its defaults.

    Returns one row per report with the number of rows written.
    """
    path = write_report(B.normalize_bills(bill_raw), out_dir, "bills")
    bills = spark.read.parquet(path)
    return _run_reports(spark, bills, BILL_REPORTS, out_dir)


def ledger_dashboard_batch(spark: SparkSession, ledger_raw: DataFrame, out_dir: str) -> DataFrame:
    """Normalize the ledger once (with its rejected-file list), then write every ledger report."""
    write_report(L.ledger_rejected_files(ledger_raw), out_dir, "rejected_files")
    path = write_report(L.normalize_ledger(ledger_raw), out_dir, "ledger")
    ledger = spark.read.parquet(path)
    return _run_reports(spark, ledger, LEDGER_REPORTS, out_dir)
