"""The whole refresh: from uploaded workbooks to one published set of finance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import month_text, sum0
from tallyspark.plans.bill_analytics import current_bills
from tallyspark.plans.bills import normalize_bills
from tallyspark.plans.ledger import ledger_rejected_files
from tallyspark.plans.ledger_books import distinct_movements
from tallyspark.sources import workbooks as W
from tallyspark.sources.publish import new_set

MALFORMED_TIME = "malformed time"


def billing_and_revenue(bills: DataFrame, movements: DataFrame) -> DataFrame:
    """Billed amounts and credited revenue per month and unit; null is a month or unit of its own.

    Both sides are put below each other and summed once, which needs no join
    and keeps months that only one side has.
    """
    billed = bills.select(
        month_text(F.col("bill_date")).alias("month"), "unit", F.lit(1).alias("bill"), "total", "paid", "outstanding"
    )
    credited = movements.select(month_text(F.col("txn_date")).alias("month"), "unit", "credit")
    return (
        billed.unionByName(credited, allowMissingColumns=True)
        .groupBy("month", "unit")
        .agg(
            F.count("bill").alias("bills"),
            sum0("total").alias("billed"),
            sum0("paid").alias("paid"),
            sum0("outstanding").alias("outstanding"),
            sum0("credit").alias("revenue"),
        )
    )


def rejected_uploads(decoded: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Uploads that add nothing, with the reason: unreadable, incomplete, or holding a malformed movement time."""
    status = W.load_status(decoded).filter(F.col("status") == "rejected")
    times = ledger_rejected_files(ledger_rows).select(
        "src_file",
        F.lit(W.LEDGER).alias("kind"),
        F.lit(MALFORMED_TIME).alias("reason"),
        F.format_string("%d of %d movement times, the first in row %d", "bad_rows", "total_rows", "first_bad_row").alias("message"),
    )
    return status.select("src_file", "kind", "reason", "message").unionByName(times)


def finance_refresh(uploads: DataFrame, folder: str) -> DataFrame:
    """Decode, clean and merge all uploads and publish the results as one set in ``folder``.

    The set holds ``decoded_uploads``, ``rejected_uploads``,
    ``current_bills``, ``ledger`` and the report ``billing_and_revenue``,
    which is returned.  Every workbook is decoded once, and each table is
    built from the written one before it.  If a step fails, the set
    published before stays the newest.
    """
    with new_set(uploads.sparkSession, folder) as tables:
        decoded = tables.write(W.decode_uploads(uploads), "decoded_uploads")
        ledger_rows = W.rows_of(decoded, W.LEDGER)
        tables.write(rejected_uploads(decoded, ledger_rows), "rejected_uploads")
        bills = tables.write(current_bills(normalize_bills(W.rows_of(decoded, W.BILLS))), "current_bills")
        ledger = tables.write(distinct_movements(ledger_rows), "ledger")
        return tables.write(billing_and_revenue(bills, ledger), "billing_and_revenue")
