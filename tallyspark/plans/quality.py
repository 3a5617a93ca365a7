"""Validation reports over the raw exports: unreadable cells and repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.plans.bills import bill_expressions
from tallyspark.rules import DEFAULT_BILL_RULES, BillRules

# Raw bill column and the normalized column derived from it.
BILL_PARSED = (
    ("bill_date_raw", "bill_date"),
    ("due_date_raw", "due_date"),
    ("payment_raw", "payment_date"),
    ("total_raw", "total"),
    ("paid_raw", "paid"),
    ("outstanding_raw", "outstanding"),
    ("tags", "unit"),
    ("bill_name", "category"),
)


def bill_parse_failures(raw: DataFrame, rules: BillRules = DEFAULT_BILL_RULES) -> DataFrame:
    """Per raw column, rows whose text is present but normalization made null of it.

    Blank text and ``-`` count as "no value", not as a failure.  All columns
    are counted in one pass over the export.
    """
    derived = bill_expressions(rules)
    both = raw.select(
        *[F.col(r).alias(f"_raw_{r}") for r, _ in BILL_PARSED],
        *[derived[d].alias(f"_val_{d}") for _, d in BILL_PARSED],
    )
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for r, d in BILL_PARSED:
        text = F.col(f"_raw_{r}")
        has_text = text.isNotNull() & ~text.rlike(r"^\s*$") & (text != "-")
        aggs.append(F.sum((has_text & F.col(f"_val_{d}").isNull()).cast("long")).alias(r))
    counts = both.agg(*aggs)
    long = counts.unpivot(["total_rows"], [r for r, _ in BILL_PARSED], "column_name", "failed_rows")
    return long.select(
        "column_name",
        F.coalesce(F.col("failed_rows"), F.lit(0)).cast("bigint").alias("failed_rows"),
        "total_rows",
    )


BILL_CONTENT = (
    "student_id",
    "student_name",
    "tags",
    "bill_name",
    "bill_date_raw",
    "due_date_raw",
    "payment_raw",
    "total_raw",
    "paid_raw",
    "outstanding_raw",
    "paid_flag",
    "unpaid_flag",
)
LEDGER_CONTENT = (
    "txn_raw",
    "account_raw",
    "party_raw",
    "description_raw",
    "debit_raw",
    "credit_raw",
)


def repeat_summary(raw: DataFrame, table: str, content: tuple[str, ...]) -> DataFrame:
    """Per workbook: rows, rows repeated within it, and rows also found in another workbook.

    Every step is an aggregation, so a row repeated a very large number of
    times is counted map-side before anything is shuffled.
    """
    exact = raw.groupBy("src_file", "src_row", *content).agg(F.count(F.lit(1)).alias("_c"))
    per_file = exact.groupBy("src_file").agg(
        F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("_distinct")
    )
    by_content = exact.groupBy("src_file", *content).agg(F.sum("_c").alias("_n"))
    files = F.count(F.lit(1)).over(Window.partitionBy(*content))
    shared = by_content.withColumn("_files", files).filter(F.col("_files") >= 2)
    cross = shared.groupBy("src_file").agg(F.sum("_n").alias("cross_file_rows"))
    out = per_file.join(cross, "src_file", "left")
    return out.select(
        F.lit(table).alias("table"),
        "src_file",
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        F.coalesce(F.col("cross_file_rows"), F.lit(0)).cast("bigint").alias("cross_file_rows"),
    )


def export_repeat_summary(bill_raw: DataFrame, ledger_raw: DataFrame) -> DataFrame:
    return repeat_summary(bill_raw, "bill_export", BILL_CONTENT).unionByName(
        repeat_summary(ledger_raw, "ledger_export", LEDGER_CONTENT)
    )
