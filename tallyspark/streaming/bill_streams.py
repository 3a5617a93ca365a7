"""The current state of every bill, maintained as bill workbooks arrive.

Merging is "newest workbook wins" per bill, which does not depend on the
order in which workbooks arrive: each batch is merged into the table of
current bills, where only the buckets of its bills are rewritten.  Replaying
a batch, or delivering a workbook twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyspark.functions.text import sum0
from tallyspark.plans.bill_analytics import BILL_KEY, update_current_bills
from tallyspark.plans.bills import normalize_bills
from tallyspark.rules import DEFAULT_BILL_RULES, UNPAID_WORD, BillRules
from tallyspark.sources.keyed import KeyedTable
from tallyspark.streaming.runner import file_stream, run_batches
from tallyspark.streaming.state import BatchFolder

_S, _D, _A = StringType(), DateType(), DecimalType(18, 2)

BILL_RAW_SCHEMA = StructType(
    [StructField("src_file", _S), StructField("src_row", LongType())]
    + [
        StructField(c, _S)
        for c in (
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
    ]
)

BILLS_SCHEMA = StructType(
    [
        StructField("src_file", _S),
        StructField("src_row", LongType()),
        StructField("student_id", _S),
        StructField("student_name", _S),
        StructField("bill_name", _S),
        StructField("bill_date", _D),
        StructField("due_date", _D),
        StructField("payment_date", _D),
        StructField("total", _A),
        StructField("paid", _A),
        StructField("outstanding", _A),
        StructField("paid_flag", _S),
        StructField("unpaid_flag", _S),
        StructField("month_order", _S),
        StructField("category_code", _S),
        StructField("category", _S),
        StructField("unit", _S),
        StructField("class_name", _S),
        StructField("academic_year", _S),
    ]
)

ARREARS_SCHEMA = StructType(
    [StructField("student_id", _S), StructField("outstanding", DecimalType(38, 2))]
)


def arrears_by_student(current: DataFrame) -> DataFrame:
    """Outstanding per student over the bills currently flagged unpaid."""
    unpaid = current.filter((F.col("unpaid_flag") == UNPAID_WORD) & F.col("student_id").isNotNull())
    return unpaid.groupBy("student_id").agg(sum0("outstanding").alias("outstanding"))


def _folders(spark: SparkSession, state: str):
    base = state.rstrip("/")
    return (
        KeyedTable(spark, f"{base}/current_bills", BILL_KEY),
        BatchFolder(spark, f"{base}/arrears"),
        f"{base}/checkpoint",
    )


def streaming_current_bills(
    spark: SparkSession,
    landing: str,
    state: str,
    max_files_per_trigger: int | None = None,
    rules: BillRules = DEFAULT_BILL_RULES,
    with_arrears: bool = True,
) -> DataFrame:
    """Upsert each arriving batch of bill workbooks into the current bills table.

    With ``with_arrears`` the per-student arrears are rewritten from
    ``<state>/current_bills`` after each batch as well.  Returns the current
    table.
    """
    current, arrears, checkpoint = _folders(spark, state)

    def process(batch: DataFrame, batch_id: int) -> None:
        latest = update_current_bills(normalize_bills(batch, rules), current)
        if with_arrears:
            arrears.write(arrears_by_student(latest), batch_id)
            arrears.prune_superseded()

    run_batches(file_stream(spark, landing, BILL_RAW_SCHEMA, max_files_per_trigger), process, checkpoint)
    return current.read(BILLS_SCHEMA)


def streaming_arrears_by_student(
    spark: SparkSession,
    landing: str,
    state: str,
    max_files_per_trigger: int | None = None,
    rules: BillRules = DEFAULT_BILL_RULES,
) -> DataFrame:
    """Each student's current arrears, kept up to date as bill workbooks arrive.

    A bill settled in a later workbook no longer counts, because arrears
    are computed from the current bills table after every batch.
    """
    streaming_current_bills(spark, landing, state, max_files_per_trigger, rules, with_arrears=True)
    _, arrears, _ = _folders(spark, state)
    return arrears.read_latest(ARREARS_SCHEMA)
