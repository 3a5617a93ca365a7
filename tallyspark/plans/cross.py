"""Reports that combine the bill exports with the balance ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import TOTAL_TYPE, month_text, name_key, sum0
from tallyspark.operators.relational import SOURCE_ORDER, nulls_last, number_rows
from tallyspark.plans.bill_analytics import current_bills

TUITION = "SPP"


def bill_ledger_reconciliation(bills: DataFrame, ledger: DataFrame) -> DataFrame:
    """Tuition paid according to the bills versus tuition credited in the ledger.

    Both sides are aggregated per name and month before they are joined, so
    the join only sees one row per student and month on each side.
    """
    paid = (
        bills.filter(
            (F.col("category") == TUITION)
            & F.col("payment_date").isNotNull()
            & F.col("student_name").isNotNull()
        )
        .groupBy(
            name_key(F.col("student_name")).alias("name_key"),
            month_text(F.col("payment_date")).alias("month"),
        )
        .agg(sum0("paid").alias("billed_paid"))
    )
    credited = (
        ledger.filter(
            (F.col("category") == TUITION)
            & F.col("txn_date").isNotNull()
            & F.col("holder_name").isNotNull()
        )
        .groupBy(
            name_key(F.col("holder_name")).alias("name_key"),
            month_text(F.col("txn_date")).alias("month"),
        )
        .agg(sum0("credit").alias("ledger_credit"))
    )
    joined = paid.join(credited, ["name_key", "month"], "full")
    billed = F.coalesce(F.col("billed_paid"), F.lit(0)).cast(TOTAL_TYPE)
    credit = F.coalesce(F.col("ledger_credit"), F.lit(0)).cast(TOTAL_TYPE)
    return joined.select(
        "name_key",
        "month",
        billed.alias("billed_paid"),
        credit.alias("ledger_credit"),
        (credit - billed).cast(TOTAL_TYPE).alias("difference"),
    )


def payment_allocation_fifo(bills: DataFrame, movements: DataFrame) -> DataFrame:
    """Spread each student's tuition credits over their tuition bills, oldest first.

    ``movements`` holds every ledger movement once, or a credit exported
    twice would count as paid twice.

    Bills are taken in their current state (newest workbook wins, repeats
    collapsed) and matched to ledger holders by trimmed, upper-cased name.
    Each bill receives what is left of the student's credits after the
    older bills, up to its total; ``remaining`` is the arrears recomputed
    from cash.  The running total of billed amounts is computed slice by
    slice, so no student's bills have to fit one task.
    """
    tuition = current_bills(bills).filter(
        (F.col("category") == TUITION) & F.col("student_name").isNotNull()
    )
    tuition = tuition.withColumn("name_key", name_key(F.col("student_name"))).withColumn(
        "_amount", F.coalesce(F.col("total"), F.lit(0)).cast(TOTAL_TYPE)
    )
    cash = (
        movements.filter((F.col("category") == TUITION) & F.col("holder_name").isNotNull())
        .groupBy(name_key(F.col("holder_name")).alias("name_key"))
        .agg(sum0("credit").alias("credited"))
    )
    order = [
        *nulls_last("due_date"),
        *nulls_last("bill_date"),
        F.col("src_file"),
        F.col("src_row"),
    ]
    tuition = tuition.select(
        "name_key", "student_id", "bill_name", "bill_date", "due_date", "total", "_amount", "unpaid_flag", *SOURCE_ORDER
    )
    numbered = number_rows(tuition, ["name_key"], order, name="seq", running={"_billed": "_amount"})
    with_cash = numbered.join(cash, "name_key", "left").withColumn(
        "credited", F.coalesce(F.col("credited"), F.lit(0)).cast(TOTAL_TYPE)
    )
    before = F.col("_billed") - F.col("_amount")
    allocated = F.least(F.greatest(F.col("credited") - before, F.lit(0)), F.col("_amount"))
    return with_cash.select(
        "name_key",
        "seq",
        "student_id",
        "bill_name",
        "due_date",
        "total",
        "credited",
        allocated.cast(TOTAL_TYPE).alias("allocated"),
        (F.col("_amount") - allocated).cast(TOTAL_TYPE).alias("remaining"),
        "unpaid_flag",
        "src_file",
        "src_row",
    )


def student_statement_of_account(bills: DataFrame, movements: DataFrame) -> DataFrame:
    """Each student's tuition account: bills charged and credits received, with a running balance.

    ``movements`` holds every ledger movement once.

    Charges are the student's tuition bills in their current state (newest
    workbook wins, repeats collapsed), dated by bill date; payments are the
    tuition credits of the ledger holder with the same trimmed, upper-cased
    name, dated by movement date and entered as negative amounts.  Entries
    are ordered by date (undated last), bills before payments on the same
    day, then source position; ``balance`` is what is still owed after each
    entry.  The running balance is computed slice by slice, so a common
    name with very many entries is not handled by one task.
    """
    charges = current_bills(bills).filter(
        (F.col("category") == TUITION) & F.col("student_name").isNotNull()
    ).select(
        name_key(F.col("student_name")).alias("name_key"),
        F.col("bill_date").alias("entry_date"),
        F.lit("bill").alias("kind"),
        F.col("bill_name").alias("text"),
        F.coalesce(F.col("total"), F.lit(0)).cast(TOTAL_TYPE).alias("amount"),
        "src_file",
        "src_row",
    )
    payments = movements.filter(
        (F.col("category") == TUITION) & F.col("holder_name").isNotNull()
    ).select(
        name_key(F.col("holder_name")).alias("name_key"),
        F.col("txn_date").alias("entry_date"),
        F.lit("payment").alias("kind"),
        F.col("description").alias("text"),
        (-F.coalesce(F.col("credit"), F.lit(0))).cast(TOTAL_TYPE).alias("amount"),
        "src_file",
        "src_row",
    )
    entries = charges.unionByName(payments)
    order = [*nulls_last("entry_date"), F.col("kind"), F.col("src_file"), F.col("src_row")]
    numbered = number_rows(entries, ["name_key"], order, name="seq", running={"balance": "amount"})
    return numbered.select(
        "name_key", "seq", "entry_date", "kind", "text", "amount", "balance", "src_file", "src_row"
    )
