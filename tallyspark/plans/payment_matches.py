"""Matching every tuition payment of the bills with its credit in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import name_key
from tallyspark.operators.relational import number_rows
from tallyspark.plans.bill_analytics import current_bills
from tallyspark.rules import DEFAULT_LEDGER_RULES, LedgerRules

TUITION = "SPP"
SAME_MONEY = ["name_key", "amount"]

# Walks through the payment days of one name and amount.  Credits are used in
# order, so how many are used or out of reach is all there is to remember.
_RUNS = """
aggregate(
  days,
  struct(0L AS used, cast(array() AS array<struct<payment_date: date, first_turn: bigint, first_credit: bigint, pairs: bigint>>) AS runs),
  (done, d) -> struct(
    greatest(done.used, d.expired) + least(d.payments, d.reached - greatest(done.used, d.expired)) AS used,
    concat(done.runs, array(struct(
      d.payment_date AS payment_date,
      d.first_turn AS first_turn,
      greatest(done.used, d.expired) + 1 AS first_credit,
      least(d.payments, d.reached - greatest(done.used, d.expired)) AS pairs))) AS runs),
  done -> done.runs)
"""


def _taken_credits(payments: DataFrame, credits: DataFrame, days: int) -> DataFrame:
    """For each name, amount and payment day, the run of credits its payments take.

    Works on one row per day, so what one task holds for a name is bounded by
    the calendar and not by how many payments the name has.
    """
    paid = payments.groupBy(*SAME_MONEY, "payment_date").agg(
        F.count(F.lit(1)).alias("payments"), F.min("turn").alias("first_turn")
    )
    credited = credits.groupBy(*SAME_MONEY, "txn_date").agg(F.count(F.lit(1)).alias("credits"))
    both = paid.unionByName(credited, allowMissingColumns=True)
    both = both.withColumn("day", F.unix_date(F.coalesce("payment_date", "txn_date")).cast("long"))
    by_day = Window.partitionBy(*SAME_MONEY).orderBy("day")

    def credits_until(offset: int):
        span = by_day.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("credits").over(span), F.lit(0))

    reach = both.withColumn("expired", credits_until(-days - 1)).withColumn("reached", credits_until(days))
    day = F.struct("payment_date", "payments", "first_turn", "expired", "reached")
    return (
        reach.filter(F.col("payment_date").isNotNull())
        .groupBy(*SAME_MONEY)
        .agg(F.array_sort(F.collect_list(day)).alias("days"))
        .select(*SAME_MONEY, F.inline(F.expr(_RUNS)))
    )


def reconcile_tuition_payments(
    bills: DataFrame, movements: DataFrame, days: int = 7, rules: LedgerRules = DEFAULT_LEDGER_RULES
) -> DataFrame:
    """Every paid tuition bill with its ledger credit, and what is left over on both sides.

    ``movements`` holds every ledger movement once.  Payments take turns by
    date and source order; each takes the first unused credit of its name and
    amount that is dated at most ``days`` days before or after it.
    """
    paid = current_bills(bills).filter(
        (F.col("category") == TUITION)
        & (F.col("paid") > 0)
        & F.col("payment_date").isNotNull()
        & F.col("student_name").isNotNull()
    ).select(
        name_key(F.col("student_name")).alias("name_key"),
        F.col("paid").alias("amount"),
        F.col("src_file").alias("bill_file"),
        F.col("src_row").alias("bill_row"),
        "payment_date",
    )
    credited = movements.filter(
        (F.col("category") == TUITION)
        & (F.col("credit") > 0)
        & F.col("txn_date").isNotNull()
        & (F.col("holder_name") != rules.foundation_holder)
    ).select(
        name_key(F.col("holder_name")).alias("name_key"),
        F.col("credit").alias("amount"),
        F.col("src_file").alias("ledger_file"),
        F.col("src_row").alias("ledger_row"),
        "txn_date",
    )
    payments = number_rows(
        paid, SAME_MONEY, [F.col("payment_date"), F.col("bill_file"), F.col("bill_row")], "turn", number_type="long"
    )
    credits = number_rows(
        credited, SAME_MONEY, [F.col("txn_date"), F.col("ledger_file"), F.col("ledger_row")], "credit_no", number_type="long"
    )
    runs = _taken_credits(payments, credits, days)
    place = F.col("turn") - F.col("first_turn")
    # A payment without a credit gets a number no credit has, its own, so that such payments spread over tasks.
    taken = F.when(place < F.col("pairs"), F.col("first_credit") + place).otherwise(-F.col("turn"))
    placed = payments.join(runs, [*SAME_MONEY, "payment_date"]).withColumn("credit_no", taken)
    joined = placed.join(credits, [*SAME_MONEY, "credit_no"], "full")
    status = (
        F.when(F.col("ledger_file").isNull(), "no credit").when(F.col("bill_file").isNull(), "no bill").otherwise("matched")
    )
    return joined.select(
        status.alias("status"),
        *SAME_MONEY,
        "bill_file",
        "bill_row",
        "payment_date",
        "ledger_file",
        "ledger_row",
        "txn_date",
    )
