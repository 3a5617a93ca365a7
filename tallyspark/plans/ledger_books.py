"""Bookkeeping reports over the ledger, in which every movement counts once however often it was exported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import TOTAL_TYPE, extract, month_text, sum0
from tallyspark.operators.relational import SOURCE_ORDER
from tallyspark.plans.ledger import LEDGER_COLUMNS, kept_rows, ledger_expressions
from tallyspark.rules import DEFAULT_LEDGER_RULES, LedgerRules
from tallyspark.session import work_dir
from tallyspark.sources.tables import written

TUITION = "SPP"


def distinct_movements(
    raw: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES, **over_exports: Column
) -> DataFrame:
    """Normalized movements, each once, at its first source position.

    Rows of accepted workbooks that are equal in all text cells are one
    movement, exported again or decoded twice.  ``over_exports`` names
    aggregates over a movement's rows that are wanted as further columns.
    """
    cells = [c for c in raw.columns if c not in SOURCE_ORDER]
    more = [c.alias(name) for name, c in over_exports.items()]
    once = kept_rows(raw, rules).groupBy(*cells).agg(F.min(F.struct(*SOURCE_ORDER)).alias("first"), *more)
    typed = once.select("first.*", *cells, *over_exports).select(*ledger_expressions(rules), *over_exports)
    return typed.select(*LEDGER_COLUMNS, *over_exports)


def double_tuition_payments(movements: DataFrame, days: int = 7, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Tuition payments that repeat an equal one of the last ``days`` days.

    Equal means the same holder, account and credit.  The window looks back
    within a stretch of time only, into which the last days of the stretch
    before are copied, so the payments of a busy holder are spread over many
    tasks and no payment loses its predecessor.
    """
    paid = movements.filter(
        (F.col("category") == TUITION)
        & (F.col("credit") > 0)
        & F.col("txn_date").isNotNull()
        & F.col("account_code").isNotNull()
        & (F.col("holder_name") != rules.foundation_holder)
    ).select(*SOURCE_ORDER, "txn_date", "holder_name", "account_code", "credit")
    stretch = max(28, 4 * days)
    day = F.unix_date("txn_date")
    own, later = F.floor(day / stretch), F.floor((day + days) / stretch)
    placed = paid.withColumn("own", own).withColumn("stretch", F.explode(F.array_distinct(F.array(own, later))))
    by_payment = Window.partitionBy("holder_name", "account_code", "credit", "stretch").orderBy("txn_date", *SOURCE_ORDER)
    seen = placed.withColumn("previous_date", F.lag("txn_date").over(by_payment))
    repeated = (F.col("own") == F.col("stretch")) & (F.datediff("txn_date", "previous_date") <= days)
    return seen.filter(repeated).drop("own", "stretch")


def account_trial_balance(movements: DataFrame) -> DataFrame:
    """Opening balance, debits, credits and closing balance of every account and month.

    Runs from an account's first month to the last of the whole ledger,
    months without movements included.  Undated movements are left out.
    Monthly sums are written once; everything after that works on one row
    per account and month.
    """
    dated = movements.filter(F.col("txn_date").isNotNull())
    sums = dated.groupBy("account_code", F.trunc("txn_date", "month").alias("start")).agg(
        F.count(F.lit(1)).alias("movements"), sum0("debit").alias("debit"), sum0("credit").alias("credit")
    )
    monthly = written(sums, work_dir(movements.sparkSession, "monthly-accounts"))
    last = monthly.agg(F.max("start")).first()[0]
    months = F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
    idle = monthly.groupBy("account_code").agg(F.min("start").alias("first")).select("account_code", months.alias("start"))
    filled = monthly.unionByName(idle, allowMissingColumns=True).groupBy("account_code", "start").agg(
        F.coalesce(F.sum("movements"), F.lit(0)).alias("movements"), sum0("debit").alias("debit"), sum0("credit").alias("credit")
    )
    so_far = Window.partitionBy("account_code").orderBy("start")
    change = (F.col("credit") - F.col("debit")).cast(TOTAL_TYPE)
    closed = filled.withColumn("closing", F.sum(change).over(so_far).cast(TOTAL_TYPE))
    return closed.select(
        "account_code",
        month_text(F.col("start")).alias("month"),
        "movements",
        (F.col("closing") - change).cast(TOTAL_TYPE).alias("opening"),
        "debit",
        "credit",
        "closing",
    )


def closing_movements(raw: DataFrame, days: int = 7, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Dated movements, each once, with the month they belong to and whether they missed its close.

    A month is closed ``days`` days after its end.  A movement is late if the
    first workbook that holds it was exported after that; workbooks carry
    their export date in their name.  Without such a date it is not late.
    """
    exported = F.try_to_timestamp(extract(F.col("src_file"), "([0-9]{8})"), F.lit("yyyyMMdd")).cast("date")
    dated = distinct_movements(raw, rules, exported=F.min(exported)).filter(F.col("txn_date").isNotNull())
    late = F.coalesce(F.datediff("exported", F.last_day("txn_date")) > days, F.lit(False))
    return dated.select(month_text(F.col("txn_date")).alias("month"), late.alias("late"), "exported", *LEDGER_COLUMNS)


def month_end_close(closing: DataFrame) -> DataFrame:
    """Closed figures of every month and unit, and beside them what was exported too late for the close."""

    def figures(prefix: str, chosen: Column) -> list[Column]:
        return [
            F.count_if(chosen).alias(f"{prefix}movements"),
            sum0(F.when(chosen, F.col("debit"))).alias(f"{prefix}debit"),
            sum0(F.when(chosen, F.col("credit"))).alias(f"{prefix}credit"),
        ]

    return closing.groupBy("month", "unit").agg(*figures("", ~F.col("late")), *figures("late_", F.col("late")))
