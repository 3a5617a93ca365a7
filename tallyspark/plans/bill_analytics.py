"""Collection, aging and data-quality reports over normalized bills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.fields import month_order
from tallyspark.functions.text import TOTAL_TYPE, name_key, sum0
from tallyspark.operators.relational import grouped_sums
from tallyspark.rules import PAID_WORD, UNPAID_WORD
from tallyspark.sources.keyed import KeyedTable

DEFAULT_AS_OF = dt.date(2025, 6, 30)

# What identifies a bill across exports; nulls compare equal.
BILL_KEY = ("student_id", "bill_name", "bill_date")


def _unpaid(bills: DataFrame) -> DataFrame:
    return bills.filter(F.col("unpaid_flag") == UNPAID_WORD)


def namesake_students(bills: DataFrame) -> DataFrame:
    """Names (trimmed, upper-cased) held by two or more student numbers.

    Distinct name and number pairs are formed first, so a common name adds
    one row per student to its list, not one per bill.
    """
    pairs = (
        bills.filter(F.col("student_name").isNotNull() & F.col("student_id").isNotNull())
        .select(name_key(F.col("student_name")).alias("name_key"), "student_id")
        .distinct()
    )
    agg = pairs.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("ids"), F.array_sort(F.collect_list("student_id")).alias("student_ids")
    )
    return agg.filter(F.col("ids") >= 2)


def student_name_variants(bills: DataFrame) -> DataFrame:
    """Student numbers seen with more than one spelling of the name (exact comparison)."""
    pairs = (
        bills.filter(F.col("student_name").isNotNull() & F.col("student_id").isNotNull())
        .select("student_id", "student_name")
        .distinct()
    )
    agg = pairs.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("names"), F.array_sort(F.collect_list("student_name")).alias("spellings")
    )
    return agg.filter(F.col("names") >= 2)


def collection_rate_by_unit(bills: DataFrame) -> DataFrame:
    """Share of the billed amount that has been paid, per unit, year and category."""
    sums = grouped_sums(
        bills,
        ["unit", "academic_year", "category"],
        ["total", "paid", "outstanding"],
        count_as="bills",
        drop_null_keys=False,
    )
    return sums.withColumn(
        "rate", F.try_divide(F.col("paid").cast("double"), F.col("total").cast("double"))
    )


def aging_bucket(days, due) -> F.Column:
    return (
        F.when(due.isNull(), F.lit("no due date"))
        .when(days <= 0, F.lit("not due"))
        .when(days <= 30, F.lit("1-30"))
        .when(days <= 60, F.lit("31-60"))
        .when(days <= 90, F.lit("61-90"))
        .otherwise(F.lit("over 90"))
    )


def arrears_aging(bills: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Unpaid bills per unit by days past due at ``as_of``."""
    due = F.col("due_date")
    days = F.datediff(F.lit(as_of).cast("date"), due)
    rows = _unpaid(bills).withColumn("bucket", aging_bucket(days, due))
    return grouped_sums(
        rows, ["unit", "bucket"], ["outstanding"], count_as="bills", drop_null_keys=False
    ).select("unit", "bucket", "bills", "outstanding")


def payment_delay_by_unit(bills: DataFrame) -> DataFrame:
    """How many paid bills were paid after their due date, and how late."""
    rows = bills.filter(F.col("payment_date").isNotNull() & F.col("due_date").isNotNull())
    days = F.datediff(F.col("payment_date"), F.col("due_date"))
    late = F.when(days > 0, days)
    agg = rows.groupBy("unit", "category").agg(
        F.count(F.lit(1)).alias("paid_bills"),
        F.count(late).alias("late_bills"),
        F.avg(late).alias("avg_days_late"),
        F.max(late).cast("int").alias("max_days_late"),
    )
    return agg.select(
        "unit",
        "category",
        "paid_bills",
        "late_bills",
        (F.col("late_bills") / F.col("paid_bills")).cast("double").alias("late_share"),
        "avg_days_late",
        "max_days_late",
    )


def top_debtors_per_unit(bills: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` students owing the most in each unit.

    Sums are per unit and student; the per-unit top ``k`` filter on
    ``row_number`` lets Spark keep only ``k`` rows per unit in each task
    before the shuffle.
    """
    rows = _unpaid(bills).filter(F.col("unit").isNotNull() & F.col("student_id").isNotNull())
    per_student = rows.groupBy("unit", "student_id").agg(
        sum0("outstanding").alias("outstanding"),
        F.min_by("student_name", F.struct("src_file", "src_row")).alias("student_name"),
    )
    w = Window.partitionBy("unit").orderBy(F.desc("outstanding"), F.asc("student_id"))
    ranked = per_student.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("unit", "rank", "student_id", "student_name", "outstanding")


BILL_PROBLEMS = (
    "flag missing",
    "both flags",
    "settled with balance",
    "unpaid without balance",
    "amounts disagree",
)


def bill_problems(bills: DataFrame) -> F.Column:
    """The list of contradictions between a bill's flags and amounts, in a fixed order."""
    paid_flag, unpaid_flag = F.col("paid_flag"), F.col("unpaid_flag")
    total, paid, outstanding = F.col("total"), F.col("paid"), F.col("outstanding")
    checks = [
        paid_flag.isNull() & unpaid_flag.isNull(),
        paid_flag.isNotNull() & unpaid_flag.isNotNull(),
        (paid_flag == PAID_WORD) & (outstanding > 0),
        (unpaid_flag == UNPAID_WORD) & (outstanding == 0),
        total.isNotNull() & paid.isNotNull() & outstanding.isNotNull() & (paid + outstanding != total),
    ]
    return F.array_compact(
        F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, BILL_PROBLEMS)])
    )


def bill_status_mismatch(bills: DataFrame) -> DataFrame:
    """Bill rows whose flags contradict their amounts, with the problems found."""
    flagged = bills.withColumn("problems", bill_problems(bills))
    return flagged.filter(F.size("problems") > 0).select(
        "src_file", "src_row", "student_id", "bill_name", "problems"
    )


def class_arrears(bills: DataFrame) -> DataFrame:
    """Unpaid bills per unit and class, with the number of students behind them."""
    return _unpaid(bills).groupBy("unit", "class_name").agg(
        F.countDistinct("student_id").alias("students"),
        F.count(F.lit(1)).alias("bills"),
        sum0("outstanding").alias("outstanding"),
    )


def current_bills(bills: DataFrame) -> DataFrame:
    """The current state of each bill: rows of the newest workbook holding it.

    A bill is identified by student, title and bill date, nulls comparing
    equal.  Exact repeats collapse to one row.  The newest workbook per bill
    is an aggregate joined back on the bill key, so a bill key with very
    many rows is split by adaptive skew handling instead of being sorted in
    one task.
    """
    rows = bills.distinct()
    latest = rows.groupBy(*BILL_KEY).agg(F.max("src_file").alias("_latest"))
    r, lt = rows.alias("r"), latest.alias("l")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"l.{k}")) for k in BILL_KEY] + [
        F.col("r.src_file") == F.col("l._latest")
    ]
    return r.join(lt, cond, "left_semi").select(*bills.columns)


def update_current_bills(bills: DataFrame, table: KeyedTable) -> DataFrame:
    """Merge bills into a table of current bills and return the whole table.

    Only the buckets of bills that the new rows hold are read and rewritten.
    The order in which workbooks arrive does not matter, and merging one
    again changes nothing.
    """
    table.upsert(bills, lambda current, new: current_bills(current.unionByName(new)))
    return table.read(bills.schema)


def approx_arrears_quantiles(bills: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of per-student arrears in each unit.

    Uses Spark's approximate percentile sketch; with the default accuracy
    the rank error is at most one in ten thousand of the student count.
    """
    rows = _unpaid(bills).filter(F.col("student_id").isNotNull() & F.col("unit").isNotNull())
    per_student = rows.groupBy("unit", "student_id").agg(sum0("outstanding").alias("owed"))
    q = F.percentile_approx("owed", [0.5, 0.9, 0.99], accuracy)
    agg = per_student.groupBy("unit").agg(F.count(F.lit(1)).alias("students"), q.alias("_q"))
    return agg.select(
        "unit",
        "students",
        *[F.col("_q")[i].cast(TOTAL_TYPE).alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def collections_by_payment_month(bills: DataFrame) -> DataFrame:
    """Money collected per unit and calendar month of payment.

    The cash view of the bill exports: each bill with a payment date adds
    its paid amount to the month it was paid in, whatever month it was
    billed for.  Bills are taken in their current state, so a bill exported
    again in a later workbook is counted once.  Null unit is a group.
    """
    paid = current_bills(bills).filter(F.col("payment_date").isNotNull())
    return paid.groupBy(
        "unit", F.date_format("payment_date", "yyyy-MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("bills"), sum0("paid").alias("paid"))


def consecutive_unpaid_months(bills: DataFrame, min_months: int = 3) -> DataFrame:
    """Students with a run of at least ``min_months`` unpaid tuition months in one year.

    Runs are found as gaps and islands over the month number within each
    student's academic year: consecutive unpaid months share the value of
    month minus rank.  Each window holds one student's year, at most twelve
    rows, so no group can grow with the data.  Bills are taken in their
    current state.
    """
    months = (
        current_bills(bills)
        # Titles name their month in any case: "SPP Bulan Juli".
        .withColumn("month_order", month_order(F.upper("bill_name")))
        .filter(
            (F.col("category") == "SPP")
            & (F.col("unpaid_flag") == UNPAID_WORD)
            & F.col("student_id").isNotNull()
            & F.col("academic_year").isNotNull()
            & F.col("month_order").isNotNull()
        )
        .groupBy("student_id", "academic_year", F.col("month_order").cast("int").alias("m"))
        .agg(sum0("outstanding").alias("owed"))
    )
    w = Window.partitionBy("student_id", "academic_year").orderBy("m")
    islands = months.withColumn("_island", F.col("m") - F.row_number().over(w))
    runs = islands.groupBy("student_id", "academic_year", "_island").agg(
        F.min("m").alias("first_month"),
        F.max("m").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        sum0("owed").alias("outstanding"),
    )
    return runs.filter(F.col("months") >= min_months).select(
        "student_id",
        "academic_year",
        F.lpad(F.col("first_month").cast("string"), 2, "0").alias("first_month"),
        F.lpad(F.col("last_month").cast("string"), 2, "0").alias("last_month"),
        "months",
        "outstanding",
    )
