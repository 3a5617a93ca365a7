"""Reports on single payments, on earned fees, and the tuition card of every student."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import (
    TOTAL_TYPE,
    alternatives,
    extract,
    extract_text,
    first_dmy_date,
    lookup,
    month_text,
    sum0,
)
from tallyspark.operators.relational import SOURCE_ORDER
from tallyspark.plans.bill_analytics import current_bills
from tallyspark.plans.bills import bill_expressions
from tallyspark.plans.register import clean_student_id, student_register
from tallyspark.rules import DEFAULT_BILL_RULES, BillRules

TUITION = "SPP"
YEARLY_FEE = "BIAYA KEGIATAN SATU TAHUN"

# Columns of the tuition card, in the order of the academic year.
CARD_MONTHS = ("jul", "aug", "sep", "oct", "nov", "dec", "jan", "feb", "mar", "apr", "may", "jun")


def payment_register(raw: DataFrame, rules: BillRules = DEFAULT_BILL_RULES) -> DataFrame:
    """Every payment named in the payment cells of the current bills, instalments included.

    A cell lists its payments separated by commas; blank parts and dashes are
    none.  The amount is known only where a bill has a single payment, since
    the export does not split what was paid.  Dates and times that are not
    real ones are null.
    """
    bills = raw.select(*[e.alias(n) for n, e in bill_expressions(rules).items()], "payment_raw")
    parts = F.filter(F.split("payment_raw", ","), lambda part: ~part.rlike(r"^\s*-?\s*$"))
    listed = current_bills(bills).withColumn("parts", parts)
    single = listed.select("*", F.posexplode("parts").alias("place", "part"))
    time = extract(F.col("part"), "([0-9]{2}:[0-9]{2})")
    return single.select(
        *SOURCE_ORDER,
        (F.col("place") + 1).alias("payment_no"),
        "student_id",
        "bill_name",
        "unit",
        F.nullif(F.trim(extract_text(F.col("part"), "^([^0-9]*)")), F.lit("")).alias("method"),
        first_dmy_date(F.col("part")).alias("paid_on"),
        F.when(time.rlike("^([01][0-9]|2[0-3]):[0-5]"), time).alias("paid_at"),
        F.when(F.size("parts") == 1, F.col("paid")).alias("amount"),
    )


def undated_payments(register: DataFrame) -> DataFrame:
    """Payments of the register without a readable date, to look up on paper."""
    return register.filter(F.col("paid_on").isNull())


def earned_income(bills: DataFrame) -> DataFrame:
    """Billed, earned and deferred fees per month, unit and category.

    The one-year activity fee is earned in equal parts from the month of the
    bill to the next June, which takes the rounding difference.  Every other
    bill is earned in its own month.  How many parts a bill has follows from
    its month, so bills are summed up before they are spread.
    """
    priced = current_bills(bills).filter(F.col("total").isNotNull())
    until_june = F.pmod(F.lit(6) - F.month("bill_date"), F.lit(12)) + 1
    spread = (F.col("category") == YEARLY_FEE) & F.col("bill_date").isNotNull()
    months = F.when(spread, until_june).otherwise(1)
    part = F.bround(F.col("total") / F.col("months"), 2).cast("decimal(18,2)")
    sums = (
        priced.withColumn("months", months)
        .groupBy(F.trunc("bill_date", "month").alias("start"), "unit", "category", "months")
        .agg(F.sum("total").cast(TOTAL_TYPE).alias("total"), F.sum(part).cast(TOTAL_TYPE).alias("part"))
    )
    placed = sums.withColumn("later", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
    last = F.col("total") - F.col("part") * (F.col("months") - 1)
    monthly = placed.groupBy(
        month_text(F.add_months("start", F.col("later"))).alias("month"), "unit", "category"
    ).agg(
        sum0(F.when(F.col("later") == 0, F.col("total"))).alias("billed"),
        sum0(F.when(F.col("later") == F.col("months") - 1, last).otherwise(F.col("part"))).alias("earned"),
    )
    so_far = Window.partitionBy("unit", "category").orderBy("month")
    deferred = F.sum(F.col("billed") - F.col("earned")).over(so_far).cast(TOTAL_TYPE)
    return monthly.withColumn("deferred", F.when(F.col("month").isNotNull(), deferred))


def tuition_card(bills: DataFrame, rules: BillRules = DEFAULT_BILL_RULES) -> DataFrame:
    """What each student still owes for every month of each academic year.

    A month without a bill is null, a settled one 0.  A bill belongs to the
    month its title names, else to that of its date; bills with neither count
    in the totals only.
    """
    cleaned = bills.withColumn("student_id", clean_student_id(F.col("student_id")))
    tuition = current_bills(cleaned).filter((F.col("category") == TUITION) & F.col("student_id").isNotNull())
    title = F.upper(extract_text(F.col("bill_name"), alternatives(m for m, _ in rules.months), "(?i)"))
    named = lookup(title, rules.months).cast("int")
    month = F.coalesce(named, F.pmod(F.month("bill_date") - 7, F.lit(12)) + 1)
    owed = F.coalesce(F.col("outstanding"), F.lit(0))
    cards = tuition.withColumn("month", month).groupBy("student_id", "academic_year").agg(
        *[F.sum(F.when(F.col("month") == i, owed)).cast(TOTAL_TYPE).alias(m) for i, m in enumerate(CARD_MONTHS, 1)],
        F.count(F.lit(1)).alias("bills"),
        sum0("outstanding").alias("outstanding"),
    )
    students = student_register(bills).select("student_id", "student_name", "unit", "class_name")
    return cards.join(students, "student_id", "left").select(
        "student_id", "academic_year", "student_name", "unit", "class_name", *CARD_MONTHS, "bills", "outstanding"
    )
