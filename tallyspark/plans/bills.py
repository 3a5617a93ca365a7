"""Bills: normalization and the billing reports.

``normalize_bills`` is a pure projection (no shuffle), so every report below
can start from the raw export and Catalyst prunes the columns it does not
need.  Reports take a selector of ``None`` to mean "all", so a report shown
for one student or bill can be computed for all of them in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.format import capitalize, format_date
from tallyspark.functions.fields import (
    bill_category_code,
    bill_category_label,
    fill_missing,
    month_order,
    period_label,
    status_matches,
    tag_class,
    tag_unit,
)
from tallyspark.functions.text import (
    academic_year,
    contains_ci,
    first_dmy_date,
    lenient_date,
    parse_amount,
    sum0,
)
from tallyspark.operators.relational import (
    filter_in,
    grouped_sums,
    nulls_last,
    SOURCE_ORDER,
    number_rows,
    order_key,
)
from tallyspark.rules import (
    DEFAULT_BILL_RULES,
    NOT_AVAILABLE,
    PAID_WORD,
    UNPAID_WORD,
    BillRules,
)

def bill_expressions(rules: BillRules = DEFAULT_BILL_RULES) -> dict[str, Column]:
    """The normalized bill columns, by name, as expressions over a raw bill row."""
    name = F.col("bill_name")
    code = bill_category_code(name, rules)
    bill_date = lenient_date(F.col("bill_date_raw"), rules.date_formats)
    return {
        "src_file": F.col("src_file"),
        "src_row": F.col("src_row"),
        "student_id": F.col("student_id"),
        "student_name": F.col("student_name"),
        "bill_name": name,
        "bill_date": bill_date,
        "due_date": lenient_date(F.col("due_date_raw"), rules.date_formats),
        "payment_date": first_dmy_date(F.col("payment_raw")),
        "total": parse_amount(F.col("total_raw")),
        "paid": parse_amount(F.col("paid_raw")),
        "outstanding": parse_amount(F.col("outstanding_raw")),
        "paid_flag": F.col("paid_flag"),
        "unpaid_flag": F.col("unpaid_flag"),
        "month_order": month_order(name, rules),
        "category_code": code,
        "category": bill_category_label(code, rules),
        "unit": tag_unit(F.col("tags"), rules),
        "class_name": tag_class(F.col("tags"), rules),
        "academic_year": academic_year(bill_date),
    }


def normalize_bills(raw: DataFrame, rules: BillRules = DEFAULT_BILL_RULES) -> DataFrame:
    """Typed, enriched bills; one row per raw row, repeats kept.

    Dates and amounts that cannot be read become null rather than failing
    the job; the flags and identifiers are copied as exported.
    """
    return raw.select(*[e.alias(n) for n, e in bill_expressions(rules).items()])


def _source_order():
    return [F.col("src_file"), F.col("src_row")]


def _unpaid(bills: DataFrame) -> DataFrame:
    """Arrears are defined by the unpaid flag alone, not by amount or due date."""
    return bills.filter(F.col("unpaid_flag") == UNPAID_WORD)


def _select_student(bills: DataFrame, student_id: str | None) -> DataFrame:
    if student_id is None:
        return bills.filter(F.col("student_id").isNotNull())
    return bills.filter(F.col("student_id") == student_id)


def _select_category(bills: DataFrame, category: str | None) -> DataFrame:
    if category is None:
        return bills.filter(F.col("category").isNotNull())
    return bills.filter(F.col("category") == category)


def bill_summary(bills: DataFrame, units: Sequence | None = None) -> DataFrame:
    """Headline figures of the selected units' bills, always one row.

    When no selected bill has a due date all three dates show the
    placeholder; otherwise only a missing payment date does.
    """
    agg = filter_in(bills, "unit", units).agg(
        F.count("bill_name").alias("bill_count"),
        sum0("paid").alias("paid"),
        sum0("outstanding").alias("outstanding"),
        F.min("due_date").alias("_first_due"),
        F.max("due_date").alias("_last_due"),
        F.max("payment_date").alias("_last_payment"),
    )
    no_due = F.col("_first_due").isNull()
    na = F.lit(NOT_AVAILABLE)
    return agg.select(
        "bill_count",
        "paid",
        "outstanding",
        F.when(no_due, na).otherwise(format_date(F.col("_first_due"))).alias("first_due"),
        F.when(no_due, na).otherwise(format_date(F.col("_last_due"))).alias("last_due"),
        F.when(no_due, na)
        .otherwise(fill_missing(format_date(F.col("_last_payment")), NOT_AVAILABLE))
        .alias("last_payment"),
    )


def _monthly(rules: BillRules):
    return F.col("category").isin(list(rules.monthly))


def bill_period_series(
    bills: DataFrame,
    units: Sequence | None = None,
    category: str | None = None,
    rules: BillRules = DEFAULT_BILL_RULES,
) -> DataFrame:
    """Paid and outstanding per period label, two rows per group.

    The period label is the bill title with the monthly prefixes deleted
    (not trimmed).  Monthly categories group by label and month; the others
    by label alone.  Same-named bills of different years merge.
    """
    monthly = _monthly(rules)
    sel = _select_category(filter_in(bills, "unit", units), category)
    sel = sel.withColumn("period", period_label(F.col("bill_name"), rules))
    sel = sel.filter(F.col("period").isNotNull() & (~monthly | F.col("month_order").isNotNull()))
    grouped = sel.groupBy(
        "category",
        "period",
        F.when(monthly, F.col("month_order")).alias("month_order"),
    ).agg(sum0("paid").alias("Terbayarkan"), sum0("outstanding").alias("Kekurangan"))
    long = grouped.unpivot(
        ["category", "period", "month_order"], ["Terbayarkan", "Kekurangan"], "measure", "amount"
    )
    return long.select(
        capitalize(F.col("category")).alias("category"),
        "period",
        "month_order",
        "measure",
        F.col("amount").cast("decimal(38,2)").alias("amount"),
    )


def bill_category_totals(bills: DataFrame, units: Sequence | None = None) -> DataFrame:
    """Paid and outstanding per bill category, sorted by category name."""
    sel = filter_in(bills, "unit", units)
    return grouped_sums(sel, ["category"], ["paid", "outstanding"]).orderBy("category")


def bill_category_breakdown(
    bills: DataFrame,
    units: Sequence | None = None,
    category: str | None = None,
    rules: BillRules = DEFAULT_BILL_RULES,
) -> DataFrame:
    """Paid and outstanding per bill title within each category.

    Monthly categories are broken down by month as well and lose bills that
    name no month.
    """
    monthly = _monthly(rules)
    sel = _select_category(filter_in(bills, "unit", units), category)
    sel = sel.filter(
        F.col("bill_name").isNotNull() & (~monthly | F.col("month_order").isNotNull())
    )
    return sel.groupBy(
        "category", "bill_name", F.when(monthly, F.col("month_order")).alias("month_order")
    ).agg(sum0("paid").alias("paid"), sum0("outstanding").alias("outstanding"))


def bill_status_roster(
    bills: DataFrame,
    bill_name: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Who has settled (``Lunas``) and who has not paid (``Belum``) a bill.

    A row belongs to a status when either flag column holds that word.  Rows
    are numbered per bill and status in source order.
    """
    statuses = [status] if status is not None else [PAID_WORD, UNPAID_WORD]
    sel = bills.filter(
        F.col("bill_name").isNotNull() if bill_name is None else F.col("bill_name") == bill_name
    )
    matched = F.filter(F.array(*[F.lit(s) for s in statuses]), lambda s: status_matches(s))
    rows = sel.select(
        "bill_name",
        F.explode(matched).alias("status"),
        "student_name",
        "student_id",
        "paid",
        "outstanding",
        "src_file",
        "src_row",
    )
    numbered = number_rows(rows, ["bill_name", "status"], _source_order())
    return numbered.select(
        "bill_name", "status", "row_no", "student_name", "student_id", "paid", "outstanding"
    )


def arrears_ranking(bills: DataFrame, units: Sequence | None = None) -> DataFrame:
    """Unpaid total per student name and number, largest first.

    A namesake with another number is a row of its own.
    """
    sel = _unpaid(filter_in(bills, "unit", units))
    sums = grouped_sums(sel, ["student_name", "student_id"], ["outstanding"])
    return sums.orderBy(F.desc("outstanding"), "student_name", "student_id")


def _arrears_order():
    return [
        *nulls_last("student_name"),
        *nulls_last("month_order"),
        F.col("src_file"),
        F.col("src_row"),
    ]


def student_arrears_summary(
    bills: DataFrame, units: Sequence | None = None, student_id: str | None = None
) -> DataFrame:
    """Amount owed per student, with name and class from the first unpaid bill.

    "First" is by name, then month (nulls last), then source order.  A
    missing class shows as one space.
    """
    sel = _select_student(_unpaid(filter_in(bills, "unit", units)), student_id)
    first = order_key(
        "student_name",
        "month_order",
        "src_file",
        "src_row",
        nulls_last_cols=("student_name", "month_order"),
    )
    agg = sel.groupBy("student_id").agg(
        sum0("outstanding").alias("outstanding"),
        F.min_by(F.struct("student_name", "class_name"), first).alias("_first"),
    )
    return agg.select(
        "student_id",
        F.col("_first.student_name").alias("student_name"),
        fill_missing(F.col("_first.class_name"), " ").alias("class_name"),
        "outstanding",
    )


def student_arrears_lines(
    bills: DataFrame, units: Sequence | None = None, student_id: str | None = None
) -> DataFrame:
    """The unpaid bills behind each student's arrears, numbered as the summary orders them."""
    sel = _select_student(_unpaid(filter_in(bills, "unit", units)), student_id)
    columns = ("student_id", "student_name", "month_order", "bill_name", "total", "paid", "outstanding")
    numbered = number_rows(sel.select(*columns, *SOURCE_ORDER), ["student_id"], _arrears_order())
    return numbered.select("student_id", "row_no", "bill_name", "total", "paid", "outstanding")


def student_search(bills: DataFrame, text: str) -> DataFrame:
    """Distinct name and number pairs whose name or number contains ``text``.

    The match is a literal, case-insensitive substring; empty text matches
    nothing.
    """
    if not text:
        return bills.select("student_name", "student_id").limit(0)
    hit = contains_ci(F.col("student_name"), text) | contains_ci(F.col("student_id"), text)
    return bills.filter(hit).select("student_name", "student_id").distinct()


def student_recap(bills: DataFrame, student_id: str | None = None) -> DataFrame:
    """Every bill of each student by category code and month, with payment dates.

    The name shown is the one on the student's first row in source order,
    even when it is null.  It is carried by the per-slice table the
    numbering joins anyway, so no extra join over the bills is needed.
    """
    sel = _select_student(bills, student_id).select(
        "student_id", "student_name", "category_code", "month_order", "bill_name", "total", "paid", "outstanding",
        "payment_date", *SOURCE_ORDER,
    )
    order = [*nulls_last("category_code"), *nulls_last("month_order"), *_source_order()]
    numbered = number_rows(
        sel, ["student_id"], order, group_first={"_name": ("student_name", ("src_file", "src_row"))}
    )
    return numbered.select(
        "student_id",
        F.col("_name").alias("student_name"),
        "row_no",
        "bill_name",
        "total",
        "paid",
        "outstanding",
        format_date(F.col("payment_date")).alias("payment_date"),
    )


def bill_selector_values(bills: DataFrame) -> DataFrame:
    """Distinct units, categories and bill titles in the order they first appear.

    The three selectors are stacked into one column in a single scan, each
    value is reduced to its first source position, and the values are then
    numbered per selector.
    """
    from tallyspark.operators.relational import first_seen_order

    stacked = bills.select(
        "src_file",
        "src_row",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("selector"), F.col(s).alias("value"))
                    for s in ("unit", "category", "bill_name")
                ]
            )
        ).alias("_s"),
    ).select("_s.selector", "_s.value", "src_file", "src_row")
    return first_seen_order(stacked, "selector", "value").select("selector", "value", "seen_order")


def bills_by_academic_year(bills: DataFrame) -> DataFrame:
    """Billed, paid and outstanding per academic year and unit; nulls are groups."""
    return grouped_sums(
        bills,
        ["academic_year", "unit"],
        ["total", "paid", "outstanding"],
        count_as="bills",
        drop_null_keys=False,
    )
