"""Balance ledger: normalization, rejected workbooks and the ledger reports.

A workbook (``src_file``) holding any malformed movement time is rejected
whole, so normalization needs the list of such files.  That list has one
entry per bad workbook and is written as a table, so Spark knows its size
when it plans the join that leaves their rows out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.format import format_amount, format_date, share_label
from tallyspark.functions.fields import (
    account_unit,
    description_head_text,
    ledger_category,
    line_after_comma_text,
    reassign_overflow,
    split_cell,
)
from tallyspark.functions.text import (
    TOTAL_TYPE,
    month_text,
    parse_amount,
    strict_time,
    sum0,
)
from tallyspark.operators.joins import exclude_keys
from tallyspark.operators.relational import (
    SOURCE_ORDER,
    append_total,
    first_seen_order,
    grouped_sums,
    in_period,
    in_selection,
    nulls_last,
    number_rows,
    share_of_total,
)
from tallyspark.rules import DEFAULT_LEDGER_RULES, LedgerRules
from tallyspark.session import work_dir
from tallyspark.sources.tables import written

LEDGER_COLUMNS = (
    "src_file",
    "src_row",
    "txn_date",
    "account_code",
    "account_name",
    "category",
    "unit",
    "user_name",
    "holder_name",
    "description",
    "debit",
    "credit",
)

_TIME_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$"


def parsed_time(rules: LedgerRules = DEFAULT_LEDGER_RULES) -> Column:
    txn = F.col("txn_raw")
    return F.when(txn.rlike(_TIME_SHAPE), strict_time(txn, rules.time_format))


def malformed_time(rules: LedgerRules = DEFAULT_LEDGER_RULES) -> Column:
    """A movement time that is present but is no real ``d-M-yyyy H:m`` time."""
    return F.col("txn_raw").isNotNull() & parsed_time(rules).isNull()


def ledger_rejected_files(raw: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Workbooks with at least one malformed movement time, and how many."""
    bad = malformed_time(rules)
    per_file = raw.groupBy("src_file").agg(
        F.sum(bad.cast("long")).alias("bad_rows"),
        F.min(F.when(bad, F.col("src_row"))).alias("first_bad_row"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return per_file.filter(F.col("bad_rows") > 0)


def kept_rows(raw: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Raw rows of the workbooks that normalization accepts."""
    return exclude_keys(raw, raw.filter(malformed_time(rules)), "src_file")


def ledger_expressions(rules: LedgerRules = DEFAULT_LEDGER_RULES) -> list[Column]:
    """The normalized ledger columns as expressions over a raw ledger row.

    Account name and description are extracted once as text and reused; the
    derived unit, category and holder read that text, so no regular
    expression runs twice for a row even when a report filters on a derived
    column.
    """
    account_code, _ = split_cell(F.col("account_raw"))
    user_name, holder = split_cell(F.col("party_raw"))
    name_text = line_after_comma_text(F.col("account_raw"))
    desc_text = description_head_text(F.col("description_raw"))
    return [
        F.col("src_file"),
        F.col("src_row"),
        parsed_time(rules).cast("date").alias("txn_date"),
        account_code.alias("account_code"),
        F.nullif(name_text, F.lit("")).alias("account_name"),
        ledger_category(name_text, rules).alias("category"),
        account_unit(name_text, rules).alias("unit"),
        user_name.alias("user_name"),
        reassign_overflow(desc_text, holder, rules).alias("holder_name"),
        F.nullif(desc_text, F.lit("")).alias("description"),
        parse_amount(F.col("debit_raw")).alias("debit"),
        parse_amount(F.col("credit_raw")).alias("credit"),
    ]


def normalize_ledger(raw: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Typed movements with account, party, unit and category.

    One row per raw row, repeats kept, except the rows of rejected
    workbooks.
    """
    return kept_rows(raw, rules).select(*ledger_expressions(rules))


def ledger_period(ledger: DataFrame) -> DataFrame:
    """Earliest and latest movement date as ``dd-MM-yyyy``; nulls when none."""
    return ledger.agg(
        format_date(F.min("txn_date")).alias("first_date"),
        format_date(F.max("txn_date")).alias("last_date"),
    )


def unit_revenue_share(ledger: DataFrame) -> DataFrame:
    """Credit per unit and its share of the total, with a pie label.

    Credit with no unit is in no row and not in the total; a zero total
    gives null shares.
    """
    per_unit = grouped_sums(ledger, ["unit"], ["credit"]).withColumnRenamed("credit", "revenue")
    shared = share_of_total(per_unit, "revenue")
    return shared.select(
        "unit", "revenue", "pct", share_label(F.col("unit"), F.col("pct")).alias("label")
    ).orderBy("unit")


def _ledger_selection(
    ledger: DataFrame,
    units: Sequence | None,
    start,
    end,
    rules: LedgerRules,
) -> DataFrame:
    units = rules.units if units is None else units
    return ledger.filter(in_selection(F.col("unit"), units) & in_period(F.col("txn_date"), start, end))


def account_totals(
    ledger: DataFrame,
    units: Sequence | None = None,
    start=None,
    end=None,
    rules: LedgerRules = DEFAULT_LEDGER_RULES,
) -> DataFrame:
    """Credit per account and unit over a period; zero and negative sums stay."""
    sel = _ledger_selection(ledger, units, start, end, rules)
    sums = grouped_sums(sel, ["account_code", "account_name", "unit"], ["credit"])
    return sums.orderBy("unit", "account_code", "account_name")


def account_totals_display(ledger: DataFrame, **params) -> DataFrame:
    """The account totals with the credit as grouped text (``1,234,567``)."""
    totals = account_totals(ledger, **params)
    return totals.select(
        "account_code", "account_name", "unit", format_amount(F.col("credit")).alias("credit_text")
    )


def _accounts_selection(
    ledger: DataFrame, units, start, end, accounts: Sequence | None, rules: LedgerRules
) -> DataFrame:
    sel = _ledger_selection(ledger, units, start, end, rules)
    if accounts is None:
        return sel.filter(F.col("account_name").isNotNull())
    return sel.filter(F.col("account_name").isin([a for a in accounts if a is not None]))


def _description_sums(sel: DataFrame) -> DataFrame:
    sums = grouped_sums(sel, ["description", "unit"], ["credit"])
    return sums.filter(F.col("credit") > 0)


def account_description_totals(
    ledger: DataFrame,
    units: Sequence | None = None,
    start=None,
    end=None,
    accounts: Sequence | None = None,
    rules: LedgerRules = DEFAULT_LEDGER_RULES,
) -> DataFrame:
    """For chosen account names, credit per description and unit; positive sums only."""
    sel = _accounts_selection(ledger, units, start, end, accounts, rules)
    return _description_sums(sel).orderBy("unit", "description")


def revenue_statement(
    ledger: DataFrame,
    units: Sequence | None = None,
    start=None,
    end=None,
    accounts: Sequence | None = None,
    rules: LedgerRules = DEFAULT_LEDGER_RULES,
) -> DataFrame:
    """The movements behind the description totals, in source order, plus a total.

    Movements are matched on description alone, so a description that is
    positive in one unit also brings its rows of other units.  With no
    movements there are no rows at all.  The sums per description are
    written once and give both the wanted descriptions and the total, so the
    ledger is read for them and for the lines only.
    """
    sel = _accounts_selection(ledger, units, start, end, accounts, rules)
    sums = grouped_sums(sel.filter("description IS NOT NULL"), ["description", "unit"], ["credit"], drop_null_keys=False)
    sums = written(sums, work_dir(ledger.sparkSession, "description-sums"))
    wanted = sums.filter("unit IS NOT NULL AND credit > 0").select("description").distinct()
    lines = sel.join(wanted, "description", "left_semi").select(
        format_date(F.col("txn_date")).alias("txn_date"),
        "holder_name",
        "unit",
        "description",
        F.col("credit").cast(TOTAL_TYPE).alias("credit"),
        F.lit(False).alias("is_total"),
        "src_file",
        "src_row",
    )
    full = append_total(
        lines,
        label_col="txn_date",
        blank_cols=("holder_name", "unit", "description"),
        measures=("credit",),
        only_if_lines=True,
        sums=sums.join(wanted, "description", "left_semi"),
    )
    return full.orderBy("is_total", "src_file", "src_row")


def minimart_statement(
    ledger: DataFrame,
    start=None,
    end=None,
    user: str | None = None,
    rules: LedgerRules = DEFAULT_LEDGER_RULES,
) -> DataFrame:
    """The minimart user's movements in source order with a total row that is always present."""
    user = rules.minimart_user if user is None else user
    sel = ledger.filter((F.col("user_name") == user) & in_period(F.col("txn_date"), start, end))
    lines = sel.select(
        format_date(F.col("txn_date")).alias("txn_date"),
        "holder_name",
        F.col("debit").cast(TOTAL_TYPE).alias("debit"),
        F.col("credit").cast(TOTAL_TYPE).alias("credit"),
        F.lit(False).alias("is_total"),
        "src_file",
        "src_row",
    )
    full = append_total(
        lines, label_col="txn_date", blank_cols=("holder_name",), measures=("debit", "credit")
    )
    return full.orderBy("is_total", "src_file", "src_row")


def ledger_selector_values(ledger: DataFrame) -> DataFrame:
    """Distinct units and account names in the order they first appear."""
    stacked = ledger.select(
        "src_file",
        "src_row",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("selector"), F.col(s).alias("value"))
                    for s in ("unit", "account_name")
                ]
            )
        ).alias("_s"),
    ).select("_s.selector", "_s.value", "src_file", "src_row")
    return first_seen_order(stacked, "selector", "value").select("selector", "value", "seen_order")


def ledger_category_totals(ledger: DataFrame) -> DataFrame:
    """Debit and credit per account category and unit; nulls are groups."""
    return grouped_sums(
        ledger, ["category", "unit"], ["debit", "credit"], count_as="movements", drop_null_keys=False
    )


def daily_unit_revenue(ledger: DataFrame) -> DataFrame:
    """Credit, debit and movement count per day and unit."""
    dated = ledger.filter(F.col("txn_date").isNotNull())
    return grouped_sums(
        dated, ["txn_date", "unit"], ["debit", "credit"], count_as="movements", drop_null_keys=False
    ).select("txn_date", "unit", "movements", "debit", "credit")


def monthly_account_revenue(ledger: DataFrame) -> DataFrame:
    """Credit per calendar month and chart-of-accounts entry; negative sums stay."""
    dated = ledger.filter(F.col("txn_date").isNotNull()).withColumn(
        "month", month_text(F.col("txn_date"))
    )
    return grouped_sums(
        dated,
        ["month", "account_code", "account_name", "unit"],
        ["credit"],
        count_as="movements",
        drop_null_keys=False,
    ).select("month", "account_code", "account_name", "unit", "movements", "credit")


def holder_running_balance(ledger: DataFrame) -> DataFrame:
    """Each holder's balance after every movement, credits minus debits.

    Movements are ordered by date (nulls last) then source order.  The
    running sum is computed slice by slice, so one very active holder does
    not end up in a single task.
    """
    rows = ledger.filter(F.col("holder_name").isNotNull()).withColumn(
        "delta",
        (F.coalesce(F.col("credit"), F.lit(0)) - F.coalesce(F.col("debit"), F.lit(0))).cast(
            TOTAL_TYPE
        ),
    )
    order = [*nulls_last("txn_date"), F.col("src_file"), F.col("src_row")]
    rows = rows.select("holder_name", "txn_date", "src_file", "src_row", "delta")
    numbered = number_rows(
        rows, ["holder_name"], order, name="seq", running={"balance": "delta"}, number_type="bigint"
    )
    return numbered.select(
        "holder_name",
        "seq",
        "txn_date",
        "src_file",
        "src_row",
        "delta",
        "balance",
    )


def minimart_daily_sales(ledger: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """The minimart's purchases and returns per day, with the number of buyers."""
    sel = ledger.filter(
        (F.col("user_name") == rules.minimart_user) & F.col("txn_date").isNotNull()
    )
    return sel.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("movements"),
        sum0("debit").alias("debit"),
        sum0("credit").alias("credit"),
        F.countDistinct("holder_name").alias("buyers"),
    )


def overflow_transfers(ledger: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Balance overflow moved to the foundation, per month and unit."""
    marked = F.coalesce(
        F.upper(F.col("description")).contains(rules.overflow_marker.upper()), F.lit(False)
    )
    sel = ledger.filter(marked & (F.col("holder_name") == rules.foundation_holder)).withColumn(
        "month", month_text(F.col("txn_date"))
    )
    return grouped_sums(
        sel, ["month", "unit"], ["credit"], count_as="movements", drop_null_keys=False
    ).select("month", "unit", "movements", "credit")


def unique_movements(ledger: DataFrame) -> DataFrame:
    """Each real movement once, with its first source position and its count.

    A movement is identified by every normalized column except the source
    position; nulls compare equal.
    """
    keys = [c for c in LEDGER_COLUMNS if c not in SOURCE_ORDER]
    agg = ledger.groupBy(*keys).agg(
        F.min(F.struct(*SOURCE_ORDER)).alias("_first"), F.count(F.lit(1)).alias("occurrences")
    )
    return agg.select(*keys, "_first.src_file", "_first.src_row", "occurrences")


def unusual_movements(
    ledger: DataFrame, min_count: int = 30, threshold: float = 3.0
) -> DataFrame:
    """Credits more than ``threshold`` standard deviations above their account's mean.

    Account statistics are an aggregate with one row per account; it is
    joined back to the movements instead of windowing over each account, so
    a very busy account is never sorted in one task.
    """
    rows = ledger.filter(F.col("account_code").isNotNull() & F.col("credit").isNotNull())
    stats = rows.groupBy("account_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("credit").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("credit").cast("double")).alias("_sd"),
    ).filter((F.col("_n") >= min_count) & (F.col("_sd") > 0))
    joined = rows.join(stats, "account_code")
    flagged = joined.filter(
        F.col("credit").cast("double") > F.col("_mean") + F.lit(threshold) * F.col("_sd")
    )
    return flagged.select(
        "account_code",
        "src_file",
        "src_row",
        "txn_date",
        "holder_name",
        "credit",
        ((F.col("credit").cast("double") - F.col("_mean")) / F.col("_sd")).alias("z"),
    )


def student_wallet_summary(
    ledger: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES
) -> DataFrame:
    """Top-ups, withdrawals and net change of each holder's wallet accounts."""
    sel = ledger.filter(
        F.col("holder_name").isNotNull() & F.col("category").isin(list(rules.wallet_categories))
    )
    agg = sel.groupBy("holder_name").agg(
        F.count(F.lit(1)).alias("movements"),
        sum0("credit").alias("top_ups"),
        sum0("debit").alias("withdrawals"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    return agg.select(
        "holder_name",
        "movements",
        "top_ups",
        "withdrawals",
        (F.col("top_ups") - F.col("withdrawals")).cast(TOTAL_TYPE).alias("net"),
        "first_date",
        "last_date",
    )


def monthly_unit_revenue_share(ledger: DataFrame) -> DataFrame:
    """Each unit's share of the month's credited revenue."""
    sel = ledger.filter(F.col("unit").isNotNull() & F.col("txn_date").isNotNull()).withColumn(
        "month", month_text(F.col("txn_date"))
    )
    per = grouped_sums(sel, ["month", "unit"], ["credit"]).withColumnRenamed("credit", "revenue")
    return share_of_total(per, "revenue", within=["month"]).select("month", "unit", "revenue", "pct")


_FAILURE_SOURCES = (
    ("account_code", "account_raw"),
    ("account_name", "account_raw"),
    ("user_name", "party_raw"),
    ("holder_name", "party_raw"),
    ("description", "description_raw"),
    ("unit", "account_raw"),
    ("debit", "debit_raw"),
    ("credit", "credit_raw"),
)


def ledger_parse_failures(raw: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Per derived column, how many kept rows hold text it could not split or read."""
    kept = kept_rows(raw, rules)
    both = kept.select(
        *[F.col(r).alias(f"_raw_{r}") for r in {r for _, r in _FAILURE_SOURCES}],
        *ledger_expressions(rules),
    )
    aggs = [F.count(F.lit(1)).alias("kept_rows")]
    for derived, source in _FAILURE_SOURCES:
        src = F.col(f"_raw_{source}")
        failed = src.isNotNull() & (src != "-") & F.col(derived).isNull()
        aggs.append(F.sum(failed.cast("long")).alias(derived))
    counts = both.agg(*aggs)
    long = counts.unpivot(
        ["kept_rows"], [d for d, _ in _FAILURE_SOURCES], "column_name", "failed_rows"
    )
    return long.select(
        "column_name",
        F.coalesce(F.col("failed_rows"), F.lit(0)).cast("bigint").alias("failed_rows"),
        "kept_rows",
    )
