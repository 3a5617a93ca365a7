"""Named column rules for the bill and ledger fields.

Each function turns raw text columns into one normalized field.  Functions
whose name ends in ``_text`` return ``''`` instead of null when nothing is
found; they are the building blocks that other fields chain on, so that a
regular expression is evaluated once per row even when a report filters on
a field derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import (
    HEAD_BEFORE_LAST_COMMA,
    LINE_AFTER_COMMA,
    alternatives,
    extract,
    extract_text,
    lookup,
)
from tallyspark.rules import (
    DEFAULT_BILL_RULES,
    DEFAULT_LEDGER_RULES,
    BillRules,
    LedgerRules,
)


def month_order(bill_name: Column, rules: BillRules = DEFAULT_BILL_RULES) -> Column:
    """Upper-case month name in a bill title → its place in the July-June year (``01``-``12``)."""
    return lookup(extract_text(bill_name, alternatives(k for k, _ in rules.months)), rules.months)


def bill_category_code(bill_name: Column, rules: BillRules = DEFAULT_BILL_RULES) -> Column:
    """Leftmost case-sensitive category keyword of a bill title → its sortable code."""
    return lookup(extract_text(bill_name, alternatives(rules.keywords)), rules.codes)


def bill_category_label(code: Column, rules: BillRules = DEFAULT_BILL_RULES) -> Column:
    """Category code → category name."""
    return lookup(code, tuple((c, k) for k, c in rules.codes))


def tag_unit(tags: Column, rules: BillRules = DEFAULT_BILL_RULES) -> Column:
    """First unit code in the free tags, in any case, upper-cased."""
    found = F.upper(extract_text(tags, alternatives(rules.units), flags="(?i)"))
    return lookup(found, tuple((u, u) for u in rules.units))


def tag_class(tags: Column, rules: BillRules = DEFAULT_BILL_RULES) -> Column:
    """First digit-then-letter pair in the tags, upper-cased (``10A`` gives ``0A``)."""
    return F.upper(extract(tags, rules.class_pattern))


def period_label(bill_name: Column, rules: BillRules = DEFAULT_BILL_RULES) -> Column:
    """Bill title with every monthly prefix deleted, not trimmed (``' JULI'``)."""
    return F.regexp_replace(bill_name, "|".join(rules.period_prefixes), "")


def line_after_comma_text(cell: Column) -> Column:
    """The line after a comma, one whitespace character and a line feed, or ``''``."""
    return extract_text(cell, LINE_AFTER_COMMA)


def head_before_last_comma_text(cell: Column) -> Column:
    """In the first line holding a comma, the text up to its last comma, or ``''``."""
    return extract_text(cell, HEAD_BEFORE_LAST_COMMA)


def split_cell(cell: Column) -> tuple[Column, Column]:
    """A ``code, `` + line feed + ``name`` cell → (code, name), each null if unmatched.

    Used for the chart-of-accounts cell and for the user/holder cell.
    """
    return (
        F.nullif(head_before_last_comma_text(cell), F.lit("")),
        F.nullif(line_after_comma_text(cell), F.lit("")),
    )


def description_head_text(description: Column) -> Column:
    """The description up to its line's last comma, or ``''`` when it has no comma."""
    return head_before_last_comma_text(description)


def ledger_category(account_name_text: Column, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> Column:
    """Leftmost case-sensitive ledger keyword in the account name."""
    return extract(account_name_text, alternatives(rules.keywords))


def account_unit(account_name_text: Column, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> Column:
    """School name found in any case → unit code, but only when it is written in upper case."""
    names = alternatives(n for n, _ in rules.unit_names)
    return lookup(extract_text(account_name_text, names, flags="(?i)"), rules.unit_names)


def reassign_overflow(
    description_text: Column, holder: Column, rules: LedgerRules = DEFAULT_LEDGER_RULES
) -> Column:
    """The foundation becomes the holder when the description mentions an overflow."""
    marked = F.upper(description_text).contains(rules.overflow_marker.upper())
    return F.when(marked, F.lit(rules.foundation_holder)).otherwise(holder)


def fill_missing(c: Column, text: str) -> Column:
    """Null → a fixed text (a placeholder, one space or an empty string)."""
    return F.coalesce(c, F.lit(text))


def status_matches(status: Column, flags: Sequence[str] = ("paid_flag", "unpaid_flag")) -> Column:
    """True when either flag column holds the status word; null flags never match."""
    pred = F.lit(False)
    for f in flags:
        pred = pred | F.coalesce(F.col(f) == status, F.lit(False))
    return pred
