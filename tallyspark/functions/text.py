"""Text extraction and parsing as built-in Spark expressions.

Everything here returns a ``Column`` and stays inside whole-stage codegen:
no Python runs per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flags: ``d`` makes the line feed the only line terminator, so
# ``.`` also matches a carriage return, as in Python.
_FLAGS = "(?d)"

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def alternatives(words: Iterable[str]) -> str:
    """One capture group matching any of ``words`` literally."""
    return "(" + "|".join(re.escape(w) for w in words) + ")"


def extract_text(c: Column, pattern: str, flags: str = "") -> Column:
    """First match of the pattern's first group, or ``''`` when there is none.

    Chained extractions use this form: an empty input matches nothing, so
    the result is the same as with null, and no expression is evaluated
    twice when a filter is pushed below the projection.
    """
    return F.regexp_extract(c, _FLAGS + flags + pattern, 1)


def extract(c: Column, pattern: str, flags: str = "") -> Column:
    """First match of the pattern's first group, or null when there is none."""
    return F.nullif(extract_text(c, pattern, flags), F.lit(""))


def lookup(c: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """Map ``c`` through a literal table; unknown keys give null."""
    m = F.create_map(*[F.lit(x) for kv in pairs for x in kv])
    return F.try_element_at(m, c)


def sum0(c: Column | str, dtype: str = TOTAL_TYPE) -> Column:
    """Sum that skips nulls and gives 0 for an empty or all-null input."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def parse_amount(c: Column) -> Column:
    """Amount text with thousands commas; anything else that is no number is null."""
    return F.regexp_replace(c, ",", "").try_cast(AMOUNT_TYPE)


def first_dmy_date(c: Column) -> Column:
    """First ``dd-MM-yyyy`` in free text; null if absent or not a real date."""
    found = extract(c, r"([0-9]{2}-[0-9]{2}-[0-9]{4})")
    return F.try_to_timestamp(found, F.lit("dd-MM-yyyy")).cast("date")


def lenient_date(c: Column, formats: Sequence[str]) -> Column:
    """Date from the text before the first space or ``T``, trying each format."""
    head = F.regexp_extract(c, r"^([^ T]*)", 1)
    return F.coalesce(
        *[F.try_to_timestamp(head, F.lit(f)).cast("date") for f in formats]
    )


def academic_year(d: Column) -> Column:
    """July-June school year of a date: 2024-03-01 gives ``2023-2024``."""
    y = F.year(F.add_months(d, -6))
    return F.concat(y.cast("string"), F.lit("-"), (y + 1).cast("string"))


# A match of "(.+)," can only start at a line start, since "." stops at a
# line feed; anchoring says so and keeps comma-less lines linear to reject.
HEAD_BEFORE_LAST_COMMA = r"(?m)^(.+),"
# ``U`` counts no-break and other Unicode spaces as white space.
LINE_AFTER_COMMA = r"(?U),\s\n(.+)"


def strict_time(c: Column, fmt: str) -> Column:
    """Timestamp of a ``d-M-yyyy H:m`` text, null when malformed."""
    return F.try_to_timestamp(c, F.lit(fmt))


def contains_ci(c: Column, text: str) -> Column:
    """Literal, case-insensitive substring test; null input gives false."""
    return F.coalesce(F.lower(c).contains(text.lower()), F.lit(False))


def name_key(c: Column) -> Column:
    """Name compared across sources: trimmed and upper-cased."""
    return F.upper(F.trim(c))


def month_text(d: Column) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(d, "yyyy-MM")
