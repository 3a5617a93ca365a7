"""Plain-SQL statements of what reports return, for cross-checking in DuckDB.

Each report's ``<name>.sql`` beside this module reads the normalized
``bills``, ``ledger``, ``newest_bills`` or ``distinct_movements`` relation; :func:`sql_statement` prefixes the
normalization so the statement runs over the raw export tables alone.
"""

from __future__ import annotations

import re
from importlib import resources

from tallyspark.plans.dashboards import BILL_REPORTS, LEDGER_REPORTS

_BASES = {
    "bills": "bills_normalized.sql",
    "ledger": "ledger_normalized.sql",
    "distinct_movements": "distinct_movements.sql",
    "newest_bills": "current_bills.sql",
}


def _read(name: str) -> str:
    return resources.files("tallyspark.plans").joinpath(name).read_text()


# Batch runs whose result is the row count of each report they write.
REPORT_COUNTS = {
    "bills_dashboard_batch": tuple(name for name, _ in BILL_REPORTS),
    "ledger_dashboard_batch": tuple(name for name, _ in LEDGER_REPORTS),
}


def statement_names() -> list[str]:
    base_files = set(_BASES.values()) - {"current_bills.sql"}
    files = [
        p.name[:-4]
        for p in resources.files("tallyspark.plans").iterdir()
        if p.name.endswith(".sql") and p.name not in base_files
    ]
    return sorted([*files, *REPORT_COUNTS])


def report_counts_sql(reports) -> str:
    """Row count of each named report, one row per report."""
    parts = [
        f"SELECT '{name}' AS report, CAST(COUNT(*) AS BIGINT) AS rows FROM (\n"
        f"{_strip_comments(_read(f'{name}.sql')).strip()}\n)"
        for name in reports
    ]
    return with_normalized("\nUNION ALL\n".join(parts))


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def sql_statement(name: str) -> str:
    """The report's SQL with the normalized relations it uses defined inline."""
    if name in REPORT_COUNTS:
        return report_counts_sql(REPORT_COUNTS[name])
    return with_normalized(_read(f"{name}.sql"))


def with_normalized(sql: str) -> str:
    """A statement over ``bills`` / ``ledger`` made to run over the raw export tables."""
    body = _strip_comments(sql).strip()
    ctes, used = [], body
    # Later relations read earlier ones.
    for rel, fname in reversed(_BASES.items()):
        if re.search(rf"\b{rel}\b", used):
            ctes.insert(0, f"{rel} AS (\n{_strip_comments(_read(fname)).strip()}\n)")
            used += ctes[0]
    if not ctes:
        return body
    if body[:15].upper() == "WITH RECURSIVE ":
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + body[15:]
    if body[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
