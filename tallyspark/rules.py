"""Keyword lists and lookup tables that drive normalization.

Each rule is a default argument: a caller with other school names or bill
titles passes its own :class:`BillRules` or :class:`LedgerRules`.  In every
keyword list the leftmost match in the text wins and there are no word
boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass


# Indonesian month names and their place in the July-June academic year.
MONTHS: tuple[tuple[str, str], ...] = (
    ("JULI", "01"),
    ("AGUSTUS", "02"),
    ("SEPTEMBER", "03"),
    ("OKTOBER", "04"),
    ("NOVEMBER", "05"),
    ("DESEMBER", "06"),
    ("JANUARI", "07"),
    ("FEBRUARI", "08"),
    ("MARET", "09"),
    ("APRIL", "10"),
    ("MEI", "11"),
    ("JUNI", "12"),
)

# Bill category names and their sortable codes.
BILL_CODES: tuple[tuple[str, str], ...] = (
    ("BIAYA PANGKAL", "01"),
    ("SPP", "02"),
    ("BIAYA KEGIATAN SATU TAHUN", "03"),
    ("JEMPUTAN", "04"),
    ("INFAQ", "05"),
    ("TUNGGAKAN ALUMNI", "06"),
    ("PEMBELIAN MINIMART", "07"),
    ("BIAYA PENDIDIKAN", "08"),
)

# Keywords searched in a bill title.  The alumni keyword carries a trailing
# space that its code key lacks, so alumni bills get no category.
BILL_KEYWORDS: tuple[str, ...] = (
    "BIAYA PANGKAL",
    "SPP",
    "BIAYA KEGIATAN SATU TAHUN",
    "JEMPUTAN",
    "INFAQ",
    "TUNGGAKAN ALUMNI ",
    "PEMBELIAN MINIMART",
    "BIAYA PENDIDIKAN",
)

# Categories billed every month, broken down by month in the reports.
MONTHLY: tuple[str, ...] = ("SPP", "JEMPUTAN")

# School unit codes.
UNITS: tuple[str, ...] = ("SDIT", "TKAE", "TKAS", "PKBM")

# Text removed from a bill title to give its period label.
PERIOD_PREFIXES: tuple[str, ...] = ("SPP BULAN", "JEMPUTAN")

# Ledger account categories, searched in the account name.
LEDGER_KEYWORDS: tuple[str, ...] = (
    "INFAQ",
    "DOMPET PENDIDIKAN",
    "SPP",
    "BKS",
    "SERAGAM",
    "JEMPUTAN",
    "BIAYA MASUK",
    "TOP UP",
    "SALDO",
    "POOLING",
    "PENAMPUNGAN",
    "PEMBELIAN",
)

# School names in account names and the unit code each one belongs to.
UNIT_NAMES: tuple[tuple[str, str], ...] = (
    ("SDIT CAHAYA ILMU", "SDIT"),
    ("TKIT MELATI", "TKAE"),
    ("TKIT CAHAYA ILMU", "TKAS"),
    ("PKBM CAHAYA ILMU", "PKBM"),
)

# Descriptions with this marker (any case) move balance to the foundation.
OVERFLOW_MARKER = "OVERFLOW"
FOUNDATION_HOLDER = "YPCI"

# The minimart's user name in the ledger.
MINIMART_USER = "MINIMART CAHAYA ILMU"

# Ledger categories that make up a student's school wallet.
WALLET_CATEGORIES: tuple[str, ...] = ("DOMPET PENDIDIKAN", "TOP UP", "SALDO")

# Formats tried, in order, for bill and due dates.
BILL_DATE_FORMATS: tuple[str, ...] = ("yyyy-M-d", "d-M-yyyy", "d/M/yyyy")

# Placeholder shown when a summary date is not available.
NOT_AVAILABLE = "Data tidak tersedia"

# Status words in the bill export's flag columns.
PAID_WORD = "Lunas"
UNPAID_WORD = "Belum"


@dataclass(frozen=True)
class BillRules:
    months: tuple[tuple[str, str], ...] = MONTHS
    codes: tuple[tuple[str, str], ...] = BILL_CODES
    keywords: tuple[str, ...] = BILL_KEYWORDS
    monthly: tuple[str, ...] = MONTHLY
    units: tuple[str, ...] = UNITS
    period_prefixes: tuple[str, ...] = PERIOD_PREFIXES
    date_formats: tuple[str, ...] = BILL_DATE_FORMATS
    class_pattern: str = "([0-9][a-zA-Z])"


@dataclass(frozen=True)
class LedgerRules:
    keywords: tuple[str, ...] = LEDGER_KEYWORDS
    unit_names: tuple[tuple[str, str], ...] = UNIT_NAMES
    units: tuple[str, ...] = UNITS
    overflow_marker: str = OVERFLOW_MARKER
    foundation_holder: str = FOUNDATION_HOLDER
    minimart_user: str = MINIMART_USER
    wallet_categories: tuple[str, ...] = WALLET_CATEGORIES
    time_format: str = "d-M-yyyy H:m"


DEFAULT_BILL_RULES = BillRules()
DEFAULT_LEDGER_RULES = LedgerRules()
