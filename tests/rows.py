"""Small raw export rows built inside tests (all values are made up)."""

from __future__ import annotations

BILL_FIELDS = (
    "src_file", "src_row", "student_id", "student_name", "tags", "bill_name", "bill_date_raw",
    "due_date_raw", "payment_raw", "total_raw", "paid_raw", "outstanding_raw", "paid_flag",
    "unpaid_flag",
)
LEDGER_FIELDS = (
    "src_file", "src_row", "txn_raw", "account_raw", "party_raw", "description_raw", "debit_raw",
    "credit_raw",
)


def _schema(fields):
    return ", ".join(f"{f} {'bigint' if f == 'src_row' else 'string'}" for f in fields)


def bill_rows(spark, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in BILL_FIELDS) for r in rows], _schema(BILL_FIELDS))


def ledger_rows(spark, rows):
    return spark.createDataFrame(
        [tuple(r.get(f) for f in LEDGER_FIELDS) for r in rows], _schema(LEDGER_FIELDS)
    )


def bill(i, **kw):
    base = {
        "src_file": "tagihan_202407_sdit_000.xls",
        "src_row": i,
        "student_id": "100",
        "student_name": "Ani",
        "tags": "SDIT, 1a",
        "bill_name": "SPP BULAN JULI",
        "bill_date_raw": "2024-07-01",
        "due_date_raw": "2024-07-11",
        "payment_raw": "-",
        "total_raw": "100,000",
        "paid_raw": "0",
        "outstanding_raw": "100,000",
        "paid_flag": None,
        "unpaid_flag": "Belum",
    }
    base.update(kw)
    return base


def move(i, **kw):
    base = {
        "src_file": "mutasi_saldo_20240712_000.xlsx",
        "src_row": i,
        "txn_raw": "05-07-2024 08:15",
        "account_raw": "4101, \nPENDAPATAN SPP SDIT CAHAYA ILMU",
        "party_raw": "Kasir 01, \nAni",
        "description_raw": "Bayar SPP, ref 1",
        "debit_raw": "0",
        "credit_raw": "100,000",
    }
    base.update(kw)
    return base
