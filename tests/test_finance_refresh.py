"""Refreshing all finance tables from uploads, and the reports of students and accounts behind them."""

import datetime as dt
import os

import pytest

from tallyspark import jobs
from tallyspark.plans import ledger_books as LB
from tallyspark.plans import refresh
from tallyspark.plans import register as R
from tallyspark.plans.bills import normalize_bills
from tallyspark.plans.ledger import normalize_ledger
from tallyspark.plans.sql_statements import sql_statement
from tallyspark.sources import workbooks as W
from tallyspark.sources.publish import published_set
from tests.compare import assert_same_rows, normalized
from tests.rows import bill, bill_rows, ledger_rows, move
from tests.xlsx_fixtures import workbook

UPLOADS = "file_name string, kind string, received_at timestamp, content binary"


def ledger_file(*rows):
    return workbook([[[h for h, _ in W.LEDGER_HEADERS], *rows]])


PAID = ["05-07-2024 08:15", "4101, \nPENDAPATAN SPP SDIT CAHAYA ILMU", "Kasir, \nAni", "SPP, ref 1", "0", "100,000"]


def uploaded(spark, *files):
    return spark.createDataFrame([(name, kind, dt.datetime(2024, 7, 1), content) for name, kind, content in files], UPLOADS)


def test_refresh_equals_the_sql_statement_over_decoded_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    uploads = jobs.uploads(spark, root)
    tables = {"bill_export": W.ingest_bill_workbooks(uploads), "ledger_export": W.ingest_ledger_workbooks(uploads)}
    for name, rows in tables.items():
        rows.toPandas().to_parquet(f"{scratch}/{name}.parquet")
    assert_same_rows(refresh.finance_refresh(uploads, f"{scratch}/finance"), sql_statement("billing_and_revenue"), scratch)


def test_broken_and_repeated_uploads_change_no_figure(spark, scratch):
    good = ("a.xlsx", "ledger", ledger_file(PAID, PAID))
    first = refresh.finance_refresh(uploaded(spark, good), scratch).collect()
    times = ledger_file(PAID, ["2024-07-05 08:15", *PAID[1:]])
    more = [good, ("b.xlsx", "ledger", good[2]), ("c.xlsx", "ledger", b"broken"), ("d.xlsx", "ledger", times), ("e.xlsx", "other", b"")]
    assert refresh.finance_refresh(uploaded(spark, *more), scratch).collect() == first
    assert [(r.month, r.unit, r.bills, int(r.revenue)) for r in first] == [("2024-07", "SDIT", 0, 100000)]
    rejects = spark.read.parquet(f"{published_set(spark, scratch)}/rejected_uploads")
    assert {(r.src_file, r.reason) for r in rejects.collect()} == {
        ("c.xlsx", "unreadable"), ("d.xlsx", "malformed time"), ("e.xlsx", "unreadable")
    }


def test_a_failed_refresh_leaves_the_earlier_set_in_use(spark, scratch, monkeypatch):
    assert published_set(spark, scratch) is None
    uploads = uploaded(spark, ("a.xlsx", "ledger", ledger_file(PAID)))
    refresh.finance_refresh(uploads, scratch)
    before = published_set(spark, scratch)
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "billing_and_revenue", lambda *_: spark.range(1).selectExpr("raise_error('lost') AS x"))
        with pytest.raises(Exception, match="lost"):
            refresh.finance_refresh(uploads, scratch)
    assert published_set(spark, scratch) == before and len(os.listdir(scratch)) == 1
    refresh.finance_refresh(uploads, scratch)
    assert published_set(spark, scratch) > before


def test_register_takes_the_usual_name_and_the_latest_place(spark):
    rows = [
        bill(1, student_id="7.0", student_name=" Ani", tags="SDIT, 1a", bill_date_raw="2024-07-01"),
        bill(2, student_id="7", student_name="Ani ", tags="TKAE", bill_date_raw="2024-09-01"),
        bill(3, student_id="7", student_name="ANI", tags="3c", bill_date_raw="2024-10-01"),
        bill(4, student_id="8", student_name="B", tags=None, bill_date_raw="-"),
        bill(5, student_id="8", student_name="A", tags=None, bill_date_raw="-"),
        bill(6, student_id="9", student_name=None),
        bill(7, student_id=None),
    ]
    got = R.student_register(normalize_bills(bill_rows(spark, rows))).orderBy("student_id").collect()
    assert [tuple(r)[:4] for r in got] == [("7", "Ani", "TKAE", None), ("8", "A", None, None), ("9", None, "SDIT", "1A")]
    assert (got[0].first_billed, got[0].last_billed, got[1].first_billed) == (dt.date(2024, 7, 1), dt.date(2024, 10, 1), None)


def test_holders_link_by_name_and_then_by_unit(spark):
    students = [("1", "ani", "SDIT"), ("2", "Ani ", "TKAE"), ("3", "Ani", "TKAE"), ("4", "Budi", None), ("5", None, "SDIT")]
    register = spark.createDataFrame(students, "student_id string, student_name string, unit string")
    accounts = {"SDIT": "SDIT CAHAYA ILMU", "TKAE": "TKIT MELATI", "PKBM": "PKBM CAHAYA ILMU", None: "YAYASAN"}
    pairs = [(" ANI", "SDIT"), ("Ani", "SDIT"), ("Ani", "TKAE"), ("Ani", "PKBM"), ("Budi", "SDIT"), ("Citra", None)]
    rows = [move(i, account_raw=f"1, \nSPP {accounts[unit]}", party_raw=f"Kasir, \n{name}") for i, (name, unit) in enumerate(pairs)]
    got = R.match_holders_to_students(normalize_ledger(ledger_rows(spark, rows)), register).collect()
    assert {(r.name_key, r.unit): (r.movements, r.status, r.student_id, r.candidates) for r in got} == {
        ("ANI", "SDIT"): (2, "matched", "1", ["1"]),
        ("ANI", "TKAE"): (1, "ambiguous", None, ["2", "3"]),
        ("ANI", "PKBM"): (1, "ambiguous", None, ["1", "2", "3"]),
        ("BUDI", "SDIT"): (1, "matched", "4", ["4"]),
        ("CITRA", None): (1, "unmatched", None, []),
    }


def test_reminders_name_every_open_bill_and_the_total(spark):
    newer = {"src_file": "tagihan_202409.xls", "unpaid_flag": None, "paid_flag": "Lunas", "outstanding_raw": "0"}
    rows = [
        bill(1, student_id="7.0", bill_name="SPP BULAN AGUSTUS", due_date_raw="2024-08-11", outstanding_raw="1,234,567.5"),
        bill(2, student_id="7", bill_name="SPP BULAN JULI"),
        bill(3, student_id="7", bill_name="INFAQ", tags=None, due_date_raw="-"),
        bill(4, student_id="7", bill_name="JEMPUTAN MARET"),
        bill(5, student_id="7.0", bill_name="JEMPUTAN MARET", **newer),
        bill(6, student_id="8", outstanding_raw="0"),
        bill(7, student_id="9", bill_name=None, student_name=None, tags=None, outstanding_raw="5"),
        bill(8, student_id=None),
    ]
    got = R.arrears_reminders(normalize_bills(bill_rows(spark, rows))).orderBy("student_id").collect()
    assert [(r.student_id, r.student_name, r.unit, r.class_name, r.open_bills, float(r.outstanding)) for r in got] == [
        ("7", "Ani", "SDIT", "1A", 3, 1434567.5), ("9", None, None, " ", 1, 5.0)
    ]
    assert got[0].first_due == dt.date(2024, 7, 11)
    assert got[0].message.splitlines() == [
        "Yth. orang tua/wali dari Ani (NIS 7),",
        "tagihan berikut belum dibayar:",
        "- SPP BULAN JULI: Rp100.000, jatuh tempo 11-07-2024",
        "- SPP BULAN AGUSTUS: Rp1.234.568, jatuh tempo 11-08-2024",
        "- INFAQ: Rp100.000",
        "Jumlah: Rp1.434.568",
    ]


def test_double_payments_are_found_across_stretches_of_time(spark):
    start = dt.date(2024, 1, 1)
    # Seven payments of one holder six days apart, then one after eight days; the last is exported twice.
    days = [6 * i for i in range(7)] + [44]
    rows = [move(i, txn_raw=f"{start + dt.timedelta(d):%d-%m-%Y} 08:00", description_raw=f"SPP, ref {i}") for i, d in enumerate(days)]
    rows += [{**rows[-1], "src_row": 99}, {**rows[-1], "src_row": 98, "description_raw": "SPP, ref 98"}]
    rows += [move(50, party_raw="Kasir, \nBudi"), move(51, party_raw="Kasir, \nBudi", credit_raw="5"), move(52, description_raw="overflow, x"), move(53, description_raw="overflow, y")]
    movements = LB.distinct_movements(ledger_rows(spark, rows))
    got = LB.double_tuition_payments(movements).collect()
    want = {(i, start + dt.timedelta(6 * i - 6)) for i in range(1, 7)} | {(98, start + dt.timedelta(44))}
    assert {(r.src_row, r.previous_date) for r in got} == want and len(got) == len(want)


def test_trial_balance_carries_balances_over_empty_months(spark):
    rows = [
        move(1, txn_raw="05-11-2023 08:00", credit_raw="100"),
        move(2, txn_raw="05-02-2024 08:00", credit_raw="-", debit_raw="30"),
        move(3, txn_raw="06-02-2024 08:00", account_raw=None, credit_raw="7"),
        move(4, txn_raw=None, credit_raw="1"),
    ]
    got = LB.account_trial_balance(LB.distinct_movements(ledger_rows(spark, rows + rows))).orderBy("account_code", "month").collect()
    assert [(r.account_code, r.month, r.movements, int(r.opening), int(r.closing)) for r in got] == [
        (None, "2024-02", 1, 0, 7),
        ("4101", "2023-11", 1, 0, 100),
        ("4101", "2023-12", 0, 100, 100),
        ("4101", "2024-01", 0, 100, 100),
        ("4101", "2024-02", 1, 100, 70),
    ]
    nothing = LB.distinct_movements(ledger_rows(spark, [move(1, txn_raw=None)]))
    assert LB.account_trial_balance(nothing).collect() == LB.double_tuition_payments(nothing).collect() == []


def test_reports_of_an_empty_ledger_have_a_title_without_dates(spark, scratch):
    ledger_rows(spark, []).write.parquet(f"{scratch}/ledger_export.parquet")
    assert jobs.export_revenue_statement(spark, scratch, out_dir=scratch).collect() == []
    total = jobs.export_minimart_statement(spark, scratch, out_dir=scratch).collect()
    assert [(r.title, r.txn_date, r.debit) for r in total] == [("Transaksi Minimart", "Total", "0")]
    assert {"Pendapatan.csv", "Transaksi Minimart.csv"} <= set(os.listdir(scratch))
    assert normalized(jobs.account_trial_balance(spark, scratch).collect()) == []
