"""Cell-level behaviour of the parsing, lookup and formatting expressions."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from tallyspark.functions import text as T
from tallyspark.plans.bills import bill_expressions
from tallyspark.plans.ledger import ledger_expressions, malformed_time
from tallyspark.rules import BILL_DATE_FORMATS


def one(spark, value, expr, dtype="string"):
    if value is not None and dtype.startswith("decimal"):
        value = decimal.Decimal(value)
    elif value is not None and dtype == "date":
        value = dt.date.fromisoformat(value)
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


D = dt.date


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Tunai 05-07-2024, 09-08-2024", D(2024, 7, 5)),
        ("31-02-2024, 01-03-2024", None),
        ("Transfer 5-7-2024", None),
        ("-", None),
        (None, None),
    ],
)
def test_payment_date_takes_the_first_full_date(spark, text, expected):
    assert one(spark, text, T.first_dmy_date) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-07-01 08:15:00", D(2024, 7, 1)),
        ("2024-07-01T08:15", D(2024, 7, 1)),
        ("01-02-2024", D(2024, 2, 1)),
        ("1/2/2024", D(2024, 2, 1)),
        ("2024-7-5", D(2024, 7, 5)),
        ("-", None),
        ("31/02/2024", None),
    ],
)
def test_lenient_date(spark, text, expected):
    assert one(spark, text, lambda c: T.lenient_date(c, BILL_DATE_FORMATS)) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1,250,000", decimal.Decimal("1250000.00")),
        ("12,5", decimal.Decimal("125.00")),
        ("-50,000", decimal.Decimal("-50000.00")),
        ("-", None),
        ("1.250.000", None),
        (None, None),
    ],
)
def test_parse_amount(spark, text, expected):
    assert one(spark, text, T.parse_amount) == expected


def bill_value(spark, column, **raw):
    fields = [
        "src_file", "src_row", "student_id", "student_name", "tags", "bill_name", "bill_date_raw",
        "due_date_raw", "payment_raw", "total_raw", "paid_raw", "outstanding_raw", "paid_flag",
        "unpaid_flag",
    ]
    row = tuple(raw.get(f) for f in fields)
    schema = ", ".join(f"{f} {'bigint' if f == 'src_row' else 'string'}" for f in fields)
    df = spark.createDataFrame([row], schema)
    return df.select(bill_expressions()[column].alias("r")).first()["r"]


@pytest.mark.parametrize(
    "name,month",
    [("SPP BULAN JULI", "01"), ("JEMPUTAN JUNI", "12"), ("SPP Bulan Juli", None), ("SPP SUSULAN", None)],
)
def test_month_order(spark, name, month):
    assert bill_value(spark, "month_order", bill_name=name) == month


@pytest.mark.parametrize(
    "name,code,category",
    [
        ("INFAQ SPP", "05", "INFAQ"),
        ("SPP BULAN JULI", "02", "SPP"),
        ("TUNGGAKAN ALUMNI 2019", None, None),
        ("TUNGGAKAN ALUMNI SPP", None, None),
        ("BIAYA PANGKAL", "01", "BIAYA PANGKAL"),
        ("Seragam", None, None),
    ],
)
def test_bill_category(spark, name, code, category):
    assert bill_value(spark, "category_code", bill_name=name) == code
    assert bill_value(spark, "category", bill_name=name) == category


@pytest.mark.parametrize(
    "tags,unit,klass",
    [
        ("kelas 3a, sdit", "SDIT", "3A"),
        ("SDIT, 3a", "SDIT", "3A"),
        ("PKBM, 10A", "PKBM", "0A"),
        ("TKAE, kelompok B", "TKAE", None),
        ("Alumni 2019", None, None),
        (None, None, None),
    ],
)
def test_tags(spark, tags, unit, klass):
    assert bill_value(spark, "unit", tags=tags) == unit
    assert bill_value(spark, "class_name", tags=tags) == klass


@pytest.mark.parametrize(
    "date,year",
    [("2024-06-30", "2023-2024"), ("2024-07-01", "2024-2025"), (None, None), ("-", None)],
)
def test_academic_year(spark, date, year):
    assert bill_value(spark, "academic_year", bill_date_raw=date) == year


def ledger_values(spark, **raw):
    fields = ["src_file", "src_row", "txn_raw", "account_raw", "party_raw", "description_raw", "debit_raw", "credit_raw"]
    row = tuple(raw.get(f) for f in fields)
    schema = ", ".join(f"{f} {'bigint' if f == 'src_row' else 'string'}" for f in fields)
    return spark.createDataFrame([row], schema).select(*ledger_expressions()).first().asDict()


@pytest.mark.parametrize(
    "cell,code,name",
    [
        ("4020, \nKAS", "4020", "KAS"),
        ("4020,\r\nKAS", "4020", "KAS"),
        ("4020,\nKAS", "4020", None),
        ("9999", None, None),
        (None, None, None),
    ],
)
def test_split_account(spark, cell, code, name):
    out = ledger_values(spark, account_raw=cell)
    assert (out["account_code"], out["account_name"]) == (code, name)


def test_split_party_is_greedy_to_the_last_comma(spark):
    out = ledger_values(spark, party_raw="Hj. Wirda, S.Pd, \nBudi")
    assert (out["user_name"], out["holder_name"]) == ("Hj. Wirda, S.Pd", "Budi")


@pytest.mark.parametrize(
    "desc,cut", [("Bayar SPP, Juli, ref", "Bayar SPP, Juli"), ("Tanpa koma", None)]
)
def test_description_head(spark, desc, cut):
    assert ledger_values(spark, description_raw=desc)["description"] == cut


@pytest.mark.parametrize(
    "account,category,unit",
    [
        ("2201, \nSALDO TOP UP SDIT CAHAYA ILMU", "SALDO", "SDIT"),
        ("4102, \nPENDAPATAN SPP TKIT MELATI", "SPP", "TKAE"),
        ("4102, \nPENDAPATAN SPP Tkit Melati", "SPP", None),
        ("1301, \nPENAMPUNGAN PEMBELIAN MINIMART", "PENAMPUNGAN", None),
        ("2204, \nSALDO TOP UP YAYASAN", "SALDO", None),
    ],
)
def test_account_category_and_unit(spark, account, category, unit):
    out = ledger_values(spark, account_raw=account)
    assert (out["category"], out["unit"]) == (category, unit)


def test_overflow_moves_the_holder_only_when_the_cut_description_says_so(spark):
    party = "Kasir 01, \nAni"
    assert ledger_values(spark, party_raw=party, description_raw="Saldo overflow, ref 1")["holder_name"] == "YPCI"
    assert ledger_values(spark, party_raw=party, description_raw="Top up, OVERFLOW 423009")["holder_name"] == "Ani"
    assert ledger_values(spark, party_raw=party, description_raw=None)["holder_name"] == "Ani"


@pytest.mark.parametrize(
    "text,bad",
    [
        ("5-7-2024 8:15", False),
        ("05-07-2024 08:15", False),
        ("5-7-2024 8:5", False),
        (None, False),
        ("2024-07-05 08:15", True),
        ("31-02-2024 10:00", True),
        ("05-07-2024 24:00", True),
        ("05-07-2024", True),
    ],
)
def test_malformed_time(spark, text, bad):
    df = spark.createDataFrame([(text,)], "txn_raw string")
    assert df.select(malformed_time().alias("b")).first()["b"] is bad


def test_movement_date_drops_the_time(spark):
    assert ledger_values(spark, txn_raw="5-7-2024 23:59")["txn_date"] == D(2024, 7, 5)
