"""Decoding uploaded workbooks: cell forms, header checks and rejects."""

import datetime as dt
import io
import os
import zipfile

import pytest

from tallyspark.sources import workbooks as W
from tallyspark.sources import xlsx
from tests.xlsx_fixtures import workbook

BILL_HEADERS = [h for h, _ in W.BILL_HEADERS]
LEDGER_HEADERS = [h for h, _ in W.LEDGER_HEADERS]


def uploads(spark, files):
    rows = [(name, kind, dt.datetime(2024, 7, 1, 8, i), content) for i, (name, kind, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_name string, kind string, received_at timestamp, content binary")


def test_text_cells_are_exact_and_numbers_have_no_fraction():
    # Made-up ledger cells for the test: a CR LF account cell and a rich-text holder.
    header = LEDGER_HEADERS[::-1] + ["Extra"]
    row = [None, 1500, "Bayar SPP, ref 1", ("rich", ["Kasir 01, ", "\nAni"]), "4101,\r\nSPP", "05-07-2024 08:15", "x"]
    content = workbook([[header, row]])
    rows = xlsx.decode_workbook(content, tuple(LEDGER_HEADERS), "%d-%m-%Y %H:%M")
    assert rows == [(2, ["05-07-2024 08:15", "4101,\r\nSPP", "Kasir 01, \nAni", "Bayar SPP, ref 1", "1500", None])]


def test_inline_strings_and_skipped_cells_and_row_numbers():
    content = workbook([[BILL_HEADERS, ["12", None, " a "], [], [None, "Budi"]]], mode="inline", row_numbers=[1, 2, 3, 5])
    rows = xlsx.decode_workbook(content, tuple(BILL_HEADERS), "%Y-%m-%d")
    assert [r for r, _ in rows] == [2, 5]
    assert rows[0][1][:3] == ["12", None, " a "]
    assert rows[1][1][1] == "Budi"


@pytest.mark.parametrize("date1904,serial", [(False, 45474), (True, 44012)])
def test_date_serials_in_both_systems(date1904, serial):
    content = workbook([[["Tanggal"], [("date", serial)]]], date1904=date1904)
    assert xlsx.decode_workbook(content, ("Tanggal",), "%Y-%m-%d") == [(2, ["2024-07-01"])]


def test_only_the_first_sheet_is_read():
    content = workbook([[["A"], ["first"]], [["A"], ["second"]]])
    assert xlsx.decode_workbook(content, ("A",), "%Y-%m-%d") == [(2, ["first"])]


def test_numeric_values():
    content = workbook([[["A", "B", "C"], [230100042, 12.5, -50000]]])
    assert xlsx.decode_workbook(content, ("A", "B", "C"), "%Y-%m-%d") == [(2, ["230100042", "12.5", "-50000"])]


def test_missing_header_and_corrupt_files_are_rejected():
    with pytest.raises(xlsx.WorkbookError) as e:
        xlsx.decode_workbook(workbook([[BILL_HEADERS[:-1]]]), tuple(BILL_HEADERS), "%Y-%m-%d")
    assert e.value.reason == "missing column"
    good = workbook([[BILL_HEADERS]])
    for bad in (good[: len(good) // 2], b"Tanggal;Kredit\n1;2\n", b""):
        with pytest.raises(xlsx.WorkbookError) as e:
            xlsx.decode_workbook(bad, tuple(BILL_HEADERS), "%Y-%m-%d")
        assert e.value.reason == "unreadable"


def test_ingest_many_files_with_rejects_and_a_header_only_sheet(spark):
    bills_ok = workbook([[BILL_HEADERS, ["1", "Ani"] + [None] * 10, ["2", "Budi"]]])
    header_only = workbook([[BILL_HEADERS]])
    missing = workbook([[BILL_HEADERS[1:]]])
    ledger_ok = workbook([[LEDGER_HEADERS, ["05-07-2024 08:15", "4101, \nX", "A, \nB", "d, r", 0, 5]]])
    df = uploads(spark, [
        ("b1.xlsx", "bills", bills_ok),
        ("b2.xlsx", "bills", header_only),
        ("b3.xlsx", "bills", missing),
        ("l1.xlsx", "ledger", ledger_ok),
        ("l2.xlsx", "ledger", b"not a workbook"),
    ])
    bills = W.ingest_bill_workbooks(df).collect()
    assert [(r.src_file, r.src_row, r.student_id, r.student_name) for r in bills] == [
        ("b1.xlsx", 2, "1", "Ani"), ("b1.xlsx", 3, "2", "Budi"),
    ]
    ledger = W.ingest_ledger_workbooks(df).collect()
    assert [(r.src_file, r.credit_raw, r.debit_raw) for r in ledger] == [("l1.xlsx", "5", "0")]
    rejects = {r.src_file: r.reason for r in W.workbook_rejects(df).collect()}
    assert rejects == {"b3.xlsx": "missing column", "l2.xlsx": "unreadable"}


def test_round_trip_of_export_rows_through_a_workbook(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "ledger_export.parquet"))
    rows = raw.orderBy("src_file", "src_row").limit(300).collect()
    fields = [f for _, f in W.LEDGER_HEADERS]
    sheet = [LEDGER_HEADERS] + [[r[f] for f in fields] for r in rows]
    content = workbook([sheet])
    decoded = xlsx.decode_workbook(content, tuple(LEDGER_HEADERS), "%d-%m-%Y %H:%M")
    expected = [[r[f] for f in fields] for r in rows if any(r[f] for f in fields)]
    assert [cells for _, cells in decoded] == [[v if v else None for v in e] for e in expected]


def test_a_folder_of_workbooks_is_read_and_decoded(spark, scratch):
    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    for i in range(3):
        content = workbook([[BILL_HEADERS, [str(i), f"Siswa {i}"]]])
        with open(os.path.join(folder, f"tagihan_{i}.xlsx"), "wb") as f:
            f.write(content)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a workbook")
    ups = W.read_workbook_folder(spark, folder, W.BILLS)
    got = sorted((r.src_file, r.student_id) for r in W.ingest_bill_workbooks(ups).collect())
    assert got == [("tagihan_0.xlsx", "0"), ("tagihan_1.xlsx", "1"), ("tagihan_2.xlsx", "2")]


def repacked(content: bytes, change) -> bytes:
    """The workbook with every part passed through ``change(name, data)``."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, change(name, old.read(name)))
    return out.getvalue()


def test_line_ends_between_elements_are_no_text():
    content = workbook([[["A"], ["4101,\r\nSPP"]]])
    excel = repacked(content, lambda _, data: data.replace(b"?>", b"?>\r\n", 1).replace(b"&#13;", b"\r"))
    assert xlsx.decode_workbook(excel, ("A",), "%Y-%m-%d") == [(2, ["4101,\r\nSPP"])]


def test_damaged_files_are_rejected_and_others_load(spark):
    # Made-up damage for the test: broken compressed data, an encrypted entry, an impossible date.
    good = repacked(workbook([[BILL_HEADERS, ["1", "Ani" * 50]]]), lambda _, data: data)
    start = good.index(b"sheet1.xml") + len(b"sheet1.xml")
    corrupt = good[:start] + b"\xff" * 20 + good[start + 20 :]
    encrypted = bytearray(good)
    for i in range(len(good) - 4):
        if good[i : i + 4] == b"PK\x01\x02":
            encrypted[i + 8] |= 1
        elif good[i : i + 4] == b"PK\x03\x04":
            encrypted[i + 6] |= 1
    date = workbook([[BILL_HEADERS, [("date", 1e12)]]])
    files = [("good", "bills", good), ("corrupt", "bills", corrupt), ("encrypted", "bills", bytes(encrypted)), ("date", "bills", date)]
    ups = uploads(spark, files)
    assert sorted(r.src_file for r in W.workbook_rejects(ups).collect()) == ["corrupt", "date", "encrypted"]
    assert [r.src_file for r in W.ingest_bill_workbooks(ups).collect()] == ["good"]
