"""Streams give the batch answer, survive restarts and ignore arrival order."""

import datetime as dt
import os
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tallyspark.plans import bill_analytics as BA
from tallyspark.plans import bills as B
from tallyspark.plans import ledger as L
from tallyspark.sources import workbooks as W
from tallyspark.streaming import bill_streams, ledger_streams, uploads
from tallyspark.streaming.runner import file_stream, run_batches
from tests.compare import normalized
from tests.rows import ledger_rows, move
from tests.xlsx_fixtures import workbook


def land(table_path, landing, names, start=0):
    table = pq.read_table(table_path)
    os.makedirs(landing, exist_ok=True)
    for i, name in enumerate(names, start):
        path = os.path.join(landing, f"w{i:05d}.parquet")
        pq.write_table(table.filter(pc.equal(table.column("src_file"), name)), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def workbook_names(table_path):
    return sorted(set(pq.read_table(table_path, columns=["src_file"]).column("src_file").to_pylist()))


def rows(df):
    return normalized(df.collect())


def test_unit_revenue_stream_survives_a_restart(spark, data_dir, scratch):
    path = os.path.join(data_dir, "sf0.001", "ledger_export.parquet")
    names = workbook_names(path)
    landing, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    half = len(names) // 2
    land(path, landing, names[:half])
    ledger_streams.streaming_unit_revenue(spark, landing, state, max_files_per_trigger=20)
    land(path, landing, names[half:], start=half)
    got = ledger_streams.streaming_unit_revenue(spark, landing, state, max_files_per_trigger=20)
    ledger = L.normalize_ledger(spark.read.parquet(path))
    want = ledger.filter("unit is not null").groupBy("unit").agg(
        {"credit": "sum", "*": "count"}
    ).selectExpr("unit", "cast(coalesce(`sum(credit)`, 0) as decimal(38,2)) as revenue", "`count(1)` as movements")
    assert rows(got.select("unit", "revenue", "movements")) == rows(want)
    again = ledger_streams.streaming_unit_revenue(spark, landing, state, max_files_per_trigger=20)
    assert rows(again) == rows(got)


def test_minimart_stream_equals_the_daily_report(spark, data_dir, scratch):
    path = os.path.join(data_dir, "sf0.001", "ledger_export.parquet")
    landing, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    land(path, landing, workbook_names(path))
    got = ledger_streams.streaming_minimart_totals(spark, landing, state, max_files_per_trigger=25)
    want = L.minimart_daily_sales(L.normalize_ledger(spark.read.parquet(path)))
    assert rows(got) == rows(want.select(*got.columns))


def test_current_bills_do_not_depend_on_arrival_order(spark, data_dir, scratch):
    path = os.path.join(data_dir, "odd", "bill_export.parquet")
    names = workbook_names(path)
    random.Random(11).shuffle(names)
    landing, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    land(path, landing, names[:20])
    bill_streams.streaming_current_bills(spark, landing, state, max_files_per_trigger=8)
    land(path, landing, names[20:] + names[:3], start=20)
    got = bill_streams.streaming_current_bills(spark, landing, state, max_files_per_trigger=8)
    batch = BA.current_bills(B.normalize_bills(spark.read.parquet(path)))
    assert rows(got) == rows(batch)
    arrears = bill_streams.streaming_arrears_by_student(spark, landing, state)
    assert rows(arrears) == rows(bill_streams.arrears_by_student(batch))


def _land_rows(spark, scratch, landing, i, wave):
    folder = os.path.join(scratch, f"wave{i}")
    ledger_rows(spark, wave).coalesce(1).write.parquet(folder)
    part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    target = os.path.join(landing, f"w{i}.parquet")
    os.link(os.path.join(folder, part), target)
    os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_late_rows_for_closed_days_are_dropped(spark, scratch):
    landing, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(landing)
    _land_rows(spark, scratch, landing, 0, [move(1, txn_raw="01-07-2024 08:00"), move(2, txn_raw="02-07-2024 09:00")])
    _land_rows(spark, scratch, landing, 1, [move(3, txn_raw="20-07-2024 08:00")])
    first = ledger_streams.windowed_daily_revenue(spark, landing, state, lateness="3 days", max_files_per_trigger=1)
    assert {(r.day, r.movements) for r in first.collect()} == {
        (dt.date(2024, 7, 1), 1),
        (dt.date(2024, 7, 2), 1),
    }
    _land_rows(spark, scratch, landing, 2, [move(4, txn_raw="01-07-2024 10:00")])
    _land_rows(spark, scratch, landing, 3, [move(5, txn_raw="30-07-2024 08:00")])
    got = ledger_streams.windowed_daily_revenue(spark, landing, state, lateness="3 days", max_files_per_trigger=1)
    days = {(r.day, r.movements) for r in got.collect()}
    assert days == {(dt.date(2024, 7, 1), 1), (dt.date(2024, 7, 2), 1), (dt.date(2024, 7, 20), 1)}


def test_days_begin_at_local_midnight(spark, scratch):
    landing, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(landing)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        _land_rows(spark, scratch, landing, 0, [move(1, txn_raw="06-07-2024 03:00"), move(2, txn_raw="06-07-2024 23:00")])
        _land_rows(spark, scratch, landing, 1, [move(3, txn_raw="30-07-2024 08:00")])
        got = ledger_streams.windowed_daily_revenue(spark, landing, state, lateness="3 days", max_files_per_trigger=1)
        assert [(r.day, r.movements) for r in got.collect()] == [(dt.date(2024, 7, 6), 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_uploads_load_once_across_restarts(spark, scratch):
    bills_wb = workbook([[[h for h, _ in W.BILL_HEADERS], ["1", "Ani"], ["2", "Budi"]]])
    ledger_wb = workbook([[[h for h, _ in W.LEDGER_HEADERS], ["05-07-2024 08:15"]]])
    files = [
        ("a.xlsx", "bills", bills_wb),
        ("b.xlsx", "ledger", ledger_wb),
        ("c.xlsx", "ledger", b"broken"),
        ("a.xlsx", "bills", bills_wb),
    ]
    landing, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(landing)
    for i, (name, kind, content) in enumerate(files):
        df = spark.createDataFrame(
            [(name, kind, dt.datetime(2024, 7, 1, 8, i), content)],
            "file_name string, kind string, received_at timestamp, content binary",
        )
        folder = os.path.join(scratch, f"u{i}")
        df.coalesce(1).write.parquet(folder)
        part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        target = os.path.join(landing, f"u{i}.parquet")
        os.link(os.path.join(folder, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
        uploads.incremental_workbook_load(spark, landing, state, max_files_per_trigger=1)
    got = {(r.src_file, r.status, r.rows) for r in uploads.incremental_workbook_load(spark, landing, state).collect()}
    assert got == {("a.xlsx", "loaded", 2), ("b.xlsx", "loaded", 1), ("c.xlsx", "rejected", 0)}
    tables = uploads.UploadTables(spark, state)
    assert tables.bill_rows().count() == 2 and tables.ledger_rows().count() == 1


def test_a_replayed_upload_batch_counts_once(spark, scratch):
    wb = workbook([[[h for h, _ in W.BILL_HEADERS], ["1", "Ani"], ["2", "Budi"]]])
    batch = spark.createDataFrame(
        [("a.xlsx", "bills", dt.datetime(2024, 7, 1), wb)],
        "file_name string, kind string, received_at timestamp, content binary",
    )
    tables = uploads.UploadTables(spark, os.path.join(scratch, "state"))
    for _ in range(3):
        uploads.load_batch(tables, batch, 0)
        assert tables.bill_rows().count() == 2 and tables.files().count() == 1
    uploads.load_batch(tables, batch, 1)
    assert tables.bill_rows().count() == 2 and tables.files().count() == 1


def test_a_backlog_of_many_files_takes_few_batches(spark, tmp_path):
    spark.range(0, 200, 1, 200).write.parquet(str(tmp_path / "landing"))
    stream, sizes = file_stream(spark, str(tmp_path / "landing"), StructType().add("id", "long")), []
    run_batches(stream, lambda batch, _: sizes.append(batch.count()), str(tmp_path / "checkpoint"))
    assert len(sizes) <= 8 and sum(sizes) == 200
