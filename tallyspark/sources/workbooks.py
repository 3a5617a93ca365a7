"""Ingesting uploaded export workbooks as Spark jobs.

Uploads arrive as rows of ``(file_name, kind, received_at, content)``.  Each
file is decoded on an executor inside ``mapInPandas``; a workbook cannot be
split, so parallelism comes from the number of files.  The decoder emits,
per file, one status record plus one record per sheet data row, so the
decoded rows, the load status and the rejects all come from one pass.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources import xlsx

# Executors get the decoder by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BILLS = "bills"
LEDGER = "ledger"

# Workbook headers and the raw field each one becomes.
BILL_HEADERS = (
    ("NIS", "student_id"),
    ("Nama", "student_name"),
    ("Tags", "tags"),
    ("Tagihan", "bill_name"),
    ("Tanggal Tagihan", "bill_date_raw"),
    ("Tanggal Jatuh Tempo", "due_date_raw"),
    ("Tanggal Pembayaran", "payment_raw"),
    ("Total", "total_raw"),
    ("Terbayarkan", "paid_raw"),
    ("Kekurangan", "outstanding_raw"),
    ("Lunas", "paid_flag"),
    ("Belum", "unpaid_flag"),
)
LEDGER_HEADERS = (
    ("Tanggal", "txn_raw"),
    ("Kode COA", "account_raw"),
    ("Nama Akun", "party_raw"),
    ("Deskripsi", "description_raw"),
    ("Debet", "debit_raw"),
    ("Kredit", "credit_raw"),
)

# How date-formatted cells are written as text, per export kind.
DATE_FORMATS = {BILLS: "%Y-%m-%d", LEDGER: "%d-%m-%Y %H:%M"}
HEADERS = {BILLS: BILL_HEADERS, LEDGER: LEDGER_HEADERS}

DECODED_SCHEMA = (
    "src_file string, kind string, src_row long, cells array<string>, "
    "reason string, message string, rows long"
)


_DECODED_COLUMNS = ["src_file", "kind", "src_row", "cells", "reason", "message", "rows"]


def _decode_one(name, kind, content) -> list[tuple]:
    """Status record plus data records of one upload."""
    headers = HEADERS.get(kind)
    if headers is None:
        return [(name, kind, None, None, xlsx.UNREADABLE, f"unknown kind {kind!r}", 0)]
    try:
        rows = xlsx.decode_workbook(content, tuple(h for h, _ in headers), DATE_FORMATS[kind])
    except xlsx.WorkbookError as e:
        return [(name, kind, None, None, e.reason, e.message, 0)]
    out = [(name, kind, None, None, None, None, len(rows))]
    out.extend((name, kind, r, cells, None, None, None) for r, cells in rows)
    return out


def _decode_batches(batches):
    # One output frame per workbook, so memory holds one decoded file at a time.
    for pdf in batches:
        for name, kind, content in zip(pdf["file_name"], pdf["kind"], pdf["content"]):
            yield pd.DataFrame(_decode_one(name, kind, content), columns=_DECODED_COLUMNS)


def read_workbook_folder(
    spark, path: str, kind: str, pattern: str = "*.xlsx", recursive: bool = False
) -> DataFrame:
    """Uploads from a folder of spreadsheet files, in the upload table's shape.

    Uses Spark's ``binaryFile`` source, so listing and reading the files is
    distributed; ``kind`` says which export the files are (``bills`` or
    ``ledger``), the file's modification time stands for when it arrived.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
    )
    return files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.lit(kind).alias("kind"),
        F.col("modificationTime").alias("received_at"),
        F.col("content"),
    )


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Decode every upload: status records (``src_row`` null) and data records."""
    files = uploads.select("file_name", "kind", "content")
    return files.mapInPandas(_decode_batches, DECODED_SCHEMA)


def rows_of(decoded: DataFrame, kind: str) -> DataFrame:
    headers = HEADERS[kind]
    data = decoded.filter((F.col("kind") == kind) & F.col("src_row").isNotNull())
    return data.select(
        "src_file",
        "src_row",
        *[F.col("cells")[i].alias(field) for i, (_, field) in enumerate(headers)],
    )


def ingest_bill_workbooks(uploads: DataFrame) -> DataFrame:
    """One text row per data row of every readable bills workbook."""
    return rows_of(decode_uploads(uploads.filter(F.col("kind") == BILLS)), BILLS)


def ingest_ledger_workbooks(uploads: DataFrame) -> DataFrame:
    """One text row per data row of every readable ledger workbook."""
    return rows_of(decode_uploads(uploads.filter(F.col("kind") == LEDGER)), LEDGER)


def workbook_rejects(uploads: DataFrame) -> DataFrame:
    """Every upload that cannot be loaded, with the reason; never a partial file."""
    status = decode_uploads(uploads).filter(F.col("src_row").isNull())
    return status.filter(F.col("reason").isNotNull()).select(
        "src_file", "kind", "reason", "message"
    )


def load_status(decoded: DataFrame) -> DataFrame:
    """Per file: ``loaded`` with its row count, or ``rejected`` with 0 rows and the reason."""
    status = decoded.filter(F.col("src_row").isNull())
    return status.select(
        "src_file",
        "kind",
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "reason",
        "message",
    )
