"""Loading uploaded workbooks as they arrive, each file exactly once.

Uploads land as Parquet files with the upload schema.  Each micro-batch
skips files already recorded in the manifest, decodes the rest on the
executors, and stores the decoded bill rows, ledger rows and the manifest
entries of that batch as one attempt each.  A restart resumes after the
last committed batch; a replayed batch is read once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyspark.sources import workbooks as W
from tallyspark.streaming.bill_streams import BILL_RAW_SCHEMA
from tallyspark.streaming.ledger_streams import LEDGER_RAW_SCHEMA
from tallyspark.streaming.runner import file_stream, run_batches
from tallyspark.streaming.state import BatchFolder

UPLOAD_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("kind", StringType()),
        StructField("received_at", TimestampType()),
        StructField("content", BinaryType()),
    ]
)

MANIFEST_SCHEMA = StructType(
    [
        StructField("src_file", StringType()),
        StructField("kind", StringType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
        StructField("reason", StringType()),
        StructField("message", StringType()),
    ]
)


class UploadTables:
    """The bill table, ledger table and manifest kept by the loader."""

    def __init__(self, spark: SparkSession, state: str):
        base = state.rstrip("/")
        self.bills = BatchFolder(spark, f"{base}/bills")
        self.ledger = BatchFolder(spark, f"{base}/ledger")
        self.manifest = BatchFolder(spark, f"{base}/manifest")
        self.checkpoint = f"{base}/checkpoint"

    def bill_rows(self) -> DataFrame:
        return self.bills.read_all(BILL_RAW_SCHEMA)

    def ledger_rows(self) -> DataFrame:
        return self.ledger.read_all(LEDGER_RAW_SCHEMA)

    def files(self, before: int | None = None) -> DataFrame:
        return self.manifest.read_all(MANIFEST_SCHEMA, before)


def incremental_workbook_load(
    spark: SparkSession, landing: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load every upload that has arrived; returns one row per file with its status."""
    tables = UploadTables(spark, state)
    stream = file_stream(spark, landing, UPLOAD_SCHEMA, max_files_per_trigger, least_files=8)
    run_batches(stream, lambda batch, batch_id: load_batch(tables, batch, batch_id), tables.checkpoint)
    return tables.files().select("src_file", "kind", "status", "rows")


def load_batch(tables: UploadTables, batch: DataFrame, batch_id: int) -> None:
    """Decode and store one batch of uploads.

    Only files of earlier batches count as loaded, never those of an earlier
    attempt at this batch.  So every attempt stores the same rows, and it
    does not matter which one is read.
    """
    seen = tables.files(before=batch_id).select(F.col("src_file").alias("file_name"))
    fresh = batch.dropDuplicates(["file_name"]).join(seen, "file_name", "left_anti")
    decoded = W.decode_uploads(fresh).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables.bills.write(W.rows_of(decoded, W.BILLS), batch_id)
        tables.ledger.write(W.rows_of(decoded, W.LEDGER), batch_id)
        tables.manifest.write(W.load_status(decoded), batch_id)
    finally:
        decoded.unpersist()
