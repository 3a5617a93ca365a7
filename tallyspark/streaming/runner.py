"""Starting file-fed streams and running them until the input is drained."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


MOST_BATCHES = 8


def file_stream(
    spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None = None, least_files: int = 16
) -> DataFrame:
    """Parquet files arriving in ``landing``, oldest first, a bounded number per batch.

    Each arriving file holds whole workbooks, so checks that need a whole
    workbook (such as rejecting one with a malformed time) stay exact within
    a batch.

    Every batch has its fixed cost and may rewrite results, so unless
    ``max_files_per_trigger`` says otherwise, a backlog is read in about
    ``MOST_BATCHES`` batches however many files it has, of ``least_files``
    at least.
    """
    if max_files_per_trigger is None:
        max_files_per_trigger = max(least_files, -(-_files(spark, landing) // MOST_BATCHES))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def _files(spark: SparkSession, landing: str) -> int:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(s.getPath()).getFileCount() for s in fs.globStatus(path) or [])


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is recorded under ``checkpoint``; calling this again later
    resumes after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
