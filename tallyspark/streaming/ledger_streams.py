"""Ledger reports kept current while ledger workbooks keep arriving.

Input is a folder of arriving Parquet files with the raw ledger schema,
each holding whole workbooks.  Each micro-batch is normalized exactly as
the batch job does (a workbook with a malformed time adds nothing), turned
into a small per-batch aggregate, and stored as one attempt per batch; the
result table is rebuilt from those aggregates after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyspark.functions.text import sum0
from tallyspark.plans.ledger import ledger_expressions, normalize_ledger, parsed_time
from tallyspark.rules import DEFAULT_LEDGER_RULES, LedgerRules
from tallyspark.streaming.runner import file_stream, run_batches
from tallyspark.streaming.state import BatchFolder

LEDGER_RAW_SCHEMA = StructType(
    [
        StructField("src_file", StringType()),
        StructField("src_row", LongType()),
        StructField("txn_raw", StringType()),
        StructField("account_raw", StringType()),
        StructField("party_raw", StringType()),
        StructField("description_raw", StringType()),
        StructField("debit_raw", StringType()),
        StructField("credit_raw", StringType()),
    ]
)

TOTAL = DecimalType(38, 2)

UNIT_DELTA = StructType(
    [
        StructField("unit", StringType()),
        StructField("revenue", TOTAL),
        StructField("movements", LongType()),
    ]
)

MINIMART_DELTA = StructType(
    [
        StructField("txn_date", DateType()),
        StructField("holder_name", StringType()),
        StructField("movements", LongType()),
        StructField("debit", TOTAL),
        StructField("credit", TOTAL),
    ]
)


def _folders(spark: SparkSession, state: str):
    base = state.rstrip("/")
    return BatchFolder(spark, f"{base}/deltas"), BatchFolder(spark, f"{base}/result"), f"{base}/checkpoint"


def unit_revenue_result(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("unit").agg(
        sum0("revenue").alias("revenue"), F.sum("movements").cast("bigint").alias("movements")
    )


def streaming_unit_revenue(
    spark: SparkSession,
    landing: str,
    state: str,
    max_files_per_trigger: int | None = None,
    rules: LedgerRules = DEFAULT_LEDGER_RULES,
) -> DataFrame:
    """Credit and movement count per unit over every workbook that has arrived.

    Restartable: progress lives in ``<state>/checkpoint``, per-batch
    aggregates in ``<state>/deltas`` and the current result in
    ``<state>/result``.  Returns the current result.
    """
    deltas, result, checkpoint = _folders(spark, state)

    def process(batch: DataFrame, batch_id: int) -> None:
        ledger = normalize_ledger(batch, rules).filter(F.col("unit").isNotNull())
        delta = ledger.groupBy("unit").agg(
            sum0("credit").alias("revenue"), F.count(F.lit(1)).alias("movements")
        )
        deltas.write(delta, batch_id)
        result.write(unit_revenue_result(deltas.read_all(UNIT_DELTA)), batch_id)
        result.prune_superseded()

    run_batches(file_stream(spark, landing, LEDGER_RAW_SCHEMA, max_files_per_trigger), process, checkpoint)
    return current_unit_revenue(spark, state)


def current_unit_revenue(spark: SparkSession, state: str) -> DataFrame:
    deltas, _, _ = _folders(spark, state)
    return unit_revenue_result(deltas.read_all(UNIT_DELTA))


def minimart_result(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("txn_date").agg(
        F.sum("movements").cast("bigint").alias("movements"),
        sum0("debit").alias("debit"),
        sum0("credit").alias("credit"),
        F.countDistinct("holder_name").alias("buyers"),
    )


def streaming_minimart_totals(
    spark: SparkSession,
    landing: str,
    state: str,
    max_files_per_trigger: int | None = None,
    rules: LedgerRules = DEFAULT_LEDGER_RULES,
) -> DataFrame:
    """The minimart's daily totals over every workbook that has arrived.

    Movements that arrive weeks after their day update that day: the
    per-batch aggregates are kept per day and buyer, so the distinct buyer
    count of a day stays exact when its rows arrive in several batches.
    """
    deltas, result, checkpoint = _folders(spark, state)

    def process(batch: DataFrame, batch_id: int) -> None:
        ledger = normalize_ledger(batch, rules).filter(
            (F.col("user_name") == rules.minimart_user) & F.col("txn_date").isNotNull()
        )
        delta = ledger.groupBy("txn_date", "holder_name").agg(
            F.count(F.lit(1)).alias("movements"), sum0("debit").alias("debit"), sum0("credit").alias("credit")
        )
        deltas.write(delta, batch_id)
        result.write(minimart_result(deltas.read_all(MINIMART_DELTA)), batch_id)
        result.prune_superseded()

    run_batches(file_stream(spark, landing, LEDGER_RAW_SCHEMA, max_files_per_trigger), process, checkpoint)
    return minimart_result(deltas.read_all(MINIMART_DELTA))


def windowed_daily_revenue(
    spark: SparkSession,
    landing: str,
    state: str,
    lateness: str = "7 days",
    max_files_per_trigger: int | None = None,
    rules: LedgerRules = DEFAULT_LEDGER_RULES,
) -> DataFrame:
    """Daily credit per unit from the ledger stream, closed after a lateness allowance.

    A native event-time aggregation: the watermark trails the latest
    movement time by ``lateness``.  A day is closed and written once the
    watermark has passed its end, and movements arriving for a closed day
    are dropped (Spark may still count a late movement that arrives before
    its day has been closed).  Rows with a malformed time have no event
    time and are dropped one by one.  Days begin at midnight in the
    session's time zone.  Returns the days written so far.
    """
    base = state.rstrip("/")
    stream = file_stream(spark, landing, LEDGER_RAW_SCHEMA, max_files_per_trigger)
    # Windows are cut at midnight UTC, so the local clock is read as if it were UTC.
    zone = F.current_timezone()
    rows = stream.select(
        F.from_utc_timestamp(parsed_time(rules), zone).alias("event_time"), *ledger_expressions(rules)
    ).select("event_time", "unit", "credit")
    daily = (
        rows.filter(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"), "unit")
        .agg(sum0("credit").alias("revenue"), F.count(F.lit(1)).alias("movements"))
        .select(
            F.to_utc_timestamp("window.start", zone).cast("date").alias("day"),
            "unit",
            "revenue",
            "movements",
        )
    )
    query = (
        daily.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{base}/days")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = "day date, unit string, revenue decimal(38,2), movements bigint"
    return spark.read.schema(schema).parquet(f"{base}/days")
