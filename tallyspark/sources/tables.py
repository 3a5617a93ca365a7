"""Locating and reading the export tables.

A data root holds one Parquet dataset per table: ``bill_export``,
``ledger_export`` and ``export_workbooks``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BILL_EXPORT = "bill_export"
LEDGER_EXPORT = "ledger_export"
EXPORT_WORKBOOKS = "export_workbooks"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
