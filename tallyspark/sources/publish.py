"""Publishing several tables as one consistent set.

Every run writes its tables into a folder of its own, ``<folder>/set=...``.
Readers only see sets that were completed, and take the newest, so tables of
different runs never mix and a run that fails leaves the earlier set in use.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.tables import written

MARKER = "_PUBLISHED"


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _sets(spark: SparkSession, folder: str, inside: str = "") -> list[str]:
    fs, pattern = _path(spark, f"{folder.rstrip('/')}/set=*{inside}")
    return sorted(s.getPath().toString() for s in fs.globStatus(pattern) or [])


def published_set(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest published set, or none."""
    done = _sets(spark, folder, f"/{MARKER}")
    return done[-1].rsplit("/", 1)[0] if done else None


class TableSet:
    """A set being written: ``write`` stores one of its tables and returns it."""

    def __init__(self, spark: SparkSession, folder: str):
        number = max((int(p.rsplit("set=", 1)[1][:8]) for p in _sets(spark, folder)), default=0) + 1
        self.path = f"{folder.rstrip('/')}/set={number:08d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        return written(df, f"{self.path}/{name}")


@contextmanager
def new_set(spark: SparkSession, folder: str) -> Iterator[TableSet]:
    """Write a set inside of this block; it is published when the block ends, or removed if it fails."""
    tables = TableSet(spark, folder)
    try:
        yield tables
        fs, marker = _path(spark, f"{tables.path}/{MARKER}")
        fs.create(marker, False).close()
    except BaseException:
        fs, path = _path(spark, tables.path)
        fs.delete(path, True)
        raise
