"""Tables that are updated key by key, in buckets.

Rows are spread over a fixed number of buckets by a hash of their key.  An
update reads and rewrites only the buckets that its changes fall into, as a
new run folder; the other buckets stay as they are::

    <path>/buckets=16/run=000003/bucket=11/part-....parquet

Readers take the newest version of every bucket, from complete runs only, so
an update that fails halfway changes nothing, and one that is repeated gives
the same table.  Versions that earlier processes wrote are never deleted:
they show the table as it was, and whoever runs the job decides how long to
keep them.  One table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 16
_FOLDERS = ("buckets", "run", "bucket")


class KeyedTable:
    """A bucketed table at ``path``, keyed by the columns ``key``; null is a key value like any other.

    ``buckets`` counts when the table is first written and is kept from then
    on.  Choose it so that a bucket holds a few gigabytes at most.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = tuple(key)
        self.buckets = buckets
        self._made: dict[int, list[str]] = {}
        for folder in self._matching("buckets=*"):
            self.buckets = int(folder.rsplit("=", 1)[1])

    def _matching(self, pattern: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().toString() for s in fs.globStatus(path) or []]

    def versions(self) -> dict[int, str]:
        """The folder holding the newest complete version of each bucket."""
        runs = f"buckets={self.buckets}/run=*"
        complete = {p.rsplit("/", 1)[0] for p in self._matching(f"{runs}/_SUCCESS")}
        found = sorted(p for p in self._matching(f"{runs}/bucket=*") if p.rsplit("/", 1)[0] in complete)
        return {int(p.rsplit("=", 1)[1]): p for p in found}

    def read(self, schema: StructType) -> DataFrame:
        """The current rows; none if the table was never written."""
        return self._rows(list(self.versions().values()), schema)

    def _rows(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).drop(*_FOLDERS)

    def upsert(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Replace the buckets of the changed keys by ``merge(current rows, changes)``; return their new rows.

        ``merge`` sees all current rows of those buckets and must keep the
        ones that the changes do not concern, so that no key ever loses its
        bucket.  A bucket with very many rows is written by several tasks.
        """
        schema = changes.schema
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        versions = self.versions()
        if versions:
            # At most one row for each bucket.
            touched = {r[0] for r in changes.select(bucket.alias("bucket")).distinct().collect()}
            versions = {b: folder for b, folder in versions.items() if b in touched}
        merged = merge(self._rows(list(versions.values()), schema), changes).select(*schema.names).withColumn("bucket", bucket)
        runs = [int(p.rsplit("=", 1)[1]) for p in self._matching(f"buckets={self.buckets}/run=*")]
        run = f"{self.path}/buckets={self.buckets}/run={max(runs, default=0) + 1:06d}"
        merged.hint("rebalance", F.col("bucket")).write.mode("error").partitionBy("bucket").parquet(run)
        folders = self._matching(f"buckets={self.buckets}/run={run[-6:]}/bucket=*")
        self._forget_superseded(folders)
        return self._rows(folders, schema)

    def _forget_superseded(self, folders: list[str], keep: int = 2) -> None:
        """Delete bucket versions that this object wrote, but for the newest two, which readers may still hold."""
        for folder in folders:
            made = self._made.setdefault(int(folder.rsplit("=", 1)[1]), [])
            made.append(folder)
            while len(made) > keep:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop(0))
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
