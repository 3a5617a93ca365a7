"""Per-batch outputs of streaming jobs that survive restarts.

A ``foreachBatch`` function may run again for the same batch after a crash.
Each run of a batch writes a new attempt folder,
``<root>/batch=<id>/attempt=<uuid>``, and readers take exactly one complete
attempt (one holding ``_SUCCESS``) per batch, so a replayed batch is counted
once.  Nothing written by an earlier run is ever deleted; superseded
versions written by this process can be pruned.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BatchFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def write(self, df: DataFrame, batch_id: int) -> str:
        path = f"{self.root}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"
        df.write.mode("error").parquet(path)
        self._made.append(path)
        return path

    def complete(self) -> list[tuple[int, str]]:
        """One complete attempt per batch, ordered by batch id."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for b in fs.listStatus(root):
            name = b.getPath().getName()
            if not (b.isDirectory() and name.startswith("batch=")):
                continue
            done = sorted(
                a.getPath().toString()
                for a in fs.listStatus(b.getPath())
                if a.isDirectory()
                and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
            )
            if done:
                out.append((int(name.split("=", 1)[1]), done[-1]))
        return sorted(out)

    def read_all(self, schema: StructType, before: int | None = None) -> DataFrame:
        """One attempt of every batch, or of those before a batch."""
        paths = [p for b, p in self.complete() if before is None or b < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, schema: StructType, before: int | None = None) -> DataFrame:
        done = [(b, p) for b, p in self.complete() if before is None or b < before]
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(done[-1][1])

    def prune_superseded(self, keep: int = 2) -> None:
        """Delete attempts this process wrote, except the ``keep`` newest.

        The newest two are kept so that a replay of the last batch still
        finds the version it started from.
        """
        fs, jvm = self._fs()
        old, self._made = self._made[:-keep], self._made[-keep:]
        for path in old:
            fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)
