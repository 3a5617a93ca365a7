"""Excluding rows by a key list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import work_dir
from tallyspark.sources.tables import written


def exclude_keys(big: DataFrame, side: DataFrame, column: str) -> DataFrame:
    """Rows of ``big`` whose ``column`` value does not occur in ``side``.

    The key list is written as a table of its own, so Spark knows its real
    size when it plans the join.  A null key is never excluded.
    """
    keys = side.select(column).where(side[column].isNotNull()).distinct()
    return big.join(written(keys, work_dir(big.sparkSession, "excluded")), column, "left_anti")
