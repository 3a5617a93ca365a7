"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import work_dir

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


# Where the tables that ``stored`` wrote lie, and which of them the current block removes at its end.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_passing: ContextVar[list[DataFrame] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, name: str, instead_of: DataFrame | None = None) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then read files instead of repeating the work, and Spark
    plans joins with the table by its real size.  ``instead_of`` is a table
    stored earlier that is removed once this one is written.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    passing = _passing.get()
    if passing is not None:
        passing.append(table)
    if instead_of is not None:
        _remove(instead_of)
    return table


def _remove(table: DataFrame) -> None:
    path = _folders.pop(table, None)
    if path is not None:
        spark = table.sparkSession.sparkContext
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove the tables that ``stored`` writes inside of this block when it ends.

    Yields a function that stores a table for longer: what leaves the block
    must not read a removed one.
    """
    outer, tables = _passing.get(), []

    def lasting(df: DataFrame, name: str) -> DataFrame:
        _passing.set(outer)
        try:
            return stored(df, name)
        finally:
            _passing.set(tables)

    _passing.set(tables)
    try:
        yield lasting
    finally:
        _passing.set(outer)
        for table in tables:
            _remove(table)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def unit_random(*parts: Column) -> Column:
    """A number in [0, 1) that depends on nothing but ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def join_null_safe(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on one column of the same name, null matching null."""
    other = free_name(left, f"{key}_of_right")
    return left.join(right.withColumnRenamed(key, other), F.col(key).eqNullSafe(F.col(other))).drop(other)
