"""How each bill stood after every export.

A bill's state in a workbook is what its rows there add up to.  The history
keeps one row for each change of that state, with the first workbook that
showed it and the first that showed another one, so arrears can be reported
as they stood after any past export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import sum0
from tallyspark.plans.bill_analytics import BILL_KEY
from tallyspark.rules import UNPAID_WORD
from tallyspark.sources.keyed import KeyedTable

STATE = ("total", "paid", "outstanding", "arrears")


def bill_states(bills: DataFrame) -> DataFrame:
    """One row per bill and workbook holding it, with the sums over its rows there; exact repeats count once."""
    owed = F.when(F.col("unpaid_flag") == UNPAID_WORD, F.col("outstanding"))
    sums = [sum0(c).alias(c) for c in ("total", "paid", "outstanding")]
    return bills.distinct().groupBy(*BILL_KEY, "src_file").agg(*sums, sum0(owed).alias("arrears"))


def bill_versions(states: DataFrame) -> DataFrame:
    """The versions of every bill: a row for each workbook whose state differs from the one before.

    A bill has one row per workbook by now, however often it is exported, so
    the windows stay small even for the bills without a name and number.
    """
    by_workbook = Window.partitionBy(*BILL_KEY).orderBy("src_file")
    state = F.struct(*STATE)
    changed = states.withColumn("before", F.lag(state).over(by_workbook)).filter(~F.col("before").eqNullSafe(state))
    return changed.select(
        *BILL_KEY,
        F.row_number().over(by_workbook).cast("long").alias("version"),
        F.col("src_file").alias("valid_from"),
        F.lead("src_file").over(by_workbook).alias("valid_to"),
        *STATE,
    )


def _latest_delivery(current: DataFrame, new: DataFrame) -> DataFrame:
    """States by bill and workbook; those of a workbook that is delivered again replace the earlier ones."""
    both = current.withColumn("turn", F.lit(0)).unionByName(new.withColumn("turn", F.lit(1)))
    latest = both.groupBy(*BILL_KEY, "src_file").agg(F.max_by(F.struct(*STATE), "turn").alias("state"))
    return latest.select(*BILL_KEY, "src_file", "state.*")


def record_bill_history(bills: DataFrame, folder: str) -> DataFrame:
    """Add the workbooks that ``bills`` holds to the history in ``folder`` and return the whole history.

    Keeps two tables there, ``bill_states`` and ``bill_state_history``, and
    rewrites only the buckets whose bills the workbooks hold.  A workbook
    newer than all others only ends latest versions and adds new ones; one
    that arrives late is put in its place.
    """
    spark = bills.sparkSession
    states = KeyedTable(spark, f"{folder}/bill_states", BILL_KEY).upsert(bill_states(bills), _latest_delivery)
    history = KeyedTable(spark, f"{folder}/bill_state_history", BILL_KEY)
    versions = bill_versions(states)
    history.upsert(versions, lambda current, new: new)
    return history.read(versions.schema)


def bills_as_of(history: DataFrame, workbook: str) -> DataFrame:
    """The versions that held once ``workbook`` had been exported, at most one for each bill."""
    ended = F.coalesce(F.col("valid_to") <= workbook, F.lit(False))
    return history.filter((F.col("valid_from") <= workbook) & ~ended)
