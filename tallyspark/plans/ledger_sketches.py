"""Cheap summaries of the ledger at scale: distinct counts and frequent parties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import month_text


def approx_distinct_payers(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct paying holders per unit and month.

    A HyperLogLog++ sketch per group is merged map-side, so no group's
    holders are ever collected in one place.  ``rsd`` is the relative
    standard deviation of the estimate.
    """
    rows = ledger.filter(
        (F.col("credit") > 0) & F.col("txn_date").isNotNull() & F.col("holder_name").isNotNull()
    )
    return rows.groupBy("unit", month_text(F.col("txn_date")).alias("month")).agg(
        F.approx_count_distinct("holder_name", rsd).alias("payers")
    )


def heavy_hitter_parties(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users and holders that appear in at least ``min_share`` of their role's rows.

    Counts per value are exact and computed with partial aggregation, which
    is as cheap as a sketch here and gives exact shares.
    """
    roles = ledger.select(
        F.explode(
            F.array(
                F.struct(F.lit("user").alias("role"), F.col("user_name").alias("value")),
                F.struct(F.lit("holder").alias("role"), F.col("holder_name").alias("value")),
            )
        ).alias("_r")
    ).select("_r.role", "_r.value")
    counts = roles.filter(F.col("value").isNotNull()).groupBy("role", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    totals = counts.groupBy("role").agg(F.sum("_n").alias("_total"))
    shares = counts.join(F.broadcast(totals), "role").select(
        "role", "value", (F.col("_n") / F.col("_total")).cast("double").alias("share")
    )
    return shares.filter(F.col("share") >= min_share)
