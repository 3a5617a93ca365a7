"""Linking student numbers that may belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import name_key
from tallyspark.session import checkpoint_dir


def student_identity_clusters(bills: DataFrame) -> DataFrame:
    """Connected components of student numbers linked through shared names.

    Label propagation on the bipartite graph of numbers and name keys: each
    round gives a name the smallest label of its numbers and a number the
    smallest label of its names, then lets every number take its label's
    label (a label is itself a number of the same cluster), which shortens
    long chains of shared names geometrically.  Rounds repeat until no
    label changes.  Every round is
    checkpointed to the shared checkpoint folder, so lineage stays short and
    a lost executor only repeats the current round.  A number with no named
    row is a cluster of its own.
    """
    checkpoint_dir(bills.sparkSession)
    ids = bills.filter(F.col("student_id").isNotNull()).select("student_id").distinct()
    edges = (
        bills.filter(F.col("student_id").isNotNull() & F.col("student_name").isNotNull())
        .select("student_id", name_key(F.col("student_name")).alias("name_key"))
        .distinct()
        .checkpoint()
    )
    labels = ids.select("student_id", F.col("student_id").alias("label")).checkpoint()
    while True:
        name_label = (
            edges.join(labels, "student_id").groupBy("name_key").agg(F.min("label").alias("_nl"))
        )
        reach = edges.join(name_label, "name_key").groupBy("student_id").agg(
            F.min("_nl").alias("_cand")
        )
        hop = labels.join(reach, "student_id", "left").select(
            "student_id",
            F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("_cand"), F.col("label"))).alias("label"),
        )
        jump = hop.select(F.col("student_id").alias("label"), F.col("label").alias("_jump"))
        new = (
            hop.join(jump, "label", "left")
            .select(
                "student_id",
                F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"),
                "_old",
            )
            .withColumn("_moved", F.col("label") < F.col("_old"))
            .drop("_old")
            .checkpoint()
        )
        moved = new.filter(F.col("_moved")).limit(1).count()
        labels = new.drop("_moved")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "student_id", F.col("label").alias("cluster_id"), "size"
    )
