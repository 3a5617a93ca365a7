"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every end of an edge ``a``, ``b``.

    Each round a node takes the smallest label among its neighbours and then
    its label's own label, which shortens long chains geometrically.  Every
    round is written to the shared folder.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct()
    both = stored(both.toDF("id", "near"), "edges")
    labels = stored(both.groupBy("id").agg(F.least("id", F.min("near")).alias("component")), "labels")
    while True:
        reached = both.join(labels.toDF("near", "reach"), "near").groupBy("id").agg(F.min("reach").alias("reach"))
        hop = labels.join(reached, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "reach").alias("hop")
        )
        jumped = hop.join(labels.toDF("hop", "jump"), "hop").select("id", "old", F.least("hop", "jump").alias("component"))
        new = stored(jumped, "labels")
        labels = new.select("id", "component")
        if new.filter("component < old").limit(1).count() == 0:
            return labels
