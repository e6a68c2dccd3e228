"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoption_mart.session import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``src``, ``dst``) with the smallest node it reaches.

    Returns ``node``, ``component``, one row per node. Edges have no
    direction; edges with a null end are ignored.

    Each round a node takes the smallest label around it, hands that label
    on to the node it was labelled with, and then follows its label's own
    label. Paths halve every round, so even a long chain takes a number of
    rounds that grows with the logarithm of its length. All steps are joins
    and minima, which pre-aggregate and split at nodes with many edges.
    """
    both = edges.select(F.col("src").alias("node"), F.col("dst").alias("near")).dropna()
    links = both.unionByName(both.select(F.col("near").alias("node"), F.col("node").alias("near")))
    links = links.unionByName(links.select("node", F.col("node").alias("near")))
    links = store(links.distinct(), "component-links")
    labels = store(links.groupBy("node").agg(F.min("near").alias("component")), "component-labels")
    while True:
        lowest = (links.join(labels.select(F.col("node").alias("near"), "component"), "near")
                  .groupBy("node").agg(F.min("component").alias("low")))
        told = labels.join(lowest, "node").select(F.explode(F.array(
            F.struct("node", "low", F.col("component").alias("was")),
            F.struct(F.col("component").alias("node"), "low", F.lit(None).alias("was")))).alias("told"))
        hooked = (told.select("told.*").groupBy("node")
                  .agg(F.min("low").alias("low"), F.max("was").alias("was")))
        target = hooked.select(F.col("node").alias("low"), F.col("low").alias("component"))
        labels = store(hooked.join(target, "low").select("node", "component", "was"), "component-labels")
        if labels.where("component <> was").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
