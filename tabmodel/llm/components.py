"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``edges`` has columns ``a`` and ``b``; the result has ``node`` and
    ``label``.  Each round takes the smallest label among a node's neighbours
    and then the label of that label, so chains shorten by more than half.
    Labels are written to the checkpoint folder after each round.
    """
    links = materialize(edges.where("a <> b").select("a", "b").union(
        edges.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("label"))
    while True:
        heard = (links.join(labels.withColumnRenamed("node", "b"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("low")))
        low = labels.join(heard, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "low").alias("via"))
        roots = labels.select(F.col("node").alias("via"), F.col("label").alias("root"))
        step = materialize(low.join(roots, "via").select(
            "node", "old", F.least("via", "root").alias("label")))
        labels = step.select("node", "label")
        if step.where("old <> label").isEmpty():
            return labels
