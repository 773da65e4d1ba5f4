"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and ``label``.  Every round takes
    the smallest label among a node's neighbours and then the label of that label, so chains shorten
    by half per round.  Each round is a written table; only a yes-or-no answer reaches the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.where(F.col("a") != F.col("b")).distinct(), "links")
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels"
    )
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("step")
        )
        jump = labels.select(F.col("node").alias("step"), F.col("label").alias("far"))
        moved = stored(
            lower.join(jump, "step").select("node", "old", F.least("step", "far").alias("label")), "labels"
        )
        labels = moved.select("node", "label")
        if moved.where(F.col("old") != F.col("label")).isEmpty():
            return labels
