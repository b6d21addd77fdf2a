"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of the undirected links (a, b).

    Returns (node, component).  Every pass gives each node the smallest label among
    its neighbours, then follows that label to its own label, so long chains halve
    with each pass.  Passes end when no label changes.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        best = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("was"), F.least("component", "near").alias("best"))
        target = labels.select(F.col("node").alias("best"), F.col("component").alias("further"))
        step = staged(best.join(target, "best").select("node", "was", F.least("best", "further").alias("component")), "labels")
        labels = step.select("node", "component")
        if step.filter("was != component").isEmpty():
            return labels
