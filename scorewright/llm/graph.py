"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Each round gives a node the smallest label among its own, its neighbours' and that of
    the node its label names, so distances halve from round to round.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other")).select("node", F.least("node", "other").alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        named = labels.select(F.col("node").alias("at"), F.col("component").alias("next"))
        far = labels.join(named, F.col("component") == F.col("at")).select("node", F.col("next").alias("component"))
        lower = near.union(far).groupBy("node").agg(F.min("component").alias("lowest"))
        moved = materialize(labels.join(lower, "node").select("node", F.least("component", "lowest").alias("component"), (F.col("lowest") < F.col("component")).alias("moved")))
        labels = moved.select("node", "component")
        if moved.filter("moved").isEmpty():
            return labels
