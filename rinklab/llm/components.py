"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklab.llm.texts import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a bigint, b bigint)``; a component is named by its smallest node.

    Each round takes the smallest label among the neighbours and then the label's own label, which
    halves long paths. Every round is written out, so that lost executors cost one round at most.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "graph-edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    labels = stored(labels, "graph-labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("component", "near").alias("label"), F.col("component").alias("old"))
        own = nearer.select(F.col("node").alias("of"), F.col("label").alias("component"))
        following = stored(nearer.join(own, F.col("label") == F.col("of")).select("node", "component", "old"), "graph-labels")
        labels = following.select("node", "component")
        if following.where("component != old").isEmpty():
            return labels
