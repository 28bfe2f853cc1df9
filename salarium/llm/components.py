"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.workspace import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for the edges (a, b); a component is named by its smallest node.

    Each round every node takes the smallest name among its neighbours, and
    then the name of its name, so long chains shrink quickly.  Rounds are
    written to the checkpoint folder; neither edges nor names leave the
    executors.
    """
    both = checkpointed(edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).filter("a <> b").distinct())
    names = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            both.join(names, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        closer = names.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        step = checkpointed(closer)
        jump = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
        jumped = checkpointed(
            step.join(jump, "component", "left").select("node", "old", F.least("component", F.coalesce("next", "component")).alias("component"))
        )
        names = jumped.select("node", "component")
        if jumped.filter("component <> old").isEmpty():
            return names
