"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both bigint).

    Each round joins every node with its smallest neighbour and goes on with
    the links between the joined nodes. Where node numbers are hashes, a round
    removes a constant share of the nodes, so chains take few rounds as well.
    """
    edges = staged(links.filter("a <> b").distinct(), "links")
    labels = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to")), "joined")
        if labels is None:
            labels = joined.select("node", F.col("to").alias("component"))
        else:
            step = joined.select(F.col("node").alias("component"), "to")
            labels = labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        ends = [joined.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b")]
        rest = edges.join(ends[0], "a").join(ends[1], "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        edges = staged(rest.filter("a <> b").distinct(), "links")
        if edges.isEmpty():
            return labels
        labels = staged(labels, "components")
