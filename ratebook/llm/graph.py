"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.session import materialize


def _stored(df: DataFrame) -> DataFrame:
    """``df``, whose columns are all numbers, materialised. Adding 0 makes them
    computed columns: what Spark knows about plain ones (which equal which, which
    are never NULL) passes through a checkpoint and would pile up round by round."""
    return materialize(df.select(*[(F.col(c) + F.lit(0)).alias(c) for c in df.columns]))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node of
    ``links`` (``a``, ``b``; either direction, repeats allowed).

    Labels start as the nodes themselves. Each round takes the least label
    offered over a link, then that label's own label, which halves long
    chains; it ends when a round changes nothing.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = _stored(both.distinct())
    labels = _stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        .select("node", F.least("node", "least").alias("component"))
    )
    while True:
        offers = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer"))
        )
        stepped = labels.join(offers, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "offer").alias("component")
        )
        jumps = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = _stored(
            stepped.join(jumps, "component", "left")
            .select("node", "old", F.least("component", "further").alias("component"))
        )
        labels = moved.select("node", "component")
        if not moved.where(F.col("old") != F.col("component")).limit(1).count():
            return labels
