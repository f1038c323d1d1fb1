"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushtrail.operators.joins import join_groups
from pushtrail.session import fresh_dir

#: With so few links, the least neighbour of every node is broadcast.
BROADCAST_LINKS = 500_000


def _to_least(links: DataFrame, count: int) -> DataFrame:
    """Add to each of the ``count`` links (node, other) the least of the node and its others."""
    least = links.groupBy("node").agg(F.min("other").alias("least"), F.count(F.lit(1)).alias("degree"))
    least = least.withColumn("least", F.least("node", "least"))
    return join_groups(links, least, "node", "degree", count, count <= BROADCAST_LINKS)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node links its greater
    neighbours to the least node it knows, then every node links its smaller ones to
    it.  Both keep components whole, and a chain shrinks by a constant factor each
    time, so the number of steps grows with the logarithm of the longest chain.  A link
    from a node to itself, as every node without others needs, makes a component of one.
    """
    spark, before = links.sparkSession, None
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    while True:
        path = fresh_dir(spark, "components")
        edges.write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        count, state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both, 2 * count).where("other >= node").select(
            F.col("other").alias("node"), F.col("least").alias("other")
        )
        small = _to_least(large, 2 * count)
        edges = (
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")).distinct()
        )
    return edges.where("node > other").select("node", F.col("other").alias("component")).unionByName(
        edges.groupBy(F.col("other").alias("node")).agg(F.first("other").alias("component"))
    )
