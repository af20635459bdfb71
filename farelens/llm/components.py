"""Connected components of a link table, by contracting stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.session import settled


_SALTS = 8


def _beside_lowest(links: DataFrame, lowest: DataFrame, node: str) -> DataFrame:
    """The links with ``low`` of their ``node``, null if it has none; a hub's links are spread over several tasks."""
    salted = links.withColumn("salt", F.pmod(F.xxhash64("a", "b"), F.lit(_SALTS)).cast("int"))
    spread = lowest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return salted.join(spread, [node, "salt"], "left").drop("salt")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), root being the component's smallest node.

    Each pass links a node's larger neighbours to its smallest one, then its smaller
    neighbours too, until nothing changes: a logarithmic number of passes. Links to
    oneself and repeated links are fine. Links stay spread over the cluster.
    """
    pairs = settled(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        lowest = pairs.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        large = _beside_lowest(pairs, lowest, "b").select("a", F.coalesce("low", "b").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = _beside_lowest(large, lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = settled(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
