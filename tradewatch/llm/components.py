"""Connected components of a link table, entirely as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.sources.store import stored


def _larger_neighbours_to_smallest(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour (or itself)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_neighbours_to_smallest(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b")))


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node; the root is its component's smallest node.

    ``links`` has two long columns, in any order and with repeats. The links
    are rewired towards the smallest node until they form stars, which takes
    about as many rounds as the logarithm of the longest chain. Every round is
    written to shared storage. Nothing but two totals reaches the driver. An
    empty link table gives an empty result; a link from a node to itself is
    ignored, and NULL ends are too.
    """
    a, b = links.columns
    current = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(),
        "links",
    )
    state = None
    while True:
        total = current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if total == state or total[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = total
        larger = _larger_neighbours_to_smallest(current).where("a != b").distinct()
        current = stored(_smaller_neighbours_to_smallest(larger).distinct(), "links")
