"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlnote.llm.tables import stored


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it,
    then the smaller ones, which keeps nodes connected and shortens paths.

    The joins are merged: stored links take a few bytes each, so Spark would judge
    the table of nodes small and gather it on the driver, where it is many times larger.
    The smallest neighbours are stored first, since Spark spreads the many links of one
    node over several tasks only if both sides of a join come straight from a shuffle."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    smallest = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("to")), "smallest-neighbours")
    larger = both.filter("other > node").join(smallest.hint("merge"), "node").select(F.col("other").alias("node"), "to")
    larger = larger.filter("node != to").distinct()
    smallest = larger.groupBy("node").agg(F.min("to").alias("least"))
    joined = larger.join(smallest.hint("merge"), "node")
    return (joined.select(F.col("to").alias("a"), F.col("least").alias("b"))
            .union(joined.select("node", "least")).filter("a != b").distinct())


def components(links: DataFrame, name: str = "links") -> DataFrame:
    """Return ``node, component`` for every node of ``links`` (``a, b``) but the
    smallest of each component, which is its label.

    Each round is written to the shared checkpoint folder and the rounds end when
    the links no longer change; each node then points to its component's smallest.
    The number of rounds grows with the logarithm of the longest path.
    """
    def seal(rows: DataFrame):
        rows = stored(rows, name)
        return rows, tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, seen = seal(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while seen[0]:
        now, new = seal(_point_to_smallest(now))
        if new == seen:
            break
        seen = new
    return now.toDF("node", "component")
