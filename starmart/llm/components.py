"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import materialize


def _stars(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, are linked to its smallest."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.filter("a <> b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    joined = large.join(least, "a")
    small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        joined.select("a", F.col("m").alias("b"))
    )
    return small.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns a, b of one type, not null).

    Returns node and component, the smallest node reachable. Rounds repeat until each node is linked
    to its component's smallest node and nothing else; their number grows with the logarithm of the
    nodes. A node with very many links only adds rows, which combine before they are exchanged.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(links.filter("a <> b").distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
        links = materialize(_stars(links), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
