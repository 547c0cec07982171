"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches.

    ``links`` has the bigint columns ``a`` and ``b``; loops and rows with a null are
    ignored. Returns ``node`` and ``component`` for the nodes of at least one real
    link, an empty table if there is none.

    Each round hangs every node's larger neighbours on its smallest one, then every
    node's smaller neighbours likewise, until the links form stars. Rounds grow with
    the logarithm of the longest chain. Every step is a small aggregate joined back,
    so a node with very many links is split by adaptive skew handling.
    """
    down = _downward(links.select("a", "b"))
    down = stored(down, "links")
    before = None
    while True:
        state = down.agg(F.count("*"), F.sum("b"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
        least = least.select("hub", F.least("hub", "least").alias("least"))
        large = both.where("b > a").join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.where("a != b").union(least.select("hub", "least"))
        down = stored(_downward(small), "links")
    found = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(down.select("b", "b").distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
