"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored


HUB_SHARE = 1_000  # a node with more than one in so many links is a hub; there can be at most twice as many hubs


def _with_least(links: DataFrame, hub_links: float) -> DataFrame:
    """Directed links ``a``, ``b`` with ``least``, the smaller of ``a`` and its least neighbour.

    Hubs are few, so their rows are broadcast and their links spread over all tasks;
    only the links of other nodes are gathered by node.
    """
    nearest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("near"), F.count("*").alias("links"))
    hubs = nearest.where(F.col("links") > hub_links).select("a", F.col("near").alias("hub_near"))
    spread = F.when(F.col("hub_near").isNull(), 0).otherwise(F.pmod(F.xxhash64("b"), F.lit(1 << 20)) + 1)
    others = nearest.where(F.col("links") <= hub_links).select("a", "near", F.lit(0).cast("long").alias("spread"))
    return (
        links.join(F.broadcast(hubs), "a", "left")
        .withColumn("spread", spread)
        .join(others, ["a", "spread"], "left")
        .select("a", "b", F.coalesce("hub_near", "near").alias("least"))
    )


def _large_star(links: DataFrame, hub_links: float) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both, hub_links).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame, hub_links: float) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    moved = _with_least(down, hub_links)
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(moved.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it is linked to, over any number of links).

    ``links`` has two columns of one orderable type.  Null ends and links of a node to
    itself are ignored; nodes without links to others are not returned.

    Each round hangs every node on a smaller neighbour, first of its larger
    neighbours and then of its smaller ones, until only stars are left: a
    number of rounds that grows with the logarithm of the graph's width.  Links are
    kept in the shared folder between rounds.
    """
    a, b = links.columns
    links = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    hub_links, state = links.count() / HUB_SHARE, None
    while True:
        larger = stored(_large_star(links, hub_links).where("a != b").distinct(), "links")
        links = stored(_small_star(larger, hub_links).where("a != b").distinct(), "links")
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
