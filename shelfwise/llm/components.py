"""Connected components of a graph given by its links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved


def _closest(pairs: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included. Written, so that joins with it can split hot nodes."""
    return saved(pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "stars")


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b of one orderable type).

    ``component`` is the smallest node reachable. Links may repeat, in either direction; self-links and
    links with a NULL end count for nothing. Each pass hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour, until only stars round the smallest nodes are left. No node's
    neighbours are ever gathered in one row.
    """
    pairs = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "links")
    before = _fingerprint(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = saved(both.join(_closest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .distinct(), "large-stars")
        least = _closest(large)
        pairs = saved(large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "small-stars")
        after = _fingerprint(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
