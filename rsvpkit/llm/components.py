"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpkit.llm.storage import saved


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest of itself and its ``b``, combined before the shuffle."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """The component of every node in links between long columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the smallest node reachable.  Each pass
    hangs every node's larger neighbours, then its smaller ones, on the
    smallest node it knows, until all components are stars.  The number of
    passes grows with the logarithm of the largest component.  Links stay in
    Spark; one checksum per pass reaches the driver.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = _smallest_neighbour(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        links = saved(smaller.unionByName(own).where("a != b").distinct(), "links")
