"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.runtime import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (``u``, ``v``) with ``least``, the smallest of ``u`` and its neighbours."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``u`` and ``component``, the smallest id that links lead to, for all ids but the smallest.

    ``links`` has columns ``u`` and ``v``.  Each round first ties the larger
    neighbours of every id to its smallest neighbour, then the smaller ones (the
    alternating star method); the links become one star for each component after
    a few rounds, and never more than there were.
    """
    links = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        tied = _to_smallest(large.distinct())
        small = tied.select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v")
        small = small.unionByName(tied.select("u", F.col("least").alias("v")))
        links = stored(small.distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.withColumnRenamed("v", "component")
        before = state
