"""Approximate counts for logs too large for exact distinct counts or sorts.

* ``approx_daily_visitors``: HyperLogLog++ (``approx_count_distinct``) per
  UTC day; sketches merge map-side, so memory per day is fixed.  Days with
  few visitors, where one collision is a large relative error, are counted
  exactly.
* ``approx_top_items``: frequent-item candidates from Spark's one-pass
  frequent-items summary (Karp et al.), whose per-task state is bounded by
  1 / support; only candidates are then counted, so the shuffle carries at
  most a few thousand keys instead of the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_VISITORS_RSD = 0.01
TOP_ITEMS_SUPPORT = 0.0005


def approx_daily_visitors(
    clean: DataFrame, rsd: float = DAILY_VISITORS_RSD, exact_below: int = 1000
) -> DataFrame:
    """Estimated distinct non-null visitors per UTC date.

    Days are first sketched with HyperLogLog++ (relative std error ``rsd``).
    A sketch can be off by one on a day with a handful of visitors, which is
    a large relative error, so days estimated under ``exact_below`` are
    counted exactly: they are few rows by definition, and the list of such
    days (at most one row per calendar day) is broadcast to select them.
    """
    timed = clean.where(F.col("timestamp").isNotNull())
    sketch = timed.groupBy("date").agg(
        F.approx_count_distinct("visitorid", rsd).cast("double").alias("estimate")
    )
    small = sketch.where(F.col("estimate") < exact_below).select("date")
    exact = (
        timed.join(F.broadcast(small), "date", "left_semi")
        .groupBy("date", "visitorid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("date")
        .agg(F.count("visitorid").cast("double").alias("exact"))
    )
    return sketch.join(exact, "date", "left").select(
        "date", F.coalesce(F.col("exact"), F.col("estimate")).alias("visitors_approx")
    )


def approx_top_items(clean: DataFrame, n: int = 100, support: float = TOP_ITEMS_SUPPORT) -> DataFrame:
    """The n most viewed items with their view counts, from frequent-item candidates.

    Every item with more than ``support`` of all views is a candidate, so
    when the n-th largest count is above that share the answer is the exact
    top n.  Otherwise the list is completed with the most viewed of the
    remaining items, counted by an ordinary grouped count.
    """
    views = clean.where((F.col("event") == "view") & F.col("itemid").isNotNull()).select("itemid")
    found = views.stat.freqItems(["itemid"], support).first()[0] or []
    spark = clean.sparkSession
    candidates = spark.createDataFrame([(int(i),) for i in found], "itemid bigint")
    # At most 1 / support candidate ids: a bounded broadcast.
    counted = (
        views.join(F.broadcast(candidates), "itemid", "left_semi")
        .groupBy("itemid")
        .agg(F.count(F.lit(1)).cast("bigint").alias("views_approx"))
    )
    top = counted.orderBy(F.desc("views_approx"), "itemid").limit(n)
    if top.count() >= n:
        return top
    rest = (
        views.join(F.broadcast(candidates), "itemid", "left_anti")
        .groupBy("itemid")
        .agg(F.count(F.lit(1)).cast("bigint").alias("views_approx"))
    )
    return top.unionByName(rest).orderBy(F.desc("views_approx"), "itemid").limit(n)
