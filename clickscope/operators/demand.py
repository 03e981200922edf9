"""What item properties did to demand: missed events, price changes, dated history.

Item properties are few rows per item, so each event or day is matched with the state of
its item by an equality join on the item and a condition on time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.timecols import ms_to_date, ms_to_timestamp
from clickscope.operators.catalog import property_intervals
from clickscope.operators.cleaning import CLEAN_ROWS_SQL
from clickscope.operators.shopping import PRICE_PROPERTY, price_of

#: Days before and after a price change that are compared.
EFFECT_DAYS = 14


def missed_demand(clean: DataFrame, props: DataFrame) -> DataFrame:
    """Items that were viewed or put in a cart while unavailable, for restocking.

    ``lost_visitors`` are those who didn't buy the item at or after their first missed
    event.  Rows shrink to one per item and visitor before items are summed up.
    """
    closed = property_intervals(props, "available").where(F.trim("value") == "0")
    closed = closed.select(F.col("itemid").alias("item"), "valid_from", "valid_to")
    rows = clean.where(F.col("itemid").isNotNull() & F.col("timestamp").isNotNull() & F.col("event").isin("view", "addtocart", "transaction"))
    t, bought = F.unix_millis("timestamp"), F.col("event") == "transaction"
    inside = (t >= F.col("valid_from")) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    rows = rows.join(closed, (F.col("itemid") == F.col("item")) & inside & ~bought, "left")
    missed = F.col("item").isNotNull()
    by_visitor = rows.groupBy("itemid", "visitorid").agg(
        F.count_if(missed & (F.col("event") == "view")).alias("views"),
        F.count_if(missed & (F.col("event") == "addtocart")).alias("carts"),
        F.min(F.when(missed, F.col("timestamp"))).alias("first"),
        F.max(F.when(missed, F.col("timestamp"))).alias("last"),
        F.max(F.when(bought, F.col("timestamp"))).alias("bought"),
    )
    known = F.col("visitorid").isNotNull()
    return by_visitor.where("first IS NOT NULL").groupBy("itemid").agg(
        F.sum("views").alias("views"),
        F.sum("carts").alias("carts"),
        F.count_if(known).alias("visitors"),
        F.count_if(known & (F.col("bought").isNull() | (F.col("bought") < F.col("first")))).alias("lost_visitors"),
        F.max("last").alias("last_missed_at"),
    )


def price_change_effects(clean: DataFrame, props: DataFrame, days: int = EFFECT_DAYS) -> DataFrame:
    """Views, carts and purchases of an item in the ``days`` before and after each price change.

    A day's price is the last one logged on it; days without a readable price are
    skipped.  ``complete`` tells whether the clean events reach the end of the later period.
    """
    daily = props.where(F.col("property") == PRICE_PROPERTY).groupBy("itemid", ms_to_date("timestamp").alias("day"))
    prices = daily.agg(F.max(F.struct("timestamp", "value")).alias("last"))
    prices = prices.select("itemid", "day", price_of(F.col("last.value")).alias("price")).where("price IS NOT NULL")
    by_day = Window.partitionBy("itemid").orderBy("day")
    changes = prices.withColumn("old_price", F.lag("price").over(by_day)).where("price <> old_price")
    counts = clean.where("itemid IS NOT NULL AND date IS NOT NULL").groupBy(F.col("itemid").alias("item"), "date").agg(
        *(F.count_if(F.col("event") == event).alias(name) for event, name in _COUNTED.items())
    )
    near = (F.col("date") >= F.date_sub("day", days)) & (F.col("date") < F.date_add("day", days))
    joined = changes.join(counts, (F.col("itemid") == F.col("item")) & near, "left")
    before = F.col("date") < F.col("day")
    total = lambda name, when: F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0)).cast("long")
    latest = clean.select(F.max("date")).scalar()
    return joined.groupBy("itemid", "day", "old_price", "price").agg(
        *(total(name, before).alias(f"{name}_before") for name in _COUNTED.values()),
        *(total(name, ~before).alias(f"{name}_after") for name in _COUNTED.values()),
    ).select(
        "itemid", F.col("day").alias("changed_on"), "old_price", F.col("price").alias("new_price"),
        *(f"{name}_{side}" for side in ("before", "after") for name in _COUNTED.values()),
        F.coalesce(latest >= F.date_add("day", days - 1), F.lit(False)).alias("complete"),
    )


_COUNTED = {"view": "views", "addtocart": "carts", "transaction": "purchases"}


def property_history(props: DataFrame) -> DataFrame:
    """The dated versions of every item property: a new one starts where the value changes."""
    seen = props.groupBy("itemid", "property", "timestamp").agg(F.max("value").alias("value"))
    by_time = Window.partitionBy("itemid", "property").orderBy("timestamp")
    changed: Column = F.row_number().over(by_time).eqNullSafe(1) | ~F.col("value").eqNullSafe(F.lag("value").over(by_time))
    starts = seen.withColumn("starts", changed).where("starts")
    return starts.select(
        "itemid", "property", "value",
        ms_to_timestamp("timestamp").alias("valid_from"),
        ms_to_timestamp(F.lead("timestamp").over(by_time)).alias("valid_to"),
    )


def correct_history(history: DataFrame, known: DataFrame, new: DataFrame) -> DataFrame:
    """``history`` of the ``known`` snapshots, corrected by ``new`` ones, late or not.

    Only properties that ``new`` concerns are worked out again, from all of their
    snapshots: a late value may split a version, which then goes on after it.
    """
    touched = new.select("itemid", "property").distinct()
    again = known.unionByName(new).join(touched, ["itemid", "property"], "left_semi")
    return history.join(touched, ["itemid", "property"], "left_anti").unionByName(property_history(again))


# Reference SQL (DuckDB) over the raw tables.

MISSED_DEMAND_SQL = CLEAN_ROWS_SQL + """,
states AS (
  SELECT itemid, timestamp, max(value) AS value FROM item_properties WHERE property = 'available' GROUP BY ALL),
dated AS (SELECT * FROM clean WHERE itemid IS NOT NULL AND timestamp IS NOT NULL),
missed AS (
  SELECT c.* FROM dated c ASOF JOIN states s ON c.itemid = s.itemid AND c.timestamp >= s.timestamp
  WHERE c.event IN ('view', 'addtocart') AND trim(s.value) = '0'),
wanted AS (SELECT itemid, visitorid, min(timestamp) AS t FROM missed WHERE visitorid IS NOT NULL GROUP BY ALL),
bought AS (SELECT itemid, visitorid, max(timestamp) AS t FROM dated WHERE event = 'transaction' GROUP BY ALL),
people AS (
  SELECT w.itemid, count(*) AS visitors, count(*) FILTER (WHERE b.t IS NULL OR b.t < w.t) AS lost_visitors
  FROM wanted w LEFT JOIN bought b ON w.itemid = b.itemid AND w.visitorid = b.visitorid GROUP BY w.itemid)
SELECT m.itemid, count(*) FILTER (WHERE event = 'view') AS views, count(*) FILTER (WHERE event = 'addtocart') AS carts,
  coalesce(any_value(p.visitors), 0) AS visitors, coalesce(any_value(p.lost_visitors), 0) AS lost_visitors,
  epoch_ms(max(m.timestamp)) AS last_missed_at
FROM missed m LEFT JOIN people p USING (itemid) GROUP BY m.itemid
"""

PRICE_CHANGE_EFFECTS_SQL = CLEAN_ROWS_SQL + """,
logged AS (
  SELECT itemid, CAST(epoch_ms(timestamp) AS DATE) AS day,
    arg_max(coalesce(trim(value), ''), (timestamp, value IS NOT NULL, coalesce(value, ''))) AS value
  FROM item_properties WHERE property = '790' GROUP BY ALL),
prices AS (
  SELECT itemid, day, CASE WHEN regexp_full_match(value, 'n[0-9]+([.][0-9]+)?') THEN TRY_CAST(value[2:] AS DOUBLE) END AS price
  FROM logged WHERE price IS NOT NULL),
changes AS (
  SELECT *, lag(price) OVER (PARTITION BY itemid ORDER BY day) AS old_price FROM prices QUALIFY price <> old_price),
dated AS (SELECT *, CAST(epoch_ms(timestamp) AS DATE) AS date FROM clean WHERE timestamp IS NOT NULL)
SELECT c.itemid, c.day AS changed_on, c.old_price, c.price AS new_price,
  count(*) FILTER (WHERE event = 'view' AND date < day) AS views_before,
  count(*) FILTER (WHERE event = 'addtocart' AND date < day) AS carts_before,
  count(*) FILTER (WHERE event = 'transaction' AND date < day) AS purchases_before,
  count(*) FILTER (WHERE event = 'view' AND date >= day) AS views_after,
  count(*) FILTER (WHERE event = 'addtocart' AND date >= day) AS carts_after,
  count(*) FILTER (WHERE event = 'transaction' AND date >= day) AS purchases_after,
  (SELECT max(date) FROM dated) >= c.day + 13 AS complete
FROM changes c LEFT JOIN dated d ON d.itemid = c.itemid AND d.date BETWEEN c.day - 14 AND c.day + 13
GROUP BY ALL
"""

PROPERTY_HISTORY_SQL = """
WITH seen AS (SELECT itemid, property, timestamp, max(value) AS value FROM item_properties GROUP BY ALL),
starts AS (
  SELECT * FROM seen
  WINDOW w AS (PARTITION BY itemid, property ORDER BY timestamp)
  QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w)
SELECT itemid, property, value, epoch_ms(timestamp) AS valid_from,
  epoch_ms(lead(timestamp) OVER (PARTITION BY itemid, property ORDER BY timestamp)) AS valid_to
FROM starts
"""
