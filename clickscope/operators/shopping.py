"""Orders, open carts and items viewed together.

All three read clean events: bots are gone, so a visitor has at most
``bot_thresh`` rows on any day.  That bounds the windows per visitor and the
pairs of items within one session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.catalog import property_intervals
from clickscope.operators.cleaning import CLEAN_ROWS_SQL
from clickscope.operators.features import DEFAULT_SESSION_GAP_S
from clickscope.runtime import stored

PRICE_PROPERTY = "790"
#: A price as logged: ``n12500.000`` is 12500.
PRICE_PATTERN = r"\An[0-9]+(\.[0-9]+)?\z"
RELATED_ITEMS = 10


def price_of(value: Column) -> Column:
    """The number in a logged price, or null if it isn't one."""
    text = F.trim(value)
    return F.when(text.rlike(PRICE_PATTERN), F.substring(text, 2, F.length(text)).try_cast("double"))


def order_values(clean: DataFrame, props: DataFrame) -> DataFrame:
    """One row per order, valued at the item prices valid at the time.

    A line has no price when its item or time is null, or when the item's
    latest price row by then is missing or malformed.
    """
    lines = clean.where((F.col("event") == "transaction") & F.col("transactionid").isNotNull()).select(
        "transactionid", "visitorid", "itemid", "timestamp", F.unix_millis("timestamp").alias("t")
    )
    prices = property_intervals(props, PRICE_PROPERTY).select(
        F.col("itemid").alias("priced_item"), "valid_from", "valid_to", price_of(F.col("value")).alias("price")
    )
    valid = (
        (F.col("itemid") == F.col("priced_item"))
        & (F.col("t") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("t") < F.col("valid_to")))
    )
    return lines.join(prices, valid, "left").groupBy("transactionid").agg(
        F.min("visitorid").alias("visitorid"),
        F.min("timestamp").alias("ordered_at"),
        F.count("*").alias("lines"),
        F.count_distinct("itemid").alias("items"),
        F.count("price").alias("priced_lines"),
        F.sum("price").alias("order_value"),
    )


def abandoned_carts(clean: DataFrame) -> DataFrame:
    """Items in each visitor's cart that the visitor has not bought since.

    A cart row is open when no purchase of the same item has the same time or
    a later one.  Both windows and the aggregate share one shuffle by visitor.
    """
    visitor, item = Window.partitionBy("visitorid"), Window.partitionBy("visitorid", "itemid")
    rows = clean.where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.select("visitorid", "itemid", "event", "timestamp", F.max("timestamp").over(visitor).alias("active"))
    rows = rows.where(F.col("itemid").isNotNull() & F.col("event").isin("addtocart", "transaction"))
    bought = F.max(F.when(F.col("event") == "transaction", F.col("timestamp"))).over(item)
    carts = rows.withColumn("bought", bought).where(
        (F.col("event") == "addtocart") & (F.col("bought").isNull() | (F.col("timestamp") > F.col("bought")))
    )
    return carts.groupBy("visitorid", "itemid").agg(
        F.count("*").alias("carts"),
        F.min("timestamp").alias("first_cart_at"),
        F.max("timestamp").alias("last_cart_at"),
        F.max("active").alias("last_active_at"),
    )


def session_views(clean: DataFrame, gap_seconds: int = DEFAULT_SESSION_GAP_S) -> DataFrame:
    """The distinct items viewed in each session: ``visitorid``, ``session``, ``itemid``."""
    by_time = Window.partitionBy("visitorid").orderBy("t")
    rows = clean.where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.select("visitorid", "itemid", "event", F.unix_millis("timestamp").alias("t"))
    opens = (F.col("t") - F.lag("t").over(by_time) > gap_seconds * 1000).cast("int")
    rows = rows.withColumn("opens", F.coalesce(opens, F.lit(1)))
    rows = rows.withColumn("session", F.sum("opens").over(by_time))
    viewed = (F.col("event") == "view") & F.col("itemid").isNotNull()
    return rows.where(viewed).select("visitorid", "session", "itemid").distinct()


def related_items(clean: DataFrame, most: int = RELATED_ITEMS, gap_seconds: int = DEFAULT_SESSION_GAP_S) -> DataFrame:
    """For each item, the ``most`` items viewed in the same session most often.

    Each pair is counted once, the smaller item first, and then listed for both.
    """
    views = stored(session_views(clean, gap_seconds), "session-views")
    other = views.withColumnRenamed("itemid", "other")
    pairs = views.join(other, ["visitorid", "session"]).where("itemid < other")
    pairs = pairs.groupBy("itemid", "other").agg(F.count("*").alias("sessions"))
    listing = lambda item, related: F.struct(F.col(item).alias("itemid"), F.col(related).alias("related_itemid"))
    both = F.array(listing("itemid", "other"), listing("other", "itemid"))
    listed = pairs.select(F.inline(both), "sessions")
    order = Window.partitionBy("itemid").orderBy(F.desc("sessions"), "related_itemid")
    top = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = views.groupBy("itemid").agg(F.count("*").alias("viewed"))
    return top.join(totals, "itemid").select(
        "itemid", "rank", "related_itemid", "sessions", (F.col("sessions") / F.col("viewed")).alias("share")
    )


# Reference SQL (DuckDB) over the raw tables.

ORDER_VALUES_SQL = CLEAN_ROWS_SQL + """,
lines AS (
  SELECT row_number() OVER () AS line, * FROM clean WHERE event = 'transaction' AND transactionid IS NOT NULL),
priced AS (
  SELECT line, arg_max(coalesce(trim(value), ''), (p.timestamp, value IS NOT NULL, coalesce(value, ''))) AS value
  FROM lines l JOIN item_properties p ON p.itemid = l.itemid AND p.property = '790' AND p.timestamp <= l.timestamp
  GROUP BY line),
valued AS (
  SELECT l.*, CASE WHEN regexp_full_match(value, 'n[0-9]+([.][0-9]+)?') THEN TRY_CAST(value[2:] AS DOUBLE) END AS price
  FROM lines l LEFT JOIN priced USING (line))
SELECT transactionid, min(visitorid) AS visitorid, epoch_ms(min(timestamp)) AS ordered_at,
  count(*) AS lines, count(DISTINCT itemid) AS items, count(price) AS priced_lines, sum(price) AS order_value
FROM valued GROUP BY transactionid
"""

ABANDONED_CARTS_SQL = CLEAN_ROWS_SQL + """,
timed AS (SELECT * FROM clean WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL),
active AS (SELECT visitorid, max(timestamp) AS t FROM timed GROUP BY visitorid)
SELECT c.visitorid, c.itemid, count(*) AS carts, epoch_ms(min(c.timestamp)) AS first_cart_at,
  epoch_ms(max(c.timestamp)) AS last_cart_at, epoch_ms(any_value(a.t)) AS last_active_at
FROM timed c JOIN active a USING (visitorid)
WHERE c.event = 'addtocart' AND c.itemid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM timed b WHERE b.event = 'transaction' AND b.visitorid = c.visitorid
    AND b.itemid = c.itemid AND b.timestamp >= c.timestamp)
GROUP BY c.visitorid, c.itemid
"""

RELATED_ITEMS_SQL = CLEAN_ROWS_SQL + """,
gaps AS (
  SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY visitorid ORDER BY timestamp) AS gap
  FROM clean WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN gap <= 1800000 THEN 0 ELSE 1 END) OVER (PARTITION BY visitorid ORDER BY timestamp) AS session
  FROM gaps),
views AS (SELECT DISTINCT visitorid, session, itemid FROM numbered WHERE event = 'view' AND itemid IS NOT NULL),
totals AS (SELECT itemid, count(*) AS viewed FROM views GROUP BY itemid),
pairs AS (
  SELECT a.itemid, b.itemid AS related_itemid, count(*) AS sessions
  FROM views a JOIN views b ON a.visitorid = b.visitorid AND a.session = b.session AND a.itemid <> b.itemid
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY sessions DESC, related_itemid) AS rank FROM pairs)
SELECT itemid, CAST(rank AS INTEGER) AS rank, related_itemid, sessions, sessions / viewed AS share
FROM ranked JOIN totals USING (itemid) WHERE rank <= 10
"""
