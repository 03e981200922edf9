"""Shop activity reports over the clean events.

Distinct-visitor counts are computed by pre-aggregating to one row per
(group, visitor) first and counting those rows, instead of several
``count(distinct ...)`` in one aggregate (which Spark expands into one copy
of every row per distinct expression).  The pre-aggregate combines on the map
side, so a visitor or item with a huge share of rows never reaches a single
reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.timecols import (
    DAY_MS,
    floor_div,
    ms_to_hour,
    ms_to_monday,
    ms_to_weekday,
)
from clickscope.operators.features import DEFAULT_SESSION_GAP_S


def _event_counts():
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event") == "view").alias("v"),
        F.count_if(F.col("event") == "addtocart").alias("c"),
        F.count_if(F.col("event") == "transaction").alias("tr"),
    ]


def _rollup_visitors(per_visitor: DataFrame, keys: list[str]) -> DataFrame:
    return per_visitor.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count("visitorid").cast("bigint").alias("visitors"),
        F.sum("v").cast("bigint").alias("views"),
        F.sum("c").cast("bigint").alias("carts"),
        F.sum("tr").cast("bigint").alias("transactions"),
        F.count(F.when(F.col("tr") > 0, F.col("visitorid"))).cast("bigint").alias("buyers"),
    )


def daily_funnel(clean: DataFrame) -> DataFrame:
    """Per UTC date: events, visitors, views, carts, transactions, buyers, step rates."""
    per_visitor = (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy("date", "visitorid")
        .agg(*_event_counts())
    )
    out = _rollup_visitors(per_visitor, ["date"])
    return out.select(
        "date",
        "events",
        "visitors",
        "views",
        "carts",
        "transactions",
        "buyers",
        F.try_divide(F.col("carts").cast("double"), F.col("views")).alias("view_to_cart"),
        F.try_divide(F.col("transactions").cast("double"), F.col("carts")).alias("cart_to_purchase"),
    )


def item_funnel(clean: DataFrame) -> DataFrame:
    """Per item: views, carts, transactions, viewers, buyers, smoothed ratios."""
    per_visitor = (
        clean.where(F.col("itemid").isNotNull())
        .groupBy("itemid", "visitorid")
        .agg(*_event_counts())
    )
    out = per_visitor.groupBy("itemid").agg(
        F.sum("v").cast("bigint").alias("views"),
        F.sum("c").cast("bigint").alias("carts"),
        F.sum("tr").cast("bigint").alias("transactions"),
        F.count(F.when(F.col("v") > 0, F.col("visitorid"))).cast("bigint").alias("viewers"),
        F.count(F.when(F.col("tr") > 0, F.col("visitorid"))).cast("bigint").alias("buyers"),
    )
    one = F.lit(1.0)
    return out.withColumns(
        {
            "v2c": F.col("carts") / (F.col("views") + one),
            "conversion": F.col("transactions") / (F.col("views") + one),
        }
    )


def session_summary(clean: DataFrame, gap_seconds: int = DEFAULT_SESSION_GAP_S) -> DataFrame:
    """One row per visitor session of timed rows under the inactivity-gap rule.

    Null-time rows sort last and each opens its own session, so leaving them
    out changes no other session.  The session number is a running sum of
    the new-session flag over the same window, so numbering and the final
    aggregate reuse the single shuffle on visitorid.
    """
    rows = clean.where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "t", F.unix_millis("timestamp")
    )
    by_time = Window.partitionBy("visitorid").orderBy("t")
    gap = F.col("t") - F.lag("t").over(by_time)
    flagged = rows.withColumn(
        "new_session", F.when(gap.isNull() | (gap > gap_seconds * 1000), 1).otherwise(0)
    )
    numbered = flagged.withColumn(
        "session_no",
        F.sum("new_session").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    out = numbered.groupBy("visitorid", "session_no").agg(
        F.min("t").alias("start_t"),
        F.max("t").alias("end_t"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("event") == "view").cast("bigint").alias("views"),
        F.count_if(F.col("event") == "addtocart").cast("bigint").alias("carts"),
        F.count_if(F.col("event") == "transaction").cast("bigint").alias("transactions"),
        F.count_distinct("itemid").cast("bigint").alias("items"),
    )
    return out.select(
        "visitorid",
        F.timestamp_millis("start_t").alias("session_start"),
        F.timestamp_millis("end_t").alias("session_end"),
        ((F.col("end_t") - F.col("start_t")) / F.lit(1000.0)).alias("duration_seconds"),
        "events",
        "views",
        "carts",
        "transactions",
        "items",
    )


def hour_weekday_activity(clean: DataFrame) -> DataFrame:
    """Per UTC weekday (Monday = 0) and hour: events, visitors and funnel counts."""
    t = F.unix_millis("timestamp")
    per_visitor = (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy(ms_to_weekday(t).alias("weekday"), ms_to_hour(t).alias("hour"), "visitorid")
        .agg(*_event_counts())
    )
    out = _rollup_visitors(per_visitor, ["weekday", "hour"])
    return out.select("weekday", "hour", "events", "visitors", "views", "carts", "transactions")


def weekly_cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each weekly cohort of new visitors active in each later week.

    Weeks start Monday 00:00 UTC.  Rows are first reduced to distinct
    (visitor, week) pairs; the cohort week is the minimum over the visitor's
    pairs, taken with a window on that already small table.
    """
    weeks = (
        clean.where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull())
        .select("visitorid", ms_to_monday(F.unix_millis("timestamp")).alias("week_day"))
        .distinct()
    )
    with_cohort = weeks.withColumn(
        "cohort_day", F.min("week_day").over(Window.partitionBy("visitorid"))
    )
    counts = with_cohort.groupBy("cohort_day", "week_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("active")
    )
    sizes = counts.where(F.col("cohort_day") == F.col("week_day")).select(
        "cohort_day", F.col("active").alias("cohort_size")
    )
    return counts.join(sizes, on="cohort_day").select(
        F.date_from_unix_date(F.col("cohort_day").cast("int")).alias("cohort_week"),
        ((F.col("week_day") - F.col("cohort_day")) / 7).cast("int").alias("week_offset"),
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


# Reference SQL (DuckDB) over the raw table ``shop_events`` (bot threshold 200).

_CLEAN = """
WITH d AS (SELECT DISTINCT timestamp, visitorid, event, itemid, transactionid FROM shop_events),
daily AS (
  SELECT visitorid, floor(timestamp / 86400000.0) AS day, count(*) AS n
  FROM d WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
bots AS (SELECT DISTINCT visitorid FROM daily WHERE n > 200),
clean AS (
  SELECT * FROM d
  WHERE NOT EXISTS (SELECT 1 FROM bots WHERE bots.visitorid = d.visitorid))
"""

DAILY_FUNNEL_SQL = _CLEAN + """
SELECT CAST(epoch_ms(timestamp) AS DATE) AS date,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT visitorid) AS BIGINT) AS visitors,
  CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS carts,
  CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions,
  CAST(count(DISTINCT visitorid) FILTER (WHERE event = 'transaction') AS BIGINT) AS buyers,
  count(*) FILTER (WHERE event = 'addtocart')
    / nullif(count(*) FILTER (WHERE event = 'view'), 0) AS view_to_cart,
  count(*) FILTER (WHERE event = 'transaction')
    / nullif(count(*) FILTER (WHERE event = 'addtocart'), 0) AS cart_to_purchase
FROM clean WHERE timestamp IS NOT NULL GROUP BY 1
"""

ITEM_FUNNEL_SQL = _CLEAN + """
SELECT itemid,
  CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS carts,
  CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions,
  CAST(count(DISTINCT visitorid) FILTER (WHERE event = 'view') AS BIGINT) AS viewers,
  CAST(count(DISTINCT visitorid) FILTER (WHERE event = 'transaction') AS BIGINT) AS buyers,
  count(*) FILTER (WHERE event = 'addtocart') / (count(*) FILTER (WHERE event = 'view') + 1.0)
    AS v2c,
  count(*) FILTER (WHERE event = 'transaction') / (count(*) FILTER (WHERE event = 'view') + 1.0)
    AS conversion
FROM clean WHERE itemid IS NOT NULL GROUP BY itemid
"""

SESSION_SUMMARY_SQL = _CLEAN + """,
g AS (
  SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY visitorid ORDER BY timestamp) AS gap
  FROM clean WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000 THEN 1 ELSE 0 END) OVER (
    PARTITION BY visitorid ORDER BY timestamp
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno
  FROM g)
SELECT visitorid, epoch_ms(min(timestamp)) AS session_start, epoch_ms(max(timestamp)) AS session_end,
  (max(timestamp) - min(timestamp)) / 1000.0 AS duration_seconds,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS carts,
  CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions,
  CAST(count(DISTINCT itemid) AS BIGINT) AS items
FROM s GROUP BY visitorid, sno
"""

HOUR_WEEKDAY_ACTIVITY_SQL = _CLEAN + """
SELECT CAST(((timestamp // 86400000) + 3) % 7 AS INTEGER) AS weekday,
  CAST((timestamp // 3600000) % 24 AS INTEGER) AS hour,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT visitorid) AS BIGINT) AS visitors,
  CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS carts,
  CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions
FROM clean WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_COHORT_RETENTION_SQL = _CLEAN + """,
w AS (
  SELECT DISTINCT visitorid,
    (timestamp // 86400000) - (((timestamp // 86400000) + 3) % 7) AS wk
  FROM clean WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT visitorid, min(wk) AS cw FROM w GROUP BY visitorid),
a AS (SELECT c.cw, w.wk, count(*) AS active FROM w JOIN c USING (visitorid) GROUP BY ALL),
z AS (SELECT cw, active AS cohort_size FROM a WHERE wk = cw)
SELECT CAST(DATE '1970-01-01' + CAST(a.cw AS INTEGER) AS DATE) AS cohort_week,
  CAST((a.wk - a.cw) // 7 AS INTEGER) AS week_offset,
  CAST(z.cohort_size AS BIGINT) AS cohort_size, CAST(a.active AS BIGINT) AS active,
  a.active / z.cohort_size AS retention
FROM a JOIN z USING (cw)
"""
