"""Cleaning and auditing of the raw click log.

Order of work, as in the loading job: exact duplicates are removed first (all
columns compared, nulls equal), then bots -- visitors with more than
``bot_thresh`` remaining rows on one UTC day -- lose every row on every day.

Scale notes
-----------
* Deduplication shuffles on all columns, not on ``visitorid``: a crawler that
  owns a large share of the log would otherwise pile into one task.
* Daily counts aggregate partially on the map side before their shuffle, so
  the crawler's rows shrink to one row per (map task, day) first.
* The bot list is small in practice but not bounded by any promise, so the
  anti-join is left to adaptive execution: it becomes a broadcast join when
  the materialized bot list is under the broadcast threshold, and a
  skew-split sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.timecols import ms_to_date, ms_to_timestamp

RAW_COLUMNS = ["timestamp", "visitorid", "event", "itemid", "transactionid"]
DEFAULT_BOT_THRESH = 200


def dedup_events(events: DataFrame) -> DataFrame:
    """Keep one copy of every distinct row (all columns, nulls equal)."""
    return events.dropDuplicates()


def duplicate_audit(events: DataFrame) -> DataFrame:
    """Surplus exact copies in the raw log, counted before deduplication.

    One row: rows, distinct_rows, surplus_copies, duplicated_groups.
    """
    groups = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("surplus_copies"),
        F.count_if(F.col("copies") > 1).cast("bigint").alias("duplicated_groups"),
    )


def null_audit(df: DataFrame) -> DataFrame:
    """Null cells per column, one row per column in table order."""
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "nulls")


def event_type_counts(dedup: DataFrame) -> DataFrame:
    """Rows per exact, non-null event value, largest first, ties by name."""
    return (
        dedup.where(F.col("event").isNotNull())
        .groupBy("event")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
        .orderBy(F.desc("events"), F.asc("event"))
    )


def daily_activity(dedup: DataFrame) -> DataFrame:
    """Deduplicated rows per non-null visitor and UTC day (null day kept).

    ``dedup.timestamp`` is epoch milliseconds.
    """
    return (
        dedup.where(F.col("visitorid").isNotNull())
        .groupBy("visitorid", ms_to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def bot_users(dedup: DataFrame, bot_thresh: int = DEFAULT_BOT_THRESH) -> DataFrame:
    """Visitors with more than ``bot_thresh`` rows on at least one UTC day.

    Columns: visitorid, bot_days, max_daily_events, total_events (all the
    visitor's deduplicated rows, null-time rows included).
    """
    heavy = F.col("day").isNotNull() & (F.col("events") > bot_thresh)
    return (
        daily_activity(dedup)
        .groupBy("visitorid")
        .agg(
            F.count_if(heavy).cast("bigint").alias("bot_days"),
            F.max(F.when(F.col("day").isNotNull(), F.col("events"))).cast("bigint").alias(
                "max_daily_events"
            ),
            F.sum("events").cast("bigint").alias("total_events"),
        )
        .where(F.col("bot_days") > 0)
    )


def bot_visitor_ids(dedup: DataFrame, bot_thresh: int = DEFAULT_BOT_THRESH) -> DataFrame:
    """Distinct ids of bot visitors (see :func:`bot_users`).

    No condition here concerns a column of ``dedup`` alone, and the id can't be null.
    Otherwise the optimizer would filter the rows before their deduplication, which
    could then not be shared with the rows that the bots are removed from.
    """
    daily = dedup.groupBy("visitorid", ms_to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    known = F.col("visitorid").isNotNull() & F.col("day").isNotNull()
    heavy = daily.groupBy("visitorid").agg(F.max(F.when(known, F.col("events")).otherwise(0)).alias("most"))
    return heavy.where(F.col("most") > bot_thresh).select(F.coalesce("visitorid", F.lit(0)).alias("visitorid"))


def remove_bots(dedup: DataFrame, bot_ids: DataFrame) -> DataFrame:
    """Drop every row of the listed visitors; null-visitor rows are kept.

    Written as a flag join plus filter rather than an anti-join: the
    optimizer would push an anti-join below the deduplication, which then no
    longer shares its shuffle with the bot count and the raw log is
    shuffled twice.  This way both branches reuse one deduplication exchange.
    """
    flagged = dedup.join(bot_ids.withColumn("_bot", F.lit(True)), on="visitorid", how="left")
    return flagged.where(F.col("_bot").isNull()).select(*dedup.columns)


def type_events(df: DataFrame) -> DataFrame:
    """Epoch-ms ``timestamp`` to a UTC timestamp, plus its calendar ``date``."""
    others = [c for c in df.columns if c != "timestamp"]
    return df.select(
        ms_to_timestamp("timestamp").alias("timestamp"),
        *others,
        ms_to_date("timestamp").alias("date"),
    )


def clean_events(events: DataFrame, bot_thresh: int = DEFAULT_BOT_THRESH) -> DataFrame:
    """Deduplicated, bot-free events with a typed time and a UTC date.

    ``events`` is the raw log as read by :func:`clickscope.sources.read_events`
    (timestamp in epoch milliseconds).  Event text is kept unchanged.
    """
    dedup = dedup_events(events)
    return type_events(remove_bots(dedup, bot_visitor_ids(dedup, bot_thresh)))


def ingest_raw_events(events: DataFrame) -> DataFrame:
    """Every raw row, repeats and dirt kept, with a typed time and UTC date."""
    return type_events(events)


def event_summary(dedup: DataFrame, bot_thresh: int = DEFAULT_BOT_THRESH) -> DataFrame:
    """Headline numbers before and after bot removal, in one row.

    events, visitors, first_date, last_date, purchase_pct (share of rows whose
    event is exactly 'transaction'), clean_events, clean_visitors, bots.
    Built from one pre-aggregated row per visitor, so the global step reads
    one row per visitor instead of one per event.
    """
    per_visitor = dedup.groupBy("visitorid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event") == "transaction").alias("n_trans"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
    )
    flagged = per_visitor.join(
        bot_visitor_ids(dedup, bot_thresh).withColumn("is_bot", F.lit(True)),
        on="visitorid",
        how="left",
    )
    human = F.col("is_bot").isNull()
    return flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("events"),
        F.count("visitorid").cast("bigint").alias("visitors"),
        ms_to_date(F.min("first_ms")).alias("first_date"),
        ms_to_date(F.max("last_ms")).alias("last_date"),
        F.try_divide(F.sum("n_trans") * F.lit(100.0), F.sum("n")).alias("purchase_pct"),
        F.coalesce(F.sum(F.when(human, F.col("n"))), F.lit(0)).cast("bigint").alias("clean_events"),
        F.count(F.when(human, F.col("visitorid"))).cast("bigint").alias("clean_visitors"),
        F.count_if(F.col("is_bot").isNotNull()).cast("bigint").alias("bots"),
    )


# Reference SQL (DuckDB) over the raw table ``shop_events``.

DEDUP_EVENTS_SQL = """
SELECT DISTINCT timestamp, visitorid, event, itemid, transactionid FROM shop_events
"""

DUPLICATE_AUDIT_SQL = """
WITH g AS (
  SELECT timestamp, visitorid, event, itemid, transactionid, count(*) AS n
  FROM shop_events GROUP BY ALL)
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_copies,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_groups
FROM g
"""

NULL_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT timestamp, visitorid, event, itemid, transactionid FROM shop_events)
SELECT 'timestamp' AS column_name, CAST(count(*) - count(timestamp) AS BIGINT) AS nulls FROM d
UNION ALL SELECT 'visitorid', CAST(count(*) - count(visitorid) AS BIGINT) FROM d
UNION ALL SELECT 'event', CAST(count(*) - count(event) AS BIGINT) FROM d
UNION ALL SELECT 'itemid', CAST(count(*) - count(itemid) AS BIGINT) FROM d
UNION ALL SELECT 'transactionid', CAST(count(*) - count(transactionid) AS BIGINT) FROM d
"""

EVENT_TYPE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT timestamp, visitorid, event, itemid, transactionid FROM shop_events)
SELECT event, CAST(count(*) AS BIGINT) AS events FROM d WHERE event IS NOT NULL
GROUP BY event ORDER BY events DESC, event
"""

# Shared prefix: deduplicated rows and the bot list at threshold 200.
CLEAN_ROWS_SQL = """
WITH d AS (SELECT DISTINCT timestamp, visitorid, event, itemid, transactionid FROM shop_events),
daily AS (
  SELECT visitorid, floor(timestamp / 86400000.0) AS day, count(*) AS n
  FROM d WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
bots AS (SELECT DISTINCT visitorid FROM daily WHERE n > 200),
clean AS (
  SELECT * FROM d
  WHERE NOT EXISTS (SELECT 1 FROM bots WHERE bots.visitorid = d.visitorid))
"""

BOT_USERS_SQL = """
WITH d AS (SELECT DISTINCT timestamp, visitorid, event, itemid, transactionid FROM shop_events),
daily AS (
  SELECT visitorid, floor(timestamp / 86400000.0) AS day, count(*) AS n
  FROM d WHERE visitorid IS NOT NULL GROUP BY ALL)
SELECT visitorid,
       CAST(count(*) FILTER (WHERE day IS NOT NULL AND n > 200) AS BIGINT) AS bot_days,
       CAST(max(n) FILTER (WHERE day IS NOT NULL) AS BIGINT) AS max_daily_events,
       CAST(sum(n) AS BIGINT) AS total_events
FROM daily GROUP BY visitorid
HAVING count(*) FILTER (WHERE day IS NOT NULL AND n > 200) > 0
"""

CLEAN_EVENTS_SQL = CLEAN_ROWS_SQL + """
SELECT epoch_ms(timestamp) AS timestamp, visitorid, event, itemid, transactionid,
       CAST(epoch_ms(timestamp) AS DATE) AS date
FROM clean
"""

INGEST_RAW_EVENTS_SQL = """
SELECT epoch_ms(timestamp) AS timestamp, visitorid, event, itemid, transactionid,
       CAST(epoch_ms(timestamp) AS DATE) AS date
FROM shop_events
"""

EVENT_SUMMARY_SQL = CLEAN_ROWS_SQL + """
SELECT CAST((SELECT count(*) FROM d) AS BIGINT) AS events,
       CAST((SELECT count(DISTINCT visitorid) FROM d) AS BIGINT) AS visitors,
       (SELECT CAST(epoch_ms(min(timestamp)) AS DATE) FROM d) AS first_date,
       (SELECT CAST(epoch_ms(max(timestamp)) AS DATE) FROM d) AS last_date,
       (SELECT 100.0 * count(*) FILTER (WHERE event = 'transaction') / count(*) FROM d)
         AS purchase_pct,
       CAST((SELECT count(*) FROM clean) AS BIGINT) AS clean_events,
       CAST((SELECT count(DISTINCT visitorid) FROM clean) AS BIGINT) AS clean_visitors,
       CAST((SELECT count(*) FROM bots) AS BIGINT) AS bots
"""
