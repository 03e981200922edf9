"""Per-visitor behaviour features and the purchase label.

Input is the clean event table (``timestamp`` a UTC timestamp, ``date``).
One row per non-null visitor: 26 features, then ``purchased``.

Plan shape: the clean rows are shuffled once by ``visitorid``; the windows that
mark each visitor's new days, sessions and items and the aggregate by visitor all
run on that partitioning.  Bots are already removed, so no visitor has more than
``bot_thresh`` timed rows per day and the window partitions stay bounded.
The recency anchor is a scalar subquery, evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.timecols import DAY_MS, floor_div, ms_to_hour, ms_to_weekday

DEFAULT_SESSION_GAP_S = 1800

# The 26 behaviour features, in table order.
FEATURE_COLUMNS = [
    "total_views",
    "total_carts",
    "total_trans",
    "total_events",
    "unique_items",
    "item_diversity",
    "recency_days",
    "span_days",
    "avg_hour",
    "hour_std",
    "avg_weekday",
    "weekend_ratio",
    "session_count",
    "avg_gap_min",
    "active_days",
    "events_per_active_day",
    "return_visitor",
    "max_funnel_depth",
    "repeat_item_views",
    "v2c",
    "c2p",
    "events_per_session",
    "items_per_session",
    "cart_rate",
    "trans_rate",
    "cart_abandon_rate",
]
# Columns that encode the label directly; they are not model inputs.
LEAKY_COLUMNS = ["total_trans", "c2p", "trans_rate"]
MODEL_INPUTS = [c for c in FEATURE_COLUMNS if c not in LEAKY_COLUMNS]

_INT_FEATURES = {"return_visitor", "max_funnel_depth"}
_LONG_FEATURES = {
    "total_views",
    "total_carts",
    "total_trans",
    "total_events",
    "unique_items",
    "recency_days",
    "span_days",
    "session_count",
    "active_days",
    "repeat_item_views",
}


def feature_type(name: str) -> str:
    if name in _INT_FEATURES:
        return "int"
    if name in _LONG_FEATURES:
        return "bigint"
    return "double"


def funnel_step(event: Column) -> Column:
    """view = 1, addtocart = 2, transaction = 3; null for any other value."""
    return (
        F.when(event == "view", 1)
        .when(event == "addtocart", 2)
        .when(event == "transaction", 3)
    )


def add_time_columns(clean: DataFrame) -> DataFrame:
    """Adds UTC ``hour``, ``weekday`` (Monday = 0), ``is_weekend`` and ``funnel``."""
    t = F.unix_millis("timestamp")
    return clean.withColumns(
        {
            "hour": ms_to_hour(t),
            "weekday": ms_to_weekday(t),
            "is_weekend": F.coalesce((ms_to_weekday(t) >= 5).cast("int"), F.lit(0)),
            "funnel": funnel_step(F.col("event")),
        }
    )


def _visitor_window():
    return Window.partitionBy("visitorid").orderBy(F.col("t").asc_nulls_last())


def sessionize(clean: DataFrame, gap_seconds: int = DEFAULT_SESSION_GAP_S) -> DataFrame:
    """Mark each visitor row with its predecessor's time, the gap and a session flag.

    Rows are ordered by time with null times last.  ``prev_timestamp`` is null
    for a visitor's first row and for null-time rows; ``gap_seconds`` has
    millisecond fractions; ``new_session`` is 1 when the gap is null or
    strictly above ``gap_seconds``.
    """
    rows = clean.where(F.col("visitorid").isNotNull()).withColumn("t", F.unix_millis("timestamp"))
    # Rows tied on time are ordered by their other columns, so the output is
    # deterministic: the first of a tie carries the gap, the rest get 0.
    ordered = Window.partitionBy("visitorid").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("t", "event", "itemid", "transactionid")]
    )
    prev_t = F.lag("t").over(ordered)
    out = rows.withColumn("prev_t", F.when(F.col("t").isNotNull(), prev_t))
    gap = (F.col("t") - F.col("prev_t")) / F.lit(1000.0)
    return out.select(
        "timestamp",
        "visitorid",
        "event",
        "itemid",
        "transactionid",
        F.timestamp_millis("prev_t").alias("prev_timestamp"),
        gap.alias("gap_seconds"),
        F.when(gap.isNull() | (gap > F.lit(float(gap_seconds))), 1).otherwise(0).alias("new_session"),
    )


def mark_rows(rows: DataFrame) -> DataFrame:
    """Rows (visitorid, itemid, event, t, date) with what each adds to its visitor's earlier rows.

    ``gap_ms`` is the time since the row before; ``new_day``, ``new_item`` and ``item_again``
    mark a day's first row, an item's first row and an item's second view.  So distinct days
    and items are counts of marks.  All steps share one exchange on visitorid, and each
    of the two orders of rows takes a single sort.
    """
    by_item = Window.partitionBy("visitorid", "itemid").orderBy(F.col("t").asc_nulls_last())
    so_far = by_item.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    view, known = F.col("event") == "view", F.col("itemid").isNotNull()
    last_day = F.lag("date").over(_visitor_window())
    marked = rows.withColumns({
        "gap_ms": F.col("t") - F.lag("t").over(_visitor_window()),
        "new_day": F.col("date").isNotNull() & ~F.col("date").eqNullSafe(last_day),
    })
    return marked.withColumns({
        "new_item": known & (F.row_number().over(by_item) == 1),
        "item_again": known & view & (F.count_if(view).over(so_far) == 2),
    })


def _base_aggregates(rows: DataFrame, gap_seconds: int) -> DataFrame:
    """Per-visitor base aggregates over rows (visitorid, itemid, event, t, date)."""
    hour = ms_to_hour("t")
    weekday = ms_to_weekday("t")
    return mark_rows(rows).groupBy("visitorid").agg(
        F.count_if(F.col("event") == "view").alias("n_views"),
        F.count_if(F.col("event") == "addtocart").alias("n_carts"),
        F.count_if(F.col("event") == "transaction").alias("n_trans"),
        F.count(F.lit(1)).alias("n_events"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.avg(hour).alias("avg_hour"),
        F.stddev_samp(hour).alias("hour_std"),
        F.avg(weekday).alias("avg_weekday"),
        F.count_if(weekday >= 5).alias("n_weekend"),
        F.count_if(F.col("gap_ms").isNull() | (F.col("gap_ms") > gap_seconds * 1000)).alias(
            "n_sessions"
        ),
        F.avg("gap_ms").alias("avg_gap_ms"),
        F.count_if("new_day").alias("active_days"),
        F.max(funnel_step(F.col("event"))).alias("max_funnel"),
        F.count_if("new_item").alias("unique_items"),
        F.count_if("item_again").alias("repeat_items"),
    )


def features_at(rows: DataFrame, cutoffs: int, session_gap_s: int = DEFAULT_SESSION_GAP_S) -> DataFrame:
    """Base aggregates of each visitor as they stood at numbered cut-offs, for :func:`feature_columns`.

    ``rows`` are those of :func:`mark_rows` with ``since``, the first cut-off after the
    row, and ``until``, the visitor's first cut-off without features (``cutoffs`` if there
    is none).  A result holds from the cut-off ``since`` until before ``until``.  The sums of
    the rows between two cut-offs add up to those of all earlier rows, so each row is
    read once however many cut-offs follow it.
    """
    hour, weekday = ms_to_hour("t"), ms_to_weekday("t")
    event, gap = F.col("event"), F.col("gap_ms")
    between = mark_rows(rows).groupBy("visitorid", "since").agg(
        F.min("until").alias("until"), F.min("t").alias("first_t"), F.max("t").alias("last_t"),
        F.max(funnel_step(event)).alias("max_funnel"), F.count("*").alias("n_events"),
        *[F.count_if(event == name).alias(n) for n, name in (("n_views", "view"), ("n_carts", "addtocart"), ("n_trans", "transaction"))],
        F.sum(hour).alias("hours"), F.sum(hour * hour).alias("hours2"), F.sum(weekday).alias("weekdays"),
        F.count_if(weekday >= 5).alias("n_weekend"), F.count_if(gap.isNull() | (gap > session_gap_s * 1000)).alias("n_sessions"),
        F.coalesce(F.sum("gap_ms"), F.lit(0)).alias("gaps"), F.count("gap_ms").alias("n_gaps"), F.count_if("new_day").alias("active_days"),
        F.count_if("new_item").alias("unique_items"), F.count_if("item_again").alias("repeat_items"),
    )
    ordered = Window.partitionBy("visitorid").orderBy("since")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = {"first_t": F.min, "last_t": F.max, "max_funnel": F.max}
    sums = [c for c in between.columns if c not in ("visitorid", "since", "until", *kept)]
    upto = between.select(
        "visitorid", "since", F.least("until", F.coalesce(F.lead("since").over(ordered), F.lit(cutoffs))).alias("until"),
        *[f(c).over(so_far).alias(c) for c, f in kept.items()], *[F.sum(c).over(so_far).alias(c) for c in sums],
    )
    n = F.col("n_events")
    return upto.where("since < until").withColumns({
        "avg_hour": F.col("hours") / n,
        "hour_std": F.sqrt(F.try_divide((n * F.col("hours2") - F.col("hours") * F.col("hours")).cast("double"), (n * (n - 1)).cast("double"))),
        "avg_weekday": F.col("weekdays") / n,
        "avg_gap_ms": F.try_divide(F.col("gaps").cast("double"), F.col("n_gaps").cast("double")),
    })


def feature_columns(anchor_ms: Column) -> dict[str, Column]:
    """The 26 features from base aggregates; missing values become 0."""

    def z(name):
        return F.coalesce(F.col(name), F.lit(0))

    views, carts, trans, events = z("n_views"), z("n_carts"), z("n_trans"), z("n_events")
    items, sessions, days = z("unique_items"), z("n_sessions"), z("active_days")
    one = F.lit(1.0)
    cols = {
        "total_views": views,
        "total_carts": carts,
        "total_trans": trans,
        "total_events": events,
        "unique_items": items,
        "item_diversity": items / (events + one),
        "recency_days": F.coalesce(floor_div(anchor_ms - F.col("last_t"), DAY_MS), F.lit(0)),
        "span_days": F.coalesce(floor_div(F.col("last_t") - F.col("first_t"), DAY_MS) + 1, F.lit(0)),
        "avg_hour": z("avg_hour"),
        "hour_std": z("hour_std"),
        "avg_weekday": z("avg_weekday"),
        "weekend_ratio": F.coalesce(F.try_divide(z("n_weekend"), events.cast("double")), F.lit(0.0)),
        "session_count": sessions,
        "avg_gap_min": F.coalesce(F.col("avg_gap_ms") / F.lit(60000.0), F.lit(0.0)),
        "active_days": days,
        "events_per_active_day": events / (days + one),
        "return_visitor": (days > 1).cast("int"),
        "max_funnel_depth": z("max_funnel"),
        "repeat_item_views": z("repeat_items"),
        "v2c": carts / (views + one),
        "c2p": trans / (carts + one),
        "events_per_session": events / (sessions + one),
        "items_per_session": items / (sessions + one),
        "cart_rate": carts / (events + one),
        "trans_rate": trans / (events + one),
        "cart_abandon_rate": F.greatest(carts - trans, F.lit(0)) / (carts + one),
    }
    return {k: v.cast(feature_type(k)) for k, v in cols.items()}


def _timed_rows(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("visitorid").isNotNull()).select(
        "visitorid", "itemid", "event", F.unix_millis("timestamp").alias("t"), "date"
    )


def _recency_anchor(clean: DataFrame) -> Column:
    """Latest time over all clean rows, null visitors included (scalar subquery)."""
    return clean.select(F.max(F.unix_millis("timestamp"))).scalar()


def user_features(
    clean: DataFrame,
    session_gap_s: int = DEFAULT_SESSION_GAP_S,
    anchor_ms: Column | None = None,
    keep_last_time: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """One row per non-null visitor: visitorid, the 26 features, purchased.

    ``anchor_ms`` overrides the recency anchor (by default the latest clean
    time, a scalar subquery); ``keep_last_time`` adds ``last_t``, the
    visitor's latest time in epoch ms, so recency can be moved later.
    ``tasks`` is the number of tasks that the visitors are dealt out to, which
    bounds the memory that sorting takes in each (see :func:`clickscope.runtime.tasks_for`).
    """
    rows = _timed_rows(clean)
    base = _base_aggregates(rows if tasks is None else rows.repartition(tasks, "visitorid"), session_gap_s)
    feats = feature_columns(_recency_anchor(clean) if anchor_ms is None else anchor_ms)
    extra = [F.col("last_t")] if keep_last_time else []
    return base.select(
        "visitorid",
        *[feats[c].alias(c) for c in FEATURE_COLUMNS],
        (F.col("n_trans") > 0).cast("int").alias("purchased"),
        *extra,
    )


def recency_from(anchor_ms: Column, last_t: Column) -> Column:
    """recency_days for a stored latest time and an anchor (0 when unknown)."""
    return F.coalesce(floor_div(anchor_ms - last_t, DAY_MS), F.lit(0)).cast("bigint")


def conversion_summary(features: DataFrame) -> DataFrame:
    """visitors, features (26), buyers and conversion_pct in one row."""
    return features.agg(
        F.count(F.lit(1)).cast("bigint").alias("visitors"),
        F.lit(len(FEATURE_COLUMNS)).cast("int").alias("features"),
        F.coalesce(F.sum("purchased"), F.lit(0)).cast("bigint").alias("buyers"),
        F.try_divide(F.sum("purchased") * F.lit(100.0), F.count(F.lit(1))).alias("conversion_pct"),
    )


def model_features(features: DataFrame) -> DataFrame:
    """visitorid, the 23 model inputs and purchased (leaky columns dropped)."""
    return features.select("visitorid", *MODEL_INPUTS, "purchased")


def leak_free_features(clean: DataFrame, session_gap_s: int = DEFAULT_SESSION_GAP_S) -> DataFrame:
    """The 23 model inputs built from each visitor's non-purchase rows only.

    Visitors and ``purchased`` are those of :func:`user_features`; a visitor
    with only purchase rows gets 0 in every input.  Recency is anchored at the
    latest clean time, purchases included.
    """
    rows = _timed_rows(clean)
    labels = rows.groupBy("visitorid").agg(
        F.max((F.col("event") == "transaction").cast("int")).alias("has_trans")
    )
    kept = rows.where(~F.col("event").eqNullSafe(F.lit("transaction")))
    base = labels.join(_base_aggregates(kept, session_gap_s), on="visitorid", how="left")
    feats = feature_columns(_recency_anchor(clean))
    return base.select(
        "visitorid",
        *[feats[c].alias(c) for c in MODEL_INPUTS],
        F.coalesce(F.col("has_trans"), F.lit(0)).cast("int").alias("purchased"),
    )


# Reference SQL (DuckDB) over the raw table ``shop_events`` (bot threshold 200).

_CLEAN_MS = """
WITH d AS (SELECT DISTINCT timestamp, visitorid, event, itemid, transactionid FROM shop_events),
daily AS (
  SELECT visitorid, floor(timestamp / 86400000.0) AS day, count(*) AS n
  FROM d WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
bots AS (SELECT DISTINCT visitorid FROM daily WHERE n > 200),
clean AS (
  SELECT * FROM d
  WHERE NOT EXISTS (SELECT 1 FROM bots WHERE bots.visitorid = d.visitorid))
"""


def _features_sql(row_filter: str) -> str:
    return _CLEAN_MS + f""",
anchor AS (SELECT max(timestamp) AS m FROM clean),
ev AS (
  SELECT visitorid, itemid, event, timestamp AS t,
         timestamp - lag(timestamp) OVER (
           PARTITION BY visitorid ORDER BY timestamp ASC NULLS LAST) AS gap
  FROM clean WHERE visitorid IS NOT NULL AND {row_filter}),
agg AS (
  SELECT visitorid,
    count(*) FILTER (WHERE event = 'view') AS v,
    count(*) FILTER (WHERE event = 'addtocart') AS c,
    count(*) FILTER (WHERE event = 'transaction') AS tr,
    count(*) AS n,
    min(t) AS first_t, max(t) AS last_t,
    avg((t // 3600000) % 24) AS avg_hour,
    stddev_samp((t // 3600000) % 24) AS hour_std,
    avg(((t // 86400000) + 3) % 7) AS avg_wd,
    count(*) FILTER (WHERE ((t // 86400000) + 3) % 7 >= 5) AS n_we,
    count(*) FILTER (WHERE gap IS NULL OR gap > 1800000) AS s,
    avg(gap) AS avg_gap,
    count(DISTINCT t // 86400000) AS days,
    max(CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END) AS f
  FROM ev GROUP BY visitorid),
items AS (
  SELECT visitorid, count(*) AS ui, count(*) FILTER (WHERE nv > 1) AS rep FROM (
    SELECT visitorid, itemid, count(*) FILTER (WHERE event = 'view') AS nv
    FROM ev WHERE itemid IS NOT NULL GROUP BY ALL) GROUP BY visitorid),
feat AS (
  SELECT a.visitorid, v, c, tr, n, coalesce(ui, 0) AS ui, coalesce(rep, 0) AS rep,
    first_t, last_t, avg_hour, hour_std, avg_wd, n_we, s, avg_gap, days, f
  FROM agg a LEFT JOIN items i ON a.visitorid = i.visitorid)
"""


def _feature_select(prefix: str) -> str:
    return f"""
  CAST(coalesce({prefix}v, 0) AS BIGINT) AS total_views,
  CAST(coalesce({prefix}c, 0) AS BIGINT) AS total_carts,
  CAST(coalesce({prefix}tr, 0) AS BIGINT) AS total_trans,
  CAST(coalesce({prefix}n, 0) AS BIGINT) AS total_events,
  CAST(coalesce({prefix}ui, 0) AS BIGINT) AS unique_items,
  coalesce({prefix}ui, 0) / (coalesce({prefix}n, 0) + 1.0) AS item_diversity,
  CAST(coalesce(((SELECT m FROM anchor) - {prefix}last_t) // 86400000, 0) AS BIGINT) AS recency_days,
  CAST(coalesce(({prefix}last_t - {prefix}first_t) // 86400000 + 1, 0) AS BIGINT) AS span_days,
  coalesce({prefix}avg_hour, 0) AS avg_hour,
  coalesce({prefix}hour_std, 0) AS hour_std,
  coalesce({prefix}avg_wd, 0) AS avg_weekday,
  coalesce({prefix}n_we / {prefix}n, 0) AS weekend_ratio,
  CAST(coalesce({prefix}s, 0) AS BIGINT) AS session_count,
  coalesce({prefix}avg_gap / 60000.0, 0) AS avg_gap_min,
  CAST(coalesce({prefix}days, 0) AS BIGINT) AS active_days,
  coalesce({prefix}n, 0) / (coalesce({prefix}days, 0) + 1.0) AS events_per_active_day,
  CAST(coalesce({prefix}days, 0) > 1 AS INTEGER) AS return_visitor,
  CAST(coalesce({prefix}f, 0) AS INTEGER) AS max_funnel_depth,
  CAST(coalesce({prefix}rep, 0) AS BIGINT) AS repeat_item_views,
  coalesce({prefix}c, 0) / (coalesce({prefix}v, 0) + 1.0) AS v2c,
  coalesce({prefix}tr, 0) / (coalesce({prefix}c, 0) + 1.0) AS c2p,
  coalesce({prefix}n, 0) / (coalesce({prefix}s, 0) + 1.0) AS events_per_session,
  coalesce({prefix}ui, 0) / (coalesce({prefix}s, 0) + 1.0) AS items_per_session,
  coalesce({prefix}c, 0) / (coalesce({prefix}n, 0) + 1.0) AS cart_rate,
  coalesce({prefix}tr, 0) / (coalesce({prefix}n, 0) + 1.0) AS trans_rate,
  greatest(coalesce({prefix}c, 0) - coalesce({prefix}tr, 0), 0) / (coalesce({prefix}c, 0) + 1.0)
    AS cart_abandon_rate"""


USER_FEATURES_SQL = (
    _features_sql("TRUE")
    + "SELECT visitorid,"
    + _feature_select("")
    + ",\n  CAST(tr > 0 AS INTEGER) AS purchased\nFROM feat"
)

_MODEL_INPUT_LIST = ", ".join(MODEL_INPUTS)

MODEL_FEATURES_SQL = (
    "WITH uf AS ("
    + USER_FEATURES_SQL
    + f")\nSELECT visitorid, {_MODEL_INPUT_LIST}, purchased FROM uf"
)

CONVERSION_SUMMARY_SQL = (
    "WITH uf AS ("
    + USER_FEATURES_SQL
    + """)
SELECT CAST(count(*) AS BIGINT) AS visitors, CAST(26 AS INTEGER) AS features,
       CAST(coalesce(sum(purchased), 0) AS BIGINT) AS buyers,
       100.0 * sum(purchased) / nullif(count(*), 0) AS conversion_pct
FROM uf"""
)

LEAK_FREE_FEATURES_SQL = (
    _features_sql("event IS DISTINCT FROM 'transaction'")
    + """,
lab AS (
  SELECT visitorid, max(CASE WHEN event = 'transaction' THEN 1 ELSE 0 END) AS purchased
  FROM clean WHERE visitorid IS NOT NULL GROUP BY visitorid),
x AS (SELECT lab.visitorid AS vid, lab.purchased AS lab_purchased, feat.* FROM lab
      LEFT JOIN feat ON lab.visitorid = feat.visitorid),
full_feat AS (SELECT vid AS visitorid, lab_purchased, """
    + _feature_select("")
    + f"""
  FROM x)
SELECT visitorid, {_MODEL_INPUT_LIST}, CAST(lab_purchased AS INTEGER) AS purchased FROM full_feat"""
)

TIME_COLUMNS_SQL = _CLEAN_MS + """
SELECT epoch_ms(timestamp) AS timestamp, visitorid, event, itemid, transactionid,
  CAST(epoch_ms(timestamp) AS DATE) AS date,
  CAST((timestamp // 3600000) % 24 AS INTEGER) AS hour,
  CAST(((timestamp // 86400000) + 3) % 7 AS INTEGER) AS weekday,
  CAST(coalesce(((timestamp // 86400000) + 3) % 7 >= 5, false) AS INTEGER) AS is_weekend,
  CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END AS funnel
FROM clean
"""

SESSIONIZE_SQL = _CLEAN_MS + """
SELECT epoch_ms(timestamp) AS timestamp, visitorid, event, itemid, transactionid,
  CASE WHEN timestamp IS NOT NULL THEN epoch_ms(prev_t) END AS prev_timestamp,
  (timestamp - prev_t) / 1000.0 AS gap_seconds,
  CASE WHEN (timestamp - prev_t) IS NULL OR (timestamp - prev_t) > 1800000 THEN 1 ELSE 0 END
    AS new_session
FROM (
  SELECT *, lag(timestamp) OVER (PARTITION BY visitorid ORDER BY timestamp ASC NULLS LAST,
    event ASC NULLS LAST, itemid ASC NULLS LAST, transactionid ASC NULLS LAST) AS prev_t
  FROM clean WHERE visitorid IS NOT NULL)
"""
