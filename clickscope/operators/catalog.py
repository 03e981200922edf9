"""Item attributes over time and the category tree.

* ``item_latest_properties`` keeps the current value of every (item,
  property) from the weekly snapshot log; ``merge_latest_properties`` folds
  new snapshot rows into a stored table, replacing a value only with a later
  one.
* ``item_category_asof`` attaches to each event its item's category at the
  event time -- an as-of join, expressed as an equi-join on ``itemid`` with a
  validity-interval condition.  Each item has few category intervals, so the
  join compares an event with a handful of rows; a very popular item is a
  skewed join key, which adaptive execution splits across tasks.
* ``category_paths`` resolves the adjacency list level by level with joins;
  ``category_funnel`` and ``category_rollup`` aggregate events over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.timecols import ms_to_timestamp
from clickscope.runtime import materialize

CATEGORY_PROPERTY = "categoryid"


# ---------------------------------------------------------------- properties


def property_versions(props: DataFrame) -> DataFrame:
    """Distinct (itemid, property, timestamp, value) snapshot rows."""
    return props.select("itemid", "property", "timestamp", "value").dropDuplicates()


def latest_from_versions(versions: DataFrame) -> DataFrame:
    """The current-value table of distinct snapshot pairs."""
    latest = versions.groupBy("itemid", "property").agg(
        F.max(F.struct("timestamp", "value")).alias("latest"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )
    return latest.select(
        "itemid",
        "property",
        F.col("latest.value").alias("value"),
        ms_to_timestamp(F.col("latest.timestamp")).alias("updated_at"),
        "versions",
    )


def item_latest_properties(props: DataFrame) -> DataFrame:
    """Current value per (itemid, property) from the snapshot log.

    value: the row with the greatest timestamp, then the greatest value (null
    lowest); updated_at: that timestamp; versions: distinct (timestamp, value)
    pairs.  Repeats and arrival order change nothing.
    """
    return latest_from_versions(property_versions(props))


def combine_latest(tables: DataFrame) -> DataFrame:
    """One current-value table from the rows of several, made of different snapshot pairs.

    The value of the greatest timestamp stays, on a tie the greatest value, and versions add up.
    """
    latest = F.max(F.struct("updated_at", "value"))
    merged = tables.groupBy("itemid", "property").agg(latest.alias("latest"), F.sum("versions").alias("versions"))
    return merged.select("itemid", "property", "latest.value", "latest.updated_at", "versions")


def merge_latest_properties(stored: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Fold snapshot pairs not seen before into a stored current-value table.

    ``stored`` has the columns of :func:`item_latest_properties`; ``new_versions`` holds
    (itemid, property, timestamp, value) pairs that are new.
    """
    return combine_latest(stored.unionByName(latest_from_versions(new_versions)))


def property_intervals(props: DataFrame, name: str) -> DataFrame:
    """Each item's ``value`` of one property over [valid_from, valid_to).

    Rows at one timestamp resolve to the greatest value text; a null value
    still starts an interval.
    """
    values = (
        props.where(F.col("property") == name)
        .groupBy("itemid", "timestamp")
        .agg(F.max("value").alias("value"))
    )
    by_time = Window.partitionBy("itemid").orderBy("timestamp")
    return values.select(
        "itemid",
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(by_time).alias("valid_to"),
        "value",
    )


def category_intervals(props: DataFrame) -> DataFrame:
    """Validity intervals of each item's category: [valid_from, valid_to)."""
    category = F.expr("try_cast(trim(value) AS BIGINT)").alias("categoryid")
    return property_intervals(props, CATEGORY_PROPERTY).select("itemid", "valid_from", "valid_to", category)


def item_category_asof(clean: DataFrame, props: DataFrame) -> DataFrame:
    """Each clean event with its item's category at the event time.

    The category comes from the item's latest categoryid row at or before the
    event; null when there is none, when it is null or not a whole number, or
    when the event's itemid or timestamp is null.
    """
    ev = clean.select(
        "timestamp", "visitorid", "event", "itemid", "transactionid",
        F.unix_millis("timestamp").alias("_t"),
    )
    iv = category_intervals(props).withColumnRenamed("itemid", "_item")
    cond = (
        (F.col("itemid") == F.col("_item"))
        & (F.col("_t") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("_t") < F.col("valid_to")))
    )
    return ev.join(iv, on=cond, how="left").select(
        "timestamp", "visitorid", "event", "itemid", "transactionid", "categoryid"
    )


# ---------------------------------------------------------------- tree


def category_paths(
    tree: DataFrame, levels_per_check: int = 16, broadcast_max_rows: int = 100_000
) -> DataFrame:
    """Root, depth and root-to-category path of every listed category.

    The chain upward ends at a null parentid or at one that is not listed
    (then ``orphan`` is true).  Categories on or below a cycle get null root,
    depth and path.

    Each row walks up one level per join with the parent table; a walk that
    revisits a category has entered a cycle.  ``levels_per_check`` levels are
    planned at once; when the tree is within ``broadcast_max_rows`` (checked
    by a count) the parent table is broadcast, so all those levels run as
    one pipelined stage.  If any walk is still open afterwards, the state is
    checkpointed and the next batch of levels follows.
    """
    nodes = tree.select("categoryid", "parentid").dropDuplicates(["categoryid"])
    nodes = materialize(nodes)
    if nodes.count() <= broadcast_max_rows:
        nodes = F.broadcast(nodes)
    parent_of = nodes.select(
        F.col("categoryid").alias("_pid"), F.col("parentid").alias("_pparent")
    )
    listed = nodes.select(F.col("categoryid").alias("_lid"), F.lit(True).alias("_listed"))
    parent_listed = parent_of.join(listed, F.col("_pparent") == F.col("_lid"), "left").select(
        "_pid", "_pparent", F.coalesce(F.col("_listed"), F.lit(False)).alias("_plisted")
    )
    # State: the walk so far ends at ``top``; ``up`` is the listed parent of
    # ``top`` still to visit, null once the walk has ended.
    state = nodes.join(listed, nodes.parentid == listed._lid, "left").select(
        "categoryid",
        F.col("categoryid").alias("top"),
        F.when(F.col("_listed"), F.col("parentid")).alias("up"),
        (F.col("parentid").isNotNull() & F.col("_listed").isNull()).alias("orphan"),
        F.array(F.col("categoryid")).alias("path"),
        F.lit(False).alias("cycle"),
    )
    while True:
        for _ in range(levels_per_check):
            moving = F.col("up").isNotNull()
            looped = moving & F.array_contains(F.col("path"), F.col("up"))
            walk = moving & ~looped
            state = state.join(parent_listed, state.up == F.col("_pid"), "left").select(
                "categoryid",
                F.when(walk, F.col("up")).otherwise(F.col("top")).alias("top"),
                F.when(walk & F.col("_plisted"), F.col("_pparent")).alias("up"),
                F.when(walk, F.col("_pparent").isNotNull() & ~F.col("_plisted"))
                .otherwise(F.col("orphan"))
                .alias("orphan"),
                F.when(walk, F.concat(F.array(F.col("up")), F.col("path")))
                .otherwise(F.col("path"))
                .alias("path"),
                (F.col("cycle") | looped).alias("cycle"),
            )
        state = materialize(state)
        if state.where(F.col("up").isNotNull()).isEmpty():
            break
    return state.select(
        "categoryid",
        F.when(~F.col("cycle"), F.col("top")).cast("bigint").alias("root"),
        F.when(~F.col("cycle"), F.size("path") - 1).cast("int").alias("depth"),
        F.when(~F.col("cycle"), F.col("path")).cast("array<bigint>").alias("path"),
        (F.col("orphan") & ~F.col("cycle")).alias("orphan"),
    )


def category_funnel(asof_events: DataFrame, paths: DataFrame) -> DataFrame:
    """Views, carts, transactions, visitors and buyers per top-level category.

    ``root`` is null for events without a category, with an unlisted one, or
    with one on a cycle.  The category table is bounded by the tree, so the
    join is left to adaptive execution (a broadcast in practice).
    """
    roots = paths.select("categoryid", "root")
    per_visitor = (
        asof_events.join(roots, on="categoryid", how="left")
        .groupBy("root", "visitorid")
        .agg(
            F.count_if(F.col("event") == "view").alias("v"),
            F.count_if(F.col("event") == "addtocart").alias("c"),
            F.count_if(F.col("event") == "transaction").alias("tr"),
        )
    )
    return per_visitor.groupBy("root").agg(
        F.sum("v").cast("bigint").alias("views"),
        F.sum("c").cast("bigint").alias("carts"),
        F.sum("tr").cast("bigint").alias("transactions"),
        F.count("visitorid").cast("bigint").alias("visitors"),
        F.count(F.when(F.col("tr") > 0, F.col("visitorid"))).cast("bigint").alias("buyers"),
    )


def category_rollup(asof_events: DataFrame, paths: DataFrame) -> DataFrame:
    """Events per category, own and including all descendant categories.

    Events are first counted per category (a table no larger than the
    tree), then each count is added to every category on its path.
    """
    per_cat = (
        asof_events.where(F.col("categoryid").isNotNull())
        .groupBy("categoryid")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("event") == "view").alias("v"),
            F.count_if(F.col("event") == "addtocart").alias("c"),
            F.count_if(F.col("event") == "transaction").alias("tr"),
        )
    )
    resolved = paths.where(F.col("path").isNotNull()).select("categoryid", "path")
    spread = per_cat.join(resolved, on="categoryid").select(
        "categoryid", F.explode("path").alias("ancestor"), "n", "v", "c", "tr"
    )
    totals = spread.groupBy("ancestor").agg(
        F.sum(F.when(F.col("ancestor") == F.col("categoryid"), F.col("n"))).alias("own"),
        F.sum("v").alias("views"),
        F.sum("c").alias("carts"),
        F.sum("tr").alias("transactions"),
        F.sum("n").alias("events"),
    )
    listed = paths.select("categoryid")
    out = listed.join(totals, listed.categoryid == totals.ancestor, "left")

    def z(name):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return out.select(
        "categoryid",
        z("own").alias("own_events"),
        z("views").alias("views"),
        z("carts").alias("carts"),
        z("transactions").alias("transactions"),
        z("events").alias("events"),
    )


# Reference SQL (DuckDB) over ``shop_events``, ``item_properties`` and ``category_tree``.

ITEM_LATEST_PROPERTIES_SQL = """
WITH v AS (SELECT DISTINCT itemid, property, timestamp, value FROM item_properties),
r AS (
  SELECT *, row_number() OVER (PARTITION BY itemid, property
    ORDER BY timestamp DESC, value DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY itemid, property) AS versions
  FROM v)
SELECT itemid, property, value, epoch_ms(timestamp) AS updated_at,
  CAST(versions AS BIGINT) AS versions
FROM r WHERE rn = 1
"""

_CLEAN = """
WITH d AS (SELECT DISTINCT timestamp, visitorid, event, itemid, transactionid FROM shop_events),
daily AS (
  SELECT visitorid, floor(timestamp / 86400000.0) AS day, count(*) AS n
  FROM d WHERE visitorid IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
bots AS (SELECT DISTINCT visitorid FROM daily WHERE n > 200),
clean AS (
  SELECT * FROM d
  WHERE NOT EXISTS (SELECT 1 FROM bots WHERE bots.visitorid = d.visitorid)),
cat AS (
  SELECT itemid, timestamp, max(value) AS value
  FROM item_properties WHERE property = 'categoryid' GROUP BY itemid, timestamp),
ev_cat AS (
  SELECT e.*, (
    SELECT TRY_CAST(trim(c.value) AS BIGINT) FROM cat c
    WHERE c.itemid = e.itemid AND c.timestamp <= e.timestamp
    ORDER BY c.timestamp DESC LIMIT 1) AS categoryid
  FROM clean e)
"""

ITEM_CATEGORY_ASOF_SQL = _CLEAN + """
SELECT epoch_ms(timestamp) AS timestamp, visitorid, event, itemid, transactionid, categoryid
FROM ev_cat
"""

CATEGORY_PATHS_SQL = """
WITH RECURSIVE walk(categoryid, cur, path, orphan, steps) AS (
  SELECT categoryid, categoryid, [categoryid], false, 0 FROM category_tree
  UNION ALL
  SELECT w.categoryid, t.parentid, list_prepend(t.parentid, w.path),
         false, w.steps + 1
  FROM walk w JOIN category_tree t ON t.categoryid = w.cur
  WHERE t.parentid IS NOT NULL
    AND t.parentid IN (SELECT categoryid FROM category_tree)
    AND NOT list_contains(w.path, t.parentid)
),
ends AS (
  SELECT w.categoryid, w.cur, w.path, t.parentid AS p
  FROM walk w JOIN category_tree t ON t.categoryid = w.cur
  WHERE t.parentid IS NULL OR t.parentid NOT IN (SELECT categoryid FROM category_tree))
SELECT c.categoryid, e.cur AS root, CAST(len(e.path) - 1 AS INTEGER) AS depth,
  e.path AS path, coalesce(e.p IS NOT NULL, false) AS orphan
FROM category_tree c LEFT JOIN ends e ON e.categoryid = c.categoryid
"""

CATEGORY_FUNNEL_SQL = _CLEAN + """,
paths AS (""" + CATEGORY_PATHS_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1) + """)
SELECT p.root,
  CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS carts,
  CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions,
  CAST(count(DISTINCT visitorid) AS BIGINT) AS visitors,
  CAST(count(DISTINCT visitorid) FILTER (WHERE event = 'transaction') AS BIGINT) AS buyers
FROM ev_cat a LEFT JOIN paths p ON p.categoryid = a.categoryid
GROUP BY p.root
"""

CATEGORY_ROLLUP_SQL = _CLEAN + """,
paths AS (""" + CATEGORY_PATHS_SQL + """),
x AS (
  SELECT p.categoryid AS own_cat, UNNEST(p.path) AS anc, a.event
  FROM ev_cat a JOIN paths p ON p.categoryid = a.categoryid WHERE p.path IS NOT NULL)
SELECT c.categoryid,
  CAST(count(x.anc) FILTER (WHERE x.own_cat = c.categoryid) AS BIGINT) AS own_events,
  CAST(count(x.anc) FILTER (WHERE x.event = 'view') AS BIGINT) AS views,
  CAST(count(x.anc) FILTER (WHERE x.event = 'addtocart') AS BIGINT) AS carts,
  CAST(count(x.anc) FILTER (WHERE x.event = 'transaction') AS BIGINT) AS transactions,
  CAST(count(x.anc) AS BIGINT) AS events
FROM category_tree c LEFT JOIN x ON x.anc = c.categoryid
GROUP BY c.categoryid
"""
