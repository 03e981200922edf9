"""Structured Streaming jobs: deduplication, alerts, sessions, hourly counts, upserts.

Every job reads a folder of Parquet files as a stream (new files are new
data, in file order), keeps its progress in ``checkpoint`` and writes its
results under ``output``.  ``run_*`` functions process everything available
(``trigger(availableNow=True)``) and return the result table, so the same
call resumes after a stop and a later call picks up new files.

Files are taken up together, up to :data:`BATCH_BYTES` in a micro-batch, so that the
number of micro-batches follows the size of the data and not that of its files.

Nothing is dropped for lateness unless a job says so.  Each job keeps all distinct rows
as a stored table, which tells new rows from repeats and takes little room, and adds
what its results need of each micro-batch's new rows to a :class:`BatchTable`.  A batch
id already applied (a batch replayed after a failure) is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.timecols import HOUR_MS, ms_to_date
from clickscope.operators import catalog
from clickscope.operators.cleaning import DEFAULT_BOT_THRESH, RAW_COLUMNS
from clickscope.operators.features import DEFAULT_SESSION_GAP_S
from clickscope.plans.incremental import FeatureStore
from clickscope.sources.batches import BatchLog, BatchTable, unseen
from clickscope.sources.events import EVENT_SCHEMA, ITEM_PROPERTY_SCHEMA


#: About how much of a stream's files one micro-batch reads.
BATCH_BYTES = 2**30


def read_stream(spark: SparkSession, source: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _run_distinct(
    rows: DataFrame, output: str, checkpoint: str, schema: T.StructType,
    merge: Callable[[DataFrame], DataFrame], part: Callable[[DataFrame, BatchTable], DataFrame],
) -> BatchTable:
    """The table that ``merge`` makes of the ``part`` of each micro-batch's new distinct rows."""
    log = BatchLog(rows.sparkSession, output)
    seen, table = BatchTable(log, "seen", rows.schema, lambda rows: rows), BatchTable(log, "rows", schema, merge)

    def add(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in log.applied():
            new = seen.write(batch_id, unseen(batch, seen.read()))
            table.write(batch_id, part(new, table))
            log.mark(batch_id)

    _run(rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))
    return table


# ---------------------------------------------------------------- deduplication


def run_stream_dedup(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Forward each distinct raw row once, however late its repeat arrives.

    The rows seen are kept in ``checkpoint``.  Each micro-batch's new rows have a folder of
    their own in ``output``, which a replayed batch replaces.
    """
    seen = BatchTable(BatchLog(spark, f"{checkpoint}/seen-rows"), "rows", EVENT_SCHEMA, lambda rows: rows)

    def add(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in seen.log.applied():
            new = seen.write(batch_id, unseen(batch, seen.read()))
            new.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
            seen.log.mark(batch_id)

    _run(read_stream(spark, source, EVENT_SCHEMA).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))
    return spark.read.schema(EVENT_SCHEMA).parquet(output).select(*RAW_COLUMNS)


# ---------------------------------------------------------------- bot alerts


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("visitorid", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("events", T.LongType()),
    ]
)


def run_bot_alerts(
    spark: SparkSession, source: str, output: str, checkpoint: str, bot_thresh: int = DEFAULT_BOT_THRESH
) -> DataFrame:
    """One alert per (visitor, UTC day) once its distinct rows exceed the threshold.

    Each micro-batch's new rows are counted by visitor and day, and the counts of all
    micro-batches are added up; a visitor's day is an alert from the batch on that takes it
    above the threshold.
    """
    rows = read_stream(spark, source, EVENT_SCHEMA).where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull())
    add_up = lambda counts: counts.groupBy("visitorid", "date").agg(F.sum("events").alias("events"))
    count = lambda new, _: new.groupBy("visitorid", ms_to_date("timestamp").alias("date")).agg(F.count("*").alias("events"))
    return _run_distinct(rows, output, checkpoint, ALERT_SCHEMA, add_up, count).read().where(F.col("events") > bot_thresh)


# ---------------------------------------------------------------- hourly funnel


HOURLY_VISITOR_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.LongType()),
        T.StructField("visitorid", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("v", T.LongType()),
        T.StructField("c", T.LongType()),
        T.StructField("tr", T.LongType()),
    ]
)


def _hourly_rollup(per_visitor: DataFrame) -> DataFrame:
    return per_visitor.groupBy("hour").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.sum("v").cast("bigint").alias("views"),
        F.sum("c").cast("bigint").alias("carts"),
        F.sum("tr").cast("bigint").alias("transactions"),
        F.count("visitorid").cast("bigint").alias("visitors"),
    ).select(
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("window_start"),
        "events", "views", "carts", "transactions", "visitors",
    )


def run_hourly_funnel(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Hourly events, funnel counts and distinct visitors; late rows count in their own hour.

    Distinct visitors are exact: each micro-batch's deduplicated rows are
    pre-aggregated per (hour, visitor) and added into a stored table with
    that key, from which hourly totals are read.
    """
    rows = read_stream(spark, source, EVENT_SCHEMA).where(F.col("timestamp").isNotNull())
    merge = lambda rows: rows.groupBy("hour", "visitorid").agg(*(F.sum(c).alias(c) for c in ("n", "v", "c", "tr")))

    def part(new: DataFrame, _: BatchTable) -> DataFrame:
        hour = F.floor(F.col("timestamp") / F.lit(HOUR_MS)).cast("bigint")
        return new.groupBy(hour.alias("hour"), "visitorid").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("event") == "view").alias("v"),
            F.count_if(F.col("event") == "addtocart").alias("c"),
            F.count_if(F.col("event") == "transaction").alias("tr"),
        )

    return _hourly_rollup(_run_distinct(rows, output, checkpoint, HOURLY_VISITOR_SCHEMA, merge, part).read())


# ---------------------------------------------------------------- late rows


LATE_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("dropped", T.LongType()),
        T.StructField("latest", T.LongType()),
    ]
)


def run_late_event_drops(
    spark: SparkSession, source: str, output: str, checkpoint: str, allowed_lateness_ms: int = 2 * HOUR_MS
) -> DataFrame:
    """Hourly counts that close after a lateness allowance, with the rows dropped as too late.

    The watermark after a micro-batch is the latest event time seen so far
    minus ``allowed_lateness_ms``.  A row whose hour ended at or before the
    watermark in force when it arrives is counted as dropped for its hour
    instead of as an event.  Rows are deduplicated first; rows without a time
    are ignored.  Columns: window_start, events, dropped, closed.
    """
    rows = read_stream(spark, source, EVENT_SCHEMA).where(F.col("timestamp").isNotNull())
    merge = lambda rows: rows.groupBy("hour").agg(
        F.sum("events").alias("events"), F.sum("dropped").alias("dropped"), F.max("latest").alias("latest")
    )
    closed = lambda latest: (F.col("hour") + 1) * HOUR_MS <= F.lit(latest) - allowed_lateness_ms

    def part(new: DataFrame, table: BatchTable) -> DataFrame:
        hour = F.floor(F.col("timestamp") / F.lit(HOUR_MS)).cast("bigint")
        late = F.coalesce(closed(table.read().agg(F.max("latest")).first()[0]), F.lit(False))
        return new.withColumn("hour", hour).groupBy("hour").agg(
            F.count_if(~late).alias("events"), F.count_if(late).alias("dropped"), F.max("timestamp").alias("latest")
        )

    final = _run_distinct(rows, output, checkpoint, LATE_SCHEMA, merge, part).read()
    return final.select(
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("window_start"),
        "events",
        "dropped",
        closed(final.agg(F.max("latest")).first()[0]).alias("closed"),
    )


# ---------------------------------------------------------------- sessions


SESSION_SCHEMA = T.StructType(
    [
        T.StructField("visitorid", T.LongType()),
        T.StructField("start_t", T.LongType()),
        T.StructField("end_t", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("carts", T.LongType()),
        T.StructField("transactions", T.LongType()),
    ]
)


def merge_sessions(pieces: DataFrame, gap_ms: int) -> DataFrame:
    """Merge session pieces (intervals with counts) of each visitor under the gap rule.

    Pieces sorted by start form one session while each starts at most
    ``gap_ms`` after the latest end so far; a larger gap starts a new one.
    """
    by_start = Window.partitionBy("visitorid").orderBy("start_t", "end_t")
    reach = F.max("end_t").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    flagged = pieces.withColumn(
        "_new", F.when(reach.isNull() | (F.col("start_t") - reach > gap_ms), 1).otherwise(0)
    )
    numbered = flagged.withColumn(
        "_sid", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("visitorid", "_sid").agg(
        F.min("start_t").alias("start_t"),
        F.max("end_t").alias("end_t"),
        *[F.sum(c).alias(c) for c in ("events", "views", "carts", "transactions")],
    ).drop("_sid")


def run_session_windows(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    gap_seconds: int = DEFAULT_SESSION_GAP_S,
) -> DataFrame:
    """One summary per visitor session under the inactivity rule, late rows included.

    Each micro-batch's distinct rows become session pieces, at first one for each
    visitor and slot of the gap's length.  Pieces of several batches merge by the same
    rule, so a late row that bridges two sessions joins them.
    """
    gap_ms = gap_seconds * 1000
    rows = read_stream(spark, source, EVENT_SCHEMA).where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull())

    def part(new: DataFrame, _: BatchTable) -> DataFrame:
        # Rows of one slot are never further apart than the gap, so they share a session.
        # A busy visitor then brings as many pieces as slots, not as rows, to the merge.
        slot = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(gap_ms + 1))
        pieces = new.groupBy("visitorid", slot.alias("_slot")).agg(
            F.min("timestamp").alias("start_t"),
            F.max("timestamp").alias("end_t"),
            F.count("*").alias("events"),
            F.count_if(F.col("event").eqNullSafe("view")).alias("views"),
            F.count_if(F.col("event").eqNullSafe("addtocart")).alias("carts"),
            F.count_if(F.col("event").eqNullSafe("transaction")).alias("transactions"),
        ).drop("_slot")
        return merge_sessions(pieces, gap_ms)

    merge = lambda pieces: merge_sessions(pieces, gap_ms)
    return _run_distinct(rows, output, checkpoint, SESSION_SCHEMA, merge, part).read().select(
        "visitorid",
        F.timestamp_millis("start_t").alias("session_start"),
        F.timestamp_millis("end_t").alias("session_end"),
        "events", "views", "carts", "transactions",
    )


# ---------------------------------------------------------------- item properties


LATEST_SCHEMA = T.StructType(
    [
        T.StructField("itemid", T.LongType()),
        T.StructField("property", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("versions", T.LongType()),
    ]
)


def run_item_property_upsert(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Apply the snapshot log as a stream to the current-value table by upsert.

    Each micro-batch's new distinct snapshots are merged by key, replacing a value only
    with a later one and adding the new ones to ``versions``.
    """
    rows = read_stream(spark, source, ITEM_PROPERTY_SCHEMA)
    latest = lambda new, _: catalog.latest_from_versions(new)
    return _run_distinct(rows, output, checkpoint, LATEST_SCHEMA, catalog.combine_latest, latest).read()


# ---------------------------------------------------------------- features


def run_streaming_user_features(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    bot_thresh: int = DEFAULT_BOT_THRESH,
) -> DataFrame:
    """Visitor features kept current from the click log read as a stream.

    Each micro-batch is applied to a :class:`FeatureStore`, which drops
    repeats of earlier rows, recomputes only the batch's visitors and
    replaces their rows.  Progress is in ``checkpoint``; the store's
    batch markers make a replayed batch a no-op.
    """
    store = FeatureStore(spark, output, bot_thresh)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch_id, batch)

    rows = read_stream(spark, source, EVENT_SCHEMA)
    _run(rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return store.table()
