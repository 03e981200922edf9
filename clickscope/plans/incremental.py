"""Keeping the visitor feature table current as new raw events arrive.

``FeatureStore`` applies batches of raw click-log rows to a stored feature
table without rebuilding it:

1. rows already seen (exact repeats, nulls equal) are dropped by comparison with
   the stored distinct history of the batch's own time span, as a repeat has the
   same time;
2. the new distinct rows are appended to that history;
3. only the visitors that appear in the batch are recomputed from their
   history -- their daily counts decide whether they are bots (then deleted),
   otherwise their feature rows are replaced.  Only these visitors' rows are
   written, and a reader takes each visitor's last ones.  Of a visitor with rows in several
   batches that are applied together, there is a row for the state after each;
4. the stored rows keep each visitor's latest time, and ``table`` derives
   ``recency_days`` from it, so a later event moves everyone's recency without
   a rewrite.

Every batch is written into its own folder under the store root and marked
applied only after it is complete, so a batch run twice is applied once and a job
killed half-way resumes cleanly.  Batches may come in any order; marks keep the one in
which they were applied.  Batches that have piled up are applied several at a time, so that
the history is read once for all of them; each still has its own state of the table.  The
store root lives under the shared checkpoint folder (or any shared path).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.timecols import DAY_MS, ms_to_date
from clickscope.operators import cleaning, features
from clickscope.sources.batches import BatchLog, BatchTable, unseen
from clickscope.sources.events import EVENT_SCHEMA

FEATURE_TABLE_COLUMNS = ["visitorid", *features.FEATURE_COLUMNS, "purchased"]
#: Days of a backlog that are applied together; their ids have to fit into a file name.
DAYS_TOGETHER = 32


def _feature_schema() -> T.StructType:
    fields = [T.StructField("visitorid", T.LongType())]
    for c in features.FEATURE_COLUMNS:
        t = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType()}[features.feature_type(c)]
        fields.append(T.StructField(c, t))
    fields += [T.StructField("purchased", T.IntegerType()), T.StructField("last_t", T.LongType())]
    return T.StructType(fields)


def _latest_features(rows: DataFrame) -> DataFrame:
    """Each visitor's last rows; that of a bot has no features, but still replaces earlier ones."""
    return rows.groupBy("visitorid").agg(F.max_by(F.struct(*rows.columns[1:]), "place").alias("row")).select("visitorid", "row.*")


class FeatureStore:
    """A stored, batch-idempotent visitor feature table (see module docs)."""

    def __init__(
        self, spark: SparkSession, root: str, bot_thresh: int = cleaning.DEFAULT_BOT_THRESH,
        session_gap_s: int = features.DEFAULT_SESSION_GAP_S,
    ):
        self.bot_thresh, self.gap = bot_thresh, session_gap_s
        self.log = BatchLog(spark, root)
        # The place of a row's batch among all batches, from 0.
        placed = lambda schema: T.StructType([*schema.fields, T.StructField("place", T.IntegerType())])
        self.events = BatchTable(self.log, "events", placed(EVENT_SCHEMA), lambda rows: rows)
        self.features = BatchTable(self.log, "features", placed(_feature_schema()), _latest_features)

    # ------------------------------------------------------------ reading

    def history(self) -> DataFrame:
        """All distinct raw rows applied so far."""
        return self.events.read().drop("place")

    def table(self, batches: int | None = None) -> DataFrame:
        """The feature table (visitorid, 26 features, purchased) now, or as it was after the first ``batches``.

        Recency counts from the latest clean time: that of all visitors in the
        table and of rows without a visitor, which never become bots.
        """
        events, rows = (t.read() if batches is None else t.read_where(F.col("place") < batches) for t in (self.events, self.features))
        stored = rows.where("purchased IS NOT NULL")
        nobody = events.where(F.col("visitorid").isNull()).select(F.col("timestamp").alias("last_t"))
        latest = stored.select("last_t").unionByName(nobody).select(F.max("last_t")).scalar()
        recency = features.recency_from(latest, F.col("last_t"))
        return stored.withColumn("recency_days", recency).select(*FEATURE_TABLE_COLUMNS)

    # ------------------------------------------------------------ writing

    def apply(self, batch_id: int, rows: DataFrame) -> bool:
        """Apply one batch of raw rows; returns False when it was applied before."""
        return bool(self.apply_together([batch_id], rows.withColumn("batch", F.lit(batch_id))))

    def apply_together(self, batch_ids: list[int], rows: DataFrame) -> list[int]:
        """Apply several batches in the order of ``batch_ids``; returns those not applied before.

        ``rows`` are raw rows with the id of their ``batch``.
        """
        done = self.log.applied()
        todo = [i for i in batch_ids if i not in done]
        if not todo:
            return []
        place = F.array_position(F.array(*(F.lit(i).cast("bigint") for i in todo)), F.col("batch").cast("bigint")) - 1
        rows = rows.where(place >= 0).select(
            *[F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA.fields], (place + len(done)).cast("int").alias("place")
        )
        history = self.events.read()
        new_rows = self.events.write(todo[-1], unseen(rows, history.drop("place")))
        self.features.write(todo[-1], self._changed(new_rows, history.unionByName(new_rows)))
        self.log.mark(*todo)
        return todo

    def _changed(self, new_rows: DataFrame, all_rows: DataFrame) -> DataFrame:
        """The features of each visitor of ``new_rows`` after each batch that brought some; a bot has none."""
        touched = new_rows.where(F.col("visitorid").isNotNull()).select("visitorid", "place").distinct()
        visitors = touched.groupBy("visitorid").agg(F.collect_list("place").alias("places"))
        # History rows are distinct already, so only bot removal is needed: from the batch on with a day above the threshold.
        daily = all_rows.join(visitors, "visitorid", "left_semi").groupBy("visitorid", ms_to_date("timestamp").alias("day"), "place").count()
        so_far = F.sum("count").over(Window.partitionBy("visitorid", "day").orderBy("place"))
        heavy = daily.where("day IS NOT NULL").withColumn("events", so_far).where(F.col("events") > self.bot_thresh)
        bots = heavy.groupBy("visitorid").agg(F.min("place").alias("bot_from"))
        states = visitors.join(bots, "visitorid", "left").select(
            "visitorid", F.filter("places", lambda p: F.col("bot_from").isNull() | (p < F.col("bot_from"))).alias("places")
        )
        # A visitor after each batch counts as one of its own, with all rows up to then.
        then = all_rows.join(states, "visitorid").withColumn("after", F.explode(F.filter("places", lambda p: p >= F.col("place"))))
        clean = cleaning.type_events(then.withColumn("visitorid", F.struct("visitorid", F.col("after").alias("place"))).select(*EVENT_SCHEMA.names))
        found = features.user_features(clean, self.gap, anchor_ms=F.lit(0).cast("bigint"), keep_last_time=True)
        return touched.join(found.select("visitorid.*", *found.columns[1:]), ["visitorid", "place"], "left")


def daily_batches(events: DataFrame, together: int = DAYS_TOGETHER) -> Iterator[tuple[list[int], DataFrame]]:
    """Raw rows with the number of their UTC date of timestamp as ``batch``, in date order; null-time rows last.

    Up to ``together`` dates come at a time.  Only the list of dates (one value per calendar
    day) reaches the driver.
    """
    at = F.col("timestamp")
    day = F.floor(at / F.lit(DAY_MS)).cast("bigint")
    days = sorted(r[0] for r in events.select(day.alias("d")).where(F.col("d").isNotNull()).distinct().collect())
    for first in range(0, len(days), together):
        some = days[first : first + together]
        # Bounds on the stored column reach the scan, which skips other days' row groups.
        rows = events.where((at >= some[0] * DAY_MS) & (at < (some[-1] + 1) * DAY_MS))
        number = F.array_position(F.array(*(F.lit(d).cast("bigint") for d in some)), day) + (first - 1)
        yield list(range(first, first + len(some))), rows.withColumn("batch", number)
    yield [len(days)], events.where(at.isNull()).withColumn("batch", F.lit(len(days)))


def upsert_user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the click log day by day to an empty feature store; return the final table."""
    from clickscope.plans.tables import load_events
    from clickscope.runtime import work_path

    store = FeatureStore(spark, work_path(spark, "feature_store"))
    for batch_ids, rows in daily_batches(load_events(spark, base_dir)):
        store.apply_together(batch_ids, rows)
    return store.table()
