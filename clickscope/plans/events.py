"""Jobs over the click log: loading, cleaning, audits, features and reports.

Each job takes ``(spark, base_dir)``, reads the tables it needs and returns
a DataFrame.  Where several branches of one job read the clean events, the
clean table is checkpointed once so deduplication and bot detection run a
single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.timecols import DAY_MS
from clickscope.operators import activity, catalog, cleaning, demand, features, shopping
from clickscope.plans.tables import load_category_tree, load_events, load_item_properties
from clickscope.runtime import materialize, stored, tasks_for, work_path
from clickscope.sources import write_partitioned_by_date

BOT_THRESH = cleaning.DEFAULT_BOT_THRESH


def clean_table(spark: SparkSession, base_dir: str, bot_thresh: int = BOT_THRESH) -> DataFrame:
    """Clean events, checkpointed so that later steps read them once."""
    return materialize(cleaning.clean_events(load_events(spark, base_dir), bot_thresh))


def user_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-visitor feature table, checkpointed for iterative consumers."""
    return materialize(user_features(spark, base_dir))


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_events(load_events(spark, base_dir))


def _stored_by_date(events: DataFrame, name: str) -> DataFrame:
    """Store events as a table partitioned by date and read it back."""
    path = work_path(events.sparkSession, name)
    write_partitioned_by_date(events, path)
    return events.sparkSession.read.schema(events.schema).parquet(path).select(*events.columns)


def ingest_raw_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type every raw row and store it as a table partitioned by date."""
    return _stored_by_date(cleaning.ingest_raw_events(load_events(spark, base_dir)), "raw-events")


def store_clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean events as a table partitioned by date."""
    return _stored_by_date(clean_events(spark, base_dir), "clean-events")


def dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.dedup_events(load_events(spark, base_dir))


def duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.duplicate_audit(load_events(spark, base_dir))


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.null_audit(cleaning.dedup_events(load_events(spark, base_dir)))


def event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.event_summary(cleaning.dedup_events(load_events(spark, base_dir)))


def event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.event_type_counts(cleaning.dedup_events(load_events(spark, base_dir)))


def bot_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.bot_users(cleaning.dedup_events(load_events(spark, base_dir)))


def user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_table(spark, base_dir)
    return features.user_features(clean, tasks=tasks_for(clean))


def store_user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table, one row per visitor, as a stored table."""
    return stored(features.user_features(clean_events(spark, base_dir)), "user-features")


def sessionize(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.sessionize(clean_events(spark, base_dir))


def conversion_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.conversion_summary(user_features(spark, base_dir))


def model_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.model_features(user_features(spark, base_dir))


def leak_free_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.leak_free_features(clean_table(spark, base_dir))


def daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.daily_funnel(clean_events(spark, base_dir))


def item_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.item_funnel(clean_events(spark, base_dir))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.session_summary(clean_events(spark, base_dir))


def hour_weekday_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.hour_weekday_activity(clean_events(spark, base_dir))


def weekly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.weekly_cohort_retention(clean_events(spark, base_dir))


def item_latest_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.item_latest_properties(load_item_properties(spark, base_dir))


def _of_last_week(props: DataFrame) -> Column:
    """Whether a snapshot was taken in the last 7 days of the log."""
    last = props.agg(F.max("timestamp")).first()[0]
    return F.col("timestamp") > F.lit((last or 0) - 7 * DAY_MS)


def update_latest_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the last week's snapshots into the stored table of what was current before them."""
    props = load_item_properties(spark, base_dir)
    new = _of_last_week(props)
    before = stored(catalog.item_latest_properties(props.where(~new)), "latest-properties")
    return stored(catalog.merge_latest_properties(before, catalog.property_versions(props.where(new))), "latest-properties")


def item_category_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.item_category_asof(
        clean_events(spark, base_dir), load_item_properties(spark, base_dir)
    )


def category_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.category_paths(load_category_tree(spark, base_dir))


def _asof_and_paths(spark: SparkSession, base_dir: str):
    asof = catalog.item_category_asof(
        clean_events(spark, base_dir), load_item_properties(spark, base_dir)
    )
    return asof, materialize(catalog.category_paths(load_category_tree(spark, base_dir)))


def category_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.category_funnel(*_asof_and_paths(spark, base_dir))


def category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.category_rollup(*_asof_and_paths(spark, base_dir))


def approx_daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    from clickscope.operators import approx

    return approx.approx_daily_visitors(clean_events(spark, base_dir))


def approx_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    from clickscope.operators import approx

    return approx.approx_top_items(clean_table(spark, base_dir))


def time_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events with UTC hour, weekday (Monday = 0), weekend flag and funnel step."""
    return features.add_time_columns(clean_events(spark, base_dir))


def order_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return shopping.order_values(clean_events(spark, base_dir), load_item_properties(spark, base_dir))


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    return shopping.abandoned_carts(clean_events(spark, base_dir))


def related_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return shopping.related_items(clean_events(spark, base_dir))


def missed_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.missed_demand(clean_events(spark, base_dir), load_item_properties(spark, base_dir))


def price_change_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.price_change_effects(clean_table(spark, base_dir), load_item_properties(spark, base_dir))


def item_property_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the history of all but the last week's snapshots, then correct it by these."""
    props = load_item_properties(spark, base_dir)
    new = _of_last_week(props)
    history = stored(demand.property_history(props.where(~new)), "property-history")
    return stored(demand.correct_history(history, props.where(~new), props.where(new)), "property-history")
