"""Property tests on generated click logs (few examples: each runs Spark jobs).

The generated rows are made up for the tests: small id ranges force repeats,
ties, nulls and busy visitor-days.
"""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickscope.operators import cleaning, features, sampling

DAY = 86_400_000
BASE = 1_780_000_000_000

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 3 * DAY).map(lambda t: BASE + t)),
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from(["view", "addtocart", "transaction", "View", "wishlist", None]),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.integers(1, 3)),
)
logs = st.lists(row, min_size=1, max_size=60)
SCHEMA = "timestamp bigint, visitorid bigint, event string, itemid bigint, transactionid bigint"
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(logs)
def test_cleaning_is_idempotent(spark, rows):
    raw = spark.createDataFrame(rows, SCHEMA)
    once = cleaning.dedup_events(raw)
    assert _sorted(cleaning.dedup_events(once)) == _sorted(once)
    bots = cleaning.bot_visitor_ids(once, 3)
    again = cleaning.remove_bots(cleaning.remove_bots(once, bots), bots)
    assert _sorted(again) == _sorted(cleaning.remove_bots(once, bots))


@SETTINGS
@given(logs)
def test_features_ignore_order_repeats_and_partitions(spark, rows):
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame(list(reversed(rows)) + rows[:5], SCHEMA).repartition(3)
    fa = features.user_features(cleaning.clean_events(a, 3))
    fb = features.user_features(cleaning.clean_events(b, 3))
    assert _sorted(fa) == _sorted(fb)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(0, 1)), min_size=2, max_size=80,
                unique_by=lambda r: r[0]))
def test_split_is_disjoint_and_complete(spark, rows):
    df = spark.createDataFrame(rows, "visitorid bigint, purchased int")
    split = sampling.stratified_split(df, 0.2).collect()
    assert sorted(r["visitorid"] for r in split) == sorted(r[0] for r in rows)
    test_rows = sum(1 for r in split if r["split"] == "test")
    assert test_rows == -(-len(rows) * 2 // 10)
