"""Cleaning and per-visitor features on a small hand-checked click log.

The rows are made up for the test: visitor 1 repeats a row and has gaps of
exactly 1,800 s and 1,800.001 s; visitor 3 sits exactly at the bot threshold;
visitor 4 is a bot on one day and owns the latest event; visitor 5 has an
unknown event type and no item; visitor 6 buys without a cart.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickscope.operators import cleaning, features
from clickscope.runtime import tasks_for
from clickscope.sources import read_events

CSV = """timestamp,visitorid,event,itemid
1704448800000,1,view,10
1704448800000,1,view,10
1704450600000,1,view,10
1704452400001,1,addtocart,10
1704531600000,1,transaction,10
1704668400000,2,view,20
1704700800000,3,view,30
1704700800000,3,view,30
1704701100000,3,view,31
1704701400000,3,addtocart,30
1704701400000,3,addtocart,31
1704715200000,4,view,40
1704715260000,4,view,40
1704715320000,4,view,40
1704715380000,4,view,40
1704715440000,4,view,40
1705708800000,4,view,41
1704844800000,5,wishlist,
1704801600000,6,transaction,60
"""

EXPECTED = {
    "total_views": [2, 1, 2, 0, 0],
    "total_carts": [1, 0, 2, 0, 0],
    "total_trans": [1, 0, 0, 0, 1],
    "total_events": [4, 1, 4, 1, 1],
    "unique_items": [1, 1, 2, 0, 1],
    "item_diversity": [0.2, 0.5, 0.4, 0, 0.5],
    "recency_days": [3, 2, 1, 0, 0],
    "span_days": [1, 1, 1, 1, 1],
    "avg_hour": [10, 23, 8, 0, 12],
    "hour_std": [0.816497, 0, 0, 0, 0],
    "avg_weekday": [4.25, 6, 0, 2, 1],
    "weekend_ratio": [0.25, 1, 0, 0, 0],
    "session_count": [3, 1, 1, 1, 1],
    "avg_gap_min": [460, 0, 3.333333, 0, 0],
    "active_days": [2, 1, 1, 1, 1],
    "events_per_active_day": [1.333333, 0.5, 2, 0.5, 0.5],
    "return_visitor": [1, 0, 0, 0, 0],
    "max_funnel_depth": [3, 1, 2, 0, 3],
    "repeat_item_views": [1, 0, 0, 0, 0],
    "v2c": [0.333333, 0, 0.666667, 0, 0],
    "c2p": [0.5, 0, 0, 0, 1],
    "events_per_session": [1, 0.5, 2, 0.5, 0.5],
    "items_per_session": [0.25, 0.5, 1, 0, 0.5],
    "cart_rate": [0.2, 0, 0.4, 0, 0],
    "trans_rate": [0.2, 0, 0, 0, 0.5],
    "cart_abandon_rate": [0, 0, 0.666667, 0, 0],
    "purchased": [1, 0, 0, 0, 1],
}
VISITORS = [1, 2, 3, 5, 6]


@pytest.fixture(scope="module")
def raw(spark):
    folder = tempfile.mkdtemp(prefix="clickscope-test-")
    path = os.path.join(folder, "events.csv")
    with open(path, "w") as fh:
        fh.write(CSV)
    return read_events(spark, path, fmt="csv")


def test_csv_reader_types_and_required_columns(spark, raw):
    assert raw.columns == ["timestamp", "visitorid", "event", "itemid", "transactionid"]
    assert raw.schema["timestamp"].dataType.simpleString() == "bigint"
    folder = tempfile.mkdtemp(prefix="clickscope-test-")
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("visitorid,event,itemid,extra\n1,view,2,x\n")
    with pytest.raises(ValueError):
        read_events(spark, bad, fmt="csv")


def test_audits(raw):
    audit = cleaning.duplicate_audit(raw).first()
    assert (audit["rows"], audit["distinct_rows"], audit["surplus_copies"]) == (19, 17, 2)
    dedup = cleaning.dedup_events(raw)
    nulls = {r["column_name"]: r["nulls"] for r in cleaning.null_audit(dedup).collect()}
    assert nulls["itemid"] == 1 and nulls["timestamp"] == 0
    types = {r["event"]: r["events"] for r in cleaning.event_type_counts(dedup).collect()}
    assert types == {"view": 11, "addtocart": 3, "transaction": 2, "wishlist": 1}


def test_bots_at_threshold(raw):
    dedup = cleaning.dedup_events(raw)
    bots = cleaning.bot_users(dedup, bot_thresh=4).collect()
    assert [r["visitorid"] for r in bots] == [4]
    assert bots[0]["max_daily_events"] == 5 and bots[0]["total_events"] == 6
    clean = cleaning.clean_events(raw, bot_thresh=4)
    assert clean.count() == 11


def test_feature_values(raw):
    clean = cleaning.clean_events(raw, bot_thresh=4)
    rows = {r["visitorid"]: r for r in features.user_features(clean).collect()}
    assert sorted(rows) == VISITORS
    for col, values in EXPECTED.items():
        for v, want in zip(VISITORS, values):
            assert rows[v][col] == pytest.approx(want, abs=1e-6), (col, v)


def test_sessionize_law(raw):
    clean = cleaning.clean_events(raw, bot_thresh=4)
    s = features.sessionize(clean)
    per = {r["visitorid"]: r["n"] for r in s.groupBy("visitorid").agg({"new_session": "sum"}).withColumnRenamed("sum(new_session)", "n").collect()}
    assert per == {1: 3, 2: 1, 3: 1, 5: 1, 6: 1}


def test_features_ignore_row_order_and_partitioning(raw):
    clean_a = cleaning.clean_events(raw, bot_thresh=4)
    clean_b = cleaning.clean_events(raw.repartition(5).orderBy("itemid"), bot_thresh=4)
    a = sorted(tuple(r) for r in features.user_features(clean_a).collect())
    b = sorted(tuple(r) for r in features.user_features(clean_b).collect())
    assert a == b


def test_leak_free_inputs(raw):
    clean = cleaning.clean_events(raw, bot_thresh=4)
    rows = {r["visitorid"]: r for r in features.leak_free_features(clean).collect()}
    assert all(r["max_funnel_depth"] <= 2 for r in rows.values())
    assert rows[6]["total_events"] == 0 and rows[6]["purchased"] == 1
    assert rows[1]["total_events"] == 3 and rows[1]["purchased"] == 1


def test_features_take_two_sorts(spark):
    rows = "timestamp timestamp, visitorid long, event string, itemid long, transactionid long, date date"
    found = features.user_features(spark.createDataFrame([(None, 1, "view", 5, None, None)], rows), anchor_ms=F.lit(0))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2 and plan.count("Exchange hashpartitioning") == 1


def test_visitors_are_dealt_out_by_number_of_rows(spark, raw):
    clean = cleaning.clean_events(raw, bot_thresh=4)
    dealt = features.user_features(clean, tasks=11)
    assert dealt.rdd.getNumPartitions() == 11
    assert sorted(dealt.collect()) == sorted(features.user_features(clean).collect())
    assert tasks_for(spark.range(9001), 10) == 901 and tasks_for(spark.range(0)) == spark.sparkContext.defaultParallelism
