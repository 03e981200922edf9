"""Missed demand, price changes and property history: hand-worked rows made up for the test, and SQL."""

import datetime as dt
import os

import pytest

from clickscope.operators import demand
from clickscope.plans import events as jobs
from oracle import assert_same, duck_tables

EVENTS = "timestamp timestamp, visitorid bigint, event string, itemid bigint, transactionid bigint, date date"
PROPS = "timestamp bigint, itemid bigint, property string, value string"
START = dt.datetime(2026, 4, 1)
DAY = 86_400_000


def events(spark, *rows):
    """Rows of (days from the start, visitor, event, item)."""
    at = [None if r[0] is None else START + dt.timedelta(days=r[0]) for r in rows]
    return spark.createDataFrame([(t, *r[1:], None, t and t.date()) for t, r in zip(at, rows)], EVENTS)


def props(spark, name, *rows):
    start = int(START.replace(tzinfo=dt.UTC).timestamp() * 1000)
    return spark.createDataFrame([(start + int(day * DAY), item, name, value) for day, item, value in rows], PROPS)


def test_missed_demand(spark):
    states = props(spark, "available", (0, 1, " 0"), (5, 1, "1"), (5, 1, None), (8, 1, "0 "), (0, 2, "1"), (3, 3, "0"))
    clean = events(
        spark,
        (1, 7, "view", 1), (2, 7, "addtocart", 1), (6, 7, "transaction", 1),  # bought later
        (4, 8, "view", 1), (3, 8, "transaction", 1), (5, 9, "view", 1), (9, None, "view", 1),
        (1, 7, "view", 2), (1, 7, "view", 3), (None, 7, "view", 3), (1, 7, "View", 1),
    )
    (row,) = demand.missed_demand(clean, states).collect()
    assert tuple(row) == (1, 3, 1, 2, 1, START + dt.timedelta(days=9))


def test_price_changes(spark):
    prices = props(spark, "790", (0, 1, "n5"), (7, 1, "n5.0"), (14, 1, "n9"), (14.5, 1, "n4"), (21, 1, "cheap"), (28, 1, "n6"), (3, 2, "n1"))
    clean = events(spark, (0, 1, "view", 1), (13.9, 1, "view", 1), (14, 1, "addtocart", 1), (27, 1, "transaction", 1), (28, 2, "view", 1), (41, 1, "view", 1))
    rows = demand.price_change_effects(clean, prices).orderBy("changed_on").collect()
    assert [tuple(r)[2:] for r in rows] == [(5, 4, 2, 0, 0, 0, 1, 1, True), (4, 6, 0, 1, 1, 2, 0, 0, True)]


def test_late_snapshots_correct_the_history(spark):
    known = props(spark, "888", (1, 1, "a"), (3, 1, "a"), (5, 1, "b"), (1, 2, None), (2, 2, None))
    late = props(spark, "888", (2, 1, "c"), (0, 1, "a"), (9, 3, "d"), (5, 1, "b"))
    history = demand.property_history(known)
    assert history.count() == 3
    corrected = demand.correct_history(history, known, late)
    whole = demand.property_history(known.unionByName(late))
    assert sorted(map(str, corrected.collect())) == sorted(map(str, whole.collect()))
    mine = corrected.where("itemid = 1").orderBy("valid_from").collect()
    assert [r["value"] for r in mine] == ["a", "c", "a", "b"]
    assert [r["valid_to"] for r in mine] == [*(r["valid_from"] for r in mine[1:]), None]


@pytest.mark.parametrize("job, sql", [
    (jobs.missed_demand, demand.MISSED_DEMAND_SQL),
    (jobs.price_change_effects, demand.PRICE_CHANGE_EFFECTS_SQL),
    (jobs.item_property_history, demand.PROPERTY_HISTORY_SQL),
])
def test_jobs_equal_sql(spark, data_root, job, sql):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(job(spark, folder), duck_tables(folder), sql)
