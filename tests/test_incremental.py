"""The stored feature table under repeats, empty batches and late bots."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators.cleaning import clean_events
from clickscope.operators.features import user_features
from clickscope.plans.incremental import FeatureStore, daily_batches
from clickscope.runtime import work_path
from clickscope.sources import batches as batch_tables

SCHEMA = "timestamp long, visitorid long, event string, itemid long, transactionid long"
DAY = 86_400_000


def rows_of(store):
    return sorted(tuple(r) for r in store.table().collect())


def test_repeats_empty_batches_and_bots(spark):
    make = lambda rows: spark.createDataFrame(rows, SCHEMA)
    first = [(20_000 * DAY + i * 1000, v, "view", i, None) for v in (1, 2) for i in range(3)]
    store = FeatureStore(spark, work_path(spark, "store-test"), bot_thresh=4)
    assert store.apply(0, make(first))
    before = rows_of(store)
    assert [r[0] for r in before] == [1, 2]

    assert not store.apply(0, make(first))  # applied before
    assert store.apply(1, make(first[:2] * 2))  # nothing but repeats
    assert store.apply(2, make([]))
    assert rows_of(store) == before

    more = [(20_000 * DAY + i * 1000, 2, "view", i, None) for i in range(3, 6)]
    assert store.apply(3, make(more))  # visitor 2 turns out to be a bot
    assert [r[0] for r in rows_of(store)] == [1]


@pytest.mark.parametrize("every", [2, 16])
def test_batches_may_come_in_any_order(spark, monkeypatch, every):
    monkeypatch.setattr(batch_tables, "FAN_IN", every)
    make = lambda rows: spark.createDataFrame(rows, SCHEMA)
    batches = {
        5: [(20_005 * DAY, 1, "view", 7, None), (20_005 * DAY + 5, 2, "addtocart", 7, None)],
        3: [(20_003 * DAY, 3, "transaction", 8, 1), (20_003 * DAY, 1, "view", 9, None)],
        4: [(20_004 * DAY, 2, "view", 8, None)],
        1: [(20_001 * DAY, 4, "view", 8, None)],
        2: [(20_001 * DAY, 4, "view", 8, None), (20_002 * DAY, 1, "view", 8, None)],
    }
    tables = []
    for order in (batches, sorted(batches)):
        store = FeatureStore(spark, work_path(spark, "store-test"))
        for batch in order:
            assert store.apply(batch, make(batches[batch]))
        assert store.log.applied() == list(order) and store.history().count() == 7
        tables.append(rows_of(store))
    assert tables[0] == tables[1] and [r[0] for r in tables[0]] == [1, 2, 3, 4]


def test_batches_applied_together_keep_the_state_after_each(spark):
    day = lambda d, v, n, item=7: [((20_000 + d) * DAY + i * 1000, v, "view", item + i, None) for i in range(n)]
    days = [
        day(0, 1, 2) + day(0, 2, 3), day(1, 2, 1) + day(1, None, 1), day(2, 3, 5) + day(2, 1, 2, 8), [],
        # Late rows of the first day: visitor 2 turns out to be a bot, and one row is a repeat.
        day(0, 2, 5, 20) + day(0, 1, 1) + [(None, 3, "addtocart", 1, None)], day(5, 2, 1) + day(5, 4, 1),
    ]
    rows = [(b, *r) for b, some in enumerate(days) for r in some]
    frame = spark.createDataFrame(rows, f"batch int, {SCHEMA}")
    store = FeatureStore(spark, work_path(spark, "store-test"), bot_thresh=5)
    assert store.apply(0, frame.where("batch = 0").drop("batch"))
    assert store.apply_together([0, 1, 2], frame.where("batch < 3")) == [1, 2]
    assert store.apply_together([3, 4, 5], frame) == [3, 4, 5]
    assert store.apply_together([4, 5], frame) == [] and store.log.applied() == [0, 1, 2, 3, 4, 5]
    for n in range(1, 7):
        known = spark.createDataFrame([r[1:] for r in rows if r[0] < n], SCHEMA)
        expected = user_features(clean_events(known, 5))
        assert sorted(map(tuple, store.table(n).collect())) == sorted(map(tuple, expected.collect())), n
    assert [r[0] for r in rows_of(store)] == [1, 3, 4]


def test_a_long_log_is_read_a_few_times(spark):
    log = spark.createDataFrame([(20_000 * DAY + i * DAY, 1, "view", i, None) for i in range(70)] + [(None, 1, "view", 5, None)], SCHEMA)
    steps = list(daily_batches(log))
    assert [i for ids, _ in steps for i in ids] == list(range(71)) and len(steps) == 4
    assert [r[0] for _, rows in steps for r in rows.orderBy("timestamp").select("batch").collect()] == list(range(71))


def test_batches_merge_by_width(spark, monkeypatch):
    monkeypatch.setattr(batch_tables, "FAN_IN", 2)
    log = batch_tables.BatchLog(spark, work_path(spark, "batch-table"))
    add_up = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    table = batch_tables.BatchTable(log, "sums", T.StructType().add("k", "long").add("n", "long"), add_up)
    assert table.read().count() == 0
    expected = {}
    for place, batch in enumerate([4, 0, 9, 2, 7, 1, 3]):
        rows = [(k, batch + k) for k in range(place % 3)]
        for k, n in rows:
            expected[k] = expected.get(k, 0) + n
        table.write(batch, spark.createDataFrame([(0, 100)], table.schema))  # a try that stopped before its mark
        for _ in range(2):
            table.apply(batch, lambda: spark.createDataFrame(rows, table.schema))
        assert {r["k"]: r["n"] for r in table.read().collect()} == expected
    # Seven batches are one folder of four, one of two and one of one.
    assert len({f.rsplit("/", 1)[0] for f in table.read().inputFiles()}) <= 3


def test_a_reset_clock_does_not_widen_the_time_that_is_compared(spark):
    make = lambda times: spark.createDataFrame([(t, 1, "view", 5, None) for t in times], SCHEMA)
    day = 20_000 * DAY
    # Made up for the test: a clock at 1970, two days in a row, one later day and a row without a time.
    batch = make([7, day, day + DAY + 5, day + 9 * DAY, None])
    assert batch_tables.spans_of_time(batch) == [(7, 7), (day, day), (day + DAY + 5, day + DAY + 5), (day + 9 * DAY,) * 2]
    assert batch_tables.spans_of_time(batch, 2) == [(7, 7), (day, day + 9 * DAY)]
    assert batch_tables.spans_of_time(make([None])) == batch_tables.spans_of_time(make([])) == []
    before = make([7, 8, day + DAY + 5, None])
    for most in (1, 10_000):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(batch_tables, "MOST_DAYS", most)
            assert sorted(r[0] for r in batch_tables.unseen(batch, before).collect()) == [day, day + 9 * DAY]
