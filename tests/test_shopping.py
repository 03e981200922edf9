"""Orders, open carts and related items on hand-worked rows made up for the test."""

import datetime as dt

import pytest

from clickscope.operators import shopping

EVENTS = "timestamp timestamp, visitorid bigint, event string, itemid bigint, transactionid bigint"


def _at(hours):
    return None if hours is None else dt.datetime(2026, 4, 1) + dt.timedelta(hours=hours)


def _events(spark, *rows):
    return spark.createDataFrame([(_at(r[0]), *r[1:]) for r in rows], EVENTS)


def test_orders_use_the_price_of_their_time(spark):
    start = int(dt.datetime(2026, 4, 1, tzinfo=dt.UTC).timestamp() * 1000)
    hour = 3_600_000
    props = spark.createDataFrame(
        [
            (start, 1, "790", " n10.500 "),
            (start + 5 * hour, 1, "790", "n99"),  # after the order
            (start, 2, "790", "n7"),
            (start + hour, 2, "790", "N8"),  # malformed, and the row before doesn't step in
            (start, 3, "791", "n5"),
            (start, 4, "790", "n4\n"),
        ],
        "timestamp bigint, itemid bigint, property string, value string",
    )
    clean = _events(
        spark,
        (2, 9, "transaction", 1, 100), (2, 8, "transaction", 2, 100), (3, None, "transaction", 3, 100),
        (3, 8, "transaction", 4, 100), (None, 7, "transaction", 1, 101), (2, 7, "transaction", None, 101),
        (2, 7, "transaction", 1, None), (2, 7, "view", 1, 102),
    )
    got = {r["transactionid"]: tuple(r)[1:] for r in shopping.order_values(clean, props).collect()}
    assert got == {100: (8, _at(2), 4, 4, 1, 10.5), 101: (7, _at(2), 2, 1, 0, None)}


def test_a_purchase_closes_only_earlier_carts_of_its_item(spark):
    clean = _events(
        spark,
        (1, 1, "addtocart", 5, None), (2, 1, "transaction", 5, 1), (3, 1, "addtocart", 5, None),
        (4, 1, "addtocart", 6, None), (4, 1, "transaction", 6, 2),  # at the same time: closed
        (5, 1, "addtocart", 7, None), (6, 1, "addtocart", 7, None), (7, 1, "wishlist", None, None),
        (1, None, "addtocart", 5, None), (None, 2, "addtocart", 5, None), (1, 2, "addtocart", None, None),
    )
    got = {tuple(r) for r in shopping.abandoned_carts(clean).collect()}
    assert got == {(1, 5, 1, _at(3), _at(3), _at(7)), (1, 7, 2, _at(5), _at(6), _at(7))}


def test_related_items_share_sessions(spark):
    clean = _events(
        spark,
        (1, 1, "view", 10, None), (1.1, 1, "view", 11, None), (1.2, 1, "view", 10, None),
        (1.3, 1, "addtocart", 12, None), (3, 1, "view", 13, None),  # a session of its own
        (1, 2, "view", 10, None), (1.1, 2, "view", 11, None), (1.2, 2, "view", 14, None),
        (1, 3, "view", 10, None), (1, None, "view", 13, None),
    )
    rows = shopping.related_items(clean).orderBy("itemid", "rank").collect()
    assert [tuple(r)[:4] for r in rows] == [
        (10, 1, 11, 2), (10, 2, 14, 1), (11, 1, 10, 2), (11, 2, 14, 1), (14, 1, 10, 1), (14, 2, 11, 1),
    ]
    assert rows[0]["share"] == pytest.approx(2 / 3) and rows[2]["share"] == 1
    assert shopping.related_items(clean, most=1).count() == 3
    assert shopping.related_items(clean.limit(0)).isEmpty()
