"""Category tree paths, as-of categories and property merges on made-up rows."""

import datetime as dt

from clickscope.operators import catalog


def test_category_paths_with_orphan_and_cycle(spark):
    # Made up for the test: 1 <- 2 <- 3 is a chain, 4's parent 99 is unlisted,
    # 5 and 6 form a cycle and 7 hangs below it.
    tree = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5)],
        "categoryid bigint, parentid bigint",
    )
    got = {r["categoryid"]: r for r in catalog.category_paths(tree).collect()}
    assert (got[3]["root"], got[3]["depth"], got[3]["path"], got[3]["orphan"]) == (1, 2, [1, 2, 3], False)
    assert (got[1]["root"], got[1]["depth"], got[1]["path"]) == (1, 0, [1])
    assert (got[4]["root"], got[4]["depth"], got[4]["orphan"]) == (4, 0, True)
    for c in (5, 6, 7):
        assert got[c]["root"] is None and got[c]["path"] is None and got[c]["orphan"] is False


def test_category_asof_takes_latest_value_at_or_before(spark):
    day = 86_400_000
    props = spark.createDataFrame(
        [
            (0, 10, "categoryid", "5"),
            (day, 10, "categoryid", " 7"),
            (day, 10, "categoryid", "6"),  # same time: the greater text wins (" 7" < "6")
            (3 * day, 10, "categoryid", None),
            (0, 11, "categoryid", "x1"),
            (0, 10, "available", "1"),
        ],
        "timestamp bigint, itemid bigint, property string, value string",
    )
    events = spark.createDataFrame(
        [
            (dt.datetime(1970, 1, 1, 12), 1, "view", 10, None),
            (dt.datetime(1970, 1, 2), 1, "view", 10, None),
            (dt.datetime(1970, 1, 5), 1, "view", 10, None),
            (dt.datetime(1970, 1, 1, 12), 2, "view", 11, None),
            (dt.datetime(1970, 1, 1, 12), 2, "view", None, None),
        ],
        "timestamp timestamp, visitorid bigint, event string, itemid bigint, transactionid bigint",
    )
    rows = catalog.item_category_asof(events, props).collect()
    got = sorted((r["itemid"] is None, r["itemid"] or 0, str(r["timestamp"]), r["categoryid"]) for r in rows)
    cats = [g[3] for g in got]
    assert cats == [5, 6, None, None, None]


def test_latest_properties_and_merge(spark):
    rows = [
        (1, 10, "price", "n1.0"),
        (2, 10, "price", "n2.0"),
        (2, 10, "price", None),
        (2, 10, "price", "n2.0"),
        (1, 11, "price", "n9.0"),
    ]
    props = spark.createDataFrame(rows, "timestamp bigint, itemid bigint, property string, value string")
    latest = {r["itemid"]: r for r in catalog.item_latest_properties(props).collect()}
    assert latest[10]["value"] == "n2.0" and latest[10]["versions"] == 3
    new = spark.createDataFrame(
        [(10, "price", 1, "n0.5"), (11, "price", 5, "n8.0")],
        "itemid bigint, property string, timestamp bigint, value string",
    )
    merged = {r["itemid"]: r for r in catalog.merge_latest_properties(catalog.item_latest_properties(props), new).collect()}
    assert merged[10]["value"] == "n2.0" and merged[10]["versions"] == 4
    assert merged[11]["value"] == "n8.0" and merged[11]["versions"] == 2
