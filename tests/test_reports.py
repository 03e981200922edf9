"""Reports and kept fits on small tables worked out by hand."""

from datetime import date

import numpy as np
import pytest

from clickscope.operators import cleaning, evaluation, features

RAW = "timestamp long, visitorid long, event string, itemid long, transactionid long"
DAY = 86_400_000
MONDAY = 20_514 * DAY  # 2026-03-02


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (MONDAY, 1, "view", 5, None), (MONDAY, 1, "view", 5, None), (MONDAY + 3_600_000, 1, "addtocart", 5, None),
        (MONDAY + DAY, 1, "transaction", 5, 9), (MONDAY + 5 * DAY, 2, "view", 6, None), (MONDAY, None, "view", 6, None),
        *[(MONDAY + 2 * DAY + i, 3, "view", i, None) for i in range(4)],
    ]
    return spark.createDataFrame(rows, RAW)


def test_event_summary(raw):
    row = cleaning.event_summary(cleaning.dedup_events(raw), bot_thresh=3).first()
    # Nine distinct rows, four of them a bot's.
    assert (row["events"], row["visitors"], row["clean_events"], row["clean_visitors"], row["bots"]) == (9, 3, 5, 2, 1)
    assert (row["first_date"], row["last_date"]) == (date(2026, 3, 2), date(2026, 3, 7))
    assert row["purchase_pct"] == pytest.approx(100 / 9, abs=0.01)


def test_time_columns(raw):
    rows = features.add_time_columns(cleaning.clean_events(raw)).where("visitorid < 3").orderBy("visitorid", "timestamp").collect()
    assert [r["hour"] for r in rows] == [0, 1, 0, 0]
    assert [r["weekday"] for r in rows] == [0, 0, 1, 5]
    assert [int(r["is_weekend"]) for r in rows] == [0, 0, 0, 1]


def test_conversion_and_model_inputs(raw):
    table = features.user_features(cleaning.clean_events(raw))
    assert tuple(features.conversion_summary(table).first()) == (3, 26, 1, pytest.approx(100 / 3))
    inputs = features.model_features(table)
    assert set(features.MODEL_INPUTS) < set(inputs.columns) and len(features.MODEL_INPUTS) == 23
    assert not {"total_trans", "c2p", "trans_rate"} & set(inputs.columns)


def test_feature_importance(spark):
    loadings = spark.createDataFrame(
        [("x", 1, 0.6), ("x", 2, -0.8), ("y", 1, -0.8), ("y", 2, 0.6), ("z", 1, 0.6), ("z", 2, 0.8)], "feature string, component int, loading double"
    )
    parts = spark.createDataFrame([(1, 0.25), (2, 0.75)], "component int, importance double")
    found = evaluation.feature_importance(loadings, parts, ["x", "y", "z"]).orderBy("rank").collect()
    assert [(r["feature"], r["rank"]) for r in found] == [("x", 1), ("z", 2), ("y", 3)]
    assert [r["importance"] for r in found] == pytest.approx([0.75, 0.75, 0.65])
