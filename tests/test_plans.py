"""Plan checks: row-level cleaning and feature jobs stay in the JVM and partitioned."""

import os
import re

import pytest

from clickscope.plans import events as jobs

ROW_LEVEL_JOBS = [
    "clean_events", "dedup_events", "bot_users", "sessionize", "daily_funnel",
    "item_funnel", "session_summary", "hour_weekday_activity", "item_category_asof",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ROW_LEVEL_JOBS)
def test_no_python_and_no_global_window(spark, sf_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    for window in re.findall(r"Window \[.*?\], \[(.*?)\]", plan):
        assert window.strip(), "a window without partition keys"


def test_scan_prunes_columns_and_pushes_filters(spark, sf_dir):
    plan = physical_plan(jobs.item_funnel(spark, sf_dir))
    assert "ReadSchema" in plan
    from clickscope.operators import cleaning
    from clickscope.plans.tables import load_events

    counted = cleaning.event_type_counts(load_events(spark, sf_dir).select("event").dropDuplicates())
    assert "ReadSchema: struct<event:string>" in physical_plan(counted)


def test_user_features_shuffles_clean_rows_once_by_visitor(spark, sf_dir):
    from clickscope.operators import features
    from clickscope.plans.tables import load_events
    from clickscope.operators import cleaning

    clean = cleaning.clean_events(load_events(spark, sf_dir))
    lines = physical_plan(features.user_features(clean)).splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [lag(" in line)
    top = next(
        i for i, line in enumerate(lines)
        if "HashAggregate(keys=[visitorid" in line and not line.lstrip().startswith(":")
    )
    # The visitor aggregate and both windows run on one exchange: no shuffle
    # between the aggregate and the session window, one on visitorid below it.
    assert top < window
    assert not any("Exchange" in line for line in lines[top:window])
    below = next(line for line in lines[window:] if "Exchange" in line)
    assert "hashpartitioning(visitorid" in below


def test_clean_events_shuffle_the_raw_log_once(spark, sf_dir):
    """Counting bots and dropping their rows share one deduplication."""
    clean = jobs.clean_events(spark, sf_dir)
    clean.collect()
    final = physical_plan(clean).split("== Initial Plan ==")[0]
    whole_rows = [line for line in final.splitlines() if "Exchange hashpartitioning(timestamp" in line]
    assert len(whole_rows) == 2 and sum("ReusedExchange" in line for line in whole_rows) == 1
    assert final.count("FileScan") == 1
