"""Streaming jobs on made-up chunk files: late rows, restarts and repeats."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

import pytest

from clickscope.sources import batches
from clickscope.streaming import jobs

MIN = 60_000


def _land(folder, name, rows, mtime):
    table = pa.table({
        "timestamp": pa.array([r[0] for r in rows], pa.int64()),
        "visitorid": pa.array([r[1] for r in rows], pa.int64()),
        "event": pa.array([r[2] for r in rows], pa.string()),
        "itemid": pa.array([r[3] for r in rows], pa.int64()),
        "transactionid": pa.array([None for _ in rows], pa.int64()),
    })
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def test_late_row_bridges_two_sessions(spark):
    root = tempfile.mkdtemp(prefix="clickscope-stream-")
    src, out, ckpt = (os.path.join(root, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    # Made up for the test: two sessions of visitor 1, 60 minutes apart, and a repeat.
    _land(src, "a.parquet", [(0, 1, "view", 5), (60 * MIN, 1, "view", 6), (0, 1, "view", 5)], 1_700_000_000)
    first = jobs.run_session_windows(spark, src, out, ckpt).collect()
    assert sorted(r["events"] for r in first) == [1, 1]
    # A late row 30 minutes after the first closes both gaps to exactly 1,800 s.
    _land(src, "b.parquet", [(30 * MIN, 1, "addtocart", 5)], 1_700_000_100)
    second = jobs.run_session_windows(spark, src, out, ckpt).collect()
    assert len(second) == 1
    assert (second[0]["events"], second[0]["views"], second[0]["carts"]) == (3, 2, 1)


def test_sessions_do_not_depend_on_slots(spark):
    root = tempfile.mkdtemp(prefix="clickscope-stream-")
    src, out, ckpt = (os.path.join(root, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    # Made up for the test: a row every 10 minutes, from before 1970 on, then a gap of 30 minutes and 1 ms.
    times = [k * 10 * MIN - 7 for k in range(-6, 19)]
    late = times[-1] + 30 * MIN + 1
    _land(src, "a.parquet", [(t, 1, "view", 5) for t in [*times, late, late + 1]], 1_700_000_000)
    rows = jobs.run_session_windows(spark, src, out, ckpt).collect()
    assert sorted(r["events"] for r in rows) == [2, len(times)]


def test_bot_alert_counts_distinct_rows_once(spark):
    root = tempfile.mkdtemp(prefix="clickscope-stream-")
    src, out, ckpt = (os.path.join(root, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    rows = [(i * MIN, 7, "view", i) for i in range(6)]
    _land(src, "a.parquet", rows + rows[:2], 1_700_000_000)
    assert jobs.run_bot_alerts(spark, src, out, ckpt, bot_thresh=5).collect()[0]["events"] == 6
    _land(src, "b.parquet", [(10 * MIN, 7, "view", 99)], 1_700_000_100)
    alerts = jobs.run_bot_alerts(spark, src, out, ckpt, bot_thresh=5).collect()
    assert [(r["visitorid"], r["events"]) for r in alerts] == [(7, 7)]


@pytest.mark.parametrize("job", [
    jobs.run_late_event_drops,
    jobs.run_hourly_funnel,
    jobs.run_session_windows,
    jobs.run_streaming_user_features,
    jobs.run_stream_dedup,
    jobs.run_bot_alerts,
    jobs.run_item_property_upsert,
])
def test_small_files_are_taken_up_together(spark, job):
    root = tempfile.mkdtemp(prefix="clickscope-stream-")
    src, out, ckpt = (os.path.join(root, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    # Made up for the test: a busy visitor's rows are in all five files, another visitor has one row in each.
    for i in range(5):
        _land(src, f"{i}.parquet", [*((k, 1, "view", 5) for k in range(201)), (i * 60 * MIN, 2, "view", 6)], 1_700_000_000 + i)
    assert job(spark, src, out, ckpt).count()
    assert len(os.listdir(os.path.join(ckpt, "commits"))) <= 2  # one commit and its checksum


@pytest.mark.parametrize("job", [
    jobs.run_hourly_funnel,
    jobs.run_session_windows,
    jobs.run_streaming_user_features,
    jobs.run_stream_dedup,
    jobs.run_bot_alerts,
    jobs.run_item_property_upsert,
])
def test_a_reset_clock_does_not_bring_back_all_rows(spark, monkeypatch, job):
    root = tempfile.mkdtemp(prefix="clickscope-stream-")
    src, out, ckpt = (os.path.join(root, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    compared, spans_of_time = [], batches.spans_of_time
    monkeypatch.setattr(batches, "spans_of_time", lambda rows: compared.append(spans_of_time(rows)) or compared[-1])
    # Made up for the test: ten days, then a later day with a row of a clock that was reset.
    day = 20_000 * 1440 * MIN
    _land(src, "a.parquet", [(day + i * 1440 * MIN, 1, "view", 5) for i in range(10)], 1_700_000_000)
    job(spark, src, out, ckpt)
    later = day + 20 * 1440 * MIN
    _land(src, "b.parquet", [(3, 1, "view", 5), (later, 1, "view", 6)], 1_700_000_100)
    job(spark, src, out, ckpt)
    assert compared[-1] == [(3, 3), (later, later)]
