"""The live relay loop: a burst of three messages, then silence.  Every pane
feeds one heartbeat back into the input, so the counts run 3, 1, 1, ... and
every pane from the second signals idle.  The sequence is checked, not the
clock times."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewire.plans.relay_jobs import live_relay_by_count, live_relay_timing

from tidewire.schema import MESSAGES
from tidewire.sources.topics import publish, read_published
from tidewire.streaming.live_relay import start_live_relay


def _published(spark, root, producer):
    try:
        return read_published(spark, root, producer)
    except Exception:
        return None


def test_burst_then_silence(spark, scratch):
    topics = scratch + "/topics"
    now = dt.datetime.now(dt.timezone.utc)
    # made-up messages from an outside producer
    rows = [(f"m{i}", "bar", "foo", None, now, now, None, t.encode(), None) for i, t in enumerate(["a", "b", "c"])]
    publish(spark.createDataFrame(rows, MESSAGES), topics, "outside", 0)
    queries = start_live_relay(spark, topics, "foo", scratch + "/ckpt", pane_seconds=2, trigger_seconds=0.25)
    deadline = time.time() + 150
    try:
        while time.time() < deadline:
            panes = _published(spark, topics, "relay_panes")
            if panes is not None and panes.count() >= 3:
                break
            time.sleep(2)
    finally:
        for q in queries:
            q.stop()
    counts = [r.n for r in read_published(spark, topics, "relay_panes").orderBy("pane_start").collect()]
    assert len(counts) >= 3
    assert counts[0] == 3 and all(n == 1 for n in counts[1:])
    signals = read_published(spark, topics, "relay_signals").count()
    assert signals >= len(counts) - 1
    records = sorted(bytes(r.payload) for r in read_published(spark, topics, "relay_records").collect())
    assert records == [b"a", b"b", b"c"]
    beats = read_published(spark, topics, "relay_heartbeats").filter(F.col("payload") == F.lit(b"dummy")).count()
    assert beats >= len(counts)


def _stored(spark, base, name, first, counts):
    """Made-up messages, so many per subscription, as one more file of a table."""
    now = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    rows = [(f"{s}-{first + i}", s, f"in-{s}", None, now, now, None, b"dummy" if i % 3 == 2 else b"text", None) for s, n in counts.items() for i in range(n)]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def test_panes_close_by_the_clock_and_a_second_run_goes_on(spark, scratch):
    _stored(spark, scratch, "topic_messages", 0, {"a": 1, "b": 7, "c": 30})
    got = {r.subscription: r for r in live_relay_timing(spark, scratch, 2, scratch + "/out").collect()}
    assert {s: (r.n_rows, r.records) for s, r in got.items()} == {"a": (1, 1), "b": (7, 5), "c": (30, 20)}
    assert got["a"].signals == 1
    _stored(spark, scratch, "topic_messages", 100, {"a": 1, "d": 2})
    again = {r.subscription: r for r in live_relay_timing(spark, scratch, 2, scratch + "/out").collect()}
    assert {s: (r.n_rows, r.records) for s, r in again.items()} == {"a": (2, 2), "b": (7, 5), "c": (30, 20), "d": (2, 2)}
    assert again["b"] == got["b"] and again["a"].panes == 2
    for r in [*got.values(), *again.values()]:
        assert 1 <= r.panes <= r.n_rows and 2 * r.panes - r.n_rows <= r.signals <= r.panes
        assert 0 <= r.max_delay_seconds <= 10
    panes = read_published(spark, scratch + "/out/topics", "relay_panes")
    assert panes.filter("closed_ts < due_ts").isEmpty()
    beats = read_published(spark, scratch + "/out/topics", "relay_heartbeats")
    assert Counter(r.topic for r in beats.collect()) == {f"in-{s}": r.panes for s, r in again.items()}


def test_panes_close_at_their_number_of_rows(spark, scratch):
    _stored(spark, scratch, "busy_messages", 0, {"a": 1, "b": 10, "c": 39})
    got = {r.subscription: r for r in live_relay_by_count(spark, scratch, 10, 2).collect()}
    assert {s: (r.n_rows, r.panes, r.full_panes, r.signals) for s, r in got.items()} == {"a": (1, 1, 0, 1), "b": (10, 1, 1, 0), "c": (39, 4, 3, 0)}
    assert got["b"].max_delay_seconds == 0 and all(0 <= r.max_delay_seconds <= 10 for r in got.values())
    with pytest.raises(ValueError):
        live_relay_by_count(spark, scratch, 0)
