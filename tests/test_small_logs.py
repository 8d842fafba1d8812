"""Jobs over small made-up logs with cases that recorded tables rarely hold."""

import datetime as dt
import os
import random

import pytest

from tidewire.operators.panes import pane_counts, seconds_to_micros
from tidewire.operators.relay import relay_outputs
from tidewire.plans import file_jobs, relay_jobs, report_jobs
from tidewire.schema import MESSAGES, SUBSCRIPTIONS, TEXT_LINES
from tidewire.streaming.recorded_relay import RecordedRelay
from tidewire.streaming.window_sink import WindowedTextSink

T0 = dt.datetime(2026, 11, 2, 10, 0, 0)


def message(i, seconds, payload=b"text", subscription="s", topic="t", publish=None):
    at = T0 + dt.timedelta(seconds=seconds)
    return (str(i), subscription, topic, None, publish or at, at, None, payload, None)


def save(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(os.path.join(folder, "topic_messages.parquet"))
    return folder


def test_no_idle_pane_gives_no_signals(spark, scratch):
    base = save(spark, scratch, [message(1, 0), message(2, 1)])
    assert relay_jobs.idle_signals(spark, base).count() == 0


def test_only_heartbeats_forward_nothing(spark, scratch):
    base = save(spark, scratch, [message(1, 0, b"dummy"), message(2, 9, b"dummy")])
    assert relay_jobs.forward_records(spark, base).count() == 0


def test_one_heartbeat_for_a_pane_with_two_topics(spark, scratch):
    base = save(spark, scratch, [message(1, 0, topic="a"), message(2, 1, topic="b")])
    assert relay_jobs.heartbeat_loop(spark, base).count() == 1


def test_topic_names_that_look_like_numbers(spark, scratch):
    base = save(spark, scratch, [message(1, 0, topic="007"), message(2, 1, topic="12")])
    assert {r.topic for r in relay_jobs.publish_messages(spark, base).collect()} == {"007", "12"}


def test_no_empty_payloads_among_nulls(spark, scratch):
    base = save(spark, scratch, [message(1, 0, None)])
    assert [(r.null_payloads, r.empty_payloads) for r in report_jobs.payload_size_stats(spark, base).collect()] == [(1, 0)]


def test_forecast_is_for_the_next_day_and_the_days_covered(spark, scratch):
    base = save(spark, scratch, [message(i, 86400 * d) for i, d in enumerate([0, 0, 1, 1, 2])])
    got = {r.hour_start: r.forecast_rows for r in report_jobs.traffic_forecast(spark, base).collect()}
    assert len(got) == 24 and min(got) == dt.datetime(2026, 11, 5)
    assert abs(got[dt.datetime(2026, 11, 5, 10)] - 5 / 3) < 1e-9


def test_archive_keeps_records_of_odd_subscription_names(spark, scratch):
    names = ["a+b", "c%2Bd", "e f", "plain"]
    base = save(spark, scratch, [message(i, i, subscription=n) for i, n in enumerate(names)])
    assert sorted(r.subscription for r in file_jobs.archive_records_hourly(spark, base).collect()) == sorted(names)


def test_relay_goes_on_after_a_flush(spark, scratch):
    job = RecordedRelay(spark, os.path.join(scratch, "topics"), os.path.join(scratch, "panes"), 5)
    job(spark.createDataFrame([message(1, 0)], MESSAGES), 0)
    job.flush()
    job(spark.createDataFrame([message(2, 1), message(3, 20)], MESSAGES), 1)
    job.flush()
    outputs = [(r.out_topic, r.pane_start) for r in job.read_back().collect()]
    second = T0 + dt.timedelta(seconds=20)
    assert sorted(x for x in outputs if x[0] != "bq_topic") == [("export", second), ("foo", T0), ("foo", second)]
    assert len(outputs) == 6


def test_rows_a_little_out_of_order_are_put_into_the_right_panes(spark, scratch):
    rng = random.Random(5)
    rows = [message(i, i * 0.9 + rng.uniform(0, 8), subscription=rng.choice("ab")) for i in range(150)]
    job = RecordedRelay(spark, os.path.join(scratch, "topics"), os.path.join(scratch, "panes"), 5)
    for batch in range(5):
        job(spark.createDataFrame(rows[30 * batch : 30 * batch + 30], MESSAGES), batch)
    job.flush()
    whole = spark.createDataFrame(rows, MESSAGES)
    want = pane_counts(whole, seconds_to_micros(5)).select("subscription", "pane_start", "n")
    assert sorted(job.table.read().collect()) == sorted(want.collect())
    assert sorted(map(str, job.read_back().collect())) == sorted(map(str, relay_outputs(whole, seconds_to_micros(5)).collect()))
    with pytest.raises(Exception, match="out of arrival order"):
        job(spark.createDataFrame([message(999, 1, subscription="a")], MESSAGES), 5)


def test_window_files_lose_nothing_after_a_flush(spark, scratch):
    sink = WindowedTextSink(spark, os.path.join(scratch, "out"), "emitted_ts", 3600, 1, 600)
    for batch, (i, text) in enumerate([(1, "one"), (2, "two"), (3, "three")]):
        at = T0 + dt.timedelta(minutes=i)
        sink(spark.createDataFrame([(i, "h", at, at, text)], TEXT_LINES), batch)
        sink.flush()
    assert sorted((r.text, r.late) for r in sink.read_back().collect()) == [("one", False), ("three", True), ("two", True)]


def test_subscription_without_real_traffic_is_silent(spark, scratch):
    base = save(spark, scratch, [message(1, 0), message(2, 1, b"dummy", subscription="quiet")])
    settings = ("t", 5, True, None, None, 10, False, T0)
    spark.createDataFrame([(n, *settings) for n in ("s", "quiet", "none")], SUBSCRIPTIONS).write.parquet(os.path.join(base, "subscriptions.parquet"))
    assert {r[0] for r in report_jobs.silent_subscriptions(spark, base).collect()} == {"quiet", "none"}


def test_a_burst_stands_out_over_two_weeks(spark, scratch):
    rows = [message(100 * d + i, 86400 * d + i) for d in range(14) for i in range(90 if d == 13 else 3 + d % 2)]
    got = report_jobs.traffic_anomalies(spark, save(spark, scratch, rows)).collect()
    assert len(got) == 1
