"""Streaming forms equal their batch forms, and restarts add nothing."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tests.compare import Rows
from tidewire.operators.panes import pane_counts, seconds_to_micros
from tidewire.operators.relay import forward_records
from tidewire.sources.tables import read_messages
from tidewire.sources.topics import read_published, publish
from tidewire.streaming.forward import start_forward_records
from tidewire.streaming.incremental import PaneTable, start_pane_counts


def _split_log(spark, data_dir, scratch, parts=3):
    """Copy the sf0.001 log into a folder as several files cut by arrival
    time, so a stream sees it in more than one micro-batch."""
    src = read_messages(spark, os.path.join(data_dir, "sf0.001", "topic_messages.parquet"))
    folder = os.path.join(scratch, "log")
    us = F.unix_micros("arrival_ts")
    lo, hi = src.agg(F.min(us), F.max(us)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        src.filter((us >= lo + i * step) & (us < lo + (i + 1) * step)).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}")
        )
    return src, folder


def test_forward_stream_equals_batch_and_survives_restart(spark, data_dir, scratch):
    src, folder = _split_log(spark, data_dir, scratch)
    flat = os.path.join(scratch, "flat")
    for i in range(3):
        for f in os.listdir(os.path.join(folder, f"part{i}")):
            if f.endswith(".parquet"):
                os.makedirs(flat, exist_ok=True)
                shutil.copy(os.path.join(folder, f"part{i}", f), os.path.join(flat, f"p{i}-{f}"))
    out, ckpt = os.path.join(scratch, "topics"), os.path.join(scratch, "ckpt")
    q = start_forward_records(spark, flat, out, ckpt)
    q.awaitTermination()
    first = read_published(spark, out, "forward_records").select("subscription", "message_id", "arrival_ts", "payload")
    want = forward_records(src).select("subscription", "message_id", "arrival_ts", "payload")
    assert Rows(first.collect()) == Rows(want.collect())
    # restart from the checkpoint: nothing new to read, nothing duplicated
    start_forward_records(spark, flat, out, ckpt).awaitTermination()
    again = read_published(spark, out, "forward_records")
    assert again.count() == want.count()


def test_publishing_a_batch_twice_adds_nothing(spark, scratch):
    # made-up messages for the test
    df = spark.createDataFrame([("t/a", b"x", None), ("t/b", None, {"k": "v"})], "topic string, payload binary, attributes map<string,string>")
    publish(df, scratch + "/root", "p", 7)
    publish(df, scratch + "/root", "p", 7)
    back = read_published(spark, scratch + "/root", "p").select("topic", "payload").collect()
    assert sorted((r.topic, bytes(r.payload)) for r in back) == [("t/a", b"x"), ("t/b", b"")]


def test_pane_stream_equals_batch(spark, data_dir, scratch):
    src, folder = _split_log(spark, data_dir, scratch)
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i in range(3):
        for f in os.listdir(os.path.join(folder, f"part{i}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(folder, f"part{i}", f), os.path.join(flat, f"p{i}-{f}"))
                os.utime(os.path.join(flat, f"p{i}-{f}"), (1_000_000 + i, 1_000_000 + i))
    table_root = os.path.join(scratch, "table")
    start_pane_counts(spark, flat, table_root, os.path.join(scratch, "ck"), 5_000_000, max_files_per_trigger=1).awaitTermination()
    table = PaneTable(spark, table_root, 5_000_000)
    assert len(table.merged_ids()) == 3
    want = pane_counts(src.select("subscription", "arrival_ts"), seconds_to_micros(5)).select("subscription", "pane_start", "n")
    assert Rows(table.read().collect()) == Rows(want.collect())


def test_rerunning_an_increment_changes_nothing(spark, data_dir, scratch):
    src = read_messages(spark, os.path.join(data_dir, "sf0.001", "topic_messages.parquet"))
    table = PaneTable(spark, os.path.join(scratch, "t"), 5_000_000)
    assert table.merge(src, 0)
    before = Rows(table.read().collect())
    assert not table.merge(src, 0)
    assert Rows(table.read().collect()) == before


def test_recorded_relay_stream_equals_batch_relay(spark, data_dir, scratch):
    from tidewire.operators.relay import relay_outputs
    from tidewire.streaming.recorded_relay import RecordedRelay, start_recorded_relay

    src, folder = _split_log(spark, data_dir, scratch)
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i in range(3):
        for f in os.listdir(os.path.join(folder, f"part{i}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(folder, f"part{i}", f), os.path.join(flat, f"p{i}-{f}"))
                os.utime(os.path.join(flat, f"p{i}-{f}"), (1_000_000 + i, 1_000_000 + i))
    relay = RecordedRelay(spark, os.path.join(scratch, "out"), os.path.join(scratch, "panes"), 5)
    ckpt = os.path.join(scratch, "ck")
    start_recorded_relay(spark, flat, relay, ckpt, max_files_per_trigger=1).awaitTermination()
    start_recorded_relay(spark, flat, relay, ckpt, max_files_per_trigger=1).awaitTermination()
    relay.flush()
    want = relay_outputs(src, seconds_to_micros(5))
    assert Rows(relay.read_back().collect()) == Rows(want.collect())


def test_window_counts_stream_equals_batch_with_late_rows(spark, data_dir, scratch):
    from tidewire.operators.traffic import traffic_per_window
    from tidewire.streaming.window_counts import WindowCountsTable, start_window_counts

    src = read_messages(spark, os.path.join(data_dir, "sf0.001", "topic_messages.parquet"))
    # files cut by arrival time: late rows land in later batches than their windows
    _, folder = _split_log(spark, data_dir, scratch)
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i in range(3):
        for f in os.listdir(os.path.join(folder, f"part{i}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(folder, f"part{i}", f), os.path.join(flat, f"p{i}-{f}"))
                os.utime(os.path.join(flat, f"p{i}-{f}"), (1_000_000 + i, 1_000_000 + i))
    table = WindowCountsTable(spark, os.path.join(scratch, "counts"), 60)
    ckpt = os.path.join(scratch, "ck")
    start_window_counts(spark, flat, table, ckpt, max_files_per_trigger=1).awaitTermination()
    assert len(table.merged_ids()) == 3
    assert not table.merge(src.limit(5), 0)
    assert Rows(table.read().collect()) == Rows(traffic_per_window(src, 60).collect())


def test_deduplicating_forwarder_forwards_each_message_once(spark, data_dir, scratch):
    from tidewire.operators.delivery import forward_records_deduplicated
    from tidewire.streaming.dedup import DeduplicatingForwarder
    from tidewire.streaming.forward import message_stream

    src, folder = _split_log(spark, data_dir, scratch)
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i in range(3):
        for f in os.listdir(os.path.join(folder, f"part{i}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(folder, f"part{i}", f), os.path.join(flat, f"p{i}-{f}"))
                os.utime(os.path.join(flat, f"p{i}-{f}"), (1_000_000 + i, 1_000_000 + i))
    sink = DeduplicatingForwarder(spark, os.path.join(scratch, "topics"), os.path.join(scratch, "state"))
    for _ in range(2):  # the second run restarts from the checkpoint
        (
            message_stream(spark, flat, 1)
            .writeStream.foreachBatch(sink)
            .option("checkpointLocation", os.path.join(scratch, "ck"))
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    want = forward_records_deduplicated(src)
    assert Rows(sink.read().collect()) == Rows(want.collect())
    sent = read_published(spark, os.path.join(scratch, "topics"), "forward_once")
    assert sent.count() == want.count()
    assert sent.select("subscription", "message_id").distinct().count() == want.count()
