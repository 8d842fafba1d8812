"""Declared-schema reading and the windowed file writer's refusals."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewire.operators import window_files
from tidewire.operators.window_files import file_name, window_file_manifest, with_windows, write_windowed_text
from tidewire.schema import MESSAGES
from tidewire.sources.tables import SchemaMismatch, checked_batches, read_messages
from tidewire.streaming.forward import message_stream, start_copy_messages


def test_file_with_other_types_is_rejected(spark, scratch):
    # made-up message with a string payload instead of bytes
    path = os.path.join(scratch, "bad")
    spark.createDataFrame(
        [("1", "s", "t", None, dt.datetime(2026, 11, 2), dt.datetime(2026, 11, 2), None, "dummy", None)],
        "message_id string, subscription string, topic string, ordering_key string, publish_ts timestamp, "
        "arrival_ts timestamp, delivery_attempt int, payload string, attributes map<string,string>",
    ).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_messages(spark, path)


def test_one_file_without_a_column_is_rejected(spark, scratch):
    log = os.path.join(scratch, "log b")
    # made-up messages; the second file has no payload
    at = dt.datetime(2026, 11, 2)
    good = spark.createDataFrame([("1", "s", "t", None, at, at, None, b"x", None)], MESSAGES)
    good.coalesce(1).write.parquet(log)
    copies = lambda: start_copy_messages(spark, log, scratch + "/copy", scratch + "/checkpoint").awaitTermination()
    for _ in range(2):  # a restart reads no row twice
        copies()
        assert spark.read.parquet(scratch + "/copy").count() == 1
    stream = message_stream(spark, log).writeStream.foreachBatch(checked_batches(lambda batch, i: None, log, MESSAGES))
    good.drop("payload").coalesce(1).write.mode("append").parquet(log)
    with pytest.raises(SchemaMismatch, match="payload"):
        read_messages(spark, log)
    with pytest.raises(Exception, match="missing column payload"):
        stream.option("checkpointLocation", scratch + "/other").trigger(availableNow=True).start().awaitTermination()


def test_declared_schema_reads_every_row(spark, data_dir):
    path = os.path.join(data_dir, "odd", "topic_messages.parquet")
    df = read_messages(spark, path)
    assert df.count() == spark.read.parquet(path).count()


def _lines(spark):
    # made-up log lines
    rows = [
        (1, "h", dt.datetime(2024, 1, 1, 10, 5), "one"),
        (2, "h", dt.datetime(2024, 1, 1, 10, 6), "two"),
        (3, "h", dt.datetime(2024, 1, 1, 23, 59), "three"),
        (4, "h", dt.datetime(2024, 1, 2, 10, 1), None),
    ]
    return spark.createDataFrame(rows, "line_id long, source string, emitted_ts timestamp, text string")


def test_window_files_are_never_overwritten(spark, scratch):
    lines = with_windows(_lines(spark), "emitted_ts", 3600)
    out = os.path.join(scratch, "files")
    manifest = write_windowed_text(lines, out, num_shards=2, shard_col="line_id")
    rows = manifest.collect()
    assert sum(r.n_lines for r in rows) == 3
    names = sorted(os.path.basename(r.path) for r in rows)
    assert names == [
        "-20240101T100000-20240101T110000-0-of-2",
        "-20240101T100000-20240101T110000-1-of-2",
        "-20240101T230000-20240102T000000-1-of-2",
    ]
    with pytest.raises(FileExistsError):
        write_windowed_text(lines, out, num_shards=2, shard_col="line_id")


def test_rows_without_a_window_fail(spark, scratch):
    lines = with_windows(_lines(spark), "emitted_ts", 3600).withColumn("window_start", F.lit(None).cast("timestamp"))
    with pytest.raises(Exception):
        write_windowed_text(lines, os.path.join(scratch, "w"), num_shards=2)
    with pytest.raises(ValueError):
        write_windowed_text(_lines(spark), os.path.join(scratch, "v"), num_shards=2)


def test_hour_and_minute_names(spark):
    rows = [
        (0, dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 11, 0), 0, 2, "/out/part"),
        (1, dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 2, 0, 0), 1, 2, "/out/part"),
        (2, dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 11, 0), 0, 1, "/out/"),
        (3, dt.datetime(2024, 1, 1, 10, 0, 5), dt.datetime(2024, 1, 1, 10, 0, 10), 0, 1, "/out/part"),
    ]
    want = ["/out/part-10:00-11:00-0-of-2", "/out/part-23:00-00:00-1-of-2", "/out/-10:00-11:00-0-of-1",
            "/out/part-10:00-10:00-0-of-1"]
    df = spark.createDataFrame(rows, "i int, s timestamp, e timestamp, shard int, n int, prefix string")
    got = []
    for r in rows:
        one = df.filter(F.col("i") == r[0])
        got.append(one.select(file_name(r[5], F.col("s"), F.col("e"), F.col("shard"), r[4]).alias("f")).first().f)
    assert got == want


def test_manifest_counts_lines_per_window_and_shard(spark):
    m = {(r.file_name, r.n_lines) for r in window_file_manifest(_lines(spark)).collect()}
    assert m == {("/out/part-10:00-11:00-1-of-2", 1), ("/out/part-10:00-11:00-0-of-2", 1), ("/out/part-23:00-00:00-1-of-2", 1)}


def test_shard_count_follows_the_text_of_a_window(spark, scratch, monkeypatch):
    monkeypatch.setattr(window_files, "SHARD_BYTES", 100)
    rows = [(i, f"line {i:03}", dt.datetime(2026, 11, 2, 10 if i else 12)) for i in range(60)]
    lines = with_windows(spark.createDataFrame(rows, "line_id long, text string, at timestamp"), "at")
    write_windowed_text(lines, scratch + "/out", num_shards=None, shard_col="line_id")
    found = window_files.read_windowed_text(spark, scratch + "/out").collect()
    assert sorted(r.text for r in found) == [r[1] for r in rows]
    assert {(r.window_start.hour, r.num_shards) for r in found} == {(10, 6), (12, 1)}
