"""Streaming windowed text: every line is written once, into its window's
files or, when its window was already written, into the late folder."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from tidewire.schema import TEXT_LINES
from tidewire.sources.tables import read_text_lines
from tidewire.streaming.window_sink import WindowedTextSink, start_windowed_text


def _lines(text: str) -> list[str]:
    """How a text written as one record reads back from a text file."""
    parts = re.split(r"\r\n|\r|\n", text + "\n")
    return parts[:-1]


def test_stream_writes_every_line_once(spark, data_dir, scratch):
    src = read_text_lines(spark, os.path.join(data_dir, "sf0.001", "text_lines.parquet"))
    folder = os.path.join(scratch, "in")
    us = F.unix_micros("received_ts")
    lo, hi = src.agg(F.min(us), F.max(us)).first()
    step = (hi - lo) // 3 + 1
    for i in range(3):
        part = src.filter((us >= lo + i * step) & (us < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
        for f in os.listdir(os.path.join(folder, f"b{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(folder, f"b{i}", f), os.path.join(folder, f"{i}-{f}"))
                os.utime(os.path.join(folder, f"{i}-{f}"), (1_000_000 + i, 1_000_000 + i))
    stream = spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", 1).option("pathGlobFilter", "*.parquet").parquet(folder)
    sink = WindowedTextSink(spark, os.path.join(scratch, "out"), "emitted_ts", 3600, 2, 600, shard_col="line_id")
    start_windowed_text(spark, stream, sink, os.path.join(scratch, "ck")).awaitTermination()
    sink.flush()
    back = sink.read_back().collect()
    want = Counter(line for r in src.filter(F.col("text").isNotNull()).collect() for line in _lines(r.text))
    assert any(r.late for r in back)
    assert Counter(r.text for r in back) == want
    names = {r.file_name for r in back}
    assert all(re.fullmatch(r"-\d{8}T\d{6}-\d{8}T\d{6}-[01]-of-2", n) for n in names)


def test_stream_archives_records_per_subscription(spark, data_dir, scratch):
    from tidewire.operators.delivery import forward_records_deduplicated
    from tidewire.sources.tables import read_messages

    msgs = read_messages(spark, os.path.join(data_dir, "sf0.001", "topic_messages.parquet"))
    records = forward_records_deduplicated(msgs).select(
        "subscription", "message_id", "publish_ts", F.to_json(F.struct("message_id", F.col("payload").cast("string").alias("text"))).alias("line")
    )
    folder = os.path.join(scratch, "in")
    records.coalesce(1).write.parquet(folder)
    stream = spark.readStream.schema(records.schema).parquet(folder)
    sink = WindowedTextSink(
        spark, os.path.join(scratch, "out"), "publish_ts", 3600, 4, 600, text_col="line", group_cols=("subscription",)
    )
    start_windowed_text(spark, stream, sink, os.path.join(scratch, "ck")).awaitTermination()
    sink.flush()
    back = sink.read_back().collect()
    assert len(back) == records.count()
    assert all(re.fullmatch(r"-\d{8}T\d{6}-\d{8}T\d{6}-[0-3]-of-4", r.file_name) for r in back)
