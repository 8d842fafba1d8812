"""Windowed text files: manifests, name collisions, lateness, resent lines,
the sharded writer and the hourly record archive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.payload import decode_payload
from tidewire.operators import delivery, window_files
from tidewire.plans.common import messages, text_lines
from tidewire.session import scratch_dir
from tidewire.sources.named_files import read_named_lines
from tidewire.sources.tables import table_path
from tidewire.streaming.late_lines import read_late_lines, start_late_lines


def window_file_manifest(spark: SparkSession, base_dir: str, prefix: str = "/out/part") -> DataFrame:
    """Files an hourly, two-shard write of the text lines would make, in the
    hour-and-minute naming style, with line counts."""
    return window_files.window_file_manifest(text_lines(spark, base_dir), prefix=prefix)


def file_name_collisions(spark: SparkSession, base_dir: str, prefix: str = "/out/part") -> DataFrame:
    """Hour-and-minute file names that more than one window would write."""
    return window_files.file_name_collisions(window_files.window_file_manifest(text_lines(spark, base_dir), prefix=prefix))


def text_lines_lateness(spark: SparkSession, base_dir: str, allowed_delay_seconds: float = 600) -> DataFrame:
    return window_files.text_lines_lateness(text_lines(spark, base_dir), allowed_delay_seconds=allowed_delay_seconds)


def resent_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_files.resent_text_lines(text_lines(spark, base_dir))


def write_windowed_text(
    spark: SparkSession, base_dir: str, window_seconds: int = 3600, num_shards: int | None = 2, out_dir: str | None = None
) -> DataFrame:
    """Write the text lines into hourly files of two shards (dated names) and
    return every line as read back, with its window, shard and file name."""
    out = out_dir or scratch_dir(spark, "windowed_text")
    lines = window_files.with_windows(text_lines(spark, base_dir), "emitted_ts", window_seconds)
    window_files.write_windowed_text(lines, out, num_shards=num_shards, shard_col="line_id")
    return window_files.read_windowed_text(spark, out)


def stream_late_window_rows(
    spark: SparkSession, base_dir: str, allowed_delay_seconds: float = 600, out_dir: str | None = None
) -> DataFrame:
    """Stream the text lines into hourly window folders, lines received too long
    after their window's end into late folders, and read both back."""
    out = out_dir or scratch_dir(spark, "late_lines")
    start_late_lines(
        spark,
        table_path(base_dir, "text_lines"),
        os.path.join(out, "lines"),
        os.path.join(out, "checkpoint"),
        allowed_delay_seconds=allowed_delay_seconds,
    ).awaitTermination()
    return read_late_lines(spark, os.path.join(out, "lines"))


def archive_lines_by_day(spark: SparkSession, base_dir: str, num_shards: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the text lines into hourly files named by hours and minutes, in a
    folder per day, and return what each window's files hold.  Without
    ``num_shards`` a window gets as many files as its text needs."""
    out = out_dir or scratch_dir(spark, "lines_by_day")
    lines = window_files.with_windows(text_lines(spark, base_dir), "emitted_ts").withColumn(
        "spread", F.xxhash64("line_id", "received_ts", "text")
    )
    window_files.write_windowed_text(
        lines, out, num_shards=num_shards, prefix="part", shard_col="spread", style="hhmm", by_day=True
    )
    return window_files.day_file_sizes(spark, out)


def archive_records_hourly(spark: SparkSession, base_dir: str, num_shards: int | None = 4, out_dir: str | None = None) -> DataFrame:
    """Archive each forwarded message once (its earliest delivery) into
    hourly files by publish time, per subscription and shard.  Each line is a
    JSON record of message_id and text, so multi-line texts survive the
    round trip.  Returns the archived records as read back.  Run from a
    stream, ``streaming.window_sink.WindowedTextSink`` with
    ``group_cols=("subscription",)`` writes the same files and sends records
    of windows already written to its late folder."""
    out = out_dir or scratch_dir(spark, "archive")
    records = delivery.forward_records_deduplicated(messages(spark, base_dir)).select(
        "subscription", "message_id", "publish_ts", decode_payload("payload").alias("text")
    )
    lines = window_files.with_windows(records, "publish_ts", 3600).withColumn(
        "line", F.to_json(F.struct("message_id", "text"))
    )
    window_files.write_windowed_text(lines, out, num_shards=num_shards, text_col="line", group_cols=("subscription",))
    back = read_named_lines(spark, out, "-of-").select("path", F.from_json("value", "message_id string, text string").alias("record"))
    return window_files.with_file_window(back, ("subscription",), F.col("path")).select(
        "subscription", "window_start", "window_end", "record.message_id", "record.text"
    )
