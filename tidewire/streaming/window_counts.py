"""Traffic counts per topic and tumbling publish-time window, kept current
from a stream in which rows may arrive late.

Every row counts in its window however late it arrives, so windows are never
closed.  Each micro-batch adds a delta of its counts per (topic, window);
reading the table sums the deltas.  Rows, heartbeats and bytes add up
directly.  Distinct messages stay exact through a table of the message ids
already counted, partitioned by window, so a batch only reads the windows it
touches and counts the ids that are new there.  A batch id already merged is
skipped, and a replayed batch rewrites its own files in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.payload import is_heartbeat, payload_length
from tidewire.functions.timecols import MICROS_PER_SECOND, floor_micros, micros, micros_to_ts
from tidewire.schema import MESSAGES
from tidewire.sources.tables import checked_batches
from tidewire.streaming.forward import message_stream

_DELTA = "topic string, ws long, rows long, messages long, heartbeats long, bytes long"


class WindowCountsTable:
    """Counts per topic and window of ``window_seconds`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, window_seconds: int = 60):
        self.spark = spark
        self.root = root
        self.width = window_seconds * MICROS_PER_SECOND

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def merged_ids(self) -> list[int]:
        fs, jvm = self._fs()
        marks = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "_merged"))
        if not fs.exists(marks):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(marks))

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Add one micro-batch of message rows; False when already merged."""
        if batch_id in self.merged_ids():
            return False
        rows = batch.select(
            "topic",
            "message_id",
            floor_micros(micros("publish_ts"), self.width).alias("ws"),
            is_heartbeat("payload").cast("long").alias("hb"),
            payload_length("payload").alias("len"),
        ).persist()
        try:
            ids_root = os.path.join(self.root, "ids")
            keys = rows.select("topic", "ws", "message_id").distinct()
            new = keys
            fs, jvm = self._fs()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(ids_root)):
                touched = [r.ws for r in keys.select("ws").distinct().collect()]
                seen = (
                    self.spark.read.parquet(ids_root)
                    .filter(F.col("ws").isin(touched) & (F.col("batch") != F.lit(batch_id)))
                    .select("topic", "ws", "message_id")
                )
                new = keys.join(seen, ["topic", "ws", "message_id"], "left_anti")
            new = new.persist()
            (
                new.withColumn("batch", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("ws", "batch")
                .parquet(ids_root)
            )
            counted = rows.groupBy("topic", "ws").agg(
                F.count(F.lit(1)).alias("rows"), F.sum("hb").alias("heartbeats"), F.sum("len").alias("bytes")
            )
            fresh = new.groupBy("topic", "ws").agg(F.count(F.lit(1)).alias("messages"))
            delta = counted.join(fresh, ["topic", "ws"], "left").select(
                "topic", "ws", "rows", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"), "heartbeats", "bytes"
            )
            delta.write.mode("overwrite").parquet(os.path.join(self.root, f"delta={batch_id}"))
            new.unpersist()
        finally:
            rows.unpersist()
        fs.create(jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "_merged", str(batch_id))), True).close()
        return True

    def read(self) -> DataFrame:
        """topic, window_start, window_end, rows, messages, heartbeats, bytes."""
        done = self.merged_ids()
        if not done:
            return self.spark.createDataFrame([], _DELTA)
        deltas = self.spark.read.schema(_DELTA).parquet(*[os.path.join(self.root, f"delta={i}") for i in done])
        return (
            deltas.groupBy("topic", "ws")
            .agg(*[F.sum(c).alias(c) for c in ["rows", "messages", "heartbeats", "bytes"]])
            .select(
                "topic",
                micros_to_ts("ws").alias("window_start"),
                micros_to_ts(F.col("ws") + F.lit(self.width)).alias("window_end"),
                "rows",
                "messages",
                "heartbeats",
                "bytes",
            )
        )


def start_window_counts(
    spark: SparkSession,
    source: str,
    table: WindowCountsTable,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep ``table`` current from the message folder ``source``."""
    writer = (
        message_stream(spark, source, max_files_per_trigger)
        .writeStream.queryName("window_counts")
        .foreachBatch(checked_batches(table.merge, source, MESSAGES))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
