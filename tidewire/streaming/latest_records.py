"""The newest message of every topic and ordering key, kept current from a stream.

Each micro-batch adds a block with its own newest row per key.  Sixteen blocks
of one size are merged into the next larger one, so a row is rewritten as often
as the number of batches has hexadecimal digits, and a reader combines few
blocks.  A batch that is run again writes the same blocks again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.payload import decode_payload, is_heartbeat

KEY = ["topic", "ordering_key"]
_BLOCK = "topic string, ordering_key string, publish_ts timestamp, message_id string, payload binary"

#: Blocks that are merged into one.
FAN_IN = 16


def newest_per_key(rows: DataFrame) -> DataFrame:
    """The row with the latest publish_ts of each key; ties go to the greater
    message_id, then to the greater payload, by their bytes.

    Times are compared first, so that payloads travel only for the rows that
    are the latest of their key."""
    latest = rows.groupBy(*KEY).agg(F.max("publish_ts").alias("latest"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in KEY]
    tied = rows.alias("r").join(latest.alias("l"), [*same, F.col("r.publish_ts").eqNullSafe(F.col("l.latest"))])
    row = F.max(F.struct("r.publish_ts", "r.message_id", "r.payload")).alias("row")
    return tied.groupBy("r.topic", "r.ordering_key").agg(row).select(*KEY, "row.*")


def keyed_records(messages: DataFrame) -> DataFrame:
    """Messages with an ordering key, heartbeats left out; null payloads are empty."""
    return messages.filter(F.col("ordering_key").isNotNull() & ~is_heartbeat("payload")).select(
        *KEY, "publish_ts", "message_id", F.coalesce("payload", F.lit(b"").cast("binary")).alias("payload")
    )


def blocks_of(batches: int) -> list[tuple[int, int]]:
    """The fewest blocks, as (first batch, batches), that cover this many batches."""
    size = 1
    while size * FAN_IN <= batches:
        size *= FAN_IN
    found, start = [], 0
    while start < batches:
        while start + size > batches:
            size //= FAN_IN
        found.append((start, size))
        start += size
    return found


class LatestRecords:
    """``foreachBatch`` sink that keeps the table under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def _path(self, start: int, size: int) -> str:
        return os.path.join(self.root, f"batches={size}", f"first={start}")

    def _blocks(self, blocks: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.schema(_BLOCK).parquet(*[self._path(*block) for block in blocks])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest_per_key(keyed_records(batch)).write.mode("overwrite").parquet(self._path(batch_id, 1))
        size = FAN_IN
        while (batch_id + 1) % size == 0:
            start, part = batch_id + 1 - size, size // FAN_IN
            merged = newest_per_key(self._blocks([(start + i * part, part) for i in range(FAN_IN)]))
            merged.write.mode("overwrite").parquet(self._path(start, size))
            size *= FAN_IN
        # readers see the batch from here on
        self.spark.range(1).write.mode("overwrite").parquet(os.path.join(self.root, "done", str(batch_id)))

    def _batches(self) -> int:
        """Number of batches that are complete."""
        jvm = self.spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "done", "*", "_SUCCESS"))
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        return 1 + max((int(f.getPath().getParent().getName()) for f in found or []), default=-1)

    def read(self) -> DataFrame:
        """topic, ordering_key, message_id, publish_ts and decoded text."""
        batches = self._batches()
        rows = newest_per_key(self._blocks(blocks_of(batches))) if batches else self.spark.createDataFrame([], _BLOCK)
        return rows.select(*KEY, "message_id", "publish_ts", decode_payload("payload").alias("text"))


def start_latest_records(spark: SparkSession, stream: DataFrame, table: LatestRecords, checkpoint: str):
    """Bring ``table`` up to date with ``stream``, then stop."""
    writer = stream.writeStream.queryName("latest_records").foreachBatch(table).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
