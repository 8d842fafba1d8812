"""Forward each real message once from a stream, however often the broker
redelivers it.

A message is a (subscription, message_id).  Every micro-batch publishes to
the record topic only the messages not seen before; seen ids are kept in a
table partitioned by publish day (redeliveries keep their publish time), so a
batch reads only the days it touches.  Beside it, each batch stores partial
aggregates per message (earliest delivery and delivery count); reading the
table combines them, so the message view is exact even when an earlier
delivery of a message arrives in a later batch.  A merged batch id is
skipped; a replayed batch rewrites its own files in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.payload import decode_payload, encode_text, is_heartbeat
from tidewire.functions.timecols import day_of
from tidewire.operators.relay import RECORD_TOPIC
from tidewire.sources.topics import publish

_PARTS = "subscription string, message_id string, f struct<arrival_ts:timestamp,_pl:binary,publish_ts:timestamp>, deliveries long"


class DeduplicatingForwarder:
    """``foreachBatch`` sink forwarding each real message once."""

    def __init__(self, spark: SparkSession, out_root: str, state_root: str, record_topic: str = RECORD_TOPIC):
        self.spark = spark
        self.out_root = out_root
        self.root = state_root
        self.record_topic = record_topic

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

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.merged_ids():
            return
        real = batch.filter(~is_heartbeat("payload")).select(
            "subscription",
            "message_id",
            "arrival_ts",
            "publish_ts",
            F.coalesce("payload", F.lit(b"").cast("binary")).alias("_pl"),
            day_of("publish_ts").alias("day"),
        )
        parts = (
            real.groupBy("subscription", "message_id")
            .agg(F.min(F.struct("arrival_ts", "_pl", "publish_ts")).alias("f"), F.count(F.lit(1)).alias("deliveries"))
            .persist()
        )
        try:
            keys = parts.select("subscription", "message_id", day_of(F.col("f.publish_ts")).alias("day"))
            ids_root = os.path.join(self.root, "ids")
            fs, jvm = self._fs()
            new = keys
            if fs.exists(jvm.org.apache.hadoop.fs.Path(ids_root)):
                days = [r.day for r in keys.select("day").distinct().collect()]
                seen = (
                    self.spark.read.parquet(ids_root)
                    .filter(F.col("day").isin(days) & (F.col("batch") != F.lit(batch_id)))
                    .select("subscription", "message_id")
                )
                new = keys.join(seen, ["subscription", "message_id"], "left_anti")
            new = new.persist()
            (
                new.withColumn("batch", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "batch")
                .parquet(ids_root)
            )
            records = parts.join(new.select("subscription", "message_id"), ["subscription", "message_id"]).select(
                F.lit(self.record_topic).alias("topic"),
                "subscription",
                "message_id",
                F.col("f.publish_ts").alias("publish_ts"),
                F.col("f.arrival_ts").alias("first_arrival_ts"),
                encode_text(decode_payload(F.col("f._pl"))).alias("payload"),
            )
            publish(records, self.out_root, "forward_once", batch_id)
            parts.write.mode("overwrite").parquet(os.path.join(self.root, f"parts={batch_id}"))
            new.unpersist()
        finally:
            parts.unpersist()
        fs.create(jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "_merged", str(batch_id))), True).close()

    def read(self) -> DataFrame:
        """subscription, message_id, publish_ts, first_arrival_ts, deliveries,
        payload: one row per message, combined over every merged batch."""
        done = self.merged_ids()
        if not done:
            return self.spark.createDataFrame([], _PARTS)
        parts = self.spark.read.schema(_PARTS).parquet(*[os.path.join(self.root, f"parts={i}") for i in done])
        return (
            parts.groupBy("subscription", "message_id")
            .agg(F.min("f").alias("f"), F.sum("deliveries").alias("deliveries"))
            .select(
                "subscription",
                "message_id",
                F.col("f.publish_ts").alias("publish_ts"),
                F.col("f.arrival_ts").alias("first_arrival_ts"),
                "deliveries",
                encode_text(decode_payload(F.col("f._pl"))).alias("payload"),
            )
        )
