"""Stateless streaming jobs over a message folder.

Each micro-batch is published with ``sources.topics.publish`` under its batch
id.  Spark replays a failed or interrupted batch with the same id and the same
files, and publishing a batch id again replaces that batch, so every input
row is published exactly once across retries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.operators.relay import RECORD_TOPIC, forward_records
from tidewire.schema import MESSAGES
from tidewire.sources.tables import checked_batches, read_table
from tidewire.sources.topics import publish


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message folder ``source`` as a stream with the declared schema;
    files that differ are rejected before the stream starts, later ones by
    ``checked_batches``."""
    return read_table(spark, source, MESSAGES, stream=True, max_files_per_trigger=max_files_per_trigger)


def _start(df: DataFrame, source: str, sink, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.queryName(name).foreachBatch(checked_batches(sink, source, MESSAGES)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def start_forward_records(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    record_topic: str = RECORD_TOPIC,
    available_now: bool = True,
    producer: str = "forward_records",
) -> StreamingQuery:
    """Relay every non-heartbeat payload of ``source`` to ``record_topic``
    under ``out_root``, as a stateless append stream."""
    records = forward_records(message_stream(spark, source)).select(
        F.lit(record_topic).alias("topic"), "subscription", "message_id", "arrival_ts", "payload", "attributes"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(batch, out_root, producer, batch_id)

    return _start(records, source, sink, checkpoint, available_now, producer)


def start_publish_messages(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, available_now: bool = True,
    producer: str = "publish_messages",
) -> StreamingQuery:
    """Publish every message of ``source`` to the folder of its topic."""
    rows = message_stream(spark, source).select("topic", "payload", "attributes")

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(batch, out_root, producer, batch_id)

    return _start(rows, source, sink, checkpoint, available_now, producer)


def start_copy_messages(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Read ``source`` as a stream and store every micro-batch under
    ``out_dir/batch=<id>`` (a replayed batch replaces its own folder)."""
    rows = message_stream(spark, source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return _start(rows, source, sink, checkpoint, available_now, "read_messages")
