"""The relay as a stream over a recorded message log, with panes in event
time (``arrival_ts``), so that a replay gives exactly the batch result.

Each micro-batch publishes its records, merges its rows into the pane table
(see ``incremental.PaneTable``) and publishes an idle signal and a heartbeat
for every pane that became final with the batch.  Everything is keyed by the
batch id, so a replayed batch republishes the same rows in place.  Rows may be
a few seconds out of arrival order, as in a recorded log.  A bounded run ends
with ``flush``, which publishes the panes still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.functions.payload import HEARTBEAT_TEXT
from tidewire.functions.timecols import MICROS_PER_SECOND
from tidewire.operators.relay import HEARTBEAT_TOPIC, RECORD_TOPIC, SIGNAL_TOPIC, forward_records
from tidewire.schema import MESSAGES
from tidewire.sources.tables import checked_batches
from tidewire.sources.topics import publish, read_published
from tidewire.streaming.forward import message_stream
from tidewire.streaming.incremental import PaneTable

COLUMNS = ["subscription", "out_topic", "pane_start", "message_id", "arrival_ts", "payload"]


def _pane_outputs(panes: DataFrame) -> DataFrame:
    """A signal for every pane of one row and a heartbeat for every pane."""
    outs = F.array(
        F.when(
            F.col("n") == 1,
            F.struct(F.lit(SIGNAL_TOPIC).alias("out_topic"), F.lit(b"1").cast("binary").alias("payload")),
        ),
        F.struct(F.lit(HEARTBEAT_TOPIC).alias("out_topic"), F.lit(HEARTBEAT_TEXT).cast("binary").alias("payload")),
    )
    return (
        panes.select("subscription", "pane_start", F.explode(outs).alias("o"))
        .filter(F.col("o").isNotNull())
        .select(
            F.col("o.out_topic").alias("topic"),
            "subscription",
            F.col("o.out_topic").alias("out_topic"),
            "pane_start",
            F.lit(None).cast("string").alias("message_id"),
            F.lit(None).cast("timestamp").alias("arrival_ts"),
            "o.payload",
        )
    )


class RecordedRelay:
    """``foreachBatch`` sink of the relay over a recorded log."""

    def __init__(self, spark: SparkSession, out_root: str, state_root: str, pane_seconds: int = 5):
        self.spark = spark
        self.out_root = out_root
        self.table = PaneTable(spark, state_root, pane_seconds * MICROS_PER_SECOND)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Two reads, each of the columns it needs, rather than a cached copy.
        records = forward_records(batch.select("subscription", "message_id", "arrival_ts", "payload")).select(
            F.lit(RECORD_TOPIC).alias("topic"),
            "subscription",
            F.lit(RECORD_TOPIC).alias("out_topic"),
            F.lit(None).cast("timestamp").alias("pane_start"),
            "message_id",
            "arrival_ts",
            "payload",
        )
        publish(records, self.out_root, "relay_records", batch_id)
        self.table.merge(batch.select("subscription", "arrival_ts"), batch_id)
        publish(_pane_outputs(self.table.final_panes(batch_id)), self.out_root, "relay_panes", batch_id)

    def flush(self) -> None:
        """Publish the signals and heartbeats of the panes still open."""
        merged = self.table.merged_ids()
        if not merged:
            return
        publish(_pane_outputs(self.table.open_panes()), self.out_root, "relay_flush", merged[-1])

    def read_back(self) -> DataFrame:
        """Every row the relay published: records, signals and heartbeats.

        What a flush published of open panes holds only until the next batch,
        which publishes those panes again once they close."""
        merged = self.table.merged_ids()
        final = F.col("producer").isin("relay_records", "relay_panes")
        latest = (F.col("producer") == "relay_flush") & (F.col("batch") == F.lit(merged[-1] if merged else -1))
        return read_published(self.spark, self.out_root).filter(final | latest).select(*COLUMNS)


def start_recorded_relay(
    spark: SparkSession,
    source: str,
    relay: RecordedRelay,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Replay the message folder (or file) ``source`` through ``relay``."""
    return (
        message_stream(spark, source, max_files_per_trigger)
        .writeStream.queryName("recorded_relay")
        .foreachBatch(checked_batches(relay, source, MESSAGES))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
