"""The live relay: two streaming queries over the same input.

* Records: every non-heartbeat payload is forwarded to the record topic, without
  waiting for panes.
* Panes: each subscription's panes are cut by the clock (see ``live_panes``).  A
  closed pane publishes its count and times, an idle signal ``"1"`` when it held
  exactly one message, and a heartbeat.  Written back into the input topic's
  folder, the heartbeat makes another pane open.

Everything is published under the batch id, so a repeated micro-batch replaces
its output.  A relay that is started again with the same folders goes on where
it stopped; panes that were due meanwhile close with its first micro-batch.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.functions.payload import HEARTBEAT_TEXT
from tidewire.operators.relay import HEARTBEAT_TOPIC, RECORD_TOPIC, SIGNAL_TOPIC, forward_records
from tidewire.sources.topics import publish, read_published, read_topic_messages
from tidewire.streaming.live_panes import STATE_STORE, live_panes

PANES_TOPIC = "_panes"


def _message(topic: Column, payload: str | bytes) -> list[Column]:
    return [topic.alias("topic"), F.lit(payload).cast("binary").alias("payload"), F.lit(None).cast("map<string,string>").alias("attributes")]


def start_live_relay(
    spark: SparkSession,
    topics_root: str,
    input_topic: str | None,
    checkpoint_root: str,
    pane_seconds: float = 5,
    trigger_seconds: float = 0.5,
    record_topic: str = RECORD_TOPIC,
    signal_topic: str = SIGNAL_TOPIC,
    heartbeat_topic: str | None = HEARTBEAT_TOPIC,
    heartbeats: bool = True,
    pane_rows: int | None = None,
    inbound: DataFrame | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the records and panes queries of one relay.

    Messages come from the folder of ``input_topic``, or from the stream
    ``inbound`` if that is given.  Heartbeats go to ``heartbeat_topic``, normally
    the input topic itself, or if that is None to the topic of each pane's
    messages.  With ``pane_rows``, panes also close on holding so many rows."""
    trigger = f"{int(trigger_seconds * 1000)} milliseconds"
    if inbound is None:
        inbound = read_topic_messages(spark, topics_root, input_topic, stream=True)

    records = forward_records(inbound).select(
        F.lit(record_topic).alias("topic"), "subscription", "message_id", "arrival_ts", "payload", "attributes"
    )

    def publish_records(batch: DataFrame, batch_id: int) -> None:
        publish(batch, topics_root, "relay_records", batch_id)

    def publish_panes(panes: DataFrame, batch_id: int) -> None:
        # heartbeats first (they keep the loop alive), then signals, and the
        # panes last: a published pane implies its signal and heartbeat
        panes = panes.persist()
        try:
            if panes.isEmpty():
                return
            if heartbeats:
                now = F.current_timestamp()
                beats = panes.select(
                    F.concat(F.lit(f"hb-{batch_id}-"), F.col("subscription"), F.lit("-"), F.unix_millis("pane_start").cast("string")).alias("message_id"),
                    "subscription",
                    F.lit(None).cast("string").alias("ordering_key"),
                    now.alias("publish_ts"),
                    now.alias("arrival_ts"),
                    F.lit(None).cast("int").alias("delivery_attempt"),
                    *_message(F.lit(heartbeat_topic) if heartbeat_topic else F.col("topic"), HEARTBEAT_TEXT),
                )
                publish(beats, topics_root, "relay_heartbeats", batch_id)
            signals = panes.filter(F.col("n") == 1).select("subscription", "pane_start", *_message(F.lit(signal_topic), "1"))
            publish(signals, topics_root, "relay_signals", batch_id)
            publish(panes.withColumn("topic", F.lit(PANES_TOPIC)), topics_root, "relay_panes", batch_id)
        finally:
            panes.unpersist()

    def start(stream: DataFrame, name: str, sink) -> StreamingQuery:
        writer = stream.writeStream.queryName(f"relay_{name}").foreachBatch(sink)
        return writer.option("checkpointLocation", f"{checkpoint_root}/{name}").trigger(processingTime=trigger).start()

    # A query keeps the settings that its session has when it starts.  Each state
    # partition costs time in every micro-batch, so there are no more than cores.
    most = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    settings = STATE_STORE | {"spark.sql.shuffle.partitions": str(most)}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        panes = start(live_panes(inbound, pane_seconds, pane_rows), "panes", publish_panes)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    return start(records, "records", publish_records), panes


def live_report(spark: SparkSession, topics_root: str, pane_rows: int | None = None) -> DataFrame:
    """What a live relay has published so far, one row per subscription: n_rows
    in closed panes, records, panes, full_panes (of ``pane_rows`` rows), signals,
    and max_delay_seconds, the longest time from due to closed."""
    by = lambda producer: F.col("producer") == f"relay_{producer}"
    count = lambda found: F.count(F.when(found, 1))
    late = F.greatest(F.unix_millis("closed_ts") - F.unix_millis("due_ts"), F.lit(0)) / 1000
    sums = [
        F.sum(F.when(by("panes"), F.col("n"))).alias("n_rows"),
        count(by("records")).alias("records"),
        count(by("panes")).alias("panes"),
        count(by("panes") & (F.col("n") == F.lit(pane_rows))).alias("full_panes"),
        count(by("signals")).alias("signals"),
        F.max(F.when(by("panes"), late)).alias("max_delay_seconds"),
    ]
    return read_published(spark, topics_root).groupBy("subscription").agg(*sums)


def run_until_closed(spark: SparkSession, queries: tuple[StreamingQuery, StreamingQuery], topics_root: str, n_rows: int, patience: float = 600) -> None:
    """Let a relay run until its closed panes hold ``n_rows`` rows and all its
    records are out, then stop it between two micro-batches.  It must not read
    its own heartbeats.  Fails if a query does, or after ``patience`` seconds
    without a newly closed pane."""
    records, panes = queries
    closed, last = 0, time.monotonic()
    try:
        while closed < n_rows:
            if time.monotonic() - last > patience:
                raise TimeoutError(f"{n_rows - closed} rows are still in open panes")
            for q in queries:
                if q.exception():
                    raise q.exception()
            time.sleep(1)
            now = read_published(spark, topics_root, "relay_panes")
            now = (now.agg(F.sum("n")).first()[0] or 0) if "n" in now.columns else 0
            if now != closed:
                closed, last = now, time.monotonic()
        records.processAllAvailable()
    finally:
        for q in queries:
            waited = time.monotonic()
            while q.isActive and q.status["isTriggerActive"] and time.monotonic() - waited < 30:
                time.sleep(0.02)
            q.stop()
