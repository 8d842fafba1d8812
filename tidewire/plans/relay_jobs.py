"""The relay and its parts over a recorded message log.

Jobs that publish write topic folders under ``root``, or under a fresh folder in
the session's checkpoint folder if none is named, and return what they read back.
Called again with the same root after the log has grown, the streaming jobs
(``forward_records`` and ``relay_job``) take only the new files; the others put
the outputs of the whole log in place of the earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.timecols import MICROS_PER_DAY, day_of
from tidewire.operators import delivery, relay
from tidewire.operators.counted_panes import DEFAULT_PANE_ROWS, count_or_time_panes as panes_by_count_or_time
from tidewire.operators.panes import DEFAULT_PANE_SECONDS, assign_panes as tag_panes, pane_counts, seconds_to_micros
from tidewire.operators.pane_reports import relay_fleet as fleet_outputs
from tidewire.operators.record_table import load_records, read_record_table
from tidewire.operators.registry import with_registry_panes
from tidewire.plans.common import fleet_messages, messages, subscriptions
from tidewire.schema import MESSAGES, SUBSCRIPTIONS
from tidewire.session import scratch_dir
from tidewire.sources.tables import read_named, read_table, table_path
from tidewire.sources.topics import publish, read_published
from tidewire.streaming.forward import start_forward_records
from tidewire.streaming.incremental import PaneTable
from tidewire.streaming.latest_records import LatestRecords, start_latest_records
from tidewire.streaming.live_relay import live_report, run_until_closed, start_live_relay
from tidewire.streaming.mended_panes import MendedPaneTable
from tidewire.streaming.nightly_fleet import NightlyFleetRelay
from tidewire.streaming.recorded_relay import RecordedRelay, start_recorded_relay

MESSAGE_COLUMNS = ["subscription", "topic", "message_id", "publish_ts", "arrival_ts", "payload", "attributes"]


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery of the log with its declared types, nothing dropped."""
    return read_named(spark, base_dir, "topic_messages").select(*MESSAGE_COLUMNS)


def publish_messages(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish every row to the folder of its topic and read the folders back."""
    root = root or scratch_dir(spark, "publish_messages")
    publish(messages(spark, base_dir).select("topic", "payload", "attributes"), root, "publish_messages", 0)
    return read_published(spark, root, "publish_messages").select("topic", "payload", "attributes")


def extract_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message rows as decoded text rows, heartbeats kept."""
    return relay.extract_payload(messages(spark, base_dir)).select("subscription", "message_id", "arrival_ts", "text")


def drop_heartbeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded text rows without heartbeats."""
    return relay.drop_heartbeats(relay.extract_payload(messages(spark, base_dir))).select(
        "subscription", "message_id", "arrival_ts", "text"
    )


def wrap_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-heartbeat texts wrapped as outgoing messages without attributes."""
    texts = relay.drop_heartbeats(relay.extract_payload(messages(spark, base_dir)))
    return relay.wrap_records(texts).select("subscription", "message_id", "payload", "attributes")


def assign_panes(spark: SparkSession, base_dir: str, pane_seconds: int = DEFAULT_PANE_SECONDS) -> DataFrame:
    """Every delivered row tagged with its pane start."""
    rows = messages(spark, base_dir).select("subscription", "message_id", "arrival_ts")
    return tag_panes(rows, seconds_to_micros(pane_seconds)).select(
        "subscription", "message_id", "arrival_ts", "pane_start"
    )


def count_per_pane(spark: SparkSession, base_dir: str, pane_seconds: int = DEFAULT_PANE_SECONDS) -> DataFrame:
    """Rows per pane of each subscription."""
    rows = messages(spark, base_dir).select("subscription", "arrival_ts")
    return pane_counts(rows, seconds_to_micros(pane_seconds)).select("subscription", "pane_start", "n")


def idle_signals(spark: SparkSession, base_dir: str, pane_seconds: int = DEFAULT_PANE_SECONDS, root: str | None = None) -> DataFrame:
    """Publish '1' for every pane holding exactly one row; read the signal
    topic back."""
    rows = messages(spark, base_dir).select("subscription", "arrival_ts")
    signals = relay.idle_signals(pane_counts(rows, seconds_to_micros(pane_seconds)))
    root = root or scratch_dir(spark, "idle_signals")
    publish(
        signals.select(F.lit(relay.SIGNAL_TOPIC).alias("topic"), "subscription", "pane_start", "payload", "attributes"),
        root,
        "idle_signals",
        0,
    )
    return read_published(spark, root, "idle_signals").select("subscription", "pane_start", "payload")


def heartbeat_loop(spark: SparkSession, base_dir: str, pane_seconds: int = DEFAULT_PANE_SECONDS, root: str | None = None) -> DataFrame:
    """Publish one heartbeat per pane into each subscription's input topic
    (the topic of its first row); one pass over the recorded log."""
    rows = messages(spark, base_dir).select("subscription", "topic", "arrival_ts")
    counts = pane_counts(rows.drop("topic"), seconds_to_micros(pane_seconds))
    inputs = rows.groupBy("subscription").agg(F.min(F.struct("arrival_ts", "topic")).getField("topic").alias("topic"))
    beats = relay.heartbeat_messages(counts).join(inputs, "subscription")
    root = root or scratch_dir(spark, "heartbeat_loop")
    publish(beats.select("topic", "subscription", "pane_start", "payload", "attributes"), root, "heartbeat_loop", 0)
    return read_published(spark, root, "heartbeat_loop").select("subscription", "pane_start", "payload")


def forward_records(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Relay every non-heartbeat payload of the log to the record topic with
    the stateless streaming job (available-now trigger, checkpointed), and
    read the record topic back."""
    root = root or scratch_dir(spark, "forward_records")
    query = start_forward_records(spark, table_path(base_dir, "topic_messages"), root + "/topics", root + "/checkpoint")
    query.awaitTermination()
    return read_published(spark, root + "/topics", "forward_records").select(
        "subscription", "message_id", "arrival_ts", "payload"
    )


def relay_job(spark: SparkSession, base_dir: str, pane_seconds: int = DEFAULT_PANE_SECONDS, root: str | None = None) -> DataFrame:
    """The whole relay replayed as a stream over the recorded log: records,
    idle signals and heartbeats, published to their three topic folders from
    checkpointed micro-batches, and read back."""
    root = root or scratch_dir(spark, "relay")
    job = RecordedRelay(spark, root + "/topics", root + "/panes", pane_seconds)
    start_recorded_relay(spark, table_path(base_dir, "topic_messages"), job, root + "/checkpoint").awaitTermination()
    job.flush()
    return job.read_back()


def relay_batch(spark: SparkSession, base_dir: str, pane_seconds: int = DEFAULT_PANE_SECONDS) -> DataFrame:
    """The whole relay over the recorded log in one batch job, published to
    the three topic folders and read back."""
    outs = relay.relay_outputs(messages(spark, base_dir), seconds_to_micros(pane_seconds))
    root = scratch_dir(spark, "relay")
    publish(outs.withColumn("topic", F.col("out_topic")), root, "relay", 0)
    return read_published(spark, root, "relay").select(
        "subscription", "out_topic", "pane_start", "message_id", "arrival_ts", "payload"
    )


def relay_fleet(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every subscription's relay under its registry settings, published to
    each configured topic folder and read back."""
    outs = fleet_outputs(fleet_messages(spark, base_dir), subscriptions(spark, base_dir))
    root = root or scratch_dir(spark, "relay_fleet")
    publish(outs.withColumn("topic", F.col("out_topic")), root, "relay_fleet", 0)
    return read_published(spark, root, "relay_fleet").select(
        "subscription", "kind", "out_topic", "pane_start", "message_id", "payload"
    )


def relay_fleet_nightly(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The fleet relay in one run per UTC date of arrival, all adding to
    ``root``; returns how many messages each run added."""
    rows = messages(spark, base_dir)
    job = NightlyFleetRelay(spark, root or scratch_dir(spark, "relay_fleet_nightly"))
    dates = sorted(r.date for r in rows.select(day_of("arrival_ts").alias("date")).distinct().collect())
    for date in dates:
        start = F.lit((date - dt.date(1970, 1, 1)).days * MICROS_PER_DAY)
        of_date = rows.filter(
            (F.col("arrival_ts") >= F.timestamp_micros(start))
            & (F.col("arrival_ts") < F.timestamp_micros(start + MICROS_PER_DAY))
        )
        job.run(of_date, subscriptions(spark, base_dir), date, last=date == dates[-1])
    return job.added()


def count_or_time_panes(spark: SparkSession, base_dir: str, pane_rows: int = DEFAULT_PANE_ROWS) -> DataFrame:
    """Panes of the busy subscriptions, closed after ``pane_rows`` rows or the
    registry's pane length."""
    rows = read_table(spark, table_path(base_dir, "busy_messages"), MESSAGES)
    registry = read_table(spark, table_path(base_dir, "busy_subscriptions"), SUBSCRIPTIONS)
    return panes_by_count_or_time(with_registry_panes(rows, registry), F.col("_pane_us"), pane_rows)


def _live_relay(spark: SparkSession, base_dir: str, table: str, root: str, pane_seconds: float, pane_rows: int | None) -> DataFrame:
    """Run the live relay over a table until every row has left its pane."""
    path = table_path(base_dir, table)
    inbound = read_table(spark, path, MESSAGES, stream=True)
    topics = root + "/topics"
    queries = start_live_relay(spark, topics, None, root + "/checkpoint", pane_seconds, heartbeat_topic=None, pane_rows=pane_rows, inbound=inbound)
    run_until_closed(spark, queries, topics, read_table(spark, path, MESSAGES).count())
    return live_report(spark, topics, pane_rows)


def live_relay_timing(spark: SparkSession, base_dir: str, pane_seconds: float = DEFAULT_PANE_SECONDS, root: str | None = None) -> DataFrame:
    """Relay the log live, panes cut by the clock, and report per subscription
    what was published and how late its panes closed.

    Topic folders and checkpoints go under ``root``; a second call with the same
    root only relays what the log has gained."""
    report = _live_relay(spark, base_dir, "topic_messages", root or scratch_dir(spark, "live_relay"), pane_seconds, None)
    return report.drop("full_panes")


def live_relay_by_count(spark: SparkSession, base_dir: str, pane_rows: int = DEFAULT_PANE_ROWS, pane_seconds: float = DEFAULT_PANE_SECONDS, root: str | None = None) -> DataFrame:
    """Relay the busy subscriptions live; a pane closes after ``pane_rows`` rows
    or ``pane_seconds``, whichever comes first."""
    return _live_relay(spark, base_dir, "busy_messages", root or scratch_dir(spark, "live_relay"), pane_seconds, pane_rows)


def load_records_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load every message that is a JSON object into a typed table, set the
    others aside, and return the loaded ones."""
    root = root or scratch_dir(spark, "record_table")
    load_records(messages(spark, base_dir), root, 0)
    return read_record_table(spark, root).filter("status = 'loaded'").drop("payload", "status", "batch")


def forward_records_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each real message once, from its earliest delivery."""
    return delivery.forward_records_deduplicated(messages(spark, base_dir))


def quarantine_invalid_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split rows in one pass into a clean table of valid text
    (``status=ok``) and quarantine folders of null or malformed payloads
    (``status=<reason>``, raw bytes kept); return every row with its status
    as read back from both."""
    status = delivery.quarantine_status(messages(spark, base_dir))
    root = scratch_dir(spark, "quarantine")
    status.write.partitionBy("status").parquet(root)
    back = spark.read.parquet(root)
    return back.select("subscription", "message_id", "arrival_ts", "status", "text")


def incremental_pane_counts(
    spark: SparkSession, base_dir: str, pane_seconds: int = DEFAULT_PANE_SECONDS, increments: int = 3
) -> DataFrame:
    """Keep a pane-count table current while the log grows: the log is cut
    into ``increments`` consecutive arrival-time slices, merged one after the
    other into a pane table, and the final table is returned."""
    rows = messages(spark, base_dir).select("subscription", "arrival_ts")
    lo, hi = rows.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
    table = PaneTable(spark, scratch_dir(spark, "pane_table"), pane_seconds * 1_000_000)
    if lo is None:
        return table.read()
    step = (hi - lo) // increments + 1
    for i in range(increments):
        a, b = lo + i * step, lo + (i + 1) * step
        part = rows.filter((F.unix_micros("arrival_ts") >= a) & (F.unix_micros("arrival_ts") < b))
        table.merge(part, i)
    return table.read()


def late_row_corrections(spark: SparkSession, base_dir: str, late_seconds: int = 10, root: str | None = None) -> DataFrame:
    """Merge the log in two runs, first the rows that arrived within
    ``late_seconds`` of being published, then all others, and return the panes
    and idle signals that the second run corrected."""
    root = root or scratch_dir(spark, "late_rows")
    rows = fleet_messages(spark, base_dir)
    late = F.unix_micros("arrival_ts") > F.unix_micros("publish_ts") + F.lit(late_seconds * 1_000_000)
    table = MendedPaneTable(spark, root + "/panes", root + "/topics")
    for run, part in enumerate((~late, late)):
        table.merge(rows.filter(part).select("subscription", "arrival_ts", F.col("_pane_us").alias("pane_us")), run)
    return table.corrections(1)


def _pane_counts(spark: SparkSession, base_dir: str, pane_seconds: int) -> DataFrame:
    rows = messages(spark, base_dir).select("subscription", "arrival_ts")
    return pane_counts(rows, seconds_to_micros(pane_seconds))


def filter_count_equals(
    spark: SparkSession, base_dir: str, value: int = relay.IDLE_COUNT, pane_seconds: int = DEFAULT_PANE_SECONDS
) -> DataFrame:
    """Panes whose row count equals ``value``."""
    return relay.filter_count_equals(_pane_counts(spark, base_dir, pane_seconds), value).select(
        "subscription", "pane_start", "n"
    )


def counts_to_messages(spark: SparkSession, base_dir: str, pane_seconds: int = DEFAULT_PANE_SECONDS) -> DataFrame:
    """Every pane count as a message holding its decimal digits."""
    return relay.counts_to_messages(_pane_counts(spark, base_dir, pane_seconds)).select(
        "subscription", "pane_start", "payload", "attributes"
    )


def heartbeat_messages(spark: SparkSession, base_dir: str, pane_seconds: int = DEFAULT_PANE_SECONDS) -> DataFrame:
    """One heartbeat message per pane, whatever its count."""
    return relay.heartbeat_messages(_pane_counts(spark, base_dir, pane_seconds)).select(
        "subscription", "pane_start", "payload", "attributes"
    )


def latest_record_per_key(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Newest message of every topic and ordering key, from the log read as a
    stream.  Called again with the same root, it takes only the new files."""
    root = root or scratch_dir(spark, "latest_records")
    table = LatestRecords(spark, f"{root}/table")
    stream = read_named(spark, base_dir, "topic_messages", stream=True)
    start_latest_records(spark, stream, table, f"{root}/checkpoint").awaitTermination()
    return table.read()
