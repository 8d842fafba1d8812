"""The relay's per-row transforms and the assembly of its three outputs.

A relay reads one subscription's stream and publishes three things: every
non-heartbeat payload to a record topic, one idle signal ``"1"`` for every
pane that holds exactly one message, and one heartbeat ``"dummy"`` per pane
back into its own input topic so that another pane always opens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.payload import HEARTBEAT_TEXT, decode_payload, encode_text, is_heartbeat, is_heartbeat_text
from tidewire.operators.panes import pane_counts

# Output topics of the single relay job: records, idle signals, heartbeats.
RECORD_TOPIC = "bq_topic"
SIGNAL_TOPIC = "export"
HEARTBEAT_TOPIC = "foo"

# Pane count that marks a pane as idle.
IDLE_COUNT = 1

def _no_attributes() -> Column:
    return F.lit(None).cast("map<string,string>")


def extract_payload(messages: DataFrame) -> DataFrame:
    """Messages to text rows: ``text`` is the payload decoded as UTF-8 with
    invalid subparts replaced and null read as empty."""
    return messages.withColumn("text", decode_payload("payload"))


def drop_heartbeats(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose text is not a heartbeat (whole-string ``dummy.*`` match)."""
    return texts.filter(~is_heartbeat_text(text_col))


def wrap_records(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Text rows to outgoing messages: UTF-8 ``payload`` and no attributes."""
    return texts.withColumn("payload", encode_text(text_col)).withColumn("attributes", _no_attributes())


def forward_records(messages: DataFrame) -> DataFrame:
    """Every non-heartbeat message, its payload decoded and re-encoded.

    Stateless, so it runs unchanged on a stream.  The heartbeat test reads a
    cheap byte prefix first; only candidates are decoded for the match.
    """
    return (
        messages.filter(~is_heartbeat("payload"))
        .withColumn("payload", encode_text(decode_payload("payload")))
        .withColumn("attributes", _no_attributes())
    )


def filter_count_equals(counts: DataFrame, value: int = IDLE_COUNT) -> DataFrame:
    """Pane counts equal to ``value``."""
    return counts.filter(F.col("n") == F.lit(value))


def counts_to_messages(counts: DataFrame) -> DataFrame:
    """Each count as a message holding its decimal digits."""
    return counts.withColumn("payload", F.col("n").cast("string").cast("binary")).withColumn(
        "attributes", _no_attributes()
    )


def heartbeat_messages(counts: DataFrame) -> DataFrame:
    """One heartbeat message per pane, whatever its count."""
    return counts.withColumn("payload", F.lit(HEARTBEAT_TEXT).cast("binary")).withColumn(
        "attributes", _no_attributes()
    )


def idle_signals(counts: DataFrame) -> DataFrame:
    """Signal messages ``"1"`` for panes holding exactly one row."""
    return counts_to_messages(filter_count_equals(counts, IDLE_COUNT))


def relay_outputs(messages: DataFrame, pane_us: Column) -> DataFrame:
    """The relay's three outputs over a recorded message table, one pass.

    Columns: subscription, out_topic, pane_start, message_id, arrival_ts,
    payload.  Records carry message_id and arrival_ts; signals and heartbeats
    carry pane_start.  Heartbeats produced here are not read back into the
    same run.
    """
    records = forward_records(messages).select(
        "subscription",
        F.lit(RECORD_TOPIC).alias("out_topic"),
        F.lit(None).cast("timestamp").alias("pane_start"),
        "message_id",
        "arrival_ts",
        "payload",
    )
    counts = pane_counts(messages.select("subscription", "arrival_ts"), pane_us)
    # one pass over the panes yields both the signal and the heartbeat rows
    outs = F.array(
        F.when(
            F.col("n") == IDLE_COUNT,
            F.struct(F.lit(SIGNAL_TOPIC).alias("out_topic"), F.col("n").cast("string").cast("binary").alias("payload")),
        ),
        F.struct(F.lit(HEARTBEAT_TOPIC).alias("out_topic"), F.lit(HEARTBEAT_TEXT).cast("binary").alias("payload")),
    )
    pane_rows = (
        counts.select("subscription", "pane_start", F.explode(outs).alias("o"))
        .filter(F.col("o").isNotNull())
        .select(
            "subscription",
            "o.out_topic",
            "pane_start",
            F.lit(None).cast("string").alias("message_id"),
            F.lit(None).cast("timestamp").alias("arrival_ts"),
            "o.payload",
        )
    )
    return records.unionByName(pane_rows)
