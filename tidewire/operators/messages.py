"""Per-message derivations shared by the reports.

A message is a distinct (subscription, message_id); the broker may deliver it
several times.  Its first delivery is its row with the earliest arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.payload import is_heartbeat
from tidewire.functions.timecols import micros, seconds_between


def with_heartbeat_flag(messages: DataFrame, col: str = "is_heartbeat") -> DataFrame:
    """Adds a boolean heartbeat flag computed from the payload."""
    return messages.withColumn(col, is_heartbeat("payload"))


def real_messages(messages: DataFrame) -> DataFrame:
    """Rows that are not heartbeats."""
    return messages.filter(~is_heartbeat("payload"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per (subscription, message_id): publish_ts of the earliest
    delivery (of equally early ones the least), first_arrival_ts, deliveries and
    latency_seconds (first arrival minus publish time).

    Rows are dealt by message once; both sums then work in place, on numbers
    alone, so nothing has to be sorted."""
    key = ["subscription", "message_id"]
    rows = messages.select(*key, "arrival_ts", "publish_ts").repartition(*key)
    by_time = rows.groupBy(*key, "arrival_ts").agg(F.min("publish_ts").alias("publish_ts"), F.count(F.lit(1)).alias("n"))
    return (
        by_time.groupBy(*key)
        .agg(
            F.min_by("publish_ts", "arrival_ts").alias("publish_ts"),
            F.min("arrival_ts").alias("first_arrival_ts"),
            F.sum("n").alias("deliveries"),
        )
        .withColumn("latency_seconds", seconds_between(F.col("first_arrival_ts"), F.col("publish_ts")))
    )


def first_deliveries_with_topic(messages: DataFrame) -> DataFrame:
    """``first_deliveries`` with the topic of the earliest delivery."""
    first = F.min(F.struct("arrival_ts", "publish_ts", "topic")).alias("first")
    found = messages.groupBy("subscription", "message_id").agg(first).select("subscription", "message_id", "first.*")
    latency = seconds_between(F.col("arrival_ts"), F.col("publish_ts"))
    return found.select("subscription", "message_id", "topic", "publish_ts", latency.alias("latency_seconds"))


def arrival_micros(messages: DataFrame) -> DataFrame:
    """Adds ``t``, the arrival time in epoch micros."""
    return messages.withColumn("t", micros("arrival_ts"))
