"""Sketch-style reports: hot ordering keys and uniform payload samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.payload import is_heartbeat


def hot_ordering_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ordering keys holding at least ``min_share`` of their topic's keyed
    rows.  Counts are exact: the aggregation combines map-side, so a busy
    topic or key is never counted in one task, and the topic totals are a
    second, tiny aggregation over the per-key counts."""
    per_key = (
        messages.filter(F.col("ordering_key").isNotNull())
        .groupBy("topic", "ordering_key")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    totals = per_key.groupBy("topic").agg(F.sum("k").alias("total"))
    return (
        per_key.join(totals, "topic")
        .filter(F.col("k") >= F.lit(min_share) * F.col("total"))
        .select(
            "topic",
            "ordering_key",
            F.col("k").cast("double").alias("est_rows"),
            (F.col("k") / F.col("total")).alias("share"),
        )
    )


def sample_payloads_per_topic(messages: DataFrame, k: int = 20, seed: int = 17) -> DataFrame:
    """``k`` non-heartbeat rows per topic drawn uniformly without replacement
    (all of them when fewer).  Every row gets an independent random key and
    the ``k`` smallest keys win; the rank filter lets Spark keep only ``k``
    rows per topic on each partition before the shuffle, so a busy topic
    never gathers in one task."""
    keyed = messages.filter(~is_heartbeat("payload")).select(
        "topic", "message_id", "arrival_ts", "payload", F.rand(seed).alias("_r")
    )
    w = Window.partitionBy("topic").orderBy("_r")
    return (
        keyed.withColumn("_i", F.row_number().over(w))
        .filter(F.col("_i") <= k)
        .select("topic", "message_id", "arrival_ts", "payload")
    )
