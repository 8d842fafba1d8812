"""Checks of the relay fleet against its registries of topics and
subscriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.payload import is_heartbeat
from tidewire.functions.timecols import MICROS_PER_SECOND
from tidewire.operators.panes import DEFAULT_PANE_SECONDS

# Registry value a subscription's topic takes once that topic is deleted.
DELETED_TOPIC = "_deleted-topic_"


def _names(topics: DataFrame, alias: str) -> DataFrame:
    return topics.select(F.col("topic_name").alias(alias)).distinct().withColumn(f"{alias}_known", F.lit(True))


def check_subscription_config(subscriptions: DataFrame, topics: DataFrame) -> DataFrame:
    """One row per subscription and configuration problem found."""
    s = (
        subscriptions.join(_names(topics, "topic_name"), "topic_name", "left")
        .join(_names(topics, "record_topic"), "record_topic", "left")
        .join(_names(topics, "signal_topic"), "signal_topic", "left")
    )
    issues = F.array(
        F.when(F.col("pane_seconds").isNull(), F.lit("default_pane")),
        F.when(F.col("pane_seconds") <= 0, F.lit("bad_pane")),
        F.when(F.col("topic_name") == F.lit(DELETED_TOPIC), F.lit("deleted_topic")),
        F.when(
            (F.col("topic_name") != F.lit(DELETED_TOPIC)) & F.col("topic_name_known").isNull(), F.lit("unknown_topic")
        ),
        F.when(F.col("record_topic").isNull(), F.lit("no_record_topic")),
        F.when(F.col("signal_topic").isNull(), F.lit("no_signal_topic")),
        F.when(F.col("record_topic").isNotNull() & F.col("record_topic_known").isNull(), F.lit("unknown_record_topic")),
        F.when(F.col("signal_topic").isNotNull() & F.col("signal_topic_known").isNull(), F.lit("unknown_signal_topic")),
    )
    return (
        s.select("sub_name", F.explode(issues).alias("issue"))
        .filter(F.col("issue").isNotNull())
        .distinct()
    )


def orphan_messages(messages: DataFrame, subscriptions: DataFrame, topics: DataFrame) -> DataFrame:
    """Traffic per (subscription, topic) where either name is missing from
    its registry.  Traffic is reduced per pair before the registry joins."""
    pairs = messages.groupBy("subscription", "topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"),
    )
    subs = subscriptions.select(F.col("sub_name").alias("subscription")).distinct().withColumn("_s", F.lit(True))
    tops = topics.select(F.col("topic_name").alias("topic")).distinct().withColumn("_t", F.lit(True))
    return (
        pairs.join(subs, "subscription", "left")
        .join(tops, "topic", "left")
        .select(
            "subscription",
            "topic",
            F.col("_t").isNull().alias("missing_topic"),
            F.col("_s").isNull().alias("missing_subscription"),
            "rows",
            "first_arrival_ts",
            "last_arrival_ts",
        )
        .filter(F.col("missing_topic") | F.col("missing_subscription"))
    )


def silent_subscriptions(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Registered subscriptions with no non-heartbeat row in the log."""
    hb = is_heartbeat("payload")
    per_sub = messages.groupBy(F.col("subscription").alias("sub_name")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(hb.cast("long")).alias("_hb")
    )
    return (
        subscriptions.select("sub_name", "topic_name")
        .join(per_sub, "sub_name", "left")
        .filter(F.coalesce(F.col("_rows") - F.col("_hb"), F.lit(0)) == 0)
        .select(
            "sub_name",
            "topic_name",
            F.coalesce("_hb", F.lit(0)).cast("long").alias("heartbeat_rows"),
            F.when(F.col("_rows").isNull(), F.lit("no_rows")).otherwise(F.lit("heartbeats_only")).alias("reason"),
        )
    )


def registry_pane_seconds(subscriptions: DataFrame) -> Column:
    """Pane length in seconds from a registry row: its ``pane_seconds``, or
    the default when that is null or not positive."""
    return F.when(F.col("pane_seconds") > 0, F.col("pane_seconds")).otherwise(F.lit(DEFAULT_PANE_SECONDS))


def with_registry_panes(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Messages with ``pane_seconds`` (the subscription's pane length, the
    default for unregistered subscriptions) and ``_pane_us``.

    The registry is small next to the log: it has one row per subscription,
    and the optimizer broadcasts it when its measured size allows.
    """
    reg = subscriptions.select(
        F.col("sub_name").alias("subscription"), registry_pane_seconds(subscriptions).alias("_ps")
    ).dropDuplicates(["subscription"])
    return (
        messages.join(reg, "subscription", "left")
        .withColumn("pane_seconds", F.coalesce("_ps", F.lit(DEFAULT_PANE_SECONDS)).cast("long"))
        .withColumn("_pane_us", F.col("pane_seconds") * F.lit(MICROS_PER_SECOND))
        .drop("_ps")
    )
