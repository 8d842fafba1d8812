"""Reports built on panes: per-pane counts with their make-up, idle signals
across the fleet, histograms, daily summaries, episodes and latest status.

Pane lengths come from a ``_pane_us`` column (see
``registry.with_registry_panes``), so every subscription uses its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.payload import HEARTBEAT_TEXT, is_heartbeat
from tidewire.functions.timecols import MICROS_PER_HOUR, day_of, micros
from tidewire.operators.panes import assign_panes, pane_counts
from tidewire.operators.registry import DELETED_TOPIC
from tidewire.operators.relay import forward_records


def panes_with_makeup(messages: DataFrame) -> DataFrame:
    """One row per pane: subscription, pane_seconds, pane_start, n,
    n_heartbeats and n_distinct."""
    tagged = assign_panes(
        messages.select(
            "subscription", "pane_seconds", "_pane_us", "message_id", "arrival_ts", is_heartbeat("payload").alias("_hb")
        ),
        F.col("_pane_us"),
    )
    return tagged.groupBy("subscription", "pane_seconds", "pane_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_hb").cast("long")).alias("n_heartbeats"),
        F.count_distinct("message_id").alias("n_distinct"),
    )


#: Rows of one pane are counted below this number, its heartbeats above it.
_HEARTBEAT = 1 << 32


def panes_with_heartbeats(messages: DataFrame) -> DataFrame:
    """One row per pane: subscription, pane_start, n and n_heartbeats, both
    counted while the panes are cut, so the rows aren't read again.  Holds for
    panes of up to four billion rows."""
    weight = F.lit(1) + is_heartbeat("payload").cast("long") * F.lit(_HEARTBEAT)
    counts = pane_counts(
        messages.select("subscription", "arrival_ts", "_pane_us", weight.alias("_w")), F.col("_pane_us"), weight_col="_w"
    )
    return counts.select(
        "subscription", "pane_start", F.pmod("n", F.lit(_HEARTBEAT)).alias("n"), F.shiftright("n", 32).alias("n_heartbeats")
    )


def pane_counts_by_subscription(messages: DataFrame) -> DataFrame:
    """Per pane: raw, heartbeat and distinct-message counts."""
    panes = panes_with_makeup(messages)
    return panes.select(
        "subscription",
        "pane_seconds",
        "pane_start",
        F.timestamp_micros(micros("pane_start") + F.col("pane_seconds") * F.lit(1_000_000)).alias("pane_end"),
        "n",
        "n_heartbeats",
        "n_distinct",
    )


def fleet_pane_counts(messages: DataFrame) -> DataFrame:
    """Rows per pane with each subscription's own pane length: subscription,
    pane_start, pane_seconds, n."""
    counts = pane_counts(messages.select("subscription", "arrival_ts", "_pane_us"), F.col("_pane_us"))
    return counts.select(
        "subscription", "pane_start", (F.col("pane_us") / F.lit(1_000_000)).cast("long").alias("pane_seconds"), "n"
    )


def idle_signals_by_subscription(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Panes holding exactly one row, with the registry's signal topic (null
    when unset, unregistered or marked as deleted) and whether the lone row is
    a heartbeat."""
    panes = panes_with_heartbeats(messages).filter(F.col("n") == 1)
    sig = (
        subscriptions.select(F.col("sub_name").alias("subscription"), "signal_topic")
        .dropDuplicates(["subscription"])
        .withColumn("signal_topic", F.when(F.col("signal_topic") != F.lit(DELETED_TOPIC), F.col("signal_topic")))
    )
    return panes.join(sig, "subscription", "left").select(
        "subscription",
        "pane_start",
        "signal_topic",
        (F.col("n_heartbeats") == 1).alias("lone_heartbeat"),
        F.lit(b"1").cast("binary").alias("payload"),
    )


def pane_count_histogram(counts: DataFrame) -> DataFrame:
    """How many panes of each subscription held each count."""
    return counts.groupBy("subscription", "n").agg(F.count(F.lit(1)).alias("panes"))


def pane_summary(counts: DataFrame) -> DataFrame:
    """Daily pane statistics per subscription, by UTC day of pane start."""
    return (
        counts.groupBy("subscription", day_of("pane_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("panes"),
            F.sum((F.col("n") == 1).cast("long")).alias("idle_panes"),
            F.sum("n").alias("rows"),
            F.max("n").alias("max_n"),
        )
        .select("subscription", "day", "panes", "idle_panes", "rows", (F.col("rows") / F.col("panes")).alias("mean_n"), "max_n")
    )


def signals_by_hour_of_day(counts: DataFrame) -> DataFrame:
    """Panes and idle signals per subscription and UTC hour of day."""
    hod = F.pmod(F.floor(micros("pane_start") / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")
    return (
        counts.groupBy("subscription", hod.alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("panes"), F.sum((F.col("n") == 1).cast("long")).alias("signals"))
        .withColumn("signal_rate", F.col("signals") / F.col("panes"))
    )


def idle_episodes(messages: DataFrame) -> DataFrame:
    """Maximal runs of consecutive idle panes per subscription.

    Panes per subscription are at least D apart, so the window over one
    subscription's panes is bounded by its time span, not by its traffic.
    """
    panes = panes_with_heartbeats(messages).select(
        "subscription", "pane_start", (F.col("n") == 1).alias("idle"), (F.col("n_heartbeats") == F.col("n")).alias("hb")
    )
    w = Window.partitionBy("subscription").orderBy("pane_start")
    runs = panes.withColumn(
        "_grp", F.sum((~F.col("idle")).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        runs.filter("idle")
        .groupBy("subscription", "_grp")
        .agg(
            F.min("pane_start").alias("first_pane_start"),
            F.max("pane_start").alias("last_pane_start"),
            F.count(F.lit(1)).alias("panes"),
            F.bool_and("hb").alias("heartbeat_only"),
        )
        .drop("_grp")
    )


def stream_status_latest(messages: DataFrame, counts: DataFrame) -> DataFrame:
    """One status line per subscription present in the log."""
    hb = is_heartbeat("payload")
    per_sub = messages.groupBy("subscription").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("arrival_ts").alias("last_arrival_ts"),
        F.max(F.when(~hb, F.col("arrival_ts"))).alias("last_real_arrival_ts"),
        F.max(F.when(hb, F.col("arrival_ts"))).alias("last_heartbeat_ts"),
    )
    last_pane = counts.groupBy("subscription").agg(
        F.max("pane_start").alias("last_pane_start"), F.max_by("n", "pane_start").alias("last_pane_n")
    )
    return per_sub.join(last_pane, "subscription", "left").withColumn("idle", F.col("last_pane_n") == 1)


def relay_output_summary(messages: DataFrame, counts: DataFrame) -> DataFrame:
    """Daily records forwarded (by arrival day) and idle signals and
    heartbeats (by pane-start day) per subscription."""
    records = (
        messages.filter(~is_heartbeat("payload"))
        .groupBy("subscription", day_of("arrival_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    panes = counts.groupBy("subscription", day_of("pane_start").alias("day")).agg(
        F.sum((F.col("n") == 1).cast("long")).alias("signals"), F.count(F.lit(1)).alias("heartbeats")
    )
    return (
        records.join(panes, ["subscription", "day"], "full")
        .select(
            "subscription",
            "day",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("signals", F.lit(0)).cast("long").alias("signals"),
            F.coalesce("heartbeats", F.lit(0)).cast("long").alias("heartbeats"),
        )
        .filter((F.col("records") + F.col("signals") + F.col("heartbeats")) > 0)
    )


def _usable(topic: str) -> Column:
    return F.col(topic).isNotNull() & (F.col(topic) != F.lit(DELETED_TOPIC))


def _registry(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select(
        F.col("sub_name").alias("subscription"), "topic_name", "heartbeat", "record_topic", "signal_topic"
    ).dropDuplicates(["subscription"])


def fleet_records(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every message that is no heartbeat, for its subscription's ``record_topic``."""
    return (
        forward_records(messages.select("subscription", "message_id", "payload"))
        .join(_registry(subscriptions), "subscription")
        .filter(_usable("record_topic"))
        .select(
            "subscription",
            F.lit("record").alias("kind"),
            F.col("record_topic").alias("out_topic"),
            F.lit(None).cast("timestamp").alias("pane_start"),
            "message_id",
            "payload",
        )
    )


def fleet_pane_outputs(counts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Idle signals for ``signal_topic`` and, where heartbeats are on, one per
    pane for the subscription's own ``topic_name``."""
    # one pass over the panes yields both the signal and the heartbeat rows
    outs = F.array(
        F.when(
            (F.col("n") == 1) & _usable("signal_topic"),
            F.struct(F.lit("signal").alias("kind"), F.col("signal_topic").alias("out_topic"), F.lit(b"1").cast("binary").alias("payload")),
        ),
        F.when(
            F.col("heartbeat") & _usable("topic_name"),
            F.struct(
                F.lit("heartbeat").alias("kind"),
                F.col("topic_name").alias("out_topic"),
                F.lit(HEARTBEAT_TEXT).cast("binary").alias("payload"),
            ),
        ),
    )
    return (
        counts.join(_registry(subscriptions), "subscription")
        .select("subscription", "pane_start", F.explode(outs).alias("o"))
        .filter(F.col("o").isNotNull())
        .select(
            "subscription",
            "o.kind",
            "o.out_topic",
            "pane_start",
            F.lit(None).cast("string").alias("message_id"),
            "o.payload",
        )
    )


def relay_fleet(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every subscription's relay outputs under its registry settings.  No row
    is made for a target that is null or deleted, or for an unregistered
    subscription."""
    return fleet_records(messages, subscriptions).unionByName(
        fleet_pane_outputs(fleet_pane_counts(messages), subscriptions)
    )
