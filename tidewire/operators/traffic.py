"""Traffic reports over the message log: volumes per topic, subscription and
time, heartbeat shares, payload sizes, attribute keys and team rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.payload import is_heartbeat, payload_length, utf8_status
from tidewire.functions.timecols import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    day_of,
    floor_micros,
    micros,
    micros_to_ts,
)


def top_topics_by_volume(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest topics of each UTC day of arrival by non-heartbeat
    rows; ties go to the smaller topic name.  The rank filter lets Spark keep
    only the top rows per day on each partition before the shuffle."""
    counts = (
        messages.filter(~is_heartbeat("payload"))
        .groupBy(day_of("arrival_ts").alias("day"), "topic")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("rows"), F.asc("topic"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("day", "rank", "topic", "rows")
    )


def heartbeat_share(messages: DataFrame) -> DataFrame:
    """Rows, heartbeat rows and their share per subscription and UTC hour of
    arrival."""
    hb = is_heartbeat("payload").cast("long")
    return (
        messages.groupBy(
            "subscription", micros_to_ts(floor_micros(micros("arrival_ts"), MICROS_PER_HOUR)).alias("hour_start")
        )
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(hb).alias("heartbeats"))
        .withColumn("share", F.col("heartbeats") / F.col("rows"))
    )


def sliding_traffic_rate(messages: DataFrame, window_seconds: int = 300, slide_seconds: int = 60) -> DataFrame:
    """Non-heartbeat rows per subscription in sliding windows by arrival.

    Rows are first counted per slide-sized step, then each step's count is
    added to the windows that contain it, so raw rows are never replicated.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    slide = slide_seconds * MICROS_PER_SECOND
    per_step = (
        messages.filter(~is_heartbeat("payload"))
        .groupBy("subscription", floor_micros(micros("arrival_ts"), slide).alias("step"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    offsets = F.sequence(F.lit(0), F.lit(window_seconds // slide_seconds - 1))
    return (
        per_step.select("subscription", "rows", "step", F.explode(offsets).alias("k"))
        .withColumn("ws", F.col("step") - F.col("k") * F.lit(slide))
        .groupBy("subscription", "ws")
        .agg(F.sum("rows").alias("rows"))
        .select(
            "subscription",
            micros_to_ts("ws").alias("window_start"),
            "rows",
            (F.col("rows") / F.lit(float(window_seconds))).alias("rate_per_second"),
        )
    )


def traffic_per_window(messages: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Rows, distinct messages, heartbeats and payload bytes per topic in
    tumbling windows on publish time."""
    w = window_seconds * MICROS_PER_SECOND
    ws = floor_micros(micros("publish_ts"), w)
    return (
        messages.groupBy("topic", ws.alias("ws"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("message_id").alias("messages"),
            F.sum(is_heartbeat("payload").cast("long")).alias("heartbeats"),
            F.sum(payload_length("payload")).alias("bytes"),
        )
        .select(
            "topic",
            micros_to_ts("ws").alias("window_start"),
            micros_to_ts(F.col("ws") + F.lit(w)).alias("window_end"),
            "rows",
            "messages",
            "heartbeats",
            "bytes",
        )
    )


def payload_size_stats(messages: DataFrame) -> DataFrame:
    """Payload size profile per topic, in bytes."""
    size = F.octet_length("payload").cast("long")
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("payload").isNull().cast("long")).alias("null_payloads"),
        F.count_if(size == 0).alias("empty_payloads"),
        F.min(size).alias("min_bytes"),
        F.max(size).alias("max_bytes"),
        F.avg(size).alias("mean_bytes"),
        F.sum(payload_length("payload")).alias("total_bytes"),
    )


def attribute_key_usage(messages: DataFrame) -> DataFrame:
    """Per topic and attribute key: rows holding the key, rows where its value
    is null, and distinct non-null values.  Keys compare exactly."""
    return (
        messages.select("topic", F.explode("attributes").alias("attr_key", "v"))
        .groupBy("topic", "attr_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("v").isNull().cast("long")).alias("null_values"),
            F.count_distinct("v").alias("distinct_values"),
        )
    )


def team_traffic_rollup(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Daily traffic per owning team.  Traffic is reduced per topic and day
    before it meets the topic registry, so the join sees few rows."""
    per_topic = messages.groupBy("topic", day_of("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((~is_heartbeat("payload")).cast("long")).alias("real_rows"),
        F.sum(payload_length("payload")).alias("bytes"),
    )
    owners = topics.select(F.col("topic_name").alias("topic"), "owner_team").dropDuplicates(["topic"])
    return (
        per_topic.join(owners, "topic", "left")
        .groupBy("owner_team", "day")
        .agg(
            F.count_distinct("topic").alias("topics"),
            F.sum("rows").alias("rows"),
            F.sum("real_rows").alias("real_rows"),
            F.sum("bytes").alias("bytes"),
        )
    )


def daily_subscription_report(messages: DataFrame) -> DataFrame:
    """One health line per subscription and UTC day of arrival."""
    return (
        messages.groupBy("subscription", day_of("arrival_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("message_id").alias("messages"),
            F.sum(is_heartbeat("payload").cast("long")).alias("heartbeats"),
            F.sum((utf8_status("payload") != F.lit("ok")).cast("long")).alias("bad_payloads"),
            F.sum(payload_length("payload")).alias("bytes"),
        )
        .select(
            "subscription",
            "day",
            "rows",
            "messages",
            "heartbeats",
            (F.col("rows") - F.col("messages")).alias("redeliveries"),
            "bad_payloads",
            "bytes",
        )
    )


def traffic_anomalies(messages: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Topic-hours whose non-heartbeat count is ``threshold`` or more
    population standard deviations from that topic's mean for the same UTC
    hour of day.  Hours without traffic between a topic's first and last
    active hour count as zero."""
    hour = floor_micros(micros("publish_ts"), MICROS_PER_HOUR)
    counts = (
        messages.filter(~is_heartbeat("payload"))
        .groupBy("topic", hour.alias("h"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    span = counts.groupBy("topic").agg(F.min("h").alias("h0"), F.max("h").alias("h1"))
    hours = span.select("topic", F.explode(F.sequence("h0", "h1", F.lit(MICROS_PER_HOUR))).alias("h"))
    filled = hours.join(counts, ["topic", "h"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    filled = filled.withColumn("hod", F.pmod(F.floor(F.col("h") / F.lit(MICROS_PER_HOUR)), F.lit(24)))
    w = Window.partitionBy("topic", "hod")
    scored = filled.select(
        "topic",
        "h",
        "rows",
        F.avg("rows").over(w).alias("baseline_mean"),
        F.stddev_pop("rows").over(w).alias("baseline_std"),
    ).withColumn("z", (F.col("rows") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.filter((F.col("baseline_std") > 0) & (F.abs("z") >= F.lit(threshold))).select(
        "topic", micros_to_ts("h").alias("hour_start"), "rows", "baseline_mean", "baseline_std", "z"
    )


def approx_distinct_messages(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct message ids per topic and
    UTC day of publish time.  The sketch merges map-side, so a busy topic is
    never counted in one task."""
    return messages.groupBy("topic", day_of("publish_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("message_id", rsd).cast("double").alias("est_messages"),
    )
