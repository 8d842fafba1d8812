"""Delivery reports: redeliveries, latency, lateness, backlog and ordering,
plus forwarding each message once and validating payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.payload import decode_payload, encode_text, is_heartbeat, utf8_status
from tidewire.functions.timecols import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    day_of,
    floor_micros,
    micros,
    micros_to_ts,
    seconds_between,
)
from tidewire.operators.messages import first_deliveries, first_deliveries_with_topic
from tidewire.operators.ordered import max_before


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Messages delivered two or more times, per subscription.

    Deliveries are first counted per arrival instant, so the distinct-arrival
    count needs no separate distinct aggregation.
    """
    per_arrival = messages.groupBy("subscription", "message_id", "arrival_ts").agg(
        F.count(F.lit(1)).alias("k"), F.max("delivery_attempt").alias("a")
    )
    return (
        per_arrival.groupBy("subscription", "message_id")
        .agg(
            F.sum("k").alias("deliveries"),
            F.count(F.lit(1)).alias("distinct_arrivals"),
            F.min("arrival_ts").alias("first_arrival_ts"),
            F.max("arrival_ts").alias("last_arrival_ts"),
            F.max("a").alias("max_attempt"),
        )
        .filter(F.col("deliveries") >= 2)
        .select(
            "subscription",
            "message_id",
            "deliveries",
            "distinct_arrivals",
            "first_arrival_ts",
            "last_arrival_ts",
            seconds_between("last_arrival_ts", "first_arrival_ts").alias("redelivery_seconds"),
            F.col("max_attempt").cast("int").alias("max_attempt"),
        )
    )


def delivery_latency_stats(messages: DataFrame) -> DataFrame:
    """Minimum, mean and maximum first-delivery latency per subscription and
    UTC hour of publish time."""
    first = first_deliveries(messages)
    return first.groupBy(
        "subscription", micros_to_ts(floor_micros(micros("publish_ts"), MICROS_PER_HOUR)).alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("latency_seconds").alias("min_latency"),
        F.avg("latency_seconds").alias("mean_latency"),
        F.max("latency_seconds").alias("max_latency"),
    )


def late_arrivals(messages: DataFrame, late_seconds: float = 60) -> DataFrame:
    """Messages whose first delivery came more than ``late_seconds`` after
    publishing."""
    return (
        first_deliveries(messages)
        .filter(F.col("latency_seconds") > F.lit(float(late_seconds)))
        .select(
            "subscription",
            "message_id",
            "publish_ts",
            "first_arrival_ts",
            F.col("latency_seconds").alias("lateness_seconds"),
        )
    )


def latency_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate first-delivery latency quantiles per topic and UTC day of
    publish time.  ``percentile_approx`` sketches merge map-side; with the
    default accuracy the rank error stays far below one percent."""
    q = F.percentile_approx("latency_seconds", [0.5, 0.95, 0.99], accuracy)
    return (
        first_deliveries_with_topic(messages)
        .groupBy("topic", day_of("publish_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
        .select("topic", "day", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def backlog_over_time(messages: DataFrame) -> DataFrame:
    """Per subscription and whole UTC minute t: messages published at or
    before t and first delivered after t, and the age of the oldest.

    Messages that wait over the same minutes are counted together first, so the
    rows per minute grow with the different waits, not with the traffic.
    """
    first = first_deliveries(messages).select(
        "subscription", micros("publish_ts").alias("p"), micros("first_arrival_ts").alias("a")
    )
    m = F.lit(MICROS_PER_MINUTE)
    lo = F.ceil(F.col("p") / m) * m  # first whole minute at or after publishing
    hi = (F.ceil(F.col("a") / m) - 1) * m  # last whole minute before the first delivery
    spans = first.select("subscription", "p", lo.cast("long").alias("lo"), hi.cast("long").alias("hi")).filter(
        F.col("lo") <= F.col("hi")
    )
    waits = spans.groupBy("subscription", "lo", "hi").agg(F.count(F.lit(1)).alias("n"), F.min("p").alias("p"))
    return (
        waits.select("subscription", "p", "n", F.explode(F.sequence("lo", "hi", m)).alias("t"))
        .groupBy("subscription", "t")
        .agg(F.sum("n").alias("backlog"), F.min("p").alias("oldest"))
        .select(
            "subscription",
            micros_to_ts("t").alias("minute"),
            "backlog",
            ((F.col("t") - F.col("oldest")) / F.lit(1e6)).alias("oldest_age_seconds"),
        )
    )


def ordering_violations(messages: DataFrame) -> DataFrame:
    """Deliveries within an ordering key that arrived after some row published
    later than them.  The running maximum of publish times is computed per
    time bucket and carried across buckets, so one busy key is not scanned by
    one task."""
    keyed = messages.filter(F.col("ordering_key").isNotNull()).select(
        "subscription",
        "ordering_key",
        "message_id",
        "arrival_ts",
        "publish_ts",
        micros("arrival_ts").alias("_t"),
        micros("publish_ts").alias("_p"),
    )
    scanned = max_before(keyed, ["subscription", "ordering_key"], "_t", "_p", "_mp")
    return scanned.filter(F.col("_mp") > F.col("_p")).select(
        "subscription",
        "ordering_key",
        "message_id",
        "arrival_ts",
        "publish_ts",
        micros_to_ts("_mp").alias("max_prior_publish_ts"),
    )


def forward_records_deduplicated(messages: DataFrame) -> DataFrame:
    """Each non-heartbeat message once, from its earliest delivery (ties go to
    the smaller payload bytes), with its delivery count."""
    real = messages.filter(~is_heartbeat("payload")).withColumn(
        "_pl", F.coalesce("payload", F.lit(b"").cast("binary"))
    )
    first = F.struct("arrival_ts", "_pl", "publish_ts")
    return (
        real.groupBy("subscription", "message_id")
        .agg(F.min(first).alias("_f"), F.count(F.lit(1)).alias("deliveries"))
        .select(
            "subscription",
            "message_id",
            F.col("_f.publish_ts").alias("publish_ts"),
            F.col("_f.arrival_ts").alias("first_arrival_ts"),
            "deliveries",
            encode_text(decode_payload(F.col("_f._pl"))).alias("payload"),
        )
    )


def quarantine_status(messages: DataFrame) -> DataFrame:
    """Every row with its payload status ('ok', 'null_payload' or
    'invalid_utf8') and, for 'ok' rows, its exact text."""
    status = utf8_status("payload")
    return messages.select(
        "subscription",
        "message_id",
        "arrival_ts",
        status.alias("status"),
        F.when(status == F.lit("ok"), F.col("payload").cast("string")).alias("text"),
        "payload",
    )
