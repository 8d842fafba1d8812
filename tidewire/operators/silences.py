"""Silences and sessions in each subscription's traffic.

All of these follow consecutive arrivals per subscription.  They use the
bucketed ordered scans, so a busy subscription is spread over many tasks.
Scans that follow the arrivals several times do so over a checkpointed table of
distinct arrival times, which is read from the log once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.payload import is_heartbeat
from tidewire.functions.timecols import MICROS_PER_SECOND, micros, micros_to_ts
from tidewire.operators.ordered import carry_last, consecutive_pairs
from tidewire.session import checkpoint_dir


def _real_times(messages: DataFrame) -> DataFrame:
    return messages.filter(~is_heartbeat("payload")).select("subscription", micros("arrival_ts").alias("t"))


def _gap_seconds(prev: str = "prev", t: str = "t") -> Column:
    return (F.col(t) - F.col(prev)) / F.lit(float(MICROS_PER_SECOND))


def quiet_gaps(messages: DataFrame, min_seconds: float = 600) -> DataFrame:
    """Silences of at least ``min_seconds`` between consecutive distinct
    non-heartbeat arrivals of a subscription."""
    pairs = consecutive_pairs(_real_times(messages), ["subscription"])
    return pairs.filter(F.col("t") - F.col("prev") >= F.lit(int(min_seconds * MICROS_PER_SECOND))).select(
        "subscription",
        micros_to_ts("prev").alias("gap_start"),
        micros_to_ts("t").alias("gap_end"),
        _gap_seconds().alias("gap_seconds"),
    )


def gap_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count and approximate 50th, 90th and 99th percentiles of the gaps
    between consecutive distinct non-heartbeat arrivals per subscription."""
    pairs = consecutive_pairs(_real_times(messages), ["subscription"])
    q = F.percentile_approx(_gap_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (
        pairs.groupBy("subscription")
        .agg(F.count(F.lit(1)).alias("gaps"), q.alias("q"))
        .select("subscription", "gaps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def activity_sessions(messages: DataFrame, gap_seconds: float = 600) -> DataFrame:
    """Sessions of non-heartbeat traffic per subscription, split wherever the
    gap to the previous distinct arrival is ``gap_seconds`` or more."""
    real = messages.filter(~is_heartbeat("payload")).select(
        "subscription", "message_id", micros("arrival_ts").alias("t")
    )
    g = int(gap_seconds * MICROS_PER_SECOND)
    checkpoint_dir(messages.sparkSession)
    arrivals = real.select("subscription", "t").distinct().checkpoint()
    pairs = consecutive_pairs(arrivals, ["subscription"])
    breaks = pairs.filter(F.col("t") - F.col("prev") >= F.lit(g)).select("subscription", "t")
    firsts = arrivals.groupBy("subscription").agg(F.min("t").alias("t"))
    starts = breaks.unionByName(firsts).withColumn("_start", F.col("t"))
    times = arrivals.join(starts, ["subscription", "t"], "left")
    sessions = carry_last(times, ["subscription"], "t", "_start", "session")
    return (
        real.join(sessions.select("subscription", "t", "session"), ["subscription", "t"])
        .groupBy("subscription", "session")
        .agg(
            F.max("t").alias("_end"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("message_id").alias("messages"),
        )
        .select(
            "subscription",
            micros_to_ts("session").alias("session_start"),
            micros_to_ts("_end").alias("session_end"),
            "rows",
            "messages",
        )
    )


def heartbeat_loop_health(messages_with_panes: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct heartbeat arrivals longer than twice
    the subscription's pane length, with the non-heartbeat rows strictly
    inside each gap.  Expects ``pane_seconds`` on every row."""
    checkpoint_dir(messages_with_panes.sparkSession)
    rows = (
        messages_with_panes.groupBy(
            "subscription", "pane_seconds", micros("arrival_ts").alias("t"), is_heartbeat("payload").alias("hb")
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    beats = rows.filter("hb").select("subscription", "pane_seconds", "t")
    pairs = consecutive_pairs(beats, ["subscription", "pane_seconds"])
    gaps = pairs.filter(F.col("t") - F.col("prev") > F.col("pane_seconds") * F.lit(2 * MICROS_PER_SECOND))
    # every real row takes the latest heartbeat arrival at or before it
    marks = beats.select("subscription", "t", F.lit(0).cast("long").alias("n"), F.col("t").alias("_v"))
    reals = rows.filter(~F.col("hb")).select("subscription", "t", "n", F.lit(None).cast("long").alias("_v"))
    carried = carry_last(marks.unionByName(reals).withColumn("_real", F.col("_v").isNull()), ["subscription"], "t", "_v", "_hb")
    inside = (
        carried.filter(F.col("_real") & (F.col("_hb") < F.col("t")))
        .groupBy("subscription", F.col("_hb").alias("prev"))
        .agg(F.sum("n").alias("real_rows"))
    )
    return gaps.join(inside, ["subscription", "prev"], "left").select(
        "subscription",
        micros_to_ts("prev").alias("gap_start"),
        micros_to_ts("t").alias("gap_end"),
        _gap_seconds().alias("gap_seconds"),
        F.coalesce("real_rows", F.lit(0)).cast("long").alias("real_rows"),
    )
