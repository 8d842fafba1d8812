"""Forecasts from the recorded log: whether a subscription's next pane will
signal idle, and next-day hourly traffic per topic."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.payload import is_heartbeat
from tidewire.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, micros, micros_to_ts

_FEATURES = [
    "log_silence",
    "log_mean_n_10",
    "prev_idle",
    "idle_rate_10",
    "idle_rate_100",
    "idle_rate_all",
    "log_prev_n",
    "log_prev_gap",
    "hod_sin",
    "hod_cos",
]


def pane_features(counts: DataFrame) -> DataFrame:
    """Per pane, features known when it opens: the history of earlier panes of
    its subscription, the silence since the previous pane closed and the hour
    of day.  The label ``idle`` is whether the pane itself holds exactly one
    row; its count is never used."""
    w = Window.partitionBy("subscription").orderBy("pane_start")
    idle = (F.col("n") == 1).cast("double")
    hod = F.pmod(F.floor(micros("pane_start") / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("double")
    prev_start = F.lag(micros("pane_start")).over(w)
    prev_prev_start = F.lag(micros("pane_start"), 2).over(w)
    return counts.select(
        "subscription",
        "pane_start",
        (F.col("n") == 1).alias("idle"),
        F.coalesce(F.lag(idle).over(w), F.lit(0.0)).alias("prev_idle"),
        F.coalesce(F.avg(idle).over(w.rowsBetween(-10, -1)), F.lit(0.0)).alias("idle_rate_10"),
        F.coalesce(F.avg(idle).over(w.rowsBetween(-100, -1)), F.lit(0.0)).alias("idle_rate_100"),
        F.coalesce(F.avg(idle).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("idle_rate_all"),
        F.log1p(F.coalesce(F.lag("n").over(w), F.lit(0)).cast("double")).alias("log_prev_n"),
        F.log1p(F.coalesce((prev_start - prev_prev_start) / F.lit(1e6), F.lit(0.0))).alias("log_prev_gap"),
        F.log1p(
            F.greatest(
                F.coalesce((micros("pane_start") - prev_start) / F.lit(1e6) - F.col("pane_seconds"), F.lit(0.0)),
                F.lit(0.0),
            )
        ).alias("log_silence"),
        F.log1p(F.coalesce(F.avg("n").over(w.rowsBetween(-10, -1)), F.lit(0.0))).alias("log_mean_n_10"),
        F.sin(hod * F.lit(2 * 3.141592653589793 / 24)).alias("hod_sin"),
        F.cos(hod * F.lit(2 * 3.141592653589793 / 24)).alias("hod_cos"),
    )


def idle_forecast(counts: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Train a logistic regression on panes starting before ``cutoff`` and
    score every later pane: subscription, pane_start, idle, p_idle."""
    feats = pane_features(counts)
    cut = F.lit(cutoff).cast("timestamp")
    train = feats.filter(F.col("pane_start") < cut).withColumn("label", F.col("idle").cast("double"))
    test = feats.filter(F.col("pane_start") >= cut)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.001, featuresCol="features", labelCol="label"),
        ]
    ).fit(train)
    return model.transform(test).select(
        "subscription", "pane_start", "idle", vector_to_array("probability")[1].alias("p_idle")
    )


def training_idle_rate(counts: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Baseline score: each later pane scored by its subscription's idle rate
    over the training panes."""
    cut = F.lit(cutoff).cast("timestamp")
    rate = (
        counts.filter(F.col("pane_start") < cut)
        .groupBy("subscription")
        .agg(F.avg((F.col("n") == 1).cast("double")).alias("p_idle"))
    )
    return (
        counts.filter(F.col("pane_start") >= cut)
        .join(rate, "subscription", "left")
        .select("subscription", "pane_start", (F.col("n") == 1).alias("idle"), F.coalesce("p_idle", F.lit(0.0)).alias("p_idle"))
    )


def hourly_real_traffic(messages: DataFrame) -> DataFrame:
    """Non-heartbeat rows per topic and UTC hour of publish time (micros)."""
    return (
        messages.filter(~is_heartbeat("payload"))
        .groupBy("topic", (micros("publish_ts") - F.pmod(micros("publish_ts"), F.lit(MICROS_PER_HOUR))).alias("h"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def traffic_forecast(hourly: DataFrame, first_day_us: int, days: int, target_day_us: int) -> DataFrame:
    """Forecast of each topic's hourly traffic on the UTC day starting at
    ``target_day_us``: per hour of day, the mean over the ``days`` days
    starting at ``first_day_us`` (hours without traffic count as zero).

    Columns: topic, hour_start, forecast_rows.
    """
    end = first_day_us + days * MICROS_PER_DAY
    window = hourly.filter((F.col("h") >= F.lit(first_day_us)) & (F.col("h") < F.lit(end)))
    per_hod = window.groupBy("topic", F.pmod(F.floor(F.col("h") / F.lit(MICROS_PER_HOUR)), F.lit(24)).alias("hod")).agg(
        (F.sum("rows") / F.lit(float(days))).alias("forecast_rows")
    )
    topics = hourly.select("topic").distinct()
    hods = topics.select("topic", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    return (
        hods.join(per_hod, ["topic", "hod"], "left")
        .select(
            "topic",
            micros_to_ts(F.lit(target_day_us) + F.col("hod") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
            F.coalesce("forecast_rows", F.lit(0.0)).alias("forecast_rows"),
        )
    )
