"""Reports over the message log and the registries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR
from tidewire.operators import delivery, forecast, loop_replay, pane_reports, registry, sampling, silences, traffic
from tidewire.operators.panes import DEFAULT_PANE_SECONDS, pane_counts, seconds_to_micros
from tidewire.plans.common import fleet_messages, messages, subscriptions, topics

# Panes starting before this instant train the idle forecast; later panes (the
# last two days of the recorded week) are scored.
IDLE_FORECAST_CUTOFF = dt.datetime(2026, 11, 7, tzinfo=dt.timezone.utc)


def top_topics_by_volume(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return traffic.top_topics_by_volume(messages(spark, base_dir), k)


def heartbeat_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.heartbeat_share(messages(spark, base_dir))


def sliding_traffic_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.sliding_traffic_rate(messages(spark, base_dir))


def traffic_per_window(spark: SparkSession, base_dir: str, window_seconds: int = 60) -> DataFrame:
    return traffic.traffic_per_window(messages(spark, base_dir), window_seconds)


def payload_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.payload_size_stats(messages(spark, base_dir))


def attribute_key_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.attribute_key_usage(messages(spark, base_dir))


def team_traffic_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.team_traffic_rollup(messages(spark, base_dir), topics(spark, base_dir))


def daily_subscription_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.daily_subscription_report(messages(spark, base_dir))


def traffic_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.traffic_anomalies(messages(spark, base_dir))


def approx_distinct_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.approx_distinct_messages(messages(spark, base_dir))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.redelivery_report(messages(spark, base_dir))


def delivery_latency_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.delivery_latency_stats(messages(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str, late_seconds: float = 60) -> DataFrame:
    return delivery.late_arrivals(messages(spark, base_dir), late_seconds)


def latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.latency_quantiles(messages(spark, base_dir))


def backlog_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.backlog_over_time(messages(spark, base_dir))


def ordering_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.ordering_violations(messages(spark, base_dir))


def check_subscription_config(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.check_subscription_config(subscriptions(spark, base_dir), topics(spark, base_dir))


def orphan_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.orphan_messages(messages(spark, base_dir), subscriptions(spark, base_dir), topics(spark, base_dir))


def silent_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.silent_subscriptions(messages(spark, base_dir), subscriptions(spark, base_dir))


def quiet_gaps(spark: SparkSession, base_dir: str, min_seconds: float = 600) -> DataFrame:
    return silences.quiet_gaps(messages(spark, base_dir), min_seconds)


def gap_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return silences.gap_quantiles(messages(spark, base_dir))


def activity_sessions(spark: SparkSession, base_dir: str, gap_seconds: float = 600) -> DataFrame:
    return silences.activity_sessions(messages(spark, base_dir), gap_seconds)


def heartbeat_loop_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return silences.heartbeat_loop_health(fleet_messages(spark, base_dir))


def approx_hot_ordering_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.hot_ordering_keys(messages(spark, base_dir))


def sample_payloads_per_topic(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return sampling.sample_payloads_per_topic(messages(spark, base_dir), k)


def pane_counts_by_subscription(spark: SparkSession, base_dir: str) -> DataFrame:
    return pane_reports.pane_counts_by_subscription(fleet_messages(spark, base_dir))


def idle_signals_by_subscription(spark: SparkSession, base_dir: str) -> DataFrame:
    return pane_reports.idle_signals_by_subscription(fleet_messages(spark, base_dir), subscriptions(spark, base_dir))


def _fleet_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pane_reports.fleet_pane_counts(fleet_messages(spark, base_dir))


def pane_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return pane_reports.pane_count_histogram(_fleet_counts(spark, base_dir))


def pane_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return pane_reports.pane_summary(_fleet_counts(spark, base_dir))


def signals_by_hour_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return pane_reports.signals_by_hour_of_day(_fleet_counts(spark, base_dir))


def idle_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return pane_reports.idle_episodes(fleet_messages(spark, base_dir))


def stream_status_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = fleet_messages(spark, base_dir)
    return pane_reports.stream_status_latest(msgs, pane_reports.fleet_pane_counts(msgs))


def relay_output_summary(spark: SparkSession, base_dir: str, pane_seconds: int = DEFAULT_PANE_SECONDS) -> DataFrame:
    msgs = messages(spark, base_dir)
    counts = pane_counts(msgs.select("subscription", "arrival_ts"), seconds_to_micros(pane_seconds))
    return pane_reports.relay_output_summary(msgs, counts)


def idle_forecast(spark: SparkSession, base_dir: str, cutoff: dt.datetime = IDLE_FORECAST_CUTOFF) -> DataFrame:
    """Idle probability of every pane from ``cutoff`` on, learned from the
    panes before it (by default the last two days are held out)."""
    return forecast.idle_forecast(_fleet_counts(spark, base_dir), cutoff)


def traffic_forecast(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Hourly real traffic per topic for the UTC day after the last publish
    day: each hour's mean over the up to ``days`` days before it that the log
    covers."""
    hourly = forecast.hourly_real_traffic(messages(spark, base_dir))
    first, last = hourly.agg(F.min("h"), F.max("h")).first()
    if last is None:
        return forecast.traffic_forecast(hourly, 0, days, 0)
    target = (last // MICROS_PER_DAY + 1) * MICROS_PER_DAY
    covered = min(days, target // MICROS_PER_DAY - first // MICROS_PER_DAY)
    return forecast.traffic_forecast(hourly, target - covered * MICROS_PER_DAY, covered, target)


def pane_length_what_if(spark: SparkSession, base_dir: str) -> DataFrame:
    """Idle signals of the heartbeat loop under pane lengths from 5 s to 10 min."""
    return loop_replay.pane_length_what_if(messages(spark, base_dir))
