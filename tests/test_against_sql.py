"""Every query whose expected result SQL can state returns the same rows as
that SQL, run by DuckDB over the same tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import diff, rows_of_duckdb, rows_of_spark
from tidewire.plans import file_jobs, relay_jobs, report_jobs
from tidewire.plans.oracle import ORACLE_SQL

JOBS = {
    "read_messages": relay_jobs.read_messages,
    "publish_messages": relay_jobs.publish_messages,
    "extract_payload": relay_jobs.extract_payload,
    "drop_heartbeats": relay_jobs.drop_heartbeats,
    "wrap_records": relay_jobs.wrap_records,
    "forward_records": relay_jobs.forward_records,
    "assign_panes": relay_jobs.assign_panes,
    "count_per_pane": relay_jobs.count_per_pane,
    "incremental_pane_counts": relay_jobs.incremental_pane_counts,
    "idle_signals": relay_jobs.idle_signals,
    "heartbeat_loop": relay_jobs.heartbeat_loop,
    "filter_count_equals": relay_jobs.filter_count_equals,
    "counts_to_messages": relay_jobs.counts_to_messages,
    "heartbeat_messages": relay_jobs.heartbeat_messages,
    "relay": relay_jobs.relay_job,
    "relay_fleet": relay_jobs.relay_fleet,
    "forward_records_deduplicated": relay_jobs.forward_records_deduplicated,
    "quarantine_invalid_payloads": relay_jobs.quarantine_invalid_payloads,
    "top_topics_by_volume": report_jobs.top_topics_by_volume,
    "heartbeat_share": report_jobs.heartbeat_share,
    "sliding_traffic_rate": report_jobs.sliding_traffic_rate,
    "traffic_per_window": report_jobs.traffic_per_window,
    "payload_size_stats": report_jobs.payload_size_stats,
    "attribute_key_usage": report_jobs.attribute_key_usage,
    "team_traffic_rollup": report_jobs.team_traffic_rollup,
    "daily_subscription_report": report_jobs.daily_subscription_report,
    "traffic_anomalies": report_jobs.traffic_anomalies,
    "redelivery_report": report_jobs.redelivery_report,
    "delivery_latency_stats": report_jobs.delivery_latency_stats,
    "late_arrivals": report_jobs.late_arrivals,
    "backlog_over_time": report_jobs.backlog_over_time,
    "ordering_violations": report_jobs.ordering_violations,
    "check_subscription_config": report_jobs.check_subscription_config,
    "orphan_messages": report_jobs.orphan_messages,
    "silent_subscriptions": report_jobs.silent_subscriptions,
    "quiet_gaps": report_jobs.quiet_gaps,
    "activity_sessions": report_jobs.activity_sessions,
    "heartbeat_loop_health": report_jobs.heartbeat_loop_health,
    "approx_hot_ordering_keys": report_jobs.approx_hot_ordering_keys,
    "pane_counts_by_subscription": report_jobs.pane_counts_by_subscription,
    "idle_signals_by_subscription": report_jobs.idle_signals_by_subscription,
    "pane_count_histogram": report_jobs.pane_count_histogram,
    "pane_summary": report_jobs.pane_summary,
    "signals_by_hour_of_day": report_jobs.signals_by_hour_of_day,
    "idle_episodes": report_jobs.idle_episodes,
    "stream_status_latest": report_jobs.stream_status_latest,
    "relay_output_summary": report_jobs.relay_output_summary,
    "window_file_manifest": file_jobs.window_file_manifest,
    "file_name_collisions": file_jobs.file_name_collisions,
    "text_lines_lateness": file_jobs.text_lines_lateness,
    "resent_text_lines": file_jobs.resent_text_lines,
    "write_windowed_text": file_jobs.write_windowed_text,
    "archive_records_hourly": file_jobs.archive_records_hourly,
    "latest_record_per_key": relay_jobs.latest_record_per_key,
    "pane_length_what_if": report_jobs.pane_length_what_if,
    "archive_lines_by_day": file_jobs.archive_lines_by_day,
}

TABLES = ["topic_messages", "subscriptions", "topics", "text_lines"]
SCALES = os.environ.get("TIDEWIRE_SQL_SCALES", "sf0.01,odd").split(",")


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for scale in SCALES:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
        cons[scale] = con
    return cons


def test_every_sql_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, duck, data_dir, scale, name):
    got = rows_of_spark(JOBS[name](spark, os.path.join(data_dir, scale)))
    want = rows_of_duckdb(duck[scale], ORACLE_SQL[name])
    assert got == want, diff(got, want)
