"""Physical plans: column pruning reaches the scan, top-k filters run before
the shuffle, and reports stay inside the JVM (no Python stages) unless they
walk panes."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from tidewire.plans import file_jobs, relay_jobs, report_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _read_schemas(plan: str) -> list[set[str]]:
    return [set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<(.*)>", plan)]


@pytest.mark.parametrize(
    "job,columns",
    [
        (report_jobs.heartbeat_share, {"subscription", "arrival_ts", "payload"}),
        (report_jobs.top_topics_by_volume, {"topic", "arrival_ts", "payload"}),
        (report_jobs.payload_size_stats, {"topic", "payload"}),
        (report_jobs.redelivery_report, {"subscription", "message_id", "arrival_ts", "delivery_attempt"}),
    ],
)
def test_scan_reads_only_needed_columns(spark, base, job, columns):
    schemas = _read_schemas(_plan(job(spark, base)))
    assert schemas and all(s <= columns for s in schemas), schemas


@pytest.mark.parametrize("job", [report_jobs.top_topics_by_volume, report_jobs.sample_payloads_per_topic])
def test_top_k_is_limited_before_the_shuffle(spark, base, job):
    plan = _plan(job(spark, base))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.daily_subscription_report,
        report_jobs.ordering_violations,
        report_jobs.activity_sessions,
        report_jobs.backlog_over_time,
        report_jobs.traffic_anomalies,
        file_jobs.window_file_manifest,
        relay_jobs.drop_heartbeats,
    ],
)
def test_reports_run_without_python(spark, base, job):
    plan = _plan(job(spark, base))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_pane_walk_is_the_only_python(spark, base):
    plan = _plan(relay_jobs.count_per_pane(spark, base))
    assert "FlatMapGroupsInPandas" in plan
    assert not re.search(r"ArrowEvalPython|BatchEvalPython", plan)
