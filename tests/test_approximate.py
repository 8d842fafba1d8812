"""Queries without an exact expected result: approximations are checked
against brute-force answers within their stated tolerance, the sample by its
counts and membership, and the forecasts by held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tidewire.functions.timecols import MICROS_PER_DAY
from tidewire.operators import forecast, pane_reports
from tidewire.plans import report_jobs
from tidewire.plans.common import fleet_messages, messages
from tidewire.plans.oracle import heartbeat
from tidewire.operators.messages import real_messages

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["topic_messages", "subscriptions", "topics"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _rank_ok(values, reported, q):
    """Reported quantile is a value whose rank lies within 1% of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(reported) + 1 if reported in values else None
    hi = n - values[::-1].index(reported) if reported in values else None
    return lo is not None and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_gap_quantiles_within_rank_tolerance(spark, base, duck):
    got = {r.subscription: r for r in report_jobs.gap_quantiles(spark, base).collect()}
    rows = duck.execute(f"""
        WITH r AS (SELECT DISTINCT subscription, epoch_us(arrival_ts) AS us FROM topic_messages WHERE NOT {heartbeat()}),
        g AS (SELECT subscription, (us - lag(us) OVER (PARTITION BY subscription ORDER BY us)) / 1e6 AS gap FROM r)
        SELECT subscription, list(gap) FROM g WHERE gap IS NOT NULL GROUP BY subscription""").fetchall()
    assert len(rows) == len(got)
    for sub, gaps in rows:
        r = got[sub]
        assert r.gaps == len(gaps)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(gaps, v, q), (sub, q, v)


def test_latency_quantiles_within_rank_tolerance(spark, base, duck):
    got = {(r.topic, r.day): r for r in report_jobs.latency_quantiles(spark, base).collect()}
    rows = duck.execute("""
        WITH f AS (SELECT subscription, message_id, arg_min(topic, arrival_ts) AS topic,
                          arg_min(publish_ts, arrival_ts) AS p, min(arrival_ts) AS a FROM topic_messages GROUP BY ALL)
        SELECT topic, CAST(p AT TIME ZONE 'UTC' AS DATE), list((epoch_us(a) - epoch_us(p)) / 1e6) FROM f GROUP BY ALL""").fetchall()
    assert len(rows) == len(got)
    for topic, day, lat in rows:
        r = got[(topic, day)]
        assert r.messages == len(lat)
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert _rank_ok(lat, v, q), (topic, day, q, v)


def test_distinct_estimate_within_five_percent(spark, base, duck):
    got = {(r.topic, r.day): (r.rows, r.est_messages) for r in report_jobs.approx_distinct_messages(spark, base).collect()}
    exact = duck.execute("""SELECT topic, CAST(publish_ts AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT message_id)
                            FROM topic_messages GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for topic, day, rows, distinct in exact:
        g_rows, est = got[(topic, day)]
        assert g_rows == rows
        assert abs(est - distinct) <= 0.05 * distinct


def test_sample_counts_and_membership(spark, base):
    msgs = messages(spark, base)
    sample = report_jobs.sample_payloads_per_topic(spark, base, k=20).collect()
    counts = {r.topic: r.c for r in real_messages(msgs).groupBy("topic").agg(F.count(F.lit(1)).alias("c")).collect()}
    drawn = Counter(r.topic for r in sample)
    assert drawn == Counter({t: min(20, c) for t, c in counts.items()})
    pool = Counter(
        (r.topic, r.message_id, r.arrival_ts, bytes(r.payload) if r.payload is not None else None)
        for r in real_messages(msgs).select("topic", "message_id", "arrival_ts", "payload").collect()
    )
    taken = Counter((r.topic, r.message_id, r.arrival_ts, bytes(r.payload) if r.payload is not None else None) for r in sample)
    assert all(pool[k] >= v for k, v in taken.items())


def _auc(scored):
    """Area under the ROC curve of (score, label) pairs, ties counted half."""
    pos = [s for s, y in scored if y]
    neg = [s for s, y in scored if not y]
    if not pos or not neg:
        return float("nan")
    order = sorted(scored, key=lambda x: x[0])
    ranks, i = {}, 0
    while i < len(order):
        j = i
        while j < len(order) and order[j][0] == order[i][0]:
            j += 1
        for k in range(i, j):
            ranks.setdefault(order[k][0], (i + j + 1) / 2)
        i = j
    rank_sum = sum(ranks[s] for s in pos)
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_idle_forecast_beats_the_training_rate(spark, base):
    counts = pane_reports.fleet_pane_counts(fleet_messages(spark, base)).persist()
    model = forecast.idle_forecast(counts, report_jobs.IDLE_FORECAST_CUTOFF).collect()
    baseline = forecast.training_idle_rate(counts, report_jobs.IDLE_FORECAST_CUTOFF).collect()
    cutoff = report_jobs.IDLE_FORECAST_CUTOFF.replace(tzinfo=None)
    assert all(r.pane_start >= cutoff for r in model)
    assert len(model) == len(baseline)
    auc_model = _auc([(r.p_idle, r.idle) for r in model])
    auc_base = _auc([(r.p_idle, r.idle) for r in baseline])
    print("idle forecast AUC", auc_model, "baseline", auc_base)
    assert auc_model >= 0.6 and auc_model >= auc_base, (auc_model, auc_base)
    counts.unpersist()


def test_traffic_forecast_beats_last_day_on_held_out_day(spark, base):
    hourly = forecast.hourly_real_traffic(messages(spark, base)).persist()
    day0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    start = int(day0.timestamp()) * 1_000_000
    held_out = start + 6 * MICROS_PER_DAY  # 8 November, forecast from the six days before it
    pred = {(r.topic, r.hour_start): r.forecast_rows for r in forecast.traffic_forecast(hourly, start, 6, held_out).collect()}
    actual = defaultdict(float)
    last_day = defaultdict(float)
    for r in hourly.collect():
        if held_out <= r.h < held_out + MICROS_PER_DAY:
            actual[(r.topic, r.h)] += r.rows
        if held_out - MICROS_PER_DAY <= r.h < held_out:
            last_day[(r.topic, r.h + MICROS_PER_DAY)] += r.rows
    keys = {(t, int(h.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000) for t, h in pred}
    by_key = {(t, int(h.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000): v for (t, h), v in pred.items()}
    err_model = sum(abs(by_key[k] - actual.get(k, 0.0)) for k in keys)
    err_naive = sum(abs(last_day.get(k, 0.0) - actual.get(k, 0.0)) for k in keys)
    assert err_model <= err_naive, (err_model, err_naive)
    hourly.unpersist()
