"""Pane assignment: literal boundary cases and a brute-force comparison on
random streams, with segments small enough that the chain resolution runs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidewire.operators.panes import assign_panes, pane_counts, seconds_to_micros

US = 1_000_000


def brute_force(times, d):
    """Panes of one key by walking its sorted arrivals."""
    panes, start = {}, None
    for t in sorted(times):
        if start is None or t >= start + d:
            start = t
        panes[start] = panes.get(start, 0) + 1
    return panes


def _frame(spark, rows):
    return spark.createDataFrame(rows, "subscription string, us long").withColumn("arrival_ts", F.timestamp_micros("us"))


def _counts(df, d_seconds, **seg):
    out = pane_counts(df, seconds_to_micros(d_seconds), **seg)
    return {(r.subscription, r.s): r.n for r in out.select("subscription", F.unix_micros("pane_start").alias("s"), "n").collect()}


CASES = [
    ([2, 4, 6, 7, 11, 14, 30], {2: 3, 7: 2, 14: 1, 30: 1}),
    ([0, 0, 0, 5, 5], {0: 3, 5: 2}),
    ([0, 1, 2, 6, 12, 13, 19, 25], {0: 3, 6: 1, 12: 2, 19: 1, 25: 1}),
]


@pytest.mark.parametrize("arrivals,panes", CASES)
def test_boundary_cases(spark, arrivals, panes):
    df = _frame(spark, [("s", a * US) for a in arrivals])
    assert _counts(df, 5) == {("s", s * US): n for s, n in panes.items()}


def test_empty_input_gives_no_panes(spark):
    df = _frame(spark, [("s", 0)]).filter("false")
    assert _counts(df, 5) == {}


def test_negative_pane_length_is_refused():
    with pytest.raises(ValueError):
        seconds_to_micros(0)


@pytest.mark.parametrize("seg", [{}, {"segment_times": 40, "segment_buckets": 3}, {"segment_times": 1, "segment_buckets": 1}])
def test_random_streams_match_brute_force(spark, seg):
    rng = random.Random(7)
    rows = []
    for k in range(4):
        t = rng.randrange(10**7)
        for _ in range(300):
            t += rng.choice([0, 0, 1, 2, 3, 4, 5, 6, 9, 30, 400]) * US // 3
            rows.append((f"k{k}", t))
    rng.shuffle(rows)
    df = _frame(spark, rows)
    want = {}
    for k in {r[0] for r in rows}:
        for s, n in brute_force([u for kk, u in rows if kk == k], 5 * US).items():
            want[(k, s)] = n
    assert _counts(df, 5, **seg) == want


@pytest.mark.parametrize("seconds", [1, 5])
def test_dense_chains_are_composed_block_by_block(spark, seconds):
    rng = random.Random(3)
    times = {"steady": [i * 37_003 for i in range(3000)], "random": [rng.randrange(100 * US) for _ in range(3000)]}
    df = _frame(spark, [(k, t) for k, ts in times.items() for t in ts])
    want = {(k, s): n for k, ts in times.items() for s, n in brute_force(ts, seconds * US).items()}
    assert _counts(df, seconds, segment_times=60, segment_buckets=4, fan_in=2) == want


@pytest.mark.parametrize("seconds", [60, 600, 86_400])
def test_panes_longer_than_a_segment_may_be(spark, seconds):
    """Dense streams beside a sparse one, over several slices and with gaps."""
    rng = random.Random(5)
    times = {
        "steady": [i * 501_003 for i in range(6000)],
        "random": [rng.randrange(3000 * US) for _ in range(6000)],
        "bursts": [rng.randrange(5) * 2000 * US + rng.randrange(90 * US) for _ in range(4000)],
        "sparse": [rng.randrange(9000 * US) for _ in range(30)],
    }
    df = _frame(spark, [(k, t) for k, ts in times.items() for t in ts])
    want = {(k, s): n for k, ts in times.items() for s, n in brute_force(ts, seconds * US).items()}
    assert _counts(df, seconds, segment_times=50) == want
    tagged = assign_panes(df, seconds_to_micros(seconds), segment_times=50)
    assert {(r.subscription, r.s): r["count"] for r in tagged.groupBy("subscription", F.unix_micros("pane_start").alias("s")).count().collect()} == want


def test_row_tags_follow_the_laws(spark):
    rng = random.Random(11)
    rows = [("a", rng.randrange(0, 600) * US // 2) for _ in range(400)]
    df = _frame(spark, rows).withColumn("message_id", F.col("us").cast("string"))
    tagged = assign_panes(df, seconds_to_micros(5), segment_times=30, segment_buckets=2).select(
        F.unix_micros("arrival_ts").alias("t"), F.unix_micros("pane_start").alias("s")
    ).collect()
    assert len(tagged) == len(rows)
    times = {u for _, u in rows}
    starts = sorted({r.s for r in tagged})
    assert all(r.s <= r.t < r.s + 5 * US for r in tagged)
    assert all(s in times for s in starts)
    assert all(b - a >= 5 * US for a, b in zip(starts, starts[1:]))
