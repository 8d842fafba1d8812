"""Panes closed by a number of rows or a time, against a plain walk."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidewire.operators.counted_panes import count_or_time_panes
from tidewire.operators.panes import seconds_to_micros

US = 1_000_000


def walked(times, d, k):
    panes = []
    for t in sorted(times):
        if not panes or panes[-1][1] == k or t >= panes[-1][0] + d:
            panes.append([t, 0])
        panes[-1][1] += 1
    return [(i, s, n, "count" if n == k else "time") for i, (s, n) in enumerate(panes, 1)]


def panes_of(spark, times, seconds, k, **kw):
    rows = [(key, t) for key, ts in times.items() for t in ts]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "subscription string, us long").withColumn("arrival_ts", F.timestamp_micros("us"))
    found = count_or_time_panes(df, seconds_to_micros(seconds), k, **kw)
    return {(r[0], *r[1:]) for r in found.withColumn("pane_start", F.unix_micros("pane_start")).collect()}


def test_rows_at_one_instant_part_into_panes(spark):
    got = panes_of(spark, {"s": [0, 0, 0, 4 * US, 6 * US]}, 5, 2)
    assert got == {("s", 1, 0, 2, "count"), ("s", 2, 0, 2, "count"), ("s", 3, 6 * US, 1, "time")}


@pytest.mark.parametrize("k,segment_rows", [(1, 1), (3, 3), (7, 10), (50, 64), (50, 1 << 18)])
def test_panes_match_a_walk(spark, k, segment_rows):
    rng = random.Random(k)
    times = {
        "steady": [i * US // 10 for i in range(700)],
        "random": [rng.randrange(200 * US) for _ in range(500)],
        "copies": [rng.randrange(9) * 2 * US for _ in range(400)],
        "one": [5],
    }
    want = {(key, *p) for key, ts in times.items() for p in walked(ts, 5 * US, k)}
    assert panes_of(spark, times, 5, k, segment_rows=segment_rows) == want


def test_no_rows_give_no_panes(spark):
    df = spark.createDataFrame([], "subscription string, arrival_ts timestamp")
    assert count_or_time_panes(df, seconds_to_micros(5)).count() == 0
