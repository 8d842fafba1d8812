"""Bucketed ordered scans against brute force, with one-second buckets so
that most steps cross a bucket boundary."""

from __future__ import annotations

import random
from collections import defaultdict

from tidewire.operators.ordered import carry_last, consecutive_pairs, max_before


def _rows(seed, n=600):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = rng.choice(["a", "b", "c"])
        t = rng.randrange(0, 40) * 250_000  # quarter seconds: ties and gaps
        v = rng.randrange(1000) if rng.random() < 0.3 else None
        out.append((k, t, v))
    return out


def test_consecutive_pairs(spark):
    rows = _rows(1)
    df = spark.createDataFrame([(k, t) for k, t, _ in rows], "k string, t long")
    got = sorted((r.k, r.prev, r.t) for r in consecutive_pairs(df, ["k"], bucket_seconds=1).collect())
    by = defaultdict(set)
    for k, t, _ in rows:
        by[k].add(t)
    want = sorted((k, a, b) for k, ts in by.items() for a, b in zip(sorted(ts), sorted(ts)[1:]))
    assert got == want


def test_carry_last(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = [(r.k, r.t, r.v, r.c) for r in carry_last(df, ["k"], "t", "v", "c", bucket_seconds=1).collect()]
    want = []
    for k, t, v in rows:
        marked = [(tt, vv) for kk, tt, vv in rows if kk == k and tt <= t and vv is not None]
        # the last marked value at or before t; among equal times any marked value of that time
        if not marked:
            want.append((k, t, v, None))
            continue
        top = max(tt for tt, _ in marked)
        choices = {vv for tt, vv in marked if tt == top}
        want.append((k, t, v, choices))
    assert len(got) == len(want)
    by_key = defaultdict(list)
    for k, t, v, c in got:
        by_key[(k, t)].append(c)
    for k, t, v, w in want:
        cs = by_key[(k, t)]
        assert (w is None and all(c is None for c in cs)) or (w is not None and all(c in w for c in cs))


def test_max_before(spark):
    rows = [(k, t, v if v is not None else 0) for k, t, v in _rows(3)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = sorted((r.k, r.t, r.v, r.m) for r in max_before(df, ["k"], "t", "v", "m", bucket_seconds=1).collect())
    want = []
    for k, t, v in rows:
        earlier = [vv for kk, tt, vv in rows if kk == k and tt < t]
        want.append((k, t, v, max(earlier) if earlier else None))
    assert got == sorted(want, key=lambda x: (x[0], x[1], x[2], -1 if x[3] is None else x[3]))
