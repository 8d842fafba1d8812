"""Late rows against panes cut anew; the arrivals are made up for the test."""

import datetime as dt
import random

from tests.test_panes import US, brute_force
from tidewire.sources.topics import read_published
from tidewire.streaming.mended_panes import MendedPaneTable

ZERO = dt.datetime(2026, 11, 2)


def _rows(spark, arrivals):
    rows = [(s, ZERO + dt.timedelta(seconds=t), 5 * US) for s, t in arrivals]
    return spark.createDataFrame(rows, "subscription string, arrival_ts timestamp, pane_us long")


def _seconds(ts):
    return (ts - ZERO).total_seconds()


def test_a_row_before_all_others_moves_every_pane(spark, scratch):
    table = MendedPaneTable(spark, scratch + "/panes", scratch + "/topics")
    table.merge(_rows(spark, [("s", 10), ("s", 14), ("s", 16), ("other", 3)]), 0)
    for merged in (True, False):
        assert table.merge(_rows(spark, [("s", 8)]), 1) is merged
        got = {(_seconds(r.pane_start), r.old_n, r.new_n, r.signal) for r in table.corrections(1).collect()}
        assert got == {(8, None, 2, None), (10, 2, None, None), (14, None, 2, None), (16, 1, None, "withdrawn")}
    signals = read_published(spark, scratch + "/topics", "mended_signals").collect()
    assert sorted((r.batch, r.subscription, _seconds(r.pane_start), r.attributes is not None) for r in signals) == [(0, "other", 3, False), (0, "s", 16, False), (1, "s", 16, True)]


def test_the_table_equals_one_run_over_all_rows(spark, scratch):
    rng = random.Random(4)
    table, seen = MendedPaneTable(spark, scratch + "/panes", scratch + "/topics"), []
    before = {}
    for run in range(4):
        new = [(f"s{rng.randrange(4)}", rng.randrange(400) if rng.random() < 0.8 else 9000 + run) for _ in range(60 if not run else 6)]
        seen += new
        table.merge(_rows(spark, new), run)
        panes = {(s, t): n for s in {s for s, _ in seen} for t, n in brute_force([t for k, t in seen if k == s], 5).items()}
        assert {(r.subscription, _seconds(r.pane_start)): r.n for r in table.read().collect()} == panes
        changed = {k: (before.get(k), panes.get(k)) for k in before.keys() | panes.keys() if before.get(k) != panes.get(k)}
        assert {(r.subscription, _seconds(r.pane_start)): (r.old_n, r.new_n) for r in table.corrections(run).collect()} == changed
        before = panes
