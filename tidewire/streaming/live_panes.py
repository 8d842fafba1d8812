"""Panes of a live stream, cut by the clock and, if wanted, by size.

A pane opens when a subscription's row is taken in while none is open.  It
closes once it holds ``pane_rows`` rows, or else when its timer goes off, D
seconds after it opened.  The timer also goes off when no new rows come.  Rows
taken in before it does still join the pane.

Rows are counted per partition first, so the state sees one small row for each
subscription and partition of a micro-batch, and holds one for each open pane.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidewire.session import ship_package

#: A closed pane: when it opened, was due and closed, and its first row's topic.
CLOSED = "subscription string, topic string, pane_start timestamp, due_ts timestamp, closed_ts timestamp, n long"

#: Timers need a state store that can look them up by time.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows per subscription, and a topic, within one partition of a micro-batch."""
    frames = [b for b in batches if len(b)]
    if frames:
        yield pd.concat(frames).groupby("subscription", sort=False, dropna=False)["topic"].agg(["first", "size"]).reset_index()


class _ClockPanes(StatefulProcessor):
    def __init__(self, pane_ms: int, pane_rows: int | None):
        self.pane_ms, self.pane_rows = pane_ms, pane_rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "topic string, start_ms long, n long")

    def _closed(self, key, panes: list[tuple[str, int, int]]) -> pd.DataFrame:
        topics, starts, counts = zip(*panes)
        opened = pd.to_datetime(list(starts), unit="ms")
        return pd.DataFrame(
            {
                "subscription": key[0],
                "topic": topics,
                "pane_start": opened,
                "due_ts": opened + pd.Timedelta(self.pane_ms, "ms"),
                "closed_ts": pd.Timestamp(int(time.time() * 1000), unit="ms"),
                "n": counts,
            }
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows))
        topic, now, full = new["first"].iloc[0], int(time.time() * 1000), []
        left, start, n = int(new["size"].sum()), None, 0
        if self.open.exists():
            topic, start, n = self.open.get()
        before = start
        while left:
            start = now if start is None else start
            taken = min(left, self.pane_rows - n) if self.pane_rows else left
            left, n = left - taken, n + taken
            if n == self.pane_rows:
                full.append((topic, start, n))
                start, n = None, 0
        if start != before:
            if before is not None:
                self.handle.deleteTimer(before + self.pane_ms)
            if start is not None:
                self.handle.registerTimer(start + self.pane_ms)
        if start is None:
            self.open.clear()
        else:
            self.open.update((topic, start, n))
        if full:
            yield self._closed(key, full)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.open.exists():
            pane = self.open.get()
            if pane[1] + self.pane_ms <= expiredTimerInfo.getExpiryTimeInMs():
                self.open.clear()
                yield self._closed(key, [tuple(pane)])

    def close(self) -> None:
        pass


def live_panes(messages: DataFrame, pane_seconds: float, pane_rows: int | None = None) -> DataFrame:
    """Closed panes of a stream of (subscription, topic, ...), as in CLOSED.

    Start the query with the settings in STATE_STORE and a trigger much shorter
    than the pane length: a pane closes with the first micro-batch after it is
    due."""
    if pane_seconds <= 0 or (pane_rows is not None and pane_rows < 1):
        raise ValueError("panes need a positive length and room for a row")
    ship_package(messages.sparkSession)
    counts = messages.select("subscription", "topic").mapInPandas(_partial_counts, "subscription string, first string, size long")
    return counts.groupBy("subscription").transformWithStateInPandas(
        _ClockPanes(int(pane_seconds * 1000), pane_rows), CLOSED, "append", "ProcessingTime"
    )
