"""Panes that close after a number of rows or a time, whichever comes first.

Rows of a key are numbered in arrival order and cut into segments of a fixed
number of rows.  A pane holds at most K rows, so the pane open at the end of a
segment reaches at most K - 1 rows into the next one: how a segment hands over
is a map of K offsets, whatever its traffic.  The maps of a key are followed
in order, and every segment is then walked from its known offset.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.timecols import MICROS_PER_SECOND, micros, micros_to_ts
from tidewire.session import checkpoint_dir, ship_package

DEFAULT_PANE_ROWS = 50

#: Rows that one task walks at a time.
SEGMENT_ROWS = 1 << 18


def _numbered(times: DataFrame) -> DataFrame:
    """Adds ``p``, the rows of the key before each distinct time: a running sum
    over seconds, then one inside each second."""
    second = F.floor(F.col("t") / F.lit(MICROS_PER_SECOND)).cast("long")
    times = times.withColumn("s", second)
    before = Window.partitionBy("k", "d").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("k", "d", "s").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    seconds = times.groupBy("k", "d", "s").agg(F.sum("n").alias("m"))
    seconds = seconds.select("k", "d", "s", F.coalesce(F.sum("m").over(before), F.lit(0)).alias("earlier"))
    return times.join(seconds, ["k", "d", "s"]).select(
        "k", "d", "t", "n", (F.col("earlier") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("p")
    )


def _next_starts(pdf: pd.DataFrame, first: int, size: int, k: int, d: int) -> tuple[np.ndarray, np.ndarray]:
    """Arrivals from row ``first`` on, K beyond the segment's end included, and
    for each the row that opens the following pane."""
    pdf = pdf.sort_values("p")
    start = np.maximum(pdf["p"].to_numpy(), first)
    end = np.minimum((pdf["p"] + pdf["n"]).to_numpy(), first + size + k)
    t = np.repeat(pdf["t"].to_numpy(), np.maximum(end - start, 0))
    return t, np.minimum(np.arange(len(t)) + k, np.searchsorted(t, t + d, side="left"))


def count_or_time_panes(
    df: DataFrame,
    pane_us: Column,
    pane_rows: int = DEFAULT_PANE_ROWS,
    key: str = "subscription",
    ts_col: str = "arrival_ts",
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """One row per pane: the key, ``pane_no`` from 1, ``pane_start``, ``n`` and
    ``closed_by`` ('count' if it holds ``pane_rows`` rows, else 'time')."""
    if pane_rows < 1:
        raise ValueError("a pane must hold at least one row")
    size, k = max(segment_rows, pane_rows), pane_rows
    checkpoint_dir(df.sparkSession)
    ship_package(df.sparkSession)
    times = (
        df.select(F.col(key).alias("k"), pane_us.cast("long").alias("d"), micros(ts_col).alias("t"))
        .groupBy("k", "d", "t")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # rows that are the last K of what a segment sees belong to the next one too
    first = F.greatest(F.floor((F.col("p") - k) / size), F.lit(0)).cast("long")
    last = F.floor((F.col("p") + F.col("n") - 1) / size).cast("long")
    rows = _numbered(times).withColumn("g", F.explode(F.sequence(first, last)))
    rows = rows.repartition("k", "d", "g").checkpoint()

    def handover(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        name, d, g = group
        t, after = _next_starts(pdf, g * size, size, k, d)
        after = np.append(after, len(t))
        inside = np.arange(len(after)) < min(size, len(t))
        after, panes = np.where(inside, after, np.arange(len(after))), inside.astype(np.int64)
        while inside[after].any():
            panes, after = panes + panes[after], after[after]
        entry = np.minimum(np.arange(k), len(t))
        return pd.DataFrame(
            {"k": [name], "d": [d], "g": [g], "exits": [np.maximum(after[entry] - size, 0)], "panes": [panes[entry]]}
        )

    def entries(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        found, offset, panes = [], 0, 0
        for row in pdf.sort_values("g").itertuples():
            found.append((*group, row.g, offset, panes))
            offset, panes = int(row.exits[offset]), panes + int(row.panes[offset])
        return pd.DataFrame(found, columns=["k", "d", "g", "entry", "earlier"])

    def walk(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        name, d, g = group
        t, after = _next_starts(pdf, g * size, size, k, d)
        after, at, starts = after.tolist(), int(pdf["entry"].iloc[0]), []
        while at < min(size, len(t)):
            starts.append(at)
            at = after[at]
        starts = np.array(starts, dtype=np.int64)
        return pd.DataFrame(
            {
                "k": name,
                "pane_no": np.arange(len(starts)) + 1 + int(pdf["earlier"].iloc[0]),
                "s": t[starts],
                "n": np.array(after, dtype=np.int64)[starts] - starts,
            }
        )

    kind = df.schema[key].dataType.simpleString()
    maps = rows.groupBy("k", "d", "g").applyInPandas(
        handover, f"k {kind}, d long, g long, exits array<long>, panes array<long>"
    )
    known = maps.groupBy("k", "d").applyInPandas(entries, f"k {kind}, d long, g long, entry long, earlier long")
    panes = (
        rows.join(known, ["k", "d", "g"])
        .groupBy("k", "d", "g")
        .applyInPandas(walk, f"k {kind}, pane_no long, s long, n long")
    )
    return panes.select(
        F.col("k").alias(key),
        "pane_no",
        micros_to_ts("s").alias("pane_start"),
        "n",
        F.when(F.col("n") == k, "count").otherwise("time").alias("closed_by"),
    )
