"""Panes: cut each key's stream into intervals that open at their first
arrival and close D later.

A pane opens at the earliest arrival ``s`` not yet covered and holds the
arrivals in ``[s, s + D)``; the next pane opens at the first arrival at or
after ``s + D``.  Each start depends on the previous one, so no single window
function gives the answer, and a busy key can hold a large share of all rows.
The assignment is therefore split so that no task ever holds a whole key:

1. Rows are reduced to distinct arrival times per key with their row counts.
2. Time is cut into buckets of width D.  A bucket holds at most one pane
   start, and only a start in the bucket just before can cover part of it.
3. Consecutive buckets are grouped into segments of bounded size.  For every
   segment, a vectorised walk computes the map from "pane start in the bucket
   before the segment" (or none) to "pane start in the segment's last bucket"
   (or none).  Greedy chains merge quickly, so each map shrinks to a few runs
   of entries that share an exit.
4. Segment entries are resolved along chains of segments.  A chain breaks
   wherever a segment's exit does not depend on its entry (the usual case) or
   a gap of empty buckets resets the walk.  The maps of longer chains, which
   dense traffic makes, are composed block by block, a few maps per task.
5. Each segment is walked once more from its known entry, giving every bucket
   its pane start and the start carried in from the bucket before.

Keys with a bucket that is larger than a segment may be don't take part in this:
their pane starts are found by joins over all their times (``dense_panes``).

Rows join back to the bucket table on (key, bucket) to get their pane start.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewire.functions.timecols import MICROS_PER_SECOND, micros, micros_to_ts
from tidewire.operators.dense_panes import SLICE, dense_buckets
from tidewire.session import checkpoint_dir, ship_package

# Default pane length in seconds.
DEFAULT_PANE_SECONDS = 5

# Distinct arrival times per segment walked in one pandas call, and the most
# buckets in one segment.  They bound a task's memory whatever the traffic of
# the busiest key and whatever D.
SEGMENT_TIMES = 1 << 20
SEGMENT_BUCKETS = 1 << 20

# Maps of neighbouring segments that one task composes.
FAN_IN = 8

# Sentinel for "no pane start" inside the walks.
_NONE = np.iinfo(np.int64).min


def _internal_keys(keys: Sequence[str]) -> list[str]:
    return [f"_k{i}" for i in range(len(keys))]


def _times_of(
    df: DataFrame, keys: Sequence[str], ts_col: str, pane_us: Column, weight_col: str | None = None
) -> DataFrame:
    """Distinct arrival micros per key with their row counts (or summed
    weights) and pane length; key columns are renamed to internal names."""
    ks = _internal_keys(keys)
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    return (
        df.select(
            *[F.col(k).alias(ik) for k, ik in zip(keys, ks)],
            pane_us.cast("long").alias("d"),
            micros(ts_col).alias("t"),
            weight.alias("w"),
        )
        .groupBy(*ks, "d", "t")
        .agg(F.sum("w").alias("n"))
        .withColumn("b", F.floor(F.col("t") / F.col("d")).cast("long"))
    )


def _segments(times: DataFrame, ks: list[str], seg_times: int, seg_buckets: int) -> DataFrame:
    """Per non-empty bucket: its segment, and the segment it hands its times to
    as entry candidates (the next segment, when that one starts right after).
    ``dense`` holds for keys with a bucket of more than seg_times times."""
    buckets = times.groupBy(*ks, "d", "b").agg(F.count(F.lit(1)).alias("m"))
    w = Window.partitionBy(*ks, "d").orderBy("b")
    before = F.sum("m").over(w.rowsBetween(Window.unboundedPreceding, -1))
    seg = (
        F.floor(F.coalesce(before, F.lit(0)) / F.lit(seg_times))
        + F.floor((F.row_number().over(w) - 1) / F.lit(seg_buckets))
    ).cast("long")
    dense = F.max("m").over(Window.partitionBy(*ks, "d")) > seg_times
    buckets = buckets.withColumn("seg", seg).withColumn("dense", dense)
    hands = ~F.col("dense") & (F.lead("seg").over(w) != F.col("seg")) & (F.lead("b").over(w) == F.col("b") + 1)
    buckets = buckets.select(*ks, "d", "b", "seg", "dense", F.when(hands, F.lead("seg").over(w)).alias("next_seg"))
    # a segment needs a map only when it hands its exit to the next segment
    feeds = F.max(F.col("next_seg").isNotNull().cast("int")).over(Window.partitionBy(*ks, "d", "seg")) > 0
    return buckets.withColumn("feeds", feeds)


def _next_start(t: np.ndarray, d: int) -> np.ndarray:
    """For each sorted distinct time, the index of the first time at or after
    it plus d (len(t) when there is none): the start of the following pane
    when a pane opens there."""
    return np.searchsorted(t, t + d, side="left")


def _chain_ends(nxt: np.ndarray) -> np.ndarray:
    """For each index, the last pane start of the chain of panes opened from
    it, by pointer doubling (every jump moves forward)."""
    n = len(nxt)
    g = np.where(nxt < n, nxt, np.arange(n))
    while True:
        h = g[g]
        if np.array_equal(h, g):
            return g
        g = h


def _nullable(a: np.ndarray) -> pd.arrays.IntegerArray:
    """Int64 array with the _NONE sentinel turned into nulls."""
    a = np.asarray(a, dtype=np.int64)
    return pd.arrays.IntegerArray(a, a == _NONE)


def _with_group(out: pd.DataFrame, group: tuple) -> pd.DataFrame:
    for i, v in enumerate(group):
        out.insert(i, f"_g{i}", v)
    return out


def _segment_map(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Map from entry (pane start in the bucket before the segment, or none)
    to the pane start in the segment's last bucket (or none), as runs of
    consecutive entries that share an exit."""
    d = int(group[-2])
    role = pdf["role"].to_numpy()
    if not (role == 0).any():
        # candidates offered to a segment that feeds no other: nothing to map
        return pd.DataFrame(columns=[f"_g{i}" for i in range(len(group))] + ["lo", "exit", "runs", "first_b", "last_b", "next_seg"])
    t_all = pdf["t"].to_numpy().astype(np.int64)
    t = np.unique(t_all[role == 0])
    cand = np.unique(t_all[role == 1])
    first_b, last_b = int(t[0] // d), int(t[-1] // d)
    ends = _chain_ends(_next_start(t, d))
    # first pane start inside the segment for each entry; none opens at t[0]
    first = np.concatenate(([0], np.searchsorted(t, cand + d, side="left")))
    entries = np.concatenate(([_NONE], cand)).astype(np.int64)
    has = first < len(t)
    last = t[ends[np.minimum(first, len(t) - 1)]]
    exits = np.where(has & (last >= last_b * d), last, _NONE)
    brk = np.flatnonzero(np.diff(exits)) + 1
    run = np.concatenate(([0], brk)).astype(np.int64)
    nxt_seg = pdf.loc[role == 0, "next_seg"].dropna()
    out = pd.DataFrame(
        {
            "lo": entries[run],
            "exit": _nullable(exits[run]),
            "runs": np.int64(len(run)),
            "first_b": np.int64(first_b),
            "last_b": np.int64(last_b),
            "next_seg": np.int64(nxt_seg.max()) if len(nxt_seg) else np.int64(-1),
        }
    )
    return _with_group(out, group)


def _members(pdf: pd.DataFrame) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """The maps of one block in order: position, run starts and exits."""
    pdf = pdf.sort_values(["pos", "lo"], kind="stable")
    pos, lo, exits = (pdf[c].to_numpy(dtype=np.int64) for c in ("pos", "lo", "exit"))
    cuts = np.flatnonzero(np.diff(pos)) + 1
    return [(int(p[0]), x, y) for p, x, y in zip(*(np.split(v, cuts) for v in (pos, lo, exits)))]


def _follow(lo: np.ndarray, exits: np.ndarray, entry):
    """Exits of a map for one or many entries."""
    return exits[np.searchsorted(lo, entry, side="right") - 1]


def _compose_block(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """One map that leads through all segments of a block."""
    (_, lo, exits), *others = _members(pdf)
    for _, next_lo, next_exits in others:
        exits = _follow(next_lo, next_exits, exits)
    run = np.concatenate(([0], np.flatnonzero(np.diff(exits)) + 1))
    return _with_group(pd.DataFrame({"lo": lo[run], "exit": exits[run]}), group)


def _resolve_block(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Entry and exit of every map of a block whose own entry is known."""
    state = int(pdf["entry"].iloc[0])
    found = []
    for pos, lo, exits in _members(pdf):
        after = int(_follow(lo, exits, state))
        found.append((pos, state, after))
        state = after
    return _with_group(pd.DataFrame(found, columns=["pos", "entry", "exit"], dtype=np.int64), group)


def _segment_buckets(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk a segment from its resolved entry.  One row per non-empty bucket:
    the pane start inside it (or null), the start of the pane covering its
    first arrivals (or null), and its rows before and from its own start."""
    d = int(group[-2])
    entry = pdf["entry"].iloc[0]
    agg = pdf.groupby("t", sort=True)["n"].sum()
    t = agg.index.to_numpy(dtype=np.int64)
    cum = np.concatenate(([0], np.cumsum(agg.to_numpy(dtype=np.int64))))
    nxt = _next_start(t, d).tolist()
    i = 0 if pd.isna(entry) else int(np.searchsorted(t, int(entry) + d, side="left"))
    idx = []
    while i < len(t):
        idx.append(i)
        i = nxt[i]
    starts = t[np.array(idx, dtype=np.int64)]
    if not pd.isna(entry):
        starts = np.concatenate(([int(entry)], starts))
    bt = t // d
    cut = np.flatnonzero(np.diff(bt)) + 1
    r_lo = np.concatenate(([0], cut))
    r_hi = np.concatenate((cut, [len(t)]))
    bids = bt[r_lo]
    # the start inside each bucket, if any, and the latest start before it
    j_in = np.searchsorted(starts, bids * d, side="left")
    has_in = (j_in < len(starts)) & (starts[np.minimum(j_in, len(starts) - 1)] < (bids + 1) * d)
    start = np.where(has_in, starts[np.minimum(j_in, len(starts) - 1)], _NONE)
    j_prev = j_in - 1
    prev = starts[np.maximum(j_prev, 0)]
    carry = np.where((j_prev >= 0) & (prev >= (bids - 1) * d), prev, _NONE)
    r_mid = np.where(has_in, np.searchsorted(t, start, side="left"), r_hi)
    out = pd.DataFrame(
        {
            "b": bids.astype(np.int64),
            "start": _nullable(start),
            "carry": _nullable(carry),
            "n_before": (cum[r_mid] - cum[r_lo]).astype(np.int64),
            "n_after": (cum[r_hi] - cum[r_mid]).astype(np.int64),
        }
    )
    return _with_group(out, group)


def _grouped_schema(df: DataFrame, group_cols: list[str], fields: list[StructField]) -> StructType:
    """Output schema of a grouped pandas function: the group columns (as
    _g0, _g1, ...) followed by ``fields``."""
    lead = [StructField(f"_g{i}", df.schema[c].dataType) for i, c in enumerate(group_cols)]
    return StructType(lead + fields)


def _ungroup(df: DataFrame, group_cols: list[str]) -> DataFrame:
    return df.select(
        *[F.col(f"_g{i}").alias(c) for i, c in enumerate(group_cols)],
        *[c for c in df.columns if not c.startswith("_g")],
    )


_L = LongType()


def _fields(*names: str) -> list[StructField]:
    return [StructField(n, _L) for n in names]


def pane_buckets(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    pane_us: Column,
    *,
    segment_times: int = SEGMENT_TIMES,
    segment_buckets: int = SEGMENT_BUCKETS,
    fan_in: int = FAN_IN,
    weight_col: str | None = None,
) -> DataFrame:
    """Bucket table of the panes of ``df``.

    One row per key and non-empty bucket: the key columns, ``d`` (pane length
    in micros), ``b`` (bucket number, arrival micros div d), ``start`` (micros
    of the pane start inside the bucket, or null), ``carry`` (micros of the
    start of the pane covering the bucket's first arrivals, or null), and
    ``n_before`` / ``n_after``, the rows of the bucket that belong to
    ``carry`` and to ``start``.  An arrival ``t`` in bucket ``b`` belongs to
    ``start`` when ``t >= start`` and to ``carry`` otherwise.

    The distinct-time table is checkpointed once, partitioned by segment, so
    the scan and its aggregation run once and both walks read it in place.
    """
    keys = list(keys)
    ks = _internal_keys(keys)
    spark = df.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    times = _times_of(df, keys, ts_col, pane_us, weight_col)
    segs = _segments(times, ks, segment_times, segment_buckets)
    g_seg = [*ks, "d", "seg"]
    slice_ = F.floor(F.col("t") / F.lit(SLICE)).cast("long")
    data = (
        times.join(segs, [*ks, "d", "b"])
        .select(*ks, "d", F.when(F.col("dense"), slice_).otherwise(F.col("seg")).alias("seg"), "next_seg", "feeds", "dense", "t", "n")
        .repartition(*g_seg)
        .checkpoint()
    )
    columns = [F.col(ik).alias(k) for k, ik in zip(keys, ks)] + ["d", "b", "start", "carry", "n_before", "n_after"]
    any_dense, any_feeds = data.agg(F.bool_or("dense"), F.bool_or("feeds")).first()
    searched = None
    if any_dense:
        searched = dense_buckets(data.filter("dense").select(*ks, "d", "t", "n"), [*ks, "d"]).select(*columns)
        data = data.filter("not dense")
    # Only segments that hand their exit to the next segment need a map; the
    # common single-segment key skips the map and chain steps entirely.  A
    # segment's entry candidates are the times of the bucket just before it.
    walk_in = data.filter("feeds").select(*g_seg, "next_seg", "t", F.lit(0).alias("role")).unionByName(
        data.filter(F.col("next_seg").isNotNull()).select(
            *ks, "d", F.col("next_seg").alias("seg"), F.lit(None).cast("long").alias("next_seg"), "t", F.lit(1).alias("role")
        )
    )
    if any_feeds:
        maps = _ungroup(
            walk_in.groupBy(*g_seg).applyInPandas(
                _segment_map,
                _grouped_schema(walk_in, g_seg, _fields("lo", "exit", "runs", "first_b", "last_b", "next_seg")),
            ),
            g_seg,
        ).checkpoint()
        assign_in = _resolved(data, maps, ks, g_seg, fan_in)
    else:
        # no segment hands an exit to another: every walk starts from "no pane open"
        assign_in = data.select(*g_seg, "t", "n", F.lit(None).cast("long").alias("entry"))
    buckets = _ungroup(
        assign_in.groupBy(*g_seg).applyInPandas(
            _segment_buckets,
            _grouped_schema(assign_in, g_seg, _fields("b", "start", "carry", "n_before", "n_after")),
        ),
        g_seg,
    )
    buckets = buckets.select(*columns)
    return buckets if searched is None else buckets.unionByName(searched)


def _resolved(data: DataFrame, maps: DataFrame, ks: list[str], g_seg: list[str], fan_in: int) -> DataFrame:
    """The distinct-time table with each segment's resolved entry.

    Among the mapped segments, one heads a chain when its entry is known
    without walking: it is the first, follows empty buckets, or follows a
    segment whose exit does not depend on its entry.  Chains of more than
    ``fan_in`` segments are resolved as a tree: blocks of ``fan_in`` maps are
    composed into one until a chain is one block, whose entry is the head's;
    the entries then pass down the same blocks.  Panes merge as they go on, so
    composed maps get smaller, and no task holds more than ``fan_in`` maps.
    """
    none = F.lit(int(_NONE))
    w = Window.partitionBy(*ks, "d").orderBy("seg")
    adjacent = F.coalesce(F.lag("last_b").over(w) == F.col("first_b") - 1, F.lit(False))
    open_end = F.coalesce(F.lag("runs").over(w) > 1, F.lit(False))
    segments = (
        maps.groupBy(*g_seg)
        .agg(*[F.max(c).alias(c) for c in ("next_seg", "first_b", "last_b", "runs", "exit")])
        .select(
            *g_seg,
            "next_seg",
            F.row_number().over(w).alias("i"),
            (~(adjacent & open_end)).alias("is_head"),
            F.when(adjacent & ~open_end, F.lag("exit").over(w)).alias("known"),
        )
        .withColumn("chain", F.max(F.when(F.col("is_head"), F.col("i"))).over(w).cast("long"))
        .withColumn("pos", (F.col("i") - F.col("chain")).cast("long"))
        .checkpoint()
    )
    chain = [*ks, "d", "chain"]
    block = F.floor(F.col("pos") / F.lit(fan_in)).cast("long")
    level = maps.select(*g_seg, "lo", F.coalesce("exit", none).alias("exit")).join(
        segments.select(*g_seg, "chain", "pos"), g_seg
    ).select(*chain, "pos", "lo", "exit")
    levels = [level]
    longest = segments.agg(F.max("pos")).first()[0] + 1
    while longest > fan_in:
        grouped = level.withColumn("block", block)
        keys = [*chain, "block"]
        level = _ungroup(
            grouped.groupBy(*keys).applyInPandas(_compose_block, _grouped_schema(grouped, keys, _fields("lo", "exit"))), keys
        ).withColumnRenamed("block", "pos").checkpoint()
        levels.append(level)
        longest = -(-longest // fan_in)

    entries = segments.filter("is_head").select(*chain, F.lit(0).cast("long").alias("block"), F.coalesce("known", none).alias("entry"))
    for level in reversed(levels):
        grouped = level.withColumn("block", block).join(entries, [*chain, "block"])
        keys = [*chain, "block"]
        resolved = _ungroup(
            grouped.groupBy(*keys).applyInPandas(
                _resolve_block, _grouped_schema(grouped, keys, _fields("pos", "entry", "exit"))
            ),
            keys,
        )
        entries = resolved.select(*chain, F.col("pos").alias("block"), "entry")

    # a segment's exit is the entry of the segment it feeds; a segment that no
    # map feeds starts from "no pane open"
    ends = resolved.join(segments.select(*chain, "pos", "seg", "next_seg"), [*chain, "pos"])
    both = F.array(
        F.struct(F.col("seg"), F.col("entry")), F.struct(F.col("next_seg").alias("seg"), F.col("exit").alias("entry"))
    )
    known = (
        ends.select(*ks, "d", F.inline(both))
        .groupBy(*g_seg)
        .agg(F.max(F.nullif("entry", none)).alias("entry"))
    )
    return data.join(known, g_seg, "left").select(*g_seg, "t", "n", "entry")


def _pane_start_of(t: Column, start: Column, carry: Column) -> Column:
    return F.when(start.isNotNull() & (t >= start), start).otherwise(carry)


def assign_panes(
    df: DataFrame,
    pane_us: Column,
    keys: Sequence[str] = ("subscription",),
    ts_col: str = "arrival_ts",
    **segmenting,
) -> DataFrame:
    """``df`` with a ``pane_start`` timestamp and ``pane_us`` (pane length in
    micros) on every row; rows keep their multiplicity."""
    keys = list(keys)
    with_d = df.withColumn("_d", pane_us.cast("long"))
    buckets = pane_buckets(with_d, keys, ts_col, F.col("_d"), **segmenting)
    rows = with_d.withColumn("_t", micros(ts_col)).withColumn(
        "_b", F.floor(F.col("_t") / F.col("_d")).cast("long")
    )
    joined = rows.join(
        buckets.select(*keys, F.col("d").alias("_d"), F.col("b").alias("_b"), "start", "carry"),
        keys + ["_d", "_b"],
    )
    return joined.select(
        *df.columns,
        micros_to_ts(_pane_start_of(F.col("_t"), F.col("start"), F.col("carry"))).alias("pane_start"),
        F.col("_d").alias("pane_us"),
    )


def pane_counts(
    df: DataFrame,
    pane_us: Column,
    keys: Sequence[str] = ("subscription",),
    ts_col: str = "arrival_ts",
    **segmenting,
) -> DataFrame:
    """Rows per pane: key columns, ``pane_start``, ``pane_us`` and ``n``.
    With ``weight_col`` (in ``segmenting``) ``n`` sums that column instead; a
    row of weight 0 still takes part in cutting the panes.

    The walk already counts each bucket's rows on either side of its pane
    start, so the counts come from the bucket table without reading the rows
    again.
    """
    keys = list(keys)
    buckets = pane_buckets(df, keys, ts_col, pane_us, **segmenting)
    pieces = buckets.select(
        *keys,
        "d",
        F.explode(
            F.array(
                F.struct(F.col("carry").alias("s"), F.col("n_before").alias("k")),
                F.struct(F.col("start").alias("s"), F.col("n_after").alias("k")),
            )
        ).alias("p"),
    ).select(*keys, "d", "p.s", "p.k").filter(F.col("k") > 0)
    return (
        pieces.groupBy(*keys, "d", "s")
        .agg(F.sum("k").alias("n"))
        .select(*keys, micros_to_ts("s").alias("pane_start"), F.col("d").alias("pane_us"), "n")
    )


def seconds_to_micros(seconds: int) -> Column:
    """Pane length literal in micros; D must be positive."""
    if seconds is None or seconds <= 0:
        raise ValueError(f"pane length must be a positive number of seconds, got {seconds!r}")
    return F.lit(int(seconds) * MICROS_PER_SECOND).cast("long")
