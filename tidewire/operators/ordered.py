"""Ordered scans per key that never put a whole key into one task.

Consecutive-value gaps, carry-forward of the last marked value, and running
maxima are sequential along time.  A window partitioned by the key alone
would send a busy key's rows to a single task, so each scan runs in two
levels: a window inside fixed-width time buckets of one key, and a much
smaller table of one row per bucket that carries state from bucket to bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.timecols import MICROS_PER_SECOND

# Default bucket width for ordered scans: one minute of one key per window
# partition.
SCAN_BUCKET_SECONDS = 60


def _bucket(t: Column, seconds: int) -> Column:
    return F.floor(t / F.lit(seconds * MICROS_PER_SECOND)).cast("long")


def consecutive_pairs(
    times: DataFrame, keys: Sequence[str], t_col: str = "t", bucket_seconds: int = SCAN_BUCKET_SECONDS
) -> DataFrame:
    """Pairs of consecutive distinct values of ``t_col`` (epoch micros) per key.

    Returns the key columns, ``prev`` and ``t``.  Pairs inside a bucket come
    from a lag within the bucket; pairs that cross buckets come from the
    bucket table (each bucket's minimum after the previous bucket's maximum).
    """
    keys = list(keys)
    distinct = times.select(*keys, F.col(t_col).alias("t")).distinct().withColumn(
        "_bk", _bucket(F.col("t"), bucket_seconds)
    )
    inner = distinct.select(
        *keys, F.lag("t").over(Window.partitionBy(*keys, "_bk").orderBy("t")).alias("prev"), "t"
    ).filter(F.col("prev").isNotNull())
    per_bucket = distinct.groupBy(*keys, "_bk").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    across = per_bucket.select(
        *keys, F.lag("hi").over(Window.partitionBy(*keys).orderBy("_bk")).alias("prev"), F.col("lo").alias("t")
    ).filter(F.col("prev").isNotNull())
    return inner.unionByName(across)


def carry_last(
    df: DataFrame,
    keys: Sequence[str],
    t_col: str,
    value_col: str,
    out_col: str,
    bucket_seconds: int = SCAN_BUCKET_SECONDS,
) -> DataFrame:
    """Adds ``out_col``: the last non-null ``value_col`` among rows of the same
    key with ``t_col`` at or before this row's (ties included)."""
    keys = list(keys)
    b = df.withColumn("_bk", _bucket(F.col(t_col), bucket_seconds))
    within_w = Window.partitionBy(*keys, "_bk").orderBy(t_col).rangeBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_in", F.last(value_col, ignorenulls=True).over(within_w))
    per_bucket = (
        b.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, "_bk")
        .agg(F.max_by(value_col, t_col).alias("_last"))
    )
    carried = per_bucket.select(
        *keys,
        "_bk",
        F.last("_last", ignorenulls=True)
        .over(Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, 0))
        .alias("_upto"),
    )
    # a bucket without marked rows takes the value carried up to the bucket before
    bucket_ids = b.select(*keys, "_bk").distinct()
    upto = (
        bucket_ids.join(carried, [*keys, "_bk"], "left")
        .select(
            *keys,
            "_bk",
            F.last("_upto", ignorenulls=True)
            .over(Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before"),
        )
    )
    return (
        b.join(upto, [*keys, "_bk"], "left")
        .withColumn(out_col, F.coalesce(F.col("_in"), F.col("_before")))
        .drop("_bk", "_in", "_before")
    )


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    t_col: str,
    value_col: str,
    out_col: str,
    bucket_seconds: int = SCAN_BUCKET_SECONDS,
) -> DataFrame:
    """Adds ``out_col``: the largest ``value_col`` among rows of the same key
    with ``t_col`` strictly less than this row's (null when there are none)."""
    keys = list(keys)
    b = df.withColumn("_bk", _bucket(F.col(t_col), bucket_seconds))
    within_w = Window.partitionBy(*keys, "_bk").orderBy(t_col).rangeBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.max(value_col).over(within_w))
    per_bucket = b.groupBy(*keys, "_bk").agg(F.max(value_col).alias("_m"))
    before = per_bucket.select(
        *keys,
        "_bk",
        F.max("_m")
        .over(Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    return (
        b.join(before, [*keys, "_bk"], "left")
        .withColumn(out_col, F.greatest(F.col("_in"), F.col("_before")))
        .drop("_bk", "_in", "_before")
    )
