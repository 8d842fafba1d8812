"""Pane starts of streams so dense that not even one pane fits a task.

The next pane after one that opens at t opens at the first arrival from t + D on.
That arrival is found for all times at once, second by second.  Following two
such steps at a time, then four, and so on, leads from the first arrival to all
pane starts in a few joins.  Only times that some earlier time leads to can open
a pane, and the more steps are taken at once, the fewer such times there are; so
each join is smaller than the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Microseconds, and so the most distinct times, that one task sorts at a time.
SLICE = 1 << 20


def _slice(t) -> F.Column:
    return F.floor(t / F.lit(SLICE)).cast("long")


def _steps(times: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, t, to): for each time, the first one at least d later."""
    arrivals = times.select(*keys, F.col("t").alias("at"), F.col("t").alias("to"), F.lit(None).cast("long").alias("t"))
    asked = times.select(*keys, (F.col("t") + F.col("d")).alias("at"), F.lit(None).cast("long").alias("to"), "t")
    both = arrivals.unionByName(asked).withColumn("slice", _slice(F.col("at")))
    # From the latest time back, arrivals before questions: the last arrival seen.
    back = Window.partitionBy(*keys, "slice").orderBy(F.desc("at"), F.col("t").asc_nulls_first())
    found = both.withColumn("to", F.last("to", ignorenulls=True).over(back)).filter("t is not null")
    # A question with no later arrival in its slice takes the first one of a later slice.
    firsts = both.groupBy(*keys, "slice").agg(F.min("to").alias("first"))
    later = Window.partitionBy(*keys).orderBy("slice").rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.select(*keys, "slice", F.first("first", ignorenulls=True).over(later).alias("later"))
    return found.join(firsts, [*keys, "slice"]).select(*keys, "t", F.coalesce("to", "later").alias("to")).filter("to is not null")


def pane_starts(times: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, s): every pane start of the distinct times t of each key; the pane
    length d is one of the keys."""
    first = times.groupBy(*keys).agg(F.min("t").alias("s"), F.max("t").alias("last")).checkpoint()
    most = first.agg(F.max(F.floor((F.col("last") - F.col("s")) / F.col("d")))).first()[0] or 0
    starts, step, levels = first.select(*keys, "s"), _steps(times, keys).checkpoint(), []
    while True:
        reached = step.select(*keys, F.col("to").alias("t")).unionByName(starts.withColumnRenamed("s", "t")).distinct()
        step = step.join(reached, [*keys, "t"]).checkpoint()
        levels.append(step)
        if 1 << len(levels) > most:
            break
        step = step.join(step.select(*keys, F.col("t").alias("to"), F.col("to").alias("further")), [*keys, "to"]).select(*keys, "t", F.col("further").alias("to"))
    for step in reversed(levels):
        starts = starts.unionByName(starts.withColumnRenamed("s", "t").join(step, [*keys, "t"]).select(*keys, F.col("to").alias("s"))).checkpoint()
    return starts


def dense_buckets(times: DataFrame, keys: list[str]) -> DataFrame:
    """The bucket table of ``panes.pane_buckets`` for the times t, with their row
    counts n, of dense keys."""
    starts = pane_starts(times, keys).select(*keys, F.floor(F.col("s") / F.col("d")).cast("long").alias("b"), F.col("s").alias("start"))
    rows = times.withColumn("b", F.floor(F.col("t") / F.col("d")).cast("long")).join(starts, [*keys, "b"], "left")
    after = F.coalesce(F.col("t") >= F.col("start"), F.lit(False))
    sums = rows.groupBy(*keys, "b").agg(
        F.max("start").alias("start"),
        F.sum(F.when(after, 0).otherwise(F.col("n"))).alias("n_before"),
        F.sum(F.when(after, F.col("n")).otherwise(0)).alias("n_after"),
    )
    carried = starts.select(*keys, (F.col("b") + 1).alias("b"), F.col("start").alias("carry"))
    return sums.join(carried, [*keys, "b"], "left").select(*keys, "b", "start", "carry", "n_before", "n_after")
