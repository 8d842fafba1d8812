"""A pane table that rows may join at any time, however late.

A late row can move the pane it falls into and all that follow, up to the next
silence.  Each run cuts the panes of the subscriptions that gained rows again,
from the pane before their first new row on, and keeps only what differs: panes
changed, added or removed.  Idle signals that arise are published, and those that
no longer hold are withdrawn.

Runs are numbered.  A run that was merged before is skipped, and one that was cut
short replaces what it had written, so corrections are neither lost nor repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.panes import pane_counts
from tidewire.operators.relay import SIGNAL_TOPIC
from tidewire.session import checkpoint_dir
from tidewire.sources.topics import publish
from tidewire.streaming.incremental import PaneTable

_TIMES = "subscription string, arrival_ts timestamp, pane_us long, n long"
_CHANGES = "subscription string, pane_start timestamp, n long, old_n long"


class MendedPaneTable(PaneTable):
    """Pane counts under ``root``, equal to one run over all rows merged so far;
    signals go to topic folders under ``topics_root``."""

    def __init__(self, spark: SparkSession, root: str, topics_root: str, signal_topic: str = SIGNAL_TOPIC):
        self.spark, self.root, self.topics_root, self.signal_topic = spark, root, topics_root, signal_topic

    def merge(self, rows: DataFrame, run: int) -> bool:
        """Merge (subscription, arrival_ts, pane_us); False if the run was merged
        before.  A subscription keeps its pane length."""
        done = self.merged_ids()
        if run in done:
            return False
        checkpoint_dir(self.spark)
        key = ["subscription", "arrival_ts", "pane_us"]
        times = os.path.join(self.root, f"times={run}")
        rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(times)
        new = self.spark.read.schema(_TIMES).parquet(times)

        # The pane open at the first new row still opens; everything later may not.
        before = self.read()
        first = new.groupBy("subscription").agg(F.min("arrival_ts").alias("first"))
        open_ = before.join(first, "subscription").filter("pane_start <= first").groupBy("subscription").agg(F.max("pane_start").alias("open"))
        begin = first.join(open_, "subscription", "left").select("subscription", F.coalesce("open", "first").alias("begin")).checkpoint()
        if done:
            earlier = self.spark.read.schema(_TIMES).parquet(*[os.path.join(self.root, f"times={i}") for i in done])
            new = new.unionByName(earlier.join(begin, "subscription").filter("arrival_ts >= begin").drop("begin"))

        panes = pane_counts(new, F.col("pane_us"), weight_col="n").select("subscription", "pane_start", "n")
        old = before.join(begin, "subscription").filter("pane_start >= begin").select("subscription", "pane_start", F.col("n").alias("old_n"))
        changes = panes.join(old, ["subscription", "pane_start"], "full").filter("not n <=> old_n")
        changes = changes.select("subscription", "pane_start", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "old_n")
        changes.write.mode("overwrite").parquet(os.path.join(self.root, f"delta={run}"))

        signals = self.corrections(run).filter("signal is not null")
        withdrawn = F.when(F.col("signal") == "withdrawn", F.create_map(F.lit("withdrawn"), F.lit("true")))
        message = [F.lit(self.signal_topic).alias("topic"), F.lit("1").cast("binary").alias("payload"), withdrawn.alias("attributes")]
        publish(signals.select("subscription", "pane_start", *message), self.topics_root, "mended_signals", run)
        self._mark(run)
        return True

    def corrections(self, run: int) -> DataFrame:
        """What a run changed: (subscription, pane_start, old_n, new_n, signal).
        A count is null where the pane is absent; signal says if an idle signal
        was 'raised' or 'withdrawn'."""
        changes = self.spark.read.schema(_CHANGES).parquet(os.path.join(self.root, f"delta={run}"))
        signal = F.when((F.col("n") == 1) & ~F.col("old_n").eqNullSafe(1), "raised").when((F.col("old_n") == 1) & (F.col("n") != 1), "withdrawn")
        return changes.select("subscription", "pane_start", "old_n", F.nullif("n", F.lit(0)).alias("new_n"), signal.alias("signal"))
