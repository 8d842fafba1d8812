"""The fleet relay in nightly runs that add to one output root.

A run takes the messages of one UTC date.  A pane that is still open when the
date ends is kept under ``_open`` and goes on in the next run, so its signal and
heartbeat are published once, when it is complete.  Outputs and open panes are
stored under the date: a run that is repeated, also after a crash, replaces what
it wrote itself.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.timecols import MICROS_PER_DAY, micros
from tidewire.operators.pane_reports import fleet_pane_outputs, fleet_records
from tidewire.operators.panes import pane_counts
from tidewire.operators.registry import with_registry_panes
from tidewire.sources.topics import publish, publish_first, read_published_columns

PRODUCER = "relay_fleet"
_OPEN = "subscription string, pane_start timestamp, pane_us long, n long, night long"


class NightlyFleetRelay:
    """The fleet relay under ``root``, with one topic folder per output topic."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.topics = os.path.join(root, "topics")
        self.open = os.path.join(root, "_open")

    def _nights(self) -> list[int]:
        """Nights whose run has begun to write."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.open)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(path)
        return [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(path)]

    def _open_before(self, night: int, nights: list[int]) -> DataFrame:
        """Panes that the run before ``night`` left open."""
        last = max((n for n in nights if n < night), default=None)
        kept = self.spark.read.schema(_OPEN).option("basePath", self.open)
        return kept.parquet(self.open if last is None else os.path.join(self.open, f"night={last}")).filter(
            F.lit(last is not None) & (F.col("night") < night)
        )

    def run(self, messages: DataFrame, subscriptions: DataFrame, date: dt.date, last: bool = False) -> None:
        """Publish what the messages of ``date`` add.  ``last`` ends the log: it
        also publishes the panes that are still open."""
        night = (date - dt.date(1970, 1, 1)).days
        rows = with_registry_panes(messages, subscriptions)
        nights = self._nights()
        before = self._open_before(night, nights).select("subscription", "pane_start", "pane_us", F.col("n").alias("n_before"))
        # an open pane's start takes part in the cut with weight 0
        arrivals = rows.select("subscription", "arrival_ts", F.col("_pane_us").alias("pane_us"), F.lit(1).alias("w"))
        starts = before.select("subscription", F.col("pane_start").alias("arrival_ts"), "pane_us", F.lit(0).alias("w"))
        panes = (
            pane_counts(arrivals.unionByName(starts), F.col("pane_us"), weight_col="w")
            .unionByName(before.withColumnRenamed("n_before", "n"))
            .groupBy("subscription", "pane_start", "pane_us")
            .agg(F.sum("n").alias("n"))
            .withColumn("open", (micros("pane_start") + F.col("pane_us") > (night + 1) * MICROS_PER_DAY) & F.lit(not last))
            .checkpoint()
        )
        still_open = panes.filter("open").select("subscription", "pane_start", "pane_us", "n")
        still_open.write.mode("overwrite").parquet(os.path.join(self.open, f"night={night}"))
        outputs = fleet_records(rows, subscriptions).unionByName(fleet_pane_outputs(panes.filter("not open"), subscriptions))
        # a run that was begun before may have published some topics already
        put = publish if night in nights else publish_first
        put(outputs.withColumn("topic", F.col("out_topic")), self.topics, PRODUCER, night)

    def added(self) -> DataFrame:
        """Messages that each run added, by date, subscription, kind and topic."""
        return (
            read_published_columns(self.spark, self.topics, PRODUCER, ["subscription", "kind", "out_topic"])
            .groupBy(
                F.date_from_unix_date(F.col("batch").cast("int")).alias("run_date"), "subscription", "kind", "out_topic"
            )
            .agg(F.count(F.lit(1)).alias("messages"))
        )
