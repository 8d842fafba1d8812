"""A pane-count table kept current as the message log grows.

The table lives in a folder as one delta per processed increment
(``delta=<id>``).  Rows may come a little out of arrival order: a pane is final
once its subscription has a later pane that opened at least ``grace_us`` before
the subscription's latest arrival.  Panes that are not final are cut again with
the next increment, from the distinct arrival times since the first of them
(``times=<id>``).  A delta holds every pane cut by its increment, and with
count 0 those that an earlier row has moved; reading the table keeps the latest
row of each (subscription, pane_start).  An increment only reads its own rows
and what the latest one left open, so the work does not grow with the table.

A row that comes later than the grace allows, before the first pane still open,
fails its increment with an error.  An increment id that was already merged is
skipped, so re-running it changes nothing, and a restart resumes after the last
merged increment.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.timecols import MICROS_PER_SECOND, micros, micros_to_ts
from tidewire.operators.panes import pane_counts
from tidewire.schema import MESSAGES, PANE_COUNTS
from tidewire.session import checkpoint_dir
from tidewire.sources.tables import checked_batches

#: Panes with the start of their subscription's first pane that is not final;
#: null while none is final yet.
_DELTA = "subscription string, pane_start timestamp, n long, open_from timestamp"
_TIMES = "subscription string, arrival_ts timestamp, n long"
_FINAL = "coalesce(pane_start < open_from, false)"


class PaneTable:
    """Pane counts per subscription under ``root``, merged increment by
    increment with pane length ``pane_us``; rows may be ``grace_us`` out of
    arrival order (both in micros)."""

    def __init__(self, spark: SparkSession, root: str, pane_us: int, grace_us: int = 10 * MICROS_PER_SECOND):
        self.spark = spark
        self.root = root
        self.pane_us = int(pane_us)
        self.grace_us = int(grace_us)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def merged_ids(self) -> list[int]:
        """Increment ids already merged (those whose delta was committed)."""
        fs, jvm = self._fs()
        marks = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "_merged"))
        if not fs.exists(marks):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(marks))

    def _mark(self, increment_id: int) -> None:
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "_merged", str(increment_id))), True).close()

    def _deltas(self) -> DataFrame | None:
        done = self.merged_ids()
        if not done:
            return None
        paths = [os.path.join(self.root, f"delta={i}") for i in done]
        return (
            self.spark.read.schema(PANE_COUNTS)
            .parquet(*paths)
            .withColumn("_delta", F.regexp_extract(F.col("_metadata.file_path"), r"delta=(\d+)", 1).cast("long"))
        )

    def read(self) -> DataFrame:
        """The current table: subscription, pane_start, n."""
        deltas = self._deltas()
        if deltas is None:
            return self.spark.createDataFrame([], PANE_COUNTS)
        return deltas.groupBy("subscription", "pane_start").agg(F.max_by("n", "_delta").alias("n")).filter("n > 0")

    def _left_by(self, name: str, increment_id: int | None, schema: str) -> DataFrame:
        if increment_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(os.path.join(self.root, f"{name}={increment_id}"))

    def final_panes(self, increment_id: int) -> DataFrame:
        """Panes that became final with this increment."""
        return self._left_by("delta", increment_id, _DELTA).filter(f"n > 0 and {_FINAL}").drop("open_from")

    def open_panes(self) -> DataFrame:
        """Panes that later rows may still change."""
        done = self.merged_ids()
        return self._left_by("delta", done[-1] if done else None, _DELTA).filter(f"n > 0 and not {_FINAL}").drop("open_from")

    def merge(self, increment: DataFrame, increment_id: int) -> bool:
        """Merge the message rows of ``increment``; False when that increment
        was merged before."""
        done = self.merged_ids()
        if increment_id in done:
            return False
        checkpoint_dir(self.spark)
        latest = max((i for i in done if i < increment_id), default=None)
        before = self._left_by("delta", latest, _DELTA).filter(f"n > 0 and not {_FINAL}")
        floors = before.groupBy("subscription").agg(F.max("open_from").alias("_floor"))
        too_late = F.raise_error(F.concat(F.lit("row out of arrival order by more than the grace allows: "), F.col("subscription"), F.lit(" "), F.col("arrival_ts").cast("string")))
        new = (
            increment.join(floors, "subscription", "left")
            .withColumn("arrival_ts", F.when(F.col("arrival_ts") < F.col("_floor"), too_late.cast("timestamp")).otherwise(F.col("arrival_ts")))
            .select("subscription", "arrival_ts", F.lit(1).cast("long").alias("n"))
        )
        # Read the increment once; from here on, its distinct arrivals are enough.
        times = new.unionByName(self._left_by("times", latest, _TIMES)).groupBy("subscription", "arrival_ts").agg(F.sum("n").alias("n")).checkpoint()

        panes = pane_counts(times, F.lit(self.pane_us), weight_col="n").select("subscription", "pane_start", "n").checkpoint()
        settled = times.groupBy("subscription").agg(micros_to_ts(F.max(micros("arrival_ts")) - self.grace_us).alias("_settled"))
        moved = before.filter("subscription is not null").join(panes, ["subscription", "pane_start"], "left_anti").select("subscription", "pane_start", F.lit(0).cast("long").alias("n"))
        open_from = (
            panes.join(settled, "subscription")
            .groupBy("subscription")
            .agg(F.max(F.when(F.col("pane_start") <= F.col("_settled"), F.col("pane_start"))).alias("open_from"))
        )
        delta = os.path.join(self.root, f"delta={increment_id}")
        panes.unionByName(moved).join(open_from, "subscription", "left").write.mode("overwrite").parquet(delta)

        opened = self._left_by("delta", increment_id, _DELTA).groupBy("subscription").agg(F.max("open_from").alias("open_from"))
        left = times.join(opened, "subscription", "left").filter("open_from is null or arrival_ts >= open_from")
        left.select("subscription", "arrival_ts", "n").write.mode("overwrite").parquet(os.path.join(self.root, f"times={increment_id}"))
        self._mark(increment_id)
        return True


def start_pane_counts(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    pane_us: int,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep the pane table under ``table_root`` current from the message
    folder ``source``; every micro-batch is one increment, merged under its
    batch id."""
    from tidewire.streaming.forward import message_stream

    table = PaneTable(spark, table_root, pane_us)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select("subscription", "arrival_ts"), batch_id)

    writer = (
        message_stream(spark, source, max_files_per_trigger)
        .select("subscription", "arrival_ts")
        .writeStream.queryName("pane_counts")
        .foreachBatch(checked_batches(sink, source, MESSAGES))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
