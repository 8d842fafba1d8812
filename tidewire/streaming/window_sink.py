"""Streaming text files per event-time window and shard.

A window spans many micro-batches and its file names carry no batch number,
so a window is written exactly once: rows are staged per window and batch
(so a batch reads back only the windows it writes), and a window
is written when the greatest event time seen, less the allowed delay, passes
its end.  Rows of a window that was already written go to ``late/`` under the
same names, so none is lost and no window file is overwritten.

State (the windows written and the watermark) is stored after every batch
under ``_state/batch=<id>``; a replayed batch reads the state of the batch
before it, re-stages its rows in place and keeps the window files it finds,
which hold the same rows.  A bounded run calls ``flush`` at its end to write
the windows still open.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.functions.timecols import MICROS_PER_SECOND, micros
from tidewire.operators.window_files import file_path, window_files_under, with_windows, write_windowed_text

_STATE = "ws long, kind string, v long"


class WindowedTextSink:
    """``foreachBatch`` sink writing ``text_col`` of each batch into window
    files under ``out_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        ts_col: str,
        window_seconds: int = 3600,
        num_shards: int = 2,
        allowed_delay_seconds: float = 600,
        text_col: str = "text",
        shard_col: str | None = None,
        group_cols: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.out_dir = out_dir
        self.ts_col = ts_col
        self.window_seconds = window_seconds
        self.num_shards = num_shards
        self.delay_us = int(allowed_delay_seconds * MICROS_PER_SECOND)
        self.text_col = text_col
        self.shard_col = shard_col
        self.group_cols = tuple(group_cols)

    def _path(self, *parts: str) -> str:
        return os.path.join(self.out_dir, *parts)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _batches(self, kind: str) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self._path(kind))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(root)]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))

    def _state_before(self, batch_id: int) -> tuple[set[int], int | None]:
        """Windows written and the watermark after the last batch < batch_id."""
        done = [b for b in self._batches("_state") if b < batch_id]
        if not done:
            return set(), None
        rows = self.spark.read.schema(_STATE).parquet(self._path("_state", f"batch={done[-1]}")).collect()
        written = {r.ws for r in rows if r.kind == "written"}
        marks = [r.v for r in rows if r.kind == "watermark"]
        return written, (marks[0] if marks else None)

    def _staged_windows(self) -> list[int]:
        """Windows with staged rows, from the staging folder names."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self._path("_staging"))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(root)]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("_ws="))

    def _staged(self, windows: list[int], upto: int) -> DataFrame:
        """Staged rows of ``windows`` from batches up to ``upto``; the
        staging folder is partitioned by window, so only those are read."""
        return (
            self.spark.read.parquet(self._path("_staging"))
            .filter(F.col("_ws").isin(windows) & (F.col("batch") <= F.lit(upto)))
            .drop("batch")
        )

    def _write(self, rows: DataFrame, target: str) -> None:
        write_windowed_text(
            rows,
            target,
            num_shards=self.num_shards,
            shard_col="_shard_key" if self.shard_col else None,
            text_col=self.text_col,
            group_cols=self.group_cols,
            keep_existing=True,
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        written, mark = self._state_before(batch_id)
        rows = with_windows(batch, self.ts_col, self.window_seconds).select(
            *self.group_cols,
            "window_start",
            "window_end",
            micros("window_start").alias("_ws"),
            micros(self.ts_col).alias("_t"),
            F.col(self.text_col),
            *([F.col(self.shard_col).alias("_shard_key")] if self.shard_col else []),
        ).persist()
        try:
            seen = rows.agg(F.max("_t")).first()[0]
            late = rows.filter(F.col("_ws").isin(list(written))) if written else rows.filter(F.lit(False))
            if written:
                self._write(late, self._path("late", f"batch={batch_id}"))
            on_time = rows.filter(~F.col("_ws").isin(list(written))) if written else rows
            (
                on_time.drop("_t")
                .withColumn("batch", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_ws", "batch")
                .parquet(self._path("_staging"))
            )
            if seen is not None:
                mark = max(mark, seen - self.delay_us) if mark is not None else seen - self.delay_us
            self._finalize(batch_id, written, mark, flush=False)
        finally:
            rows.unpersist()

    def _finalize(self, batch_id: int, written: set[int], mark: int | None, flush: bool) -> None:
        w = self.window_seconds * MICROS_PER_SECOND
        windows = self._staged_windows()
        ready = [ws for ws in windows if ws not in written and (flush or (mark is not None and ws + w <= mark))]
        if ready:
            self._write(self._staged(ready, batch_id), self.out_dir)
        state = [(ws, "written", None) for ws in sorted(written | set(ready))]
        state.append((None, "watermark", mark))
        self.spark.createDataFrame(state, _STATE).coalesce(1).write.mode("overwrite").parquet(
            self._path("_state", f"batch={batch_id}")
        )

    def flush(self) -> None:
        """Write every window still open (end of a bounded run).

        Its state replaces that of the last batch, so if the stream goes on,
        rows of these windows count as late."""
        done = self._batches("_state")
        if not done:
            return
        last = done[-1]
        written, mark = self._state_before(last + 1)
        self._finalize(last, written, mark, flush=True)

    def read_back(self) -> DataFrame:
        """Every line in the window files and the late files, with its window,
        shard, file name and whether it came late."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.out_dir)
        root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(root)
        late = r"/late/batch=\d+" + "/[^/]+" * (len(self.group_cols) + 1) + "$"
        return window_files_under(self.spark.read).text(self.out_dir).select(
            F.element_at(F.split(file_path(), "/"), -1).alias("file_name"),
            file_path().rlike(late).alias("late"),
            F.col("value").alias("text"),
        )


def start_windowed_text(
    spark: SparkSession,
    stream: DataFrame,
    sink: WindowedTextSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``sink`` over ``stream`` (one ``foreachBatch`` call per batch)."""
    writer = stream.writeStream.queryName("windowed_text").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
