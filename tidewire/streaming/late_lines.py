"""A stream of text lines split by a fixed rule into on-time and late ones.

A line is late if it was received more than the allowed delay after its
window's end.  Its own times decide, so neither the order of the lines nor the
batches they come in change where a line goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.functions.timecols import MICROS_PER_SECOND, micros, micros_to_ts
from tidewire.operators.window_files import DEFAULT_WINDOW_SECONDS, with_windows
from tidewire.schema import TEXT_LINES
from tidewire.sources.tables import checked_batches, read_table

_WRITTEN = "line_id long, window_end timestamp, text string, folder string, window_us long, batch long"


def start_late_lines(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    allowed_delay_seconds: float = 600,
) -> StreamingQuery:
    """Write the lines of the folder (or file) ``source`` that have a text into
    ``folder=window`` or ``folder=late``, with a folder for each window.  A
    batch that is repeated after a stop replaces its own files."""
    latest = micros("window_end") + F.lit(int(allowed_delay_seconds * MICROS_PER_SECOND))

    def sink(batch: DataFrame, batch_id: int) -> None:
        (
            with_windows(batch.filter(F.col("text").isNotNull()), "emitted_ts", window_seconds)
            .select(
                "line_id",
                "window_end",
                "text",
                F.when(micros("received_ts") > latest, "late").otherwise("window").alias("folder"),
                micros("window_start").alias("window_us"),
                F.lit(batch_id).cast("long").alias("batch"),
            )
            .hint("rebalance", F.col("folder"), F.col("window_us"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("folder", "window_us", "batch")
            .parquet(out_dir)
        )

    lines = read_table(spark, source, TEXT_LINES, stream=True)
    query = lines.writeStream.queryName("late_lines").foreachBatch(checked_batches(sink, source, TEXT_LINES)).option("checkpointLocation", checkpoint)
    return query.trigger(availableNow=True).start()


def read_late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line written, with its window and folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.read.schema(_WRITTEN).parquet(out_dir).select(
        "line_id", micros_to_ts("window_us").alias("window_start"), "window_end", "folder", "text"
    )
