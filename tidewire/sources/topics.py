"""Topic folders: a publish/subscribe transport on a shared file system.

A topic is a folder ``<root>/topic=<name>``.  Each producer writes its
batches under ``producer=<id>/batch=<n>`` inside the topic folder with
dynamic partition overwrite, so re-running a batch that was already
published replaces exactly its own files and adds no rows.  That makes
``foreachBatch`` publishing exactly-once across retries and restarts.
Consumers read a topic folder recursively; other producers' files stay
readable and are left alone.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewire.schema import MESSAGES
from tidewire.session import ship_package
from tidewire.sources.named_files import file_system_address, files_below

#: What jobs publish, for reading a root that holds nothing yet.
PUBLISHED = (
    "subscription string, kind string, out_topic string, pane_start timestamp, n long, message_id string, "
    "arrival_ts timestamp, payload binary, attributes map<string,string>, topic string, producer string, batch long"
)

# Characters Spark escapes as %XX in partition folder names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(0x20)}


def _escape(value: str) -> str:
    return "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in value)


def topic_folder(root: str, topic: str) -> str:
    """Folder of ``topic`` under ``root``, named the way Spark names the
    partition folder of that value."""
    return os.path.join(root, "topic=" + _escape(topic))


def publish(df: DataFrame, root: str, producer: str, batch_id: int, topic_col: str = "topic") -> None:
    """Append ``df`` to the folders of the topics named in ``topic_col``.

    Null payloads are published as empty.  Publishing the same
    (producer, batch_id) again replaces that batch instead of duplicating it.
    """
    out = df
    if "payload" in df.columns:
        out = out.withColumn("payload", F.coalesce(F.col("payload"), F.lit(b"").cast("binary")))
    (
        out.withColumnRenamed(topic_col, "topic")
        .withColumn("producer", F.lit(producer))
        .withColumn("batch", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "producer", "batch")
        .parquet(root)
    )


def publish_first(df: DataFrame, root: str, producer: str, batch_id: int) -> None:
    """``publish`` for a batch of which nothing was published before, not even
    by a run that failed, to very many topics.

    Rows are gathered by topic and tasks put the files in place through pyarrow,
    so a topic costs one small file and the driver has nothing to move.  If the
    job fails, ``publish`` the batch again: it replaces what is there.
    """
    spark = df.sparkSession
    ship_package(spark)
    address = file_system_address(spark, root)
    below = f"producer={_escape(producer)}/batch={int(batch_id)}"

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(address)
        # the same name in every attempt of a task, so a repeated one adds nothing
        name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        topic = out = None

        def finish() -> None:
            if out:
                out.close()
                files.move(draft, os.path.join(place, name))

        for batch in batches:
            runs = pc.run_end_encode(batch.column(0))
            rows, start = batch.select(batch.schema.names[1:]), 0
            for end, found in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                if out is None or found != topic:
                    finish()
                    topic, place = found, os.path.join(topic_folder(folder, found or "__HIVE_DEFAULT_PARTITION__"), below)
                    draft = os.path.join(place, f".{uuid.uuid4().hex}")
                    files.create_dir(place)
                    out = pq.ParquetWriter(draft, rows.schema, filesystem=files)
                out.write_batch(rows.slice(start, end - start))
                start = end
        finish()
        yield from ()

    out = df.withColumn("payload", F.coalesce(F.col("payload"), F.lit(b"").cast("binary")))
    out = out.select("topic", *[c for c in df.columns if c != "topic"]).hint("rebalance", "topic")
    out.sortWithinPartitions("topic").mapInArrow(put, "topic string").write.format("noop").mode("overwrite").save()


def read_published_columns(spark: SparkSession, root: str, producer: str, columns: list[str]) -> DataFrame:
    """Text columns of everything that ``producer`` published under ``root``, and
    the ``batch``.  Each task reads many files, which suits small ones."""
    address = file_system_address(spark, root)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(address)
        ready, size = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                number = int(path.rsplit("/batch=", 1)[1].split("/")[0])
                with pq.ParquetFile(path, filesystem=files) as file:
                    for rows in file.iter_batches(columns=columns):
                        texts = [rows.column(c).cast(pa.string()) for c in columns]
                        ready.append(pa.RecordBatch.from_arrays([*texts, pa.repeat(pa.scalar(number, pa.int64()), len(rows))], names=[*columns, "batch"]))
                        size += len(rows)
                        if size > 10_000:
                            yield pa.concat_batches(ready)
                            ready, size = [], 0
        if ready:
            yield pa.concat_batches(ready)

    found = files_below(spark, root, f"/producer={_escape(producer)}/batch=")
    return found.mapInArrow(read, ", ".join(f"{c} string" for c in columns) + ", batch long")


def read_published(spark: SparkSession, root: str, producer: str | None = None) -> DataFrame:
    """Everything published under ``root`` (by ``producer`` when given), with
    the topic name as a column.  Topic names stay text, whatever they look
    like; if nothing was published, there are no rows."""
    pattern = os.path.join(root, "topic=*", f"producer={producer}" if producer else "producer=*", "batch=*")
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    if not found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found):
        return spark.createDataFrame([], PUBLISHED)
    reader = spark.read.option("basePath", root)
    fields = reader.option("mergeSchema", "true").parquet(pattern).schema.fields
    names = {"topic", "producer"}
    return reader.schema(StructType([StructField(f.name, StringType()) if f.name in names else f for f in fields])).parquet(pattern)


def read_topic_messages(spark: SparkSession, root: str, topic: str, stream: bool = False) -> DataFrame:
    """A topic folder read as message rows (every producer, any layout)."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(MESSAGES).option("recursiveFileLookup", "true").parquet(topic_folder(root, topic))
