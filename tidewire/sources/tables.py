"""Readers for the message log and the registries.

Every reader uses a declared schema and never infers one.  If any Parquet file
lacks a declared column or has it with another type, the read is rejected with
``SchemaMismatch`` instead of giving nulls or silent casts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewire.schema import MESSAGES, SUBSCRIPTIONS, TABLE_SCHEMAS, TEXT_LINES, TOPICS


class SchemaMismatch(ValueError):
    """A file's columns do not match the declared schema."""


# (session id, file, declared schema) already checked in this process; a file is
# verified once per session, not on every read.
_VERIFIED: set[tuple[int, str, str]] = set()


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def _type_map(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    """Raise ``SchemaMismatch`` when a declared column is missing from, or has
    another type in, ``found``.  Extra columns in the files are allowed."""
    have = _type_map(found)
    problems = []
    for name, dtype in _type_map(declared).items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name]}, declared {dtype}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def check_files(spark: SparkSession, files: Iterable[str], schema: StructType) -> None:
    """Raise ``SchemaMismatch`` if one of the Parquet files, given by their
    addresses, lacks a column of ``schema`` that its folder names don't hold.

    Merged schemas can't tell, since one good file hides a bad one.  Only the
    footers of files not seen before are read, many at a time.
    """
    memo = lambda file: (id(spark.sparkContext), file, schema.json())
    new = [f for f in files if memo(f) not in _VERIFIED]
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def missing(file: str) -> list[str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            found = reader.getFileMetaData().getSchema()
            return [c for c in schema.names if not found.containsField(c) and f"/{c}=" not in file]
        finally:
            reader.close()

    if new:
        with ThreadPool(min(32, len(new))) as pool:
            for file, columns in zip(new, pool.imap(missing, new)):
                if columns:
                    raise SchemaMismatch(f"{file}: missing column " + ", ".join(columns))
        _VERIFIED.update(map(memo, new))


def checked_batches(sink: Callable[[DataFrame, int], None], source: str, schema: StructType) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that first checks the files that have joined the
    stream's folder ``source``, so that a bad one is rejected there too."""

    def checked(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        check_files(spark, spark.read.schema(schema).parquet(source).inputFiles(), schema)
        sink(batch, batch_id)

    return checked


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    verify: bool = True,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read parquet at ``path`` with the declared ``schema``.

    With ``verify`` the types in all files (a distributed job over the footers
    only) and the columns of every file are compared with the declaration first.
    With ``stream`` the result is a streaming DataFrame over the folder.
    """
    table = spark.read.schema(schema).parquet(path)
    if verify:
        files = table.inputFiles()
        if not files or any((id(spark.sparkContext), f, schema.json()) not in _VERIFIED for f in files):
            check_schema(spark.read.option("mergeSchema", "true").parquet(path).schema, schema, path)
            check_files(spark, files, schema)
    if stream:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if _is_file(spark, path):
            # a stream source watches a folder: watch the file's folder for it
            return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
        return reader.parquet(path)
    return table


def read_messages(spark: SparkSession, path: str, **kw) -> DataFrame:
    """The message log (one row per delivery) at ``path``."""
    return read_table(spark, path, MESSAGES, **kw)


def read_subscriptions(spark: SparkSession, path: str, **kw) -> DataFrame:
    """The subscription registry at ``path``."""
    return read_table(spark, path, SUBSCRIPTIONS, **kw)


def read_topics(spark: SparkSession, path: str, **kw) -> DataFrame:
    """The topic registry at ``path``."""
    return read_table(spark, path, TOPICS, **kw)


def read_text_lines(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Text lines for the windowed file sink at ``path``."""
    return read_table(spark, path, TEXT_LINES, **kw)


def read_named(spark: SparkSession, base_dir: str, name: str, **kw) -> DataFrame:
    """Read one of the known tables from ``<base_dir>/<name>.parquet``."""
    return read_table(spark, table_path(base_dir, name), TABLE_SCHEMAS[name], **kw)
