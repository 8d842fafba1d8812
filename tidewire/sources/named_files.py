"""Text files whose names the rows carry: every row goes to the file it names.

Spark's own writers choose file names.  Here each task writes its files under
the names asked for, so nothing has to be renamed once the tasks are done.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from tidewire.session import checkpoint_dir, ship_package


@dataclass
class Written(WriterCommitMessage):
    """The file that lists what one task wrote."""

    listing: str


def _folder(root: str) -> tuple[fs.FileSystem, str]:
    """File system and folder of an address."""
    return fs.FileSystem.from_uri(root)


def _exists(files: fs.FileSystem, path: str) -> bool:
    return files.get_file_info(path).type != fs.FileType.NotFound


class NamedTextWriter(DataSourceArrowWriter):
    """Writes rows (name, value), sorted by name, one file at a time.

    A file takes its name when it is complete, so a task that is run twice
    leaves one file.  If the job fails, the files of its finished tasks are
    removed; files that a failed task had completed stay, since another attempt
    may have written them too.
    """

    def __init__(self, root: str, keep_existing: bool) -> None:
        self.root = root
        self.keep_existing = keep_existing

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = _folder(self.root)
        done: list[str] = []
        name = draft = out = made = None

        def finish() -> None:
            if out:
                out.close()
                files.move(draft, os.path.join(folder, name))
                done.append(name)

        try:
            for batch in iterator:
                runs = pc.run_end_encode(batch.column("name"))
                start = 0
                for end, found in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                    if found != name:
                        finish()
                        name, out = found, None
                        path = os.path.join(folder, name)
                        if not (self.keep_existing and _exists(files, path)):
                            if made != os.path.dirname(path):
                                made = os.path.dirname(path)
                                files.create_dir(made)
                            draft = os.path.join(os.path.dirname(path), f".{uuid.uuid4().hex}")
                            out = files.open_output_stream(draft)
                    if out:
                        lines = batch.column("value").slice(start, end - start)
                        out.write(pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[0].as_buffer())
                        out.write(b"\n")
                    start = end
            finish()
        except BaseException:
            if out and _exists(files, draft):
                out.close()
                files.delete_file(draft)
            raise
        # there may be too many names to send them all to the driver
        listing = f".{uuid.uuid4().hex}"
        with files.open_output_stream(os.path.join(folder, listing)) as file:
            file.write("\0".join(done).encode())
        return Written(listing)

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = _folder(self.root)
        for message in filter(None, messages):
            files.delete_file(os.path.join(folder, message.listing))

    def abort(self, messages: list[Written | None]) -> None:
        files, folder = _folder(self.root)
        for message in filter(None, messages):
            with files.open_input_stream(os.path.join(folder, message.listing)) as file:
                names = file.read().decode()
            for name in filter(None, names.split("\0")):
                files.delete_file(os.path.join(folder, name))
        self.commit(messages)


class NamedTextFiles(DataSource):
    """The writer as a format for ``DataFrame.write``."""

    @classmethod
    def name(cls) -> str:
        return "named_text_files"

    def schema(self) -> str:
        return "name string, value string"

    def writer(self, schema, overwrite: bool) -> NamedTextWriter:
        return NamedTextWriter(self.options["root"], self.options["keep_existing"] == "true")


def file_system_address(spark: SparkSession, folder: str) -> str:
    """``folder`` with the file system that the session takes it to be on."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    address = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
    return re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", address))


def folder_name(value: Column) -> Column:
    """A value as the name of a folder; ``url_decode`` gives it back."""
    escaped = F.url_encode(value.cast("string"))
    for found, code in (("+", "%20"), (".", "%2E"), ("*", "%2A")):
        escaped = F.replace(escaped, F.lit(found), F.lit(code))
    return F.coalesce(F.nullif(escaped, F.lit("")), F.lit("__HIVE_DEFAULT_PARTITION__"))


def _refuse_taken(rows: DataFrame, root: str, owner: str) -> None:
    """Fail if two owners share a file name or a file exists."""

    def taken(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = _folder(root)
        for batch in batches:
            found = files.get_file_info([os.path.join(folder, name) for name in batch["name"]])
            yield batch[batch["shared"] | np.array([f.type != fs.FileType.NotFound for f in found], bool)]

    names = rows.groupBy("name").agg((F.min(owner) != F.max(owner)).alias("shared"))
    found = names.mapInPandas(taken, "name string, shared boolean").limit(3).collect()
    if any(r.shared for r in found):
        raise FileExistsError(f"several windows would write one file: {[r.name for r in found if r.shared]}")
    if found:
        raise FileExistsError(f"refusing to overwrite files: {[r.name for r in found]}")


def write_named_text(rows: DataFrame, out_dir: str, owner: str, keep_existing: bool = False) -> None:
    """Write each ``value`` of ``rows``, followed by a line feed, to the file
    ``name`` below ``out_dir``.

    Nothing is written if rows of two ``owner`` values name the same file, or if
    a file exists; with ``keep_existing`` such a file stays and its rows are
    skipped, for repeated runs over the same rows.  Only one job at a time may
    write to a folder.  Tasks reach the file system through pyarrow.
    """
    spark = rows.sparkSession
    ship_package(spark)
    root = file_system_address(spark, out_dir)
    rows = rows.select("name", "value", owner).repartition("name")
    if not keep_existing:
        # the check and the write both need the rows, which may be costly to make
        checkpoint_dir(spark)
        rows = rows.checkpoint()
        _refuse_taken(rows, root, owner)
    files, folder = _folder(root)
    files.create_dir(folder)
    spark.dataSource.register(NamedTextFiles)
    (
        rows.select("name", "value")
        .sortWithinPartitions("name")
        .write.format("named_text_files")
        .mode("append")
        .options(root=root, keep_existing=str(keep_existing).lower())
        .save()
    )


def files_below(spark: SparkSession, folder: str, part: str = "") -> DataFrame:
    """(path) of every file below ``folder`` whose path holds ``part``, as
    pyarrow names it.  Tasks list the folders, so a great number of files takes
    no memory on the driver."""
    ship_package(spark)
    root = file_system_address(spark, folder)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _folder(root)
        for batch in batches:
            for top in files.get_file_info(batch.column(0).to_pylist()):
                below = [top] if top.is_file else files.get_file_info(fs.FileSelector(top.path, recursive=True))
                paths = [f.path for f in below if f.is_file and part in f.path and f.base_name[0] not in "._"]
                yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    files, top = _folder(root)
    found = files.get_file_info(fs.FileSelector(top, allow_not_found=True))
    tops = spark.createDataFrame([(f.path,) for f in found if f.base_name[0] != "."], "path string")
    # paths are short, but what tasks do with them takes long
    tasks = 2 * spark.sparkContext.defaultParallelism
    return tops.repartition(tasks, "path").mapInArrow(listed, "path string").repartition(tasks, "path")


def read_named_lines(spark: SparkSession, folder: str, part: str = "") -> DataFrame:
    """(path, value) of every line, split at line feeds, of the files below
    ``folder`` whose paths hold ``part``.  Each task reads many files, which
    suits small ones."""
    root = file_system_address(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _folder(root)
        paths, lines, size = [], [], 0

        def batch_of_lines() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(lines, pa.binary()).cast(pa.string())], names=["path", "value"])

        for batch in batches:
            for path in batch.column(0).to_pylist():
                with files.open_input_stream(path) as file:
                    for line in io.BufferedReader(file, 1 << 16):
                        paths.append(path)
                        lines.append(line.removesuffix(b"\n"))
                        size += len(line) + len(path)
                        if size > 1 << 20:
                            yield batch_of_lines()
                            paths, lines, size = [], [], 0
        yield batch_of_lines()

    return files_below(spark, folder, part).mapInArrow(read, "path string, value string")
