"""A growing folder of Parquet files loaded run by run.

Each run looks only at files that no earlier run has checked.  Files whose
columns fit are loaded into one table; the others stay where they are and are
listed with the column that doesn't fit.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tidewire.session import ship_package

_CHECKED = "path string, n_rows long, misfit_column string"
_LEDGER = f"{_CHECKED}, run string, part string"


def _column_types(file: pq.ParquetFile) -> dict[str, str]:
    """Spark's name for the type of each column of a file."""
    physical = {file.schema.column(i).path: file.schema.column(i).physical_type for i in range(len(file.schema))}
    types = {}
    for field in file.schema_arrow:
        try:
            types[field.name] = from_arrow_type(field.type).simpleString()
        except PySparkTypeError:
            types[field.name] = str(field.type)
        if physical.get(field.name) == "INT96":  # Spark's own timestamps
            types[field.name] = "timestamp"
    return types


def check_footer(path: str, declared: dict[str, str]) -> tuple[int, str | None]:
    """Number of rows of a file, and the first declared column that it lacks or
    has with another type."""
    files, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", quote(path, safe="/:@")))
    with files.open_input_file(name) as opened:
        file = pq.ParquetFile(opened)
        types = _column_types(file)
        return file.metadata.num_rows, next((c for c, kind in declared.items() if types.get(c) != kind), None)


class FileLedger:
    """The files checked so far and the table loaded from them, under ``root``.

    A run first writes its rows to a folder of their own, then enters all its
    files in the ledger at once.  Rows count only once the ledger names their
    folder, so a run that was cut short leaves nothing behind that is read, and
    the next one does its work again.  Runs must follow one another.  A file is
    known by its path: one that changes later is not read again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self.ledger = os.path.join(root, "ledger")
        self.table = os.path.join(root, "rows")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.ledger)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def files(self) -> DataFrame:
        """path, n_rows, misfit_column (null: loaded), run and part of the table."""
        return self.spark.read.schema(_LEDGER).parquet(self.ledger)

    def rows(self) -> DataFrame:
        """All rows loaded so far."""
        parts = [r.part for r in self.files().filter("misfit_column IS NULL").select("part").distinct().collect()]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[os.path.join(self.table, part) for part in parts])

    def load_new(self, folder: str, run: str) -> None:
        """Check and load the files that have joined ``folder``.

        Tasks read the footers.  The driver sees the paths of the new files,
        which Spark's scan needs there anyway."""
        ship_package(self.spark)
        declared = {f.name: f.dataType.simpleString() for f in self.schema.fields}

        def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(path, *check_footer(path, declared)) for path in batch["path"]]
                yield pd.DataFrame(found, columns=["path", "n_rows", "misfit_column"])

        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        new = listed.load(folder).select("path").join(self.files().select("path"), "path", "left_anti")
        # as many tasks as cores, however short the list
        checked = new.repartition(self.spark.sparkContext.defaultParallelism, "path").mapInPandas(check, _CHECKED).persist()
        try:
            if checked.isEmpty():
                return
            part = uuid.uuid4().hex
            fitting = [r.path for r in checked.filter("misfit_column IS NULL").select("path").collect()]
            if fitting:
                self.spark.read.schema(self.schema).parquet(*fitting).write.parquet(os.path.join(self.table, part))
            # one file, so that all entries appear together
            entries = checked.withColumns({"run": F.lit(run), "part": F.lit(part)})
            entries.coalesce(1).write.mode("append").parquet(self.ledger)
        finally:
            checked.unpersist()
