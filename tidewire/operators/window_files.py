"""Text written into files per event-time window and shard.

A window's lines are split into ``N`` shards; each non-empty (window, shard)
becomes one file named ``<prefix>-<start>-<end>-<i>-of-<N>``.  Two naming
styles exist: ``hhmm`` (hours and minutes of the bounds in UTC, which repeat
every day, so different windows can collide) and ``dated``
(``yyyyMMdd'T'HHmmss`` bounds, unique and safe on every file system).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.timecols import MICROS_PER_SECOND, day_of, hhmm_utc, micros, micros_to_ts, stamp_utc
from tidewire.sources.named_files import file_system_address, folder_name, write_named_text

# Default window length (seconds) and shard count.
DEFAULT_WINDOW_SECONDS = 3600
DEFAULT_SHARDS = 2

# Text per shard where the data decides how many shards a window gets.
SHARD_BYTES = 256 << 20


def with_windows(df: DataFrame, ts_col: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Adds ``window_start``/``window_end`` of the epoch-aligned tumbling
    window of ``window_seconds`` holding ``ts_col``."""
    w = window_seconds * MICROS_PER_SECOND
    start = micros(ts_col) - F.pmod(micros(ts_col), F.lit(w))
    return df.withColumn("window_start", micros_to_ts(start)).withColumn("window_end", micros_to_ts(start + F.lit(w)))


def file_name(prefix: str, start: Column, end: Column, shard: Column, num_shards: int | Column, style: str = "hhmm") -> Column:
    """File name of a window's shard.  A prefix that is a directory gives
    names starting with '-'."""
    fmt = {"hhmm": hhmm_utc, "dated": stamp_utc}[style]
    return F.concat(
        F.lit(prefix + "-"), fmt(start), F.lit("-"), fmt(end), F.lit("-"), shard.cast("string"), F.lit("-of-"), F.lit(num_shards).cast("string")
    )


def window_file_manifest(
    lines: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    num_shards: int = DEFAULT_SHARDS,
    prefix: str = "/out/part",
    style: str = "hhmm",
) -> DataFrame:
    """The files a windowed write of ``lines`` makes, with line counts; rows
    with null text are not written and ``shard = line_id mod N``."""
    shard = F.pmod(F.col("line_id"), F.lit(num_shards)).cast("int")
    per_file = (
        with_windows(lines.filter(F.col("text").isNotNull()), "emitted_ts", window_seconds)
        .groupBy("window_start", "window_end", shard.alias("shard"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return per_file.select(
        "window_start",
        "window_end",
        "shard",
        F.lit(num_shards).cast("int").alias("num_shards"),
        file_name(prefix, F.col("window_start"), F.col("window_end"), F.col("shard"), num_shards, style).alias("file_name"),
        "n_lines",
    )


def file_name_collisions(manifest: DataFrame) -> DataFrame:
    """File names that more than one (window, shard) would write."""
    return (
        manifest.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.min("window_start").alias("first_window_start"),
            F.max("window_start").alias("last_window_start"),
            F.sum("n_lines").alias("lines"),
        )
        .filter(F.col("windows") >= 2)
    )


def text_lines_lateness(
    lines: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS, allowed_delay_seconds: float = 600
) -> DataFrame:
    """Per source and window: lines, lines received after the window end plus
    the allowed delay, and the largest delay from emission to receipt."""
    late = micros("received_ts") > micros("window_end") + F.lit(int(allowed_delay_seconds * MICROS_PER_SECOND))
    return (
        with_windows(lines, "emitted_ts", window_seconds)
        .groupBy("source", "window_start")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(late.cast("long")).alias("late_lines"),
            F.max((micros("received_ts") - micros("emitted_ts")) / F.lit(float(MICROS_PER_SECOND))).alias(
                "max_delay_seconds"
            ),
        )
    )


def resent_text_lines(lines: DataFrame) -> DataFrame:
    """Groups of two or more lines with equal source, emission time and text
    (compared exactly; null texts never match), with the line id of the
    earliest receipt (ties: smallest id)."""
    return (
        lines.filter(F.col("text").isNotNull())
        .groupBy("source", "emitted_ts", "text")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("received_ts", "line_id")).alias("_first"),
        )
        .filter(F.col("copies") >= 2)
        .select("source", "emitted_ts", "text", "copies", F.col("_first.line_id").alias("first_line_id"))
    )


def write_windowed_text(
    rows: DataFrame,
    out_dir: str,
    num_shards: int | None = DEFAULT_SHARDS,
    prefix: str = "",
    shard_col: str | None = None,
    text_col: str = "text",
    group_cols: tuple[str, ...] = (),
    keep_existing: bool = False,
    style: str = "dated",
    by_day: bool = False,
) -> DataFrame:
    """Write ``rows`` as text files, one file per (window, shard), and return
    the manifest (group columns, window bounds, shard, num_shards, file path
    and the rows of the file).

    Without ``num_shards`` every window gets as many shards of ``SHARD_BYTES``
    as its text needs.  With ``keep_existing`` a file that already exists is
    kept and listed instead of refused; a retried write of the same rows uses it.

    ``rows`` needs ``window_start``/``window_end``; a row without a window
    fails the job.  Rows with null text are not written.  The shard is
    ``shard_col`` modulo N when given (0 where that is null), else a hash of the
    text.  Each (window, shard) is sent to one task, which writes its file in
    ``out_dir/<group values>/``, with ``by_day`` in a folder per UTC day below
    that.  An existing file is never overwritten, and nothing is written if two
    windows would share a file.
    """
    if "window_start" not in rows.columns or "window_end" not in rows.columns:
        raise ValueError("write_windowed_text needs window_start and window_end columns")
    if style == "hhmm" and file_system_address(rows.sparkSession, out_dir).startswith(("hdfs:", "viewfs:")):
        raise ValueError(f"names in hours and minutes hold colons, which the file system of {out_dir} refuses")
    guard = F.when(
        F.col("window_start").isNull() | F.col("window_end").isNull(), F.raise_error(F.lit("row without a window"))
    )
    window = [*group_cols, "_ws", "_we"]
    placed = rows.filter(F.col(text_col).isNotNull()).select(
        *group_cols,
        F.coalesce(guard.cast("long"), micros("window_start")).alias("_ws"),
        micros("window_end").alias("_we"),
        (F.col(shard_col) if shard_col else F.xxhash64(text_col)).alias("_key"),
        F.col(text_col).alias("value"),
    )
    if num_shards is None:
        needed = F.ceil(F.sum(F.octet_length("value") + F.lit(1)) / F.lit(SHARD_BYTES)).cast("int")
        sizes = placed.groupBy(*window).agg(needed.alias("_n"))
        same = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in window]
        placed = placed.alias("p").join(sizes.alias("s"), same).select("p.*", "s._n")
    else:
        placed = placed.withColumn("_n", F.lit(int(num_shards)))
    start, end, shard = micros_to_ts("_ws"), micros_to_ts("_we"), F.pmod("_key", "_n").cast("int")
    folders = [day_of(start).cast("string")] if by_day else []
    file = file_name(prefix, start, end, F.coalesce(shard, F.lit(0)), F.col("_n"), style)
    placed = placed.select(
        *group_cols,
        start.alias("window_start"),
        end.alias("window_end"),
        F.coalesce(shard, F.lit(0)).alias("shard"),
        F.col("_n").alias("num_shards"),
        F.concat_ws("/", *[folder_name(F.col(g)) for g in group_cols], *folders, file).alias("name"),
        "value",
    )
    write_named_text(placed, out_dir, "window_start", keep_existing)
    path = F.concat(F.lit(out_dir.rstrip("/") + "/"), "name").alias("path")
    return placed.groupBy(*group_cols, "window_start", "window_end", "shard", "num_shards", path).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def _decoded(name: Column) -> Column:
    # url_decode takes a plus sign for a blank
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def file_path() -> Column:
    """Path of the file a row was read from, as the file system names it."""
    return _decoded(F.col("_metadata.file_path"))


def window_files_under(reader: DataFrameReader) -> DataFrameReader:
    """``reader`` set to read the window files in a folder and those below it."""
    return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*-of-*")


def with_file_window(rows: DataFrame, group_cols: tuple[str, ...] = (), path: Column | None = None) -> DataFrame:
    """Rows read from window files with what their file's path tells: group
    columns, window bounds, num_shards, shard and file name.  ``path`` is needed
    where Spark's readers don't know it."""
    parts = F.split(file_path() if path is None else path, "/")
    name = F.element_at(parts, -1)

    def piece(i: int) -> Column:
        return F.regexp_extract(name, r"-(\d{8}T\d{6})-(\d{8}T\d{6})-(\d+)-of-(\d+)$", i)

    def bound(i: int) -> Column:
        # the stamp is in UTC, whatever the session's time zone
        return F.to_timestamp(F.concat(piece(i), F.lit("Z")), "yyyyMMdd'T'HHmmssX")

    return rows.select(
        *rows.columns,
        *[_decoded(F.element_at(parts, i - len(group_cols) - 1)).alias(g) for i, g in enumerate(group_cols)],
        bound(1).alias("window_start"),
        bound(2).alias("window_end"),
        piece(4).cast("int").alias("num_shards"),
        piece(3).cast("int").alias("shard"),
        name.alias("file_name"),
    )


def read_windowed_text(spark: SparkSession, out_dir: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Lines of all window files under ``out_dir`` with their window and shard.
    Lines split at \\n, \\r and \\r\\n."""
    lines = window_files_under(spark.read).text(out_dir)
    return with_file_window(lines, group_cols).select(
        *group_cols, "window_start", "window_end", "num_shards", "shard", "file_name", F.col("value").alias("text")
    )


def day_file_sizes(spark: SparkSession, out_dir: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """What stands in files written with ``style="hhmm"`` and ``by_day``: one row
    per window with its files' common name, number of shards, bytes and lines."""
    reader = window_files_under(spark.read).option("lineSep", "\n")
    # Hadoop's checksums for local files can't take colons in names
    reader = reader.option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem").option("fs.file.impl.disable.cache", "true")
    files = reader.text(out_dir).groupBy(file_path().alias("path")).agg(
        F.first("_metadata.file_size").alias("size"), F.count(F.lit(1)).alias("lines")
    )
    named = r"([^/]+/[^/]*-(\d\d:\d\d)-\d\d:\d\d)-\d+-of-(\d+)$"
    stem = F.regexp_extract("path", named, 1)
    start = F.concat(F.substring_index(stem, "/", 1), F.lit(" "), F.regexp_extract("path", named, 2), F.lit("Z"))
    begins = micros(F.to_timestamp(start, "yyyy-MM-dd HH:mmX"))
    return files.groupBy(
        micros_to_ts(begins).alias("window_start"),
        micros_to_ts(begins + F.lit(window_seconds * MICROS_PER_SECOND)).alias("window_end"),
        stem.alias("file_stem"),
        F.regexp_extract("path", named, 3).cast("int").alias("num_shards"),
    ).agg(F.sum("size").alias("n_bytes"), F.sum("lines").alias("n_lines"))
