"""Files that carry the names their rows ask for."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.test_small_logs import message
from tidewire.operators.window_files import day_file_sizes, read_windowed_text, with_windows, write_windowed_text
from tidewire.plans.file_jobs import archive_records_hourly
from tidewire.schema import MESSAGES
from tidewire.sources.named_files import read_named_lines, write_named_text

LINES = "line_id long, emitted_ts timestamp, text string"


def _files(folder: str) -> dict[str, bytes]:
    found = {}
    for here, _, names in os.walk(folder):
        for name in names:
            path = os.path.join(here, name)
            with open(path, "rb") as file:
                found[os.path.relpath(path, folder)] = file.read()
    return found


def test_texts_are_written_unchanged(spark, scratch):
    texts = {"a/x": ["é\r\n", "", "\n"], "a/y": ["long " * 100_000], "b c/é": ["+%20"] * 3}
    rows = spark.createDataFrame([(n, t, 1) for n, ts in texts.items() for t in ts], "name string, value string, job int")
    out = os.path.join(scratch, "with blank")
    write_named_text(rows, out, "job")
    found = _files(out)
    assert found.keys() == texts.keys()
    for name, values in texts.items():
        assert len(found[name]) == sum(len(v.encode()) + 1 for v in values)
    assert found["b c/é"] == b"+%20\n" * 3


def test_nothing_is_written_when_a_file_exists(spark, scratch):
    first = spark.createDataFrame([("a", "old", 1)], "name string, value string, job int")
    more = spark.createDataFrame([("a", "new", 1), ("b", "new", 1)], first.schema)
    write_named_text(first, scratch, "job")
    with pytest.raises(FileExistsError, match="overwrite"):
        write_named_text(more, scratch, "job")
    assert _files(scratch) == {"a": b"old\n"}
    write_named_text(more, scratch, "job", keep_existing=True)
    assert _files(scratch) == {"a": b"old\n", "b": b"new\n"}


def test_files_of_a_failed_job_are_removed(spark, scratch):
    # the last row fails once the others are written
    rows = spark.range(40, numPartitions=4).selectExpr("string(id) AS name", "'text' AS value", "1 AS job")
    bad = rows.selectExpr("name", "if(name = '7', raise_error('made-up fault'), value) AS value", "job")
    with pytest.raises(Exception, match="made-up fault"):
        write_named_text(bad, os.path.join(scratch, "out"), "job")
    assert not _files(os.path.join(scratch, "out"))


def test_windows_of_seconds_cannot_share_names_of_minutes(spark, scratch):
    rows = [(i, dt.datetime(2026, 11, 2, 10, 0, 20 * i), "text") for i in range(3)]
    lines = with_windows(spark.createDataFrame(rows, LINES), "emitted_ts", 20)
    with pytest.raises(FileExistsError, match="several windows"):
        write_windowed_text(lines, os.path.join(scratch, "out"), num_shards=1, style="hhmm", by_day=True)
    assert not _files(os.path.join(scratch, "out"))


@pytest.mark.parametrize("shards", [1, 3, None])
def test_sizes_of_a_day_do_not_depend_on_shards(spark, scratch, shards):
    rows = [(i, dt.datetime(2026, 11, 2 + i % 2, 23, i), "é\n" * (i % 3)) for i in range(12)] + [(99, dt.datetime(2026, 11, 2), None)]
    lines = with_windows(spark.createDataFrame(rows, LINES), "emitted_ts")
    write_windowed_text(lines, scratch, num_shards=shards, prefix="part", shard_col="line_id", style="hhmm", by_day=True)
    found = {r.file_stem: r for r in day_file_sizes(spark, scratch).collect()}
    assert found.keys() == {"2026-11-02/part-23:00-00:00", "2026-11-03/part-23:00-00:00"}
    for day in (2, 3):
        texts = [t for _, at, t in rows if at.day == day and t is not None]
        row = found[f"2026-11-0{day}/part-23:00-00:00"]
        assert (row.n_bytes, row.n_lines) == (sum(len(t.encode()) + 1 for t in texts), sum(t.count("\n") + 1 for t in texts))
        assert (row.window_start, row.window_end) == (dt.datetime(2026, 11, day, 23), dt.datetime(2026, 11, day + 1))
        assert row.num_shards == (shards or 1)


def test_groups_keep_their_names(spark, scratch):
    names = ["plain", "a b+c", "é/ü", "..", "50%*"]
    rows = [(i, dt.datetime(2026, 11, 2), name, name) for i, name in enumerate(names)]
    lines = with_windows(spark.createDataFrame(rows, "line_id long, emitted_ts timestamp, team string, text string"), "emitted_ts")
    write_windowed_text(lines, os.path.join(scratch, "out"), num_shards=None, group_cols=("team",))
    back = read_windowed_text(spark, os.path.join(scratch, "out"), ("team",)).collect()
    assert sorted((r.team, r.text) for r in back) == sorted((n, n) for n in names)


def test_rows_are_made_once(spark, scratch):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = spark.range(50).selectExpr("string(id % 7) AS name", "'text' AS value", "1 AS job")
    write_named_text(rows.mapInArrow(count, rows.schema), os.path.join(scratch, "out"), "job")
    assert made.value == 50
    assert sorted(_files(os.path.join(scratch, "out"))) == list("0123456")


def test_lines_are_read_by_path(spark, scratch):
    rows = [("a b/x-of-1", "é\r"), ("a b/x-of-1", ""), ("_c/x-of-1", "long " * 500_000), ("y", "other")]
    write_named_text(spark.createDataFrame([(*r, 1) for r in rows], "name string, value string, job int"), scratch, "job")
    found = [(os.path.relpath(r.path, scratch), r.value) for r in read_named_lines(spark, scratch, "-of-").collect()]
    assert sorted(found) == sorted(rows[:3])


def test_archive_keeps_every_subscription(spark, scratch):
    names = ["plain", "_hidden", "a b+c", "é/ü"]
    log = [message(i, 60 * i, subscription=name) for i, name in enumerate(names)]
    spark.createDataFrame(log, MESSAGES).write.parquet(scratch + "/topic_messages.parquet")
    assert sorted(r.subscription for r in archive_records_hourly(spark, scratch).collect()) == sorted(names)
