"""Jobs that go on where an earlier run stopped; the logs are made up for the test."""

import datetime as dt
import glob

from tests.test_small_logs import message
from tidewire.plans import relay_jobs
from tidewire.schema import MESSAGES, SUBSCRIPTIONS, TEXT_LINES
from tidewire.sources.topics import read_published
from tidewire.streaming.late_lines import read_late_lines, start_late_lines
from tidewire.streaming.nightly_fleet import NightlyFleetRelay

NIGHT = 14 * 3600  # seconds from the first message's time to midnight
DAY = dt.date(2026, 11, 2)


def test_panes_open_at_midnight_are_published_by_the_next_run(spark, scratch):
    registry = spark.createDataFrame(
        [("s", "in", 5, True, "records", "signals", 10, False, None), ("quiet", "in2", 5, True, None, "signals", 10, False, None)],
        SUBSCRIPTIONS,
    )
    first = [message(1, NIGHT - 60), message(2, NIGHT - 2), message(3, NIGHT - 1, subscription="quiet")]
    second = [message(4, NIGHT + 1), message(5, NIGHT + 3)]
    job = NightlyFleetRelay(spark, scratch + "/fleet")

    def added():
        return {(str(r.run_date)[-2:], r.subscription, r.kind, r.messages) for r in job.added().collect()}

    for _ in range(2):
        job.run(spark.createDataFrame(first, MESSAGES), registry, DAY)
        night_1 = {("02", "s", "record", 2), ("02", "s", "signal", 1), ("02", "s", "heartbeat", 1)}
        assert added() == night_1
    for _ in range(2):
        job.run(spark.createDataFrame(second, MESSAGES), registry, DAY + dt.timedelta(days=1), last=True)
        # the pane from before midnight took message 4; message 5 opened another
        night_2 = {("03", "s", "record", 2), ("03", "s", "signal", 1), ("03", "s", "heartbeat", 2)}
        assert added() == night_1 | night_2 | {("03", "quiet", "signal", 1), ("03", "quiet", "heartbeat", 1)}


def test_a_night_adds_one_file_to_each_topic(spark, scratch):
    registry = spark.createDataFrame([("s", "in/a", 5, True, "records", "signals", 10, False, None)], SUBSCRIPTIONS)
    log = spark.createDataFrame([message(i, 20 * i) for i in range(40)], MESSAGES).repartition(8)
    NightlyFleetRelay(spark, scratch).run(log, registry, DAY, last=True)
    published = glob.glob(scratch + "/topics/topic=*/producer=*/batch=*/*.parquet")
    assert len(published) == 3
    found = read_published(spark, scratch + "/topics", "relay_fleet").collect()
    assert {(r.topic, r.kind) for r in found} == {("records", "record"), ("signals", "signal"), ("in/a", "heartbeat")}
    assert len(found) == 120 and all(r.payload for r in found)


def test_a_line_is_late_by_its_own_times_across_restarts(spark, scratch):
    ten = dt.datetime(2026, 11, 2, 10)
    due = ten + dt.timedelta(minutes=70)
    rows = [(1, "a", ten, due, " two\r\nlines "), (2, "a", ten, due + dt.timedelta(microseconds=1), "late"), (3, "a", ten, due, None)]
    source, out = scratch + "/lines", scratch + "/out"
    more = [(4, "a", ten, ten, "")]
    want = set()
    for new, written in [(rows, {(1, "window", " two\r\nlines "), (2, "late", "late")}), (more, {(4, "window", "")}), ([], set())]:
        if new:
            spark.createDataFrame(new, TEXT_LINES).coalesce(1).write.mode("append").parquet(source)
        start_late_lines(spark, source, out, scratch + "/checkpoint").awaitTermination()
        want |= written
        found = read_late_lines(spark, out).collect()
        assert {(r.line_id, r.folder, r.text) for r in found} == want and len(found) == len(want)
        assert {(r.window_start, r.window_end) for r in found} == {(ten, ten + dt.timedelta(hours=1))}


def test_jobs_with_a_named_root_add_what_the_log_has_gained(spark, scratch):
    def grow(*rows):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(scratch + "/topic_messages.parquet")

    jobs = [relay_jobs.forward_records, relay_jobs.relay_job, relay_jobs.publish_messages, relay_jobs.idle_signals, relay_jobs.heartbeat_loop]
    grow(message(1, 0), message(2, 20), message(3, 22))
    first = [job(spark, scratch, root=f"{scratch}/{i}").count() for i, job in enumerate(jobs)]
    assert first == [3, 3 + 1 + 2, 3, 1, 2]
    grow(message(4, 24), message(5, 40))
    for _ in range(2):
        again = [job(spark, scratch, root=f"{scratch}/{i}").count() for i, job in enumerate(jobs)]
        assert again == [5, 5 + 2 + 3, 5, 2, 3]
