"""The newest record per key does not depend on how its stream is cut."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidewire.schema import MESSAGES
from tidewire.streaming import latest_records
from tidewire.streaming.latest_records import LatestRecords, blocks_of


def _message(topic, key, second, message_id, payload):
    at = dt.datetime(2026, 11, 2, 0, 0, second)
    values = {"topic": topic, "ordering_key": key, "publish_ts": at, "arrival_ts": at, "message_id": message_id, "payload": payload}
    return tuple(values.get(name) for name in MESSAGES.names)


def test_blocks_cover_all_batches():
    for n in range(600):
        covered = [b for start, size in blocks_of(n) for b in range(start, start + size)]
        assert covered == list(range(n)) and len(blocks_of(n)) <= 3 * 15


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_repeats_do_not_matter(spark, scratch, monkeypatch, seed):
    monkeypatch.setattr(latest_records, "FAN_IN", 2)
    draw = random.Random(seed)
    # made-up messages: few times and ids, so that ties are common
    rows = [
        _message(draw.choice("ab"), draw.choice(["", "k", "K", None]), draw.randrange(4), draw.choice(["1", "10", "é"]), draw.choice([None, b"", b"x", b"\xff", b"dummy"]))
        for _ in range(60)
    ]
    want = {}
    for row in (dict(zip(MESSAGES.names, r)) for r in rows):
        if row["ordering_key"] is None or row["payload"] == b"dummy":
            continue
        key, value = (row["topic"], row["ordering_key"]), (row["publish_ts"], row["message_id"].encode(), row["payload"] or b"")
        want[key] = max(want.get(key, value), value)
    table = LatestRecords(spark, scratch)
    assert table.read().count() == 0
    for i in range(5):
        table(spark.createDataFrame(rows[12 * i : 12 * i + 12] + rows[:2], MESSAGES).coalesce(2), i)
    table(spark.createDataFrame(rows[48:] + rows[:2], MESSAGES), 4)  # the last batch once more
    got = {(r.topic, r.ordering_key): (r.publish_ts, r.message_id.encode(), r.text) for r in table.read().collect()}
    assert got == {key: (at, i, payload.decode(errors="replace")) for key, (at, i, payload) in want.items()}
