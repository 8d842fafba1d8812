"""Messages loaded into the typed table; the payloads are made up for the test."""

from tests.test_small_logs import message, save
from tidewire.operators.record_table import load_records, parse_record, read_record_table
from tidewire.plans import relay_jobs
from tidewire.schema import MESSAGES


def test_members_keep_their_type_or_are_null():
    row = parse_record(' {"id": "a\\n", "seq": 1.0, "t": 12, "amount": 3, "ok": 1, "readings": [1, 2.5], "note": null}\n')
    assert (row["id"], row["seq"], row["t"], row["amount"], row["ok"]) == ("a\n", None, 12, 3.0, None)
    assert row["readings"] == [1.0, 2.5] and row["note"] is None and row["event"] is None
    assert parse_record('{"seq": 9223372036854775808, "readings": [1, true]}')["seq"] is None
    assert parse_record('{"id": "\\ud800x", "ID": "other"}')["id"] == "�x"
    assert parse_record('{"amount": ' + "9" * 5000 + "}")["amount"] == float("inf")


def test_other_texts_are_no_records():
    for text in ["", "[1]", "3", '{"a": NaN}', "{'a': 1}", '{"a": 01}', '{"a": 1} x', '{"a": 1,}', '{"a": "\t"}', "[" * 100_000]:
        assert parse_record(text) is None


def test_messages_load_once(spark, scratch):
    rows = [message(1, 5, b'{"id": "late"}'), message(1, 1, b'{"id": "first"}'), message(2, 2, b"\xff{"), message(3, 3, b"dummy")]
    base = save(spark, scratch, rows)
    root = scratch + "/table"
    assert [(r.message_id, r.id) for r in relay_jobs.load_records_table(spark, base, root).collect()] == [("1", "first")]
    more = spark.createDataFrame([*rows, message(4, 9, b"{}"), message(5, 9, None)], MESSAGES)
    for _ in range(2):
        load_records(more, root, 1)
        got = {(r.message_id, r.status, r.payload and bytes(r.payload)) for r in read_record_table(spark, root).collect()}
        assert got == {("1", "loaded", None), ("2", "rejected", b"\xff{"), ("4", "loaded", None), ("5", "rejected", None)}
        assert read_record_table(spark, root).count() == 4
