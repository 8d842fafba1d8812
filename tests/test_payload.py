"""Payload decoding, the heartbeat test and UTF-8 validation on literal
byte vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewire.functions.payload import decode_payload, is_heartbeat, is_heartbeat_text, utf8_status

DECODE_CASES = [
    ("C3A9", "C3A9"),
    ("61FF62", "61EFBFBD62"),
    ("C3", "EFBFBD"),
    ("E282", "EFBFBD"),
    ("F09F98", "EFBFBD"),
    ("C080", "EFBFBDEFBFBD"),
    ("EDA080", "EFBFBDEFBFBDEFBFBD"),
    ("", ""),
    (None, ""),
]

DROPPED = ["dummy", "dummy123", "dummy data", "dummy\tx"]
KEPT = ["Dummy", " dummy", "my dummy", "dumm", "", "héllo", "dummy\n", "dummy\nx", "dummy\r", "dummy\x85",
        "dummy x", "dummy "]


def test_decode_vectors(spark):
    rows = [(bytes.fromhex(h) if h is not None else None, out) for h, out in DECODE_CASES]
    df = spark.createDataFrame(rows, "p binary, want string")
    got = df.select(F.hex(decode_payload("p").cast("binary")).alias("h"), "want").collect()
    assert [(r.h, r.want) for r in got] == [(w, w) for _, w in DECODE_CASES]


@pytest.mark.parametrize("text", DROPPED + KEPT)
def test_heartbeat_text_and_bytes_agree(spark, text):
    df = spark.createDataFrame([(text.encode("utf-8"), text)], "p binary, t string")
    r = df.select(is_heartbeat("p").alias("b"), is_heartbeat_text("t").alias("t")).first()
    assert r.b == r.t == (text in DROPPED)


def test_heartbeat_with_invalid_bytes(spark):
    # made-up payloads: 'dummy' followed by broken UTF-8, and a terminator after it
    rows = [(b"dummy\xff\xfe",), (b"dummy\xe2\x80\xa8",), (b"dummy\xe2\xc2\x85",), (None,)]
    got = [r.h for r in spark.createDataFrame(rows, "p binary").select(is_heartbeat("p").alias("h")).collect()]
    assert got == [True, False, False, False]


def test_utf8_status(spark):
    rows = [(None,), (b"",), (b"ok",), (bytes.fromhex("EDA080"),), (bytes.fromhex("C080"),), (bytes.fromhex("F4908080"),)]
    got = [r.s for r in spark.createDataFrame(rows, "p binary").select(utf8_status("p").alias("s")).collect()]
    assert got == ["null_payload", "ok", "ok", "invalid_utf8", "invalid_utf8", "invalid_utf8"]
