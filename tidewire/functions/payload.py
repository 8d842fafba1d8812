"""Payload expressions.

Payloads are opaque bytes.  Text tools read them as UTF-8 where each maximal
invalid subpart becomes U+FFFD, and a null payload reads as empty text.  A
heartbeat is a payload whose whole decoded text is ``dummy`` followed by any
characters other than line terminators; the test is case-sensitive.

All expressions here are built-in Spark functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The constant heartbeat payload a relay feeds back into its input topic.
HEARTBEAT_TEXT = "dummy"

# Whole-string heartbeat match.  In Java regular expressions '.' excludes the
# line terminators \n, \r, U+0085, U+2028 and U+2029, so texts such as
# 'dummy\n' are not heartbeats while 'dummy data' is.
HEARTBEAT_PATTERN = r"\Adummy.*\z"

_HEARTBEAT_PREFIX = HEARTBEAT_TEXT.encode("ascii")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(payload: Column | str) -> Column:
    """UTF-8 text of a binary payload; invalid subparts become U+FFFD, null
    becomes the empty string."""
    p = _col(payload)
    return F.coalesce(F.make_valid_utf8(p.cast("string")), F.lit(""))


def encode_text(text: Column | str) -> Column:
    """UTF-8 bytes of a text column."""
    return _col(text).cast("binary")


def is_heartbeat_text(text: Column | str) -> Column:
    """Whether an already decoded text is a heartbeat (never null)."""
    return F.coalesce(_col(text).rlike(HEARTBEAT_PATTERN), F.lit(False))


def is_heartbeat(payload: Column | str) -> Column:
    """Whether a binary payload is a heartbeat (never null).

    A decoded text can only start with 'dummy' when the first five bytes are
    those ASCII bytes, so a cheap byte-prefix comparison guards the decode and
    the regular expression; most rows never reach them.
    """
    p = _col(payload)
    prefix = F.substring(p, 1, len(_HEARTBEAT_PREFIX)) == F.lit(_HEARTBEAT_PREFIX)
    return F.coalesce(prefix & decode_payload(p).rlike(HEARTBEAT_PATTERN), F.lit(False))


def payload_length(payload: Column | str) -> Column:
    """Payload length in bytes, null counted as 0."""
    return F.coalesce(F.octet_length(_col(payload)), F.lit(0)).cast("long")


def utf8_status(payload: Column | str) -> Column:
    """'null_payload', 'invalid_utf8' or 'ok' for a binary payload."""
    p = _col(payload)
    return (
        F.when(p.isNull(), F.lit("null_payload"))
        .when(~F.is_valid_utf8(p.cast("string")), F.lit("invalid_utf8"))
        .otherwise(F.lit("ok"))
    )
