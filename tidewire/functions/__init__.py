"""Column expressions shared by the operators: payload decoding, the heartbeat
test and time arithmetic that does not depend on the session time zone."""

from tidewire.functions.payload import (
    HEARTBEAT_PATTERN,
    HEARTBEAT_TEXT,
    decode_payload,
    encode_text,
    is_heartbeat,
    is_heartbeat_text,
    payload_length,
    utf8_status,
)
from tidewire.functions.timecols import (
    MICROS_PER_SECOND,
    day_of,
    floor_micros,
    hhmm_utc,
    micros,
    micros_to_ts,
    seconds_between,
    stamp_utc,
    window_bounds,
)

__all__ = [
    "HEARTBEAT_PATTERN",
    "HEARTBEAT_TEXT",
    "MICROS_PER_SECOND",
    "day_of",
    "decode_payload",
    "encode_text",
    "floor_micros",
    "hhmm_utc",
    "is_heartbeat",
    "is_heartbeat_text",
    "micros",
    "micros_to_ts",
    "payload_length",
    "seconds_between",
    "stamp_utc",
    "utf8_status",
    "window_bounds",
]
