"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per delivery of a message to a relay subscription.
MESSAGES = StructType(
    [
        StructField("message_id", StringType()),
        StructField("subscription", StringType()),
        StructField("topic", StringType()),
        StructField("ordering_key", StringType()),
        StructField("publish_ts", TimestampType()),
        StructField("arrival_ts", TimestampType()),
        StructField("delivery_attempt", IntegerType()),
        StructField("payload", BinaryType()),
        StructField("attributes", MapType(StringType(), StringType())),
    ]
)

# Relay subscriptions and their settings.
SUBSCRIPTIONS = StructType(
    [
        StructField("sub_name", StringType()),
        StructField("topic_name", StringType()),
        StructField("pane_seconds", LongType()),
        StructField("heartbeat", BooleanType()),
        StructField("record_topic", StringType()),
        StructField("signal_topic", StringType()),
        StructField("ack_deadline_seconds", IntegerType()),
        StructField("dead_letter", BooleanType()),
        StructField("created_ts", TimestampType()),
    ]
)

# Topic registry.
TOPICS = StructType(
    [
        StructField("topic_name", StringType()),
        StructField("project", StringType()),
        StructField("kind", StringType()),
        StructField("owner_team", StringType()),
        StructField("retention_hours", IntegerType()),
        StructField("created_ts", TimestampType()),
        StructField("labels", ArrayType(StringType())),
    ]
)

# Text lines to be written into files per event-time window.
TEXT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source", StringType()),
        StructField("emitted_ts", TimestampType()),
        StructField("received_ts", TimestampType()),
        StructField("text", StringType()),
    ]
)

# A message as published to a topic folder.
PUBLISHED = StructType(
    [
        StructField("topic", StringType()),
        StructField("payload", BinaryType()),
        StructField("attributes", MapType(StringType(), StringType())),
    ]
)

# Pane counts.
PANE_COUNTS = StructType(
    [
        StructField("subscription", StringType()),
        StructField("pane_start", TimestampType()),
        StructField("n", LongType()),
    ]
)

TABLE_SCHEMAS = {
    "topic_messages": MESSAGES,
    "subscriptions": SUBSCRIPTIONS,
    "topics": TOPICS,
    "text_lines": TEXT_LINES,
}
