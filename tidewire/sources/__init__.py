"""Reading tables and topics, and publishing to topic folders."""

from tidewire.sources.tables import (
    SchemaMismatch,
    read_messages,
    read_subscriptions,
    read_table,
    read_text_lines,
    read_topics,
    table_path,
)
from tidewire.sources.topics import publish, read_published, topic_folder

__all__ = [
    "SchemaMismatch",
    "publish",
    "read_messages",
    "read_published",
    "read_subscriptions",
    "read_table",
    "read_text_lines",
    "read_topics",
    "table_path",
    "topic_folder",
]
