"""Sinks: JSON Lines folders and message-topic records."""

from ledgernest.sinks.messages import (
    MESSAGE_SCHEMA,
    publish_to_topic,
    read_json_lines,
    topic_records,
    write_json_lines,
)

__all__ = [
    "MESSAGE_SCHEMA",
    "publish_to_topic",
    "read_json_lines",
    "topic_records",
    "write_json_lines",
]
