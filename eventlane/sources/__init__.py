"""Sources: the given tables, landing files, collector requests and topic logs."""

from eventlane.sources.tables import read_table
from eventlane.sources.topics import (
    ENRICHED_TOPIC,
    INVALID_TOPIC,
    LATEST_TOPIC,
    RAW_TOPIC,
    TOPIC_SCHEMA,
    UNIQUE_USERS_TOPIC,
    TopicLog,
)
from eventlane.sources.lines import read_event_lines

__all__ = [
    "ENRICHED_TOPIC",
    "INVALID_TOPIC",
    "LATEST_TOPIC",
    "RAW_TOPIC",
    "TOPIC_SCHEMA",
    "UNIQUE_USERS_TOPIC",
    "TopicLog",
    "read_event_lines",
    "read_table",
]
