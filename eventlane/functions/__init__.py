"""Column expressions shared by the operators: JSON reading, event times and ids."""

from eventlane.functions.json import (
    json_kind,
    line_verdict,
    long_at,
    object_keys_count,
    parse_json_text,
    string_at,
    value_kind,
)
from eventlane.functions.time import parse_event_time

__all__ = [
    "json_kind",
    "line_verdict",
    "long_at",
    "object_keys_count",
    "parse_event_time",
    "parse_json_text",
    "string_at",
    "value_kind",
]
