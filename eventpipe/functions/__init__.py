"""Built-in column expressions shared by the operators."""

from eventpipe.functions.json import (
    epoch_timestamp,
    exact_field,
    field_keys,
    is_json_null,
    last_field_ignoring_case,
    parse_object,
    record_json,
    resolve_fields,
    value_kind,
    value_text,
    wrap_payload,
)
from eventpipe.functions.time import window_end, window_seconds, window_start

__all__ = [
    "epoch_timestamp",
    "exact_field",
    "field_keys",
    "is_json_null",
    "last_field_ignoring_case",
    "parse_object",
    "record_json",
    "resolve_fields",
    "value_kind",
    "value_text",
    "window_end",
    "window_seconds",
    "window_start",
    "wrap_payload",
]
