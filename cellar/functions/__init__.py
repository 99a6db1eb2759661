"""Column expressions: ``Column -> Column``, all built-in Catalyst functions."""

from cellar.functions.events import camera_text, camera_time_range, event_row_key, is_json_object, json_fields
from cellar.functions.hashing import md5_upper, random_row_key
from cellar.functions.timefmt import (
    epoch_millis,
    format_duration,
    interval_millis,
    parse_datetime_lenient,
    parse_datetime_strict,
    parse_utc_strict,
    second_floor_millis,
    utc_date_text,
    utc_datetime_text,
)

__all__ = [
    "camera_text",
    "camera_time_range",
    "epoch_millis",
    "event_row_key",
    "format_duration",
    "interval_millis",
    "is_json_object",
    "json_fields",
    "parse_datetime_lenient",
    "parse_datetime_strict",
    "parse_utc_strict",
    "second_floor_millis",
    "utc_date_text",
    "utc_datetime_text",
]
