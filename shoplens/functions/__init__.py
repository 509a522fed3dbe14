"""Column expressions: log-line splitting, time parsing, payload and record codecs."""

from shoplens.functions.batching import interval_start, utc_day
from shoplens.functions.logline import (
    bracketed_epoch_seconds,
    decode_payload,
    header_fields,
    header_piece_count,
    plain_epoch_seconds,
    request_fields,
    response_fields,
)
from shoplens.functions.records import decode_value, json_object, utf8_text

__all__ = [
    "bracketed_epoch_seconds",
    "decode_payload",
    "decode_value",
    "header_fields",
    "header_piece_count",
    "interval_start",
    "json_object",
    "plain_epoch_seconds",
    "request_fields",
    "response_fields",
    "utc_day",
    "utf8_text",
]
