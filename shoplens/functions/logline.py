"""Column expressions that take an access-log line apart.

A well-formed line looks like::

    [yyyy-MM-dd HH:mm:ss,SSS] - LEVEL - IP - `METHOD ~ PATH ~ VERSION ~ REFERRER` - MESSAGE - `STATUS ~ DURATION ~ <JSON>`

Fields are separated by the exact text ``" - "`` and the request and response
fields by ``" ~ "``. There is no escaping, so a separator inside a value shifts
the later fields; that is the documented behaviour and is kept. Every function
here is a built-in Spark expression (no Python UDF), so parsing stays inside
whole-stage code generation, and a missing field is NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shoplens.schemas import HEADER_COLUMNS, REQUEST_COLUMNS, RESPONSE_COLUMNS, payload_schema

FIELD_SEP = " - "
PART_SEP = " ~ "

# '[yyyy-MM-dd HH:mm:ss,SSS]': the only accepted spelling of a log time.
_BRACKETED_TIME = r"^\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}\]\z"
# 'yyyy-MM-dd HH:mm:ss': the spelling used by the visit log.
_PLAIN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_seconds_at(text: Column, offset: int) -> Column:
    """UTC epoch seconds of a fixed-width 'yyyy-MM-dd HH:mm:ss' starting at 1-based ``offset``.

    Impossible dates and times (Feb 30, hour 24, minute or second 60) give NULL.
    The result does not depend on the session time zone.
    """

    def num(pos: int, width: int) -> Column:
        return F.substring(text, offset + pos, width).cast("int")

    second = num(17, 2)
    ts = F.try_make_timestamp(num(0, 4), num(5, 2), num(8, 2), num(11, 2), num(14, 2), second, F.lit("UTC"))
    return F.when(second < 60, F.unix_seconds(ts))


def bracketed_epoch_seconds(text: Column | str) -> Column:
    """Epoch seconds of '[yyyy-MM-dd HH:mm:ss,SSS]' read as UTC; milliseconds are dropped.

    Any other spelling (no brackets, no milliseconds, extra blanks) or an impossible
    date gives NULL.
    """
    text = _col(text)
    return F.when(text.rlike(_BRACKETED_TIME), _epoch_seconds_at(text, 2))


def plain_epoch_seconds(text: Column | str) -> Column:
    """Epoch seconds of 'yyyy-MM-dd HH:mm:ss' read as UTC; anything else gives NULL."""
    text = _col(text)
    return F.when(text.rlike(_PLAIN_TIME), _epoch_seconds_at(text, 1))


def split_fields(text: Column | str, sep: str) -> Column:
    """Split at every exact ``sep``; trailing empty pieces are kept."""
    # The separators contain no regex metacharacters, so they are used as patterns directly.
    return F.split(_col(text), sep, -1)


def piece(parts: Column, index: int) -> Column:
    """Zero-based element of a split, NULL when the line has fewer pieces."""
    return F.get(parts, index)


def header_fields(value: Column | str = "value") -> list[Column]:
    """The six header fields of a log line, named as in ``HEADER_COLUMNS``.

    ``access_time`` is epoch seconds (see ``bracketed_epoch_seconds``); the other
    five are the raw pieces 1 to 5, untrimmed.
    """
    parts = split_fields(value, FIELD_SEP)
    cols = [bracketed_epoch_seconds(piece(parts, 0))]
    cols += [piece(parts, i) for i in range(1, 6)]
    return [c.alias(n) for c, n in zip(cols, HEADER_COLUMNS)]


def header_piece_count(value: Column | str = "value") -> Column:
    """How many ``" - "`` pieces a line splits into."""
    return F.size(split_fields(value, FIELD_SEP))


def _backtick_parts(field: Column | str, names: list[str]) -> list[Column]:
    parts = split_fields(F.translate(_col(field), "`", ""), PART_SEP)
    return [piece(parts, i).alias(n) for i, n in enumerate(names)]


def request_fields(request_info: Column | str = "request_info") -> list[Column]:
    """Method, path, HTTP version and referrer of the request field, backticks removed."""
    return _backtick_parts(request_info, REQUEST_COLUMNS)


def response_fields(response_info: Column | str = "response_info") -> list[Column]:
    """Status, duration and raw payload text of the response field, backticks removed."""
    return _backtick_parts(response_info, RESPONSE_COLUMNS)


def one_json_value(text: Column | str, kind: StructType | DataType, stop: str) -> Column:
    """``text`` read as exactly one JSON value of the given type, else NULL.

    Spark's reader stops where the first value ends. So the text is read as the first of
    two array elements, the second being ``stop``: a cut-off value makes the array
    invalid, and further values or an early ``]`` change its length.
    """
    both = F.from_json(F.concat(F.lit("["), _col(text), F.lit(f",{stop}]")), ArrayType(kind))
    return F.when(F.size(both) == 2, F.get(both, 0))


def decode_payload(data: Column | str, schema_name: str) -> Column:
    """Parse the payload text with the named schema, after deleting every '<' and '>'.

    JSON is read with Spark's default options: single quotes are accepted, a
    mistyped member is NULL on its own, and numbers and booleans read into a
    string keep their JSON text. Text that is not one JSON object (bad syntax,
    Python ``True``/``None``, cut short, more text after it) gives NULL.
    """
    return one_json_value(F.translate(_col(data), "<>", ""), payload_schema(schema_name), "{}")
