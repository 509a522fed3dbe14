"""Access-log parsing: header, request and response fields, and quarantine.

All operators take a frame with a ``value`` column (one raw line per row) and
keep every other column, so they work on feed tables (with ``feed``,
``line_id``, ``arrived_at``) and on bare text lines from files or streams alike.
Nothing here shuffles: parsing is a narrow projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.logline import header_fields, header_piece_count, request_fields, response_fields
from shoplens.schemas import HEADER_COLUMNS


def _keep(df: DataFrame, drop: tuple[str, ...] = ("value",)) -> list[str]:
    return [c for c in df.columns if c not in drop]


def log_fields(lines: DataFrame) -> DataFrame:
    """Split each line into its six header fields; the time becomes epoch seconds.

    No line is dropped: blank and stack-trace lines give NULL fields.
    """
    return lines.select(*_keep(lines), *header_fields("value"))


def request_parts(lines: DataFrame) -> DataFrame:
    """Method, path, HTTP version and referrer of each line's request field."""
    parsed = log_fields(lines)
    keep = [c for c in parsed.columns if c not in HEADER_COLUMNS]
    return parsed.select(*keep, *request_fields("request_info"))


def response_parts(lines: DataFrame) -> DataFrame:
    """Status, duration and raw payload text of each line's response field."""
    parsed = log_fields(lines)
    keep = [c for c in parsed.columns if c not in HEADER_COLUMNS]
    return parsed.select(*keep, *response_fields("response_info"))


def access_log(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """The full typed access-log record of each line, the base of every analysis.

    Columns: the input's own columns, then ``access_time, log_level, remote_ip,
    message``, the four request parts and the three response parts. With
    ``keep_value`` the raw line and its header piece count (``_pieces``) are kept
    too, so malformed lines can be quarantined from the same pass.
    """
    own = [c for c in lines.columns if c != "value"]
    extra = [F.col("value"), header_piece_count("value").alias("_pieces")] if keep_value else []
    head = lines.select(*own, *header_fields("value"), *extra)
    return head.select(
        *own,
        "access_time",
        "log_level",
        "remote_ip",
        "message",
        *request_fields("request_info"),
        *response_fields("response_info"),
        *(["value", "_pieces"] if keep_value else []),
    )


def is_malformed(pieces: Column | str = "_pieces", access_time: Column | str = "access_time") -> Column:
    """True for a line with fewer than six header pieces or an unreadable time."""
    pieces = F.col(pieces) if isinstance(pieces, str) else pieces
    access_time = F.col(access_time) if isinstance(access_time, str) else access_time
    return (pieces < 6) | access_time.isNull()


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines whose header cannot be parsed, unchanged, for quarantine.

    A line is malformed when it splits into fewer than six ``" - "`` pieces or its
    time is not a valid '[yyyy-MM-dd HH:mm:ss,SSS]'. Bad payloads alone do not count.
    """
    parsed = lines.select(
        *lines.columns,
        header_piece_count("value").alias("_pieces"),
        header_fields("value")[0],
    )
    return parsed.where(is_malformed()).select(*lines.columns)


__all__ = [
    "access_log",
    "is_malformed",
    "log_fields",
    "malformed_lines",
    "request_parts",
    "response_parts",
]
