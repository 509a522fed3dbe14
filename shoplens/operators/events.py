"""Typed event tables: header fields plus the decoded JSON payload.

Each builder takes raw lines (a ``value`` column plus any columns to carry, such
as ``line_id``, ``arrived_at`` or a batch tag) and returns one row per line, none
dropped, whatever its path, level or message. Carried columns come first.

The payload is decoded once per line: ``inline(array(from_json(...)))`` turns the
struct into columns through a generator, which the optimizer cannot inline back
into one ``from_json`` call per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.logline import decode_payload
from shoplens.operators.parse import access_log
from shoplens.schemas import payload_schema


def payload_decode(lines: DataFrame, schema_name: str) -> DataFrame:
    """Carried columns plus ``payload``: the response data decoded with the named schema."""
    payload_schema(schema_name)  # unknown names fail here, before any job runs
    parsed = access_log(lines)
    own = [c for c in lines.columns if c != "value"]
    return parsed.select(*own, decode_payload("response_info_data", schema_name).alias("payload"))


def _with_payload(lines: DataFrame, schema_name: str, header: list[str]) -> tuple[DataFrame, list[str]]:
    payload_schema(schema_name)
    own = [c for c in lines.columns if c != "value"]
    parsed = access_log(lines)
    fields = [f.name for f in payload_schema(schema_name).fields]
    decoded = parsed.select(
        *own,
        *header,
        F.inline(F.array(decode_payload("response_info_data", schema_name))),
    )
    return decoded.select(*own, *header, *fields), own


_SEARCH_HEADER = [
    "access_time",
    "log_level",
    "remote_ip",
    "message",
    "request_method",
    "request_path",
    "request_http_version",
    "request_referrer",
    "response_info_status",
    "response_info_duration",
]


def search_events(lines: DataFrame) -> DataFrame:
    """Search events: header fields, ``user_id, keyword_tokenizer, items`` and the
    flattened ``client_args`` (``order_by, page, keyword, reverse``)."""
    decoded, own = _with_payload(lines, "search_items", _SEARCH_HEADER)
    args = F.col("client_args")
    return decoded.select(
        *own,
        *_SEARCH_HEADER,
        "user_id",
        "keyword_tokenizer",
        "items",
        args["order_by"].alias("order_by"),
        args["page"].alias("page"),
        args["keyword"].alias("keyword"),
        args["reverse"].alias("reverse"),
    )


def user_events(lines: DataFrame) -> DataFrame:
    """``request_path, access_time, remote_ip, user_id`` of lines of either feed, whose payloads
    all name the user alike."""
    decoded, own = _with_payload(lines, "item_detail", ["request_path", "access_time", "remote_ip"])
    return decoded.select(*own, "request_path", "access_time", "remote_ip", "user_id")


def detail_events(lines: DataFrame) -> DataFrame:
    """Item-detail events: referrer, ``user_id, items`` and the header time, level, ip, message."""
    decoded, own = _with_payload(
        lines, "item_detail", ["request_referrer", "access_time", "log_level", "remote_ip", "message"]
    )
    return decoded.select(
        *own, "request_referrer", "user_id", "items", "access_time", "log_level", "remote_ip", "message"
    )


def cart_events(lines: DataFrame) -> DataFrame:
    """Cart events: path, header time, level, ip, message and the cart payload fields."""
    decoded, own = _with_payload(
        lines, "shop_car", ["request_path", "access_time", "log_level", "remote_ip", "message"]
    )
    return decoded.select(
        *own,
        "request_path",
        "access_time",
        "log_level",
        "remote_ip",
        "message",
        "user_id",
        "checked",
        "product_id",
        "items",
        "quantity",
    )
