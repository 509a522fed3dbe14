"""Column expressions for keyed interest records.

A record is ``(key, value)``: the user id as UTF-8 text and one JSON object.
Search records carry ``items`` and ``browsing_time``; detail and cart records
carry ``product_id``; records of the combined feed also carry ``signal``. NULL
fields are written as JSON ``null`` so every record of one kind has the same
members.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.functions.logline import one_json_value
from shoplens.schemas import RECORD_VALUE

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_object(**fields: Column) -> Column:
    """One JSON object with the given members in order; NULL members are kept as null."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]), _KEEP_NULLS)


def utf8_text(raw: Column | str) -> Column:
    """Bytes as UTF-8 text; NULL stays NULL and bytes that are not valid UTF-8 give NULL."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.try_validate_utf8(raw.cast("string"))


def decode_value(text: Column | str) -> Column:
    """Typed interest fields of a record value.

    A JSON object fills ``items``, ``browsing_time``, ``product_id`` and ``signal``
    by name (missing or mistyped members NULL). A bare JSON string is a product id.
    Anything else (``true``, other objects, empty, invalid text) gives NULL fields.
    """
    text = F.col(text) if isinstance(text, str) else text
    obj = one_json_value(text, RECORD_VALUE, "{}")
    bare = F.when(F.ltrim(text).startswith('"'), one_json_value(text, StringType(), '""'))
    return F.struct(
        obj["items"].alias("items"),
        obj["browsing_time"].alias("browsing_time"),
        F.coalesce(obj["product_id"], bare).alias("product_id"),
        obj["signal"].alias("signal"),
    )
