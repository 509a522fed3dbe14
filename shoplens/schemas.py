"""Schemas and fixed names shared by the analyses.

Payload schemas are applied on read: every field is nullable and every scalar is
a string, so a number or boolean in the JSON keeps its text ("7", "true").
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feed names tagged onto lines read from the two raw feeds.
SEARCH_FEED = "search"
SHOP_FEED = "shop"

# Cart request paths that the cart analysis recognises, compared exactly.
CART_CHECK_PATH = "/product/car/checked_car_items.action"
CART_ADD_PATH = "/product/car/add_to_car.action"
CART_REMOVE_PATH = "/product/car/remove_car_items.action"

# Pages of a product and of a confirmed order; a query string may follow.
DETAIL_PATH = "/product/detail.action"
ORDER_PATH = "/order/confirm.action"

# Topic that all interest records are published to.
INTEREST_TOPIC = "python_test1"

# Length of one micro-batch of the streaming jobs, in seconds.
BATCH_SECONDS = 5

# Signals carried by the combined interest feed.
SIGNAL_SEARCH = "search"
SIGNAL_DETAIL = "detail"
SIGNAL_CART = "cart"

_S = T.StringType()

SEARCH_PAYLOAD = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField(
            "client_args",
            T.StructType(
                [
                    T.StructField("order_by", _S),
                    T.StructField("page", _S),
                    T.StructField("keyword", _S),
                    T.StructField("reverse", _S),
                ]
            ),
        ),
        T.StructField("keyword_tokenizer", T.ArrayType(_S)),
        T.StructField("items", T.ArrayType(_S)),
    ]
)

DETAIL_PAYLOAD = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("items", T.ArrayType(_S)),
    ]
)

CART_PAYLOAD = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("items", T.ArrayType(_S)),
        T.StructField("product_id", _S),
        T.StructField("checked", _S),
        T.StructField("quantity", _S),
    ]
)

PAYLOAD_SCHEMAS = {
    "search_items": SEARCH_PAYLOAD,
    "item_detail": DETAIL_PAYLOAD,
    "shop_car": CART_PAYLOAD,
}

# JSON value of an interest record, as written by ``encode_records``.
RECORD_VALUE = T.StructType(
    [
        T.StructField("items", T.ArrayType(_S)),
        T.StructField("browsing_time", T.LongType()),
        T.StructField("product_id", _S),
        T.StructField("signal", _S),
    ]
)

# One raw text line, as a stream or file source delivers it.
LINE_SCHEMA = T.StructType([T.StructField("value", _S)])

HEADER_COLUMNS = ["access_time", "log_level", "remote_ip", "request_info", "message", "response_info"]
REQUEST_COLUMNS = ["request_method", "request_path", "request_http_version", "request_referrer"]
RESPONSE_COLUMNS = ["response_info_status", "response_info_duration", "response_info_data"]

ACCESS_LOG_COLUMNS = [
    "feed",
    "line_id",
    "arrived_at",
    "access_time",
    "log_level",
    "remote_ip",
    "message",
    *REQUEST_COLUMNS,
    *RESPONSE_COLUMNS,
]


def payload_schema(name: str) -> T.StructType:
    """The payload schema registered under ``name``; unknown names raise ``ValueError``."""
    try:
        return PAYLOAD_SCHEMAS[name]
    except KeyError:
        known = ", ".join(sorted(PAYLOAD_SCHEMAS))
        raise ValueError(f"unknown payload schema {name!r}; known: {known}") from None
