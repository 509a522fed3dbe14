"""The analyses, as composable ``DataFrame -> DataFrame`` operators."""

from shoplens.operators.cart import add_actions, add_pairs, all_pairs, cart_interest, check_actions, check_pairs
from shoplens.operators.events import cart_events, detail_events, payload_decode, search_events
from shoplens.operators.gaps import (
    browsing_gaps,
    measured_interest,
    named_user_interest,
    previous_in_order,
    ranked_gaps,
    search_interest,
    top_ranked,
    visit_interest,
)
from shoplens.operators.parse import access_log, log_fields, malformed_lines, request_parts, response_parts
from shoplens.operators.records import decode_records, encode_records, until_end_marker
from shoplens.operators.tokens import token_explode, token_union_all, token_union_distinct
from shoplens.operators.views import detail_views, item_explode, successful_lines

__all__ = [
    "access_log",
    "add_actions",
    "add_pairs",
    "all_pairs",
    "browsing_gaps",
    "cart_events",
    "cart_interest",
    "check_actions",
    "check_pairs",
    "decode_records",
    "detail_events",
    "detail_views",
    "encode_records",
    "item_explode",
    "log_fields",
    "malformed_lines",
    "measured_interest",
    "named_user_interest",
    "payload_decode",
    "previous_in_order",
    "ranked_gaps",
    "request_parts",
    "response_parts",
    "search_events",
    "search_interest",
    "successful_lines",
    "token_explode",
    "token_union_all",
    "token_union_distinct",
    "top_ranked",
    "until_end_marker",
    "visit_interest",
]
