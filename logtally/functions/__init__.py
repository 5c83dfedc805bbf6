"""Column expressions: URL keys, IPv4 numbers, tokens, delimited fields and the geometric mean."""

from logtally.functions.geomean import geometric_mean
from logtally.functions.ipv4 import ip_is_wellformed, ip_number
from logtally.functions.records import split_fields
from logtally.functions.tokens import tokens
from logtally.functions.urls import url_has_scheme, url_item, url_group

__all__ = [
    "geometric_mean",
    "ip_is_wellformed",
    "ip_number",
    "split_fields",
    "tokens",
    "url_has_scheme",
    "url_item",
    "url_group",
]
