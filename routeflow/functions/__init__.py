"""Column expressions: the scalar vocabulary of the router."""

from routeflow.functions.routing import (
    guarded_key_passes,
    guarded_route_of,
    key_is_tagged,
    key_passes,
    outcome_of,
    record_ref,
    route_of,
)
from routeflow.functions.tagging import tagged_key, tagged_value
from routeflow.functions.text import (
    bytes_have_prefix,
    decode_utf8,
    encode_utf8,
    has_prefix,
    space_words,
    text_has_prefix,
)

__all__ = [
    "decode_utf8", "encode_utf8", "has_prefix", "bytes_have_prefix", "text_has_prefix", "space_words",
    "key_is_tagged", "key_passes", "route_of", "outcome_of", "record_ref",
    "guarded_key_passes", "guarded_route_of", "tagged_key", "tagged_value",
]
