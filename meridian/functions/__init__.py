"""Column expressions: path parsing, great-circle geometry and price parsing."""

from meridian.functions.geo import haversine_km, unit_vector
from meridian.functions.paths import parent_in_prefix, path_ids, path_prefix, path_tokens
from meridian.functions.prices import parse_price_text, sentinel_to_null, to_double

__all__ = [
    "unit_vector", "parent_in_prefix", "path_ids", "path_prefix",
    "path_tokens", "parse_price_text", "sentinel_to_null", "to_double",
]
