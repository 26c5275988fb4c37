"""Price values: text from the rate feed, legacy markers and numeric coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from meridian.functions.util import as_col

# A plain decimal number: optional sign, digits, optional point and digits,
# optional exponent.  Anything else ('n/a', '12,50', 'NaN', '$5') is not a price.
DECIMAL_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# The legacy marker the operational database uses for "price unknown".
UNKNOWN_PRICE_MARKER = -1


def parse_price_text(text) -> Column:
    """Trim surrounding spaces and read a decimal number; NULL otherwise."""
    trimmed = F.trim(as_col(text))
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))


def sentinel_to_null(price, marker: float = UNKNOWN_PRICE_MARKER) -> Column:
    """NULL where the price equals the marker exactly; otherwise unchanged."""
    return F.nullif(as_col(price), F.lit(marker).cast("double"))


def to_double(price, data_type=None) -> Column:
    """Numeric coercion to double.

    Floats go through their shortest text form so 19.99f becomes 19.99 rather
    than 19.989999771118164.
    """
    c = as_col(price)
    if isinstance(data_type, FloatType):
        return c.cast("string").cast("double")
    return c.cast("double")
