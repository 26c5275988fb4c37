"""Navigation paths as Spark array expressions.

A navigation path is a root-first list of ids joined by '/', such as
``/6002/81234/100000431/``.  Leading, trailing and doubled slashes carry no
meaning.  A place's ancestors are the ids up to and including the first
occurrence of its own id; everything after it is ignored.

All functions return Columns built from Spark's higher-order array functions,
with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.util import as_col


# A cast alone would also accept white space around the digits.
INTEGER = r"\A[+-]?[0-9]+\z"


def path_tokens(path) -> Column:
    """Non-empty '/'-separated tokens of a path, as strings; NULL for NULL."""
    return F.filter(F.split(as_col(path), "/"), lambda t: t != "")


def path_ids(path, strict: bool = True) -> Column:
    """Tokens of a path read as 64-bit integers, in path order, repeats kept.

    With ``strict`` a token that is not an integer stops the job with an error
    naming the token, independent of ANSI mode.  Otherwise it becomes NULL.
    """
    def parse(token: Column) -> Column:
        value = F.when(token.rlike(INTEGER), token.try_cast("bigint"))
        if not strict:
            return value
        return F.coalesce(value, F.raise_error(F.concat(F.lit("non-integer navigation path token: "), token)))

    return F.transform(path_tokens(path), parse)


def path_prefix(place_id, path, strict: bool = True) -> Column:
    """Ids of the path up to and including the first one equal to ``place_id``.

    Empty when the id does not occur, NULL when the path is NULL.
    """
    ids = path_ids(path, strict)
    return F.slice(ids, 1, F.array_position(ids, as_col(place_id)).cast("int"))


def parent_in_prefix(prefix) -> Column:
    """The element just before the last one of a prefix; NULL for length < 2."""
    prefix = as_col(prefix)
    return F.when(F.size(prefix) >= 2, F.element_at(prefix, -2))
