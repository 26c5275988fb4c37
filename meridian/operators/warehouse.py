"""Keyed loads and maintenance of the warehouse price table.

The upsert follows the warehouse's own delete-then-insert semantics rather
than SQL MERGE: every target row whose key equals a batch key goes (however
many there are), every batch row is inserted (repeated batch keys included),
and keys compare by plain equality, so NULL keys never match and NULL-key
target rows stay.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE = "representative_nightly_price"


def check_keys(keys) -> list[str]:
    """Key columns as a list; an upsert without any is an error."""
    keys = [keys] if isinstance(keys, str) else list(keys or [])
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    return keys


def upsert_survivors(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Target rows whose key equals no batch key (NULL keys always survive)."""
    keys = check_keys(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    batch_keys = batch.select(*keys).where(~any_null)
    return target.join(batch_keys.distinct(), keys, "left_anti")


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows plus batch rows, matched by column name, nothing merged."""
    return target.unionByName(batch.select(*target.columns))


def upsert_rows(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Replace target rows whose key is in the batch and insert the whole batch."""
    return append_rows(upsert_survivors(target, batch, keys), batch)


def batch_load_time(target: DataFrame | None, column: str = "loaded_at") -> int:
    """One load time for a batch, in microseconds since the epoch (UTC).

    It is now, or one microsecond after the latest existing load when the
    target holds a later one, so the batch always sorts last.  Brings a
    single scalar to the driver.
    """
    now = time.time_ns() // 1000
    if target is None:
        return now
    latest = target.agg(F.unix_micros(F.max(column)).alias("m")).first()["m"]
    return max(now, latest + 1) if latest is not None else now


def stamp(batch: DataFrame, load_time_us: int, column: str = "loaded_at") -> DataFrame:
    """Add the same load time to every row of the batch."""
    return batch.withColumn(column, F.timestamp_micros(F.lit(int(load_time_us))))


def last_load(table: DataFrame, column: str = "loaded_at") -> DataFrame:
    """The rows of the latest load, without their load time."""
    latest = table.agg(F.max(column).alias("_last"))
    return table.join(latest, F.col(column) == F.col("_last"), "left_semi").drop(column)


def _latest_key_order(price: str, loaded: str):
    # Latest load first; among equal load times the larger price, NULL lowest.
    return F.struct(F.col(loaded), F.col(price).isNotNull(), F.col(price))


def latest_per_key(table: DataFrame, key: str = "place_id", price: str = PRICE,
                   loaded: str = "loaded_at") -> DataFrame:
    """One row per non-NULL key: the latest load, ties to the larger price."""
    best = (table.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(_latest_key_order(price, loaded)).alias("_b")))
    return best.select(key, F.col(f"_b.{price}").alias(price), F.col(f"_b.{loaded}").alias(loaded))


def duplicate_keys(table: DataFrame, key: str = "place_id", price: str = PRICE,
                   loaded: str = "loaded_at") -> DataFrame:
    """Keys with more than one row, their distinct prices (NULL counts once) and load span."""
    return (table.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.count_distinct(price) + F.max(F.col(price).isNull().cast("int"))).cast("bigint")
                 .alias("n_prices"),
                 F.min(loaded).alias("first_loaded"), F.max(loaded).alias("last_loaded"))
            .where(F.col("n_rows") >= 2))


def price_diff(old: DataFrame, new: DataFrame, key: str = "place_id", price: str = PRICE) -> DataFrame:
    """Classify each key as new, removed, same or changed between two keyed tables."""
    o = old.select(key, F.col(price).alias("old_price"), F.lit(True).alias("_in_old"))
    n = new.select(key, F.col(price).alias("new_price"), F.lit(True).alias("_in_new"))
    joined = o.join(n, key, "full")
    change = (F.when(F.col("_in_old").isNull(), F.lit("new"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(F.col("old_price").eqNullSafe(F.col("new_price")), F.lit("same"))
              .otherwise(F.lit("changed")))
    return joined.select(key, "old_price", "new_price", change.alias("change_type"))
