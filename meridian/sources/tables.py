"""Declared schemas of the operational tables and a reader that applies them.

Reading with a declared schema (rather than inferring it) fixes column types
across runs and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PLACE_SCHEMA = _schema(
    ("place_id", LongType()), ("navigation_path", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("place_type", StringType()), ("place_category", StringType()),
    ("place_group", StringType()), ("place_name", StringType()),
    ("updated_at", TimestampType()))

HOTEL_SCHEMA = _schema(
    ("hotel_id", LongType()), ("place_id", LongType()), ("nightly_price", DoubleType()),
    ("hotel_name", StringType()), ("star_rating", IntegerType()), ("updated_at", TimestampType()))

RATE_UPDATE_SCHEMA = _schema(
    ("update_id", LongType()), ("hotel_id", LongType()), ("price_text", StringType()),
    ("channel", StringType()), ("observed_at", TimestampType()), ("received_at", TimestampType()))

WAREHOUSE_SCHEMA = _schema(
    ("place_id", LongType()), ("representative_nightly_price", DoubleType()),
    ("loaded_at", TimestampType()))

SEARCH_SCHEMA = _schema(
    ("request_id", LongType()), ("place_id", LongType()), ("latitude", DoubleType()),
    ("longitude", DoubleType()), ("radius_km", DoubleType()), ("searched_at", TimestampType()))

SCHEMAS = {
    "place": PLACE_SCHEMA,
    "hotel": HOTEL_SCHEMA,
    "hotel_rate_update": RATE_UPDATE_SCHEMA,
    "warehouse_place_price": WAREHOUSE_SCHEMA,
    "search_request": SEARCH_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
