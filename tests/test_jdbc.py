"""Statements and options of the JDBC sinks, checked without a database."""

import pytest
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from meridian.sources.jdbc import (Connection, custom_schema, staged_upsert_statements, staging_name)


def test_statements_delete_on_all_keys_then_insert():
    delete, insert = staged_upsert_statements("warehouse_place_price", "stage_x", ["place_id", "day"],
                                              ["place_id", "day", "price"])
    assert delete == ("DELETE FROM warehouse_place_price WHERE EXISTS (SELECT 1 FROM stage_x WHERE "
                      "warehouse_place_price.place_id = stage_x.place_id AND warehouse_place_price.day = stage_x.day)")
    assert insert == "INSERT INTO warehouse_place_price (place_id, day, price) SELECT place_id, day, price FROM stage_x"


def test_rejects_empty_keys_and_odd_names():
    with pytest.raises(ValueError):
        staged_upsert_statements("t", "s", [], ["a"])
    with pytest.raises(ValueError):
        staged_upsert_statements("t; DROP TABLE x", "s", ["a"], ["a"])


def test_staging_names_are_unique():
    assert staging_name("t") != staging_name("t")


def test_engine_urls_and_schema():
    conn = Connection.for_engine("postgresql", "db.example", 5432, "ops", user="reader")
    assert conn.url == "jdbc:postgresql://db.example:5432/ops"
    assert conn.options()["driver"] == "org.postgresql.Driver"
    with pytest.raises(ValueError):
        Connection.for_engine("oracle", "h", 1, "d")
    schema = StructType([StructField("place_id", LongType()), StructField("latitude", DoubleType())])
    assert custom_schema(schema) == "place_id BIGINT, latitude DOUBLE"
