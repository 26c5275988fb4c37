"""Data-quality jobs over place and hotel: validation, clean tables and orphans.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  ``publish_clean_places`` and ``publish_clean_hotels`` also write
the clean and quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import quality
from meridian.session import scratch_path
from meridian.sources.files import FileTable
from meridian.sources.tables import read_table

# Problem codes of every distinct (place_id, updated_at) row version.
PLACE_PATH_VALIDATION_SQL = """
WITH v AS (SELECT DISTINCT ON (place_id, updated_at) * FROM place),
t AS (SELECT *, list_filter(string_split(navigation_path, '/'), lambda x: x <> '') AS tok FROM v),
i AS (SELECT *, list_transform(tok, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS ints FROM t),
pos AS (SELECT *, coalesce(list_position(ints, place_id), 0) AS k FROM i),
b AS (SELECT *, list_filter(CASE WHEN k > 0 THEN ints[1:k - 1] ELSE ints END, lambda x: x IS NOT NULL) AS before
      FROM pos),
unknown AS (SELECT DISTINCT place_id, updated_at FROM (SELECT place_id, updated_at, unnest(before) AS a FROM b)
            WHERE a NOT IN (SELECT place_id FROM place WHERE place_id IS NOT NULL)),
codes AS (
  SELECT b.place_id, b.updated_at, list_sort(list_filter([
      CASE WHEN navigation_path IS NULL THEN 'null_path' END,
      CASE WHEN list_count(ints) < len(ints) THEN 'bad_token' END,
      CASE WHEN navigation_path IS NOT NULL AND k = 0 THEN 'self_missing' END,
      CASE WHEN len(before) > len(list_distinct(before)) THEN 'repeated_token' END,
      CASE WHEN u.place_id IS NOT NULL THEN 'unknown_ancestor' END,
      CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null_coordinate' END,
      CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_coordinate' END,
      CASE WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range' END
    ], lambda x: x IS NOT NULL)) AS problems
  FROM b LEFT JOIN unknown u ON u.place_id = b.place_id AND u.updated_at = b.updated_at)
SELECT place_id, updated_at, problems FROM codes WHERE len(problems) > 0"""

# The current row of every place with a usable path, the path made canonical.
PLACE_CLEAN_SQL = """
WITH cur AS (SELECT * FROM place QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY updated_at DESC) = 1),
t AS (SELECT *, list_filter(string_split(navigation_path, '/'), lambda x: x <> '') AS tok FROM cur),
i AS (SELECT *, list_transform(tok, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS ints FROM t),
k AS (SELECT *, coalesce(list_position(ints, place_id), 0) AS k FROM i)
SELECT place_id, '/' || array_to_string(tok[1:k], '/') || '/' AS navigation_path, latitude, longitude,
       place_type, place_category, place_group, place_name, updated_at
FROM k WHERE navigation_path IS NOT NULL AND list_count(ints) = len(ints) AND k > 0"""

ORPHAN_HOTELS_SQL = """
SELECT hotel_id, place_id, nightly_price,
       CASE WHEN place_id IS NULL THEN 'null_place' ELSE 'unknown_place' END AS reason
FROM hotel
WHERE place_id IS NULL OR place_id NOT IN (SELECT place_id FROM place WHERE place_id IS NOT NULL)"""

HOTEL_PRICE_OUTLIERS_SQL = """
WITH m AS (SELECT place_id, median(nightly_price) AS place_median FROM hotel
           WHERE place_id IS NOT NULL GROUP BY 1),
r AS (SELECT h.hotel_id, h.place_id, h.nightly_price, m.place_median,
             CASE WHEN h.nightly_price <= 0 THEN 'non_positive'
                  WHEN h.nightly_price > 10 * m.place_median THEN 'too_high'
                  WHEN m.place_median > 0 AND h.nightly_price < m.place_median / 10 THEN 'too_low' END AS reason
      FROM hotel h JOIN m USING (place_id) WHERE h.nightly_price IS NOT NULL)
SELECT * FROM r WHERE reason IS NOT NULL"""

HOTEL_CLEAN_SQL = """
WITH cur AS (SELECT * FROM hotel QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY updated_at DESC) = 1)
SELECT hotel_id, place_id, CASE WHEN nightly_price = -1 THEN NULL ELSE nightly_price END AS nightly_price,
       hotel_name, star_rating, updated_at
FROM cur WHERE place_id IN (SELECT place_id FROM place WHERE place_id IS NOT NULL)"""


def place_path_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place row version with a broken path or unusable coordinates, with its problems."""
    return quality.place_validation(read_table(spark, data_dir, "place"))


def place_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid row per place with a canonical path.

    Publishes the clean and the quarantine table under the checkpoint folder and returns the
    clean one as published.
    """
    clean, _ = publish_clean_places(spark, data_dir, scratch_path(spark, "place-clean"),
                                    scratch_path(spark, "place-quarantine"))
    return clean.read()


def hotel_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per hotel mapped to a known place, -1 prices as NULL.

    Publishes the clean and the quarantine table under the checkpoint folder and returns the
    clean one as published.
    """
    clean, _ = publish_clean_hotels(spark, data_dir, scratch_path(spark, "hotel-clean"),
                                    scratch_path(spark, "hotel-quarantine"))
    return clean.read()


def orphan_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel rows no place price can include."""
    return quality.orphan_hotels(read_table(spark, data_dir, "hotel"), read_table(spark, data_dir, "place"))


def hotel_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel prices that are non-positive or ten times off their place's median."""
    return quality.hotel_price_outliers(read_table(spark, data_dir, "hotel"))


def publish_clean_places(spark: SparkSession, data_dir: str, clean_location: str,
                         quarantine_location: str) -> tuple[FileTable, FileTable]:
    """Write the clean place table and the quarantined rows with their problems."""
    clean, quarantine = quality.clean_places(read_table(spark, data_dir, "place"))
    clean_table = FileTable(spark, clean_location)
    quarantine_table = FileTable(spark, quarantine_location)
    quarantine_table.replace(quarantine)
    clean_table.replace(clean)
    return clean_table, quarantine_table


def publish_clean_hotels(spark: SparkSession, data_dir: str, clean_location: str,
                         quarantine_location: str) -> tuple[FileTable, FileTable]:
    """Write the clean hotel table and the quarantined rows."""
    clean, quarantine = quality.clean_hotels(read_table(spark, data_dir, "hotel"),
                                             read_table(spark, data_dir, "place"))
    clean_table = FileTable(spark, clean_location)
    quarantine_table = FileTable(spark, quarantine_location)
    quarantine_table.replace(quarantine)
    clean_table.replace(clean)
    return clean_table, quarantine_table
