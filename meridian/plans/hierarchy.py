"""Hierarchy jobs: paths, ancestor pairs, edges and node statistics of ``place``.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import hierarchy as h
from meridian.sources.tables import read_table

# The integer tokens (``a``) and the ancestor prefix (``p``) of every place row.
PLACE_PREFIX_SQL = """
ids AS (
  SELECT *, list_transform(list_filter(string_split(navigation_path, '/'), lambda x: x <> ''),
                           lambda x: CAST(x AS BIGINT)) AS a
  FROM place),
prefixes AS (SELECT *, a[1:coalesce(list_position(a, place_id), 0)] AS p FROM ids)"""

# Distinct (place, ancestor-or-self) pairs.
ANCESTOR_CLOSURE_SQL = f"""
WITH {PLACE_PREFIX_SQL},
closure AS (SELECT DISTINCT place_id, unnest(p) AS parent_place_id FROM prefixes)
SELECT * FROM closure"""

PROJECT_PLACES_SQL = "SELECT place_id, navigation_path, latitude, longitude FROM place"

PATH_IDS_SQL = f"WITH {PLACE_PREFIX_SQL} SELECT place_id, navigation_path, a AS path_ids FROM ids"

PATH_PREFIX_SQL = f"WITH {PLACE_PREFIX_SQL} SELECT place_id, navigation_path, p AS prefix_ids FROM prefixes"

EXPLODE_ANCESTORS_SQL = f"""
WITH {PLACE_PREFIX_SQL}
SELECT place_id, unnest(p) AS parent_place_id,
       CAST(unnest(generate_series(1, len(p))) AS INTEGER) AS position
FROM prefixes"""

DISTINCT_PAIRS_SQL = f"""
WITH {PLACE_PREFIX_SQL}
SELECT place_id, parent_place_id, count(*) AS occurrences
FROM (SELECT place_id, unnest(p) AS parent_place_id FROM prefixes)
GROUP BY 1, 2"""

PARENT_EDGES_SQL = f"""
WITH {PLACE_PREFIX_SQL}
SELECT DISTINCT place_id, CASE WHEN len(p) >= 2 THEN p[len(p) - 1] END AS parent_id
FROM prefixes WHERE len(p) >= 1"""

SUBTREE_SIZE_SQL = f"""
WITH {PLACE_PREFIX_SQL},
closure AS (SELECT DISTINCT place_id, unnest(p) AS parent_place_id FROM prefixes),
below AS (SELECT parent_place_id AS place_id, count(*) FILTER (WHERE place_id <> parent_place_id) AS n
          FROM closure GROUP BY 1),
depth AS (SELECT place_id, count(*) AS d FROM closure GROUP BY 1)
SELECT b.place_id, b.n AS n_descendants, coalesce(d.d, 0) AS depth
FROM below b LEFT JOIN depth d USING (place_id)"""

MISSING_ANCESTORS_SQL = f"""
WITH {PLACE_PREFIX_SQL},
closure AS (SELECT DISTINCT place_id, unnest(p) AS parent_place_id FROM prefixes)
SELECT parent_place_id AS ancestor_id, count(DISTINCT place_id) AS n_places
FROM closure
WHERE parent_place_id NOT IN (SELECT place_id FROM place WHERE place_id IS NOT NULL)
GROUP BY 1"""

CLOSURE_FROM_PARENT_EDGES_SQL = f"""
WITH RECURSIVE {PLACE_PREFIX_SQL},
nodes AS (SELECT DISTINCT place_id FROM prefixes WHERE len(p) >= 1),
links AS (SELECT DISTINCT place_id, p[len(p) - 1] AS ancestor_id FROM prefixes WHERE len(p) >= 2),
reach(place_id, ancestor_id) AS (
  SELECT place_id, place_id FROM nodes
  UNION
  SELECT r.place_id, l.ancestor_id FROM reach r JOIN links l ON r.ancestor_id = l.place_id)
SELECT place_id, ancestor_id FROM reach"""


def _place(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place")


def project_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns the enrichment reads, under its names, ids as BIGINT."""
    return h.project_places(_place(spark, data_dir))


def path_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place row's path parsed into its integer ids."""
    return h.with_path_ids(_place(spark, data_dir))


def path_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place row's ancestor ids up to and including its own id."""
    return h.with_prefix(_place(spark, data_dir))


def explode_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per place row and prefix element, with its position."""
    return h.explode_ancestors(_place(spark, data_dir))


def ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (place, ancestor-or-self) pairs."""
    return h.ancestor_closure(_place(spark, data_dir))


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ancestor pairs with their number of occurrences."""
    return h.distinct_pairs(_place(spark, data_dir))


def parent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's immediate parent from its path."""
    return h.parent_edges(_place(spark, data_dir))


def subtree_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places below every node, and the node's depth."""
    return h.subtree_size(h.ancestor_closure(_place(spark, data_dir)))


def missing_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ancestor ids without a place row, with how many places name them."""
    return h.missing_ancestors(_place(spark, data_dir))


def closure_from_parent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closure rebuilt by following immediate-parent links."""
    return h.closure_from_links(_place(spark, data_dir))
