"""The place hierarchy: paths to ancestor pairs, edges and node statistics.

The hierarchy is stored as a root-first ``navigation_path`` per place row.  The
ancestor closure has one row per (place, ancestor-or-self) pair; it is the
join key that rolls hotel facts up to every level of the tree in one
aggregation, at any depth, with no recursion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.paths import parent_in_prefix, path_ids, path_prefix
from meridian.session import cut_lineage

PLACE_COLUMNS = ("place_id", "navigation_path", "latitude", "longitude")


def project_places(place: DataFrame, id_col: str = "place_id", path_col: str = "navigation_path",
                   lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """The four columns the enrichment reads, renamed to its names, ids as BIGINT."""
    return place.select(
        F.col(id_col).cast("bigint").alias("place_id"),
        F.col(path_col).cast("string").alias("navigation_path"),
        F.col(lat_col).cast("double").alias("latitude"),
        F.col(lon_col).cast("double").alias("longitude"))


def with_path_ids(place: DataFrame) -> DataFrame:
    """Place id, path and the path's integer ids (repeats kept)."""
    return place.select("place_id", "navigation_path", path_ids("navigation_path").alias("path_ids"))


def with_prefix(place: DataFrame) -> DataFrame:
    """Place id, path and the ids up to and including the place's own id."""
    return place.select("place_id", "navigation_path",
                        path_prefix("place_id", "navigation_path").alias("prefix_ids"))


def explode_ancestors(place: DataFrame) -> DataFrame:
    """One row per place row and element of its prefix, with the 1-based position.

    Nothing is merged: repeated rows and repeated tokens repeat.  An empty or
    NULL prefix gives no rows.
    """
    prefixed = place.select("place_id", path_prefix("place_id", "navigation_path").alias("_prefix"))
    return prefixed.select(
        "place_id", F.posexplode("_prefix").alias("_pos", "parent_place_id")
    ).select("place_id", "parent_place_id", (F.col("_pos") + 1).cast("int").alias("position"))


def ancestor_closure(place: DataFrame) -> DataFrame:
    """Distinct (place_id, parent_place_id) pairs, the place itself included.

    Whole prefixes are shuffled by place and only then split into pairs.  So the pairs lie by
    place, as a join on it needs them.
    """
    prefixed = place.select("place_id", path_prefix("place_id", "navigation_path").alias("_prefix"))
    per_place = (prefixed.where(F.col("place_id").isNotNull() & (F.size("_prefix") > 0))
                 .groupBy("place_id").agg(F.collect_set("_prefix").alias("_prefixes")))
    return per_place.select("place_id", F.explode(F.array_distinct(F.flatten("_prefixes"))).alias("parent_place_id"))


def distinct_pairs(place: DataFrame) -> DataFrame:
    """Distinct ancestor pairs with how many times each was produced."""
    return (explode_ancestors(place)
            .groupBy("place_id", "parent_place_id")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def parent_edges(place: DataFrame) -> DataFrame:
    """Distinct (place_id, parent_id) links; parent_id is NULL for a root."""
    prefixed = place.select("place_id", path_prefix("place_id", "navigation_path").alias("_prefix"))
    return (prefixed.where(F.size("_prefix") >= 1)
            .select("place_id", parent_in_prefix("_prefix").alias("parent_id"))
            .distinct())


def subtree_size(closure: DataFrame) -> DataFrame:
    """Per ancestor id: distinct places strictly below it, and its own depth.

    Each closure pair contributes a descendant to its ancestor and a level to
    its place, so both counts come out of one shuffle with map-side partial
    sums.  Every place with pairs is its own ancestor, so the grouping keys are
    exactly the ancestor ids.
    """
    contributions = closure.select(F.explode(F.array(
        F.struct(F.col("parent_place_id").alias("node"),
                 (F.col("place_id") != F.col("parent_place_id")).cast("long").alias("below"),
                 F.lit(0).cast("long").alias("level")),
        F.struct(F.col("place_id").alias("node"),
                 F.lit(0).cast("long").alias("below"),
                 F.lit(1).cast("long").alias("level")))).alias("c")).select("c.*")
    return (contributions.groupBy("node")
            .agg(F.sum("below").alias("n_descendants"), F.sum("level").alias("depth"))
            .withColumnRenamed("node", "place_id"))


def missing_ancestors(place: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Ancestor ids named by paths that have no place row, with how many places name them."""
    closure = closure if closure is not None else ancestor_closure(place)
    known = place.select(F.col("place_id").alias("parent_place_id")).where(
        F.col("parent_place_id").isNotNull()).distinct()
    return (closure.join(known, "parent_place_id", "left_anti")
            .groupBy("parent_place_id")
            .agg(F.count(F.lit(1)).alias("n_places"))
            .withColumnRenamed("parent_place_id", "ancestor_id"))


def closure_from_links(place: DataFrame) -> DataFrame:
    """Ancestor closure by following immediate-parent links transitively.

    Links come from rows whose path contains their own id: place -> the token
    just before it.  Reachability is computed by path doubling: every round
    composes the current pairs with themselves, so chains of length L need
    about log2(L) rounds.  Each round is checkpointed to keep plans small and
    make the loop restartable; a round that adds no pair ends it.  Cycles
    terminate because pairs are kept distinct.
    """
    prefixed = place.select("place_id", path_prefix("place_id", "navigation_path").alias("_prefix"))
    nodes = prefixed.where(F.size("_prefix") >= 1)
    links = (nodes.select("place_id", parent_in_prefix("_prefix").alias("ancestor_id"))
             .where(F.col("ancestor_id").isNotNull()))
    selves = nodes.select("place_id", F.col("place_id").alias("ancestor_id"))
    pairs = cut_lineage(links.unionByName(selves).distinct())
    count = pairs.count()
    while True:
        step = (pairs.alias("a")
                .join(pairs.alias("b"), F.col("a.ancestor_id") == F.col("b.place_id"))
                .select(F.col("a.place_id"), F.col("b.ancestor_id")))
        grown = cut_lineage(pairs.unionByName(step).distinct())
        grown_count = grown.count()
        if grown_count == count:
            return grown
        pairs, count = grown, grown_count
