"""Filling places that have no subtree price from priced places nearby.

Inputs are the subtree medians (one row per ancestor id) and the place rows.
"Located" rows pair each median with every place row of its id, so an id
with two rows votes twice and ids without a place row drop out.  Priced
located rows donate; unpriced ones receive.  One pass only: a place filled
from its neighbours never donates (``iterative_fill`` relaxes that on
purpose, as a separate operator).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.geo import is_located
from meridian.operators.circles import medians_around
from meridian.operators.neighbourhood import CROWDED, FEW, dense_median, most_pairs_in_a_cell
from meridian.operators.rollup import exact_median
from meridian.operators.spatial import nearest_within, within_radius
from meridian.session import cut_lineage

PRICE = "representative_nightly_price"
DEFAULT_RADIUS_KM = 10.0
# Pairs of places in a grid cell that one task may compare.
MOST_COMPARED = 50_000_000_000


def attach_coordinates(medians: DataFrame, place: DataFrame) -> DataFrame:
    """One row per (median row, place row of the same id) with that row's coordinates."""
    coords = place.select("place_id", "latitude", "longitude").where(F.col("place_id").isNotNull())
    return medians.join(coords, "place_id").select("place_id", PRICE, "latitude", "longitude")


def split_priced(located: DataFrame) -> DataFrame:
    """Mark each located row as donor (priced) or recipient (unpriced)."""
    return located.withColumn("is_donor", F.col(PRICE).isNotNull())


def _recipients(located: DataFrame) -> DataFrame:
    return located.where(F.col(PRICE).isNull()).select(
        F.col("place_id").alias("unfilled_place_id"),
        F.col("latitude").alias("_ulat"), F.col("longitude").alias("_ulon"))


def _donors(located: DataFrame) -> DataFrame:
    return located.where(F.col(PRICE).isNotNull()).select(
        F.col("place_id").alias("donor_place_id"), F.col(PRICE).alias("donor_price"),
        F.col("latitude").alias("_dlat"), F.col("longitude").alias("_dlon"))


def donor_pairs(located: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Every (recipient row, donor row) pair within ``radius_km``, with the distance."""
    pairs = within_radius(_recipients(located), _donors(located), radius_km,
                          ("_ulat", "_ulon"), ("_dlat", "_dlon"))
    return pairs.select("unfilled_place_id", "donor_place_id", "donor_price", "distance_km")


def _medians(recipients: DataFrame, donors: DataFrame, radii: Sequence[float]) -> DataFrame:
    """(id, radius, median, n) of the donors' prices at each radius."""
    asking = recipients.select(F.col("unfilled_place_id").alias("id"), F.col("_ulat").alias("lat"), F.col("_ulon").alias("lon"),
                               F.explode(F.array(*(F.lit(float(r)) for r in radii))).alias("radius"))
    priced = donors.select(F.col("donor_price").alias("price"), F.col("_dlat").alias("lat"), F.col("_dlon").alias("lon"))
    return medians_around(asking, priced, radii)


def neighbour_median(located: DataFrame, radius_km: float = DEFAULT_RADIUS_KM, crowded: int = MOST_COMPARED,
                     few: int = FEW) -> DataFrame:
    """Median donor price over in-range pairs, per recipient id with any donor.

    The places around a grid cell are compared in one task (see ``circles``).  Where cells may
    hold more than ``crowded`` pairs, prices are counted per grid cell instead (see
    ``neighbourhood``).  Ids whose rows lie in several positions take all their pairs
    together; those few are then paired.
    """
    recipients, donors = _recipients(located), _donors(located)
    here, there = ("_ulat", "_ulon"), ("_dlat", "_dlon")
    if most_pairs_in_a_cell(recipients, donors, radius_km, here, there) <= crowded:
        return _medians(recipients, donors, [radius_km]).select(
            F.col("id").alias("unfilled_place_id"), F.col("median").alias("unfilled_representative_nightly_price"))
    place = F.struct(F.col("_ulat").alias("lat"), F.col("_ulon").alias("lon"))
    spread = cut_lineage(recipients.where(is_located(*here)).groupBy("unfilled_place_id")
                         .agg(F.min(place).alias("first"), F.max(place).alias("last")))
    single = spread.where(F.col("first") == F.col("last")).select(F.col("unfilled_place_id").alias("id"), "first.*")
    moved = recipients.join(spread.where(F.col("first") != F.col("last")), "unfilled_place_id", "left_semi")
    prices = donors.select(F.col("donor_price").alias("price"), F.col("_dlat").alias("dlat"), F.col("_dlon").alias("dlon"))
    counted = dense_median(single, prices, radius_km, min(crowded, CROWDED), few).select(
        F.col("id").alias("unfilled_place_id"), F.col("median").alias("unfilled_representative_nightly_price"))
    return counted.unionByName(_pair_median(within_radius(moved, donors, radius_km, here, there)))


def _pair_median(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy("unfilled_place_id")
            .agg(exact_median("donor_price").alias("unfilled_representative_nightly_price")))


def fill_audit(medians: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Per median row: subtree price, neighbour price and the first non-NULL of the two."""
    nb = neighbours.select(F.col("unfilled_place_id").alias("place_id"),
                           F.col("unfilled_representative_nightly_price").alias("_nb"))
    return (medians.join(nb, "place_id", "left")
            .select("place_id", F.col(PRICE).alias("subtree_price"),
                    F.when(F.col(PRICE).isNull(), F.col("_nb")).alias("neighbour_price"),
                    F.coalesce(F.col(PRICE), F.col("_nb")).alias(PRICE)))


def fallback_fill(medians: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Keep the subtree price; otherwise use the neighbour median; else NULL."""
    return fill_audit(medians, neighbours).select("place_id", PRICE)


def nearest_priced(located: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Closest donor id within the radius per recipient id, ties to the smaller id."""
    recipients, donors = _recipients(located), _donors(located)
    nearest = nearest_within(recipients, donors, "unfilled_place_id", "donor_place_id", radius_km, 1,
                             ("_ulat", "_ulon"), ("_dlat", "_dlon"))
    return nearest.join(donors.select("donor_place_id", "donor_price").distinct(), "donor_place_id").select(
        F.col("unfilled_place_id").alias("place_id"), F.col("donor_place_id").alias("nearest_place_id"),
        F.col("donor_price").alias("nearest_price"), "distance_km")


def radius_sweep(located: DataFrame, radii=(5.0, 10.0, 25.0)) -> DataFrame:
    """Neighbour medians and pair counts at several radii."""
    return _medians(_recipients(located), _donors(located), radii).select(
        F.col("id").alias("unfilled_place_id"), F.col("radius").alias("radius_km"),
        F.col("median").alias("neighbour_price"), F.col("n").alias("n_pairs"))


def iterative_fill(medians: DataFrame, located: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Repeat the neighbour fill, letting filled places donate, until a pass adds nothing.

    A place still unpriced before pass k had no priced neighbour before pass k-1 (or it
    would have been filled), so its priced neighbours at pass k are exactly the places
    priced at pass k-1.  Each pass therefore searches only those, and only for places that
    are still unpriced.
    Returns (place_id, price, pass) per median row; pass is 0 for subtree
    prices and NULL for ids never priced.
    """
    located = cut_lineage(located)
    unpriced, frontier = located.where(F.col(PRICE).isNull()), located.where(F.col(PRICE).isNotNull())
    added = None
    for k in itertools.count(1):
        left = unpriced if added is None else unpriced.join(added.select("place_id"), "place_id", "left_anti")
        filled = cut_lineage(neighbour_median(left.unionByName(frontier), radius_km).select(
            F.col("unfilled_place_id").alias("place_id"), F.col("unfilled_representative_nightly_price").alias("fill"),
            F.lit(k).alias("pass")))
        if filled.isEmpty():
            break
        added = filled if added is None else added.unionByName(filled)
        frontier = unpriced.drop(PRICE).join(filled.select("place_id", F.col("fill").alias(PRICE)), "place_id")
    out = medians.select("place_id", F.col(PRICE).alias("price"),
                         F.when(F.col(PRICE).isNotNull(), F.lit(0)).alias("_p0"))
    if added is not None:
        out = out.join(added, "place_id", "left")
        return out.select("place_id", F.coalesce("price", "fill").alias(PRICE),
                          F.coalesce("_p0", "pass").cast("int").alias("pass"))
    return out.select("place_id", F.col("price").alias(PRICE), F.col("_p0").cast("int").alias("pass"))


def ancestor_fill(enriched: DataFrame, medians: DataFrame, closure: DataFrame) -> DataFrame:
    """Give still-unpriced ids the price of their deepest priced strict ancestor.

    Depth is the number of distinct ancestors of the ancestor itself (0 for an
    id with no pairs of its own); ties go to the smaller id.  The choice is a
    single min-of-struct aggregate, so it is partial-aggregated per task.
    """
    depth = closure.groupBy("place_id").agg(F.count(F.lit(1)).alias("depth"))
    priced = (enriched.where(F.col(PRICE).isNotNull())
              .select(F.col("place_id").alias("parent_place_id"), F.col(PRICE).alias("aprice"))
              .join(depth.withColumnRenamed("place_id", "parent_place_id"), "parent_place_id", "left"))
    unpriced = enriched.where(F.col(PRICE).isNull()).select("place_id")
    best = (closure.where(F.col("place_id") != F.col("parent_place_id"))
            .join(unpriced, "place_id", "left_semi")
            .join(priced, "parent_place_id")
            .groupBy("place_id")
            .agg(F.min(F.struct((-F.coalesce("depth", F.lit(0))).alias("nd"),
                                F.col("parent_place_id"), F.col("aprice"))).alias("b"))
            .select("place_id", F.col("b.aprice").alias("_anc")))
    subtree = medians.select("place_id", F.col(PRICE).alias("_sub"))
    out = enriched.join(subtree, "place_id", "left").join(best, "place_id", "left")
    source = (F.when(F.col("_sub").isNotNull(), F.lit("subtree"))
              .when(F.col(PRICE).isNotNull(), F.lit("neighbour"))
              .when(F.col("_anc").isNotNull(), F.lit("ancestor")))
    return out.select("place_id", F.coalesce(F.col(PRICE), F.col("_anc")).alias(PRICE),
                      source.alias("source"))
