"""Positions for places without usable coordinates, and map tiles.

A place that has no position of its own gets the centre of the places below it, else the
position of its deepest placed ancestor.  Only places that lack a position are followed
through the ancestor pairs, so the joins carry a few per cent of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.geo import is_located, unit_vector
from meridian.operators.hierarchy import ancestor_closure
from meridian.operators.quality import latest_rows
from meridian.operators.rollup import exact_median
from meridian.session import cut_lineage

# The latitude at which a square web map ends.
MAP_EDGE = 85.0511


def usable_position(lat: str, lon: str) -> Column:
    """Whether coordinates are present, in range and not the (0, 0) of unset ones."""
    lat, lon = F.col(lat), F.col(lon)
    return is_located(lat, lon) & lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))


def place_positions(place: DataFrame) -> DataFrame:
    """One row per place id: place_id, latitude, longitude and where the position comes from.

    ``source`` is 'own' for the coordinates of the place's latest row, 'below' for the centre
    of all placed descendants, 'above' for the position of the deepest placed ancestor, and
    NULL without any.  The centre is the direction of the sum of unit vectors, which also
    holds for places on both sides of the antimeridian.
    """
    closure = ancestor_closure(place)
    current = latest_rows(place.select("place_id", "latitude", "longitude", "updated_at"), "place_id").select(
        "place_id", "latitude", "longitude", usable_position("latitude", "longitude").alias("_usable"))
    own = current.where("_usable").select("place_id", "latitude", "longitude", F.lit("own").alias("source"))
    lacking = current.where(~F.col("_usable")).select("place_id")

    x, y, z = unit_vector("latitude", "longitude")
    below = (closure.join(lacking.withColumnRenamed("place_id", "parent_place_id"), "parent_place_id")
             .join(own, "place_id").groupBy("parent_place_id")
             .agg(F.sum(x).alias("_x"), F.sum(y).alias("_y"), F.sum(z).alias("_z"))
             .select(F.col("parent_place_id").alias("place_id"),
                     F.degrees(F.atan2("_z", F.hypot("_x", "_y"))).alias("latitude"),
                     F.degrees(F.atan2("_y", "_x")).alias("longitude"), F.lit("below").alias("source")))
    placed = cut_lineage(own.unionByName(below))

    depths = closure.groupBy(F.col("place_id").alias("parent_place_id")).agg(F.count(F.lit(1)).alias("_depth"))
    deepest = F.struct(F.coalesce("_depth", F.lit(0)), -F.col("parent_place_id"))
    above = (closure.join(lacking.join(placed, "place_id", "left_anti"), "place_id")
             .join(placed.select(F.col("place_id").alias("parent_place_id"), "latitude", "longitude"), "parent_place_id")
             .join(depths, "parent_place_id", "left").groupBy("place_id")
             .agg(F.max_by(F.struct("latitude", "longitude"), deepest).alias("_position"))
             .select("place_id", "_position.*", F.lit("above").alias("source")))
    return current.select("place_id").join(placed.unionByName(above), "place_id", "left")


def map_tile(lat: str, lon: str, zoom: int) -> tuple[Column, Column]:
    """Column and row of the web map tile that holds a position."""
    lon = F.when(F.col(lon) == 180, -180.0).otherwise(F.col(lon))
    phi = F.radians(lat)
    across, down = (lon + 180) / 360, (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2
    return F.floor(across * 2 ** zoom), F.floor(down * 2 ** zoom)


def tile_prices(hotel: DataFrame, positions: DataFrame, deepest: int = 14) -> DataFrame:
    """Number of hotels and exact median price per map tile, for every zoom up to ``deepest``.

    Takes one row per hotel.  Hotels without a price above 0, without a position or beyond
    the map's edge are left out.  Hotels are first counted per smallest tile and price; a
    tile of a lower zoom adds the counts of the tiles inside it.
    """
    priced = hotel.where((F.col("nightly_price") > 0) & ~F.isnan("nightly_price"))
    on_map = positions.where(F.abs("latitude") <= MAP_EDGE)
    x, y = map_tile("latitude", "longitude", deepest)
    smallest = (priced.groupBy("place_id", "nightly_price").agg(F.count(F.lit(1)).alias("_n"))
                .join(on_map.select("place_id", x.alias("_x"), y.alias("_y")), "place_id")
                .groupBy("_x", "_y", "nightly_price").agg(F.sum("_n").alias("_n")))
    up = lambda tile: F.expr(f"shiftright({tile}, {deepest} - zoom)")
    every_zoom = (smallest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
                  .groupBy("zoom", up("_x").alias("tile_x"), up("_y").alias("tile_y"), "nightly_price")
                  .agg(F.sum("_n").alias("_n")))
    return every_zoom.groupBy("zoom", "tile_x", "tile_y").agg(
        F.sum("_n").alias("n_hotels"), exact_median("nightly_price", "_n").alias("median_price"))
