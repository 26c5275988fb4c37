"""Medians over everything within a radius, without one row per pair of neighbours.

In a dense city every place has most of the others within its circle, so joining them
pairwise costs the square of the city's size.  Here pairs of grid cells are compared instead:

* two cells so close that every point of one is within the radius of every point of the other
  need no test: the prices of one count for all places of the other;
* cells too far apart are dropped;
* cells in between are halved and compared again, until they hold few places.  Only those are
  tested place by place; they lie along the rim of the circles.

What the inner cells contribute is the same for all places of a small cell, their *home*.  It
is added up once per home as prices with counts.  The median of any place of the home lies
close to the middle of those counts: no further than the rim can shift it.  Prices beyond are
merged into one count below and one above, and only the middle ones are handed to each place,
which completes them with its own rim.  The result equals that of all pairs.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.geo import haversine_km, is_located, unit_vector
from meridian.operators.rollup import exact_median
from meridian.operators.spatial import cell_width
from meridian.session import cut_lineage

# Cells are halved at most so often: from 10 km down to 10 m.
DEPTH = 10
# Pairs of places that two whole cells may have before they are halved, and that halved ones may.
CROWDED = 20_000_000
FEW = 256
# Prices are sorted into so many bands to find the middle ones.
BANDS = 128

_AXES = ("x", "y", "z")


def _fine(rows: DataFrame, lat: str, lon: str, radius_km: float) -> DataFrame:
    """Located rows with their cell on the finest level as columns x, y and z.

    The edge of that cell is the radius' chord halved ``DEPTH`` times, so the cells of all
    levels are nested and follow from it by shifting bits.
    """
    edge = cell_width(radius_km) / (1 << DEPTH)
    return rows.where(is_located(lat, lon)).select("*", *(
        F.floor(c / F.lit(edge)).cast("bigint").alias(n) for c, n in zip(unit_vector(F.col(lat), F.col(lon)), _AXES)))


def _cell(level: int) -> Column:
    """The cell of a row on a level; 0 is the widest."""
    return F.struct(*(F.shiftright(n, DEPTH - level).alias(n) for n in _AXES))


def most_pairs_in_a_cell(recipients: DataFrame, donors: DataFrame, radius_km: float,
                         recipient_coords: tuple[str, str], donor_coords: tuple[str, str]) -> int:
    """Recipients of the fullest cell times donors of the fullest cell, both as wide as the radius."""
    most = None
    for number, (rows, coords) in enumerate(((recipients, recipient_coords), (donors, donor_coords))):
        counts = (_fine(rows.select(*coords), *coords, radius_km).groupBy(_cell(0).alias("cell"))
                  .agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("n")))
        most = counts if most is None else most.unionByName(counts)
    found = [r["n"] or 0 for r in most.collect()]
    return found[0] * found[1]


def compared_cells(recipients: DataFrame, donors: DataFrame, crowded: int = CROWDED, few: int = FEW) -> DataFrame:
    """Pairs of cells (level, a, b, donors, inside) that together cover every pair of neighbours once.

    ``a`` holds recipients and ``b`` donors.  With ``inside`` all of them are neighbours,
    without it they have to be tested.
    """
    sides = [cut_lineage(rows.groupBy(*_AXES).agg(F.count(F.lit(1)).alias("n"))) for rows in (recipients, donors)]

    def cells(side: int, level: int, name: str) -> DataFrame:
        return (sides[side].groupBy(_cell(level).alias(name)).agg(F.sum("n").alias(f"n{name}")))

    around = F.explode(F.array(*(F.struct(*((F.col(f"a.{n}") + d).alias(n) for n, d in zip(_AXES, offset)))
                                 for offset in itertools.product((-1, 0, 1), repeat=3))))
    pairs = cells(0, 0, "a").select("a", "na", around.alias("b")).join(cells(1, 0, "b"), "b")
    apart = [F.abs(F.col(f"a.{n}") - F.col(f"b.{n}")) for n in _AXES]
    nearest = sum((F.greatest(d - 1, F.lit(0)) * F.greatest(d - 1, F.lit(0)) for d in apart), F.lit(0))
    furthest = sum(((d + 1) * (d + 1) for d in apart), F.lit(0))
    done = None
    for level in range(DEPTH + 1):
        # In cell edges of this level the radius is 2^level, or a billionth less.
        square = 1 << 2 * level
        state = (F.when(furthest < square, "inside")
                 .when((F.col("na") * F.col("nb") <= (few if level else crowded)) | F.lit(level == DEPTH), "test")
                 .otherwise("halve"))
        found = cut_lineage(pairs.where(nearest < square).withColumn("state", state))
        settled = found.where("state <> 'halve'").select(
            F.lit(level).alias("level"), "a", "b", F.col("nb").alias("donors"), (F.col("state") == "inside").alias("inside"))
        done = settled if done is None else done.unionByName(settled)
        open_pairs = found.where("state = 'halve'").select(F.col("a").alias("over_a"), F.col("b").alias("over_b"))
        if level == DEPTH or open_pairs.isEmpty():
            return done
        parent = lambda cell: F.struct(*(F.shiftright(f"{cell}.{n}", 1).alias(n) for n in _AXES))
        pairs = (open_pairs.join(cells(0, level + 1, "a").withColumn("over_a", parent("a")), "over_a")
                 .join(cells(1, level + 1, "b").withColumn("over_b", parent("b")), "over_b")
                 .select("a", "na", "b", "nb"))


def _on_levels(rows: DataFrame, levels: list[int], name: str) -> DataFrame:
    """Every row once per level, with its cell there."""
    each = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), _cell(level).alias(name)) for level in levels)))
    return rows.select("*", each.alias("_at")).select(*rows.columns, "_at.*")


def shared_prices(homes: DataFrame, donors: DataFrame, pairs: DataFrame, levels: list[int], bands: int = BANDS) -> DataFrame:
    """What the inner cells contribute to every home: (home, price, n).

    Prices that cannot be in the middle, whatever the rim adds, are counted under minus and
    plus infinity.
    """
    counts = (_on_levels(donors.groupBy(*_AXES, "price").agg(F.count(F.lit(1)).alias("n")), levels, "b")
              .groupBy("level", "b", "price").agg(F.sum("n").alias("n")))
    bounds = sorted(set(donors.approxQuantile("price", [i / bands for i in range(1, bands)], 0.25 / bands)))
    band = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= F.col("price")))
    inner = cut_lineage(pairs.where("inside").join(counts, ["level", "b"]).groupBy("level", "a", "price")
                        .agg(F.sum("n").alias("n")).withColumn("band", band))
    placed = cut_lineage(_on_levels(homes.select("home", *_AXES), levels, "a").select("home", "level", "a").distinct())
    rim = (placed.join(pairs.where("not inside").groupBy("level", "a").agg(F.sum("donors").alias("rim")), ["level", "a"])
           .groupBy("home").agg(F.sum("rim").alias("rim")))
    per_band = (placed.join(inner.groupBy("level", "a", "band").agg(F.sum("n").alias("n")), ["level", "a"])
                .groupBy("home", "band").agg(F.sum("n").alias("n")).join(rim, "home", "left"))
    whole = Window.partitionBy("home")
    through, total, shift = F.sum("n").over(whole.orderBy("band")), F.sum("n").over(whole), F.coalesce("rim", F.lit(0))
    side = (F.when(2 * F.col("through") < F.col("total") - F.col("shift"), F.lit(float("-inf")))
            .when(2 * (F.col("through") - F.col("n")) > F.col("total") + F.col("shift") + 2, F.lit(float("inf"))))
    sided = cut_lineage(per_band.select("home", "band", "n", through.alias("through"), total.alias("total"), shift.alias("shift"))
                        .select("home", "band", "n", side.alias("side")))
    beyond = sided.where(F.col("side").isNotNull()).groupBy("home", F.col("side").alias("price")).agg(F.sum("n").alias("n"))
    middle = (placed.join(sided.where(F.col("side").isNull()).select("home", "band"), "home")
              .join(inner, ["level", "a", "band"]).groupBy("home", "price").agg(F.sum("n").alias("n")))
    return beyond.unionByName(middle)


def weighted_neighbours(recipients: DataFrame, donors: DataFrame, radius_km: float, crowded: int = CROWDED,
                        few: int = FEW) -> DataFrame:
    """Prices with counts whose median per recipient is that of all donors within the radius.

    ``recipients`` have columns (id, lat, lon), one row per id; ``donors`` (price, dlat, dlon).
    Returns (id, price, n) for every recipient with a donor in range.
    """
    recipients = cut_lineage(_fine(recipients, "lat", "lon", radius_km))
    donors = cut_lineage(_fine(donors, "dlat", "dlon", radius_km))
    pairs = compared_cells(recipients, donors, crowded, few)
    levels = sorted(r["level"] for r in pairs.select("level").distinct().collect())
    if not levels:
        return recipients.select("id", F.lit(0.0).alias("price"), F.lit(0).cast("bigint").alias("n")).limit(0)
    homed = recipients.withColumn("home", _cell(levels[-1]))
    # All places of a home are in the same cell on every level that occurs.
    shared = homed.select("id", "home").join(
        shared_prices(homed, donors, pairs, levels), "home").select("id", "price", "n")
    tested = pairs.where("not inside").select("level", "a", "b")
    # Cheap test first: the distance between the finest cells, in their edges.
    square = sum(((F.col(n) - F.col(f"d{n}")) * (F.col(n) - F.col(f"d{n}")) for n in _AXES), F.lit(0))
    rim = (_on_levels(recipients, levels, "a").join(tested, ["level", "a"])
           .join(_on_levels(donors, levels, "b").withColumnsRenamed({n: f"d{n}" for n in _AXES}), ["level", "b"])
           .where(square <= ((1 << DEPTH) + 2) ** 2)
           .where(haversine_km("lat", "lon", "dlat", "dlon") <= F.lit(float(radius_km)))
           .groupBy("id", "price").agg(F.count(F.lit(1)).alias("n")))
    return shared.unionByName(rim)


def dense_median(recipients: DataFrame, donors: DataFrame, radius_km: float, crowded: int = CROWDED, few: int = FEW) -> DataFrame:
    """(id, median) of all donor prices within the radius of each recipient; see ``weighted_neighbours``."""
    return (weighted_neighbours(recipients, donors, radius_km, crowded, few)
            .groupBy("id").agg(exact_median("price", "n").alias("median")))
