"""Great-circle radius joins as equi-joins on a 3-D grid.

Spark has no spatial join, and a theta join on distance runs as a nested loop
over all pairs.  Instead each point is mapped to the unit sphere and to a cube
cell whose edge is the chord of the search radius.  Two points within the
radius are at most one cell apart on every axis, so the right side is
replicated into its 27 neighbouring cells and the join becomes an ordinary
hash or sort-merge equi-join on the cell, followed by the exact haversine
predicate.  Poles and the antimeridian need no special case, each pair meets
exactly once.  Cells are measured before they are joined: one with more pairs
than a task should compare is cut into tiles of bounded size, which are joined
apart from each other.

Nearest-neighbour searches first count points in grids of halving cell width.
The smallest block around a row that holds enough points bounds how far its
nearest ones can be, so each row joins only with candidates in that radius.
"""

from __future__ import annotations

import itertools
import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meridian.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, is_located, unit_vector
from meridian.session import cut_lineage

_CELL = ("_gx", "_gy", "_gz")
_UNIT = ("_ux", "_uy", "_uz")
_RUNIT = ("_vx", "_vy", "_vz")
_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))
_TILE = ("_lt", "_rt")
# Rows of each side in one tile of a crowded cell.
TILE_ROWS = 2000
# Crowded cells of which the list is sent to every task; a longer list is joined by shuffling.
MOST_SENT = 100_000


def cell_width(radius_km: float) -> float:
    """Edge of the grid cell for a radius: its chord, slightly widened."""
    return max(chord_for_km(radius_km) * (1.0 + 1e-9), 1e-12)


def with_cell(df: DataFrame, lat: str, lon: str, radius_km: float, unit=_UNIT) -> DataFrame:
    """Located rows of ``df`` with their point on the unit sphere and grid cell for ``radius_km``."""
    width = cell_width(radius_km)
    located = df.where(is_located(lat, lon)).select(
        "*", *[c.alias(n) for c, n in zip(unit_vector(F.col(lat), F.col(lon)), unit)])
    return located.select("*", *[F.floor(F.col(u) / F.lit(width)).cast("bigint").alias(n)
                                 for u, n in zip(unit, _CELL)])


def with_neighbour_cells(df: DataFrame, lat: str, lon: str, radius_km: float, unit=_RUNIT) -> DataFrame:
    """Located rows of ``df`` replicated into the 27 cells around their own."""
    base = with_cell(df, lat, lon, radius_km, unit)
    keep = [*df.columns, *unit]
    shifted = F.explode(F.array(*[
        F.struct(*[(F.col(n) + d).alias(n) for n, d in zip(_CELL, offset)]) for offset in _OFFSETS
    ])).alias("_nb")
    return base.select(*keep, shifted).select(*keep, *[F.col(f"_nb.{n}").alias(n) for n in _CELL])


def _chord_within(width: Column | float) -> Column:
    """Cheap pre-check: the straight-line distance of the two unit vectors is within ``width``."""
    sq = sum(((F.col(a) - F.col(b)) * (F.col(a) - F.col(b)) for a, b in zip(_UNIT, _RUNIT)), F.lit(0.0))
    width = width if isinstance(width, Column) else F.lit(width)
    return sq <= width * width


def crowded_cells(lhs: DataFrame, rhs: DataFrame, tile_rows: int) -> DataFrame:
    """Cells with more pairs than one tile, and into how many parts each side is cut there."""
    sides = [side.groupBy(*_CELL).agg(F.count(F.lit(1)).alias(n)) for side, n in ((lhs, "_l"), (rhs, "_r"))]
    return (sides[0].join(sides[1], list(_CELL)).where(F.col("_l") * F.col("_r") > tile_rows * tile_rows)
            .select(*_CELL, *(F.ceil(F.col(n) / tile_rows).cast("int").alias(t) for n, t in zip(("_l", "_r"), _TILE))))


def _into_tiles(side: DataFrame, crowded: DataFrame, sent: bool, own: str, other: str) -> DataFrame:
    """Give each row of a crowded cell one part of its own side and every part of the other."""
    content = [F.col(f"`{c}`") for c in side.columns]
    parts = side.join(F.broadcast(crowded) if sent else crowded, list(_CELL), "left")
    cut = parts.select(*content, F.pmod(F.xxhash64(*content), F.coalesce(own, F.lit(1))).cast("int").alias(own),
                       F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)).alias(other))
    # A join on the cell alone would leave all tiles of a cell in one partition.
    return cut if sent else cut.repartition(*_CELL, *_TILE)


def within_radius(left: DataFrame, right: DataFrame, radius_km: float,
                  left_coords: tuple[str, str], right_coords: tuple[str, str],
                  distance_col: str = "distance_km", tile_rows: int = TILE_ROWS) -> DataFrame:
    """All (left row, right row) pairs at most ``radius_km`` apart, with the distance.

    Column names of the two sides must not overlap.  Rows with a missing or
    non-finite coordinate match nothing.  Duplicate rows on either side give
    duplicate pairs.  Candidates sharing a cell are first screened by the
    chord between their unit vectors, and only survivors get the exact
    haversine test.  No task compares more than ``tile_rows`` rows of each side
    for one crowded cell.
    """
    (llat, llon), (rlat, rlon) = left_coords, right_coords
    lhs = with_cell(left, llat, llon, radius_km)
    rhs = with_neighbour_cells(right, rlat, rlon, radius_km)
    keys = list(_CELL)
    crowded = crowded_cells(lhs, rhs, tile_rows)
    if not crowded.isEmpty():
        crowded = cut_lineage(crowded)
        sent = crowded.count() <= MOST_SENT
        lhs, rhs = _into_tiles(lhs, crowded, sent, *_TILE), _into_tiles(rhs, crowded, sent, *_TILE[::-1])
        keys += _TILE
    distance = haversine_km(llat, llon, rlat, rlon)
    return (lhs.join(rhs, keys)
            .where(_chord_within(cell_width(radius_km)))
            .select(*left.columns, *right.columns, distance.alias(distance_col))
            .where(F.col(distance_col) <= F.lit(float(radius_km))))


def radius_levels(max_km: float, ratio: float = math.sqrt(2.0), base_km: float = 0.25) -> list[float]:
    """A ladder of radii base_km * ratio**i up to and including max_km."""
    levels, r = [], base_km
    while r < max_km:
        levels.append(r)
        r *= ratio
    levels.append(max_km)
    return levels


def within_row_radius(left: DataFrame, right: DataFrame, radius_col: str,
                      left_coords: tuple[str, str], right_coords: tuple[str, str],
                      distance_col: str = "distance_km", base_km: float = 0.25,
                      ratio: float = math.sqrt(2.0)) -> DataFrame:
    """Pairs within a radius given per left row, such as a search's radius.

    Each left row is assigned the smallest grid level of a fixed ladder whose
    radius covers its own, and is entered in the 27 cells around it.  A right
    row is entered once per level that occurs, in its own cell.  The set of
    levels is bounded by the ladder's length, so it is safe to bring to the driver.
    """
    (llat, llon), (rlat, rlon) = left_coords, right_coords
    r = F.col(radius_col)
    level = F.when(r <= base_km, F.lit(0)).otherwise(
        F.ceil(F.log(ratio, r / F.lit(base_km)) - F.lit(1e-12))).cast("int")
    lhs = left.where(is_located(llat, llon) & r.isNotNull() & (r >= 0)).withColumn("_lvl", level)
    used = sorted(row["_lvl"] for row in lhs.select("_lvl").distinct().collect())
    if not used:
        schema = StructType([*left.schema.fields, *right.schema.fields,
                             StructField(distance_col, DoubleType(), True)])
        return left.sparkSession.createDataFrame([], schema)
    widths = F.create_map(*itertools.chain.from_iterable(
        (F.lit(lvl), F.lit(cell_width(base_km * ratio ** lvl))) for lvl in used))
    lhs = lhs.select("*", *[c.alias(n) for c, n in zip(unit_vector(F.col(llat), F.col(llon)), _UNIT)])
    own_cell = lambda unit: [F.floor(F.col(u) / F.element_at(widths, F.col("_lvl"))).cast("bigint").alias(n)
                             for u, n in zip(unit, _CELL)]
    around = F.explode(F.array(*[
        F.struct(*[(F.col(n) + d).alias(n) for n, d in zip(_CELL, offset)]) for offset in _OFFSETS
    ])).alias("_nb")
    keep = [*left.columns, *_UNIT, "_lvl"]
    lhs = lhs.select(*keep, *own_cell(_UNIT)).select(*keep, around).select(*keep, "_nb.*")
    rhs = (right.where(is_located(rlat, rlon))
           .select("*", *[c.alias(n) for c, n in zip(unit_vector(F.col(rlat), F.col(rlon)), _RUNIT)])
           .select("*", F.explode(F.array(*[F.lit(lvl) for lvl in used])).alias("_lvl"))
           .select("*", *own_cell(_RUNIT)))
    distance = haversine_km(llat, llon, rlat, rlon)
    return (lhs.join(rhs, ["_lvl", *_CELL])
            .where(_chord_within(F.element_at(widths, F.col("_lvl"))))
            .select(*left.columns, *right.columns, distance.alias(distance_col))
            .where(F.col(distance_col) <= r))


def _search_radii(left: DataFrame, right: DataFrame, left_key: str, right_key: str, needed: int,
                  max_km: float, left_coords: tuple[str, str], right_coords: tuple[str, str],
                  steps: int) -> tuple[DataFrame, float]:
    """Per left key in a dense enough area, a radius that surely holds its ``needed`` nearest right keys.

    Right keys are counted in blocks of two cells a side, in grids of halving cell width.  Each
    point has a block in which it is half a cell or more from every face and at most one and a
    half cells, so the smallest such block with enough keys bounds the distance to them.
    Also returns the least radius; all others are that one doubled.
    """
    widths = [cell_width(max_km / 2 ** i) for i in range(steps, 1, -1)]
    spans = [2 * EARTH_RADIUS_KM * math.asin(min(1.0, 1.5 * math.sqrt(3.0) * w / 2)) for w in widths]
    least = max(span / 2 ** i for i, span in enumerate(spans)) * (1 + 1e-9)
    grids = F.explode(F.array(*[F.struct(F.lit(w).alias("w"), F.lit(least * 2 ** i).alias("_reach"))
                                for i, w in enumerate(widths) if least * 2 ** i < max_km])).alias("_grid")

    def cells(side: DataFrame, key: str, coords: tuple[str, str], shift: float) -> DataFrame:
        units = [c.alias(n) for c, n in zip(unit_vector(*coords), _UNIT)]
        return side.where(is_located(*coords)).select(key, *units).select("*", grids).select(
            key, "_grid._reach", *[F.floor(F.col(u) / F.col("_grid.w") - shift).cast("bigint").alias(n)
                                   for u, n in zip(_UNIT, _CELL)])
    # One row per key, so that none counts twice in a block.
    single = right.groupBy(right_key).agg(F.min(F.struct(*right_coords)).alias("_p")).select(right_key, "_p.*")
    around = F.explode(F.array(*[F.struct(*[(F.col(n) - d).alias(n) for n, d in zip(_CELL, offset)])
                                 for offset in itertools.product((0, 1), repeat=3)])).alias("_block")
    full = (cells(single, right_key, right_coords, 0.0).groupBy("_reach", *_CELL).agg(F.count(F.lit(1)).alias("_n"))
            .select("_reach", "_n", around).select("_reach", "_n", "_block.*")
            .groupBy("_reach", *_CELL).agg(F.sum("_n").alias("_n")).where(F.col("_n") >= needed).drop("_n"))
    return (cells(left, left_key, left_coords, 0.5).join(full, ["_reach", *_CELL])
            .groupBy(left_key).agg(F.min("_reach").alias("_reach"))), least


def nearest_within(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   max_km: float, k: int, left_coords: tuple[str, str],
                   right_coords: tuple[str, str], steps: int = 8,
                   exclude_self: bool = False, distance_col: str = "distance_km",
                   rank_col: str = "rank") -> DataFrame:
    """The ``k`` nearest right keys within ``max_km`` of every left key.

    Distance between two keys is the least over their rows.  Ranks run 1..k by
    distance, ties to the smaller right key.  Each left key searches only as far as the
    density around it requires, in ``steps`` halvings of ``max_km``.  Of right keys at one
    position only the smallest that can still rank are compared.
    Returns (left_key, rank, right_key, distance).
    """
    needed = k + 1 if exclude_self else k
    at_position = Window.partitionBy(*right_coords).orderBy(right_key)
    right = cut_lineage(right.where(is_located(*right_coords)).select(right_key, *right_coords).distinct()
                        .withColumn("_at", F.row_number().over(at_position)).where(F.col("_at") <= needed).drop("_at"))
    radii, least = _search_radii(left, right, left_key, right_key, needed, max_km, left_coords, right_coords, steps)
    searching = cut_lineage(left.join(radii, left_key, "left").select(
        left_key, *left_coords, F.coalesce("_reach", F.lit(float(max_km))).alias("_reach")))
    pairs = within_row_radius(searching, right, "_reach", left_coords, right_coords, distance_col,
                              base_km=least, ratio=2.0)
    if exclude_self:
        pairs = pairs.where(F.col(left_key) != F.col(right_key))
    if k == 1:
        nearest = pairs.groupBy(left_key).agg(F.min(F.struct(distance_col, right_key)).alias("_best"))
        return nearest.select(left_key, F.lit(1).alias(rank_col), f"_best.{right_key}", f"_best.{distance_col}")
    order = Window.partitionBy(left_key).orderBy(F.col(distance_col), F.col(right_key))
    # The rank filter lets Spark keep only k rows per key before the shuffle.
    return (pairs.groupBy(left_key, right_key).agg(F.min(distance_col).alias(distance_col))
            .withColumn(rank_col, F.row_number().over(order)).where(F.col(rank_col) <= k)
            .select(left_key, F.col(rank_col).cast("int").alias(rank_col), right_key, distance_col))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``edges`` has columns (src, dst), ``nodes`` a column ``node``.  Runs the
    alternating large-star / small-star rounds of Kiveris et al. (2014), which
    converge in O(log² n) rounds on any graph.  Each round is checkpointed and
    the loop ends when a round changes no edge.  Returns (node, component).
    """
    e = (edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
         .where(F.col("u") != F.col("v")).distinct())
    e = cut_lineage(e)
    previous = None
    while True:
        # Large star: connect every neighbour larger than u to the smallest of u's neighbourhood.
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(m, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        # Read twice below (neighbours and their minimum): keep it for this round only.
        large = (large.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
                 .persist(StorageLevel.MEMORY_AND_DISK))
        # Small star: connect u and its smaller neighbours to the smallest of them.
        small_nb = large.select(F.col("v").alias("u"), F.col("u").alias("v"))
        m2 = small_nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        small = (small_nb.join(m2, "u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .unionByName(m2.select(F.col("u").alias("a"), F.col("m").alias("b"))))
        small = (small.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
                 .where(F.col("u") != F.col("v")).distinct())
        small = cut_lineage(small)
        large.unpersist()
        signature = small.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if signature == previous:
            e = small
            break
        previous, e = signature, small
    labels = e.groupBy("v").agg(F.min("u").alias("component")).withColumnRenamed("v", "node")
    labelled = nodes.select("node").distinct().join(labels, "node", "left")
    return labelled.select("node", F.least(F.coalesce("component", "node"), F.col("node")).alias("component"))
