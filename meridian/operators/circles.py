"""Medians and counts of everything within a radius, without a row per pair of neighbours.

The number of neighbour pairs grows with the square of a city's places, so they must never be
shuffled.  Places are dealt over wide grid cells instead: whoever asks goes to its own cell, and
what it may find to every cell within reach, a few copies each.  One task then has all neighbours
of a cell's askers.  It compares them block by block and returns one row per asker.

An id may ask from several positions.  If their cells are in one group, its findings are put
together there; else they are returned one by one and put together after.
A task holds what lies in and around the cells of one group, each four radii wide: about 100 bytes a place.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.geo import EARTH_RADIUS_KM, is_located, unit_vector
from meridian.operators.rollup import exact_median
from meridian.operators.spatial import cell_width
from meridian.session import share_package

# Askers of one block, and distances computed at once.
BLOCK = 256
AT_ONCE = 1 << 16
# Groups that the cells are dealt over.
GROUPS = 1024

# How many rows an id asks from: one, several in one group, or several in different groups.
ALONE, TOGETHER, APART = range(3)

_UNIT = ("ux", "uy", "uz")


def _near(points: np.ndarray, reach: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the others (columns) lie within reach of each point (rows)."""
    squares = np.zeros((len(points), len(others)))
    for axis in range(3):
        apart = points[:, axis, None] - others[:, axis]
        squares += np.multiply(apart, apart, out=apart)
    return squares <= (reach * reach)[:, None]


def _blocks(points: np.ndarray, reach: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of points close together, the others near them in their order, and who reaches whom."""
    todo = [(np.arange(len(points)), np.arange(len(others)))] if len(points) else []
    while todo:
        rows, columns = todo.pop()
        low, high = points[rows].min(0), points[rows].max(0)
        gap = np.maximum(low - others[columns], others[columns] - high).max(1)
        columns = columns[gap <= reach[rows].max()]
        if not len(columns):
            continue
        axis = int((high - low).argmax())
        if high[axis] - low[axis] > (0 if len(rows) > BLOCK else 8 * reach[rows].max()):
            halves = np.argpartition(points[rows, axis], len(rows) // 2)
            todo += [(rows[part], columns) for part in np.split(halves, [len(rows) // 2])]
            continue
        for part in np.split(rows, range(step := max(1, AT_ONCE // len(columns)), len(rows), step)):
            yield part, columns, _near(points[part], reach[part], others[columns])


def _middle(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.where(low == high, low, low / 2 + high / 2)


def _several(asks: dict[str, np.ndarray], others: np.ndarray) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Ids with several rows: one of the rows, whether others are in another group, and what is around them all."""
    rows = np.flatnonzero(asks["state"])
    rows = rows[np.lexsort((asks["radius"][rows], asks["id"][rows]))]
    changes = (np.diff(asks["id"][rows]) != 0) | (np.diff(asks["radius"][rows]) != 0)
    for own in np.split(rows, np.flatnonzero(changes) + 1) if len(rows) else ():
        found = [columns[np.nonzero(near)[1]] for _, columns, near in _blocks(asks["at"][own], asks["reach"][own], others)]
        if sum(map(len, found)):
            yield own[0], asks["state"][own[0]] == APART, np.concatenate(found)


def _median_rows(asks: dict[str, np.ndarray], others: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """(row of the asker, price, n): the median and number of prices around it, or each price around those to complete."""
    order = np.argsort(others["price"], kind="stable")
    price, places = others["price"][order], others["at"][order]
    alone = np.flatnonzero(asks["state"] == ALONE)
    for rows, columns, near in _blocks(asks["at"][alone], asks["reach"][alone], places):
        n = np.count_nonzero(near, axis=1)
        met, n = np.flatnonzero(n), n[n > 0]
        found, start = np.flatnonzero(near) % len(columns), np.cumsum(n) - n
        low, high = (price[columns[found[start + rank]]] for rank in ((n - 1) // 2, n // 2))
        yield alone[rows[met]], _middle(low, high), n
    for row, apart, found in _several(asks, places):
        prices, n = np.unique(price[found], return_counts=True)
        if not apart:
            found = np.sort(found)
            prices, n = _middle(price[found[(len(found) - 1) // 2]], price[found[len(found) // 2]])[None], np.array([len(found)])
        yield np.full(len(n), row), prices, n


def _count_rows(asks: dict[str, np.ndarray], others: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """(row of the asker, other id, n): how many ids are around it, or each id around those to complete."""
    ids, number, times = np.unique(others["id"], return_inverse=True, return_counts=True)
    # Ids with one position first; the positions of the others side by side.
    order = np.lexsort((number, times[number] > 1))
    places, number, once = others["at"][order], number[order], times[number[order]] == 1
    alone = np.flatnonzero(asks["state"] == ALONE)
    for rows, columns, near in _blocks(asks["at"][alone], asks["reach"][alone], places):
        singles = int(np.count_nonzero(once[columns]))
        n = np.bitwise_count(np.packbits(near[:, :singles], axis=1)).sum(1, dtype=np.int64)
        if singles < len(columns):
            starts = np.flatnonzero(np.diff(number[columns[singles:]], prepend=-1))
            n += np.count_nonzero(np.logical_or.reduceat(near[:, singles:], starts, axis=1), axis=1)
        yield alone[rows], np.full(len(rows), -1), n
    for row, apart, found in _several(asks, places):
        found = ids[np.unique(number[found])]
        yield (np.full(len(found), row), found, np.ones(len(found), np.int64)) if apart else (
            np.array([row]), np.array([-1]), np.array([len(found)]))


def _search(asking: DataFrame, others: DataFrame, radii: Sequence[float], found: str, kind: str,
            compare: Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], Iterator[tuple[np.ndarray, ...]]]) -> DataFrame:
    """(id, radius, ``found``, n) as ``compare`` returns them for the askers of each group of cells.

    ``asking`` has columns (id, lat, lon, radius) and ``others`` (id, price, lat, lon).  Each
    asker is searched for on the grid of the least of ``radii`` that covers its own radius.
    """
    share_package(asking.sparkSession)
    radii = sorted(radii)
    widths = [cell_width(r) for r in radii]
    units = unit_vector("lat", "lon")
    # Whole cells share a group, so that many sparse ones need few calls.
    group = lambda r, shift=(0, 0, 0): F.pmod(F.xxhash64(F.lit(r), *(
        F.floor((u + s * r) / (4 * r)) for u, s in zip(units, shift))), F.lit(GROUPS)).cast("int")
    angle = F.least(F.col("radius") / EARTH_RADIUS_KM, F.lit(math.pi))
    reach = F.when(F.col("radius").isNotNull(), 2 * F.sin(angle / 2) + 1e-14)
    asks = (asking.where(is_located("lat", "lon") & (F.col("radius") >= 0))
            .select("id", "radius", "lat", "lon", F.coalesce(
                *(F.when(reach <= r + 1e-14, group(r)) for r in widths), group(widths[-1])).alias("group")))
    own = Window.partitionBy("id", "radius")
    asks = asks.withColumn("state", F.when(F.min("group").over(own) != F.max("group").over(own), APART)
                           .when(F.count(F.lit(1)).over(own) > 1, TOGETHER).otherwise(ALONE))
    corners = [group(r, sides) for r in widths for sides in itertools.product((-1.001, 1.001), repeat=3)]
    offers = (others.where(is_located("lat", "lon"))
              .select("id", "price", "lat", "lon", F.explode(F.array_distinct(F.array(*corners))).alias("group")))
    columns = ("id", "radius", "reach", "state", "price")

    def run(rows: pa.Table) -> pa.Table:
        asked = rows["reach"].is_valid().to_numpy()
        values = {n: rows[n].to_numpy() for n in columns} | {"at": np.column_stack([rows[n].to_numpy() for n in _UNIT])}
        asks, others = ({n: v[side] for n, v in values.items()} for side in (asked, ~asked))
        met = list(compare(asks, others)) if asked.any() and not asked.all() else []
        row, value, n = (np.concatenate(x) for x in zip(*met)) if met else (np.zeros(0, int),) * 3
        return pa.table({"id": asks["id"][row], "radius": pa.array(asks["radius"][row], pa.float64()),
                         found: pa.array(value, pa.float64() if kind == "double" else pa.int64()), "n": pa.array(n, pa.int64())})

    # A set number of partitions, as the work is far larger than the rows.
    partitions = int(asking.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = asks.unionByName(offers, allowMissingColumns=True).repartition(partitions, "group")
    # What follows from the coordinates is computed where it is used, not shuffled.
    return (dealt.select("group", "id", "radius", "state", "price", reach.alias("reach"), *(u.alias(n) for u, n in zip(units, _UNIT)))
            .groupBy("group")
            .applyInArrow(run, f"id bigint, radius double, {found} {kind}, n bigint"))


def bounds(asking: DataFrame) -> list[float]:
    """Few radii that cover those of all askers, each less than four times what it is used for."""
    step = F.ceil(F.log(4.0, F.greatest("radius", F.lit(1.0))))
    largest = asking.where(F.col("radius") >= 0).groupBy(step).agg(F.max("radius").alias("r")).collect()
    return [row.r for row in largest] or [1.0]


def medians_around(asking: DataFrame, priced: DataFrame, radii: Sequence[float]) -> DataFrame:
    """(id, radius, median, n) of the prices within each asker's radius, for askers with any.

    ``asking`` has columns (id, lat, lon, radius), ``priced`` (price, lat, lon), ``radii`` bounds
    for the askers' radii.  An id with several rows has the prices around all of them, those
    around two rows twice.
    """
    met = _search(asking, priced.select(F.lit(0).cast("bigint").alias("id"), F.col("price").cast("double"), "lat", "lon"),
                  radii, "price", "double", _median_rows)
    return met.groupBy("id", "radius").agg(exact_median("price", "n").alias("median"), F.sum("n").alias("n"))


def ids_around(places: DataFrame, radius_km: float) -> DataFrame:
    """(id, n): how many other ids have a position within the radius of one of the id's own.

    ``places`` has columns (id, lat, lon).
    """
    places = places.distinct()
    met = _search(places.withColumn("radius", F.lit(float(radius_km))), places.withColumn("price", F.lit(0.0)),
                  [radius_km], "other", "bigint", _count_rows)
    # Every id finds itself too.
    return met.distinct().groupBy("id").agg((F.sum("n") - 1).alias("n"))
