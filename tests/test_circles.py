"""Medians and counts within a radius: as by all pairs, and no row per pair."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from meridian.operators import circles
from tests.test_dense_places import city
from tests.test_spatial import hav


def places(seed):
    """Places of two cities, one on the antimeridian; some repeated, moved or far from their other position."""
    own = random.Random(seed)
    rows = [(i, lat, (lon + 180) % 360 - 180) for i, (lat, lon) in enumerate(
        city(seed, 500, 30.0) + city(seed + 1, 300, 2.0) + city(seed + 2, 60, 30.0, -0.05, 179.95))]
    rows += rows[::9] + [(i, lat + 0.03, lon) for i, lat, lon in rows[::7]]
    rows += [(i, own.uniform(47.8, 48.2), 11.0) for i, _, _ in rows[:200:5]]
    return rows + [(9001, None, 11.0), (9002, 80.0, 0.0), (9003, 60.0, 10.0), (9003, 60.0, 10.0), (9004, 60.07, 10.14)]


def test_medians_equal_all_pairs(spark):
    own = random.Random(1)
    asked = [(*row, 10.0 if row[0] == 9003 else own.choice([0.0, 2.0, 10.0, 25.0])) for row in places(2)]
    priced = [(float(own.randrange(20, 90)), lat, lon) for i, lat, lon in places(2) if i != 9003]
    votes = {}
    for i, lat, lon, radius in asked:
        near = [p for p, dlat, dlon in priced if None not in (lat, dlat) and hav(lat, lon, dlat, dlon) <= radius]
        if near:
            votes.setdefault((i, radius), []).extend(near)
    found = circles.medians_around(spark.createDataFrame(asked, "id long, lat double, lon double, radius double"),
                                   spark.createDataFrame(priced, "price double, lat double, lon double"), [2.0, 25.0])
    assert {(r.id, r.radius): (r["median"], r.n) for r in found.collect()} == {k: (median(v), len(v)) for k, v in votes.items()}


def test_counts_equal_all_pairs(spark):
    rows = places(3)
    near = {}
    for i, lat, lon in rows:
        if lat is not None:
            near.setdefault(i, set()).update(j for j, dlat, dlon in rows if dlat is not None and hav(lat, lon, dlat, dlon) <= 10.0)
    found = circles.ids_around(spark.createDataFrame(rows, "id long, lat double, lon double"), 10.0)
    assert {r.id: r.n for r in found.collect()} == {i: len(ids) - 1 for i, ids in near.items()}
