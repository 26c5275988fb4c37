"""Grid joins, nearest searches and components against brute force on built points,
including the poles, the antimeridian, duplicates and missing coordinates."""

import math
import random

import pytest

from meridian.operators import spatial
from meridian.operators.impute import iterative_fill

R = 6371.0


def hav(a, b, c, d):
    h = (math.sin(math.radians(c - a) / 2) ** 2
         + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2)
    return 2 * R * math.atan2(math.sqrt(h), math.sqrt(max(1 - h, 0)))


def points(n, seed):
    rng = random.Random(seed)
    centres = [(89.95, 0.0), (-89.95, 120.0), (10.0, 179.98), (10.0, -179.98), (0.0, 0.0), (45.0, 7.0)]
    out = []
    for i in range(n):
        lat0, lon0 = rng.choice(centres)
        lat = max(-90.0, min(90.0, lat0 + rng.uniform(-0.2, 0.2)))
        lon = ((lon0 + rng.uniform(-0.3, 0.3) + 180.0) % 360.0) - 180.0
        out.append((i, lat, lon))
    out += [(n, None, 1.0), (n + 1, 2.0, None), (5, out[5][1], out[5][2])]
    return out


@pytest.fixture(scope="module")
def pts(spark):
    return points(400, 3)


@pytest.mark.parametrize("radius", [0.0, 1.0, 10.0, 35.0])
def test_within_radius_equals_all_pairs(spark, pts, radius):
    left = spark.createDataFrame(pts, "a long, alat double, alon double")
    right = spark.createDataFrame(pts, "b long, blat double, blon double")
    got = sorted((r.a, r.b) for r in spatial.within_radius(
        left, right, radius, ("alat", "alon"), ("blat", "blon")).collect())
    located = [p for p in pts if p[1] is not None and p[2] is not None]
    expected = sorted((p[0], q[0]) for p in located for q in located
                      if hav(p[1], p[2], q[1], q[2]) <= radius)
    assert got == expected


def test_within_row_radius_equals_all_pairs(spark, pts):
    rng = random.Random(5)
    searches = [(i, lat, lon, rng.choice([2.0, 5.0, 10.0, 25.0, None]))
                for i, lat, lon in pts[:120]]
    left = spark.createDataFrame(searches, "s long, slat double, slon double, r double")
    right = spark.createDataFrame(pts, "b long, blat double, blon double")
    got = sorted((r.s, r.b) for r in spatial.within_row_radius(
        left, right, "r", ("slat", "slon"), ("blat", "blon")).collect())
    expected = sorted((s[0], q[0]) for s in searches for q in pts
                      if None not in (s[1], s[2], s[3], q[1], q[2]) and hav(s[1], s[2], q[1], q[2]) <= s[3])
    assert got == expected


def test_nearest_within_equals_brute_force(spark, pts):
    left = spark.createDataFrame(pts, "a long, alat double, alon double")
    right = spark.createDataFrame(pts, "b long, blat double, blon double")
    got = sorted(tuple(r) for r in spatial.nearest_within(
        left, right, "a", "b", 25.0, 3, ("alat", "alon"), ("blat", "blon"), exclude_self=True)
        .select("a", "rank", "b").collect())
    best = {}
    located = [p for p in pts if p[1] is not None and p[2] is not None]
    for p in located:
        for q in located:
            if p[0] != q[0]:
                d = hav(p[1], p[2], q[1], q[2])
                if d <= 25.0:
                    key = (p[0], q[0])
                    best[key] = min(best.get(key, d), d)
    expected = []
    for a in sorted({k[0] for k in best}):
        ranked = sorted(((d, b) for (x, b), d in best.items() if x == a))[:3]
        expected += [(a, i + 1, b) for i, (d, b) in enumerate(ranked)]
    assert got == sorted(expected)


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_within_beside_a_crowd(spark, k):
    # 2,000 ids at one position, some around it, and rows that see the crowd only from afar.
    rng = random.Random(7)
    crowd = [(i, 48.0, 2.0) for i in range(100, 2100)]
    around = [(i, 48.0 + rng.gauss(0, 0.02), 2.0 + rng.gauss(0, 0.02)) for i in range(60)]
    known = crowd + around + [(3, 48.3, 2.0), (2500, None, 2.0)]
    asked = [(1, 48.0, 2.0), (2, 48.001, 2.0), (3, 48.2, 2.0), (4, 48.0, 2.33), (5, 50.0, 2.0), (6, None, None),
             (7, 48.01, 1.99), (7, 48.2, 2.1)]
    left = spark.createDataFrame(asked, "a long, alat double, alon double")
    right = spark.createDataFrame(known, "b long, blat double, blon double")
    got = sorted(tuple(r) for r in spatial.nearest_within(
        left, right, "a", "b", 25.0, k, ("alat", "alon"), ("blat", "blon")).select("a", "rank", "b").collect())
    least = {}
    for a, alat, alon in asked:
        for b, blat, blon in known:
            if alat is not None and blat is not None and hav(alat, alon, blat, blon) <= 25.0:
                least[a, b] = min(least.get((a, b), 99.0), hav(alat, alon, blat, blon))
    expected = [(a, i + 1, b) for a in range(1, 8)
                for i, (_, b) in enumerate(sorted((d, b) for (x, b), d in least.items() if x == a)[:k])]
    assert got == expected


def test_connected_components(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(1000, 1001), (1001, 1002)]
    nodes = sorted({n for e in edges for n in e} | {2000})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(groups[find(n)]) for n in nodes}
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(n,) for n in nodes], "node long")
    got = {r.node: r.component for r in spatial.connected_components(e, v).collect()}
    assert got == expected


def test_iterative_fill_chains(spark):
    # A line of places 8 km apart: only the first is priced; each pass reaches one further.
    step = 8.0 / 111.195
    located = spark.createDataFrame(
        [(i, 100.0 if i == 0 else None, 0.0, i * step) for i in range(5)] + [(9, None, None, 0.0)],
        "place_id long, representative_nightly_price double, latitude double, longitude double")
    medians = located.select("place_id", "representative_nightly_price").distinct()
    got = {r.place_id: (r.representative_nightly_price, r["pass"]) for r in iterative_fill(medians, located).collect()}
    assert got == {0: (100.0, 0), 1: (100.0, 1), 2: (100.0, 2), 3: (100.0, 3), 4: (100.0, 4), 9: (None, None)}
