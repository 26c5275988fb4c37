"""Radius joins and neighbour medians where thousands of places share a grid cell."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from meridian.operators import neighbourhood, spatial
from meridian.operators.impute import neighbour_median
from tests.test_spatial import hav

PRICE = "representative_nightly_price"


def city(seed, number, km, lat=48.0, lon=11.0):
    """Places spread over a square of so many kilometres."""
    own = random.Random(seed)
    half = km / 222.39
    return [(lat + own.uniform(-half, half), lon + 1.5 * own.uniform(-half, half)) for _ in range(number)]


@pytest.fixture(scope="module")
def crowd(spark):
    rows = [(i, *p) for i, p in enumerate(city(1, 3000, 3.0))]
    return spark.createDataFrame(rows, "id long, lat double, lon double").repartition(4).cache()


@pytest.mark.parametrize("sent", [100_000, 0])
def test_crowded_cell_is_spread_over_tasks(spark, crowd, monkeypatch, sent):
    monkeypatch.setattr(spatial, "MOST_SENT", sent)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left, right = crowd.toDF("a", "alat", "alon"), crowd.toDF("b", "blat", "blon")
        sides = (left, right, 10.0, ("alat", "alon"), ("blat", "blon"))
        found = {tiles: spatial.within_radius(*sides, tile_rows=tiles).groupBy(F.spark_partition_id()).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b") % 1_000_003).alias("sum")).collect() for tiles in (10_000, 200)}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    whole, cut = found[10_000], found[200]
    assert sum(r.n for r in cut) == sum(r.n for r in whole) == 9_000_000
    assert sum(r["sum"] for r in cut) == sum(r["sum"] for r in whole)
    assert max(r.n for r in whole) > 3_000_000  # a few cells hold everything
    assert len(cut) == 8 and max(r.n for r in cut) < 1_800_000


def located(spark, seed):
    """Priced and unpriced places in a dense and a sparse city, some rows repeated or moved."""
    own = random.Random(seed)
    places = city(seed, 900, 25.0) + city(seed + 1, 500, 1.0, 48.02, 11.0) + city(seed + 2, 60, 30.0, -0.05, 179.95)
    rows = [(i, own.choice([None, float(own.randrange(20, 60)), round(own.lognormvariate(5, 1), 2)]), lat,
             (lon + 180) % 360 - 180) for i, (lat, lon) in enumerate(places)]
    rows += [rows[i] for i in range(0, 200, 7)]
    rows += [(i, price, lat + 0.05, lon) for i, price, lat, lon in rows[1:300:11]]
    rows += [(9001, None, None, 11.0), (9002, 50.0, 48.0, None), (9003, None, 80.0, 0.0)]
    return rows, spark.createDataFrame(rows, f"place_id long, {PRICE} double, latitude double, longitude double")


@pytest.mark.parametrize("few", [4, 64])
def test_counted_medians_equal_all_pairs(spark, few):
    rows, table = located(spark, 5)
    votes = {}
    for i, price, lat, lon in rows:
        if price is None and None not in (lat, lon):
            for _, donor, dlat, dlon in rows:
                if donor is not None and None not in (dlat, dlon) and hav(lat, lon, dlat, dlon) <= 10.0:
                    votes.setdefault(i, []).append(donor)
    found = {r[0]: r[1] for r in neighbour_median(table, 10.0, crowded=0, few=few).collect()}
    assert found.keys() == votes.keys()
    assert all(abs(found[i] - median(votes[i])) < 1e-9 for i in votes)


def test_few_rows_instead_of_all_pairs(spark):
    own = random.Random(3)
    places = city(7, 6000, 12.0)
    recipients = spark.createDataFrame([(i, *p) for i, p in enumerate(places[:3000])], "id long, lat double, lon double")
    donors = spark.createDataFrame([(round(own.lognormvariate(5, 1), 2), *p) for p in places[3000:]],
                                   "price double, dlat double, dlon double")
    rows = neighbourhood.weighted_neighbours(recipients, donors, 10.0, crowded=10_000, few=16).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").alias("pairs")).first()
    assert rows.pairs > 7_000_000
    assert rows.rows < rows.pairs / 5
