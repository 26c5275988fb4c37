"""The original job's own cases: median, path prefix, distance, closure and subtree median."""

import math

import pytest
from pyspark.sql import functions as F

from meridian.functions.geo import haversine_km
from meridian.functions.paths import path_prefix
from meridian.operators.hierarchy import ancestor_closure
from meridian.operators.rollup import exact_median, subtree_median
from tests.compare import diff_rows

PLACES = [(4, "/138386/21538/73712/4/"), (5, "/251678/5/"), (6, "/6/"), (21538, "/138386/21538/"),
          (73712, "/138386/21538/73712/"), (138386, "/138386/"), (251678, "/251678/")]
HOTEL_PRICES = {4: [12, 22, 13], 5: [65, 77], 6: [None], 21538: [60, 48], 73712: [47],
                138386: [44, 42], 251678: [88, 60, 44, 66]}


@pytest.fixture
def places(spark):
    return spark.createDataFrame(PLACES, "place_id long, navigation_path string")


@pytest.fixture
def hotels(spark):
    rows, hid = [], 0
    for place_id, prices in HOTEL_PRICES.items():
        for price in prices:
            hid += 1
            rows.append((hid, place_id, None if price is None else float(price)))
    return spark.createDataFrame(rows, "hotel_id long, place_id long, nightly_price double")


@pytest.mark.parametrize("values,expected", [
    ([22, 35, 31], 31.0), ([22, 35, 31, 12], 26.5), ([None, None], None)])
def test_median(spark, values, expected):
    df = spark.createDataFrame([(1, None if v is None else float(v)) for v in values], "k int, v double")
    assert df.groupBy("k").agg(exact_median("v").alias("m")).first()["m"] == expected


@pytest.mark.parametrize("place_id,path,expected", [
    (12, "/0/1/121/12/24/32/", [0, 1, 121, 12]), (0, "/0/", [0])])
def test_path_prefix(spark, place_id, path, expected):
    df = spark.createDataFrame([(place_id, path)], "id long, path string")
    assert df.select(path_prefix("id", "path").alias("p")).first()["p"] == expected


def test_distance_paris_new_york(spark):
    df = spark.createDataFrame([(48.866667, 2.333333, 40.7830603, -73.9712488)], "a double, b double, c double, d double")
    km = df.select(haversine_km("a", "b", "c", "d").alias("km")).first()["km"]
    assert abs(km - 5828.28) < 0.5


def test_closure(places):
    got = sorted(tuple(r) for r in ancestor_closure(places).collect())
    expected = sorted({(pid, int(t)) for pid, path in PLACES
                       for t in path.strip("/").split("/")[:path.strip("/").split("/").index(str(pid)) + 1]})
    assert len(got) == 14
    assert got == expected


def test_subtree_median(places, hotels):
    got = [tuple(r) for r in subtree_median(ancestor_closure(places), hotels).collect()]
    expected = [(4, 13.0), (5, 71.0), (6, None), (21538, 34.5), (73712, 17.5), (138386, 43.0), (251678, 65.5)]
    assert not diff_rows(got, expected)


def test_antipodes_are_finite(spark):
    rows = [(float(lat), float(lon), -float(lat), float(lon) - 180.0)
            for lat in range(-90, 91, 7) for lon in range(-179, 180, 11)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    kms = [r["km"] for r in df.select(haversine_km("a", "b", "c", "d").alias("km")).collect()]
    assert all(km is not None and math.isfinite(km) and km <= 20015.09 for km in kms)
    assert df.select(haversine_km(F.lit(None).cast("double"), "b", "c", "d").alias("km")).first()["km"] is None


def test_float_prices_are_read_through_their_text(spark, places):
    hotels = spark.createDataFrame([(1, 6, 19.99), (2, 6, 20.01)], "hotel_id long, place_id long, nightly_price float")
    got = dict(tuple(r) for r in subtree_median(ancestor_closure(places), hotels).collect())
    assert got[6] == 20.0
    ints = spark.createDataFrame([(1, 6, 3), (2, 6, 4)], "hotel_id long, place_id long, nightly_price int")
    assert dict(tuple(r) for r in subtree_median(ancestor_closure(places), ints).collect())[6] == 3.5


def test_null_sentinel_restores_minus_one_as_unknown(spark, places):
    hotels = spark.createDataFrame([(1, 6, -1.0)], "hotel_id long, place_id long, nightly_price double")
    closure = ancestor_closure(places)
    assert dict(tuple(r) for r in subtree_median(closure, hotels).collect())[6] == -1.0
    assert dict(tuple(r) for r in subtree_median(closure, hotels, null_sentinel=-1).collect())[6] is None
