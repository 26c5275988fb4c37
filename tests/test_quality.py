"""Validation codes, current clean rows and orphans on hand-built place and hotel rows.

All names and values are made up for the test."""

import datetime as dt

from meridian.operators.quality import (clean_hotels, clean_places, orphan_hotels, place_validation)

T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 1)
PLACE_SCHEMA = ("place_id long, navigation_path string, latitude double, longitude double, place_type string, "
                "place_category string, place_group string, place_name string, updated_at timestamp")


def place_rows():
    return [
        (1, "/1/", 1.0, 1.0, "country", None, "G1", "One", T1),
        (2, "1/2", 1.0, 1.0, "city", None, "G1", "Two", T1),
        (3, None, 1.0, 1.0, "city", None, None, "Three", T1),
        (4, "/1/x/4/", 1.0, 1.0, "city", None, None, "Four", T1),
        (5, "/1/2/", 0.0, 0.0, "district", None, None, "Five", T1),
        (6, "/1/1/6/", None, 1.0, "district", None, None, "Six", T1),
        (7, "/1/55/7/", 95.0, 1.0, "district", None, None, "Seven", T1),
        (7, "/1/7/", 1.0, 1.0, "district", None, None, "Seven", T2),
        (8, "//1//2//8//9/", 1.0, 1.0, "district", None, None, "Eight", T1),
    ]


def test_validation_codes(spark):
    place = spark.createDataFrame(place_rows(), PLACE_SCHEMA)
    got = {(r.place_id, r.updated_at): r.problems for r in place_validation(place).collect()}
    assert got == {
        (3, T1): ["null_path"],
        (4, T1): ["bad_token"],
        (5, T1): ["self_missing", "zero_coordinate"],
        (6, T1): ["null_coordinate", "repeated_token"],
        (7, T1): ["out_of_range", "unknown_ancestor"],
    }


def test_clean_places(spark):
    place = spark.createDataFrame(place_rows(), PLACE_SCHEMA)
    clean, quarantine = clean_places(place)
    paths = {r.place_id: r.navigation_path for r in clean.collect()}
    assert paths == {1: "/1/", 2: "/1/2/", 6: "/1/1/6/", 7: "/1/7/", 8: "/1/2/8/"}
    assert sorted(r.place_id for r in quarantine.collect()) == [3, 4, 5]


def test_clean_hotels_and_orphans(spark):
    place = spark.createDataFrame(place_rows(), PLACE_SCHEMA)
    schema = "hotel_id long, place_id long, nightly_price double, hotel_name string, star_rating int, updated_at timestamp"
    hotel = spark.createDataFrame([
        (10, 1, -1.0, "Made-up Inn", 3, T1), (10, 1, -1.0, "Made-up Inn", 3, T1),
        (11, 2, 50.0, "Test Lodge", None, T1), (11, 99, 60.0, "Test Lodge", None, T2),
        (12, None, 0.0, "Nowhere", 1, T1)], schema)
    clean, quarantine = clean_hotels(hotel, place)
    assert sorted((r.hotel_id, r.nightly_price) for r in clean.collect()) == [(10, None)]
    assert sorted(r.hotel_id for r in quarantine.collect()) == [11, 12]
    orphans = sorted((r.hotel_id, r.reason) for r in orphan_hotels(hotel, place).collect())
    assert orphans == [(11, "unknown_place"), (12, "null_place")]
