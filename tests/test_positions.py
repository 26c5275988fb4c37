"""Repaired positions and map tiles on small tables with results worked out by hand."""

import datetime

import pytest

from meridian.operators.positions import place_positions, tile_prices

DAY = datetime.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def positions(spark):
    rows = [
        (1, "/1/", None, None), (2, "/1/2/", 0.0, 0.0), (3, "/1/2/3/", 10.0, 179.0), (4, "/1/2/4/", 10.0, -179.0),
        (5, "/1/2/3/5/", None, 7.0),  # nothing below: the deepest ancestor is 3
        (6, "/6/", 91.0, 5.0), (7, "/99/7/", 0.0, 0.0),  # no position anywhere
        (8, None, 0.0, 5.0), (9, "/8/", None, None),  # its path leads nowhere
    ]
    place = spark.createDataFrame([(*r, DAY) for r in rows] + [(8, None, None, None, DAY - datetime.timedelta(1))],
                                  "place_id bigint, navigation_path string, latitude double, longitude double, updated_at timestamp")
    return place_positions(place)


def test_positions_come_from_below_then_from_above(positions):
    found = {r.place_id: r for r in positions.collect()}
    assert {i: r.source for i, r in found.items()} == {
        1: "below", 2: "below", 3: "own", 4: "own", 5: "above", 6: None, 7: None, 8: "own", 9: None}
    assert abs(found[2].longitude) == pytest.approx(180) and found[2].latitude == pytest.approx(10.0015, abs=1e-3)
    assert (found[5].latitude, found[5].longitude) == (10.0, 179.0)
    assert found[6].latitude is None and found[6].longitude is None


def test_tiles_count_every_hotel_once_per_zoom(spark, positions):
    rows = [(1, 3, 10.0), (2, 3, 30.0), (3, 4, 50.0), (4, 8, 70.0), (5, 6, 5.0), (6, 3, -1.0), (7, None, 9.0), (8, 4, None)]
    hotel = spark.createDataFrame(rows, "hotel_id bigint, place_id bigint, nightly_price double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in tile_prices(hotel, positions, deepest=2).collect()}
    assert found == {(0, 0, 0): (4, 40.0), (1, 1, 0): (2, 20.0), (1, 0, 0): (1, 50.0), (1, 1, 1): (1, 70.0),
                     (2, 3, 1): (2, 20.0), (2, 0, 1): (1, 50.0), (2, 2, 2): (1, 70.0)}
