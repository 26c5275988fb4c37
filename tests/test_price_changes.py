"""Required steps of the price history and the median refresh, on small tables."""

from datetime import datetime, timezone

from meridian.operators.hierarchy import ancestor_closure
from meridian.operators.rollup import subtree_median
from meridian.plans.price_changes import (HISTORY_SCHEMA, MEDIANS_SCHEMA, add_load, enriched_place_history,
                                          places_of_changed_hotels, refresh_medians, with_spans)
from meridian.session import scratch_path
from meridian.sources.files import FileTable

HOTELS = "hotel_id bigint, place_id bigint, nightly_price double"


def day(number):
    return datetime(2027, 1, number, tzinfo=timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def spans(history):
    return rows(history.read().selectExpr("place_id", "representative_nightly_price", "day(valid_from)", "day(valid_to)"))


def test_history_adds_loads_and_ignores_a_repeated_one(spark):
    history = FileTable(spark, scratch_path(spark, "history"), HISTORY_SCHEMA)
    first = spark.createDataFrame([(1, 10.0, day(1)), (2, None, day(1))],
                                  "place_id bigint, representative_nightly_price double, valid_from timestamp")
    history.replace(with_spans(first))
    load = spark.createDataFrame([(1, 10.0), (3, 7.0)], "place_id bigint, representative_nightly_price double")
    expected = sorted([(1, 10.0, 1, 5), (1, 10.0, 5, None), (2, None, 1, None), (3, 7.0, 5, None)], key=str)
    for _ in range(2):
        add_load(history, load, day(5))
        assert spans(history) == expected


def test_history_job_continues_a_stored_history(spark, data_root):
    location = scratch_path(spark, "history")
    once = rows(enriched_place_history(spark, f"{data_root}/sf0.001", day(1), location))
    assert rows(enriched_place_history(spark, f"{data_root}/sf0.001", day(1), location)) == once
    later = enriched_place_history(spark, f"{data_root}/sf0.001", day(2), location)
    assert later.where("valid_from = timestamp '2027-01-02 00:00:00'").count() == \
        later.where("valid_to = timestamp '2027-01-02 00:00:00'").count() > 0


def test_changed_places_compare_rows_with_repeats_and_nulls(spark):
    old = spark.createDataFrame([(1, 10, 5.0), (2, 11, None), (3, 12, 5.0), (3, 12, 5.0), (4, None, 1.0), (5, 14, 2.0)], HOTELS)
    new = spark.createDataFrame([(1, 10, 5.0), (2, 11, None), (3, 12, 5.0), (4, None, 2.0), (5, 15, 2.0)], HOTELS)
    assert rows(places_of_changed_hotels(old, new)) == [(12,), (14,), (15,)]


def test_refresh_touches_only_ancestors_of_changed_hotels(spark):
    place = spark.createDataFrame([(1, "/1/"), (2, "/1/2/"), (3, "/1/3/")], "place_id bigint, navigation_path string")
    medians = FileTable(spark, scratch_path(spark, "medians"), MEDIANS_SCHEMA)
    # The stored price of place 3 is wrong on purpose: it must survive, as no hotel below it changed.
    medians.replace(spark.createDataFrame([(1, 9.0, True), (2, 9.0, True), (3, 99.0, True)], MEDIANS_SCHEMA))
    hotel = spark.createDataFrame([(1, 2, 4.0), (2, 3, 8.0)], HOTELS)
    refresh_medians(medians, place, hotel, spark.createDataFrame([(2,)], "place_id bigint"))
    assert rows(medians.read()) == [(1, 6.0, True), (2, 4.0, True), (3, 99.0, False)]
    full = subtree_median(ancestor_closure(place), hotel)
    assert rows(full.where("place_id < 3")) == [(1, 6.0), (2, 4.0)]
