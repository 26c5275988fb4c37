"""Rate-feed streams: results after the whole feed, across a stop and a restart.

The feed arrives as two files; the stream is stopped after the first and
resumed from its checkpoint when the second arrives.  All rows are made up."""

import datetime as dt

import pytest

from meridian.sources.files import FileTable
from meridian.sources.tables import HOTEL_SCHEMA, RATE_UPDATE_SCHEMA
from meridian.streaming import rate_feed

T = dt.datetime(2026, 10, 1, 12, 0, 0)


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


FIRST = [
    (1, 100, "10.00", "api", at(0), at(1)),
    (2, 100, " 12.50 ", "api", at(10), at(11)),
    (2, 100, " 12.50 ", "api", at(10), at(11)),        # redelivered
    (3, 200, "n/a", "bulk_file", at(5), at(6)),
    (4, None, "7", "api", at(5), at(6)),
    (5, 300, "", "extranet", at(70), at(71)),
]
SECOND = [
    (6, 100, "9.99", "api", at(5), at(200)),           # late and older than update 2
    (7, 200, "20", "bulk_file", at(3), at(300)),        # late, older than update 3
    (8, 999, "12,50", "api", at(80), at(81)),
    (2, 100, " 12.50 ", "api", at(10), at(11)),        # redelivered again
]


@pytest.fixture
def feed_dir(spark, tmp_path):
    return str(tmp_path / "feed")


def deliver(spark, folder, rows, name):
    df = spark.createDataFrame(rows, RATE_UPDATE_SCHEMA).coalesce(1)
    df.write.parquet(f"{folder}/{name}")


def stream(spark, folder):
    return spark.readStream.schema(RATE_UPDATE_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def test_latest_survives_restart(spark, feed_dir, tmp_path):
    latest = FileTable(spark, str(tmp_path / "latest"))
    checkpoint = str(tmp_path / "cp")
    deliver(spark, feed_dir, FIRST, "a")
    rate_feed.start_latest_prices(stream(spark, feed_dir), latest, checkpoint)
    deliver(spark, feed_dir, SECOND, "b")
    rate_feed.start_latest_prices(stream(spark, feed_dir), latest, checkpoint)
    got = {r.hotel_id: (r.update_id, r.price) for r in latest.read().collect()}
    assert got == {100: (2, 12.5), 200: (3, None), 300: (5, None), 999: (8, None)}


def test_first_batch_writes_the_hotel_table_once(spark, feed_dir, tmp_path):
    hotel = spark.createDataFrame([(100, 1, 5.0, "A", 3, at(-9)), (100, 2, 5.0, "A", 3, at(-8)), (400, 3, 6.0, "D", 4, at(-9))],
                                  HOTEL_SCHEMA)
    merged, places = FileTable(spark, str(tmp_path / "merged"), HOTEL_SCHEMA), []
    for rows, name, versions in ((FIRST, "a", 1), (SECOND, "b", 2)):
        deliver(spark, feed_dir, rows, name)
        rate_feed.start_latest_prices(stream(spark, feed_dir), FileTable(spark, str(tmp_path / "latest")), str(tmp_path / "cp"),
                                      hotel, merged, lambda _, changed: places.append(sorted(r.place_id for r in changed.collect())))
        assert len(merged.versions()) == versions
        assert sorted((r.hotel_id, r.place_id, r.nightly_price) for r in merged.read().collect()) == [(100, 2, 12.5), (400, 3, 6.0)]
    assert places == [[1, 2], [1, 2]]


def test_dedup_late_and_rejects_survive_restart(spark, feed_dir, tmp_path):
    from pyspark.sql import functions as F
    hotel = spark.createDataFrame([(100,), (200,), (300,)], "hotel_id long")
    for rows, name in ((FIRST, "a"), (SECOND, "b")):
        deliver(spark, feed_dir, rows, name)
        rate_feed.start_dedup(stream(spark, feed_dir), str(tmp_path / "dedup"), str(tmp_path / "cp1"))
        rate_feed.start_late_updates(stream(spark, feed_dir), str(tmp_path / "late"), str(tmp_path / "cp2"))
        rate_feed.start_rejects(stream(spark, feed_dir), hotel, str(tmp_path / "rej"), str(tmp_path / "cp3"))
    dedup = spark.read.parquet(str(tmp_path / "dedup"))
    assert sorted(r.update_id for r in dedup.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    late = {r.update_id: r.delay_seconds for r in spark.read.parquet(str(tmp_path / "late")).collect()}
    assert late == {6: 195 * 60, 7: 297 * 60}
    rejects = {r.update_id: r.reasons for r in spark.read.parquet(str(tmp_path / "rej")).collect()}
    assert rejects == {3: ["bad_price"], 4: ["null_hotel"], 5: ["missing_price"],
                       8: ["bad_price", "unknown_hotel"]}


def test_hourly_counts_late_rows_in_their_hour(spark, feed_dir, tmp_path):
    updates = FileTable(spark, str(tmp_path / "updates"), RATE_UPDATE_SCHEMA)
    hourly = FileTable(spark, str(tmp_path / "hourly"))
    for rows, name in ((FIRST, "a"), (SECOND, "b")):
        deliver(spark, feed_dir, rows, name)
        rate_feed.start_hourly(stream(spark, feed_dir), updates, hourly, str(tmp_path / "cp"))
    got = {(r.window_start, r.channel): (r.n_updates, r.n_hotels, r.median_price) for r in hourly.read().collect()}
    assert got[(T, "api")][2] == pytest.approx(9.995)
    got[(T, "api")] = got[(T, "api")][:2] + (None,)
    assert got == {
        (T, "api"): (4, 1, None),
        (T, "bulk_file"): (2, 1, 20.0),
        (T + dt.timedelta(hours=1), "extranet"): (1, 1, None),
        (T + dt.timedelta(hours=1), "api"): (1, 1, None),
    }


def test_merge_latest_replaces_all_rows_of_updated_hotels(spark):
    schema = "hotel_id long, place_id long, nightly_price double, hotel_name string, star_rating int, updated_at timestamp"
    hotel = spark.createDataFrame([(100, 1, 5.0, "A", 3, at(0)), (100, 2, 6.0, "A2", 4, at(1)),
                                   (200, 3, 7.0, "B", None, at(0)), (200, 3, 7.0, "B", None, at(0))], schema)
    latest = spark.createDataFrame([(100, 9, None, at(50)), (555, 1, 1.0, at(1))],
                                   "hotel_id long, update_id long, price double, observed_at timestamp")
    got = sorted(tuple(r) for r in rate_feed.merge_latest(hotel, latest).collect())
    assert got == [(100, 2, None, "A2", 4, at(50)), (200, 3, 7.0, "B", None, at(0)),
                   (200, 3, 7.0, "B", None, at(0))]


def test_merge_latest_takes_one_pass(spark, tmp_path):
    # Put together from several joins, its rows could not be grouped by hotel again on large tables.
    schema = "hotel_id long, place_id long, nightly_price double, hotel_name string, star_rating int, updated_at timestamp"
    spark.createDataFrame([(1, 1, 5.0, "A", 3, at(0)), (1, 2, 6.0, "A", 3, at(1)), (None, 1, 7.0, "B", 3, at(0)),
                           (None, 1, 7.0, "B", 3, at(0))], schema).write.parquet(f"{tmp_path}/hotel")
    spark.createDataFrame([(1, 9, 8.0, at(50))], rate_feed.LATEST_SCHEMA).write.parquet(f"{tmp_path}/latest")
    merged = rate_feed.merge_latest(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("hotel", "latest")))
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("Relation ["), plan.count("Union")) == (2, 0)
    assert sorted((r.place_id, r.nightly_price) for r in merged.collect()) == [(1, 7.0), (1, 7.0), (2, 8.0)]
