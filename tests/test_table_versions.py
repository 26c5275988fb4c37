"""Versioned tables under a clock that runs behind, streams that start afresh, and odd input."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meridian.functions.paths import path_ids
from meridian.functions.prices import parse_price_text
from meridian.session import scratch_path
from meridian.sources import files
from meridian.sources.files import FileTable
from meridian.sources.tables import HOTEL_SCHEMA, PLACE_SCHEMA, RATE_UPDATE_SCHEMA, table_path
from meridian.streaming import rate_feed


def test_load_is_seen_when_the_clock_is_behind(spark, monkeypatch):
    table = FileTable(spark, scratch_path(spark, "clock"))
    table.replace(spark.range(3))
    hour_ago = files.time.time_ns() - 3_600_000_000_000
    monkeypatch.setattr(files.time, "time_ns", lambda: hour_ago)
    table.append(spark.range(3, 5))
    table.append(spark.range(5, 6))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4, 5]


# Feed rows made up for the tests.
def feed_row(update_id, minute=0, hotel_id=1):
    return (update_id, hotel_id, "10.0", "api", f"2026-10-01 10:{minute:02d}:00", "2026-10-01 11:00:00")


def write_feed(spark, folder, rows):
    names = RATE_UPDATE_SCHEMA.fieldNames()
    typed = spark.createDataFrame(rows, "update_id bigint, hotel_id bigint, price_text string, channel string, "
                                        "observed_at string, received_at string")
    typed.select(*(F.col(n).cast(RATE_UPDATE_SCHEMA[n].dataType) for n in names)).write.mode("append").parquet(
        table_path(folder, "hotel_rate_update"))


def test_second_stream_on_a_table_adds_only_new_updates(spark):
    updates = FileTable(spark, scratch_path(spark, "updates"), RATE_UPDATE_SCHEMA)
    hourly = FileTable(spark, scratch_path(spark, "hourly"), rate_feed.HOURLY_SCHEMA)
    for rows in ([feed_row(1)], [feed_row(1), feed_row(2, 5)]):
        folder = scratch_path(spark, "feed")
        write_feed(spark, folder, rows)
        rate_feed.start_hourly(rate_feed.read_feed(spark, folder), updates, hourly, scratch_path(spark, "checkpoint"))
    assert sorted(r.update_id for r in updates.read().collect()) == [1, 2]
    assert [r.n_updates for r in hourly.read().collect()] == [2]


def test_empty_feed_gives_empty_results(spark):
    folder = scratch_path(spark, "feed")
    write_feed(spark, folder, [])
    assert rate_feed.hotel_rate_latest(spark, folder).count() == 0
    assert rate_feed.rate_updates_hourly(spark, folder).count() == 0


def test_continuous_enrichment_resumes(spark):
    folder, state, warehouse = (scratch_path(spark, n) for n in ("data", "state", "warehouse"))
    spark.createDataFrame([(1, "/1/", 1.0, 1.0, "city", None, None, "a", datetime(2026, 9, 1))], PLACE_SCHEMA).write.parquet(
        table_path(folder, "place"))
    spark.createDataFrame([(1, 1, 5.0, "h", 3, datetime(2026, 9, 1))], HOTEL_SCHEMA).write.parquet(table_path(folder, "hotel"))
    write_feed(spark, folder, [feed_row(1)])

    def run():
        return [r.representative_nightly_price
                for r in rate_feed.enriched_place_continuous(spark, folder, warehouse, state).collect()]

    assert run() == [10.0]
    versions = len(FileTable(spark, warehouse).versions())
    assert run() == [10.0]
    assert len(FileTable(spark, warehouse).versions()) == versions  # nothing was applied again
    write_feed(spark, folder, [(2, 1, "20.0", "api", "2026-10-02 10:00:00", "2026-10-02 10:00:00")])
    assert run() == [20.0]


@pytest.mark.parametrize("path", ["/ 5 /1/", "/5\t/1/", "/5\n/"])
def test_padded_path_tokens_fail(spark, path):
    with pytest.raises(PySparkException, match="non-integer"):
        spark.createDataFrame([(path,)], "path string").select(path_ids("path")).collect()


def test_price_text_with_a_newline_is_no_price(spark):
    rows = spark.createDataFrame([("12.5\n",), (" 12.5 ",)], "text string").select(parse_price_text("text")).collect()
    assert [r[0] for r in rows] == [None, 12.5]
