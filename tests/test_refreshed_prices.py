"""Prices that follow changes: median counts in a stream, refreshed places, large groups."""

import random
from datetime import datetime, timedelta, timezone
from statistics import median

from pyspark.sql import functions as F

from meridian.operators.hierarchy import ancestor_closure
from meridian.operators.quality import clean_places, place_validation
from meridian.operators.rollup import grouped_median, subtree_median
from meridian.plans.enrichment import enrichment_stages, refreshed_prices
from meridian.session import scratch_path
from meridian.sources.files import FileTable
from meridian.sources.tables import HOTEL_SCHEMA, PLACE_SCHEMA, RATE_UPDATE_SCHEMA, read_table
from meridian.streaming import median_feed
from meridian.streaming.median_feed import start_subtree_medians
from meridian.streaming.rate_feed import latest_by_hotel, merge_latest

DAY = datetime(2026, 10, 1, tzinfo=timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_streamed_counts_equal_subtree_medians(spark, tmp_path):
    own = random.Random(8)
    places = [(i, f"/1/{i}/" if i > 1 else "/1/", 0.0, 0.0, "city", None, None, "p", DAY) for i in range(1, 9)]
    hotels = [(h, own.choice([None, *range(1, 9)]), own.choice([None, 10.0 * own.randrange(1, 9)]), "h", 3, DAY + timedelta(hours=h % 3))
              for h in [*range(40), *range(0, 40, 5)]]
    place, hotel = spark.createDataFrame(places, PLACE_SCHEMA), spark.createDataFrame(hotels, HOTEL_SCHEMA)
    folder, checkpoint = str(tmp_path / "feed"), str(tmp_path / "checkpoint")
    tables = [FileTable(spark, scratch_path(spark, "t"), schema, key) for schema, key in (
        (HOTEL_SCHEMA, "hotel_id"), ("place_id bigint, nightly_price double, n bigint", None),
        ("place_id bigint, representative_nightly_price double", None))]
    for delivery in range(3):  # late, repeated and unusable prices, and hotels nobody knows
        updates = [(100 * delivery + i, own.randrange(45), own.choice(["12.5", "n/a", "99", str(10 * i)]), "api",
                    DAY + timedelta(days=own.randrange(30)), DAY) for i in range(12)]
        spark.createDataFrame(updates + updates[:3], RATE_UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        feed = spark.readStream.schema(RATE_UPDATE_SCHEMA).parquet(folder)
        start_subtree_medians(feed, place, hotel, *tables, checkpoint)
        now = merge_latest(hotel, latest_by_hotel(spark.read.schema(RATE_UPDATE_SCHEMA).parquet(folder)))
        assert rows(tables[2].read()) == rows(subtree_median(ancestor_closure(place), now))
    assert len(tables[0].read_for(spark.createDataFrame([(3,)], "hotel_id bigint")).inputFiles()) < len(tables[0].read().inputFiles())


def test_waiting_feed_files_are_one_micro_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(median_feed, "scratch_path", lambda _, name: f"{tmp_path}/{name}")
    place = spark.createDataFrame([(1, "/1/", 0.0, 0.0, "city", None, None, "p", DAY), (2, "/1/2/", 0.0, 0.0, "city", None, None, "p", DAY)], PLACE_SCHEMA)
    hotel = spark.createDataFrame([(h, 1 + h % 2, 10.0 * h, "h", 3, DAY) for h in range(1, 8)], HOTEL_SCHEMA)
    feed = spark.createDataFrame([(i, 1 + i % 5, str(i), "api", DAY + timedelta(hours=i), DAY) for i in range(12)], RATE_UPDATE_SCHEMA)
    for rows_of, name in ((place, "place"), (hotel, "hotel"), (feed.repartition(4), "hotel_rate_update")):
        rows_of.write.parquet(f"{tmp_path}/data/{name}.parquet")
    medians = median_feed.subtree_median_stream(spark, f"{tmp_path}/data")
    assert rows(medians) == rows(subtree_median(ancestor_closure(place), merge_latest(hotel, latest_by_hotel(feed))))
    assert [p.name for p in (tmp_path / "medians-checkpoint" / "commits").iterdir() if p.name.isdigit()] == ["0"]


def test_refresh_equals_full_run_and_leaves_the_rest(spark, data_root):
    place, hotel = (read_table(spark, f"{data_root}/sf0.001", name) for name in ("place", "hotel"))
    before = enrichment_stages(place, hotel)
    few = hotel.groupBy("place_id").count().where("count <= 3 AND place_id IS NOT NULL")
    home = before.medians.dropna().join(few, "place_id").orderBy(F.desc("place_id")).first().place_id
    there = F.coalesce(F.col("place_id") == home, F.lit(False))
    kept = {r[0]: r[1] for r in before.enriched.collect()}
    # Its hotels vanish, or ask another price.
    for now in (hotel.where(~there), hotel.withColumn("nightly_price", F.when(there, 7777.0).otherwise(F.col("nightly_price")))):
        _, prices = refreshed_prices(place, now, before.medians, spark.createDataFrame([(home,)], "place_id bigint"))
        fresh = {r[0]: r[1] for r in prices.collect()}
        assert kept | fresh == {r[0]: r[1] for r in enrichment_stages(place, now).enriched.collect()}
        assert 0 < len(fresh) < len(kept) / 2


def test_median_of_a_place_with_more_prices_than_a_task_may_hold(spark):
    own = random.Random(4)
    hotels = [(own.choice([1, 1, 1, 2, 3]), own.choice([None, round(own.lognormvariate(4, 1), 2)])) for _ in range(5000)] + [(4, None)]
    table = spark.createDataFrame(hotels, "place_id bigint, nightly_price double").repartition(5)
    for most in (50, 1500):
        found = {r.place_id: (r.median_price, r.n_prices) for r in grouped_median(table, most).collect()}
        for place in (1, 2, 3):
            prices = [p for i, p in hotels if i == place and p is not None]
            assert found[place][1] == len(prices) and abs(found[place][0] - median(prices)) < 1e-9
        assert found[4] == (None, 0)


def test_millions_of_distinct_prices_in_one_place(spark):
    table = spark.range(3_000_001).select(F.lit(1).cast("bigint").alias("place_id"), (F.col("id") * 7919 % 3_000_001).cast("double").alias("nightly_price"))
    assert grouped_median(table).collect()[0].median_price == 1_500_000.0


def test_padded_tokens_are_reported_and_quarantined(spark):
    place = spark.createDataFrame([(5, "/1/ 5 /", 1.0, 1.0, "city", None, None, "Padded", DAY),
                                   (1, "/1/", 1.0, 1.0, "city", None, None, "One", DAY)], PLACE_SCHEMA)
    assert [(r.place_id, r.problems) for r in place_validation(place).collect()] == [(5, ["bad_token", "self_missing"])]
    clean, quarantine = clean_places(place)
    assert [r.place_id for r in clean.collect()] == [1] and [r.place_id for r in quarantine.collect()] == [5]
    assert ancestor_closure(clean).count() == 1
