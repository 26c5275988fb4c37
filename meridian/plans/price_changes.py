"""Prices over time: drift from the rate feed, monthly trends, refreshed medians and price history.

Each function takes a session and the folder holding the tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.prices import parse_price_text
from meridian.operators.hierarchy import ancestor_closure
from meridian.operators.quality import latest_rows
from meridian.operators.rollup import exact_median, subtree_median
from meridian.plans.enrichment import enrich_places
from meridian.plans.hierarchy import PLACE_PREFIX_SQL
from meridian.plans.pricing import NEAR_PAIRS_SQL
from meridian.session import cut_lineage, scratch_path
from meridian.sources.files import FileTable
from meridian.sources.tables import read_table
from meridian.streaming.rate_feed import PARSED_FEED_SQL, latest_by_hotel, merge_latest

PRICE = "representative_nightly_price"
LAST_LOAD = datetime(2026, 12, 30, tzinfo=timezone.utc)
NEW_LOAD = datetime(2027, 1, 1, tzinfo=timezone.utc)
MEDIANS_SCHEMA = f"place_id bigint, {PRICE} double, recomputed boolean"
HISTORY_SCHEMA = f"place_id bigint, {PRICE} double, valid_from timestamp, valid_to timestamp"

# The current row of every hotel.
CURRENT_HOTEL_SQL = """
current_hotel AS (
  SELECT * FROM hotel QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY updated_at DESC) = 1)"""

HOTEL_RATE_DRIFT_SQL = f"""
WITH {PARSED_FEED_SQL}, {CURRENT_HOTEL_SQL},
quoted AS (
  SELECT * FROM parsed WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY hotel_id, channel ORDER BY observed_at DESC, update_id DESC) = 1)
SELECT h.hotel_id, q.channel, h.nightly_price AS list_price, q.price AS feed_price,
       q.price / h.nightly_price AS price_ratio, q.observed_at
FROM current_hotel h JOIN quoted q USING (hotel_id)
WHERE h.nightly_price > 0 AND abs(q.price - h.nightly_price) > 0.25 * h.nightly_price"""

PLACE_PRICE_TREND_SQL = f"""
WITH {PARSED_FEED_SQL}, {CURRENT_HOTEL_SQL}, {PLACE_PREFIX_SQL},
closure AS (SELECT DISTINCT place_id, unnest(p) AS parent_place_id FROM prefixes),
monthly AS (
  SELECT hotel_id, price, CAST(date_trunc('month', observed_at) AS DATE) AS month FROM parsed WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY hotel_id, date_trunc('month', observed_at)
                             ORDER BY observed_at DESC, update_id DESC) = 1),
trend AS (
  SELECT c.parent_place_id AS place_id, m.month, count(*) AS n_hotels, median(m.price) AS median_price
  FROM monthly m JOIN current_hotel h USING (hotel_id) JOIN closure c ON c.place_id = h.place_id GROUP BY 1, 2)
SELECT t.*, b.median_price AS previous_price
FROM trend t LEFT JOIN trend b ON b.place_id = t.place_id AND b.month = t.month - INTERVAL 1 MONTH"""

# Hotels as the feed left them at the last load ('old') and now ('new').
SUBTREE_MEDIAN_REFRESH_SQL = f"""
WITH {PARSED_FEED_SQL}, {CURRENT_HOTEL_SQL}, {PLACE_PREFIX_SQL},
closure AS (SELECT DISTINCT place_id, unnest(p) AS parent_place_id FROM prefixes),
observed AS (
  SELECT 'new' AS age, * FROM parsed UNION ALL
  SELECT 'old' AS age, * FROM parsed WHERE received_at < '2026-12-30 00:00:00'),
latest AS (
  SELECT age, hotel_id, price FROM observed
  QUALIFY row_number() OVER (PARTITION BY age, hotel_id ORDER BY observed_at DESC, update_id DESC) = 1),
ages AS (SELECT unnest(['old', 'new']) AS age),
hotels AS (
  SELECT a.age, h.hotel_id, h.place_id, h.nightly_price AS price
  FROM hotel h CROSS JOIN ages a ANTI JOIN latest l ON l.age = a.age AND l.hotel_id = h.hotel_id
  UNION ALL
  SELECT l.age, h.hotel_id, h.place_id, l.price FROM current_hotel h JOIN latest l USING (hotel_id)),
states AS (SELECT hotel_id, age, list_sort(list(row(place_id, price))) AS prices FROM hotels GROUP BY 1, 2),
changed AS (
  SELECT o.hotel_id FROM states o JOIN states n USING (hotel_id)
  WHERE o.age = 'old' AND n.age = 'new' AND o.prices IS DISTINCT FROM n.prices),
touched AS (
  SELECT DISTINCT c.parent_place_id AS place_id
  FROM hotels h JOIN changed USING (hotel_id) JOIN closure c ON c.place_id = h.place_id)
SELECT c.parent_place_id AS place_id, median(h.price) AS representative_nightly_price,
       c.parent_place_id IN (SELECT place_id FROM touched) AS recomputed
FROM closure c LEFT JOIN hotels h ON h.place_id = c.place_id AND h.age = 'new' GROUP BY 1"""

ENRICHED_PLACE_HISTORY_SQL = f"""
WITH {NEAR_PAIRS_SQL},
loads AS (
  SELECT place_id, price, CAST('2027-01-01 00:00:00' AS TIMESTAMP) AS valid_from, 1 AS is_new FROM enriched
  UNION ALL
  SELECT place_id, representative_nightly_price, CAST(loaded_at AS TIMESTAMP), 0
  FROM warehouse_place_price WHERE place_id IS NOT NULL),
once AS (
  SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY place_id, valid_from
                                                 ORDER BY is_new DESC, price DESC NULLS LAST) = 1)
SELECT place_id, price AS representative_nightly_price, valid_from,
       lead(valid_from) OVER (PARTITION BY place_id ORDER BY valid_from) AS valid_to
FROM once"""


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows of known hotel ids that carry a price above zero."""
    feed = read_table(spark, data_dir, "hotel_rate_update").where(F.col("hotel_id").isNotNull())
    return feed.withColumn("price", parse_price_text("price_text")).where(F.col("price") > 0)


def _last_quote() -> Column:
    """Aggregate: the quote observed last, ties to the larger update id."""
    return F.max(F.struct("observed_at", "update_id", "price")).alias("quote")


def hotel_rate_drift(spark: SparkSession, data_dir: str, tolerance: float = 0.25) -> DataFrame:
    """Hotels whose latest feed price differs from their list price by more than ``tolerance``, per channel."""
    listed = latest_rows(read_table(spark, data_dir, "hotel").select("hotel_id", "nightly_price", "updated_at"),
                         "hotel_id").where(F.col("nightly_price") > 0)
    quoted = _quotes(spark, data_dir).groupBy("hotel_id", "channel").agg(_last_quote())
    both = listed.join(quoted, "hotel_id").select(
        "hotel_id", "channel", F.col("nightly_price").alias("list_price"), F.col("quote.price").alias("feed_price"),
        (F.col("quote.price") / F.col("nightly_price")).alias("price_ratio"), "quote.observed_at")
    return both.where(F.abs(F.col("price_ratio") - 1) > tolerance)


def place_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median quoted price per node of the hierarchy and calendar month (UTC), beside the month before.

    A hotel counts once a month, with its last quote.  Hotels of one place and price are
    counted before they are expanded over the place's ancestors.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("observed_at") / 86400).cast("int"))
    monthly = (_quotes(spark, data_dir).groupBy("hotel_id", F.trunc(day, "month").alias("month")).agg(_last_quote()))
    homes = latest_rows(read_table(spark, data_dir, "hotel").select("hotel_id", "place_id", "updated_at"), "hotel_id")
    counts = (monthly.join(homes.where(F.col("place_id").isNotNull()), "hotel_id")
              .groupBy("place_id", "month", F.col("quote.price").alias("price")).agg(F.count(F.lit(1)).alias("n")))
    trend = (ancestor_closure(read_table(spark, data_dir, "place")).join(counts, "place_id")
             .groupBy(F.col("parent_place_id").alias("place_id"), "month")
             .agg(F.sum("n").alias("n_hotels"), exact_median("price", "n").alias("median_price")))
    by_month = Window.partitionBy("place_id").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return trend.select("place_id", "month", "n_hotels", "median_price",
                        F.when(follows, F.lag("median_price").over(by_month)).alias("previous_price"))


def places_of_changed_hotels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Places, before or after, of the hotels whose (place, price) rows differ between two hotel tables."""
    rows = cut_lineage(old.select("hotel_id", "place_id", "nightly_price", F.lit(-1).alias("n")).unionByName(
        new.select("hotel_id", "place_id", "nightly_price", F.lit(1).alias("n"))).where(F.col("hotel_id").isNotNull()))
    counts = rows.groupBy("hotel_id", "place_id", "nightly_price").agg(F.sum("n").alias("n"))
    changed = F.max(F.col("n") != 0).over(Window.partitionBy("hotel_id"))
    return (counts.withColumn("_changed", changed).where(F.col("_changed") & F.col("place_id").isNotNull())
            .select("place_id").distinct())


def refresh_medians(medians: FileTable, place: DataFrame, hotel: DataFrame, changed_places: DataFrame) -> None:
    """Recompute the stored medians of all ancestors of ``changed_places``; keep the others as they are."""
    closure = ancestor_closure(place)
    touched = cut_lineage(closure.join(changed_places, "place_id", "left_semi").select("parent_place_id").distinct())
    fresh = subtree_median(closure.join(touched, "parent_place_id", "left_semi"), hotel)
    kept = medians.read().join(touched.withColumnRenamed("parent_place_id", "place_id"), "place_id", "left_anti")
    medians.replace(kept.select("place_id", PRICE, F.lit(False).alias("recomputed"))
                    .unionByName(fresh.select("place_id", PRICE, F.lit(True).alias("recomputed"))))


def subtree_median_refresh(spark: SparkSession, data_dir: str, last_load: datetime = LAST_LOAD,
                           medians_location: str | None = None) -> DataFrame:
    """Subtree medians brought up to date with the prices received since ``last_load``.

    ``medians_location`` holds the medians of the last load; when nothing is stored there
    they are computed first, from the prices known by then.  Only hotels with an update
    since then are compared.  Returns the refreshed table as written.
    """
    place, hotel, feed = (read_table(spark, data_dir, name) for name in ("place", "hotel", "hotel_rate_update"))
    before = latest_by_hotel(feed.where(F.col("received_at") < F.lit(last_load)))
    now = latest_by_hotel(feed)
    medians = FileTable(spark, medians_location or scratch_path(spark, "subtree-medians"), MEDIANS_SCHEMA)
    if not medians.exists():
        first = subtree_median(ancestor_closure(place), merge_latest(hotel, before))
        medians.replace(first.select("place_id", PRICE, F.lit(True).alias("recomputed")))
    heard_of = cut_lineage(feed.where(F.col("received_at") >= F.lit(last_load)).select("hotel_id").distinct())
    candidates = cut_lineage(hotel.join(heard_of, "hotel_id", "left_semi").select(*hotel.columns))
    changed = places_of_changed_hotels(*(merge_latest(candidates, latest.join(heard_of, "hotel_id", "left_semi"))
                                         for latest in (before, now)))
    refresh_medians(medians, place, merge_latest(hotel, now), changed)
    return medians.read()


def with_spans(loads: DataFrame) -> DataFrame:
    """Loads with the time each was valid: from its own load time to the same place's next one."""
    following = F.lead("valid_from").over(Window.partitionBy("place_id").orderBy("valid_from"))
    return loads.select("place_id", PRICE, "valid_from", following.alias("valid_to"))


def add_load(history: FileTable, enriched: DataFrame, loaded_at: datetime) -> None:
    """Add a load to the price history; a load repeated with the same time replaces itself.

    Only spans that reach beyond the load time can change: each place's open one, and later
    ones if an old load is added afterwards.  They alone are written again.
    """
    batch = enriched.select("place_id", PRICE, F.lit(loaded_at).alias("valid_from"))
    later = history.read().where(F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(loaded_at))).drop("valid_to")
    others = later.where(F.col("valid_from") != F.lit(loaded_at)).join(batch.select("place_id"), "place_id", "left_semi")
    history.upsert(with_spans(others.select(*batch.columns).unionByName(batch)), ["place_id", "valid_from"])


def enriched_place_history(spark: SparkSession, data_dir: str, loaded_at: datetime = NEW_LOAD,
                           history_location: str | None = None) -> DataFrame:
    """Every load of every place's price with its time span, the enrichment of now included.

    A new history starts with the loads that the warehouse table holds; of several rows of
    a place in one load the largest price counts.
    """
    history = FileTable(spark, history_location or scratch_path(spark, "price-history"), HISTORY_SCHEMA)
    if not history.exists():
        earlier = (read_table(spark, data_dir, "warehouse_place_price").where(F.col("place_id").isNotNull())
                   .groupBy("place_id", F.col("loaded_at").alias("valid_from")).agg(F.max(PRICE).alias(PRICE)))
        history.replace(with_spans(earlier))
    add_load(history, enrich_places(read_table(spark, data_dir, "place"), read_table(spark, data_dir, "hotel")), loaded_at)
    return history.read()
