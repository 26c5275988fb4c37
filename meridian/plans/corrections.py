"""Taking back faulty deliveries of the rate feed.

Hotels return to their latest remaining observation, and only prices that they can reach are
computed again (see ``enrichment.refreshed_prices``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.impute import DEFAULT_RADIUS_KM, PRICE
from meridian.plans.enrichment import enrichment_stages, load_batch, refreshed_prices
from meridian.plans.price_changes import places_of_changed_hotels
from meridian.session import cut_lineage, scratch_path
from meridian.sources.files import FileTable
from meridian.sources.tables import HOTEL_SCHEMA, WAREHOUSE_SCHEMA, read_table
from meridian.streaming.rate_feed import ENRICHED_PLACE_CONTINUOUS_SQL, latest_by_hotel, merge_latest

# The delivery that is taken back by default.
FAULTY_CHANNEL = "bulk_file"
FAULTY_FROM = datetime(2026, 12, 14, tzinfo=timezone.utc)
FAULTY_UNTIL = datetime(2026, 12, 21, tzinfo=timezone.utc)

# The same prices from the feed with and without the faulty delivery.
RATE_DELIVERY_ROLLBACK_SQL = f"""
WITH faulty AS ({ENRICHED_PLACE_CONTINUOUS_SQL}),
restored AS ({ENRICHED_PLACE_CONTINUOUS_SQL.replace("FROM hotel_rate_update)", '''FROM hotel_rate_update
  WHERE NOT (channel = 'bulk_file' AND epoch_us(received_at) >= epoch_us(TIMESTAMP '2026-12-14 00:00:00')
             AND epoch_us(received_at) < epoch_us(TIMESTAMP '2026-12-21 00:00:00')))''')})
SELECT place_id, f.representative_nightly_price AS faulty_price, r.representative_nightly_price AS restored_price
FROM faulty f JOIN restored r USING (place_id)
WHERE f.representative_nightly_price IS DISTINCT FROM r.representative_nightly_price
  AND NOT coalesce(abs(f.representative_nightly_price / r.representative_nightly_price - 1) < 1e-9, false)"""


def take_back(feed: DataFrame, faulty: DataFrame, listed: DataFrame, place: DataFrame, hotels: FileTable,
              warehouse: FileTable, medians: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Undo updates of the feed in the hotel table and the warehouse, as if they had never arrived.

    ``faulty`` are the updates to undo, ``feed`` all others and ``listed`` the hotels as listed
    without any feed.  A hotel gets its latest remaining observation, or its listed rows if
    there is none.  Only hotels of the faulty updates are read again, and only prices that
    they can reach are loaded.  Returns those (place_id, price).
    """
    ids = cut_lineage(faulty.where(F.col("hotel_id").isNotNull()).select("hotel_id").distinct())
    before = cut_lineage(hotels.read_for(ids).join(ids, "hotel_id", "left_semi"))
    after = cut_lineage(merge_latest(listed.join(ids, "hotel_id", "left_semi").select(*listed.columns),
                                     latest_by_hotel(feed.join(ids, "hotel_id", "left_semi"))))
    hotels.upsert(after, ["hotel_id"])
    _, prices = refreshed_prices(place, hotels.read(), medians, places_of_changed_hotels(before, after), radius_km)
    prices = cut_lineage(prices)
    load_batch(prices, warehouse)
    return prices


def rate_delivery_rollback(spark: SparkSession, data_dir: str, channel: str = FAULTY_CHANNEL,
                           since: datetime = FAULTY_FROM, until: datetime = FAULTY_UNTIL) -> DataFrame:
    """Places whose price a faulty delivery of the rate feed changed, with that price and the restored one.

    The delivery is what ``channel`` sent from ``since`` to before ``until``.  The hotel table
    and the warehouse are first brought to where the whole feed left them.
    """
    place, listed, feed = (read_table(spark, data_dir, name) for name in ("place", "hotel", "hotel_rate_update"))
    delivery = F.coalesce((F.col("channel") == channel) & (F.col("received_at") >= F.lit(since))
                          & (F.col("received_at") < F.lit(until)), F.lit(False))
    hotels = FileTable(spark, scratch_path(spark, "hotels"), HOTEL_SCHEMA, key="hotel_id")
    hotels.replace(merge_latest(listed, latest_by_hotel(feed)))
    stages = enrichment_stages(place, hotels.read())
    faulty_prices = cut_lineage(stages.enriched)
    warehouse = FileTable(spark, scratch_path(spark, "warehouse"), WAREHOUSE_SCHEMA)
    load_batch(faulty_prices, warehouse)
    restored = take_back(feed.where(~delivery), feed.where(delivery), listed, place, hotels, warehouse, stages.medians)
    both = faulty_prices.withColumnRenamed(PRICE, "faulty_price").join(
        restored.withColumnRenamed(PRICE, "restored_price"), "place_id")
    alike = F.abs(F.try_divide("faulty_price", "restored_price") - 1) < 1e-9
    return both.where(~F.col("faulty_price").eqNullSafe(F.col("restored_price")) & ~F.coalesce(alike, F.lit(False)))
