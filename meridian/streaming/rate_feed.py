"""The rate feed as a stream: latest prices, merges into hotel, dedup, lateness, rejects.

The feed (``hotel_rate_update``) arrives in delivery order; observations can
be up to days late and some rows are delivered twice.  Every job here reads
it with ``readStream`` and keeps its progress and state in a checkpoint
folder, so a stopped job resumes where it left off:

* per-key state (latest observation per hotel, seen update ids) lives in
  Spark's state store and is restored from the checkpoint;
* sinks are either Spark's exactly-once file sink or versioned tables
  written from ``foreachBatch`` with idempotent keyed merges or
  batch-id-tokened appends, so a replayed micro-batch changes nothing.

Results are stated after the whole feed is read, whatever the arrival
order: the latest observation is the largest (observed_at, update_id), not
the last to arrive.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.prices import parse_price_text
from meridian.operators.rollup import exact_median
from meridian.plans.enrichment import enrichment_stages, load_batch, refreshed_prices
from meridian.plans.pricing import near_pairs_sql
from meridian.session import cut_lineage, scratch_path
from meridian.sources import fs
from meridian.sources.files import FileTable
from meridian.sources.tables import (HOTEL_SCHEMA, RATE_UPDATE_SCHEMA, WAREHOUSE_SCHEMA, read_table,
                                     table_path)

LATEST_SCHEMA = "hotel_id bigint, update_id bigint, price double, observed_at timestamp"
MEDIANS_SCHEMA = "place_id bigint, representative_nightly_price double"
HOURLY_SCHEMA = ("window_start timestamp, channel string, n_updates bigint, n_hotels bigint, "
                 "median_price double")


def read_feed(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rate feed as a streaming DataFrame with its declared schema."""
    reader = spark.readStream.schema(RATE_UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, "hotel_rate_update")
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for that file name.
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


# -- operators (work on streaming and static DataFrames alike) -----------------

def latest_by_hotel(feed: DataFrame) -> DataFrame:
    """Per non-NULL hotel id, the observation with the largest (observed_at, update_id)."""
    obs = F.struct(F.col("observed_at"), F.col("update_id"), parse_price_text("price_text").alias("price"))
    return (feed.where(F.col("hotel_id").isNotNull())
            .groupBy("hotel_id").agg(F.max(obs).alias("_u"))
            .select("hotel_id", "_u.update_id", "_u.price", "_u.observed_at"))


def merge_latest(hotel: DataFrame, latest: DataFrame) -> DataFrame:
    """The hotel table with every updated hotel's rows replaced by one current row.

    That row takes place, name and rating from the hotel's latest row, the
    price of its latest observation and that observation's time.  Feed
    hotels absent from ``hotel`` add nothing.
    """
    # One pass: each hotel's rows meet its observation once, and the latest of them takes it.
    known = latest.select("hotel_id", F.lit(True).alias("_observed"), F.col("price").alias("_price"),
                          F.col("observed_at").alias("_at"))
    newest = F.row_number().over(Window.partitionBy("hotel_id").orderBy(F.col("updated_at").desc()))
    rows = hotel.join(known, "hotel_id", "left").withColumn("_rank", newest)
    merged = {"nightly_price": "_price", "updated_at": "_at"}
    return rows.where(F.col("_observed").isNull() | (F.col("_rank") == 1)).select(*(
        F.when(F.col("_observed"), F.col(merged[c])).otherwise(F.col(c)).alias(c) if c in merged else F.col(c)
        for c in hotel.columns))


def late_updates(feed: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Updates received more than ``threshold_seconds`` after they were observed."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("observed_at")
    return (feed.where(delay_us > threshold_seconds * 1_000_000)
            .select("update_id", "hotel_id", "observed_at", "received_at",
                    F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds")))


def reject_reasons(feed: DataFrame, hotel: DataFrame) -> DataFrame:
    """Updates that cannot be applied, with their reasons sorted."""
    known = hotel.select("hotel_id").where(F.col("hotel_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    checked = feed.join(known, "hotel_id", "left")
    text = F.trim(F.col("price_text"))
    missing = F.col("price_text").isNull() | (text == "")
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(F.col("hotel_id").isNull(), F.lit("null_hotel")),
        F.when(F.col("hotel_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_hotel")),
        F.when(missing, F.lit("missing_price")),
        F.when(~missing & parse_price_text("price_text").isNull(), F.lit("bad_price")))))
    return (checked.select("update_id", "hotel_id", "price_text", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def hourly_activity(updates: DataFrame) -> DataFrame:
    """Per observation hour and channel: updates, hotels and median parsed price.

    ``updates`` must already hold each update id once.
    """
    return (updates.groupBy(F.window("observed_at", "1 hour").start.alias("window_start"), "channel")
            .agg(F.count(F.lit(1)).alias("n_updates"),
                 F.count_distinct("hotel_id").alias("n_hotels"),
                 exact_median(parse_price_text("price_text").alias("p")).alias("median_price")))


# -- streaming jobs -------------------------------------------------------------

def run_stream(writer, checkpoint: str, available_now: bool = True):
    """Start a stream; with ``available_now`` run it until everything that has arrived is processed."""
    writer = writer.option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def start_latest_prices(feed: DataFrame, latest: FileTable, checkpoint: str,
                        hotel: DataFrame | None = None, merged: FileTable | None = None,
                        on_merged=None, available_now: bool = True):
    """Keep the latest observation per hotel, and optionally the merged hotel table.

    The aggregation's state holds one row per hotel; each micro-batch emits
    the hotels it changed, which are upserted into ``latest`` by hotel id
    (replaying a batch replaces the same rows).  With ``hotel`` and
    ``merged``, the same hotels are brought up to date in the merged hotel
    table, and ``on_merged`` is called with it and the places of those hotels.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)  # read several times, but its stateful step runs once
        if batch.isEmpty():
            return
        batch = batch.select("hotel_id", "update_id", "price", "observed_at")
        latest.upsert(batch, ["hotel_id"])
        if hotel is not None and merged is not None:
            updated = hotel.join(batch.select("hotel_id"), "hotel_id", "left_semi").select(*hotel.columns)
            if merged.exists():
                updated = cut_lineage(updated)
                merged.upsert(merge_latest(updated, batch), ["hotel_id"])
            else:  # the first batch writes the whole table, once
                merged.replace(merge_latest(hotel, batch))
            if on_merged is not None:
                on_merged(merged.read(), updated.where(F.col("place_id").isNotNull()).select("place_id").distinct())

    writer = latest_by_hotel(feed).writeStream.outputMode("update").foreachBatch(apply)
    return run_stream(writer, checkpoint, available_now)


def start_dedup(feed: DataFrame, location: str, checkpoint: str, available_now: bool = True):
    """Write each update id once to a Parquet folder; seen ids are kept in state."""
    writer = feed.dropDuplicates(["update_id"]).writeStream.format("parquet").option("path", location)
    return run_stream(writer, checkpoint, available_now)


def start_late_updates(feed: DataFrame, location: str, checkpoint: str, threshold_seconds: int = 3600,
                       available_now: bool = True):
    writer = (late_updates(feed.dropDuplicates(["update_id"]), threshold_seconds)
              .writeStream.format("parquet").option("path", location))
    return run_stream(writer, checkpoint, available_now)


def start_rejects(feed: DataFrame, hotel: DataFrame, location: str, checkpoint: str,
                  available_now: bool = True):
    """Write rejected updates with their reasons to a quarantine folder."""
    writer = (reject_reasons(feed.dropDuplicates(["update_id"]), hotel)
              .writeStream.format("parquet").option("path", location))
    return run_stream(writer, checkpoint, available_now)


def start_hourly(feed: DataFrame, updates: FileTable, hourly: FileTable, checkpoint: str,
                 available_now: bool = True):
    """Deduplicate the feed and keep the hourly report current.

    Each micro-batch appends its new updates, then recomputes only the (hour, channel)
    cells it touched and upserts them, so late rows land in the hour they were observed.
    Appends are tokened by checkpoint and batch, so a replayed batch is not added twice;
    a stream that starts afresh on an existing table adds only updates the table lacks.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def apply(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("observed_at", "1 hour").start
        batch = cut_lineage(batch)  # read several times, but its stateful step runs once
        first, last = batch.agg(F.min(hour), F.max(hour) + F.expr("INTERVAL 1 HOUR")).first()
        if first is None:
            return
        span = (F.col("observed_at") >= F.lit(first)) & (F.col("observed_at") < F.lit(last))
        known = updates.read_or_empty().where(span).select("update_id")
        updates.append(batch.select(*RATE_UPDATE_SCHEMA.fieldNames()).join(known, "update_id", "left_anti"),
                       token=f"{stream}-batch{batch_id}")
        touched = batch.select(hour.alias("window_start"), "channel").distinct()
        cells = hourly_activity(updates.read().where(span)).join(touched, ["window_start", "channel"], "left_semi")
        hourly.upsert(cells, ["window_start", "channel"])

    writer = feed.dropDuplicates(["update_id"]).writeStream.foreachBatch(apply)
    return run_stream(writer, checkpoint, available_now)


# -- jobs of (session, data folder), run to the end of the feed ------------------

def hotel_rate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observed price per hotel after reading the whole feed."""
    latest = FileTable(spark, scratch_path(spark, "rate-latest"), LATEST_SCHEMA)
    start_latest_prices(read_feed(spark, data_dir), latest, scratch_path(spark, "rate-latest-checkpoint"))
    return latest.read_or_empty().select("hotel_id", "update_id", "price", "observed_at")


def hotel_rate_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel table with each updated hotel carrying its latest observed price."""
    hotel = read_table(spark, data_dir, "hotel")
    latest = FileTable(spark, scratch_path(spark, "rate-latest"))
    merged = FileTable(spark, scratch_path(spark, "hotel-merged"), HOTEL_SCHEMA)
    start_latest_prices(read_feed(spark, data_dir), latest, scratch_path(spark, "rate-merge-checkpoint"),
                        hotel=hotel, merged=merged)
    return merged.read() if merged.exists() else hotel


def rate_update_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each update id of the feed once."""
    location = scratch_path(spark, "rate-dedup")
    start_dedup(read_feed(spark, data_dir), location, scratch_path(spark, "rate-dedup-checkpoint"))
    return spark.read.schema(RATE_UPDATE_SCHEMA).parquet(location)


def late_rate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates received more than an hour after observation."""
    location = scratch_path(spark, "rate-late")
    start_late_updates(read_feed(spark, data_dir), location, scratch_path(spark, "rate-late-checkpoint"))
    return spark.read.schema(
        "update_id bigint, hotel_id bigint, observed_at timestamp, received_at timestamp, "
        "delay_seconds bigint").parquet(location)


def rate_update_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined updates: no hotel, unknown hotel, or no usable price."""
    location = scratch_path(spark, "rate-rejects")
    start_rejects(read_feed(spark, data_dir), read_table(spark, data_dir, "hotel"), location,
                  scratch_path(spark, "rate-rejects-checkpoint"))
    return spark.read.schema(
        "update_id bigint, hotel_id bigint, price_text string, reasons array<string>").parquet(location)


def rate_updates_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly feed activity per channel by observation time."""
    updates = FileTable(spark, scratch_path(spark, "rate-updates"), RATE_UPDATE_SCHEMA)
    hourly = FileTable(spark, scratch_path(spark, "rate-hourly"), HOURLY_SCHEMA)
    start_hourly(read_feed(spark, data_dir), updates, hourly, scratch_path(spark, "rate-hourly-checkpoint"))
    return hourly.read_or_empty().select("window_start", "channel", "n_updates", "n_hotels", "median_price")


def enriched_place_continuous(spark: SparkSession, data_dir: str,
                              warehouse_location: str | None = None,
                              state_location: str | None = None) -> DataFrame:
    """Representative prices kept current while the feed streams in.

    The first load enriches all places.  After every micro-batch only the
    prices that its hotels can reach are computed again and upserted into the
    warehouse table keyed on place_id.  ``state_location`` holds the stream's
    checkpoint and its tables; a call with the same locations resumes where a
    stopped one left off.  Returns the current price of every place, as published.
    """
    place = read_table(spark, data_dir, "place")
    hotel = read_table(spark, data_dir, "hotel")
    state = (state_location or scratch_path(spark, "continuous")).rstrip("/")
    latest = FileTable(spark, f"{state}/latest", LATEST_SCHEMA)
    merged = FileTable(spark, f"{state}/hotel", HOTEL_SCHEMA)
    medians = FileTable(spark, f"{state}/medians", MEDIANS_SCHEMA)
    warehouse = FileTable(spark, warehouse_location or scratch_path(spark, "warehouse"), WAREHOUSE_SCHEMA)

    def publish_all(current_hotel: DataFrame) -> None:
        stages = enrichment_stages(place, current_hotel)
        load_batch(stages.enriched, warehouse)
        medians.replace(stages.medians)

    def publish(current_hotel: DataFrame, changed_places: DataFrame) -> None:
        if not medians.exists():
            return publish_all(current_hotel)
        fresh, prices = refreshed_prices(place, current_hotel, medians.read(), changed_places)
        load_batch(prices, warehouse)
        medians.upsert(fresh, ["place_id"])  # last, so that a replayed batch finds the same changes

    start_latest_prices(read_feed(spark, data_dir), latest, f"{state}/checkpoint",
                        hotel=hotel, merged=merged, on_merged=publish)
    if not medians.exists():
        publish_all(hotel)
    return warehouse.read().join(medians.read().select("place_id"), "place_id", "left_semi").drop("loaded_at")


# -- SQL statements of the expected results, over the whole feed as a table ---------------------------------

# The feed with its parsed price.
PARSED_FEED_SQL = r"""
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(price_text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 THEN CAST(trim(price_text) AS DOUBLE) END AS price
  FROM hotel_rate_update)"""

# The latest observation of every hotel id in the feed.
LATEST_SQL = f"""{PARSED_FEED_SQL},
latest AS (
  SELECT hotel_id, update_id, price, observed_at FROM parsed WHERE hotel_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY observed_at DESC, update_id DESC) = 1)"""

# The hotel table after merging the latest observations.
MERGED_HOTEL_SQL = f"""{LATEST_SQL},
merged_hotel AS (
  SELECT * FROM hotel WHERE hotel_id NOT IN (SELECT hotel_id FROM latest)
  UNION ALL
  SELECT h.hotel_id, h.place_id, l.price AS nightly_price, h.hotel_name, h.star_rating,
         l.observed_at AS updated_at
  FROM (SELECT * FROM hotel QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY updated_at DESC) = 1) h
  JOIN latest l USING (hotel_id))"""

HOTEL_RATE_LATEST_SQL = f"WITH {LATEST_SQL} SELECT * FROM latest"

HOTEL_RATE_UPSERT_STREAM_SQL = f"WITH {MERGED_HOTEL_SQL} SELECT * FROM merged_hotel"

RATE_UPDATE_DEDUP_SQL = "SELECT DISTINCT ON (update_id) * FROM hotel_rate_update"

LATE_RATE_UPDATES_SQL = """
SELECT DISTINCT update_id, hotel_id, observed_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM hotel_rate_update
WHERE epoch_us(received_at) - epoch_us(observed_at) > CAST(3600 AS BIGINT) * 1000000"""

RATE_UPDATES_HOURLY_SQL = f"""
WITH {PARSED_FEED_SQL},
once AS (SELECT DISTINCT ON (update_id) * FROM parsed)
SELECT date_trunc('hour', observed_at) AS window_start, channel, count(*) AS n_updates,
       count(DISTINCT hotel_id) AS n_hotels, median(price) AS median_price
FROM once GROUP BY 1, 2"""

RATE_UPDATE_REJECTS_SQL = f"""
WITH {PARSED_FEED_SQL},
once AS (SELECT DISTINCT ON (update_id) * FROM parsed),
r AS (
  SELECT update_id, hotel_id, price_text, list_sort(list_filter([
      CASE WHEN hotel_id IS NULL THEN 'null_hotel' END,
      CASE WHEN hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT hotel_id FROM hotel) THEN 'unknown_hotel' END,
      CASE WHEN price_text IS NULL OR trim(price_text) = '' THEN 'missing_price' END,
      CASE WHEN NOT (price_text IS NULL OR trim(price_text) = '') AND price IS NULL THEN 'bad_price' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM once)
SELECT * FROM r WHERE len(reasons) > 0"""

ENRICHED_PLACE_CONTINUOUS_SQL = f"""
WITH {MERGED_HOTEL_SQL}, {near_pairs_sql("merged_hotel")}
SELECT place_id, price AS representative_nightly_price FROM enriched"""
