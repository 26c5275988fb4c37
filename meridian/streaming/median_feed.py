"""Subtree medians kept current from the rate feed by price counts.

How many hotels of each place ask which price is kept as a table.  A new price takes its
hotel's old one out of the counts and adds itself; the medians above the hotel's place then
follow from the counts.  No micro-batch reads all hotels.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.hierarchy import ancestor_closure
from meridian.operators.rollup import price_counts, subtree_median_of_counts
from meridian.plans.hierarchy import PLACE_PREFIX_SQL
from meridian.session import cut_lineage, scratch_path
from meridian.sources.files import MOST_LAYERS, FileTable
from meridian.sources.tables import HOTEL_SCHEMA, read_table
from meridian.streaming.rate_feed import MERGED_HOTEL_SQL, latest_by_hotel, merge_latest, read_feed, run_stream

COUNTS_SCHEMA = "place_id bigint, nightly_price double, n bigint"
MEDIANS_SCHEMA = "place_id bigint, representative_nightly_price double"

SUBTREE_MEDIAN_STREAM_SQL = f"""
WITH {MERGED_HOTEL_SQL}, {PLACE_PREFIX_SQL},
closure AS (SELECT DISTINCT place_id, unnest(p) AS parent_place_id FROM prefixes)
SELECT c.parent_place_id AS place_id, median(h.nightly_price) AS representative_nightly_price
FROM closure c LEFT JOIN merged_hotel h USING (place_id) GROUP BY 1"""


def summed(counts: DataFrame) -> DataFrame:
    """One row per place and price that some hotel still asks."""
    return (counts.groupBy("place_id", "nightly_price").agg(F.sum("n").alias("n")).where(F.col("n") != 0))


def start_subtree_medians(feed: DataFrame, place: DataFrame, hotel: DataFrame, hotels: FileTable, counts: FileTable,
                          medians: FileTable, checkpoint: str, available_now: bool = True):
    """Keep ``medians`` equal to ``subtree_median`` of the hotels with their latest observed prices.

    ``hotels`` should have hotel_id as its key, so that a micro-batch reads only the groups of
    its own hotels.  All three tables are filled from ``hotel`` if they are missing.  A replayed
    micro-batch changes nothing: counts are added under its token, and the rest is replaced.
    """
    closure = cut_lineage(ancestor_closure(place))
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    for table, first in ((hotels, lambda: hotel), (counts, lambda: price_counts(hotel)),
                         (medians, lambda: subtree_median_of_counts(closure, summed(counts.read())))):
        if not table.exists():
            table.replace(first())

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)  # read several times, but its stateful step runs once
        if batch.isEmpty():
            return
        ids = batch.select("hotel_id")
        before = cut_lineage(hotels.read_for(ids).join(ids, "hotel_id", "left_semi").select(*hotel.columns))
        after = cut_lineage(merge_latest(before, batch))
        gone, come = (rows.select("place_id", "nightly_price", F.lit(n).cast("bigint").alias("n")) for rows, n in ((before, -1), (after, 1)))
        change = summed(gone.unionByName(come).where(F.col("place_id").isNotNull() & F.col("nightly_price").isNotNull()))
        if len(counts.manifest().layers) >= MOST_LAYERS:
            counts.replace(summed(counts.read()))
        counts.append(change, token=f"{stream}-batch{batch_id}")
        hotels.upsert(after, ["hotel_id"])
        touched = closure.join(before.select("place_id"), "place_id", "left_semi").select("parent_place_id").distinct()
        above = closure.join(touched, "parent_place_id", "left_semi")
        medians.upsert(subtree_median_of_counts(above, summed(counts.read())), ["place_id"])

    return run_stream(latest_by_hotel(feed).writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now)


def subtree_median_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtree medians after the whole feed, each micro-batch applied to the price counts.

    What has arrived is one micro-batch, in however many files: almost any batch reaches the
    large places, whose medians cost the same for few new prices as for many.
    """
    hotels = FileTable(spark, scratch_path(spark, "counted-hotels"), HOTEL_SCHEMA, key="hotel_id")
    counts = FileTable(spark, scratch_path(spark, "price-counts"), COUNTS_SCHEMA)
    medians = FileTable(spark, scratch_path(spark, "streamed-medians"), MEDIANS_SCHEMA)
    start_subtree_medians(read_feed(spark, data_dir), read_table(spark, data_dir, "place"), read_table(spark, data_dir, "hotel"),
                          hotels, counts, medians, scratch_path(spark, "medians-checkpoint"))
    return medians.read()
