"""Warehouse jobs: what an upsert keeps, the appended batch, duplicate keys,
deduplication, the price diff against the new batch, loads by region, and the
partitioned export.

Functions of (session, data folder) return DataFrames; the functions taking a
``FileTable`` rewrite that table atomically.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.paths import path_ids
from meridian.operators import warehouse as wh
from meridian.plans.enrichment import enrich_places, load_batch
from meridian.plans.pricing import NEAR_PAIRS_SQL
from meridian.session import cut_lineage, scratch_path
from meridian.sources.files import FileTable
from meridian.sources.tables import read_table

PRICE = "representative_nightly_price"

UPSERT_SURVIVORS_SQL = f"""
WITH {NEAR_PAIRS_SQL}
SELECT place_id, representative_nightly_price, loaded_at FROM warehouse_place_price
WHERE place_id IS NULL OR place_id NOT IN (SELECT place_id FROM enriched)"""

WAREHOUSE_DUPLICATE_KEYS_SQL = """
SELECT place_id, count(*) AS n_rows,
       count(DISTINCT representative_nightly_price)
         + max(CASE WHEN representative_nightly_price IS NULL THEN 1 ELSE 0 END) AS n_prices,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM warehouse_place_price WHERE place_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

# The latest load of every key, ties to the larger price with NULL lowest.
WAREHOUSE_DEDUP_SQL = """
SELECT place_id, representative_nightly_price, loaded_at FROM warehouse_place_price
WHERE place_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place_id
                           ORDER BY loaded_at DESC, representative_nightly_price DESC NULLS LAST) = 1"""

WAREHOUSE_PRICE_DIFF_SQL = f"""
WITH {NEAR_PAIRS_SQL},
old AS ({WAREHOUSE_DEDUP_SQL})
SELECT coalesce(o.place_id, e.place_id) AS place_id, o.representative_nightly_price AS old_price,
       e.price AS new_price,
       CASE WHEN o.place_id IS NULL THEN 'new' WHEN e.place_id IS NULL THEN 'removed'
            WHEN o.representative_nightly_price IS NOT DISTINCT FROM e.price THEN 'same'
            ELSE 'changed' END AS change_type
FROM old o FULL JOIN enriched e ON o.place_id = e.place_id"""

ENRICHED_PLACE_PARTITIONED_EXPORT_SQL = f"""
WITH {NEAR_PAIRS_SQL},
roots AS (SELECT place_id, min(a[1]) AS root_id FROM ids GROUP BY 1)
SELECT e.place_id, e.price AS representative_nightly_price, r.root_id
FROM enriched e LEFT JOIN roots r USING (place_id)"""


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_places(read_table(spark, data_dir, "place"), read_table(spark, data_dir, "hotel"))


def upsert_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows an upsert of the enriched batch keeps."""
    target = read_table(spark, data_dir, "warehouse_place_price")
    return wh.upsert_survivors(target, _enriched(spark, data_dir), ["place_id"])


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving warehouse rows plus the enriched batch stamped with one later load time."""
    target = read_table(spark, data_dir, "warehouse_place_price")
    batch = wh.stamp(_enriched(spark, data_dir), wh.batch_load_time(target))
    return wh.append_rows(wh.upsert_survivors(target, batch, ["place_id"]), batch)


def warehouse_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys loaded more than once, with their distinct prices and load span."""
    return wh.duplicate_keys(read_table(spark, data_dir, "warehouse_place_price"))


def warehouse_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key of the warehouse table: its latest load."""
    return wh.latest_per_key(read_table(spark, data_dir, "warehouse_place_price"))


def warehouse_price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed, unchanged and removed places between the warehouse and the new batch."""
    return wh.price_diff(warehouse_latest(spark, data_dir), _enriched(spark, data_dir))


def dedup_table(table: FileTable) -> str:
    """Rewrite a warehouse table with one row per key, keeping the latest load."""
    return table.replace(wh.latest_per_key(table.read()))


def root_ids(place: DataFrame) -> DataFrame:
    """Per place id, the first path token over its rows (the smallest if they disagree)."""
    return (place.select("place_id", F.try_element_at(path_ids("navigation_path"), F.lit(1)).alias("root"))
            .where(F.col("place_id").isNotNull())
            .groupBy("place_id").agg(F.min("root").alias("root_id")))


def load_regions(table: FileTable, enriched: DataFrame, place: DataFrame, at_once: int = 8) -> list[str]:
    """Load the prices of every top-level region as an upsert of its own, several at the same time.

    Places without a region are a load of their own.  Readers see each load whole or not at
    all, and none undoes another.  A load that fails leaves nothing; the others are finished
    before its error is raised.  Returns the versions published.
    """
    rows = cut_lineage(enriched.join(root_ids(place), "place_id", "left").select("place_id", PRICE, "root_id"))
    regions = [r["root_id"] for r in rows.select("root_id").distinct().collect()]  # top-level places only

    def load(region) -> str:
        part = rows.where(F.col("root_id").eqNullSafe(F.lit(region).cast("bigint"))).drop("root_id")
        return load_batch(part, table)

    with ThreadPoolExecutor(at_once) as pool:
        loads = [pool.submit(load, region) for region in regions]
    return [each.result() for each in loads]


def export_by_root(spark: SparkSession, data_dir: str, location: str) -> FileTable:
    """Write the enriched prices split into one folder per top-level ancestor.

    Each export is a new version of the table at ``location``; readers switch
    to it only once it is complete, so a rerun replaces the export as a whole.
    """
    place = read_table(spark, data_dir, "place")
    enriched = enrich_places(place, read_table(spark, data_dir, "hotel"))
    rows = enriched.join(root_ids(place), "place_id", "left").select("place_id", PRICE, "root_id")
    table = FileTable(spark, location)
    # Range-partitioning on (root, place) keeps each task to a few root folders
    # while a root holding many places still spreads over several tasks.
    table.replace(rows.repartitionByRange("root_id", "place_id"), partition_by=["root_id"])
    return table


def enriched_place_partitioned_export(spark: SparkSession, data_dir: str,
                                      location: str | None = None) -> DataFrame:
    """The export read back from its files, by default written under the checkpoint folder."""
    table = export_by_root(spark, data_dir, location or scratch_path(spark, "export"))
    back = table.read()
    return back.select("place_id", PRICE, F.col("root_id").cast("bigint").alias("root_id"))
