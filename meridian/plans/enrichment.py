"""The enrichment job: a representative nightly price for every place.

1. Expand every place's navigation path into (place, ancestor-or-self) pairs.
2. Take the exact median of all hotel prices at or below every ancestor.
3. For places whose subtree has no price, take the median of the priced
   places within a radius (10 km by default).
4. Keep the subtree price where there is one, else the neighbour price, and
   upsert the rows into the warehouse table keyed on ``place_id``, all
   stamped with one load time.

The four steps form one lazy plan; Spark reads each table once per use,
prunes columns at the scan and shuffles on the join and grouping keys.

Run it as::

    python -m meridian.plans.enrichment --source DIR --table PATH [--radius 10] [--append]
    python -m meridian.plans.enrichment --source-jdbc URL --sink-jdbc URL [--sink-table NAME] ...
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.circles import medians_around
from meridian.operators.hierarchy import ancestor_closure
from meridian.operators.impute import (DEFAULT_RADIUS_KM, PRICE, attach_coordinates, fallback_fill,
                                       fill_audit, neighbour_median)
from meridian.operators.rollup import subtree_median
from meridian.session import cut_lineage
from meridian.sources.files import FileTable


@dataclass
class Stages:
    """The intermediate results of one enrichment, for reports and audits."""

    closure: DataFrame
    medians: DataFrame
    located: DataFrame
    neighbours: DataFrame
    enriched: DataFrame

    def audit(self) -> DataFrame:
        return fill_audit(self.medians, self.neighbours)


def enrichment_stages(place: DataFrame, hotel: DataFrame,
                      radius_km: float = DEFAULT_RADIUS_KM, materialize: bool = True) -> Stages:
    """Build every stage of the enrichment.

    The subtree medians (one row per node, small next to the hotel facts) are
    read three times: for donors, for recipients and for the final fill.
    With ``materialize`` they are computed once and checkpointed to the
    shared checkpoint folder, so the hotel join runs once and a lost executor
    never re-runs it.
    """
    closure = ancestor_closure(place)
    medians = subtree_median(closure, hotel)
    if materialize:
        medians = cut_lineage(medians)
    located = attach_coordinates(medians, place)
    neighbours = neighbour_median(located, radius_km)
    return Stages(closure, medians, located, neighbours, fallback_fill(medians, neighbours))


def enrich_places(place: DataFrame, hotel: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """(place_id, representative_nightly_price) for every ancestor id of the hierarchy."""
    return enrichment_stages(place, hotel, radius_km).enriched


def refreshed_prices(place: DataFrame, hotel: DataFrame, medians: DataFrame, changed_places: DataFrame,
                     radius_km: float = DEFAULT_RADIUS_KM) -> tuple[DataFrame, DataFrame]:
    """Subtree medians and representative prices of the places that changed hotel prices can reach.

    A changed hotel price reaches the medians of the places above it, and through a changed
    median the unpriced places within ``radius_km``.  The result equals that of a full run.

    ``medians`` are the subtree medians before the change, ``hotel`` the hotels after it and
    ``changed_places`` the places of the hotels that differ.  Returns two tables of (place_id,
    price): the medians above those places, and the prices of all places whose median changed
    or that have no median and lie within ``radius_km`` of one that changed.
    """
    closure = ancestor_closure(place)
    touched = cut_lineage(closure.join(changed_places, "place_id", "left_semi").select("parent_place_id").distinct())
    fresh = cut_lineage(subtree_median(closure.join(touched, "parent_place_id", "left_semi"), hotel))
    above = touched.withColumnRenamed("parent_place_id", "place_id")
    before = medians.join(above, "place_id", "left_semi").select("place_id", F.col(PRICE).alias("_before"))
    moved = cut_lineage(fresh.join(before, "place_id", "left").where(~F.col("_before").eqNullSafe(F.col(PRICE)))
                        .select("place_id", PRICE))
    current = medians.select("place_id", PRICE).join(above, "place_id", "left_anti").unionByName(fresh)
    located = cut_lineage(attach_coordinates(current, place))
    unpriced = located.where(F.col(PRICE).isNull()).select("place_id", "latitude", "longitude")
    sources = attach_coordinates(moved, place).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).distinct()
    near = medians_around(unpriced.toDF("id", "lat", "lon").withColumn("radius", F.lit(float(radius_km))),
                          sources.withColumn("price", F.lit(0.0)), [radius_km]).select(F.col("id").alias("place_id"))
    concerned = cut_lineage(near.unionByName(moved.select("place_id")).distinct())
    asking = located.join(concerned, "place_id", "left_semi").where(F.col(PRICE).isNull())
    neighbours = neighbour_median(asking.unionByName(located.where(F.col(PRICE).isNotNull())), radius_km)
    return fresh, fallback_fill(current.join(concerned, "place_id", "left_semi"), neighbours)


def load_batch(enriched: DataFrame, table: FileTable, mode: str = "upsert") -> str:
    """Stamp the batch with one load time and upsert or append it into a file table."""
    from meridian.sources.endpoints import FileTableSink
    return FileTableSink(table.spark, table.location).load(enriched, ["place_id"], mode)


def run_job(source, sink, radius_km: float = DEFAULT_RADIUS_KM, mode: str = "upsert"):
    """Read place and hotel from ``source``, enrich, and load the rows into ``sink``.

    ``source`` has ``read(name)`` and ``sink`` has ``load(batch, keys, mode)``
    (see ``meridian.sources.endpoints``).  A non-integer path token fails the
    run before anything is published.
    """
    enriched = enrich_places(source.read("place"), source.read("hotel"), radius_km)
    return sink.load(enriched, ["place_id"], mode)


def run_enrichment(spark: SparkSession, source_dir: str, table_location: str,
                   radius_km: float = DEFAULT_RADIUS_KM, mode: str = "upsert") -> FileTable:
    """The job from a folder of Parquet tables into a versioned file table.

    It is the table's only load while it runs, and first discards what stopped runs left.
    """
    from meridian.sources.endpoints import FileTableSink, ParquetSource
    sink = FileTableSink(spark, table_location)
    sink.table.discard_leftovers()
    run_job(ParquetSource(spark, source_dir), sink, radius_km, mode)
    return sink.table


def _connection(url: str, user: str | None, password_file: str | None):
    from meridian.sources.jdbc import Connection
    password = None
    if password_file:
        with open(password_file, encoding="utf-8") as fh:
            password = fh.read().strip()
    return Connection(url=url, user=user, password=password)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Give every place a representative nightly price and load it.")
    src = parser.add_mutually_exclusive_group(required=True)
    src.add_argument("--source", help="folder holding place.parquet and hotel.parquet")
    src.add_argument("--source-jdbc", help="JDBC URL of the operational database")
    dst = parser.add_mutually_exclusive_group(required=True)
    dst.add_argument("--table", help="location of the versioned warehouse table")
    dst.add_argument("--sink-jdbc", help="JDBC URL of the warehouse database")
    parser.add_argument("--sink-table", default="warehouse_place_price", help="table name for --sink-jdbc")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-file", help="file holding the database password")
    parser.add_argument("--radius", type=float, default=DEFAULT_RADIUS_KM, help="neighbour radius in km")
    parser.add_argument("--append", action="store_true", help="append instead of upserting on place_id")
    args = parser.parse_args(argv)
    from meridian.session import build_session
    from meridian.sources.endpoints import FileTableSink, JdbcSink, JdbcSource, ParquetSource
    spark = build_session()
    source = (ParquetSource(spark, args.source) if args.source else
              JdbcSource(spark, _connection(args.source_jdbc, args.jdbc_user, args.jdbc_password_file)))
    sink = (FileTableSink(spark, args.table) if args.table else
            JdbcSink(_connection(args.sink_jdbc, args.jdbc_user, args.jdbc_password_file), args.sink_table))
    run_job(source, sink, args.radius, "append" if args.append else "upsert")
    print(f"loaded enriched prices into {args.table or args.sink_table}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
