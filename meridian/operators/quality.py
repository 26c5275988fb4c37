"""Data quality of the operational tables: validation, current clean rows and anomalies.

Validation never fails the job: every problem becomes a code in an array, so
one pass over the table reports all problems of all rows.  Current rows are
picked with a max-by aggregate per key, which Spark aggregates partially on
the map side and which never collects a key's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.geo import haversine_km
from meridian.functions.paths import path_ids, path_prefix, path_tokens
from meridian.functions.prices import sentinel_to_null
from meridian.operators.rollup import grouped_median

LOWER_LEVEL_TYPES = ("district", "neighborhood", "point_of_interest", "airport")
BLOCKING_PROBLEMS = ("null_path", "bad_token", "self_missing")


def distance_to_parent(place: DataFrame) -> DataFrame:
    """Per place row, the distance to every row of its immediate parent.

    The parent is the token just before the first occurrence of the place's
    own id.  Parents without a place row give no row; a NULL coordinate gives
    a NULL distance.  Carries the child's place_type.
    """
    prefix = path_prefix("place_id", "navigation_path")
    children = (place.select("place_id", "place_type", F.col("latitude").alias("_clat"),
                             F.col("longitude").alias("_clon"), prefix.alias("_p"))
                .where(F.size("_p") >= 2)
                .select("place_id", "place_type", "_clat", "_clon", F.element_at("_p", -2).alias("parent_id")))
    parents = place.select(F.col("place_id").alias("parent_id"), F.col("latitude").alias("_plat"),
                           F.col("longitude").alias("_plon"))
    return (children.join(parents, "parent_id")
            .select("place_id", "parent_id", "place_type",
                    haversine_km("_clat", "_clon", "_plat", "_plon").alias("distance_km")))


def misplaced(place: DataFrame, max_km: float = 50.0, types=LOWER_LEVEL_TYPES) -> DataFrame:
    """Lower-level places lying more than ``max_km`` from a row of their parent."""
    return (distance_to_parent(place)
            .where(F.col("place_type").isin(*types) & (F.col("distance_km") > max_km))
            .select("place_id", "parent_id", "distance_km").distinct())


def path_problems(place: DataFrame) -> DataFrame:
    """Problem codes of every distinct (place_id, updated_at) row version.

    Returns the version's columns plus ``problems``, sorted, possibly empty.
    """
    versions = place.dropDuplicates(["place_id", "updated_at"])
    tokens = path_tokens("navigation_path")
    ints = path_ids("navigation_path", strict=False)
    position = F.array_position(ints, F.col("place_id"))
    before = F.when(position > 0, F.slice(ints, 1, (position - 1).cast("int"))).otherwise(ints)
    staged = versions.select("*", tokens.alias("_tokens"), ints.alias("_ints"),
                             position.alias("_pos"), before.alias("_before"))
    # Ancestors named before the place's own id that have no place row.
    named = (staged.select("place_id", "updated_at", F.explode(F.array_distinct(
        F.filter("_before", lambda x: x.isNotNull()))).alias("_token")))
    known = place.select(F.col("place_id").alias("_token")).where(F.col("_token").isNotNull()).distinct()
    unknown = (named.join(known, "_token", "left_anti").select("place_id", "updated_at").distinct()
               .withColumn("_unknown", F.lit(True)))
    lat, lon = F.col("latitude"), F.col("longitude")
    has_path = F.col("navigation_path").isNotNull()
    codes = [
        F.when(~has_path, F.lit("null_path")),
        F.when(F.exists("_ints", lambda x: x.isNull()), F.lit("bad_token")),
        F.when(has_path & (F.col("_pos") == 0), F.lit("self_missing")),
        F.when(F.size(F.filter("_before", lambda x: x.isNotNull())) >
               F.size(F.array_distinct(F.filter("_before", lambda x: x.isNotNull()))), F.lit("repeated_token")),
        F.when(F.col("_unknown"), F.lit("unknown_ancestor")),
        F.when(lat.isNull() | lon.isNull(), F.lit("null_coordinate")),
        F.when((lat == 0) & (lon == 0), F.lit("zero_coordinate")),
        F.when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range")),
    ]
    checked = staged.join(unknown, ["place_id", "updated_at"], "left")
    return checked.select(*place.columns, F.array_sort(F.array_compact(F.array(*codes))).alias("problems"))


def place_validation(place: DataFrame) -> DataFrame:
    """(place_id, updated_at, problems) for every row version with a problem."""
    return (path_problems(place).where(F.size("problems") > 0)
            .select("place_id", "updated_at", "problems"))


def latest_rows(df: DataFrame, key: str, order: str = "updated_at") -> DataFrame:
    """One row per non-NULL key: the one with the largest ``order`` value."""
    cols = [c for c in df.columns]
    best = (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row")))
    return best.select("_row.*")


def canonical_path(place_id="place_id", path="navigation_path"):
    """'/' + tokens up to and including the first own id, joined by '/', + '/'."""
    tokens = path_tokens(path)
    position = F.array_position(path_ids(path, strict=False), F.col(place_id)).cast("int")
    return F.concat(F.lit("/"), F.array_join(F.slice(tokens, 1, position), "/"), F.lit("/"))


def clean_places(place: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): the current row per place, split on blocking problems.

    Clean rows carry a canonical path; quarantined rows carry their problems.
    """
    current = path_problems(latest_rows(place, "place_id"))
    blocked = F.exists("problems", lambda p: p.isin(*BLOCKING_PROBLEMS))
    clean = (current.where(~blocked)
             .withColumn("navigation_path", canonical_path())
             .select(*place.columns))
    quarantine = current.where(blocked)
    return clean, quarantine


def clean_hotels(hotel: DataFrame, place: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): the current row per hotel, kept when mapped to a known place."""
    current = latest_rows(hotel, "hotel_id")
    known = place.select("place_id").where(F.col("place_id").isNotNull()).distinct()
    kept = current.join(known, "place_id", "left_semi")
    clean = kept.withColumn("nightly_price", sentinel_to_null("nightly_price")).select(*hotel.columns)
    quarantine = current.join(known, "place_id", "left_anti")
    return clean, quarantine


def orphan_hotels(hotel: DataFrame, place: DataFrame) -> DataFrame:
    """Hotel rows with a NULL place id or one naming no place row, with the reason."""
    known = place.select("place_id").where(F.col("place_id").isNotNull()).distinct()
    null_place = hotel.where(F.col("place_id").isNull()).withColumn("reason", F.lit("null_place"))
    unknown = (hotel.where(F.col("place_id").isNotNull()).join(known, "place_id", "left_anti")
               .withColumn("reason", F.lit("unknown_place")))
    return (null_place.unionByName(unknown)
            .select("hotel_id", "place_id", "nightly_price", "reason"))


def duplicate_place_ids(place: DataFrame) -> DataFrame:
    """Place ids with two or more rows, their versions and the widest shift between rows.

    The shift is taken over the distinct coordinate pairs of an id only, so
    its cost depends on how many different positions an id was given, not on
    how many copies of a row exist.
    """
    counts = (place.where(F.col("place_id").isNotNull()).groupBy("place_id")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("updated_at").alias("n_versions"),
                   F.count(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), 1))
                   .alias("_located"))
              .where(F.col("n_rows") >= 2))
    spots = (place.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .join(counts.where(F.col("_located") >= 2).select("place_id"), "place_id", "left_semi")
             .select("place_id", "latitude", "longitude").distinct())
    a, b = spots.alias("a"), spots.alias("b")
    shift = (a.join(b, "place_id")
             .where(F.struct("a.latitude", "a.longitude") <= F.struct("b.latitude", "b.longitude"))
             .groupBy("place_id")
             .agg(F.max(haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude"))
                  .alias("max_shift_km")))
    return (counts.join(shift, "place_id", "left")
            .select("place_id", "n_rows", F.col("n_versions").cast("bigint"),
                    F.when(F.col("_located") >= 2, F.col("max_shift_km")).alias("max_shift_km")))


def hotel_price_outliers(hotel: DataFrame, ratio: float = 10.0) -> DataFrame:
    """Hotel rows whose price is non-positive or a factor ``ratio`` off their place's median."""
    medians = grouped_median(hotel).select("place_id", F.col("median_price").alias("place_median"))
    priced = hotel.where(F.col("nightly_price").isNotNull() & F.col("place_id").isNotNull())
    p, m = F.col("nightly_price"), F.col("place_median")
    reason = (F.when(p <= 0, F.lit("non_positive"))
              .when(p > m * ratio, F.lit("too_high"))
              .when((m > 0) & (p < m / ratio), F.lit("too_low")))
    return (priced.join(medians, "place_id")
            .select("hotel_id", "place_id", "nightly_price", "place_median", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
