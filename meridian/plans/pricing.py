"""Price jobs: subtree rollups, the neighbour fill and its audits, and reports.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables (brute force where the job uses a grid);
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.prices import parse_price_text
from meridian.functions.prices import sentinel_to_null as null_marker
from meridian.operators import impute, rollup
from meridian.operators.hierarchy import ancestor_closure as closure_of
from meridian.plans.enrichment import enrichment_stages
from meridian.plans.hierarchy import PLACE_PREFIX_SQL
from meridian.plans.sqlgeo import haversine_sql
from meridian.sources.tables import read_table

PRICE = "representative_nightly_price"

def rolled_sql(hotel: str = "hotel") -> str:
    """Closure pairs and subtree medians (``rolled``) of every ancestor id, over a hotel relation."""
    return f"""{PLACE_PREFIX_SQL},
closure AS (SELECT DISTINCT place_id, unnest(p) AS parent_place_id FROM prefixes),
rolled AS (
  SELECT c.parent_place_id AS place_id, median(h.nightly_price) AS price
  FROM closure c LEFT JOIN {hotel} h ON h.place_id = c.place_id GROUP BY 1)"""


def near_pairs_sql(hotel: str = "hotel") -> str:
    """Located medians, every (recipient row, donor row) pair, 10 km neighbour medians (``near``)
    and the enriched prices (``enriched``)."""
    return f"""{rolled_sql(hotel)},
located AS (SELECT r.place_id, r.price, pl.latitude, pl.longitude FROM rolled r JOIN place pl USING (place_id)),
pairs AS (
  SELECT u.place_id AS unfilled_place_id, d.place_id AS donor_place_id, d.price AS donor_price,
         {haversine_sql('u.latitude', 'u.longitude', 'd.latitude', 'd.longitude')} AS distance_km
  FROM located u JOIN located d ON u.price IS NULL AND d.price IS NOT NULL
  WHERE u.latitude IS NOT NULL AND u.longitude IS NOT NULL
    AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL),
near AS (SELECT unfilled_place_id AS place_id, median(donor_price) AS price
         FROM pairs WHERE distance_km <= 10 GROUP BY 1),
enriched AS (SELECT place_id, coalesce(rolled.price, near.price) AS price
             FROM rolled LEFT JOIN near USING (place_id))"""


ROLLED_SQL = rolled_sql()

NEAR_PAIRS_SQL = near_pairs_sql()

SUBTREE_MEDIAN_SQL = f"WITH {ROLLED_SQL} SELECT place_id, price AS representative_nightly_price FROM rolled"

ENRICHED_PLACE_SQL = f"WITH {NEAR_PAIRS_SQL} SELECT place_id, price AS representative_nightly_price FROM enriched"

GROUPED_MEDIAN_SQL = """
SELECT place_id, median(nightly_price) AS median_price, count(nightly_price) AS n_prices
FROM hotel WHERE place_id IS NOT NULL GROUP BY 1"""

CLOSURE_HOTELS_LEFT_JOIN_SQL = f"""
WITH {ROLLED_SQL}
SELECT c.parent_place_id, c.place_id, h.hotel_id, h.nightly_price
FROM closure c LEFT JOIN hotel h ON h.place_id = c.place_id"""

PRICE_TO_DOUBLE_SQL = r"""
SELECT update_id, price_text,
       CASE WHEN regexp_full_match(trim(price_text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(trim(price_text) AS DOUBLE) END AS price
FROM hotel_rate_update"""

SENTINEL_TO_NULL_SQL = """
SELECT hotel_id, place_id, CASE WHEN nightly_price = -1 THEN NULL ELSE nightly_price END AS nightly_price
FROM hotel"""

SUBTREE_HOTEL_COUNTS_SQL = f"""
WITH {ROLLED_SQL}
SELECT c.parent_place_id AS place_id, count(h.place_id) AS n_hotel_rows,
       count(DISTINCT h.hotel_id) AS n_hotels, count(h.nightly_price) AS n_priced_rows
FROM closure c LEFT JOIN hotel h ON h.place_id = c.place_id GROUP BY 1"""

SUBTREE_PRICE_QUANTILES_SQL = f"""
WITH {ROLLED_SQL},
q AS (SELECT c.parent_place_id AS place_id,
             quantile_cont(h.nightly_price, [0.1, 0.25, 0.5, 0.75, 0.9]) AS q
      FROM closure c LEFT JOIN hotel h ON h.place_id = c.place_id GROUP BY 1)
SELECT place_id, q[1] AS p10, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p90 FROM q"""

SUBTREE_PRICE_SUMMARY_SQL = f"""
WITH {ROLLED_SQL}
SELECT c.parent_place_id AS place_id, count(h.nightly_price) AS n_prices,
       min(h.nightly_price) AS min_price, max(h.nightly_price) AS max_price,
       avg(h.nightly_price) AS mean_price
FROM closure c LEFT JOIN hotel h ON h.place_id = c.place_id GROUP BY 1"""

NEIGHBOUR_MEDIAN_SQL = f"""
WITH {NEAR_PAIRS_SQL}
SELECT place_id AS unfilled_place_id, price AS unfilled_representative_nightly_price FROM near"""

RADIUS_JOIN_SQL = f"""
WITH {NEAR_PAIRS_SQL}
SELECT unfilled_place_id, donor_place_id, donor_price, distance_km FROM pairs WHERE distance_km <= 10"""

ATTACH_COORDINATES_SQL = f"""
WITH {ROLLED_SQL}
SELECT r.place_id, r.price AS representative_nightly_price, pl.latitude, pl.longitude
FROM rolled r JOIN place pl USING (place_id)"""

SPLIT_PRICED_SQL = f"""
WITH {ROLLED_SQL}
SELECT r.place_id, r.price AS representative_nightly_price, pl.latitude, pl.longitude,
       r.price IS NOT NULL AS is_donor
FROM rolled r JOIN place pl USING (place_id)"""

FALLBACK_FILL_SQL = ENRICHED_PLACE_SQL

COALESCE_PRICE_SQL = f"""
WITH {NEAR_PAIRS_SQL}
SELECT place_id, rolled.price AS subtree_price, near.price AS neighbour_price,
       coalesce(rolled.price, near.price) AS representative_nightly_price
FROM rolled LEFT JOIN near USING (place_id)"""

NEAREST_PRICED_PLACE_SQL = f"""
WITH {NEAR_PAIRS_SQL},
by_id AS (SELECT unfilled_place_id, donor_place_id, min(distance_km) AS d, any_value(donor_price) AS p
          FROM pairs WHERE distance_km <= 10 GROUP BY 1, 2)
SELECT unfilled_place_id AS place_id, arg_min(donor_place_id, (d, donor_place_id)) AS nearest_place_id,
       arg_min(p, (d, donor_place_id)) AS nearest_price, min(d) AS distance_km
FROM by_id GROUP BY 1"""

NEIGHBOUR_MEDIAN_RADIUS_SWEEP_SQL = f"""
WITH {NEAR_PAIRS_SQL},
radii AS (SELECT unnest([5.0, 10.0, 25.0]) AS radius_km)
SELECT unfilled_place_id, radius_km, median(donor_price) AS neighbour_price, count(*) AS n_pairs
FROM pairs JOIN radii ON distance_km <= radius_km
GROUP BY 1, 2"""

PRICE_COVERAGE_REPORT_SQL = f"""
WITH {NEAR_PAIRS_SQL},
audit AS (SELECT rolled.price AS s, near.price AS n FROM rolled LEFT JOIN near USING (place_id))
SELECT count(*) AS n_places, count(s) AS n_subtree,
       count(*) FILTER (WHERE s IS NULL AND n IS NOT NULL) AS n_neighbour,
       count(*) FILTER (WHERE s IS NULL AND n IS NULL) AS n_unpriced,
       CASE WHEN count(*) > 0 THEN count(s) / count(*) END AS subtree_share,
       CASE WHEN count(*) > 0 THEN count(coalesce(s, n)) / count(*) END AS final_share
FROM audit"""

MEDIAN_PRICE_BY_PLACE_TYPE_SQL = f"""
WITH {NEAR_PAIRS_SQL},
typed AS (SELECT DISTINCT place_id, place_type FROM place)
SELECT t.place_type, count(*) AS n_places, count(e.price) AS n_priced, median(e.price) AS median_price
FROM typed t LEFT JOIN enriched e USING (place_id) GROUP BY 1"""

COUNTRY_TOP_CITIES_SQL = f"""
WITH {NEAR_PAIRS_SQL},
countries AS (SELECT DISTINCT place_id FROM place WHERE place_type = 'country'),
cities AS (SELECT DISTINCT place_id FROM place WHERE place_type = 'city'),
ranked AS (
  SELECT c.parent_place_id AS country_id, c.place_id AS city_id, e.price,
         row_number() OVER (PARTITION BY c.parent_place_id ORDER BY e.price DESC, c.place_id) AS rank
  FROM closure c
  JOIN countries k ON k.place_id = c.parent_place_id
  JOIN cities t ON t.place_id = c.place_id
  JOIN enriched e ON e.place_id = c.place_id
  WHERE e.price IS NOT NULL)
SELECT country_id, CAST(rank AS INTEGER) AS rank, city_id, price AS representative_nightly_price
FROM ranked WHERE rank <= 10"""

ANCESTOR_PRICE_FILL_SQL = f"""
WITH {NEAR_PAIRS_SQL},
depth AS (SELECT place_id, count(*) AS d FROM closure GROUP BY 1),
candidates AS (
  SELECT c.place_id, arg_min(e.price, (-coalesce(dp.d, 0), c.parent_place_id)) AS price
  FROM closure c JOIN enriched e ON e.place_id = c.parent_place_id
  LEFT JOIN depth dp ON dp.place_id = c.parent_place_id
  WHERE c.parent_place_id <> c.place_id AND e.price IS NOT NULL
  GROUP BY 1)
SELECT e.place_id, coalesce(e.price, k.price) AS representative_nightly_price,
       CASE WHEN r.price IS NOT NULL THEN 'subtree' WHEN e.price IS NOT NULL THEN 'neighbour'
            WHEN k.price IS NOT NULL THEN 'ancestor' END AS source
FROM enriched e JOIN rolled r USING (place_id) LEFT JOIN candidates k USING (place_id)"""


def _stages(spark: SparkSession, data_dir: str, radius_km: float = impute.DEFAULT_RADIUS_KM):
    place = read_table(spark, data_dir, "place")
    hotel = read_table(spark, data_dir, "hotel")
    return enrichment_stages(place, hotel, radius_km)


def _closure_and_hotel(spark: SparkSession, data_dir: str):
    return closure_of(read_table(spark, data_dir, "place")), read_table(spark, data_dir, "hotel")


def enriched_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representative nightly price of every place: subtree median, else 10 km neighbour median."""
    return _stages(spark, data_dir).enriched


def subtree_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median hotel price at or below every node."""
    return _stages(spark, data_dir).medians


def grouped_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price of the hotels mapped directly to each place."""
    return rollup.grouped_median(read_table(spark, data_dir, "hotel"))


def closure_hotels_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel row under every ancestor of its place; ancestors without hotels kept."""
    return rollup.closure_hotels(*_closure_and_hotel(spark, data_dir))


def price_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate feed's price text as a number, NULL when it is not one."""
    feed = read_table(spark, data_dir, "hotel_rate_update")
    return feed.select("update_id", "price_text", parse_price_text("price_text").alias("price"))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel prices with the legacy -1 marker turned into NULL."""
    hotel = read_table(spark, data_dir, "hotel")
    return hotel.select("hotel_id", "place_id", null_marker("nightly_price").alias("nightly_price"))


def subtree_hotel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel rows, distinct hotels and priced rows per subtree."""
    return rollup.subtree_hotel_counts(*_closure_and_hotel(spark, data_dir))


def subtree_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p10, p25, p50, p75 and p90 of hotel prices per subtree."""
    return rollup.subtree_price_quantiles(*_closure_and_hotel(spark, data_dir))


def subtree_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean hotel price per subtree."""
    return rollup.subtree_price_summary(*_closure_and_hotel(spark, data_dir))


def subtree_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per subtree with a bounded rank error."""
    return rollup.subtree_median_approx(*_closure_and_hotel(spark, data_dir))


def subtree_distinct_hotels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hotels per subtree."""
    return rollup.subtree_distinct_hotels_approx(*_closure_and_hotel(spark, data_dir))


def neighbour_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price of priced places within 10 km of each unpriced place."""
    return _stages(spark, data_dir).neighbours


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (unpriced row, priced row) pair within 10 km, with the distance."""
    return impute.donor_pairs(_stages(spark, data_dir).located)


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtree medians with the coordinates of every place row of their id."""
    return _stages(spark, data_dir).located


def split_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located medians marked as donors or recipients."""
    return impute.split_priced(_stages(spark, data_dir).located)


def fallback_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtree medians completed with neighbour medians."""
    return _stages(spark, data_dir).enriched


def coalesce_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtree price, neighbour price and the chosen price, per place."""
    return _stages(spark, data_dir).audit()


def nearest_priced_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest priced place within 10 km of each unpriced place."""
    return impute.nearest_priced(_stages(spark, data_dir).located)


def neighbour_median_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour medians at 5, 10 and 25 km side by side."""
    return impute.radius_sweep(_stages(spark, data_dir).located, (5.0, 10.0, 25.0))


def iterative_neighbour_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour fill repeated, filled places donating, until a pass fills nothing."""
    stages = _stages(spark, data_dir)
    return impute.iterative_fill(stages.medians, stages.located)


def ancestor_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places still unpriced get their deepest priced ancestor's price."""
    stages = _stages(spark, data_dir)
    return impute.ancestor_fill(stages.enriched, stages.medians, stages.closure)


def price_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: places priced by subtree, by the neighbour fill, and unpriced."""
    audit = _stages(spark, data_dir).audit()
    counts = audit.agg(
        F.count(F.lit(1)).alias("n_places"),
        F.count("subtree_price").alias("n_subtree"),
        F.count(F.when(F.col("subtree_price").isNull() & F.col("neighbour_price").isNotNull(), 1))
        .alias("n_neighbour"),
        F.count(F.when(F.col(PRICE).isNull(), 1)).alias("n_unpriced"))
    share = lambda num: F.when(F.col("n_places") > 0, num / F.col("n_places"))
    return counts.select("n_places", "n_subtree", "n_neighbour", "n_unpriced",
                         share(F.col("n_subtree")).alias("subtree_share"),
                         share(F.col("n_subtree") + F.col("n_neighbour")).alias("final_share"))


def median_price_by_place_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median representative price per place type."""
    place = read_table(spark, data_dir, "place")
    enriched = enrichment_stages(place, read_table(spark, data_dir, "hotel")).enriched
    typed = place.select("place_id", "place_type").distinct()
    return (typed.join(enriched, "place_id", "left").groupBy("place_type")
            .agg(F.count(F.lit(1)).alias("n_places"), F.count(PRICE).alias("n_priced"),
                 rollup.exact_median(PRICE).alias("median_price")))


def country_top_cities(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most expensive cities of every country, ranked."""
    place = read_table(spark, data_dir, "place")
    stages = enrichment_stages(place, read_table(spark, data_dir, "hotel"))
    of_type = lambda t: place.where(F.col("place_type") == t).select("place_id").distinct()
    priced = stages.enriched.where(F.col(PRICE).isNotNull())
    pairs = (stages.closure
             .join(of_type("city"), "place_id", "left_semi")
             .join(of_type("country").withColumnRenamed("place_id", "parent_place_id"),
                   "parent_place_id", "left_semi")
             .join(priced, "place_id"))
    order = Window.partitionBy("parent_place_id").orderBy(F.col(PRICE).desc(), F.col("place_id"))
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("parent_place_id").alias("country_id"), F.col("rank").cast("int"),
                    F.col("place_id").alias("city_id"), PRICE))


def _model(spark: SparkSession, data_dir: str):
    from meridian.operators.model import predict_prices
    place = read_table(spark, data_dir, "place")
    stages = enrichment_stages(place, read_table(spark, data_dir, "hotel"))
    labels = stages.medians.select("place_id", F.col(PRICE).alias("label"))
    return predict_prices(place, labels)


def place_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price predicted for every place from its type, category, group and location."""
    return _model(spark, data_dir)[0]


def place_price_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the price model beside the per-type median baseline."""
    return _model(spark, data_dir)[1]
