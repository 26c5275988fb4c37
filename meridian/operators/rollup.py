"""Subtree rollups: hotel facts aggregated at every node of the hierarchy.

Every rollup joins hotel facts to the ancestor closure on ``place_id`` and
groups by the ancestor.  Where the aggregate allows it, facts are first
reduced per place (for medians: per place and distinct price, with a count),
so the join and the shuffle carry one row per distinct value instead of one
per hotel, and a place holding a large share of all hotels collapses in the
map-side partial aggregation.

Exact medians and quantiles use Spark's ``percentile`` with a frequency
column: it is exact, averages the two middle values of an even count, and
holds one entry per distinct price of a group, never one per hotel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from meridian.functions.prices import sentinel_to_null, to_double
from meridian.operators.selection import median_by_ranges
from meridian.session import cut_lineage

PRICE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Distinct values of one group that a task may hold.
MOST_VALUES = 1_000_000


def _ancestors(closure: DataFrame) -> DataFrame:
    return closure.select(F.col("parent_place_id").alias("place_id")).distinct()


def _mapped(hotel: DataFrame) -> DataFrame:
    """Hotel rows with a place, prices coerced to double whatever their numeric type."""
    price_type = hotel.schema["nightly_price"].dataType
    if isinstance(price_type, DoubleType):
        return hotel.where(F.col("place_id").isNotNull())
    return (hotel.where(F.col("place_id").isNotNull())
            .withColumn("nightly_price", to_double("nightly_price", price_type)))


def price_counts(hotel: DataFrame, key: str = "place_id", price: str = "nightly_price") -> DataFrame:
    """(key, price, n): how many rows carry each distinct non-NULL price."""
    return (_mapped(hotel).where(F.col(key).isNotNull() & F.col(price).isNotNull())
            .groupBy(key, price).agg(F.count(F.lit(1)).alias("n")))


def exact_median(value: str, weight: str | None = None):
    """Exact median aggregate; with ``weight``, each value counts that many times."""
    return F.percentile(value, 0.5, F.col(weight)) if weight else F.percentile(value, 0.5)


def grouped_median(hotel: DataFrame, most_values: int = MOST_VALUES) -> DataFrame:
    """Median and number of non-NULL prices of the hotels mapped to each place.

    Places with more than ``most_values`` distinct prices are searched range by range, so
    no task holds all of them at once.
    """
    plain = lambda rows: rows.groupBy("place_id").agg(
        exact_median("nightly_price").alias("median_price"), F.count("nightly_price").alias("n_prices"))
    counts = price_counts(hotel)
    large = counts.groupBy("place_id").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") > most_values)
    if large.isEmpty():
        return plain(_mapped(hotel))
    large = cut_lineage(large.select("place_id"))
    many = cut_lineage(counts.join(large, "place_id", "left_semi"))
    searched = median_by_ranges(many, "place_id", "nightly_price", "n").withColumnRenamed("median", "median_price")
    return (plain(_mapped(hotel).join(large, "place_id", "left_anti"))
            .unionByName(searched.join(many.groupBy("place_id").agg(F.sum("n").alias("n_prices")), "place_id")))


def _rolled_price_counts(closure: DataFrame, hotel: DataFrame) -> DataFrame:
    """(parent_place_id, nightly_price, n) over each subtree's raw prices."""
    return _rolled_counts(closure, price_counts(hotel))


def _rolled_counts(closure: DataFrame, counts: DataFrame) -> DataFrame:
    return closure.join(counts, "place_id").select("parent_place_id", "nightly_price", "n")


def subtree_median(closure: DataFrame, hotel: DataFrame, null_sentinel: float | None = None) -> DataFrame:
    """Exact median of all hotel prices at or below each ancestor; NULL if none.

    ``null_sentinel`` reproduces loads that encoded "no price" as a number
    (-1): medians equal to it become NULL too.  By default a true median of
    -1 is kept.
    """
    out = subtree_median_of_counts(closure, price_counts(hotel))
    if null_sentinel is not None:
        out = out.withColumn("representative_nightly_price",
                             sentinel_to_null("representative_nightly_price", null_sentinel))
    return out


def subtree_median_of_counts(closure: DataFrame, counts: DataFrame) -> DataFrame:
    """``subtree_median`` of hotels given as ``price_counts``."""
    medians = (_rolled_counts(closure, counts)
               .groupBy("parent_place_id")
               .agg(exact_median("nightly_price", "n").alias("representative_nightly_price"))
               .withColumnRenamed("parent_place_id", "place_id"))
    return _ancestors(closure).join(medians, "place_id", "left")


def subtree_price_quantiles(closure: DataFrame, hotel: DataFrame,
                            quantiles=PRICE_QUANTILES) -> DataFrame:
    """Exact, linearly interpolated price quantiles per subtree."""
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    q = (_rolled_price_counts(closure, hotel)
         .groupBy("parent_place_id")
         .agg(F.percentile("nightly_price", F.array(*[F.lit(x) for x in quantiles]),
                           F.col("n")).alias("_q"))
         .withColumnRenamed("parent_place_id", "place_id"))
    return (_ancestors(closure).join(q, "place_id", "left")
            .select("place_id", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def subtree_price_summary(closure: DataFrame, hotel: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean of the prices in each subtree."""
    per_place = (_mapped(hotel).where(F.col("nightly_price").isNotNull())
                 .groupBy("place_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("nightly_price").alias("lo"),
                      F.max("nightly_price").alias("hi"), F.sum("nightly_price").alias("total")))
    rolled = (closure.join(per_place, "place_id")
              .groupBy("parent_place_id")
              .agg(F.sum("n").alias("n_prices"), F.min("lo").alias("min_price"),
                   F.max("hi").alias("max_price"), F.sum("total").alias("_total"))
              .withColumnRenamed("parent_place_id", "place_id"))
    return (_ancestors(closure).join(rolled, "place_id", "left")
            .select("place_id",
                    F.coalesce("n_prices", F.lit(0)).cast("bigint").alias("n_prices"),
                    "min_price", "max_price",
                    (F.col("_total") / F.col("n_prices")).alias("mean_price")))


def subtree_hotel_counts(closure: DataFrame, hotel: DataFrame) -> DataFrame:
    """Hotel rows, distinct hotels and priced rows at or below each ancestor.

    A hotel with one place is counted there and only the count moves up the tree.  The few
    hotels whose rows name several places are expanded over all their ancestors, where
    their ids must be told apart.
    """
    mapped = _mapped(hotel)
    places = (mapped.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id")
              .agg(F.min("place_id").alias("place_id"), F.max("place_id").alias("_last")))
    settled = (places.where(F.col("place_id") == F.col("_last"))
               .groupBy("place_id").agg(F.count(F.lit(1)).alias("settled")))
    per_place = (mapped.groupBy("place_id")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count("nightly_price").alias("priced"))
                 .join(settled, "place_id", "left"))
    rows = (closure.join(per_place, "place_id")
            .groupBy("parent_place_id")
            .agg(F.sum("rows").alias("n_hotel_rows"), F.sum("priced").alias("n_priced_rows"),
                 F.sum("settled").alias("_settled")))
    moved = (mapped.join(places.where(F.col("place_id") != F.col("_last")).select("hotel_id"), "hotel_id", "left_semi")
             .select("place_id", "hotel_id").distinct()
             .join(closure, "place_id")
             .select("parent_place_id", "hotel_id").distinct()
             .groupBy("parent_place_id").agg(F.count(F.lit(1)).alias("_moved")))
    counts = rows.join(moved, "parent_place_id", "left").withColumnRenamed("parent_place_id", "place_id")
    hotels = F.coalesce("_settled", F.lit(0)) + F.coalesce("_moved", F.lit(0))
    return (_ancestors(closure).join(counts, "place_id", "left")
            .select("place_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for c, n in (
                (F.col("n_hotel_rows"), "n_hotel_rows"), (hotels, "n_hotels"), (F.col("n_priced_rows"), "n_priced_rows"))]))


def subtree_median_approx(closure: DataFrame, hotel: DataFrame, size: int = 800) -> DataFrame:
    """Approximate median per subtree, from one quantile sketch per place merged up the tree.

    The result is a price of the subtree.  ``size`` bounds each sketch and sets its
    accuracy: at 800 the rank error stays below half a percent.
    """
    per_place = (_mapped(hotel).where(F.col("nightly_price").isNotNull()).groupBy("place_id")
                 .agg(F.kll_sketch_agg_double("nightly_price", size).alias("prices"),
                      F.count(F.lit(1)).alias("n_prices")))
    merged = (closure.join(per_place, "place_id").groupBy("parent_place_id")
              .agg(F.kll_merge_agg_double("prices", size).alias("prices"), F.sum("n_prices").alias("n_prices"))
              .select(F.col("parent_place_id").alias("place_id"), "n_prices",
                      F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("approx_median")))
    return (_ancestors(closure).join(merged, "place_id", "left")
            .select("place_id", "approx_median",
                    F.coalesce("n_prices", F.lit(0)).cast("bigint").alias("n_prices")))


def subtree_distinct_hotels_approx(closure: DataFrame, hotel: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct hotel ids per subtree, from one sketch per place merged up the tree.

    A sketch lists few ids one by one and only turns to estimating as they grow, so small
    subtrees are counted exactly.  With 2^14 registers the standard error is below 1%.
    """
    per_place = (_mapped(hotel).where(F.col("hotel_id").isNotNull()).groupBy("place_id")
                 .agg(F.hll_sketch_agg("hotel_id", precision).alias("hotels")))
    merged = (closure.join(per_place, "place_id").groupBy("parent_place_id")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("hotels")).alias("approx_hotels"))
              .withColumnRenamed("parent_place_id", "place_id"))
    return (_ancestors(closure).join(merged, "place_id", "left")
            .select("place_id", F.coalesce("approx_hotels", F.lit(0)).cast("bigint").alias("approx_hotels")))


def closure_hotels(closure: DataFrame, hotel: DataFrame) -> DataFrame:
    """Every hotel row attached to every ancestor of its place; empty pairs kept.

    Written as an inner join plus the pairs without hotels, rather than a left
    outer join, so adaptive execution may split a place that holds a large
    share of hotels across tasks.
    """
    hotels = _mapped(hotel).select("place_id", "hotel_id", "nightly_price")
    matched = closure.join(hotels, "place_id")
    empty = (closure.join(hotels.select("place_id").distinct(), "place_id", "left_anti")
             .select("parent_place_id", "place_id",
                     F.lit(None).cast("bigint").alias("hotel_id"),
                     F.lit(None).cast("double").alias("nightly_price")))
    return matched.select("parent_place_id", "place_id", "hotel_id", "nightly_price").unionByName(empty)
