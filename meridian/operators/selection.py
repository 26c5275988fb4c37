"""Exact medians of groups with any number of distinct values, in bounded memory.

Spark's ``percentile`` keeps a map of all distinct values of a group in one task.  Here the
values of all groups are sorted into ranges instead.  Counts per range tell in which range the
middle of a group lies, and only that range is searched for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import cut_lineage


def median_by_ranges(counts: DataFrame, group: str, value: str, n: str) -> DataFrame:
    """(group, median) of values that each count ``n`` times.

    ``counts`` has one row per group and distinct value; nulls in ``value`` are not allowed.
    An even number of values has the mean of the two middle ones as its median.
    """
    placed = cut_lineage(counts.select(group, value, n).repartitionByRange(group, value)).withColumn(
        "_range", F.spark_partition_id())
    whole = Window.partitionBy(group)
    ranges = (placed.groupBy(group, "_range").agg(F.sum(n).alias("_rows"))
              .select(group, "_range", "_rows", F.sum("_rows").over(whole).alias("_total"),
                      (F.sum("_rows").over(whole.orderBy("_range")) - F.col("_rows")).alias("_before")))
    lower, upper = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = (ranges.where((F.col("_before") < upper) & (lower <= F.col("_before") + F.col("_rows")))
              .select(F.col(group).alias("_of"), F.col("_range").alias("_at"), "_before", lower.alias("_lower"), upper.alias("_upper")))
    searched = placed.join(middle, F.col(group).eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_at")))
    through = F.col("_before") + F.sum(n).over(Window.partitionBy(group, "_range").orderBy(value))
    holds = lambda rank: ((F.col("_through") - F.col(n) < rank) & (rank <= F.col("_through"))).cast("int")
    found = searched.withColumn("_through", through).withColumn("_times", holds(F.col("_lower")) + holds(F.col("_upper")))
    return (found.where("_times > 0").groupBy(group)
            .agg((F.sum(F.col(value) * F.col("_times")) / 2).alias("median")))
