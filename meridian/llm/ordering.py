"""Positions of rows in the sorted order of their group, found without gathering a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import cut_lineage

# Spark numbers the rows of a partition in the low bits of a row id, and partitions above them.
_ROW_BITS = 33


def with_positions(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``position`` (from 0, ascending by ``order``) and ``size`` (rows of the group).

    Rows are sorted into ranges over all groups at once, so a group of any size is spread
    over tasks.  Only row counts per range and group are added up to find where each range
    starts.  Nulls come first.  Rows that are equal in every ordering column are numbered in
    the order they came in, so they too may lie in several ranges.
    """
    keys = [group, *order, "_came"]
    came = cut_lineage(rows).withColumn("_came", F.monotonically_increasing_id())
    # Row ids repeat exactly on stored partitions, also when a lost task runs again.
    numbered = cut_lineage(came.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_came")).withColumn(
        "_row", F.monotonically_increasing_id())
    part = F.shiftright("_row", _ROW_BITS)
    pieces = numbered.groupBy(F.col(group).alias("_of"), part.alias("_part")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("_of")
    starts = pieces.select(
        "_of", "_part", (F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("size"))
    same = (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_of"))
    return numbered.join(starts, same).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("position"), "size")
