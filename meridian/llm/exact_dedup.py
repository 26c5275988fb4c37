"""Exact duplicates: documents whose whole texts are identical.

Three combining steps, each comparing full texts within one digest:

1. every task merges the equal texts it reads (the map side of an aggregation),
2. tasks merge the remaining texts per (digest, salt), so the copies of one text are
   spread over many tasks however many there are,
3. the salts' winners, at most one per salt and text, are merged into one.

Only one text per task and salt is ever moved for a group of copies.  Documents then find
their group by digest; the join carries no texts, and adaptive execution splits a digest
that many documents share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.texts import free_name, read_corpus_table
from meridian.session import cut_lineage

SALTS = 32


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def winning_copies(docs: DataFrame, digest: Callable[[Column], Column] = text_digest,
                   salts: int = SALTS) -> DataFrame:
    """One row per distinct text: (digest, text, keep_id, group_size).

    ``keep_id`` is the largest doc_id of the equal texts and ``group_size`` their number.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    salted = docs.select(digest(text).alias("digest"), text.alias("text"), F.col("doc_id"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
    local = salted.groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return local.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = text_digest,
                     salts: int = SALTS) -> DataFrame:
    """Find the copy that stays for every document.

    Returns one row per input row, dropped ones too: doc_id, keep_id (the largest doc_id
    among equal texts), group_size, kept, and text_sha256 in lower-case hex.  Texts are
    compared unchanged; null counts as empty.  A null doc_id never wins over a number.  Of
    rows that repeat the winning doc_id one is kept.  An empty table gives an empty result.

    Should two different texts ever share a digest, their documents are matched by text.
    """
    winners = winning_copies(docs, digest, salts)
    groups = cut_lineage(winners.groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")))
    text = F.coalesce(F.col("text"), F.lit(""))
    members = docs.select("doc_id", digest(text).alias("digest"), F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    found = members.join(groups.where("texts = 1").drop("texts"), "digest").drop("digest")
    shared = groups.where("texts > 1").select("digest")
    if not shared.isEmpty():
        clashing = docs.select("doc_id", digest(text).alias("digest"), text.alias("text")).join(shared, "digest", "left_semi")
        found = found.unionByName(
            clashing.join(winners, ["digest", "text"])
            .select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"))
    return found.select("doc_id", "keep_id", "group_size", kept_once().alias("kept"), "text_sha256")


def kept_once() -> Column:
    """True for one row per group: the first of those that carry the winning doc_id."""
    repeats = Window.partitionBy("doc_id", "text_sha256").orderBy(F.lit(1))
    return F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    The document with the largest doc_id stays.  Of rows that repeat both doc_id and text
    one stays, whichever comes first.
    """
    digest, of_id, of_text = (free_name(docs, name) for name in ("digest", "of_id", "of_text"))
    rows, stays = free_name(docs, "rows"), free_name(docs, "stays")
    marked = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    found = exact_duplicates(docs).groupBy("doc_id", "text_sha256").agg(
        F.count(F.lit(1)).alias(rows), F.max(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias(stays))
    odd = cut_lineage(found.where(~F.col(stays) | (F.col(rows) > 1)).select(
        F.col("doc_id").alias(of_id), F.col("text_sha256").alias(of_text), stays))
    same_row = (F.col(of_text) == F.col(digest)) & F.col(of_id).eqNullSafe(F.col("doc_id"))
    single = marked.join(odd, same_row, "left_anti")
    if odd.where(stays).isEmpty():
        return single.drop(digest)
    once = marked.join(odd.where(stays), same_row, "left_semi").dropDuplicates(["doc_id", digest])
    return single.unionByName(once).drop(digest)


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the documents table."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
