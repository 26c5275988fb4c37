"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one per hash bit of the text's word shingles, set where more
than half of the hashes have it.  Documents whose fingerprints differ in at most two
bits are linked, and linked documents form a group.

**Search.**  A fingerprint is cut into segments of four bits and embedded as the vector of
its per-segment bit counts.  The Manhattan distance of two such vectors never exceeds the
number of differing bits, so fingerprints within two bits lie within two steps on the
grid of count vectors, and some cell is at most one step from both.  Every distinct
fingerprint is therefore entered in its own cell and the cells one step away, and those
that meet in a cell are compared bit by bit.

A large group of near copies can crowd a cell, and comparing all its pairs would be
quadratic.  The members of crowded cells are entered in a finer grid instead, with
segments of one bit.  There the bound is exact: a cell has 65 members at most, all within
two bits of each other, and they are linked as a chain without forming pairs.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.texts import map_texts, read_corpus_table
from meridian.operators.spatial import connected_components
from meridian.session import cut_lineage

BITS = 64
SHINGLE_WORDS = 3
# Differing bits up to which fingerprints are linked; both grids are laid out for two.
MOST_BITS = 2
SEED = 42
# Shingle hashes whose bits are unpacked at once.
BLOCK = 1 << 15
SEGMENT_BITS = 4
# Fingerprints of a cell that are compared with each other; cells with more are searched on the finer grid.
MOST_IN_CELL = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, as an unsigned number; 0 for a text without words.

    A-Z are lower-cased; shingles are consecutive words joined by a space, repeats
    included; a text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], ">u8")
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        spans = zip(starts[:len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist())
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start:start + BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(len(block), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row, the fingerprint as a signed 64-bit number."""
    def compute(texts: list[bytes]):
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return (found.view(np.int64),)

    return map_texts(docs, {"fingerprint": "bigint"}, compute)


def segment_counts(fingerprint: Column) -> Column:
    """The number of set bits in every four-bit segment, each count in its segment's place."""
    odd, even = F.lit(0x5555555555555555), F.shiftrightunsigned(fingerprint, 1).bitwiseAND(0x5555555555555555)
    single = fingerprint.bitwiseAND(odd)
    pairs = single.bitwiseXOR(even).bitwiseOR(F.shiftleft(single.bitwiseAND(even), 1))
    low = F.lit(0x3333333333333333)
    return pairs.bitwiseAND(low) + F.shiftrightunsigned(pairs, 2).bitwiseAND(low)


def grid_cells(counts: Column) -> Column:
    """The cell of a vector of segment counts and the cells one step away."""
    cells = [counts]
    for place in range(0, BITS, SEGMENT_BITS):
        count = F.shiftrightunsigned(counts, place).bitwiseAND(15)
        cells += [F.when(count < SEGMENT_BITS, counts + (1 << place)), F.when(count > 0, counts - (1 << place))]
    return F.array_compact(F.array(*cells))


def one_bit_cells(fingerprint: Column) -> Column:
    """The same for segments of one bit, whose counts are the fingerprint itself."""
    steps = [F.lit(0)] + [F.lit(-(1 << 63) if bit == 63 else 1 << bit) for bit in range(BITS)]
    return F.transform(F.array(*steps), lambda step: fingerprint.bitwiseXOR(step))


def chained_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (src, dst) between neighbours in the cells of the one-bit grid."""
    entered = distinct.select("fingerprint", F.explode(one_bit_cells(F.col("fingerprint"))).alias("cell"))
    in_cell = Window.partitionBy("cell").orderBy("fingerprint")
    return (entered.select(F.lag("fingerprint").over(in_cell).alias("src"), F.col("fingerprint").alias("dst"))
            .where(F.col("src").isNotNull()))


def linked_fingerprints(distinct: DataFrame, most_in_cell: int = MOST_IN_CELL) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within two bits of each other.

    ``distinct`` has one column ``fingerprint`` without repeats.  Any two fingerprints
    within two bits are joined by a path of links, and every link is within two bits.
    """
    own = F.col("fingerprint")
    entered = distinct.select("fingerprint", F.explode(grid_cells(segment_counts(own))).alias("cell"))
    in_cell = Window.partitionBy("cell").orderBy("fingerprint")
    met = cut_lineage(
        entered.select("fingerprint", "cell", F.row_number().over(in_cell).alias("place"),
                       F.collect_list("fingerprint").over(in_cell.rowsBetween(-most_in_cell, -1)).alias("others"))
        .select("fingerprint", F.when(F.col("place") == most_in_cell + 1, F.col("cell")).alias("crowded"),
                F.filter("others", lambda other: F.bit_count(other.bitwiseXOR(own)) <= MOST_BITS).alias("near"))
        .where((F.size("near") > 0) | F.col("crowded").isNotNull()))
    links = met.select(F.explode("near").alias("src"), own.alias("dst"))
    crowded = met.where("crowded IS NOT NULL").select(F.col("crowded").alias("cell"))
    if crowded.isEmpty():
        return links
    members = entered.join(crowded, "cell", "left_semi").select("fingerprint").distinct()
    return links.unionByName(chained_fingerprints(members))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents chained by fingerprints within two bits of each other.

    Returns (doc_id, fingerprint, component_id) for every row: the fingerprint as 16
    lower-case hex digits, and the smallest doc_id of the group.  Null, empty and blank
    texts have fingerprint zero and are linked like any other.  Repeated rows are
    returned as often as they come in; a null doc_id gets its group's id and never names
    one unless the group has no other.  An empty table gives an empty result.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = cut_lineage(linked_fingerprints(distinct.select("fingerprint")).distinct())
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(links, ends)
    labelled = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = labelled.join(names, "component").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, with all its columns.

    Documents are told apart by doc_id: rows that share one stay or go together, and rows
    without one stay.
    """
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    stays = F.max(F.col("doc_id") == F.col("component_id"))
    dropped = groups.groupBy("doc_id").agg(stays.alias("stays")).where(~F.col("stays"))
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
