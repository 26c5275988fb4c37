"""Mixing document sources to target weights.

Every source is given a share of the total size by its weight, and supplies documents in
hash-random order until its budget is met exactly; a source too small for its budget
repeats whole epochs first.  Sizes are words.

The order inside a source is that of a hash of doc_id.  Prefix sums are distributed: sizes
are summed per hash range, the few hundred range sums of a source give the range in which
its budget ends, and only that range is sorted to find the document where the source is
cut.  Every document then compares itself with its source's cut, so no source, however
large, is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.texts import read_corpus_table
from meridian.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
# The hash order of a source is cut into this many equal ranges (a power of two).
HASH_RANGES = 1024
_ORDER_BITS = 63
MOST_SENT = 50_000


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def hash_order(doc_id: Column) -> Column:
    """A document's place in the random order of its source, the same in every run."""
    return F.xxhash64(F.lit("mix"), doc_id).bitwiseAND(F.lit((1 << _ORDER_BITS) - 1))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Target size of every source: (source, source_size, target).

    ``sizes`` has one row per source with its ``source_size``.  Sources in code-point
    order, null last, take the weights in turn.  Together the targets equal the total
    size.  None exceeds ``most_epochs`` times its source; what is cut off there is shared
    out again by weight until no source is above its limit.  That settles at one level at
    which each source gets ``level * weight`` or its limit, whichever is less.  With
    sources ordered by limit per weight, all before some source are full, and it and the
    rest share what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    limited = sizes.select("source", "source_size", (F.col("source_size") * most_epochs).alias("limit"),
                           F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    levels = limited.withColumn("level", (F.sum("source_size").over(everyone) - full) / sharing)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everyone)
    return levels.select("source", "source_size",
                         F.least(level * F.col("weight"), F.col("limit")).cast("double").alias("target"))


def source_cuts(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS,
                ranges: int = HASH_RANGES) -> DataFrame:
    """What the mix takes of each source, from rows of (doc_id, source, size).

    Returns per source: source_size, target, ``epochs`` (passes over the whole source), and
    for the unfinished pass after them the document at which it ends, ``cut`` (hash order,
    id and size), with ``room``, the words still taken of it.  ``cut`` is null for a source
    without words.
    """
    width = _ORDER_BITS - (ranges.bit_length() - 1)
    order = hash_order(F.col("doc_id"))
    keyed = sized.select("source", "size", order.alias("order"), "doc_id", F.shiftright(order, width).alias("range"))
    per_range = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(per_range.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, most_epochs)
    budget = F.round("target").cast("bigint")
    passes = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0)))
    passes = passes.withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    # The range in which the rest of the budget ends, and what the ranges before it hold.
    through = F.sum("range_size").over(Window.partitionBy("source").orderBy("range"))
    ending = (per_range.withColumn("held", through - F.col("range_size"))
              .join(passes.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
              .where((F.col("held") <= F.col("rest")) & (F.col("rest") < F.col("held") + F.col("range_size")))
              .select("of", F.col("range").alias("last"), "held", "rest"))
    # Sort that range only.  Rows alike in order, id and size are one step of the sum.
    steps = (keyed.join(ending, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last")))
             .groupBy("of", "order", "doc_id", "size", "held", "rest").agg(F.count(F.lit(1)).alias("rows")))
    step = F.col("size") * F.col("rows")
    before = F.col("held") + F.sum(step).over(Window.partitionBy("of").orderBy("order", "doc_id", "size")) - step
    cuts = (steps.withColumn("before", before)
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + step))
            .select("of", F.struct("order", F.col("doc_id").alias("id"), "size").alias("cut"),
                    F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("room")))
    return (passes.drop("rest").join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))


def with_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Give every row its source's cut.

    Up to ``MOST_SENT`` sources their cuts are sent to all tasks, so the rows stay where they
    are; beyond that both sides are shuffled, and adaptive execution splits large sources.
    """
    cuts = cut_lineage(cuts.withColumnRenamed("source", "of"))
    if cuts.count() <= MOST_SENT:
        cuts = F.broadcast(cuts)
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))


def place_of(size: Column) -> Column:
    """A document's place in its source, comparable with the source's cut."""
    return F.struct(hash_order(F.col("doc_id")).alias("order"), F.col("doc_id").alias("id"), size.alias("size"))


def last_pass(size: Column) -> Column:
    """Words taken of a document, beyond whole epochs, by the cut of its source."""
    place = place_of(size)
    return (F.when(place < F.col("cut"), size).when(place.eqNullSafe(F.col("cut")), F.col("room"))
            .otherwise(F.lit(0)).cast("bigint"))


def mix_report(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """How much of every document the mix takes.

    Returns one row per input row: doc_id, size, source_size, target (of the document's
    source) and taken (words, repeats counted).  A source's taken words add up to its
    target, but for rounding.  Null texts have size 0 and a null source is a source of its
    own.  Rows with the same doc_id are taken alike.  An empty table gives an empty result.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return (with_cuts(sized, source_cuts(sized, weights, most_epochs))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + last_pass(F.col("size"))).alias("taken")))


def first_words(text: Column, number: Column) -> Column:
    """A text up to the end of its n-th word, white space unchanged."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), number.cast("int")), "")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document comes once per epoch of its source, and once more if it lies before the
    source's cut.  The document at the cut comes with its first words only, so that the
    budget is met exactly.  Documents without words take up no budget; they come as often
    as the others beside them, and once if their whole source has no words.  Other columns are passed on unchanged.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id", "source",
                         word_count(F.col("text")).alias("words"))
    joined = with_cuts(packed, source_cuts(sized, weights, most_epochs))
    part = joined.withColumn("part", last_pass(F.col("words")))
    whole = F.col("part") == F.col("words")
    wordless = (F.col("words") == 0) & F.coalesce(place_of(F.col("words")) < F.col("cut"), F.lit(True))
    copies = part.withColumn("copies", F.col("epochs") + F.when((F.col("part") > 0) | wordless, 1).otherwise(0))
    each = copies.select("row", "part", "epochs", whole.alias("whole"), F.explode(
        F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies"))).otherwise(F.array().cast("array<bigint>"))).alias("copy"))
    text = F.when((F.col("copy") > F.col("epochs")) & ~F.col("whole"), first_words(F.col("row.text"), F.col("part"))).otherwise(F.col("row.text"))
    return each.select(*((text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the mix takes of every row of the documents table."""
    return mix_report(read_corpus_table(spark, data_dir, "documents"))
