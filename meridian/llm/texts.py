"""Whole-text processing in Arrow batches, and a per-worker table of distinct words.

Texts travel to Python as UTF-8 bytes.  ``bytes.split()`` cuts at exactly the six
ASCII white-space characters, so the words are those of the pattern
``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from meridian.session import share_package
from meridian.sources.tables import table_path

SPARK_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType(),
               "boolean": BooleanType(), "int": IntegerType(), "binary": BinaryType()}
ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(),
               "boolean": pa.bool_(), "int": pa.int32(), "binary": pa.binary()}

# Text bytes handed to Python code at once; one longer text still goes as a whole.
SLICE_BYTES = 4 << 20
# Longer words are evaluated each time they occur, so that texts without spaces fill no memory.
LONGEST_KEPT = 64
# Characters of the longest text that models are fitted on, which bounds what training gathers.
LONGEST_SAMPLED = 30_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (documents, labels, conversations) of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def slices(batch: pa.RecordBatch, text_column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``SLICE_BYTES`` of text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0)
    part = np.cumsum(np.asarray(sizes), dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


def map_texts(docs: DataFrame, columns: dict[str, str], compute: Callable[[list[bytes]], Sequence[Iterable]],
              keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Compute columns from every whole text, in slices of bounded size.

    ``columns`` names the new columns with their Spark types; ``compute`` gets a list of
    texts as UTF-8 bytes, null as the empty text, and returns one sequence per column.
    Returns the ``keep`` columns and the new ones, one row per input row.
    """
    share_package(docs.sparkSession)
    kept = docs.select(*(F.col(f"`{name}`") for name in keep)).schema
    schema = StructType([*kept, *(StructField(name, SPARK_TYPES[kind]) for name, kind in columns.items())])
    kinds = [ARROW_TYPES[kind] for kind in columns.values()]
    wanted = docs.select(*(F.col(f"`{name}`") for name in dict.fromkeys([*keep, text])))
    places, text_place = range(len(keep)), wanted.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = pc.fill_null(part.column(text_place).cast(pa.binary()), b"").to_pylist()
                found = [pa.array(values, kind) for values, kind in zip(compute(texts), kinds)]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in places), *found], schema.names)

    return wanted.mapInArrow(run, schema)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text, modulo ``folds``, is ``fold``; a null id is in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int], folds: int,
                    held_out: int, longest: int = LONGEST_SAMPLED) -> tuple[list[bytes], np.ndarray]:
    """A bounded sample of labelled texts, and their labels.

    Takes at most ``most[value]`` rows of each label value, in the order of a hash of
    doc_id, from outside the held-out fold, and only texts of up to ``longest`` characters.
    Some chosen rows may have no text in ``docs``.
    """
    usable = (labels.where(~in_fold("doc_id", folds, held_out)).select("doc_id", F.col(label).alias("label"))
              .where(F.col("doc_id").isNotNull()).distinct())
    order = F.xxhash64("doc_id")
    chosen = None
    for value, number in most.items():
        some = usable.where(F.col("label") == value).orderBy(order, "doc_id").limit(number)
        chosen = some if chosen is None else chosen.unionByName(some)
    return _fetch(docs, chosen, longest)


def _fetch(docs: DataFrame, chosen: DataFrame, longest: int) -> tuple[list[bytes], np.ndarray]:
    rows = (docs.select("doc_id", "text").where(F.length("text") <= longest).join(chosen, "doc_id")
            .select(F.xxhash64("doc_id").alias("order"), F.col("text").cast("binary").alias("text"), "label").toArrow())
    rows = rows.sort_by([("order", "ascending"), ("text", "ascending")])
    return rows.column("text").to_pylist(), np.asarray(rows.column("label"))


def sampled_texts(docs: DataFrame, pattern: str, number: int, longest: int = LONGEST_SAMPLED) -> list[bytes]:
    """At most about ``number`` texts that contain a pattern, in the order of a hash of doc_id."""
    chosen = (docs.where(F.col("text").rlike(pattern) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(number).withColumn("label", F.lit(0)))
    return _fetch(docs, chosen, longest)[0]


class KnownValues(dict):
    """A dictionary that computes a missing value from its key and stays bounded.

    After ``limit`` new keys the present ones become the old generation; of the old one
    only keys still in use are kept.  Forgotten values are computed again, and so are those
    of keys over ``LONGEST_KEPT``.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.old: dict = {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= LONGEST_KEPT:
            self[key] = value
        return value

    def age(self) -> None:
        """Start a new generation if this one is full."""
        if len(self) > self.limit:
            self.old = dict(self)
            self.clear()


class WordTable(dict):
    """Numbers distinct words, and keeps what ``evaluate`` computed for each.

    ``evaluate`` takes a list of words and returns an array with one row each.  Words
    repeat heavily, so a worker evaluates a word once and then looks its row up.  Memory
    is bounded in the way of ``KnownValues``; results do not depend on the limit.
    """

    def __init__(self, evaluate: Callable[[list[bytes]], np.ndarray], limit: int = 400_000):
        super().__init__()
        self.evaluate, self.limit = evaluate, limit
        self.fresh: list[bytes] = []
        self.long: list[bytes] = []
        self.numbered = 0
        self.old: dict[bytes, int] = {}
        self.values = self.old_values = None

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.numbered
        self.numbered += 1
        self.fresh.append(word)
        if len(word) > LONGEST_KEPT:
            self.long.append(word)
        return number

    def __reduce__(self):
        return WordTable, (self.evaluate, self.limit)

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """The evaluated values of the words, one row each."""
        numbers = self.number(words)
        return self.values[numbers]

    def number(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the words, equal for equal words; valid until the next call."""
        for word in self.long:
            del self[word]
        self.long = []
        if self.numbered > self.limit:
            self.old, self.old_values, self.values = dict(self), self.values, None
            self.clear()
            self.numbered = 0
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.fresh or self.values is None:
            more = self._evaluate_fresh()
            self.values = more if self.values is None else np.concatenate([self.values, more])
            self.fresh = []
        return numbers

    def _evaluate_fresh(self) -> np.ndarray:
        before = np.fromiter((self.old.get(w, -1) for w in self.fresh), np.int64, len(self.fresh))
        unknown = np.flatnonzero(before < 0)
        computed = self.evaluate([self.fresh[i] for i in unknown])
        out = np.empty((len(self.fresh), *computed.shape[1:]), computed.dtype)
        out[unknown] = computed
        if len(unknown) < len(out):
            known = before >= 0
            out[known] = self.old_values[before[known]]
        return out


def split_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All words of all texts in order, and the number of words of each text."""
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = text.split()
        counts[i] = len(own)
        words += own
    return words, counts


def per_text(reduce: np.ufunc, values: np.ndarray, counts: np.ndarray, empty: float = 0.0) -> np.ndarray:
    """Reduce consecutive runs of rows, one run per text; texts without rows get ``empty``."""
    out = np.full((len(counts), *values.shape[1:]), empty, np.float64)
    full = np.flatnonzero(counts)
    if len(full):
        starts = np.cumsum(counts)[full] - counts[full]
        out[full] = reduce.reduceat(values, starts, axis=0)
    return out


def padded(words: list[bytes], longest: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words as zero-padded byte matrices, grouped by length: (positions, matrix) pairs.

    Widths are powers of two, and a matrix holds at most about 4 MB, so neither a very
    long word nor many words need much memory.  Words over ``longest`` bytes are left
    to the caller to cut.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = 8
    low = -1
    while low < longest:
        inside = np.flatnonzero((lengths > low) & (lengths <= width))
        step = max(1, (4 << 20) // width)
        for start in range(0, len(inside), step):
            some = inside[start:start + step]
            matrix = np.array([words[i] for i in some], dtype=f"S{width}").view(np.uint8)
            yield some, matrix.reshape(len(some), width)
        low, width = width, width * 2
        if not (lengths > low).any():
            return
