"""Document fingerprints that tell how much of one document another contains.

A fingerprint holds every hash of the text's word shingles below a fixed fraction of the
hash range.  The same shingles are thus kept in every document, whatever its length, so a
page's fingerprint can be compared with a book's, and the fingerprint of several documents
together is merged from theirs, without reading a text again.

A short text has few hashes below the fraction or none.  Its smallest hashes are therefore
kept up to a least number, so the fingerprint of a text with no more shingles than that holds
all of them.  Two fingerprints are compared on the hash range that both hold completely.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from meridian.llm.texts import slices
from meridian.session import share_package

SHINGLE_WORDS = 5
# One hash in 16 is kept, and 64 at least.
FRACTION = 1 / 16
LEAST = 64
# Hashes have 63 bits, so that they are positive numbers to Spark.
_RANGE = 1 << 63
_ALL = _RANGE - 1


def shingle_hashes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingle hashes of a UTF-8 text in ascending order.

    A-Z are lower-cased and words cut at white space.  A text with fewer words than a shingle
    is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.int64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[:last + 1].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(joined[a:b]) for a, b in spans), np.uint64, last + 1)
    return np.unique(hashes >> np.uint64(1)).view(np.int64)


def sketch(text: bytes, fraction: float = FRACTION, least: int = LEAST, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The hashes below ``fraction`` of the hash range, or the ``least`` smallest if those are more."""
    hashes = shingle_hashes(text, shingle_words)
    return hashes[:max(np.searchsorted(hashes, int(fraction * _RANGE)), least)]


def sketch_texts(docs: DataFrame, texts: Sequence[str] = ("text",), fraction: float = FRACTION, least: int = LEAST,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace text columns by their fingerprints, as ascending arrays of hashes.

    All other columns are kept.  Null, empty and blank texts have an empty fingerprint.
    Whole texts are read, in slices of bounded size.
    """
    share_package(docs.sparkSession)
    names = docs.columns
    plain = docs.toDF(*(f"_{i}" for i in range(len(names))))
    places = [names.index(t) for t in texts]
    hashes = ArrayType(LongType(), False)
    schema = StructType([StructField(f.name, hashes if i in places else f.dataType) for i, f in enumerate(plain.schema)])

    def fingerprints(column: pa.Array) -> pa.Array:
        found = [sketch(t, fraction, least, shingle_words) for t in pc.fill_null(column.cast(pa.binary()), b"").to_pylist()]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, f"_{places[0]}"):
                yield pa.RecordBatch.from_arrays(
                    [fingerprints(c) if i in places else c for i, c in enumerate(part.columns)], schema.names)

    return plain.mapInArrow(run, schema).toDF(*names)


def reach(hashes: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """The largest hash value up to which a fingerprint is complete."""
    return F.when(F.size(hashes) < least, F.lit(_ALL)).otherwise(
        F.greatest(F.lit(int(fraction * _RANGE) - 1), F.element_at(hashes, -1)))


def containment(part: Column, whole: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """Estimated share of the first document's shingles that the second one has, from 0 to 1.

    It is exact if neither document has ``least`` shingles.  An empty document is contained in
    an empty one only.  If the range that both fingerprints hold has no hash of the first, 0.
    """
    shared = F.least(reach(part, fraction, least), reach(whole, fraction, least))
    known = F.filter(part, lambda h: h <= shared)
    common = F.size(F.array_intersect(known, whole)).cast("double")
    return F.when((F.size(part) == 0) & (F.size(whole) == 0), F.lit(1.0)).otherwise(
        F.coalesce(F.try_divide(common, F.size(known)), F.lit(0.0)))


def merged(one: Column, other: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """The fingerprint of two documents together, equal to that of all their shingles."""
    shared = F.least(reach(one, fraction, least), reach(other, fraction, least))
    both = F.array_sort(F.filter(F.array_union(one, other), lambda h: h <= shared))
    below = F.size(F.filter(both, lambda h: h < int(fraction * _RANGE)))
    return F.slice(both, F.lit(1), F.greatest(below, F.lit(least)))
