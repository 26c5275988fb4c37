"""Document fingerprints against the shingle sets themselves."""

import random

import numpy as np
from pyspark.sql import functions as F

from meridian.llm import sketches
from tests.llm.conftest import prose

OPTIONS = {"fraction": 0.25, "least": 8}


def shingles(text, words=5):
    own = (text or "").encode().lower().split()
    return {b" ".join(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()


def contained(part, whole):
    return len(part & whole) / len(part) if part else float(not whole)


def test_one_hash_for_each_distinct_shingle(odd_texts):
    for text in odd_texts:
        hashes = sketches.shingle_hashes((text or "").encode())
        assert len(hashes) == len(shingles(text))
        assert (np.diff(hashes) > 0).all() and (hashes >= 0).all()


def test_all_hashes_below_the_fraction_are_kept():
    text = prose(5, 4000).encode()
    hashes = sketches.shingle_hashes(text)
    assert sketches.sketch(text, 0.25, 8).tolist() == [h for h in hashes.tolist() if h < 0.25 * 2 ** 63]
    assert sketches.sketch(text, 0.0, 8).tolist() == hashes[:8].tolist()


def test_containment_of_short_texts_is_exact_and_of_long_ones_close(spark):
    own = random.Random(2)
    words = [prose(i, 1) + str(i) for i in range(4000)]
    pairs = []
    for length in (3, 12, 40, 3000):
        for share in (0.0, 0.3, 1.0):
            start = own.randrange(900)
            text = words[start:start + length]
            cut = int(length * share)
            pairs.append((" ".join(text), " ".join(text[:cut] + own.sample(words, 2 * length if length < 2000 else 10))))
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id bigint, a string, b string")
    found = sketches.sketch_texts(rows, ["a", "b"]).withColumn(
        "share", sketches.containment(F.col("a"), F.col("b"))).collect()
    for row in found:
        a, b = map(shingles, pairs[row.id])
        exact = len(a) < sketches.LEAST and len(b) < sketches.LEAST
        assert abs(row.share - contained(a, b)) <= (1e-12 if exact else 0.12)


def test_a_page_is_found_in_a_book(spark):
    book = prose(1, 20_000)
    page = " ".join(book.split()[7000:8000])
    rows = sketches.sketch_texts(spark.createDataFrame([(page, book)], "page string, book string"), ["page", "book"])
    found = rows.select(sketches.containment(F.col("page"), F.col("book")).alias("in_book"),
                        sketches.containment(F.col("book"), F.col("page")).alias("in_page")).first()
    assert found.in_book == 1.0 and found.in_page < 0.1


def test_merged_fingerprints_equal_those_of_all_shingles(spark):
    own = random.Random(4)
    texts = [prose(i, own.choice([0, 3, 9, 30, 500])) for i in range(30)]
    pairs = [(a, b) for a in texts[:6] for b in texts]
    rows = spark.createDataFrame(pairs, "a string, b string").withColumn("one", F.col("a")).withColumn("other", F.col("b"))
    found = sketches.sketch_texts(rows, ["one", "other"], **OPTIONS).withColumn(
        "both", sketches.merged(F.col("one"), F.col("other"), **OPTIONS)).collect()
    for row in found:
        everything = np.union1d(sketches.shingle_hashes(row.a.encode()), sketches.shingle_hashes(row.b.encode()))
        below = everything[:max(int((everything < 0.25 * 2 ** 63).sum()), 8)]
        assert row.both == below.tolist()


def test_odd_texts_and_clashing_columns(odd_docs, no_docs):
    found = sketches.sketch_texts(odd_docs.withColumnRenamed("n_chars", "_0"))
    assert found.columns == ["doc_id", "text", "lang", "source", "_0", "size"]
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    assert [r.text for r in rows if r.doc_id in (0, 1, 2)] == [[], [], []]
    assert len({tuple(r.text) for r in rows if r.doc_id in (3, 4, 5)}) == 1
    assert sketches.sketch_texts(no_docs).count() == 0
