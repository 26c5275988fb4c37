"""Exact and near duplicates against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import exact_dedup, simhash
from tests.llm.conftest import prose


def brute_force(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.text or ""].append(row.doc_id)
    return {text: (max((i for i in ids if i is not None), default=None), len(ids)) for text, ids in groups.items()}


def check_exact(docs, **options):
    rows, found = docs.collect(), exact_dedup.exact_duplicates(docs, **options).collect()
    expected = brute_force(rows)
    assert len(found) == len(rows)
    assert sorted((r.keep_id is None, r.keep_id, r.group_size) for r in found if r.kept) == sorted(
        (keep is None, keep, size) for keep, size in expected.values())


def test_exact_duplicates_of_odd_texts(odd_docs):
    check_exact(odd_docs)


def test_texts_that_share_a_digest_stay_apart(odd_docs):
    check_exact(odd_docs, digest=lambda text: F.substring(text, 1, 1).cast("binary"), salts=2)


def test_drop_copies_keeps_one_row_of_each_text(odd_docs, no_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len(brute_force(odd_docs.collect()))
    assert exact_dedup.drop_copies(no_docs).count() == 0
    clashing = odd_docs.selectExpr("*", "1 AS of_id", "2 AS of_text", "3 AS stays", "4 AS rows", "5 AS digest")
    assert exact_dedup.drop_copies(clashing).columns == clashing.columns
    assert exact_dedup.drop_copies(clashing).count() == len(texts)


def test_fingerprint_bits_are_majorities():
    text = "One two  THREE four\tone two three É".encode()
    words = text.lower().split()
    hashes = [simhash.xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == bits
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"A b") == simhash.xxhash.xxh64_intdigest(b"a b", 42)


@pytest.mark.parametrize("most_in_cell", [1, 4, simhash.MOST_IN_CELL])
def test_links_connect_exactly_what_is_within_two_bits(spark, most_in_cell):
    own = random.Random(3)
    values = {own.getrandbits(64) for _ in range(30)}
    for value in list(values):  # a dense neighbourhood around each
        values |= {value ^ 1 << own.randrange(64) ^ 1 << own.randrange(64) for _ in range(8)}
    values = np.array(sorted(values), np.uint64)
    rows = [(int(v),) for v in values.view(np.int64)]
    links = simhash.linked_fingerprints(spark.createDataFrame(rows, "fingerprint bigint"), most_in_cell).collect()
    group = {int(v): int(v) for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for src, dst in links:
        a, b = src % 2 ** 64, dst % 2 ** 64
        assert (a ^ b).bit_count() <= 2
        group[root(a)] = root(b)
    for a in values:
        for b in values[np.bitwise_count(values ^ a) <= 2]:
            assert root(int(a)) == root(int(b))


def test_segment_counts(spark):
    values = [0, -1, 1 << 62, -(1 << 63), 0x0123456789ABCDEF, -0x0123456789ABCDEF]
    found = spark.createDataFrame([(v,) for v in values], "v bigint").select(simhash.segment_counts(F.col("v"))).collect()
    for value, (counts,) in zip(values, found):
        for place in range(0, 64, 4):
            assert counts >> place & 15 == (value >> place & 15).bit_count()


def test_groups_equal_brute_force(spark):
    own = random.Random(8)
    texts = []
    for seed in range(12):  # copies with a few words exchanged, some of them within two bits
        words = prose(seed, 900).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(own.randrange(4)):
                copy[own.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    own.shuffle(texts)
    marks = [simhash.fingerprint(t.encode()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 2:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 12 < len(set(group)) < len(set(marks))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted(map(tuple, found)) == [(i, f"{marks[i]:016x}", group[i]) for i in range(len(texts))]


def test_near_duplicates_of_odd_texts(odd_docs, no_docs):
    rows = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert {rows[i, "0" * 16] for i in (0, 1, 2)} == {0}
    assert len({component for (i, _), component in rows.items() if i in (3, 4, 5)}) == 1
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {0, 3} <= {r.doc_id for r in kept.collect()} and not {1, 2, 4, 5} & {r.doc_id for r in kept.collect()}


def test_unrelated_texts_stay_apart(spark):
    docs = spark.createDataFrame([(i, prose(i)) for i in range(50)], "doc_id bigint, text string")
    assert simhash.drop_near_duplicates(docs).count() == 50
