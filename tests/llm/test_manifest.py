"""The Merkle manifest against a plain hash tree built in memory."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import merkle
from meridian.llm.ordering import with_positions


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root and, per leaf, what stands before and after the node on its way up."""
    places, steps = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            sibling = nodes[place ^ 1] if place ^ 1 < len(nodes) else ""
            steps[leaf].append((sibling, "") if place & 1 else ("", sibling))
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        places = [p >> 1 for p in places]
    return nodes[0], steps


def plain_manifest(rows):
    """(group, id, leaf, subroot, root, steps) of (group, id, leaf) rows."""
    groups = {}
    for group, number, leaf in rows:
        groups.setdefault(group, []).append((number is not None, number, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        groups[name].sort()
        trees.append(plain_tree([leaf for *_, leaf in groups[name]]))
    root, upper = plain_tree([subroot for subroot, _ in trees])
    return sorted((str(name), str(number), leaf, subroot, root, steps + above)
                  for name, (subroot, own), above in zip(names, trees, upper)
                  for (_, number, leaf), steps in zip(groups[name], own))


@pytest.mark.parametrize("height", [1, 2, 8])
def test_proofs_equal_a_plain_tree(spark, height):
    sizes = {None: 1, "a": 37, "b": 4, "é": 2, "~": 300 if height == 8 else 17}
    rows = [(g, i * 7 % n, digest(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows += [("a", 5, digest("second row of one id")), ("a", 6, rows[7][2]), ("a", 6, rows[7][2]), ("b", None, digest("no id"))]
    leaves = spark.createDataFrame(rows, "tree string, size bigint, digest string").repartition(5)
    manifest = merkle.build_manifest(leaves, "digest", "tree", ["size"], height)
    found = manifest.proofs().withColumn("folded", merkle.fold(F.col("row.digest"), F.col("proof"))).collect()
    assert all(r.folded == r.root for r in found)
    assert sorted((str(r.row.tree), str(r.row.size), r.row.digest, r.subroot, r.root, [tuple(s) for s in r.proof])
                  for r in found) == plain_manifest(rows)
    stored = manifest.blocks().where("part = 'top'").orderBy(F.desc("tier")).first()
    assert stored.root == manifest.root


def test_changed_rows_do_not_fold_to_the_root(spark, odd_docs):
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    rows = odd_docs.withColumn("leaf", merkle.row_digest(*columns)).withColumn(
        "changed", merkle.row_digest("doc_id", "source", "lang", "n_chars", F.concat("text", F.lit("."))))
    found = merkle.build_manifest(rows, "leaf", "lang", ["doc_id"]).proofs().select(
        "row.*", "root", merkle.fold(F.col("row.leaf"), F.col("proof")).alias("same"),
        merkle.fold(F.col("row.changed"), F.col("proof")).alias("other")).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        assert row.same == row.root
        assert (row.other == row.root) == (row.text is None)


def test_row_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, None), (1, "-"), (1, ""), (11, "é"), (None, None)], "a bigint, b string")
    found = [r[0] for r in rows.select(merkle.row_digest("a", "b")).collect()]
    assert found == [digest(t) for t in ("1:1-", "1:11:-", "1:10:", "2:112:é", "--")]


def test_no_rows_have_no_root(spark, no_docs):
    manifest = merkle.build_manifest(no_docs, "text", "lang", ["doc_id"])
    assert manifest.root is None
    assert manifest.proofs().count() == 0


@pytest.mark.parametrize("rows", range(1, 12))
def test_addresses_keep_halves_together(rows):
    places = [merkle.address(depth, np.arange(1 << depth), rows) for depth in range(rows)]
    assert sorted(np.concatenate(places).tolist()) == list(range((1 << rows) - 1))
    upper = rows // 2
    assert sorted(np.concatenate([*places[:upper], []]).tolist()) == list(range((1 << upper) - 1))


def test_positions_count_from_zero_in_every_group(spark):
    rows = spark.range(0, 3000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.col("id").cast("string").substr(1, 1)).alias("g"),
        (F.col("id") * 31 % 50).alias("k"))
    found = with_positions(rows, "g", ["k"]).orderBy("g", "position").collect()
    groups = {}
    for row in found:
        groups.setdefault(row.g, []).append(row)
    for members in groups.values():
        assert [r.position for r in members] == list(range(len(members)))
        assert {r["size"] for r in members} == {len(members)}
        assert [r.k for r in members] == sorted(r.k for r in members)
    assert len(found) == 3000
