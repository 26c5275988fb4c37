"""Path parsing edge cases: odd slashes, repeats, absent ids, NULL and bad tokens."""

import pytest
from meridian.functions.paths import path_ids, path_prefix
from meridian.operators.hierarchy import (ancestor_closure, distinct_pairs, explode_ancestors,
                                          missing_ancestors, parent_edges, subtree_size)


@pytest.mark.parametrize("place_id,path,expected", [
    (1, "3/2/1", [3, 2, 1]),
    (2, "//1//2", [1, 2]),
    (2, "/1/1/2/5/2/", [1, 1, 2]),
    (9, "/1/2/", []),
    (1, "", []),
    (1, None, None),
    (7, "/007/", [7]),
])
def test_prefix(spark, place_id, path, expected):
    df = spark.createDataFrame([(place_id, path)], "place_id long, navigation_path string")
    assert df.select(path_prefix("place_id", "navigation_path").alias("p")).first()["p"] == expected


def test_path_ids_keep_repeats_and_order(spark):
    df = spark.createDataFrame([(1, "//5/3//5/")], "place_id long, navigation_path string")
    assert df.select(path_ids("navigation_path").alias("a")).first()["a"] == [5, 3, 5]


def test_bad_token_fails_the_job(spark):
    df = spark.createDataFrame([(1, "/1/x/")], "place_id long, navigation_path string")
    with pytest.raises(Exception, match="non-integer navigation path token"):
        ancestor_closure(df).collect()


def test_repeated_token_gives_one_pair_but_counts_twice(spark):
    df = spark.createDataFrame([(2, "/1/1/2/5/2/"), (2, "/1/1/2/5/2/")], "place_id long, navigation_path string")
    assert sorted(tuple(r) for r in ancestor_closure(df).collect()) == [(2, 1), (2, 2)]
    counts = {(r[0], r[1]): r[2] for r in distinct_pairs(df).collect()}
    assert counts == {(2, 1): 4, (2, 2): 2}
    positions = sorted(tuple(r) for r in explode_ancestors(df).collect())
    assert positions == sorted([(2, 1, 1), (2, 1, 2), (2, 2, 3)] * 2)


def test_edges_sizes_and_missing(spark):
    rows = [(1, "/1/"), (2, "/1/2/"), (3, "/1/2/3/"), (4, "/9/4/"), (5, "/1/"), (6, None)]
    place = spark.createDataFrame(rows, "place_id long, navigation_path string")
    assert sorted([tuple(r) for r in parent_edges(place).collect()], key=str) == sorted(
        [(1, None), (2, 1), (3, 2), (4, 9)], key=str)
    sizes = {r[0]: (r[1], r[2]) for r in subtree_size(ancestor_closure(place)).collect()}
    assert sizes == {1: (2, 1), 2: (1, 2), 3: (0, 3), 9: (1, 0), 4: (0, 2)}
    assert [tuple(r) for r in missing_ancestors(place).collect()] == [(9, 1)]


def test_pairs_are_joined_by_place_without_another_shuffle(spark):
    place = spark.createDataFrame([(2, "/1/2/"), (2, "/3/2/"), (2, "/1/2/"), (1, "/1/")], "place_id long, navigation_path string")
    prices = spark.createDataFrame([(2, 5.0)], "place_id long, price double")
    joined = ancestor_closure(place).join(prices.hint("merge"), "place_id")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(r.parent_place_id for r in joined.collect()) == [1, 2, 3]
