"""Path parsing against a plain-Python statement of the rules, on generated paths."""

from hypothesis import given, settings
from hypothesis import strategies as st

from meridian.functions.paths import path_ids, path_prefix
from meridian.operators.hierarchy import ancestor_closure, distinct_pairs

ids = st.integers(min_value=0, max_value=40)
paths = st.lists(st.one_of(ids.map(str), st.just("")), max_size=8).map(
    lambda parts: "/".join(parts)).flatmap(
    lambda p: st.sampled_from([p, "/" + p, p + "/", "/" + p + "/"]))
rows = st.lists(st.tuples(ids, st.one_of(st.none(), paths)), min_size=1, max_size=12)


def model_prefix(place_id, path):
    if path is None:
        return None
    tokens = [int(t) for t in path.split("/") if t != ""]
    return tokens[:tokens.index(place_id) + 1] if place_id in tokens else []


@settings(max_examples=25, deadline=None)
@given(rows)
def test_prefix_ids_and_pairs(spark, data):
    df = spark.createDataFrame(data, "place_id long, navigation_path string")
    got = [tuple(r) for r in df.select("place_id", "navigation_path",
                                      path_ids("navigation_path").alias("a"),
                                      path_prefix("place_id", "navigation_path").alias("p")).collect()]
    for place_id, path, a, p in got:
        assert p == model_prefix(place_id, path)
        assert a == (None if path is None else [int(t) for t in path.split("/") if t])
    expected_counts = {}
    for place_id, path in data:
        for anc in model_prefix(place_id, path) or []:
            expected_counts[(place_id, anc)] = expected_counts.get((place_id, anc), 0) + 1
    assert {(r[0], r[1]) for r in ancestor_closure(df).collect()} == set(expected_counts)
    assert {(r[0], r[1]): r[2] for r in distinct_pairs(df).collect()} == expected_counts
