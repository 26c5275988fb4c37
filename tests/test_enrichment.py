"""The whole enrichment on hand-built rows covering every rule, and the shape of its plan."""

import pytest

from meridian.plans.enrichment import enrich_places, enrichment_stages
from tests.compare import diff_rows

# place_id, path, latitude, longitude
PLACES = [
    (1, "/1/", 50.0, 50.0), (2, "/1/2/", 0.0, 0.0), (3, "/1/3/", 0.0, 0.05), (4, "/1/4/", 0.0, 0.02),
    (5, "/1/5/", 0.0, 0.139), (6, "/1/6/", 0.0, 0.141), (7, "/1/7/", None, 0.0),
    (8, "/1/8/", 10.0, 179.99), (9, "/1/9/", 10.0, -179.99), (10, "/99/10/", 89.99, 0.0),
    (11, "/1/11/", 89.99, 180.0), (12, "/1/", 0.0, 0.01),
]
HOTELS = [(2, 100.0), (2, 200.0), (2, 600.0), (3, 50.0), (4, None), (8, 80.0), (10, 30.0),
          (12, 999.0), (77, 5.0), (None, 7.0)]
EXPECTED = {1: 100.0, 2: 200.0, 3: 50.0, 4: 125.0, 5: 50.0, 6: None, 7: None, 8: 80.0, 9: 80.0,
            10: 30.0, 11: 30.0, 99: 30.0}


@pytest.fixture
def tables(spark):
    place = spark.createDataFrame(PLACES, "place_id long, navigation_path string, latitude double, longitude double")
    hotel = spark.createDataFrame([(i, p, v) for i, (p, v) in enumerate(HOTELS)],
                                  "hotel_id long, place_id long, nightly_price double")
    return place, hotel


def test_every_rule(tables):
    got = [tuple(r) for r in enrich_places(*tables).collect()]
    assert not diff_rows(got, list(EXPECTED.items()))


def test_known_prices_never_change(tables):
    stages = enrichment_stages(*tables)
    before = {r[0]: r[1] for r in stages.medians.collect() if r[1] is not None}
    after = {r[0]: r[1] for r in stages.enriched.collect()}
    assert all(after[k] == v for k, v in before.items())


def test_duplicate_place_rows_vote_twice(spark):
    place = spark.createDataFrame(
        [(1, "/1/", 0.0, 0.0), (2, "/2/", 0.0, 0.01), (2, "/2/", 0.0, 0.01), (3, "/3/", 0.0, 0.02),
         (4, "/4/", 0.0, 0.03)], "place_id long, navigation_path string, latitude double, longitude double")
    hotel = spark.createDataFrame([(1, 2, 10.0), (2, 3, 40.0)], "hotel_id long, place_id long, nightly_price double")
    got = dict(tuple(r) for r in enrich_places(place, hotel).collect())
    # Place 1 sees 10 twice (two rows of place 2) and 40 once: median 10.
    assert got[1] == 10.0


def test_plan_has_no_nested_loop_cartesian_or_python(spark, data_root):
    from meridian.sources.tables import read_table
    d = f"{data_root}/sf0.001"
    plan = enrich_places(read_table(spark, d, "place"), read_table(spark, d, "hotel"))._jdf \
        .queryExecution().executedPlan().toString()
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    from meridian.sources.tables import read_table
    d = f"{data_root}/sf0.001"
    plan = enrich_places(read_table(spark, d, "place"), read_table(spark, d, "hotel"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "place_name" not in plan and "hotel_name" not in plan
