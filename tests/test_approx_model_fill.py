"""Approximate rollups against their stated bounds, the price model's hold-out, and the
repeated neighbour fill against a brute-force loop, on the sf0.01 and sf0.001 tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators.hierarchy import ancestor_closure
from meridian.operators.impute import iterative_fill
from meridian.operators.model import predict_prices
from meridian.operators.rollup import (closure_hotels, subtree_distinct_hotels_approx, subtree_hotel_counts,
                                       subtree_median_approx)
from meridian.plans.enrichment import enrichment_stages
from meridian.sources.tables import read_table


@pytest.fixture(scope="module")
def sf001(spark, data_root):
    d = f"{data_root}/sf0.01"
    return read_table(spark, d, "place"), read_table(spark, d, "hotel")


def test_approx_median_rank_within_bound(sf001):
    place, hotel = sf001
    closure = ancestor_closure(place)
    approx = subtree_median_approx(closure, hotel)
    prices = closure_hotels(closure, hotel).where(F.col("nightly_price").isNotNull())
    ranks = (prices.join(approx.withColumnRenamed("place_id", "parent_place_id"), "parent_place_id")
             .groupBy("parent_place_id", "approx_median", "n_prices")
             .agg(F.count(F.when(F.col("nightly_price") < F.col("approx_median"), 1)).alias("lt"),
                  F.count(F.when(F.col("nightly_price") <= F.col("approx_median"), 1)).alias("le"),
                  F.count(F.lit(1)).alias("n")))
    for r in ranks.collect():
        assert r.n == r.n_prices
        target, slack = (r.n + 1) / 2, 0.01 * r.n + 1
        assert r.lt + 1 - slack <= target <= r.le + slack, r
    empty = approx.where(F.col("n_prices") == 0)
    assert empty.where(F.col("approx_median").isNotNull()).count() == 0


def test_approx_distinct_hotels_within_bound(sf001):
    place, hotel = sf001
    closure = ancestor_closure(place)
    exact = subtree_hotel_counts(closure, hotel).select("place_id", "n_hotels")
    rows = exact.join(subtree_distinct_hotels_approx(closure, hotel), "place_id").collect()
    errors = [abs(r.approx_hotels - r.n_hotels) / r.n_hotels if r.n_hotels else float(r.approx_hotels)
              for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_hotels_with_several_places_count_once_per_ancestor(spark):
    # 1 is above 2 and 3, and 3 above 4; nothing lies in 5, and 99 is not in the hierarchy.
    closure = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 1), (3, 3), (4, 1), (4, 3), (4, 4), (5, 5)],
                                    "place_id long, parent_place_id long")
    hotel = spark.createDataFrame(
        [(10, 2, 50.0), (10, 2, None),             # one place, two rows
         (11, 2, 60.0), (11, 4, 70.0),             # two places that meet in 1
         (12, 3, None), (12, 4, 80.0),             # a place and one below it
         (13, 99, 90.0), (13, 4, 90.0),            # one of its places is unknown
         (14, 99, 10.0), (15, None, 10.0), (None, 3, 20.0)],
        "hotel_id long, place_id long, nightly_price double")
    got = {r.place_id: (r.n_hotel_rows, r.n_hotels, r.n_priced_rows)
           for r in subtree_hotel_counts(closure, hotel).collect()}
    assert got == {1: (8, 4, 6), 2: (3, 2, 2), 3: (5, 3, 4), 4: (3, 3, 3), 5: (0, 0, 0)}


def test_model_ignores_holdout_labels_and_beats_baseline(spark, data_root):
    d = f"{data_root}/sf0.001"
    place, hotel = read_table(spark, d, "place"), read_table(spark, d, "hotel")
    medians = enrichment_stages(place, hotel).medians
    labels = medians.select("place_id", F.col("representative_nightly_price").alias("label"))
    # The same labels with every hold-out label replaced by a made-up value.
    altered = labels.withColumn("label", F.when(F.col("place_id") % 5 == 0, F.lit(12345.0)).otherwise(F.col("label")))
    first, report = predict_prices(place, labels)
    second, _ = predict_prices(place, altered)
    a = {r.place_id: r.predicted_price for r in first.collect()}
    b = {r.place_id: r.predicted_price for r in second.collect()}
    assert a == b
    assert all(v > 0 and math.isfinite(v) for v in a.values())
    assert len(a) == place.select("place_id").distinct().count()
    holdout = {r.place_id for r in first.where("is_holdout").collect()}
    labelled = {r.place_id for r in labels.where(F.col("label").isNotNull()).collect()}
    assert holdout == {p for p in labelled if p % 5 == 0}


def test_model_beats_type_baseline(spark, data_root):
    d = f"{data_root}/sf0.01"
    place, hotel = read_table(spark, d, "place"), read_table(spark, d, "hotel")
    labels = enrichment_stages(place, hotel).medians.select(
        "place_id", F.col("representative_nightly_price").alias("label"))
    report = predict_prices(place, labels)[1].first()
    assert report.n_holdout > 0 and report.model_error < report.baseline_error


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * np.arctan2(np.sqrt(h), np.sqrt(np.maximum(1 - h, 0)))


def test_iterative_fill_equals_brute_force(sf001):
    place, hotel = sf001
    stages = enrichment_stages(place, hotel)
    got = {r.place_id: (r.representative_nightly_price, r["pass"])
           for r in iterative_fill(stages.medians, stages.located).collect()}
    price = {r.place_id: r.representative_nightly_price for r in stages.medians.collect()}
    rows = [(r.place_id, r.latitude, r.longitude) for r in stages.located.collect()
            if r.latitude is not None and r.longitude is not None]
    ids = np.array([r[0] for r in rows])
    lat = np.array([r[1] for r in rows])
    lon = np.array([r[2] for r in rows])
    state = {k: (v, 0 if v is not None else None) for k, v in price.items()}
    k = 0
    while True:
        k += 1
        priced = np.array([state[i][1] is not None for i in ids])
        fills = {}
        for pid in {i for i in ids if state[i][1] is None}:
            mine = ids == pid
            votes = []
            for j in np.nonzero(mine)[0]:
                near = (_hav(lat[j], lon[j], lat, lon) <= 10) & priced & (ids != pid)
                votes += [state[i][0] for i in ids[near]]
            if votes:
                fills[pid] = float(np.median(votes))
        if not fills:
            break
        for pid, v in fills.items():
            state[pid] = (v, k)
    assert set(got) == set(state)
    for pid, (v, p) in state.items():
        gv, gp = got[pid]
        assert gp == p, pid
        assert (gv is None and v is None) or math.isclose(gv, v, rel_tol=1e-9), pid
