"""Whitening against covariances and eigenvectors computed from all vectors at once."""

import numpy as np
import pytest

from meridian.llm import whitening


def vectors(seed, rows=400, size=9):
    own = np.random.default_rng(seed)
    return own.normal(size=(rows, size)) @ own.normal(size=(size, size)) + own.normal(size=size)


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v])
                                  for i, v in rows], "vec_id bigint, embedding array<double>")


def test_square_sums_are_exact():
    small = np.random.default_rng(1).integers(-1000, 1000, (50, 4))
    for values in (small, small * 10 ** 15):
        plain = [[int(v) for v in row] for row in values]
        expected = [sum((r[i] + r[j]) ** 2 if i != j else r[i] ** 2 for r in plain) for i in range(4) for j in range(i, 4)]
        assert whitening.square_sums(values) == expected


@pytest.mark.parametrize("components", [4, 16])
def test_equals_whitening_in_memory(spark, components):
    data = vectors(3)
    rows = [*enumerate(data), *((1000 + i, data[0]) for i in range(200))]  # a third of the rows share a vector
    found = whitening.whiten(table(spark, rows).repartition(6), components=components).toPandas()
    steps = np.floor(data * 64).astype(np.int64) + 1_000_000
    mean = steps.mean(axis=0)
    covariance = (steps - mean).T @ (steps - mean) / len(steps)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    expected = (steps - mean) @ axes[:, order] / np.sqrt(variances[order])
    white = found.pivot(index="vec_id", columns="component", values="whitened")
    assert white.shape == (600, min(components, 9))
    own = white.loc[range(400)].to_numpy()
    assert np.allclose(own * np.sign((own * expected).sum(axis=0)), expected, atol=1e-9)
    assert (white.loc[1000:] == white.loc[0]).all(axis=None)
    shares = found.groupby("component").explained.first()
    assert np.allclose(shares, variances[order] / np.trace(covariance), rtol=1e-9)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    sums = [int(s) for s in steps.sum(axis=0)]
    deviation = found.groupby("vec_id").deviation.first()
    for i in (0, 7, 399):
        assert int(deviation[i]) == sum((400 * int(x) - s) ** 2 for x, s in zip(steps[i], sums))


def test_unusable_vectors_have_no_rows(spark):
    good = [*enumerate(vectors(5, 20, 3))]
    odd = [(50, None), (51, []), (52, [1.0, None, 2.0]), (53, [1.0, float("nan"), 2.0]), (54, [float("inf"), 0.0, 0.0]),
           (55, [1.0, 2.0]), (None, [0.5, 0.5, 0.5]), (3, good[3][1])]
    found = whitening.whiten(table(spark, good + odd)).toPandas()
    assert len(found) == 3 * 22 and found.n.unique().tolist() == [21]
    assert found.vec_id.isna().sum() == 3 and not found.vec_id.isin(range(50, 56)).any()


def test_tables_without_variance_have_no_components(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0


def test_values_out_of_range_are_held_to_it(spark):
    found = whitening.whiten(table(spark, [(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [-1e300, 2.0])])).toPandas()
    assert np.isfinite(found.whitened).all() and found.identity_error[0] < 1e-9
