import math

import numpy as np
import pytest

from panelflow.llm import spectrum
from panelflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, component string"


def rows_of(spark, vectors):
    return whiten(spark.createDataFrame([(i, v, "x") for i, v in vectors], SCHEMA)).collect()


def test_components_equal_those_of_a_dense_solver(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 6]
    # Copies must not weigh on the covariance.
    found = rows_of(spark, [*enumerate(vectors.tolist()), *[(1000 + i, vectors[0].tolist()) for i in range(50)]])
    x = np.floor(vectors * 256)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 350 * 4 and {r.n for r in found} == {300}
    sums = [int(s) for s in x.sum(axis=0)]
    for r in found:
        own = x[r.vec_id if r.vec_id < 1000 else 0]
        expected = (own - x.mean(axis=0)) @ directions[:, -r.component] / math.sqrt(values[-r.component])
        assert abs(abs(r.whitened) - abs(expected)) < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
        assert r.deviation == sum((300 * int(a) - s) ** 2 for a, s in zip(own, sums))
        assert r.identity_error < 1e-9


def test_odd_vectors_and_large_ids(spark):
    big = 2**53 + 1
    found = rows_of(spark, [
        (None, [1.0, 2.0]), (big, [3.0, 1.0]), (2, None), (3, [1.0, None]), (4, [math.nan, 0.0]), (5, [math.inf, 0.0]),
        (6, []), (7, [2.0])])
    assert {r.vec_id for r in found} == {None, big, 6, 7}
    assert len(found) == 8 and {r.n for r in found} == {4}


def test_no_variance_and_no_rows(spark):
    same = rows_of(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert len(same) == 4 and all(r.whitened is None and r.deviation == 0 for r in same)
    assert rows_of(spark, []) == [] and rows_of(spark, [(1, None)]) == []
    assert len(rows_of(spark, [(1, [])])) == 1


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 0], [2**70, 2**70 - 1, 1, 0, 0], [0, 0, 0, 0, 0]])
def test_close_and_repeated_eigenvalues(spark, values):
    # A rotation by whole numbers: the columns are at right angles and of length 5.
    turn = np.zeros((5, 5), dtype=object)
    turn[:2, :2], turn[2:4, 2:4], turn[4, 4] = [[3, -4], [4, 3]], [[3, -4], [4, 3]], 5
    matrix = turn @ np.diag(np.array(values, dtype=object)) @ turn.T
    roots = spectrum.largest_roots(spectrum.characteristic_polynomial(spark, matrix), 4)
    assert [r >> spectrum.PLACES for r in roots] == [25 * v for v in values if v][:4]
    vectors = spectrum.eigenvectors(matrix, roots)
    assert np.allclose(vectors.T @ vectors, np.eye(len(roots)), atol=1e-14)
