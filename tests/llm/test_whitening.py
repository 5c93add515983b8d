"""Whitening against a plain decomposition of the covariance, on vectors made up for the test."""

import numpy as np
import pytest

from tablesync.llm.whitening import fit_whitening, largest_deviation, singular_directions

VECTORS = "vec_id long, vector array<double>"


def matrices():
    rng = np.random.default_rng(0)

    def turned(values):
        a, b = (np.linalg.qr(rng.standard_normal((len(values), len(values))))[0] for _ in range(2))
        return a @ np.diag(values) @ b

    thin = np.zeros((8, 8))
    thin[:3] = rng.standard_normal((3, 8))
    # Pairs of eigenvalues that agree in many digits without being equal.
    paired = np.diag(np.abs(np.arange(-10, 11.0)) + 5) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    return {
        "random": rng.standard_normal((40, 40)), "graded": rng.standard_normal((30, 30)) * np.logspace(0, -9, 30),
        "equal": turned([5.0] * 6 + [3.0] * 6), "nearly equal": turned([1 + 1e-13 * i for i in range(10)]),
        "paired": np.linalg.cholesky(paired).T, "thin": thin, "identity": np.eye(5), "one number": np.array([[2.0]]), "ones": np.ones((6, 6)),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_directions(name):
    matrix = matrices()[name]
    values, directions = singular_directions(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert len(values) == np.linalg.matrix_rank(matrix)
    if name != "graded":  # the comparison itself loses the small values of that one
        np.testing.assert_allclose(values, expected[: len(values)], rtol=1e-12)
    np.testing.assert_allclose(directions.T @ directions, np.eye(len(values)), atol=1e-9)
    np.testing.assert_allclose(np.linalg.norm(matrix @ directions, axis=0), values, atol=1e-13 * expected[0])


def test_zero_matrix():
    assert [x.shape for x in singular_directions(np.zeros((4, 4)))] == [(0,), (4, 0)]


def test_table_against_plain_covariance(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((700, 12)) @ rng.standard_normal((12, 12)) + 1e6
    odd = [(-1, None), (-2, []), (-3, [float("nan")] * 12), (-4, [None] + [1.0] * 11), (-5, [1.0] * 5), (-6, [float("-inf")] + [0.0] * 11)]
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)] + odd, VECTORS).repartition(5)
    model = fit_whitening(df, components=7)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert model.n == 700
    np.testing.assert_allclose(model.variances, values[::-1][:7], rtol=1e-8)
    np.testing.assert_allclose(model.explained, values[::-1][:7] / values.sum(), rtol=1e-8)
    whitened = df.withColumn("whitened", model.apply("vector"))
    rows = {r.vec_id: r.whitened for r in whitened.collect()}
    assert all(rows[-i] is None for i in range(1, 7)) and len(rows) == 706
    found = np.array([rows[i] for i in range(700)])
    expected = (x - x.mean(0)) @ vectors[:, ::-1][:, :7] / np.sqrt(values[::-1][:7])
    np.testing.assert_allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-6)
    assert largest_deviation(whitened) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0])], [(1, [2.0, 3.0])] * 4])
def test_nothing_that_varies(spark, rows):
    df = spark.createDataFrame(rows, VECTORS)
    model = fit_whitening(df)
    assert model.directions.shape[1] == 0
    whitened = df.withColumn("whitened", model.apply("vector"))
    assert all(not r.whitened for r in whitened.collect()) and largest_deviation(whitened) is None


def test_whole_numbers_are_summed_exactly(spark):
    df = spark.createDataFrame([(i, [2**53 + i, -i]) for i in range(9)], "vec_id long, vector array<long>")
    assert fit_whitening(df).sums == [9 * 2**53 + 36, -36]
