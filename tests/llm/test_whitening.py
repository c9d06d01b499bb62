import numpy as np
import pytest

from agendaflow.llm.whitening import leading_components, whitened


@pytest.mark.parametrize("dims", [1, 5, 40, 200])
def test_components_are_exact_eigenvectors(dims):
    rng = np.random.default_rng(dims)
    turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    matrix = turn * np.sort(rng.gamma(1, 100, dims)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_components(lambda block: matrix @ block, dims)
    expected = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-12 * expected[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * expected[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_equal_eigenvalues_are_all_found():
    values, _ = leading_components(lambda block: np.diag([5.0] * 10 + [1.0] * 20) @ block, 30)
    assert np.allclose(values, 5)


def test_whitened_vectors_equal_those_of_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 12)) * np.arange(1, 13)).round(4)
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] + [1.0] * 11), (903, [float("inf")] * 12), (904, [1.0]),
           (905, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (None, [0.0] * 12)]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, vector array<double>, x string")
    got = whitened(table).toPandas()
    x = np.array([np.floor(1024 * np.array(v)).astype(int) + 100_000 for _, v in rows])
    n = len(x)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    values, components = values[::-1], components[:, ::-1]
    expected = (x - x.mean(0)) @ components[:, :8] / np.sqrt(values[:8])
    assert len(got) == 8 * n and set(got.n) == {n}
    assert np.allclose(got.groupby("component").explained.first(), values[:8] / values.sum())
    assert got.identity_error.max() < 1e-10
    one = got[got.vec_id == 7].sort_values("component")
    assert np.allclose(abs(one.whitened), abs(expected[7]))
    assert set(one.deviation) == {int(((n * x[7] - x.sum(0)) ** 2).sum())}


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, vector array<float>"
    assert whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitened(spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], schema)).count() == 0
