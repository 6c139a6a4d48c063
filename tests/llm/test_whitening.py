"""Whitened embeddings against numpy's own eigenvectors and exact arithmetic."""

import numpy as np
import pytest

from requestlens.llm import whitening


def test_eigenvalue_counts_agree_with_numpy():
    rng = np.random.default_rng(0)
    for size in (1, 2, 7, 40):
        for _ in range(10):
            half = rng.standard_normal((size, size))
            matrix = half + half.T
            np.fill_diagonal(matrix, rng.choice([0, 1]) * np.diag(matrix))
            shift = rng.standard_normal()
            assert whitening.eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


@pytest.mark.parametrize(
    "spectrum",
    [
        [9, 7, 5, 3, 2, 1, 0.5, 0.2, 0.1, 0.05],
        [4, 4, 4, 2, 2, 1, 1, 1, 1, 1],
        [1e9, 1e9 - 1e-3, 5, 5 - 1e-9, 1, 0, 0, 0, 0, 0],
        [0] * 10,
    ],
)
def test_leading_components_of_close_equal_and_missing_eigenvalues(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((10, 10)))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_components(matrix, 8)
    size = max(spectrum[0], 1)
    # Eigenvalues under the rounding of the largest can't be told from zero.
    assert len(values) == min(8, sum(x > size * 1e-13 for x in spectrum))
    assert np.allclose(values, spectrum[: len(values)], rtol=0, atol=1e-12 * size)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * size)


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    made = (rng.standard_normal((400, 12)) * np.linspace(1, 0.1, 12)).astype(np.float32)
    good = [(k, v.tolist(), 0) for k, v in enumerate(made)] + [(5, made[5].tolist(), 0)]
    odd = [(900, None, 0), (901, [], 0), (902, [0.1] * 3, 0), (903, [float("nan")] + [0.0] * 11, 0)]
    odd += [(904, [None] + [0.0] * 11, 0), (905, [float("-inf")] + [0.0] * 11, 0)]
    df = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, n int").repartition(5)
    rows = whitening.whiten(df).toPandas()

    x = np.array([[int(np.floor(1024 * float(c))) + 100000 for c in v] for _, v, _ in good], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = (x - sums / n).astype(float)
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    want = centred @ vectors / np.sqrt(values)
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert len(rows) == n * 8 and set(rows["n"]) == {n}
    assert rows["identity_error"].nunique() == 1 and rows["identity_error"][0] < 1e-9
    for component, part in rows.groupby("component"):
        part = part.drop_duplicates("vec_id").set_index("vec_id").loc[range(400)]
        ours, theirs = part["whitened"].to_numpy(), want[:400, component - 1]
        assert np.allclose(ours * np.sign(ours @ theirs), theirs, atol=1e-8)
        assert [int(d) for d in part["deviation"]] == list(deviation[:400])
        assert np.allclose(part["explained"], values[component - 1] / np.trace(covariance), rtol=1e-10)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (2, [1e30, 1.0])], schema))
    assert {r["component"] for r in line.collect()} == {1}
