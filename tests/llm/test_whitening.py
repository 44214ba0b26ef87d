"""Whitened embeddings against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np

from tidemark.llm.whitening import eigenvalues_above, leading_eigenpairs, whiten


def test_slicing_counts_and_finds_equal_eigenvalues():
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((9, 9)))
    matrix = (turn * np.array([7, 7, 7, 4, 2, 2, 1, 0, 0])) @ turn.T
    assert [eigenvalues_above(matrix, x) for x in (8, 5, 3, 1.5, 0.5, -1)] == [0, 3, 4, 6, 7, 9]
    values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 32)
    assert np.allclose(values, [7, 7, 7, 4, 2, 2, 1]) and np.allclose(vectors @ vectors.T, np.eye(7))


def test_whitened_vectors_match_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    plain = (rng.standard_normal((300, 6)) * [3, 2.5, 2, 1.5, 1, 0.5]).astype(np.float32)
    rows = [(k, v.tolist(), "clashing name") for k, v in enumerate(plain)]
    odd = [(900, None, ""), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, ""), (904, [1.0], ""), (905, [], "")]
    found = whiten(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, component string").repartition(5), components=4).toPandas()
    x = np.floor(64 * plain.astype(float)).astype(np.int64) + 1_000_000
    away = len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    found = found.sort_values(["vec_id", "component"])
    assert found["vec_id"].tolist() == np.repeat(np.arange(300), 4).tolist() and set(found["n"]) == {300}
    assert found["deviation"].tolist() == np.repeat((away**2).sum(axis=1), 4).tolist()
    expected = away / 300 @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 4)), np.abs(expected), atol=1e-8)
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum()) and found["identity_error"].max() < 1e-9


def test_vectors_without_spread_have_no_components(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], "vec_id bigint, embedding array<float>")
    assert whiten(same).count() == 0 and whiten(same.where("false")).count() == 0
