"""Whitening against a library's eigenvectors, on small vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from signalyard.llm import jobs, whitening


@pytest.mark.parametrize("kind", ["random", "repeated", "diagonal", "low rank", "one", "two"])
def test_leading_components(kind):
    rng = np.random.default_rng(3)
    size = {"one": 1, "two": 2}.get(kind, 40)
    basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = {"repeated": np.repeat([5.0, 2.0, 1.0, 0.5], 10), "low rank": np.r_[[9.0, 3.0, 3.0], np.zeros(37)]}.get(kind, rng.random(size) * 100)
    matrix = np.diag(values) if kind == "diagonal" else (basis * values) @ basis.T
    found, vectors = whitening.leading_components(matrix, 8)
    assert found == pytest.approx(np.sort(values)[::-1][:8], abs=1e-12 * values.max())
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values.max()


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) * 0.1).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, "x"), (901, [1.0, None] * 6, "x"), (902, [float("nan")] * 12, "x"), (903, [float("-inf")] * 12, None), (904, [], "x"), rows[0]]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened string").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = jobs.whitened_vectors(spark, str(tmp_path)).collect()

    steps = np.floor(np.concatenate([x, x[:1]]).astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(steps), steps.sum(0)
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    expected = (steps - sums / n) @ vectors / np.sqrt(values)
    found, seen = np.zeros((500, 8)), 0
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        seen += 1
        assert r.n == n and r.deviation == int(((n * steps[r.vec_id] - sums) ** 2).sum()) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / np.cov(steps.T, bias=True).trace())
    assert seen == 501 * 8
    assert np.abs(found * np.sign((found * expected[:500]).sum(0)) - expected[:500]).max() < 1e-8


def test_tables_without_variance(spark, tmp_path):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(same)
    assert model.components.shape == (2, 0) and [r.whitened for r in whitening.whiten(same, model).collect()] == [[]] * 3
    assert whitening.fit_whitening(same.limit(0)) is None
    same.limit(0).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.whitened_vectors(spark, str(tmp_path)).count() == 0
