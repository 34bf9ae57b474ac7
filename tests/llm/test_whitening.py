"""Whitening against a direct eigenvalue decomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from skein.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def covariance_with(values, seed=3):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    matrix = q @ np.diag(values) @ q.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    [9.0, 5, 5, 5 - 1e-14, 3, 2.999999999, 1, 0.5, 0.5, 0.5], [2.0] * 7, [4.0, 1e-3, 0, 0], [1e12, 1, 1e-5], [0.3], [7.0, -2, -3]])
def test_leading_eigenpairs(values):
    matrix = covariance_with(values)
    got, axes = whitening.leading_eigenpairs(matrix, 8)
    want = np.sort(np.linalg.eigvalsh(matrix))[::-1][:len(got)]
    scale = max(np.abs(values))
    assert len(got) == min(8, sum(v > 1e-13 * scale for v in values))
    assert np.abs(got - want).max() < 1e-13 * scale
    assert np.abs(matrix @ axes - axes * got).max() < 1e-13 * scale
    assert np.abs(axes.T @ axes - np.eye(len(got))).max() < 1e-13


def test_counts_of_eigenvalues():
    matrix = covariance_with([6.0, 4, 4, 1, -2])
    assert whitening.Spectrum(matrix).above(np.array([7, 5, 3, 0, -3.0])).tolist() == [0, 1, 3, 4, 5]


def test_whitened_components_of_far_off_vectors(spark):
    rng = np.random.default_rng(5)
    # The mean is a million times the spread, and one direction doesn't vary.
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50) + 50_000_000
    x[:, 5] = x[:, 4]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)] + [(3, x[3].tolist(), "own")]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (903, [float("nan")] * 6, ""),
           (904, [float("inf")] * 6, ""), (905, [1.0], ""), (None, x[0].tolist(), "")]
    usable = whitening.usable_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3))
    fitted = whitening.fit_whitening(usable, components=6)
    got = whitening.whiten(usable, fitted)
    out = got.collect()
    assert got.columns == ["vec_id", "embedding", "whitened"] and len(out) == 302 and fitted.n == 302
    all_x = np.array([r["embedding"] for r in out])
    centred = all_x - 50_000_000 - (all_x - 50_000_000).mean(0)
    matrix = centred.T @ centred / len(centred)
    want = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(fitted.values, want[:5], rtol=1e-10) and fitted.trace == pytest.approx(want.sum())
    z = np.array([r["whitened"] for r in out])
    assert np.abs(z.T @ z / len(z) - np.eye(5)).max() < 1e-9
    assert whitening.identity_error(got) < 1e-9


def test_whitening_job(spark, tmp_path):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(200, 4)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1e30] * 4), (902, [float("nan")] * 4)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_vectors(spark, str(tmp_path)).collect()
    whole = np.floor(64 * x.astype(float)).astype(np.int64) + 1_000_000
    deviation = ((200 * whole - whole.sum(0)) ** 2).sum(1)
    centred = (whole - 1_000_000) - (whole - 1_000_000).mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 200)
    z = (centred @ axes / np.sqrt(values))[:, ::-1]
    assert len(got) == 800
    for r in got:
        i, c = r["vec_id"], r["component"] - 1
        assert (r["n"], r["deviation"]) == (200, deviation[i])
        assert abs(r["whitened"]) == pytest.approx(abs(z[i, c]), abs=1e-9)
        assert r["explained"] == pytest.approx(values[3 - c] / values.sum(), rel=1e-9) and r["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 2.0]), (2, [2.0, 2.0])]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_vectors(spark, str(tmp_path)).count() == 0
