"""Whitened embeddings against direct computation."""

import numpy as np
import pytest

from pulsewatch.llm.whitening import OFFSET, SCALE, symmetric_eigen, whiten

VECTOR = "vec_id long, embedding array<float>, component string, n string"


def direct(vectors):
    """Whitened rows, eigenvalues and exact deviations, computed at once."""
    x = np.floor(SCALE * np.asarray(vectors, float)) + OFFSET
    away = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole)]
    deviation = [sum((len(x) * v - s) ** 2 for v, s in zip(row, sums)) for row in whole]
    return away @ axes / np.sqrt(np.maximum(values, 1e-300)), values, deviation


def test_whitening_matches_direct_computation(spark):
    rng = np.random.default_rng(3)
    rows = (rng.standard_normal((400, 12)) * np.arange(1, 13) @ rng.standard_normal((12, 12))).astype(np.float32)
    odd = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    table = [(k, r.tolist(), "own", "own") for k, r in enumerate(rows)] + [(900 + k, v, "own", "own") for k, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(table, VECTOR).repartition(7), components=5).collect()
    expected, values, deviation = direct(rows)
    assert len(found) == 5 * len(rows) and {r["vec_id"] for r in found} == set(range(len(rows)))
    got = np.zeros((len(rows), 5))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert (r["n"], r["deviation"]) == (len(rows), deviation[r["vec_id"]])
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    signs = np.sign((got * expected[:, :5]).sum(axis=0))
    assert np.abs(got * signs - expected[:, :5]).max() < 1e-8


def test_repeated_short_and_constant_vectors(spark):
    rows = [(1, [1.0, 5.0, 2.0], "", ""), (1, [1.0, 5.0, 2.0], "", ""), (2, [3.0, 5.0], "", ""), (None, [], "", "")]
    found = whiten(spark.createDataFrame(rows, VECTOR), components=8).collect()
    assert len(found) == 4 * 3  # no more components than dimensions
    assert sorted(r["vec_id"] or 0 for r in found if r["component"] == 1) == [0, 1, 1, 2]
    same = whiten(spark.createDataFrame(rows[:2], VECTOR), components=2).collect()
    assert {(r["whitened"], r["explained"], r["deviation"]) for r in same} == {(0.0, 0.0, 0)}
    nothing = whiten(spark.createDataFrame(rows[:0], VECTOR), components=2)
    assert nothing.collect() == [] and "identity_error" in nothing.columns


@pytest.mark.parametrize("values", [
    np.arange(1.0, 33.0),
    np.concatenate([7 + 1e-9 * np.arange(8), np.arange(24)]),
    np.concatenate([np.full(10, 5.0), np.zeros(22)]),
])
def test_eigenvectors_of_spread_close_and_equal_values(values):
    axes, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((32, 32)))
    matrix = axes * values @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = symmetric_eigen(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-12)
    exact = matrix.astype(np.longdouble)
    assert np.abs(exact @ vectors - vectors * found).max() < 5e-14
    assert np.abs(vectors.T @ vectors - np.eye(32)).max() < 2e-15
