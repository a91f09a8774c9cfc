"""Whitening against NumPy's solution in double precision."""

import numpy as np
import pytest

from pricewise.llm import whitening

RANDOM = np.random.default_rng(11)
SPECTRA = {
    "apart": np.linspace(1, 5, 40), "steep": 10.0 ** -np.arange(40), "equal": np.r_[np.full(20, 3.0), np.linspace(1, 2, 20)],
    "close clusters": np.r_[np.full(10, 3.0), np.full(10, 3.0 + 1e-7), np.linspace(1, 2, 20)],
    "all close": np.linspace(1, 1.00001, 40), "zero": np.zeros(40),
}


@pytest.mark.parametrize("values", SPECTRA.values(), ids=SPECTRA.keys())
def test_refined_eigenvectors(values):
    turn = np.linalg.qr(RANDOM.normal(size=(40, 40)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


def white(spark, rows):
    schema = "vec_id long, embedding array<float>, steps string, n string"
    table = whitening.steps(spark.createDataFrame([(*row, "x", "y") for row in rows], schema))
    found = whitening.fit(table.select("steps").distinct())
    return found, [] if found is None else sorted(whitening.whiten(table, found).collect(), key=lambda r: (r.vec_id, r.component))


def test_whitened_vectors_equal_a_plain_solution(spark):
    vectors = (RANDOM.normal(size=(300, 12)) * np.linspace(3, 1, 12)).astype(np.float32)
    vectors[200:] = vectors[5]  # a third are copies, which count once
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (905, [1e30] * 12),
           (906, [1.0])]
    found, rows = white(spark, [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(0, vectors[0].tolist())])
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    fitted = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    plain = (x - fitted.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(rows) == 4 * 301 and found.n == 200
    own = np.array([r.whitened for r in rows if r.vec_id]).reshape(-1, 4)
    assert np.abs(own * np.sign((own * plain[1:]).sum(axis=0)) - plain[1:]).max() < 1e-10
    assert np.allclose(found.explained, values[:-5:-1] / values.sum()) and found.identity_error < 1e-10
    exact = [sum((200 * int(a) - int(s)) ** 2 for a, s in zip(v, fitted.sum(axis=0))) for v in x]
    assert all(r.deviation == exact[r.vec_id] and r.n == 200 for r in rows)


def test_vectors_without_variance(spark):
    found, rows = white(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert found.n == 1 and [(r.vec_id, r.component) for r in rows] == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert all(r.deviation == 0 and r.whitened is None and r.identity_error is None for r in rows)
    assert white(spark, [(1, None)]) == (None, [])
