"""Whitened components against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from plotspark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


@pytest.mark.parametrize("spectrum", [
    np.r_[9.0, 5, 4, 3, np.linspace(2, 0.1, 60)], np.r_[1e6, 10, 9, 8, np.linspace(7.9, 7, 60)],
    np.ones(64), np.r_[np.full(40, 3.0), np.full(24, 1.0)], np.r_[5.0, 1, np.zeros(62)], 0.5 ** np.arange(64)])
def test_eigenpairs_of_known_matrices(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((64, 64)))[0]
    matrix = turn * spectrum @ turn.T
    values, found = whitening.leading_eigenpairs(lambda block: matrix @ block, 64, 4)
    assert np.allclose(values, np.sort(spectrum)[::-1][:4], rtol=1e-9, atol=1e-9)
    assert np.allclose(found.T @ found, np.eye(4), atol=1e-10)
    assert np.linalg.norm(matrix @ found - found * values) <= 1e-11 * spectrum.max()


def test_filter_needs_few_passes():
    passes = []
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((300, 300)))[0]
    matrix = turn * np.linspace(1, 0, 300) ** 2 @ turn.T
    whitening.leading_eigenpairs(lambda block: (passes.append(block.shape[1]), matrix @ block)[1], 300, 4)
    assert max(passes) < 300 and len(passes) < 120


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 12)) * np.r_[3, 2, 1.5, 1, np.full(8, 0.3)]).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(400 + i, vectors[0].tolist(), None, None) for i in range(200)]
    rows += [(None, vectors[1].tolist(), "x", 1), (700, [1.0, 2.0], "x", 1), (701, [], "x", 1), rows[5]]
    odd = [(800, None, "x", 1), (801, [1.0, None], "x", 1), (802, [float("nan")] * 12, "x", 1), (803, [float("inf")], "x", 1)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()

    table = np.zeros((len(rows), 12), np.int64)
    for place, row in zip(table, rows):
        place[:len(row[1])] = np.floor(256 * np.array(row[1]))
    fit = np.unique(table, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (table - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * len(rows)
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    for component in range(1, 5):
        mine = sorted((str(r.vec_id), r.deviation, r.whitened) for r in found if r.component == component)
        theirs = sorted((str(row[0]), int(((n * x - sums) ** 2).sum()), e)
                        for row, x, e in zip(rows, table, expected[:, component - 1]))
        assert [m[:2] for m in mine] == [t[:2] for t in theirs]
        a, b = (np.array([x[2] for x in side]) for side in (mine, theirs))
        assert min(np.abs(a - b).max(), np.abs(a + b).max()) < 1e-8
        share = values[::-1][component - 1] / values.sum()
        assert all(r.explained == pytest.approx(share, rel=1e-9) for r in found if r.component == component)


def test_too_little_to_whiten(spark):
    same = [(i, [1.0, 2.0, 3.0], None, None) for i in range(5)]
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame(same, SCHEMA)).count() == 0
    two = whitening.whiten(spark.createDataFrame([*same, (9, [1.0, 2.0, 1e30], None, None)], SCHEMA)).collect()
    assert {r.component for r in two} == {1} and {abs(round(r.whitened, 9)) for r in two} == {1.0}
    assert {r.deviation for r in two} == {None}
