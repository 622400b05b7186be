import numpy as np
import pytest

from rosterflow.llm.whitening import leading_eigenvectors, whiten


def plain(vectors, k):
    """Whitening by a dense eigenvalue problem."""
    x = np.floor(256 * np.array(vectors, np.float64))
    fit = np.unique(x, axis=0)
    value, direction = np.linalg.eigh(np.cov(fit.T, bias=True))
    value, direction = value[::-1][:k], direction[:, ::-1][:, :k]
    return x, fit, (x - fit.mean(axis=0)) @ direction / np.sqrt(value), value / np.cov(fit.T, bias=True).trace()


def test_whitened_vectors_equal_those_of_a_dense_solver(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    stored = {r.vec_id: r.embedding for r in rows.collect() if r.embedding is not None}
    ids = sorted(stored)
    x, fit, want, explained = plain([stored[i] for i in ids], 4)
    got = {(r.vec_id, r.component): r for r in whiten(rows).collect()}
    assert len(got) == 4 * len(ids)
    for c in range(4):
        mine = np.array([got[i, c + 1].whitened for i in ids])
        sign = np.sign(mine @ want[:, c])
        assert np.abs(mine - sign * want[:, c]).max() < 1e-8
        assert got[ids[0], c + 1].explained == pytest.approx(explained[c], rel=1e-10)
    one = got[ids[3], 1]
    far = sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[3], fit.sum(axis=0)))
    assert (one.n, one.deviation) == (len(fit), far) and one.identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0], 1), (1, [0.0, 1.0], 2), (2, None, 3), (3, [nan, 1.0], 4), (4, [inf, 0.0], 5), (5, [None, 1.0], 6),
            (6, [], 7), (None, [1.0, 1.0], 8), (7, [1.0], 9), (8, [3.0, 5.0], 10)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component long")
    got = whiten(df).collect()
    assert sorted({r.vec_id for r in got if r.vec_id is not None}) == [1, 8] and len(got) == 4 * 2
    assert {r.n for r in got} == {3}
    assert whiten(df.limit(0)).count() == 0
    assert whiten(df.where("component <= 3")).count() == 0  # one distinct vector has no variance
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1e30]) for i in range(5)], "vec_id long, embedding array<double>")
    found = whiten(line).collect()
    assert {r.component for r in found} == {1} and found[0].explained == pytest.approx(1)


@pytest.mark.parametrize("spectrum", [np.linspace(1, 2, 200), np.ones(90), 10.0 ** -np.arange(40), np.r_[5.0, np.zeros(60)],
                                      np.r_[1e6, 1.0, 0.9, 0.8, np.full(80, 0.5)]])
def test_eigenvectors_of_hard_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    a = (turn * spectrum) @ turn.T
    value, vector = leading_eigenvectors(lambda q: a @ q, len(a), 4)
    assert np.allclose(value, np.sort(spectrum)[::-1][:4], atol=1e-11 * spectrum.max())
    assert np.abs(a @ vector - vector * value).max() < 1e-11 * spectrum.max()
