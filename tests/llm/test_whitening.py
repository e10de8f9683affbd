"""Whitened embeddings, against a dense eigenvalue decomposition."""

import numpy as np
import pytest

from flightdeck.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, component string")


def dense(data, count):
    x = np.unique(np.floor(64 * data.astype(float)).astype(np.int64) + 1_000_000, axis=0)
    mean = x.sum(axis=0) / len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, mean, values[::-1][:count], vectors[:, ::-1][:, :count], values.sum()


@pytest.mark.parametrize("width, rank", [(24, 24), (5, 5), (20, 6)])
def test_equals_the_dense_decomposition(spark, width, rank):
    random = np.random.default_rng(width)
    data = (random.normal(size=(700, rank)) * np.linspace(1, 4, rank) @ random.normal(size=(rank, width))).astype(np.float32)
    data = np.floor(data)  # whole numbers, so that measuring them keeps the rank
    data[300:500] = data[7]
    if rank < width:
        data[:, rank:] = data[:, :1] - data[:, 1:2]
    odd = [None, [], [1.0], [None] * width, [float("nan")] * width, [float("-inf")] + [1.0] * (width - 1)]
    rows = [(n, v.tolist(), "a", "b") for n, v in enumerate(data)] + [(900 + n, v, "a", "b") for n, v in enumerate(odd)]
    got = whitening.whitened_embeddings(table(spark, [*rows, rows[3]])).collect()
    x, mean, values, vectors, total = dense(data, 16)
    count = int((values > 1e-6 * values[0]).sum())
    assert count == min(rank, 16) and len(got) == 701 * count
    assert {r.n for r in got} == {len(x)} and {r.vec_id for r in got} == set(range(700))
    own = np.floor(64 * data.astype(float)).astype(np.int64) + 1_000_000
    want = (own - mean) @ vectors[:, :count] / np.sqrt(values[:count])
    mine = np.zeros((700, count))
    for r in got:
        mine[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(own[r.vec_id], x.sum(axis=0)))
        assert r.explained == pytest.approx(values[r.component - 1] / total, rel=1e-9)
        assert r.identity_error < 1e-8
    signs = np.sign((mine * want).sum(axis=0))
    assert np.abs(mine * signs - want).max() < 1e-7


def test_few_components_settle_before_all_dimensions_are_used():
    random = np.random.default_rng(1)
    x = random.normal(size=(500, 100)) * 0.5 ** np.arange(100)
    calls = []

    class Local:
        def left(self, short, earlier):
            calls.append(1)
            u = x @ short
            return x.T @ u, (x @ earlier).T @ u, u @ u

    values, vectors = whitening.bidiagonalise(Local(), 100, 3)
    _, want, right = np.linalg.svd(x)
    assert values == pytest.approx(want[:3]) and len(calls) < 100
    assert np.abs(np.abs((right[:3] @ vectors).diagonal()) - 1).max() < 1e-12


def test_tables_without_variance(spark):
    assert whitening.whitened_embeddings(table(spark, [])).collect() == []
    same = [(n, [1.0, 2.0], "a", "b") for n in range(3)]
    assert whitening.whitened_embeddings(table(spark, same)).collect() == []
    assert whitening.whitened_embeddings(table(spark, [(1, None, "a", "b")])).collect() == []
