"""Whitened vectors against numpy's own eigenvectors, and the driver's two matrix steps by themselves."""

import numpy as np
import pytest

from starmart.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, whitened int"


def test_factor_and_rotation():
    random = np.random.default_rng(5)
    for rank, size in ((7, 7), (3, 9), (1, 1), (0, 4)):
        points = random.normal(size=(40, rank)) @ random.normal(size=(rank, size)) * 100
        scatter = points.T @ points
        factor = pivoted_cholesky(scatter)
        assert factor.shape == (size, rank)
        assert np.allclose(factor @ factor.T, scatter)
        columns = orthogonal_columns(factor)
        assert np.allclose(columns @ columns.T, scatter)
        lengths = (columns**2).sum(0)
        assert np.allclose(lengths, np.linalg.eigvalsh(scatter)[::-1][:rank])
        assert np.allclose(columns.T @ columns, np.diag(lengths), atol=1e-9 * max([1, *lengths]))


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(7)
    mixed = random.normal(size=(400, 12)) @ random.normal(size=(12, 12)) / 8
    return np.vstack([mixed, mixed[:30]]).astype(np.float32)


def test_whitened_vectors_equal_a_direct_solution(spark, vectors):
    odd = [None, [], [1.0, 2.0], [float("nan")] * 12, [None] + [0.5] * 11, [float("inf")] * 12]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == list(range(len(vectors)))
    x = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    direct = centred @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    ours = np.array([r.whitened for r in found])
    assert np.allclose(ours * np.sign((ours * direct).sum(0)), direct, atol=1e-8)
    assert [int(r.deviation) for r in found] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(found[0].explained, values[:-5:-1] / values.sum())
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9


def test_few_dimensions_and_no_variance(spark):
    same = whiten(spark.createDataFrame([(1, [0.5, 0.25], "", 0), (1, [0.5, 0.25], "", 0)], SCHEMA)).collect()
    assert [(r.vec_id, r.n, int(r.deviation), r.whitened, r.explained) for r in same] == [
        (1, 2, 0, [None, None], [0.0, 0.0])
    ] * 2
    line = whiten(spark.createDataFrame([(None, [-1.0, -1.0], "", 0), (2, [1.0, 1.0], "", 0)], SCHEMA)).collect()
    assert sorted(round(r.whitened[0], 9) for r in line) == [-1.0, 1.0]
    assert all(r.whitened[1] is None for r in line)
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_far_entries_keep_exact_deviations(spark):
    rows = [(i, [x, 0.0], "", 0) for i, x in enumerate([1e9, -1e9, 3e30])]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()
    x = [min(int(np.floor(np.float32(v[1][0]).astype(float) * 1024)), 2**40) for v in rows]
    assert [int(r.deviation) for r in found] == [(3 * v - sum(x)) ** 2 for v in x]
