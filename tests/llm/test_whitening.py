"""Whitening against a direct computation in double precision."""

import numpy as np
import pytest

from tradeflow.llm.whitening import eigenvectors, quantised, whitened

RANDOM = np.random.default_rng(11)


def orthogonal(size):
    return np.linalg.qr(RANDOM.normal(size=(size, size)))[0]


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 100, 40),
        np.r_[5.0, 5 + 1e-9, 5 + 2e-9, np.linspace(10, 20, 20)],
        np.r_[np.ones(6), 2 + 1e-7 * np.arange(6), 3.0],
        np.r_[np.zeros(5), 1e-12, 1.0],
        np.array([4.0]),
    ],
)
def test_refined_eigenvectors(values):
    axes = orthogonal(len(values))
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert found == pytest.approx(np.sort(values)[::-1], abs=1e-14 * values.max() * len(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15 * 4
    assert np.abs(matrix @ vectors - vectors * found).max() < 4e-15 * values.max()


def test_eigenvectors_of_nothing():
    values, vectors = eigenvectors(np.zeros((3, 3)))
    assert values.tolist() == [0, 0, 0] and np.abs(vectors.T @ vectors - np.eye(3)).max() == 0


def test_quantised_drops_what_it_cannot_count(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, []), (7, [1e30, 0.0])]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, vector string")
    assert sorted((r["vec_id"], r["vector"]) for r in quantised(frame).collect()) == [(1, [32, -1]), (6, [])]


def test_whitened_vectors(spark):
    dimensions, offset = 20, 10**6
    block = np.floor(RANDOM.normal(size=(400, dimensions)) @ np.diag(np.arange(1, 21)) @ orthogonal(dimensions) * 9)
    block = block.astype(int) + offset
    rows = [(i, vector.tolist()) for i, vector in enumerate(block)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)] + [(2000, [1, 2]), (2001, [])]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, vector array<long>, n string").repartition(7)
    found = {row["vec_id"]: row for row in whitened(frame, 16).collect()}
    assert set(found) == {i for i, _ in rows[:-2]}

    centred = block - block.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(block))
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :16]
    got = np.array([found[i]["whitened"] for i in range(len(block))])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert found[0]["explained"] == pytest.approx(values[::-1][:16] / values.sum())
    assert found[0]["n"] == 400 and found[0]["identity_error"] < 1e-10
    assert found[1005]["whitened"] == found[7]["whitened"]
    total = block.sum(axis=0).tolist()
    assert found[3]["deviation"] == sum((400 * int(x) - s) ** 2 for x, s in zip(block[3], total))


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    rows = whitened(same).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in rows] == [(1, 0, [0.0, 0.0], [0.0, 0.0], 0.0)] * 2
    line = spark.createDataFrame([(1, [0, 0]), (2, [2, 2])], "vec_id long, vector array<long>")
    assert [r["whitened"][1] for r in whitened(line).collect()] == [0.0, 0.0]
    assert whitened(same.limit(0)).count() == 0
