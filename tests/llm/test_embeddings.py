"""Whitening and hard-negative mining against numpy over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pushtrail.llm.eigenpairs import largest_eigenpairs
from pushtrail.llm.hard_negatives import hard_negatives
from pushtrail.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, component string"
NAN, INFINITE = float("nan"), float("inf")
ODD = [(901, None, 1, "x"), (902, [1.0, None], 1, "x"), (903, [NAN, 1.0], 2, "x"), (904, [INFINITE, 1.0], 2, "x")]


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    vectors = random.standard_normal((400, 12)) * np.linspace(1, 0.1, 12)
    vectors[100:230] = vectors[100]  # one vector that many rows share
    return [(i, [float(np.float32(c)) for c in vector], i % 4, None) for i, vector in enumerate(vectors)]


@pytest.mark.parametrize(
    "eigenvalues",
    [[5.0] * 10 + [0.3, 0.2], [1e6, 1000, 1.01, 1.0, 0.99, 0.5], [3, 2, 1, 0, 0, 0], [1, 1 + 1e-8, 1 + 2e-8, 0.5], [2.0], [0.0, 0.0]],
)
def test_eigenpairs(eigenvalues):
    size = len(eigenvalues)
    turned, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))
    matrix = turned * eigenvalues @ turned.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = largest_eigenpairs(matrix, 4)
    want = sorted((e for e in eigenvalues if e > 0), reverse=True)[:4]
    scale = max(eigenvalues) or 1
    assert np.allclose(values, want, rtol=0, atol=1e-13 * scale) and len(values) == len(want)
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), rtol=0, atol=1e-13)


def test_whitening_equals_numpy(spark, rows):
    found = whitened_embeddings(spark.createDataFrame(rows + ODD, SCHEMA).repartition(3), components=5).collect()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in vector] for _, vector, _, _ in rows])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 5 * len(rows)
    for row in found:
        at = row["row"]["vec_id"]
        assert row["n"] == len(rows) and row["deviation"] == deviation[at] and row["identity_error"] < 1e-9
        assert abs(row["whitened"]) == pytest.approx(abs(want[at, row["component"] - 1]), abs=1e-9)
        assert row["explained"] == pytest.approx(values[::-1][row["component"] - 1] / values.sum(), rel=1e-9)


def test_whitening_without_variance(spark):
    same = [(i, [1.0, 2.0], 0, None) for i in range(5)]
    assert whitened_embeddings(spark.createDataFrame(same, SCHEMA)).count() == 0
    assert whitened_embeddings(spark.createDataFrame(ODD, SCHEMA)).count() == 0
    # Along a line there is one component; the shorter vector ends in a zero.
    line = whitened_embeddings(spark.createDataFrame([(1, [1.0], 0, None), (2, [1.0, 1.0], 0, None), (None, [1.0, 2.0], 0, None)], SCHEMA))
    assert line.where("component = 1").count() == line.count() == 3


def negatives_by_brute_force(rows, is_anchor):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x, found = np.array([[math.floor(256 * c) for c in r[1]] for r in rows]), set()
    for anchor in (i for i, r in enumerate(rows) if is_anchor(r[0])):
        scores = x @ x[anchor]
        order = [i for i in np.lexsort((ids, -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            best = [i for i in order if labels[i] != labels[anchor] and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            found |= {
                (int(ids[anchor]), int(ids[positive]), rank, int(ids[i]), int(scores[positive]), int(scores[i])) for rank, i in enumerate(best[:5], 1)
            }
    return found


def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch):
    from pushtrail.llm import hard_negatives as module

    # Small blocks, so that the best of several have to be put together.
    monkeypatch.setattr(module, "BLOCK_ROWS", 150)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(module, "FIRST_ROWS", 2)
    zero = [(1000, [0.0] * 12, 1, None)]
    odd = [*ODD, (None, [1.0] * 12, 1, None), (905, [1.0] * 12, None, None), rows[3]]
    found = hard_negatives(spark.createDataFrame(rows + zero + odd, SCHEMA), "vec_id % 10 = 0").collect()
    want = negatives_by_brute_force(rows + zero, lambda i: i % 10 == 0)
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").count() == 0
    assert hard_negatives(spark.createDataFrame([(10, [1.0], 1, None)], SCHEMA), "vec_id % 10 = 0").count() == 0


def test_hard_negatives_of_large_components(spark, rows):
    # Made-up vectors whose scores fit a long but not a double, and one row far larger than all others.
    large = [(i, [c * 1e6 for c in vector], label, None) for i, vector, label, _ in rows[:60]]
    for sizes in (large, rows[:60]):
        lone = (1001, [-1e12, *[0.0] * 11], 1, None), (1003, [0.0, 3e13, *[0.0] * 10], 3, None)
        table = [(i, [float(np.float32(c)) for c in vector], *rest) for i, vector, *rest in [*sizes, *lone]]
        if sizes is large:
            table = table[:60]
        whole = [(i, [math.floor(256 * c) for c in vector], label) for i, vector, label, _ in table]
        want = negatives_by_whole_numbers(whole)
        found = hard_negatives(spark.createDataFrame(table, SCHEMA), "vec_id % 10 = 0").collect()
        assert want and len(found) == len(want) and set(map(tuple, found)) == want


def negatives_by_whole_numbers(rows):
    found = set()
    for anchor, x, label in (r for r in rows if r[0] % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i, other == label) for i, y, other in rows if i != anchor)
        for positive, at, _ in [s for s in scored if s[2]][:5]:
            best = [(s, i) for s, i, same in scored if not same and -80 * positive <= -100 * s <= -100 * positive]
            found |= {(anchor, at, rank, i, -positive, -s) for rank, (s, i) in enumerate(best[:5], 1)}
    return found
