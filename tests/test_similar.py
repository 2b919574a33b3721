"""Nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from pomona.operators import similar


def vectors(spark, x: np.ndarray):
    return spark.createDataFrame([(f"p{i:05d}", v) for i, v in enumerate(x.astype(np.float32).tolist())], "path string, features array<float>")


def share_as_near(x: np.ndarray, rows: list, k: int) -> float:
    """Rows whose neighbour is no farther than the true k-th one. Checks that each path has k different others at the right distance."""
    x = x.astype(np.float32).astype(float)
    by_path: dict[int, list] = {}
    for r in rows:
        by_path.setdefault(int(r.path[1:]), []).append((r.rank, int(r.neighbour[1:]), r.distance))
    assert len(by_path) == len(x)
    good = 0
    for i, found in by_path.items():
        found.sort()
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        others = [j for _, j, _ in found]
        assert [r for r, _, _ in found] == list(range(1, k + 1)) and len(set(others)) == k and i not in others
        assert np.allclose([e for _, _, e in found], d[others], atol=1e-5) and all(a[2] <= b[2] for a, b in zip(found, found[1:]))
        limit = np.sort(np.delete(d, i))[k - 1]
        good += sum(e <= limit + 1e-9 for _, _, e in found)
    return good / len(rows)


def test_small_sets_are_exact_and_equal_vectors_are_neighbours(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1, (80, 6))
    x[10:40] = x[10]  # more equal vectors than neighbours asked for
    x[50:53] = x[50]
    assert share_as_near(x, similar.similar_vectors(vectors(spark, x), 6).collect(), 5) == 1


def test_few_others(spark):
    x = np.array([[0.0, 0], [3, 4], [0, 1]])
    got = {(r.path, r.rank): (r.neighbour, r.distance) for r in similar.similar_vectors(vectors(spark, x), 2).collect()}
    assert got[("p00000", 1)] == ("p00002", 1.0) and got[("p00000", 2)] == ("p00001", 5.0) and len(got) == 6
    assert similar.similar_vectors(vectors(spark, x[:1]), 2).count() == 0


@pytest.mark.parametrize("block", [4096, 100])
def test_cells_find_nearly_all_true_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "ONE_CELL", 500)
    monkeypatch.setattr(similar, "BLOCK", block)
    rng = np.random.default_rng(2)
    classes = rng.normal(0, 1, (12, 20))
    x = classes[rng.integers(0, 12, 2500)] + rng.normal(0, 0.4, (2500, 20))
    assert share_as_near(x, similar.similar_vectors(vectors(spark, x), 20).collect(), 5) >= 0.93
