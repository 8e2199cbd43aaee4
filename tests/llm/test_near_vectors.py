"""Linked vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from millwright.llm import near_vectors as near


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_equals_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(7)
    centres = draw.standard_normal((30, 24))
    rows = [(centres[i % 30] + draw.standard_normal(24) * draw.choice([0.05, 0.3, 0.5])).tolist() for i in range(500)]
    rows += rows[:40] * 2 + [[0.0] * 24, None, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23]
    good = [i for i, r in enumerate(rows) if r and None not in r and np.isfinite(r).all() and any(r)]
    x = np.array([rows[i] for i in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    label = np.arange(len(x))
    for _ in range(50):
        label = np.minimum(label, np.where(linked, label[None, :], len(x)).min(axis=1))
    wanted = {i: (0, i, True) for i in range(len(rows))} | {i: (int(linked[k].sum()), good[label[k]], good[label[k]] == i) for k, i in enumerate(good)}
    found = near.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == wanted


def test_odd_tables(spark):
    kind = "label int, vec_id long, embedding array<float>"
    assert near.near_vectors(spark.createDataFrame([], kind)).count() == 0
    rows = [(1, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, None, [1.0, 0.0]), (None, 3, None)]
    found = near.near_vectors(spark.createDataFrame(rows, kind)).collect()
    assert len(found) == 4 and all(r.kept for r in found)


def test_one_id_with_two_vectors(spark):
    rows = [(1, [1.0, 0.0]), (7, [1.0, 0.01]), (7, [0.0, 1.0])]
    found = near.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (7, 0, 7, True), (7, 1, 1, False)]
