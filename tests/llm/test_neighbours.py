"""Neighbours found against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from millwright.llm import neighbours


@pytest.mark.parametrize("block_rows", [64, 4096])
def test_recall_and_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(3)
    x = np.concatenate([draw.standard_normal((2500, 32)), draw.standard_normal(32) + 0.1 * draw.standard_normal((400, 32)), np.tile(draw.standard_normal(32), (100, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(frame, frame.where("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(len(x)), -score.round(12)))[:5]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in mine)
        hits += len({r.vec_id for r in mine} & set(best.tolist()))
        if q >= 2900:
            assert [r.vec_id for r in mine] == best.tolist()
    assert {r.query_id for r in found} == set(range(0, 3000, 50))
    assert hits >= 0.9 * 5 * 60


def test_few_rows(spark):
    kind = "label int, vec_id long, embedding array<float>"
    none = spark.createDataFrame([], kind)
    assert neighbours.nearest_vectors(none, none).count() == 0
    few = spark.createDataFrame([(1, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.0, 1.0]), (3, None, [1.0, 1.0])], kind)
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest_vectors(few, few).orderBy("query_id").collect()] == [(1, 2), (2, 1)]


def test_small_groups_with_a_centroid_of_their_own(spark, monkeypatch):
    """A group of three vectors and a lone one still get all their neighbours."""
    draw = np.random.default_rng(4)
    axes = np.eye(8)[:3]
    x = np.concatenate([axes[0] + 0.1 * draw.standard_normal((30, 8)), axes[1] + 0.001 * draw.standard_normal((3, 8)), axes[2:]])
    monkeypatch.setattr(neighbours, "fit_index", lambda *_: neighbours.link(axes, 1.2))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(frame, frame.where("vec_id >= 30")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for q in range(30, 34):
        score = unit @ unit[q]
        score[q] = -2
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.vec_id for r in mine] == (-score).argsort()[:5].tolist()
