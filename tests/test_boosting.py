"""Boosted trees on small made-up rows, against splits found by trying them all."""

from __future__ import annotations

import numpy as np
import pytest

from millwright.operators import boosting
from millwright.operators.boosting import ModelParams

ALL_ROWS = {"row_sampling": 1.0, "feature_sampling": 1.0}


def test_one_split_is_the_best_of_all(spark):
    random = np.random.default_rng(5)
    rows = [(float(a), float(b), float(10 * (a > 6) + 3 * (b > 2) + random.normal())) for a, b in random.integers(0, 12, (90, 2))]
    params = ModelParams(trees=1, depth=1, **ALL_ROWS)
    frame = spark.createDataFrame(rows, "a double, b double, y double")
    model = boosting.fit_trees(frame, ("a", "b"), "y", params)
    mean = sum(r[2] for r in rows) / len(rows)

    def pull(errors):  # leaf value before the learning rate, and what the leaf gains
        total = sum(errors)
        kept = np.sign(total) * max(abs(total) - 0.3, 0)
        return kept / (len(errors) + 1.5), kept**2 / (len(errors) + 1.5)

    best = None
    for column in (0, 1):
        for cut in range(12):
            sides = [[r[2] - mean for r in rows if (r[column] > cut) == right] for right in (False, True)]
            if min(map(len, sides)) >= 3:
                (low, gain_low), (high, gain_high) = map(pull, sides)
                best = max(best or (0,), (gain_low + gain_high, column, cut, low, high))
    _, column, cut, low, high = best
    for r in frame.withColumn("p", model.prediction()).collect():
        assert r["p"] == pytest.approx(mean + 0.08 * (high if r[column] > cut else low))


def test_tree_is_the_same_however_rows_are_spread(spark):
    random = np.random.default_rng(6)
    bins = random.integers(0, 30, (5, 4000)).astype(np.uint8)
    errors = np.rint(bins[0] * 2.0 - 40 * (bins[1] > 11) * (bins[2] > 20) + random.integers(-5, 5, 4000))
    params = ModelParams(**ALL_ROWS)
    trees = []
    for parts in (1, 7):
        blocks = [((i, 0), b, e) for i, (b, e) in enumerate(zip(np.array_split(bins, parts, axis=1), np.array_split(errors, parts)))]
        tracker, group = spark.sparkContext.statusTracker(), f"trees over {parts} blocks"
        spark.sparkContext.setJobGroup(group, group)
        trees.append(boosting.grow(spark.sparkContext.parallelize(blocks, parts), [], np.arange(5), 0, params, np.zeros(5)))
        assert len(tracker.getJobIdsForGroup(group)) == params.depth  # one pass over the rows for each level
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    one, seven = trees
    assert (one.feature == seven.feature).all() and (one.cut == seven.cut).all() and np.allclose(one.leaf, seven.leaf)
    assert np.square(errors - one.values(bins) / params.step).mean() < 0.2 * errors.var()


def test_models_grown_together_share_passes_and_equal_those_grown_alone(spark):
    random = np.random.default_rng(7)
    rows = [(int(a), int(b), int(9 * (a > 6) * (b > 2) + random.integers(0, 4))) for a, b in random.integers(0, 12, (400, 2))]
    frame = spark.createDataFrame(rows, "a int, b int, y int").coalesce(1)
    frames = [frame.filter("a < 9"), frame.filter("a < 0"), frame]
    params = ModelParams(trees=6, depth=2)
    tracker, jobs = spark.sparkContext.statusTracker(), []
    grow_together = boosting.grow_together

    def counted(*arguments):
        group = f"tree {len(jobs)}"
        spark.sparkContext.setJobGroup(group, group)
        trees = grow_together(*arguments)
        jobs.append(len(tracker.getJobIdsForGroup(group)))
        return trees

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "grow_together", counted)
        fitted = boosting.fit_together(frames, ("a", "b"), "y", params)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == params.trees and max(jobs) <= params.depth  # not once more for each model
    assert [len(model.trees) for model in fitted] == [6, 0, 6]
    for rows_of, model in zip(frames, fitted):
        alone = boosting.fit_trees(rows_of, ("a", "b"), "y", params)
        both = frame.select(model.prediction().alias("p"), alone.prediction().alias("q")).collect()
        assert [r["p"] for r in both] == pytest.approx([r["q"] for r in both])
