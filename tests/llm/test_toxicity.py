"""Ordinal regression: gradient, order of grades and held-out accuracy."""

from __future__ import annotations

import numpy as np

from millwright.llm import toxicity

# harmless invented words stand for insults in this test
MILD, SEVERE = ["grumbel", "snorfel"], ["vraxon", "kruldan"]
PLAIN = ["tree", "house", "river", "stone", "cloud", "table", "window", "garden"]


def text(draw, bad):
    return " ".join([*draw.choice(PLAIN, 20), *(draw.choice(MILD + SEVERE, bad) if bad else [])])


def test_recovers_proportional_odds():
    draw = np.random.default_rng(4)
    x = draw.random((6000, 3)) < 0.5
    latent = x @ np.array([2.0, -1.0, 0.5]) + draw.logistic(size=6000)
    weights, thresholds = toxicity.fit_cumulative_link(*x.nonzero(), np.digitize(latent, [0.5, 2.0]), 3)
    assert np.allclose(weights, [2, -1, 0.5], atol=0.2) and np.allclose(thresholds, [0.5, 2.0], atol=0.2)


def test_held_out_and_odd_rows(spark):
    draw = np.random.default_rng(5)
    counts = [int(n) for n in draw.choice([0, 0, 0, 1, 2, 6], 900)]
    docs = spark.createDataFrame([(i, text(draw, n)) for i, n in enumerate(counts)] + [(9000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(n > 0)) for i, n in enumerate(counts) if i < 600] + [(9000, 1), (9001, 1), (600, None)], "doc_id long, toxic int")
    graded = toxicity.graded_sample(docs, labels)
    assert {r.grade for r in graded.collect()} == {0, 1, 2}
    model = toxicity.fit_severity_model(graded)
    assert model.thresholds == sorted(model.thresholds)
    found = {r.doc_id: r.p for r in docs.select("doc_id", toxicity.predict_severity(spark, model).alias("p")).collect()}
    assert np.mean([(found[i].toxic_probability >= toxicity.TOXIC_PROBABILITY) == (counts[i] > 0) for i in range(600, 900)]) > 0.97
    mean = lambda n: np.mean([found[i].severity for i in range(600, 900) if counts[i] == n])
    assert mean(0) < mean(1) < mean(6)
    assert found[9000].toxic_probability < 0.5


def test_nothing_to_learn(spark):
    model = toxicity.fit_severity_model(spark.createDataFrame([], "text string, grade int"))
    assert spark.createDataFrame([("x",)], "text string").select(toxicity.predict_severity(spark, model).alias("p")).first().p.severity < 0.01
