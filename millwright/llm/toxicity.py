"""Severity of toxic language by cumulative-link ordinal regression.

One set of weights over sparse text features and one threshold per step between
neighbouring grades give the probability that a text is at least of each grade.
Their sum is the expected severity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millwright.llm.frames import arrow_column, bounded_sample, map_arrow, slices, stored

#: About so many labelled documents are used for training.
TRAINING_DOCUMENTS = 12_000
#: Features kept, by strength of their link with the grade; rarer ones than this many documents are left out.
FEATURES, LEAST_DOCUMENTS = 4096, 4
#: Standard deviations by which a feature's share of toxic texts must differ from the average.
LEAST_SURPRISE = 4
STEM_LETTERS = 4
STEPS, PENALTY = 600, 5e-5
#: A text counts as toxic from this probability of any grade above 0.
TOXIC_PROBABILITY = 0.3

_WORD = re.compile(r"[^\W\d_]+")


class SeverityModel(NamedTuple):
    weights: dict[str, float]
    #: Rising; the probability of a grade above i is logistic(sum of weights - thresholds[i]).
    thresholds: list[float]


def text_features(text: str | None) -> set[str]:
    """Distinct lower-cased words, and the first letters of all but the shortest marked by a star."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {word[:STEM_LETTERS] + "*" for word in words if len(word) >= STEM_LETTERS}


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_severity_model(graded: DataFrame) -> SeverityModel:
    """Fit on ``text`` and ``grade`` (0, 1, 2 ...); rows without a grade teach nothing.

    ``graded`` is a sample of bounded size. Spark counts in how many of its
    texts each feature occurs by grade and keeps the ``FEATURES`` whose texts
    differ most in grade from chance. Only those features come to the driver.
    """
    sample = graded.where("grade is not null").select("text", F.col("grade").cast("int"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, grades in zip(slices(batch.column(0)), slices(batch.column(1))):
                found = [list(text_features(text)) for text in texts]
                yield pa.record_batch([pa.array(grades, pa.int32()), pa.array(found, pa.list_(pa.string()))], names=["grade", "features"])

    rows = stored(map_arrow(sample, features, "grade int, features array<string>").withColumn("row", F.monotonically_increasing_id()), "severity-rows")
    total, above = rows.agg(F.count("*"), F.coalesce(F.avg((F.col("grade") > 0).cast("double")), F.lit(0.0))).first()
    found = rows.select("grade", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), F.sum((F.col("grade") > 0).cast("int")).alias("hits"))
    surprise = F.abs(F.col("hits") - F.col("n") * above) / F.sqrt(F.col("n") * max(above * (1 - above), 1e-9))
    best = found.where(F.col("n") >= LEAST_DOCUMENTS).where(surprise > LEAST_SURPRISE).orderBy(surprise.desc(), "feature").limit(FEATURES)
    names = [row.feature for row in best.select("feature").collect()]
    number = {name: i for i, name in enumerate(names)}
    wanted = F.array_intersect("features", F.lit(names) if names else F.array().cast("array<string>"))
    data = rows.select("grade", wanted.alias("features")).collect()  # bounded by the sample and FEATURES
    grades = np.array([row.grade for row in data], dtype=np.int64)
    if not len(grades) or grades.max() < 1:
        return SeverityModel({}, [30.0])
    sizes = [len(row.features) for row in data]
    feature = np.array([number[name] for row in data for name in row.features], dtype=np.int64)
    weights, thresholds = fit_cumulative_link(np.repeat(np.arange(len(data)), sizes), feature, grades, len(names))
    return SeverityModel({name: float(w) for name, w in zip(names, weights)}, thresholds.tolist())


def fit_cumulative_link(row: np.ndarray, feature: np.ndarray, grades: np.ndarray, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds of the likeliest proportional-odds model.

    ``row`` and ``feature`` list the non-zero entries of the feature matrix.
    Thresholds are a first value and positive steps, so that they stay in order.
    """
    top = int(grades.max())
    share = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-6, 1 - 1e-6)
    start = np.maximum.accumulate(np.log((1 - share) / share))
    values = np.concatenate([np.zeros(features), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    n = np.arange(len(grades))
    for step in range(1, STEPS + 1):
        weights, raw = values[:features], values[features:]
        thresholds = np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))
        score = np.bincount(row, weights[feature], len(grades))
        over = _logistic(score[:, None] - thresholds)  # of a grade above 0, 1, ...
        steps = np.hstack([np.ones((len(grades), 1)), over, np.zeros((len(grades), 1))])
        slope = steps * (1 - steps)
        chance = np.maximum(steps[n, grades] - steps[n, grades + 1], 1e-12)
        by_score = -(slope[n, grades] - slope[n, grades + 1]) / chance / len(grades)
        by_threshold = np.zeros((len(grades), top + 2))
        by_threshold[n, grades] += slope[n, grades] / chance
        by_threshold[n, grades + 1] -= slope[n, grades + 1] / chance
        each = by_threshold[:, 1:-1].mean(axis=0)
        tail = np.cumsum(each[::-1])[::-1]
        gradient = np.concatenate([np.bincount(feature, by_score[row], features) + PENALTY * weights, tail[:1], tail[1:] * np.exp(raw[1:])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values = values - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    raw = values[features:]
    return values[:features], np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))


def predict_severity(spark: SparkSession, model: SeverityModel, text: str | Column = "text") -> Column:
    """A struct column: ``severity`` (expected grade), ``toxic_probability`` (of any grade above 0) and ``grade`` (the likeliest).

    A null or empty text has no features and gets what the thresholds alone say.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("severity", pa.float64()), ("toxic_probability", pa.float64()), ("grade", pa.int32())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, thresholds = shared.value
        names = weights.keys()
        for batch in batches:
            scores = np.array([sum(weights[name] for name in text_features(text) & names) for texts in slices(batch) for text in texts], dtype=float)
            over = _logistic(scores[:, None] - np.array(thresholds))
            each = -np.diff(np.hstack([np.ones((len(over), 1)), over, np.zeros((len(over), 1))]), axis=1)
            columns = [pa.array(over.sum(axis=1)), pa.array(over[:, 0]), pa.array(each.argmax(axis=1).astype(np.int32))]
            yield pa.StructArray.from_arrays(columns, fields=list(kind))

    return arrow_column(spark, run, "struct<severity: double, toxic_probability: double, grade: int>", F.col(text) if isinstance(text, str) else text)


def graded_sample(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text`` and ``grade`` of about ``training_documents`` labelled documents.

    ``labels`` says yes or no in ``toxic``; rows without it, or whose document
    has no text, are left out. Grades are 0 (clean), 1 (mild) and 2 (severe).
    Features that occur in toxic texts almost only are markers, and a toxic
    text with more markers than the typical toxic text is severe.
    """
    chosen = bounded_sample(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id", training_documents)
    rated = stored(documents.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("text", F.col("toxic").cast("int")), "severity-texts")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, toxic in zip(slices(batch.column(0)), slices(batch.column(1))):
                found = list(map(text_features, texts))
                every = Counter(chain.from_iterable(found))
                hits = Counter(chain.from_iterable(own for own, t in zip(found, toxic) if t))
                columns = [pa.array(list(every), pa.string()), pa.array(list(every.values()), pa.int64()), pa.array([hits[f] for f in every], pa.int64())]
                yield pa.record_batch(columns, names=["feature", "n", "hits"])

    found = map_arrow(rated, counts, "feature string, n long, hits long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    markers = {row.feature for row in found.where("n >= 10 and hits >= 0.95 * n").orderBy(F.desc("hits"), "feature").limit(FEATURES).collect()}

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([len(text_features(text) & markers) for texts in slices(batch) for text in texts], pa.int32())

    marked = stored(rated.withColumn("markers", arrow_column(documents.sparkSession, count, "int", F.col("text"))), "severity-grades")
    typical = marked.where("toxic > 0").agg(F.percentile_approx("markers", 0.5)).scalar()
    return marked.select("text", F.when(F.col("toxic") <= 0, 0).when(F.col("markers") > typical, 2).otherwise(1).alias("grade"))
