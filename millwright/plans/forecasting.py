"""Demand forecasting jobs: export, features, validation, holdout scoring and the yearly forecast.

Fitting 400 boosted trees dominates these jobs, so a fitted model is kept
for the life of the Spark application, keyed by a digest of its training
rows and the model settings; the holdout scores, importances and
the recursive forecast then reuse one fit instead of refitting each time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import forecast as fc
from millwright.operators.boosting import BoostedTrees
from millwright.operators.views import branches
from millwright.plans.maintenance import run_concurrently
from millwright.session import checkpoint_root, scratch_path
from millwright.sources.files import DEMAND_SCHEMA, FORECAST_SCHEMA, read_csv, read_demand_csv, write_csv
from millwright.sources.tables import load_tables

_MODELS: dict[tuple, BoostedTrees] = {}


def _app_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def history(spark: SparkSession, path: str) -> DataFrame:
    return fc.demand_history(load_tables(spark, path))


def grid(spark: SparkSession, path: str) -> DataFrame:
    """The 36-month grid, checkpointed once (features and name codes read it several times)."""
    return fc.demand_grid(history(spark, path)).checkpoint(eager=True)


def features(spark: SparkSession, path: str) -> DataFrame:
    return fc.demand_features(grid(spark, path))


def model_rows(spark: SparkSession, path: str) -> DataFrame:
    return fc.training_rows(features(spark, path)).checkpoint(eager=True)


def fitted_models(spark: SparkSession, trains: list[DataFrame], params: fc.ModelParams) -> list[BoostedTrees]:
    """The model trained on each set of rows; those not fitted before are grown together."""

    def key(train: DataFrame) -> tuple:
        digest = F.xxhash64(*train.columns)
        return (_app_key(spark), params, *train.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(F.pmod(digest, F.lit(1 << 31)))).first())

    keys = run_concurrently(key, trains)
    new = {k: train for k, train in zip(keys, trains) if k not in _MODELS}
    if new:
        _MODELS.update(zip(new, fc.fit_demand_models(list(new.values()), params)))
    return [_MODELS[k] for k in keys]


def fitted_model(spark: SparkSession, rows: DataFrame, params: fc.ModelParams) -> BoostedTrees:
    """The model trained on the 'train' split of ``rows``."""
    return fitted_models(spark, [rows.filter(F.col("split") == "train")], params)[0]


def export_demand_history(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the nine-column demand file (header, no byte-order mark) and return it as read back."""
    target = out or scratch_path(spark, "demand_history")
    write_csv(history(spark, path), target, [f.split()[0] for f in DEMAND_SCHEMA.split(", ")])
    return read_demand_csv(spark, target)


def demand_grid(spark: SparkSession, path: str) -> DataFrame:
    return grid(spark, path)


def forecast_intervals(spark: SparkSession, path: str) -> DataFrame:
    """Each product's months of 2024 forecast from the months before, with a 90 % interval."""
    checkpoint_root(spark)
    return fc.forecast_intervals(grid(spark, path))


def demand_features(spark: SparkSession, path: str) -> DataFrame:
    return features(spark, path)


def demand_training_set(spark: SparkSession, path: str) -> DataFrame:
    return fc.training_set(features(spark, path))


def fold_spans(folds: int = 5, test_months: int = 2, last_period: int = 36) -> list[tuple[int, int, int]]:
    """Number, first and last test period of each fold; the last fold ends with ``last_period``."""
    first_test = last_period - folds * test_months + 1
    return [(k + 1, first_test + k * test_months, first_test + (k + 1) * test_months - 1) for k in range(folds)]


def fold_rows(rows: DataFrame) -> list[DataFrame]:
    """Each fold's training rows: all periods before its test periods."""
    return [rows.filter(F.col("period") < first) for _, first, _ in fold_spans()]


def backtest(spark: SparkSession, rows: DataFrame, models: list[BoostedTrees]) -> DataFrame:
    """Expanding-window validation: each fold's model scored on the fold's test periods."""

    def run_fold(fold: tuple) -> tuple:
        (k, lo, hi), model = fold
        scored = fc.predict(model, rows.filter(F.col("period").between(lo, hi)))
        m = fc.score(scored, "quantity", "prediction").select("n_scored", "mae", "r2").first()
        n = m["n_scored"]
        return k, lo, hi, n, m["mae"] if n >= 2 else None, m["r2"] if n >= 2 else None

    results = run_concurrently(run_fold, list(zip(fold_spans(), models)), workers=len(models))
    return spark.createDataFrame(results, "fold int, first_period int, last_period int, n_scored bigint, mae double, r2 double")


def forecast_backtest(spark: SparkSession, path: str, params: fc.ModelParams = fc.ModelParams()) -> DataFrame:
    rows = model_rows(spark, path)
    return backtest(spark, rows, fitted_models(spark, fold_rows(rows), params))


def demand_test_predictions(spark: SparkSession, path: str, params: fc.ModelParams = fc.ModelParams()) -> DataFrame:
    rows = model_rows(spark, path)
    return fc.test_predictions(fitted_model(spark, rows, params), rows)


def forecast_accuracy(spark: SparkSession, path: str, params: fc.ModelParams = fc.ModelParams()) -> DataFrame:
    return fc.score(demand_test_predictions(spark, path, params))


def forecast_feature_importance(spark: SparkSession, path: str, params: fc.ModelParams = fc.ModelParams()) -> DataFrame:
    rows = model_rows(spark, path)
    return fc.feature_importance(spark, fitted_model(spark, rows, params))


def recursive_forecast(spark: SparkSession, path: str, params: fc.ModelParams = fc.ModelParams()) -> DataFrame:
    feats = features(spark, path).checkpoint(eager=True)
    rows = fc.training_rows(feats)
    return fc.recursive_forecast(fitted_model(spark, rows, params), feats)


def forecast_demand(spark: SparkSession, path: str, params: fc.ModelParams = fc.ModelParams(), out: str | None = None) -> DataFrame:
    """The yearly forecast job: demand file -> features -> validation -> holdout -> forecast file.

    Reads the demand file back with its declared schema, runs the five-fold
    backtest and the 2024 holdout (both written next to the forecast as
    reports), forecasts 2025 recursively with the model trained on 2022-2023
    and writes the branch-allocated forecast with a header row.
    """
    target = out or scratch_path(spark, "forecast")
    demand = export_demand_history(spark, path, os.path.join(target, "demand_history"))
    g = fc.demand_grid(demand).checkpoint(eager=True)
    feats = fc.demand_features(g).checkpoint(eager=True)
    rows = fc.training_rows(feats).checkpoint(eager=True)
    *fold_models, model = fitted_models(spark, [*fold_rows(rows), rows.filter(F.col("split") == "train")], params)
    backtest(spark, rows, fold_models).write.mode("errorifexists").parquet(os.path.join(target, "backtest"))
    fc.score(fc.test_predictions(model, rows)).write.mode("errorifexists").parquet(os.path.join(target, "holdout"))
    yearly = fc.recursive_forecast(model, feats)
    allocated = fc.allocate_to_branches(yearly, g, branches(load_tables(spark, path)))
    forecast_file = os.path.join(target, "forecast")
    write_csv(allocated, forecast_file, [f.split()[0] for f in FORECAST_SCHEMA.split(", ")])
    return read_csv(spark, forecast_file, FORECAST_SCHEMA)
