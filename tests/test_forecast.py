"""Demand features and model on a built seasonal history (made up for the test)."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millwright.operators import forecast as fc
from millwright.plans import forecasting

PRODUCTS = 12


@pytest.fixture(scope="module")
def grid(spark):
    rows = []
    for p in range(PRODUCTS):
        base = 20 + 5 * p
        for period in range(1, 37):
            month = (period - 1) % 12 + 1
            qty = base + 15 * math.sin(2 * math.pi * month / 12) + (10 if month == 12 else 0)
            rows.append((1000 + p, f"product {p:02d}", f"category {p % 3}", 2022 + (period - 1) // 12, month, period, Decimal(str(round(qty, 3)))))
    return spark.createDataFrame(
        rows, "product_id bigint, product_name string, category_name string, year int, month int, period int, quantity decimal(18,3)"
    )


def test_features_use_only_earlier_months_of_the_same_product(grid):
    feats = {(r["product_id"], r["period"]): r for r in fc.demand_features(grid).collect()}
    q = {(r["product_id"], r["period"]): float(r["quantity"]) for r in grid.collect()}
    for (p, period), r in feats.items():
        assert r["lag_1"] == (q[(p, period - 1)] if period > 1 else None)
        assert r["lag_12"] == (q[(p, period - 12)] if period > 12 else None)
        prev3 = [q[(p, k)] for k in range(max(1, period - 3), period)]
        assert (r["roll_mean_3"] is None) == (not prev3)
        if prev3:
            assert abs(r["roll_mean_3"] - sum(prev3) / len(prev3)) < 1e-9
            assert r["roll_max_3"] == max(prev3)
        if len(prev3) < 2:
            assert r["roll_std_3"] == 0.0
    codes = {r["product_code"] for r in feats.values()}
    assert codes == set(range(PRODUCTS))


def test_model_beats_repeating_last_month_on_a_yearly_pattern(spark, grid):
    rows = fc.training_rows(fc.demand_features(grid)).checkpoint(eager=True)
    model = fc.fit_demand_model(rows.filter(F.col("split") == "train"), fc.ModelParams(trees=60))
    test = fc.test_predictions(model, rows)
    scored = test.join(rows.select("product_id", "period", "lag_1"), ["product_id", "period"]).collect()
    model_mae = sum(abs(r["actual"] - r["prediction"]) for r in scored) / len(scored)
    naive_mae = sum(abs(r["actual"] - r["lag_1"]) for r in scored) / len(scored)
    assert all(r["prediction"] >= 0 for r in scored)
    assert model_mae < naive_mae
    forecast = fc.recursive_forecast(model, fc.demand_features(grid)).collect()
    assert len(forecast) == PRODUCTS * 12
    assert all(r["forecast_total"] >= 0 and round(r["forecast_total"], 1) == r["forecast_total"] for r in forecast)
    metrics = fc.score(test).first()
    assert metrics["rmse"] >= metrics["mae"] >= 0
    assert abs(metrics["accuracy"] + metrics["mape"] - 100) < 1e-9
    imp = fc.feature_importance(spark, model).collect()
    assert [r["rank"] for r in imp] == list(range(1, 9))
    assert all(r["feature"] in fc.FEATURES for r in imp)


def test_branch_allocation_rounds_each_share(spark, grid):
    forecast = spark.createDataFrame([(1000, 2025, 1, 10.0), (1001, 2025, 1, 0.0)], "product_id bigint, year int, month int, forecast_total double")
    branch = spark.createDataFrame([(1, "A-1"), (2, "B-1"), (3, "C-1"), (4, "D-1"), (5, "E-1")], "branch_id int, branch_code string")
    got = {(r["product_id"], r["branch_code"]): r["forecast_branch"] for r in fc.allocate_to_branches(forecast, grid, branch).collect()}
    assert got[(1000, "A-1")] == round(10.0 * 1.40 / 4.25, 1)
    assert got[(1000, "D-1")] == round(10.0 * 0.75 / 4.25, 1)
    assert (1000, "E-1") not in got and got[(1001, "B-1")] == 0.0


@pytest.mark.parametrize("sample", ["sf_small", "odd_dir"])
def test_intervals_hold_nine_of_ten_months(spark, request, sample):
    path = request.getfixturevalue(sample)
    history = defaultdict(dict)
    for r in forecasting.demand_grid(spark, path).collect():
        history[r["product_id"]][r["period"]] = float(r["quantity"])
    rows = forecasting.forecast_intervals(spark, path).collect()
    assert {(r["product_id"], r["period"]) for r in rows} == {(p, m) for p in history for m in range(25, 37)} and len(rows) == 12 * len(history)
    assert all(0 <= r["lower"] <= r["forecast"] <= r["upper"] for r in rows)
    assert sum(r["lower"] <= r["quantity"] <= r["upper"] for r in rows) >= 0.85 * len(rows)
    before = {(p, m): [q for k, q in months.items() if k < m] for p, months in history.items() for m in range(25, 37)}
    span = sum(max(b) - min(b) for b in before.values())
    assert sum(r["upper"] - r["lower"] for r in rows) <= 0.8 * span
    repeated = sum(abs(q - history[p][m - 1]) for p, months in history.items() for m, q in months.items() if m > 24)
    assert sum(abs(float(r["quantity"]) - r["forecast"]) for r in rows) < repeated


def test_intervals_depend_on_earlier_months_only(grid):
    changed = grid.withColumn("quantity", F.when(F.col("period") < 30, F.col("quantity")).otherwise(F.lit(5000).cast("decimal(18,3)")))
    known = [sorted(tuple(r) for r in fc.forecast_intervals(g).filter("period <= 30").drop("quantity").collect()) for g in (grid, changed)]
    assert known[0] == known[1] and len(known[0]) == 6 * PRODUCTS


def test_yearly_forecast_covers_each_product_month_and_branch(spark, sf_tiny, tmp_path):
    products = forecasting.demand_grid(spark, sf_tiny).select("product_id").distinct().count()
    rows = forecasting.forecast_demand(spark, sf_tiny, fc.ModelParams(trees=6), str(tmp_path / "forecast")).collect()
    assert len({(r["month"], r["branch_code"], r["product_id"]) for r in rows}) == len(rows) == 12 * 4 * products
    assert all(r["forecast_total"] >= r["forecast_branch"] >= 0 for r in rows)
    folds = spark.read.parquet(str(tmp_path / "forecast" / "backtest")).collect()
    assert sorted((r["fold"], r["first_period"], r["last_period"]) for r in folds) == [(k, 25 + 2 * k, 26 + 2 * k) for k in range(1, 6)]
