"""Monthly demand forecasting: history, feature grid, boosted-tree model, recursive forecast.

Everything up to the model is one lazy plan over the sales tables. The grid
has one row per product and month (36 months of history), so per-product
windows (lags, rolling statistics) cover at most a few dozen rows each and
never cross products. The model is a gradient-boosted tree regressor
(``boosting``) fit on all products at once; the recursive forecast keeps each
product's history in an array column and runs twelve vectorised steps over
all products, checkpointing between steps so the lineage stays short.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import MONEY_T, QTY_T, conform, is_live, line_total, year_range
from millwright.functions.frames import spread
from millwright.functions.sequence import global_row_number
from millwright.operators.boosting import BoostedTrees, ModelParams, fit_together
from millwright.operators.views import branches, categories
from millwright.session import checkpoint_root
from millwright.sources.tables import Tables

FIRST_YEAR = 2022
LAST_YEAR = 2024
LAGS = (1, 2, 3, 6, 12)

# The 19 model features, in the order the model sees them.
FEATURES = (
    "month", "year", "trend", "category_code", "product_code",
    "lag_1", "lag_2", "lag_3", "lag_6", "lag_12",
    "roll_mean_3", "roll_mean_6", "roll_mean_12", "roll_std_3", "roll_max_3",
    "is_q4", "is_q1", "month_sin", "month_cos",
)

# Value standing in for a feature that has no history yet (trees split it off).
MISSING = -1.0

# Branch weights for splitting a product's forecast (branch_id -> weight).
BRANCH_WEIGHTS: dict[int, float] = {1: 1.40, 2: 1.10, 3: 1.00, 4: 0.75}


def demand_history(t: Tables, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Monthly demand per branch and product from live orders of the given years (the demand file).

    Names are joined to the sums, so that the lines of a much sold product stay spread over many tasks.
    """
    orders = t.sales_order.filter(is_live() & year_range("order_date", first_year, last_year)).select(
        "sales_order_id", "branch_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    lines = (
        spread(t.sales_order_item.select("sales_order_id", "product_id", "quantity", "unit_price"), "sales_order_id")
        .join(orders, "sales_order_id")
        .join(branches(t).select("branch_id", "branch_code"), "branch_id")
    )
    names = t.product.select("product_id", "product_name", "category_id").join(categories(t).select("category_id", "category_name"), "category_id")
    out = lines.groupBy("year", "month", "branch_code", "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0).cast(QTY_T)).alias("quantity"),
        F.coalesce(F.sum(line_total()), F.lit(0).cast(MONEY_T)).alias("revenue"),
        F.countDistinct("sales_order_id").alias("order_count"),
    ).join(names, "product_id")
    return conform(
        out,
        "year int, month int, branch_code string, product_id bigint, product_name string, category_name string, "
        "quantity decimal(18,3), revenue decimal(18,4), order_count bigint",
    )


def demand_grid(history: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Demand per product and month summed over branches, every month present (gaps are 0).

    Each product seen in the history gets all months of the range through an
    ``explode`` of the month sequence, so the grid is built per product row
    without a cross join.
    """
    months = (last_year - first_year + 1) * 12
    summed = (
        history.withColumn("period", (F.col("year") - first_year) * 12 + F.col("month"))
        .groupBy("product_id", "period")
        .agg(F.sum("quantity").alias("quantity"))
    )
    products = history.groupBy("product_id").agg(
        F.first("product_name").alias("product_name"), F.first("category_name").alias("category_name")
    )
    grid = products.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("period"))
    out = (
        grid.join(summed, ["product_id", "period"], "left")
        .withColumn("quantity", F.coalesce(F.col("quantity"), F.lit(0).cast(QTY_T)))
        .withColumn("year", ((F.col("period") - 1) / 12).cast("int") + F.lit(first_year))
        .withColumn("month", ((F.col("period") - 1) % 12 + 1).cast("int"))
    )
    return conform(
        out,
        "product_id bigint, product_name string, category_name string, year int, month int, period int, quantity decimal(18,3)",
    )


def name_codes(grid: DataFrame, name_col: str, code_col: str) -> DataFrame:
    """0-based rank of each distinct name in code-point order (equal names share a code)."""
    names = grid.select(name_col).distinct().filter(F.col(name_col).isNotNull())
    ranked = global_row_number(names, [name_col], "_rn")
    return ranked.select(name_col, (F.col("_rn") - 1).cast("int").alias(code_col))


def seasonal_terms(month: Column) -> dict[str, Column]:
    return {
        "month_sin": F.sin(F.lit(2 * math.pi) * month / 12),
        "month_cos": F.cos(F.lit(2 * math.pi) * month / 12),
        "is_q4": F.when(month >= 10, 1).otherwise(0),
        "is_q1": F.when(month <= 3, 1).otherwise(0),
    }


def demand_features(grid: DataFrame) -> DataFrame:
    """Lags, rolling statistics of earlier months, seasonal terms and name codes per product and month."""
    by_product = Window.partitionBy("product_id").orderBy("period")
    q = F.col("quantity").cast("double")
    df = grid.withColumn("quantity", q)
    cols = {f"lag_{n}": F.lag("quantity", n).over(by_product) for n in LAGS}
    for k in (3, 6, 12):
        cols[f"roll_mean_{k}"] = F.avg("quantity").over(by_product.rowsBetween(-k, -1))
    last3 = by_product.rowsBetween(-3, -1)
    cols["roll_std_3"] = F.when(F.count("quantity").over(last3) >= 2, F.stddev_samp("quantity").over(last3)).otherwise(F.lit(0.0))
    cols["roll_max_3"] = F.max("quantity").over(last3)
    cols["trend"] = F.col("period")
    cols.update(seasonal_terms(F.col("month")))
    df = df.withColumns(cols)
    df = df.join(name_codes(grid, "category_name", "category_code"), "category_name", "left").join(
        name_codes(grid, "product_name", "product_code"), "product_name", "left"
    )
    return conform(
        df,
        "product_id bigint, period int, year int, month int, quantity double, trend int, category_code int, product_code int, "
        "lag_1 double, lag_2 double, lag_3 double, lag_6 double, lag_12 double, roll_mean_3 double, roll_mean_6 double, "
        "roll_mean_12 double, roll_std_3 double, roll_max_3 double, is_q4 int, is_q1 int, month_sin double, month_cos double",
    )


def training_rows(features: DataFrame, test_year: int = LAST_YEAR) -> DataFrame:
    """Model rows having the first three lags, with split 'train' before ``test_year`` and 'test' in it."""
    kept = features.filter(F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull() & F.col("lag_3").isNotNull())
    return kept.withColumn("split", F.when(F.col("year") < test_year, F.lit("train")).otherwise(F.lit("test")))


def training_set(features: DataFrame, test_year: int = LAST_YEAR) -> DataFrame:
    return conform(
        training_rows(features, test_year),
        "product_id bigint, period int, year int, month int, split string, quantity double",
    )


def model_features(df: DataFrame) -> DataFrame:
    """Fill missing history with ``MISSING``."""
    return df.fillna(MISSING, subset=[c for c in FEATURES if c.startswith(("lag_", "roll_"))])


def fit_demand_model(train: DataFrame, params: ModelParams = ModelParams()) -> BoostedTrees:
    """Fit one global boosted-tree regressor on the training rows (label: quantity)."""
    return fit_demand_models([train], params)[0]


def fit_demand_models(trains: list[DataFrame], params: ModelParams = ModelParams()) -> list[BoostedTrees]:
    """Such a model for each set of training rows, grown in the same passes."""
    return fit_together([model_features(train) for train in trains], FEATURES, "quantity", params)


def predict(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` clipped at 0."""
    return model_features(rows).withColumn("prediction", F.greatest(model.prediction(), F.lit(0.0)))


def test_predictions(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    test = rows.filter(F.col("split") == "test")
    out = predict(model, test).withColumn("actual", F.col("quantity"))
    return conform(out, "product_id bigint, period int, year int, month int, actual double, prediction double")


def score(scored: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """MAE, RMSE, R squared, MAPE, accuracy and means on rows with a positive actual (one row)."""
    pos = scored.filter(F.col(actual) > 0)
    a, p = F.col(actual), F.col(prediction)
    mean_a = pos.agg(F.avg(actual)).scalar()
    out = (
        pos.withColumn("_mean", mean_a)
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.avg(F.abs(a - p)).alias("mae"),
            F.sqrt(F.avg((a - p) * (a - p))).alias("rmse"),
            F.sum((a - p) * (a - p)).alias("_sse"),
            F.sum((a - F.col("_mean")) * (a - F.col("_mean"))).alias("_sst"),
            F.avg(F.abs(a - p) / a * 100).alias("mape"),
            F.avg(a).alias("mean_actual"),
            F.avg(p).alias("mean_prediction"),
        )
        .withColumn("r2", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")))
        .withColumn("accuracy", 100 - F.col("mape"))
    )
    return conform(
        out,
        "n_scored bigint, mae double, rmse double, r2 double, mape double, accuracy double, mean_actual double, mean_prediction double",
    )


def feature_importance(spark, model: BoostedTrees, n: int = 8) -> DataFrame:
    """The ``n`` most important features (normalised importance), ties broken by name.

    Importances are model metadata (19 numbers), so they are ranked on the
    driver and returned as a small DataFrame.
    """
    imp = model.gains
    total = float(sum(imp)) or 1.0
    ranked = sorted(((name, float(v) / total) for name, v in zip(FEATURES, imp)), key=lambda x: (-x[1], x[0]))[:n]
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ranked)], "feature string, importance double, rank int")


def recursive_forecast(model: BoostedTrees, features: DataFrame, horizon: int = 12, history_months: int = 36, first_year: int = FIRST_YEAR) -> DataFrame:
    """Forecast each product's next ``horizon`` months one at a time, feeding predictions back.

    Each product's quantities are held in an array column (oldest first);
    every step computes the features of the next month from the array,
    scores all products at once, clips at 0, rounds to 1 place half to even
    and appends the value. A lag reaching before the history takes the mean
    of the history's last 3 values.
    """
    spark = features.sparkSession
    checkpoint_root(spark)
    by_period = F.array_sort(F.collect_list(F.struct("period", "quantity")))
    state = (
        features.groupBy("product_id", "category_code", "product_code")
        .agg(by_period.alias("_h"))
        .select("product_id", "category_code", "product_code", F.transform("_h", lambda s: s["quantity"]).alias("hist"))
        .checkpoint(eager=True)
    )
    out_year = first_year + history_months // 12
    for step in range(1, horizon + 1):
        h = F.col("hist")
        size = F.size(h)

        def last(k: int) -> Column:
            return F.slice(h, -k, k) if k else h

        def mean_of(arr: Column) -> Column:
            return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)

        tail3 = last(3)
        cols = {}
        for n in LAGS:
            cols[f"lag_{n}"] = F.when(size >= n, F.element_at(h, -n)).otherwise(mean_of(tail3))
        for k in (3, 6, 12):
            cols[f"roll_mean_{k}"] = mean_of(F.slice(h, -F.least(F.lit(k), size), F.least(F.lit(k), size)))
        m3 = mean_of(tail3)
        var3 = F.aggregate(tail3, F.lit(0.0), lambda acc, x: acc + (x - m3) * (x - m3)) / (F.size(tail3) - 1)
        cols["roll_std_3"] = F.when(F.size(tail3) >= 2, F.sqrt(var3)).otherwise(F.lit(0.0))
        cols["roll_max_3"] = F.array_max(tail3)
        month = F.lit(step)
        cols.update({"month": month, "year": F.lit(out_year), "trend": F.lit(history_months + step)})
        cols.update(seasonal_terms(month))
        scored = predict(model, state.withColumns(cols))
        value = F.bround(F.col("prediction"), 1)
        state = scored.select(
            "product_id", "category_code", "product_code", F.concat(F.col("hist"), F.array(value)).alias("hist")
        ).checkpoint(eager=True)
    out = state.select(
        "product_id",
        F.posexplode(F.slice(F.col("hist"), history_months + 1, horizon)).alias("pos", "forecast_total"),
    ).select("product_id", F.lit(out_year).alias("year"), (F.col("pos") + 1).alias("month"), "forecast_total")
    return conform(out, "product_id bigint, year int, month int, forecast_total double")


def allocate_to_branches(forecast: DataFrame, grid: DataFrame, branch: DataFrame, weights: dict[int, float] = BRANCH_WEIGHTS) -> DataFrame:
    """Split each product's monthly total over branches: round(total x w / sum(w), 1) half to even.

    Branch shares need not add up to the total. Every (product, month) row is
    expanded with the fixed weight list (an ``explode`` of a literal array),
    and branch codes come from the small branch table.
    """
    total_w = sum(weights.values())
    pairs = F.array(*[F.struct(F.lit(b).alias("branch_id"), F.lit(w).alias("w")) for b, w in sorted(weights.items())])
    names = grid.select("product_id", "product_name", "category_name").dropDuplicates(["product_id"])
    out = (
        forecast.select("*", F.explode(pairs).alias("_bw"))
        .select("*", F.col("_bw.branch_id").alias("branch_id"), F.col("_bw.w").alias("w"))
        .join(branch.select("branch_id", "branch_code"), "branch_id")
        .join(names, "product_id")
        .withColumn("forecast_branch", F.bround(F.col("forecast_total") * F.col("w") / F.lit(total_w), 1))
    )
    return conform(
        out,
        "year int, month int, branch_code string, product_id bigint, product_name string, category_name string, "
        "forecast_total double, forecast_branch double",
    )


def forecast_summaries(allocated: DataFrame, top: int = 10) -> DataFrame:
    """Top products for the year, totals per branch with shares, and totals per month."""
    per_pm = allocated.select("product_id", "month", "forecast_total").dropDuplicates(["product_id", "month"])
    grand = per_pm.agg(F.sum("forecast_total")).scalar()
    grand_branch = allocated.agg(F.sum("forecast_branch")).scalar()

    def share(df: DataFrame, g: Column) -> DataFrame:
        return df.withColumn("share_pct", F.when(g != 0, 100 * F.col("total") / g))

    products = (
        per_pm.groupBy("product_id")
        .agg(F.sum("forecast_total").alias("total"))
        .orderBy(F.col("total").desc(), F.col("product_id").asc())
        .limit(top)
        .select(F.lit("product").alias("kind"), F.col("product_id").cast("string").alias("item"), "total")
    )
    by_branch = allocated.groupBy("branch_code").agg(F.sum("forecast_branch").alias("total")).select(
        F.lit("branch").alias("kind"), F.col("branch_code").alias("item"), "total"
    )
    by_month = per_pm.groupBy("month").agg(F.sum("forecast_total").alias("total")).select(
        F.lit("month").alias("kind"), F.col("month").cast("string").alias("item"), "total"
    )
    out = share(products, grand).unionByName(share(by_branch, grand_branch)).unionByName(share(by_month, grand))
    return conform(out, "kind string, item string, total double, share_pct double")


def forecast_intervals(grid: DataFrame, first_period: int = 25, coverage: int = 90) -> DataFrame:
    """Each month's demand forecast from the months before it, with the interval that should hold it.

    The forecast is the product's median month so far. How far demand strays from
    it, measured in the product's own standard deviations, is much the same for
    all products; so the interval is the shortest one that held ``coverage`` percent
    of all products' earlier months, from the second year on. A month's own
    demand and later demand never matter to it.
    """
    last = grid.agg(F.max("period")).scalar()
    earlier = Window.partitionBy("product_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    quantity = F.col("quantity").cast("double")
    so_far = F.sort_array(F.collect_list(quantity).over(earlier))
    median = (F.get(so_far, F.floor((F.size(so_far) - 1) / 2)) + F.get(so_far, F.floor(F.size(so_far) / 2))) / 2
    months = grid.select(
        "product_id",
        "period",
        "quantity",
        F.greatest(median, F.lit(0.0)).alias("forecast"),
        F.greatest(F.stddev_pop(quantity).over(earlier), F.lit(1e-9)).alias("spread"),
    )
    # an error counts for every later month that is forecast
    later = F.sequence(F.greatest(F.col("period") + 1, F.lit(first_period)), last)
    errors = months.filter((F.col("period") > 12) & (F.col("period") < last)).select(F.explode(later).alias("period"), ((quantity - F.col("forecast")) / F.col("spread")).alias("error"))
    tails = range(100 - coverage + 1)
    limits = errors.groupBy("period").agg(F.percentile_approx("error", [p / 100 for tail in tails for p in (tail, tail + coverage)]).alias("q"))
    spans = [F.struct(F.col("q")[2 * i + 1] - F.col("q")[2 * i], F.col("q")[2 * i].alias("low"), F.col("q")[2 * i + 1].alias("high")) for i in tails]
    limits = limits.select("period", F.array_min(F.array(*spans)).alias("span"))
    out = (
        months.join(F.broadcast(limits), "period")  # one row per month
        .withColumn("lower", F.least("forecast", F.greatest(F.lit(0.0), F.col("forecast") + F.col("span.low") * F.col("spread"))))
        .withColumn("upper", F.greatest("forecast", F.col("forecast") + F.col("span.high") * F.col("spread")))
    )
    return conform(out, "product_id bigint, period int, quantity decimal(18,3), forecast double, lower double, upper double")
