"""Monthly snapshots per branch: sales, purchasing, production and product performance.

Groups are (year, month, branch) of the document's own branch; documents
whose branch is null or unknown are left out (a left-semi join against the
small branch table, broadcast). Order-grain and line-grain measures are
aggregated separately and joined on the group key, so an order's amount is
counted once however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import (
    MONEY_T,
    QTY_T,
    conform,
    days_between,
    is_live,
    line_total,
    ratio_round,
    status_is,
    ts_literal,
    zero_if_null,
)
from millwright.functions.frames import spread
from millwright.operators.kpis import count_if, first_receipts
from millwright.operators.views import branches, distinct_movements
from millwright.sources.tables import Tables

REFRESHED_AT = "2025-01-01 00:00:00"
SNAPSHOT_NAMES = ("monthly_sales", "monthly_purchasing", "monthly_production", "product_performance")


def _known_branch(df: DataFrame, t: Tables) -> DataFrame:
    return df.join(branches(t).select("branch_id"), "branch_id", "left_semi")


def _month_keys(ts: str) -> list:
    return [F.year(ts).alias("year"), F.month(ts).alias("month"), F.quarter(ts).alias("quarter")]


def monthly_sales(t: Tables, refreshed_at: str = REFRESHED_AT, compat: bool = False) -> DataFrame:
    """Order counts by status, live amount and quantity, mean order and distinct customers and products.

    ``compat`` reproduces the legacy snapshot, which counted shipped and
    cancelled orders and summed order totals once per line: each order is
    weighted by max(1, its line count).
    """
    orders = _known_branch(t.sales_order, t).select(
        "sales_order_id", "branch_id", "customer_id", "status", "total_amount", *_month_keys("order_date")
    )
    if compat:
        line_counts = t.sales_order_item.groupBy("sales_order_id").agg(F.count(F.lit(1)).alias("_lines"))
        header_rows = orders.join(line_counts, "sales_order_id", "left").withColumn("_w", F.greatest(zero_if_null("_lines"), F.lit(1)))
    else:
        header_rows = orders.withColumn("_w", F.lit(1))
    w = F.col("_w")
    keys = ["year", "month", "quarter", "branch_id"]
    header = header_rows.groupBy(*keys).agg(
        F.sum(w).alias("total_orders"),
        F.coalesce(F.sum(F.when(status_is("SHIPPED"), w)), F.lit(0)).alias("shipped_orders"),
        F.coalesce(F.sum(F.when(status_is("CANCELLED"), w)), F.lit(0)).alias("cancelled_orders"),
        F.coalesce(F.sum(F.when(is_live(), F.col("total_amount") * w)), F.lit(0).cast(MONEY_T)).alias("amount"),
        F.coalesce(F.sum(F.when(is_live(), w)), F.lit(0)).alias("live_orders"),
        F.countDistinct(F.when(is_live(), F.col("customer_id"))).alias("distinct_customers"),
    )
    lines = (
        t.sales_order_item.select("sales_order_id", "product_id", "quantity")
        .join(orders.filter(is_live()).select("sales_order_id", *keys), "sales_order_id")
        .groupBy(*keys)
        .agg(F.sum("quantity").alias("quantity"), F.countDistinct("product_id").alias("distinct_products"))
    )
    out = header.join(lines, keys, "left").select(
        *keys,
        "total_orders",
        "shipped_orders",
        "cancelled_orders",
        F.round("amount", 2).alias("live_amount"),
        F.round(zero_if_null("quantity", QTY_T), 2).alias("live_quantity"),
        F.when(F.col("live_orders") > 0, F.round(F.col("amount") / F.col("live_orders"), 2))
        .otherwise(F.lit(0))
        .alias("avg_order"),
        "distinct_customers",
        zero_if_null("distinct_products").alias("distinct_products"),
        ts_literal(refreshed_at).alias("refreshed_at"),
    )
    return conform(
        out,
        "year int, month int, quarter int, branch_id int, total_orders bigint, shipped_orders bigint, "
        "cancelled_orders bigint, live_amount decimal(18,2), live_quantity decimal(18,2), avg_order decimal(18,2), "
        "distinct_customers bigint, distinct_products bigint, refreshed_at timestamp_ntz",
    )


def monthly_purchasing(t: Tables, refreshed_at: str = REFRESHED_AT) -> DataFrame:
    """Order counts by status, live amount, mean days to first receipt and distinct live suppliers."""
    orders = (
        _known_branch(t.purchase_order, t)
        .join(first_receipts(t), "purchase_order_id", "left")
        .select(
            "branch_id",
            "supplier_id",
            "status",
            "total_amount",
            days_between("order_date", "first_receipt_date").alias("days"),
            *_month_keys("order_date"),
        )
    )
    out = orders.groupBy("year", "month", "quarter", "branch_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_if(status_is("RECEIVED")).alias("received_orders"),
        count_if(status_is("CANCELLED")).alias("cancelled_orders"),
        F.round(F.coalesce(F.sum(F.when(is_live(), F.col("total_amount"))), F.lit(0).cast(MONEY_T)), 2).alias("live_amount"),
        ratio_round(F.sum("days"), F.count("days"), 2).alias("avg_days_to_receipt"),
        F.countDistinct(F.when(is_live(), F.col("supplier_id"))).alias("distinct_suppliers"),
    ).withColumn("refreshed_at", ts_literal(refreshed_at))
    return conform(
        out,
        "year int, month int, quarter int, branch_id int, total_orders bigint, received_orders bigint, "
        "cancelled_orders bigint, live_amount decimal(18,2), avg_days_to_receipt decimal(18,2), "
        "distinct_suppliers bigint, refreshed_at timestamp_ntz",
    )


def monthly_production(t: Tables, refreshed_at: str = REFRESHED_AT) -> DataFrame:
    """By start month: order counts, planned and produced sums, mean per-order attainment."""
    orders = _known_branch(t.production_order.filter(F.col("start_date").isNotNull()), t).select(
        "branch_id", "status", "planned_qty", "produced_qty", *_month_keys("start_date")
    )
    att = F.when(F.col("planned_qty") > 0, F.col("produced_qty").cast("decimal(38,10)") * 100 / F.col("planned_qty"))
    out = orders.groupBy("year", "month", "quarter", "branch_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_if(status_is("COMPLETED")).alias("completed_orders"),
        count_if(status_is("CANCELLED")).alias("cancelled_orders"),
        F.round(F.coalesce(F.sum("planned_qty"), F.lit(0).cast(QTY_T)), 2).alias("planned_qty"),
        F.round(F.coalesce(F.sum("produced_qty"), F.lit(0).cast(QTY_T)), 2).alias("produced_qty"),
        F.round(F.avg(att), 1).alias("avg_attainment"),
    ).withColumn("refreshed_at", ts_literal(refreshed_at))
    return conform(
        out,
        "year int, month int, quarter int, branch_id int, total_orders bigint, completed_orders bigint, "
        "cancelled_orders bigint, planned_qty decimal(18,2), produced_qty decimal(18,2), avg_attainment decimal(10,1), "
        "refreshed_at timestamp_ntz",
    )


def product_performance(t: Tables, refreshed_at: str = REFRESHED_AT) -> DataFrame:
    """Per month, product and branch on live orders: quantity, revenue, distinct orders.

    Products are looked up for the sums, so that the lines of a much sold one stay spread over many tasks.
    """
    orders = _known_branch(t.sales_order.filter(is_live()), t).select(
        "sales_order_id", "branch_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    lines = spread(t.sales_order_item.select("sales_order_id", "product_id", "quantity", "unit_price"), "sales_order_id").join(orders, "sales_order_id")
    out = lines.groupBy("year", "month", "product_id", "branch_id").agg(
        F.round(F.coalesce(F.sum("quantity"), F.lit(0).cast(QTY_T)), 2).alias("quantity"),
        F.round(F.coalesce(F.sum(line_total()), F.lit(0).cast(MONEY_T)), 2).alias("revenue"),
        F.countDistinct("sales_order_id").alias("order_count"),
    ).join(t.product.select("product_id"), "product_id", "left_semi").withColumn("refreshed_at", ts_literal(refreshed_at))
    return conform(
        out,
        "year int, month int, product_id bigint, branch_id int, quantity decimal(18,2), revenue decimal(18,2), "
        "order_count bigint, refreshed_at timestamp_ntz",
    )


def approx_monthly_distinct_customers(t: Tables, lg_nom_entries: int = 12) -> DataFrame:
    """Approximate distinct live customers and products per month and branch.

    Uses mergeable theta sketches: exact while a group holds fewer distinct
    values than the sketch's nominal entries (4096 by default), and within
    about 1.6% relative standard error above that. Sketch aggregation is
    partial per task, so a hot customer or month costs no more than any other.
    """
    orders = _known_branch(t.sales_order.filter(is_live()), t).select(
        "sales_order_id", "branch_id", "customer_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    keys = ["year", "month", "branch_id"]
    customers = orders.groupBy(*keys).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_nom_entries)).alias("customers")
    )
    products = (
        t.sales_order_item.select("sales_order_id", "product_id")
        .join(orders.select("sales_order_id", *keys), "sales_order_id")
        .groupBy(*keys)
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("product_id", lg_nom_entries)).alias("products"))
    )
    out = customers.join(products, keys, "left").withColumn("products", zero_if_null("products"))
    return conform(out, "year int, month int, branch_id int, customers bigint, products bigint")


def monthly_stock(t: Tables) -> DataFrame:
    """Per warehouse, product and month: ledger inflow, outflow and closing quantity.

    Months run without gaps from the first one with a movement of that warehouse
    and product to the last of the whole ledger. A key has one row per month, so
    its running sum is short however hot it is.
    """
    key = ["warehouse_id", "product_id"]
    # months counted from year 0
    month = F.year("movement_date") * 12 + F.month("movement_date") - 1
    moved = (
        distinct_movements(t)
        .groupBy(*key, month.alias("_month"))
        .agg(F.sum(zero_if_null("qty_in", QTY_T)).alias("qty_in"), F.sum(zero_if_null("qty_out", QTY_T)).alias("qty_out"))
    )
    last = t.stock_movement.agg(F.max(month)).scalar()
    months = moved.groupBy(*key).agg(F.min("_month").alias("_first")).select(*key, F.explode(F.sequence("_first", last)).alias("_month"))
    so_far = Window.partitionBy(*key).orderBy("_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = months.join(moved, [*key, "_month"], "left").withColumns({name: zero_if_null(name, QTY_T) for name in ("qty_in", "qty_out")})
    out = out.withColumns(
        {"year": F.floor(F.col("_month") / 12), "month": F.col("_month") % 12 + 1, "closing_qty": F.sum(F.col("qty_in") - F.col("qty_out")).over(so_far)}
    )
    return conform(
        out, "warehouse_id int, product_id bigint, year int, month int, qty_in decimal(18,3), qty_out decimal(18,3), closing_qty decimal(18,3)"
    )
