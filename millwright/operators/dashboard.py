"""Dashboard datasets and branch scoping.

Dashboards read small aggregates, so each dataset aggregates first (partial
aggregation per task) and applies windows (previous month, shares, ranks) only
to the aggregated rows. Ranking customers, whose number grows with the
business, uses range slices rather than one global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import MONEY_T, QTY_T, conform, is_live, line_total, pct_count, pct_decimal, zero_if_null
from millwright.operators.kpis import cash_flow, count_if
from millwright.operators.views import branches, categories, warehouses
from millwright.sources.tables import Tables


def scope_to_branches(t: Tables, branch_codes: list[str]) -> Tables:
    """A bundle in which documents and stock of other branches are invisible.

    Orders keep only rows whose branch belongs to an allowed code (null or
    unknown branches are not visible); receipts and lines follow their order;
    balances and movements follow their warehouse's branch. Operators applied
    to the scoped bundle, even those without a branch column, see only the
    allowed branches. This is a filter for reporting, not access control.
    """
    allowed = branches(t).filter(F.col("branch_code").isin(*branch_codes)).select("branch_id")
    so = t.sales_order.join(allowed, "branch_id", "left_semi")
    po = t.purchase_order.join(allowed, "branch_id", "left_semi")
    pro = t.production_order.join(allowed, "branch_id", "left_semi")
    wh = warehouses(t).join(allowed, "branch_id", "left_semi").select("warehouse_id")
    return t.replace(
        sales_order=so,
        purchase_order=po,
        production_order=pro,
        sales_order_item=t.sales_order_item.join(so.select("sales_order_id"), "sales_order_id", "left_semi"),
        goods_receipt=t.goods_receipt.join(po.select("purchase_order_id"), "purchase_order_id", "left_semi"),
        inventory_balance=t.inventory_balance.join(wh, "warehouse_id", "left_semi"),
        stock_movement=t.stock_movement.join(wh, "warehouse_id", "left_semi"),
        branch=t.branch.join(allowed, "branch_id", "left_semi"),
    )


def branch_scoped_cash_flow(t: Tables, branch_codes: list[str]) -> DataFrame:
    """Monthly cash flow seen by the allowed branches only."""
    scoped = scope_to_branches(t, branch_codes)
    return cash_flow(scoped.sales_order, scoped.purchase_order)


def sales_month_over_month(t: Tables) -> DataFrame:
    """Live sales amount per month with the previous month's amount and the step between them."""
    monthly = (
        t.sales_order.filter(is_live())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.sum(zero_if_null("total_amount", MONEY_T)).alias("amount"), F.count(F.lit(1)).alias("orders"))
    )
    # one row per month: the window runs over a few dozen aggregated rows
    w = Window.orderBy("year", "month")
    out = (
        monthly.withColumn("prev_amount", F.lag("amount").over(w))
        .withColumn("change", F.col("amount") - F.col("prev_amount"))
        .withColumn("change_pct", pct_decimal("change", "prev_amount"))
    )
    return conform(
        out,
        "year int, month int, amount decimal(18,4), orders bigint, prev_amount decimal(18,4), change decimal(18,4), change_pct decimal(12,1)",
    )


def _with_share(df: DataFrame, measure: str, name: str = "share_pct") -> DataFrame:
    total = df.agg(F.sum(measure)).scalar()
    return df.withColumn(name, pct_count(measure, total))


def purchase_status_funnel(t: Tables) -> DataFrame:
    """Purchase orders and amounts per stored status (null is its own row) with each status's share."""
    per = t.purchase_order.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total_amount"), F.lit(0).cast(MONEY_T)).alias("amount")
    )
    return conform(_with_share(per, "orders"), "status string, orders bigint, amount decimal(18,4), share_pct decimal(5,1)")


def production_status_mix(t: Tables) -> DataFrame:
    """Production orders per stored status with planned and produced totals and each status's share."""
    per = t.production_order.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("planned_qty"), F.lit(0).cast(QTY_T)).alias("planned"),
        F.coalesce(F.sum("produced_qty"), F.lit(0).cast(QTY_T)).alias("produced"),
    )
    return conform(
        _with_share(per, "orders"), "status string, orders bigint, planned decimal(18,3), produced decimal(18,3), share_pct decimal(5,1)"
    )


def stock_by_category(t: Tables) -> DataFrame:
    """On-hand, reserved and available stock per product category."""
    out = (
        t.inventory_balance.join(t.product.select("product_id", "category_id"), "product_id")
        .join(categories(t).select("category_id", "category_name"), "category_id")
        .groupBy("category_id", "category_name")
        .agg(
            F.count(F.lit(1)).alias("balance_rows"),
            F.sum(zero_if_null("on_hand_qty", QTY_T)).alias("on_hand"),
            F.sum(zero_if_null("reserved_qty", QTY_T)).alias("reserved"),
            F.countDistinct("product_id").alias("products"),
        )
        .withColumn("available", F.col("on_hand") - F.col("reserved"))
    )
    return conform(
        out,
        "category_id bigint, category_name string, balance_rows bigint, on_hand decimal(18,3), reserved decimal(18,3), "
        "available decimal(18,3), products bigint",
    )


def production_completion_ratio(t: Tables) -> DataFrame:
    """Share of live production orders completed and of planned quantity produced."""
    out = (
        t.production_order.filter(is_live())
        .agg(
            F.count(F.lit(1)).alias("live_orders"),
            count_if(F.col("status") == "COMPLETED").alias("completed_orders"),
            F.coalesce(F.sum("planned_qty"), F.lit(0).cast(QTY_T)).alias("planned"),
            F.coalesce(F.sum("produced_qty"), F.lit(0).cast(QTY_T)).alias("produced"),
        )
        .withColumn("completion_pct", pct_count("completed_orders", "live_orders"))
        .withColumn("produced_pct", pct_decimal("produced", "planned"))
    )
    return conform(
        out,
        "live_orders bigint, completed_orders bigint, completion_pct decimal(5,1), planned decimal(18,3), produced decimal(18,3), produced_pct decimal(7,1)",
    )


def planned_vs_actual_production(t: Tables) -> DataFrame:
    """Planned against produced quantity per start month and branch, live orders."""
    out = (
        t.production_order.filter(is_live() & F.col("start_date").isNotNull())
        .join(branches(t).select("branch_id", "branch_code"), "branch_id")
        .groupBy(F.year("start_date").alias("year"), F.month("start_date").alias("month"), "branch_code")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("planned_qty"), F.lit(0).cast(QTY_T)).alias("planned"),
            F.coalesce(F.sum("produced_qty"), F.lit(0).cast(QTY_T)).alias("produced"),
        )
        .withColumn("gap", F.col("planned") - F.col("produced"))
    )
    return conform(out, "year int, month int, branch_code string, orders bigint, planned decimal(18,3), produced decimal(18,3), gap decimal(18,3)")


def customer_ranking(t: Tables) -> DataFrame:
    """Customers ranked by live sales revenue; equal revenue shares a rank."""
    from millwright.functions.sequence import rank_desc

    per = (
        t.sales_order.filter(is_live())
        .join(t.partner.select(F.col("partner_id").alias("customer_id"), F.col("partner_name").alias("customer_name")), "customer_id")
        .groupBy("customer_id", "customer_name")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total_amount"), F.lit(0).cast(MONEY_T)).alias("revenue"))
    )
    return conform(rank_desc(per, "revenue", "rank"), "customer_id bigint, customer_name string, orders bigint, revenue decimal(18,4), rank int")


def product_revenue_share(t: Tables) -> DataFrame:
    """Each product's share of live sales line revenue, as a double percentage."""
    per = (
        t.sales_order_item.select("sales_order_id", "product_id", "quantity", "unit_price")
        .join(t.sales_order.filter(is_live()).select("sales_order_id"), "sales_order_id", "left_semi")
        .join(t.product.select("product_id", "product_name"), "product_id")
        .groupBy("product_id", "product_name")
        .agg(F.coalesce(F.sum(line_total()), F.lit(0).cast(MONEY_T)).alias("revenue"))
    )
    total = per.agg(F.sum("revenue")).scalar()
    out = per.withColumn(
        "share_pct",
        F.when(total != 0, F.col("revenue").cast("double") * 100.0 / total.cast("double")),
    )
    return conform(out, "product_id bigint, product_name string, revenue decimal(18,4), share_pct double")
