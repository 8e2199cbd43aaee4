"""Aggregate views: headline KPIs, supplier, customer, branch and product analyses.

Every measure is aggregated at its own grain before any join, so a sum is
never multiplied by the row count of another table, and Spark's partial
(map-side) aggregation shrinks each table to one row per group before the
shuffle. That also makes hot keys (one customer holding a large share of
orders, one supplier most purchases) cheap: the partial aggregate collapses
them inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import (
    MONEY_T,
    QTY_T,
    conform,
    days_between,
    is_live,
    line_total,
    mean_days,
    pct_count,
    pct_decimal,
    status_is,
    ts_literal,
    zero_if_null,
)
from millwright.functions.frames import one_row, spread
from millwright.operators.views import branches
from millwright.sources.tables import Tables

AS_OF = "2025-01-01 00:00:00"


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column, value: str | Column, dtype: str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(cond, v)), F.lit(0).cast(dtype))


def first_receipts(t: Tables) -> DataFrame:
    """Earliest receipt date per purchase order, whatever the receipt status."""
    return t.goods_receipt.groupBy("purchase_order_id").agg(F.min("receipt_date").alias("first_receipt_date"))


def kpi_summary(t: Tables) -> DataFrame:
    """One row of headline measures; each table is aggregated once and the one-row results combined."""
    so = t.sales_order.agg(
        count_if(is_live()).alias("sales_live"),
        count_if(status_is("SHIPPED")).alias("sales_shipped"),
        sum_if(status_is("SHIPPED"), "total_amount", MONEY_T).alias("sales_shipped_amount"),
        count_if(F.col("status").isin("DRAFT", "APPROVED")).alias("sales_open"),
    )
    po = t.purchase_order.agg(
        count_if(is_live()).alias("purchase_live"),
        count_if(status_is("RECEIVED")).alias("purchase_received"),
        sum_if(status_is("RECEIVED"), "total_amount", MONEY_T).alias("purchase_received_amount"),
    )
    pr = t.production_order.agg(
        count_if(is_live()).alias("production_live"),
        count_if(status_is("COMPLETED")).alias("production_completed"),
        sum_if(status_is("COMPLETED"), "produced_qty", QTY_T).alias("production_completed_qty"),
    )
    bal = t.inventory_balance.select("product_id", "on_hand_qty").join(
        t.product.select("product_id", "min_stock_level"), "product_id", "left"
    )
    st = bal.agg(
        count_if(F.col("on_hand_qty") <= 0).alias("stock_nonpositive"),
        count_if((F.col("on_hand_qty") > 0) & (F.col("on_hand_qty") <= F.col("min_stock_level"))).alias("stock_critical"),
    )
    lead = (
        t.purchase_order.filter(F.col("status") == "RECEIVED")
        .select("purchase_order_id", "order_date")
        .join(first_receipts(t), "purchase_order_id")
        .agg(
            F.sum(days_between("order_date", "first_receipt_date")).alias("days"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(mean_days("days", "n").alias("avg_days_to_receipt"))
    )
    out = one_row(t.spark, so, po, pr, st, lead)
    return conform(
        out,
        "sales_live bigint, sales_shipped bigint, sales_shipped_amount decimal(18,4), sales_open bigint, "
        "purchase_live bigint, purchase_received bigint, purchase_received_amount decimal(18,4), "
        "production_live bigint, production_completed bigint, production_completed_qty decimal(18,3), "
        "stock_nonpositive bigint, stock_critical bigint, avg_days_to_receipt double",
    )


def operations_kpis(t: Tables) -> DataFrame:
    """One row of operational counts (approved purchases, open sales, stock held, active masters)."""
    po = t.purchase_order.agg(count_if(status_is("APPROVED")).alias("purchase_approved"))
    so = t.sales_order.agg(
        count_if(F.col("status").isNotNull() & ~F.col("status").isin("SHIPPED", "CANCELLED")).alias("sales_open")
    )
    pr = t.production_order.agg(count_if(status_is("IN_PROGRESS")).alias("production_in_progress"))
    bal = t.inventory_balance.agg(
        F.countDistinct(F.when(F.col("on_hand_qty") > 0, F.col("product_id"))).alias("products_in_stock"),
        F.coalesce(F.sum("on_hand_qty"), F.lit(0).cast(QTY_T)).alias("total_on_hand"),
    )
    pa = t.partner.agg(count_if(F.col("is_active") == F.lit(True)).alias("active_partners"))
    pd_ = t.product.agg(count_if(F.col("is_active") == F.lit(True)).alias("active_products"))
    out = one_row(t.spark, po, so, pr, bal, pa, pd_)
    return conform(
        out,
        "purchase_approved bigint, sales_open bigint, production_in_progress bigint, products_in_stock bigint, "
        "total_on_hand decimal(18,3), active_partners bigint, active_products bigint",
    )


def supplier_performance(t: Tables) -> DataFrame:
    """Per supplier, branch and order year, all statuses: counts, amount, received share, days to first receipt."""
    suppliers = t.partner.select(F.col("partner_id").alias("supplier_id"), F.col("partner_name").alias("supplier_name"))
    po = (
        t.purchase_order.join(suppliers, "supplier_id")
        .join(branches(t).select("branch_id", "branch_code"), "branch_id")
        .join(first_receipts(t), "purchase_order_id", "left")
        .withColumn("days", days_between("order_date", "first_receipt_date"))
    )
    out = po.groupBy("supplier_id", "branch_code", F.year("order_date").alias("year"), "supplier_name").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0).cast(MONEY_T)).alias("total_amount"),
        count_if(status_is("RECEIVED")).alias("received_count"),
        count_if(status_is("CANCELLED")).alias("cancelled_count"),
        F.sum("days").alias("days_sum"),
        F.count("days").alias("days_n"),
    )
    out = out.withColumn("received_pct", pct_count("received_count", "order_count")).withColumn(
        "avg_days_to_receipt", mean_days("days_sum", "days_n")
    )
    return conform(
        out,
        "supplier_id bigint, branch_code string, year int, supplier_name string, order_count bigint, "
        "total_amount decimal(18,4), received_count bigint, cancelled_count bigint, received_pct decimal(5,1), "
        "avg_days_to_receipt double",
    )


def segment(recency_days: str = "recency_days", order_count: str = "order_count") -> Column:
    """RFM segment, first match wins: VIP, ACTIVE, PASSIVE, else CHURN_RISK."""
    r = F.col(recency_days)
    return (
        F.when((r <= 90) & (F.col(order_count) >= 5), F.lit("VIP"))
        .when(r <= 180, F.lit("ACTIVE"))
        .when(r <= 365, F.lit("PASSIVE"))
        .otherwise(F.lit("CHURN_RISK"))
    )


def customer_orders(t: Tables, with_lines_only: bool) -> DataFrame:
    """Live sales orders whose customer exists, optionally only those having a line."""
    so = t.sales_order.filter(is_live()).select("sales_order_id", "customer_id", "order_date", "total_amount", "branch_id")
    if with_lines_only:
        so = so.join(t.sales_order_item.select("sales_order_id"), "sales_order_id", "left_semi")
    return so.join(t.partner.select(F.col("partner_id").alias("customer_id")), "customer_id", "left_semi")


def _rfm(orders: DataFrame, as_of: str) -> DataFrame:
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("total_amount"), F.lit(0).cast(MONEY_T)).alias("revenue"),
            F.to_date(F.min("order_date")).alias("first_order_date"),
            F.to_date(F.max("order_date")).alias("last_order_date"),
        )
        .withColumn("avg_order", F.round(F.col("revenue") / F.col("order_count"), 2))
        .withColumn("recency_days", days_between("last_order_date", ts_literal(as_of)))
        .withColumn("segment", segment())
    )


def customer_analysis(t: Tables, as_of: str = AS_OF, compat: bool = False) -> DataFrame:
    """Per customer over live orders having lines: revenue at order grain, products bought, recency, segment.

    ``compat`` reproduces the line-weighted figures of the legacy report,
    which summed each order's total once per line: revenue is weighted by the
    order's line count and the mean order is the line-weighted mean.
    """
    orders = customer_orders(t, with_lines_only=True)
    rfm = _rfm(orders, as_of)
    if compat:
        lines = t.sales_order_item.groupBy("sales_order_id").agg(F.count(F.lit(1)).alias("_lines"))
        weighted = (
            orders.join(lines, "sales_order_id")
            .groupBy("customer_id")
            .agg(
                F.coalesce(F.sum(F.col("total_amount") * F.col("_lines")), F.lit(0)).cast(MONEY_T).alias("_revenue"),
                F.sum(F.when(F.col("total_amount").isNotNull(), F.col("_lines"))).alias("_weight"),
            )
        )
        rfm = (
            rfm.join(weighted, "customer_id", "left")
            .withColumn("revenue", F.col("_revenue"))
            .withColumn("avg_order", F.round(F.col("_revenue") / F.col("_weight"), 2))
            .drop("_revenue", "_weight")
        )
    products = (
        t.sales_order_item.select("sales_order_id", "product_id")
        .join(orders.select("sales_order_id", "customer_id"), "sales_order_id")
        .groupBy("customer_id")
        .agg(F.countDistinct("product_id").alias("distinct_products"))
    )
    partners = t.partner.select(F.col("partner_id").alias("customer_id"), F.col("partner_name").alias("customer_name"), "branch_id")
    out = (
        rfm.join(products, "customer_id", "left")
        .join(partners, "customer_id")
        .join(branches(t).select("branch_id", F.col("branch_code").alias("home_branch_code")), "branch_id", "left")
        .withColumn("distinct_products", zero_if_null("distinct_products"))
    )
    return conform(
        out,
        "customer_id bigint, customer_name string, home_branch_code string, order_count bigint, "
        "revenue decimal(18,4), avg_order decimal(18,2), distinct_products bigint, first_order_date date, "
        "last_order_date date, recency_days int, segment string",
    )


def customer_rfm(
    t: Tables, as_of: str = AS_OF, branch_code: str | None = None, segment_filter: str | None = None, ordered: bool = False
) -> DataFrame:
    """Recency, frequency and monetary value per customer on live orders (lines not required).

    ``branch_code`` keeps customers whose home branch has that code;
    ``segment_filter`` keeps one segment; ``ordered`` sorts by revenue descending.
    """
    orders = customer_orders(t, with_lines_only=False)
    partners = t.partner.select(F.col("partner_id").alias("customer_id"), F.col("partner_name").alias("customer_name"), "branch_id")
    out = _rfm(orders, as_of).join(partners, "customer_id")
    if branch_code is not None:
        home = branches(t).filter(F.col("branch_code") == branch_code).select("branch_id")
        out = out.join(home, "branch_id", "left_semi")
    if segment_filter is not None:
        out = out.filter(F.col("segment") == segment_filter)
    if ordered:
        out = out.orderBy(F.col("revenue").desc(), F.col("customer_id"))
    return conform(
        out,
        "customer_id bigint, customer_name string, order_count bigint, revenue decimal(18,4), avg_order decimal(18,2), "
        "first_order_date date, last_order_date date, recency_days int, segment string",
    )


def branch_summary(t: Tables, compat: bool = False) -> DataFrame:
    """Every branch, idle ones included: live sales, shipped sales, live purchases and production, profit.

    ``compat`` reproduces the legacy report, which joined sales, purchases
    and production per branch before summing, so every count and sum is
    multiplied by the other two tables' counts (at least 1 each). The
    multiplication is applied to the per-branch aggregates; the product of
    the three tables is never built.
    """
    sales = (
        t.sales_order.filter(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(
            count_if(is_live()).alias("sales_orders"),
            sum_if(is_live(), "total_amount", MONEY_T).alias("sales_amount"),
            sum_if(status_is("SHIPPED"), "total_amount", MONEY_T).alias("shipped_amount"),
        )
    )
    purchases = (
        t.purchase_order.filter(is_live() & F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("purchase_orders"), F.sum("total_amount").alias("purchase_amount"))
    )
    production = (
        t.production_order.filter(is_live() & F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("production_orders"))
    )
    out = (
        t.branch.select("branch_id", "branch_code", "branch_name")
        .join(sales, "branch_id", "left")
        .join(purchases, "branch_id", "left")
        .join(production, "branch_id", "left")
    )
    for c, dtype in [
        ("sales_orders", "bigint"),
        ("sales_amount", MONEY_T),
        ("shipped_amount", MONEY_T),
        ("purchase_orders", "bigint"),
        ("purchase_amount", MONEY_T),
        ("production_orders", "bigint"),
    ]:
        out = out.withColumn(c, zero_if_null(c, dtype))
    if compat:
        s = F.greatest(F.col("sales_orders"), F.lit(1))
        p = F.greatest(F.col("purchase_orders"), F.lit(1))
        m = F.greatest(F.col("production_orders"), F.lit(1))
        out = out.withColumns(
            {
                "sales_orders": F.col("sales_orders") * p * m,
                "sales_amount": F.col("sales_amount") * p * m,
                "shipped_amount": F.col("shipped_amount") * p * m,
                "purchase_orders": F.col("purchase_orders") * s * m,
                "purchase_amount": F.col("purchase_amount") * s * m,
                "production_orders": F.col("production_orders") * s * p,
            }
        )
    out = out.withColumn("estimated_profit", F.col("sales_amount") - F.col("purchase_amount"))
    return conform(
        out,
        "branch_id int, branch_code string, branch_name string, sales_orders bigint, sales_amount decimal(18,4), "
        "shipped_amount decimal(18,4), purchase_orders bigint, purchase_amount decimal(18,4), "
        "production_orders bigint, estimated_profit decimal(18,4)",
    )


def live_lines(t: Tables, year_filter: Column | None = None) -> DataFrame:
    """Lines of live sales orders with the order's date, branch and customer."""
    so = t.sales_order.filter(is_live())
    if year_filter is not None:
        so = so.filter(year_filter)
    so = so.select("sales_order_id", "order_date", "branch_id", "customer_id")
    items = t.sales_order_item.select("sales_order_id", "product_id", "quantity", "unit_price", "shipped_qty")
    return spread(items, "sales_order_id").join(so, "sales_order_id")


def product_sales(t: Tables) -> DataFrame:
    """Per product, year, month and branch on live orders: orders, quantity, revenue, prices, shipping.

    Names are joined to the sums, not to the lines: that would bring all lines
    of a much sold product into one task.
    """
    df = live_lines(t).join(branches(t).select("branch_id", "branch_code"), "branch_id")
    out = df.groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"), "branch_code").agg(
        F.countDistinct("sales_order_id").alias("order_count"),
        F.coalesce(F.sum("quantity"), F.lit(0).cast(QTY_T)).alias("quantity"),
        F.coalesce(F.sum(line_total()), F.lit(0).cast(MONEY_T)).alias("revenue"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.coalesce(F.sum("shipped_qty"), F.lit(0).cast(QTY_T)).alias("shipped_qty"),
    )
    out = out.join(t.product.select("product_id", "product_name"), "product_id").withColumn("ship_pct", pct_decimal("shipped_qty", "quantity"))
    return conform(
        out,
        "product_id bigint, year int, month int, branch_code string, product_name string, order_count bigint, "
        "quantity decimal(18,3), revenue decimal(18,4), avg_unit_price decimal(18,4), shipped_qty decimal(18,3), "
        "ship_pct decimal(7,1)",
    )


def cash_flow(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Cash in from SHIPPED sales and out to RECEIVED purchases per order year and month."""
    cash_in = sales.filter(F.col("status") == "SHIPPED").select(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        zero_if_null("total_amount", MONEY_T).alias("cash_in"),
        F.lit(0).cast(MONEY_T).alias("cash_out"),
    )
    cash_out = purchases.filter(F.col("status") == "RECEIVED").select(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.lit(0).cast(MONEY_T).alias("cash_in"),
        zero_if_null("total_amount", MONEY_T).alias("cash_out"),
    )
    out = (
        cash_in.unionByName(cash_out)
        .groupBy("year", "month")
        .agg(F.sum("cash_in").alias("cash_in"), F.sum("cash_out").alias("cash_out"))
        .withColumn("net", F.col("cash_in") - F.col("cash_out"))
    )
    return conform(out, "year int, month int, cash_in decimal(18,4), cash_out decimal(18,4), net decimal(18,4)")


def monthly_cash_flow(t: Tables) -> DataFrame:
    """Per order month: shipped sales in, received purchases out, net; any branch."""
    return cash_flow(t.sales_order, t.purchase_order)
