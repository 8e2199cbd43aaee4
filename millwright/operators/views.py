"""Detail views: one row per document line, balance or movement with its context.

Fixed-size dimensions (branch, warehouse, category: a few hundred rows at
most) are broadcast explicitly. Product and partner grow with the business, so
their join strategy is left to Spark, which broadcasts them only when their
measured size is under the broadcast threshold and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import (
    QTY_T,
    conform,
    days_between,
    line_total,
    pct_decimal,
    zero_if_null,
)
from millwright.sources.tables import Tables

SALES_LINES_COLUMNS = (
    "sales_order_item_id bigint, sales_order_id bigint, order_number string, order_date date, "
    "year int, month int, quarter int, status string, branch_code string, customer_name string, "
    "product_name string, category_name string, quantity decimal(18,3), unit_price decimal(18,4), "
    "line_total decimal(18,4), shipped_qty decimal(18,3), ship_rate decimal(5,1), order_total decimal(18,4)"
)


def branches(t: Tables) -> DataFrame:
    """Branch dimension."""
    return t.branch.select("branch_id", "branch_code", "branch_name", "city", "is_active")


def warehouses(t: Tables) -> DataFrame:
    """Warehouse dimension."""
    return t.warehouse.select("warehouse_id", "warehouse_code", "warehouse_name", "branch_id", "is_active")


def categories(t: Tables) -> DataFrame:
    """Category dimension."""
    return t.category.select("category_id", "category_name", "parent_category_id", "is_active")


def distinct_movements(t: Tables) -> DataFrame:
    """The ledger with each movement once; repeated rows of one id are identical copies."""
    return t.stock_movement.dropDuplicates(["movement_id"])


def sales_line_facts(t: Tables, order_filter=None) -> DataFrame:
    """Order lines joined to their order, customer, branch, product and category.

    Inner joins throughout: a line lacking any of them is left out. The
    optional ``order_filter`` applies to the order header before the join so
    it reaches the Parquet scan.
    """
    so = t.sales_order
    if order_filter is not None:
        so = so.filter(order_filter)
    so = so.select(
        "sales_order_id", "order_number", "customer_id", "branch_id", "order_date", "status",
        F.col("total_amount").alias("order_total"),
    )
    items = t.sales_order_item.select(
        "sales_order_item_id", "sales_order_id", "product_id", "quantity", "unit_price", "shipped_qty"
    )
    customers = t.partner.select(F.col("partner_id").alias("customer_id"), F.col("partner_name").alias("customer_name"))
    products = t.product.select("product_id", "product_name", "category_id")
    return (
        items.join(so, "sales_order_id")
        .join(customers, "customer_id")
        .join(branches(t).select("branch_id", "branch_code"), "branch_id")
        .join(products, "product_id")
        .join(categories(t).select("category_id", "category_name"), "category_id")
    )


def sales_lines(t: Tables) -> DataFrame:
    """Every sales order line, all statuses, with its context, line amount and ship rate."""
    df = sales_line_facts(t)
    shipped = zero_if_null("shipped_qty", QTY_T)
    out = df.select(
        "*",
        F.to_date("order_date").alias("order_day"),
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.quarter("order_date").alias("quarter"),
        line_total().alias("line_total"),
        shipped.alias("shipped"),
        F.when(F.col("quantity") > 0, pct_decimal(shipped, "quantity")).otherwise(F.lit(0)).alias("ship_rate"),
    )
    out = out.drop("order_date", "shipped_qty").withColumnsRenamed({"order_day": "order_date", "shipped": "shipped_qty"})
    return conform(out, SALES_LINES_COLUMNS)


def purchase_receipts(t: Tables) -> DataFrame:
    """Purchase orders with each POSTED receipt (left join), supplier, branch and lead days.

    An order with several posted receipts repeats once per receipt; the
    receipt id keeps the grain visible.
    """
    po = t.purchase_order.select(
        "purchase_order_id", "supplier_id", "branch_id", "order_date", "expected_date", "status", "total_amount"
    )
    suppliers = t.partner.select(F.col("partner_id").alias("supplier_id"), F.col("partner_name").alias("supplier_name"))
    posted = t.goods_receipt.filter(F.col("status") == "POSTED").select("receipt_id", "purchase_order_id", "receipt_date")
    df = (
        po.join(suppliers, "supplier_id")
        .join(branches(t).select("branch_id", "branch_code"), "branch_id")
        .join(posted, "purchase_order_id", "left")
    )
    out = df.select(
        "purchase_order_id",
        "receipt_id",
        F.to_date("order_date").alias("order_date"),
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        "status",
        "branch_code",
        "supplier_name",
        "total_amount",
        F.to_date("expected_date").alias("expected_date"),
        F.to_date("receipt_date").alias("receipt_date"),
        F.when(
            F.col("receipt_id").isNotNull(), days_between("order_date", "receipt_date")
        ).otherwise(days_between("order_date", "expected_date")).alias("lead_days"),
    )
    return conform(
        out,
        "purchase_order_id bigint, receipt_id bigint, order_date date, year int, month int, status string, "
        "branch_code string, supplier_name string, total_amount decimal(18,4), expected_date date, "
        "receipt_date date, lead_days int",
    )


def attainment(produced: str = "produced_qty", planned: str = "planned_qty"):
    """round(100 x produced / planned, 1) half away from zero when planned > 0, else 0."""
    return F.when(F.col(planned) > 0, pct_decimal(produced, planned)).otherwise(F.lit(0))


def production_facts(t: Tables) -> DataFrame:
    """Production orders joined to their product and branch (inner)."""
    products = t.product.select("product_id", "product_name")
    return t.production_order.join(products, "product_id").join(
        branches(t).select("branch_id", "branch_code"), "branch_id"
    )


def production_order_details(t: Tables, include_unstarted: bool = False) -> DataFrame:
    """Started production orders with duration, remaining quantity and attainment."""
    df = production_facts(t)
    if not include_unstarted:
        df = df.filter(F.col("start_date").isNotNull())
    out = df.select(
        "production_order_id",
        "order_number",
        "product_name",
        "branch_code",
        "status",
        F.to_date("start_date").alias("start_date"),
        F.year("start_date").alias("year"),
        F.month("start_date").alias("month"),
        F.quarter("start_date").alias("quarter"),
        days_between("start_date", "end_date").alias("duration_days"),
        "planned_qty",
        "produced_qty",
        (F.col("planned_qty") - F.col("produced_qty")).alias("remaining_qty"),
        attainment().alias("attainment"),
    )
    return conform(
        out,
        "production_order_id bigint, order_number string, product_name string, branch_code string, "
        "status string, start_date date, year int, month int, quarter int, duration_days int, "
        "planned_qty decimal(18,3), produced_qty decimal(18,3), remaining_qty decimal(18,3), attainment decimal(5,1)",
    )


def stock_band(on_hand: str = "on_hand_qty", minimum: str = "min_stock_level"):
    """Band on on-hand stock, first match wins; a null minimum can only be out of stock or normal."""
    oh = F.col(on_hand)
    mn = F.col(minimum)
    return (
        F.when(oh <= 0, F.lit("OUT_OF_STOCK"))
        .when(oh <= mn, F.lit("CRITICAL"))
        .when(oh <= mn * F.lit(1.5).cast("decimal(2,1)"), F.lit("LOW"))
        .otherwise(F.lit("NORMAL"))
    )


def stock_facts(t: Tables) -> DataFrame:
    """Balances joined to warehouse, the warehouse's branch and the product; null quantities as 0."""
    wh = warehouses(t).select("warehouse_id", "warehouse_name", "branch_id")
    products = t.product.select("product_id", "product_name", "category_id", "min_stock_level")
    return (
        t.inventory_balance.join(wh, "warehouse_id")
        .join(branches(t).select("branch_id", "branch_code"), "branch_id")
        .join(products, "product_id")
        .withColumn("on_hand_qty", zero_if_null("on_hand_qty", QTY_T))
        .withColumn("reserved_qty", zero_if_null("reserved_qty", QTY_T))
        .withColumn("available_qty", F.col("on_hand_qty") - F.col("reserved_qty"))
        .withColumn("stock_band", stock_band())
    )


def stock_status(t: Tables) -> DataFrame:
    """Each stored balance with warehouse, branch, product, available quantity and stock band."""
    return conform(
        stock_facts(t),
        "warehouse_id int, warehouse_name string, branch_code string, product_id bigint, product_name string, "
        "min_stock_level decimal(18,3), on_hand_qty decimal(18,3), reserved_qty decimal(18,3), "
        "available_qty decimal(18,3), stock_band string",
    )


def critical_stock(t: Tables, n: int = 100) -> DataFrame:
    """The ``n`` lowest balances among those critical or out of stock.

    Ties break on warehouse then product id so the cut is deterministic. The
    limit is the feature here (a top-n report); Spark plans it as a per-task
    top-n followed by a single small merge.
    """
    df = stock_facts(t).filter(F.col("stock_band").isin("OUT_OF_STOCK", "CRITICAL"))
    df = df.orderBy(F.col("on_hand_qty").asc(), F.col("warehouse_id").asc(), F.col("product_id").asc()).limit(n)
    return conform(
        df,
        "warehouse_id int, warehouse_name string, branch_code string, product_id bigint, product_name string, "
        "on_hand_qty decimal(18,3), min_stock_level decimal(18,3), stock_band string",
    )


def stock_movement_details(t: Tables) -> DataFrame:
    """Ledger movements (each id once) with calendar parts, context, net quantity and source document."""
    wh = warehouses(t).select("warehouse_id", "warehouse_name", "branch_id")
    products = t.product.select("product_id", "product_name", "category_id")
    df = (
        distinct_movements(t)
        .join(wh, "warehouse_id")
        .join(branches(t).select("branch_id", "branch_code"), "branch_id")
        .join(products, "product_id")
        .join(categories(t).select("category_id", "category_name"), "category_id")
    )
    out = df.select(
        "movement_id",
        F.to_date("movement_date").alias("movement_date"),
        F.year("movement_date").alias("year"),
        F.month("movement_date").alias("month"),
        F.quarter("movement_date").alias("quarter"),
        "movement_type",
        "warehouse_name",
        "branch_code",
        "product_name",
        "category_name",
        "qty_in",
        "qty_out",
        (F.col("qty_in") - F.col("qty_out")).alias("net_qty"),
        "ref_type",
        "ref_id",
    )
    return conform(
        out,
        "movement_id bigint, movement_date date, year int, month int, quarter int, movement_type string, "
        "warehouse_name string, branch_code string, product_name string, category_name string, "
        "qty_in decimal(18,3), qty_out decimal(18,3), net_qty decimal(18,3), ref_type string, ref_id bigint",
    )
