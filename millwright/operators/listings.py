"""Listings and profiles: catalogues, registers, counts and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import MONEY_T, conform, year_range
from millwright.functions.doc_numbers import parse_doc_number
from millwright.operators.views import branches, categories, distinct_movements
from millwright.sources.tables import Tables


def product_catalog(t: Tables) -> DataFrame:
    """Every product with its category name (null when missing), type, unit and status."""
    out = t.product.join(categories(t).select("category_id", "category_name"), "category_id", "left")
    return conform(
        out,
        "product_id bigint, sku string, product_name string, product_type string, category_name string, "
        "unit_id int, min_stock_level decimal(18,3), is_active boolean",
    )


def category_tree(t: Tables) -> DataFrame:
    """Every category with its parent's name (null for roots and unknown parents)."""
    parents = categories(t).select(F.col("category_id").alias("parent_category_id"), F.col("category_name").alias("parent_name"))
    out = t.category.join(parents, "parent_category_id", "left")
    return conform(out, "category_id bigint, category_name string, parent_category_id bigint, parent_name string, is_active boolean")


def document_register(t: Tables) -> DataFrame:
    """One register of sales, purchase and production order headers with partner and branch names."""
    partners = t.partner.select(F.col("partner_id").alias("partner_ref"), "partner_name")
    so = t.sales_order.select(
        F.lit("SO").alias("doc_type"), F.col("sales_order_id").alias("doc_id"), "order_number",
        F.col("customer_id").alias("partner_ref"), "branch_id", "status", F.col("order_date").alias("doc_date"), "total_amount",
    )
    po = t.purchase_order.select(
        F.lit("PO").alias("doc_type"), F.col("purchase_order_id").alias("doc_id"), "order_number",
        F.col("supplier_id").alias("partner_ref"), "branch_id", "status", F.col("order_date").alias("doc_date"), "total_amount",
    )
    pro = t.production_order.select(
        F.lit("PRO").alias("doc_type"), F.col("production_order_id").alias("doc_id"), "order_number",
        F.lit(None).cast("bigint").alias("partner_ref"), "branch_id", "status", F.col("start_date").alias("doc_date"),
        F.lit(None).cast(MONEY_T).alias("total_amount"),
    )
    out = (
        so.unionByName(po)
        .unionByName(pro)
        .join(partners, "partner_ref", "left")
        .join(branches(t).select("branch_id", "branch_code"), "branch_id", "left")
    )
    return conform(
        out,
        "doc_type string, doc_id bigint, order_number string, partner_name string, branch_code string, status string, "
        "doc_date timestamp_ntz, total_amount decimal(18,4)",
    )


def recent_movements(t: Tables, n: int = 50) -> DataFrame:
    """The ``n`` latest movements by movement date, then the higher id (a top-n report)."""
    out = distinct_movements(t).orderBy(F.col("movement_date").desc(), F.col("movement_id").desc()).limit(n)
    return conform(
        out,
        "movement_id bigint, movement_date timestamp_ntz, movement_type string, warehouse_id int, product_id bigint, "
        "qty_in decimal(18,3), qty_out decimal(18,3), ref_type string, ref_id bigint",
    )


def table_counts(t: Tables) -> DataFrame:
    """Stored rows per document table and year of its document date (repeats included)."""
    order_year = t.sales_order.select("sales_order_id", F.year("order_date").alias("year"))
    parts = [
        ("sales_order", t.sales_order.select(F.year("order_date").alias("year"))),
        ("sales_order_item", t.sales_order_item.select("sales_order_id").join(order_year, "sales_order_id", "left").select("year")),
        ("purchase_order", t.purchase_order.select(F.year("order_date").alias("year"))),
        ("goods_receipt", t.goods_receipt.select(F.year("receipt_date").alias("year"))),
        ("production_order", t.production_order.select(F.year("start_date").alias("year"))),
        ("stock_movement", t.stock_movement.select(F.year("movement_date").alias("year"))),
    ]
    counted = [df.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name)) for name, df in parts]
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return conform(out, "table_name string, year int, rows bigint")


def table_counts_wide(t: Tables, years: tuple[int, ...] = (2022, 2023, 2024)) -> DataFrame:
    """Rows per document table with one column per chosen year (0 when none), plus all years together."""
    long = table_counts(t)
    wide = long.groupBy("table_name").pivot("year", list(years)).agg(F.sum("rows"))
    total = long.groupBy("table_name").agg(F.sum("rows").alias("all_years"))
    out = wide.join(total, "table_name")
    return out.fillna(0, subset=[str(y) for y in years])


def movement_type_counts(t: Tables, years: tuple[int, ...] = (2022, 2023, 2024)) -> DataFrame:
    """Distinct movements per movement type in the chosen years."""
    cond = None
    for y in years:
        c = year_range("movement_date", y)
        cond = c if cond is None else cond | c
    out = distinct_movements(t).filter(cond).groupBy("movement_type").agg(F.count(F.lit(1)).alias("movements"))
    return conform(out, "movement_type string, movements bigint")


def quantity_profile(t: Tables, first_year: int = 2022, last_year: int = 2024) -> DataFrame:
    """Mean, minimum and maximum line quantity per order year, all statuses."""
    orders = t.sales_order.filter(year_range("order_date", first_year, last_year)).select(
        "sales_order_id", F.year("order_date").alias("year")
    )
    out = (
        t.sales_order_item.select("sales_order_id", "quantity")
        .join(orders, "sales_order_id")
        .groupBy("year")
        .agg(
            F.round(F.avg("quantity"), 3).alias("avg_qty"),
            F.min("quantity").alias("min_qty"),
            F.max("quantity").alias("max_qty"),
            F.count("quantity").alias("lines"),
        )
    )
    return conform(out, "year int, avg_qty decimal(18,3), min_qty decimal(18,3), max_qty decimal(18,3), lines bigint")


def revenue_by_period(t: Tables, grain: str = "month", number_like: str | None = None) -> DataFrame:
    """Sales order count and revenue per year (and month), all statuses.

    ``number_like`` keeps orders whose number matches a SQL LIKE pattern.
    """
    so = t.sales_order
    if number_like is not None:
        so = so.filter(F.col("order_number").like(number_like))
    keys = [F.year("order_date").alias("year")]
    if grain == "month":
        keys.append(F.month("order_date").alias("month"))
    out = so.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"), F.coalesce(F.sum("total_amount"), F.lit(0).cast(MONEY_T)).alias("revenue")
    )
    spec = "year int, month int, order_count bigint, revenue decimal(18,4)" if grain == "month" else "year int, order_count bigint, revenue decimal(18,4)"
    return conform(out, spec)


def product_order_counts(t: Tables, year: int = 2024, ordered: bool = False) -> DataFrame:
    """Distinct sales orders per product name in a year (equal names form one group)."""
    orders = t.sales_order.filter(year_range("order_date", year)).select("sales_order_id")
    out = (
        t.sales_order_item.select("sales_order_id", "product_id")
        .join(orders, "sales_order_id")
        .join(t.product.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.countDistinct("sales_order_id").alias("order_count"))
    )
    if ordered:
        out = out.orderBy(F.col("order_count").desc(), "product_name")
    return conform(out, "product_name string, order_count bigint")


def parse_document_numbers(t: Tables) -> DataFrame:
    """Stored sales order numbers split into parts, documented or legacy form, with the canonical form."""
    so = t.sales_order.filter(F.col("order_number").isNotNull())
    parts = parse_doc_number("order_number")
    out = so.select("sales_order_id", "order_number", *[c.alias(k) for k, c in parts.items()])
    return conform(
        out,
        "sales_order_id bigint, order_number string, form string, doc_type string, branch_part string, year int, seq bigint, canonical string",
    )


def partner_directory(partners: DataFrame, roles: DataFrame) -> DataFrame:
    """Partners with their active roles joined into one string, ordered by role (null when none)."""
    active = roles.filter((F.col("is_active") == F.lit(True)) & F.col("role").isNotNull()).select("partner_id", "role").distinct()
    joined = active.groupBy("partner_id").agg(F.array_join(F.array_sort(F.collect_set("role")), ", ").alias("roles"))
    out = partners.join(joined, "partner_id", "left")
    return conform(out, "partner_id bigint, partner_name string, is_active boolean, roles string")


def bom_listing(bom: DataFrame, bom_item: DataFrame, products: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Bills of materials with parent, version, components, quantities, units and scrap rates."""
    parent = products.select(F.col("product_id"), F.col("product_name").alias("parent_name"))
    component = products.select(F.col("product_id").alias("component_id"), F.col("product_name").alias("component_name"), "unit_id")
    out = bom.join(parent, "product_id").join(bom_item, "bom_id", "left" if keep_empty else "inner").join(component, "component_id", "left")
    return conform(
        out,
        "bom_id bigint, product_id bigint, parent_name string, version string, component_id bigint, component_name string, "
        "quantity_per decimal(18,6), unit_id int, scrap_rate decimal(9,4)",
    )


def address_directory(partners: DataFrame, addresses: DataFrame) -> DataFrame:
    """Partner addresses with district, town and city where known."""
    return conform(
        addresses.join(partners.select("partner_id", "partner_name"), "partner_id"),
        "partner_detail_id bigint, partner_id bigint, partner_name string, address_type string, is_primary boolean, address_line string, "
        "postal_code string, district_name string, town_name string, city_name string",
    )


def code_labels(t: Tables, locale: str = "tr") -> DataFrame:
    """Codes in use per domain with their display label (unknown codes pass through) and row counts."""
    from millwright.functions.labels import label

    sources = [
        ("sales_order", t.sales_order.select(F.col("status").alias("code"))),
        ("purchase_order", t.purchase_order.select(F.col("status").alias("code"))),
        ("production_order", t.production_order.select(F.col("status").alias("code"))),
        ("document", t.goods_receipt.select(F.col("status").alias("code"))),
        ("movement_type", t.stock_movement.select(F.col("movement_type").alias("code"))),
        ("doc_type", t.sales_order.select(F.lit("SO").alias("code"))),
        ("doc_type", t.purchase_order.select(F.lit("PO").alias("code"))),
        ("doc_type", t.production_order.select(F.lit("PRO").alias("code"))),
        ("doc_type", t.goods_receipt.select(F.lit("GR").alias("code"))),
    ]
    parts = []
    for domain, df in sources:
        counted = df.groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(domain).alias("domain"), "code", label("code", domain, locale).alias("label"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "domain string, code string, label string, rows bigint")
