"""Master data and data quality: audits, repairs, gap filling and idempotent loads.

Spark enforces no keys, so key and reference constraints and posting
invariants become an audit that lists violations. Loads are idempotent by
natural key (anti-joins), and repairs return the whole table with a flag so a
rerun changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import QTY_T, conform, ts_literal, year_range
from millwright.operators.views import warehouses
from millwright.sources.schemas import BASE_TABLES, KEYS
from millwright.sources.tables import Tables

VIOLATION_COLUMNS = "check_name string, table_name string, key_value string"


def key_text(cols: tuple[str, ...]) -> Column:
    """The row key as text; pairs read 'warehouse_id:product_id'."""
    return F.concat_ws(":", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Keys held by two or more different rows (exact repeats do not count), once per key."""
    present = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        present = present & F.col(k).isNotNull()
    keyed = df.filter(present)
    # only keys stored more than once can be violations: find them with a key-only
    # partial aggregate, so whole rows are compared just for those keys
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1).select(*keys)
    candidates = keyed.join(repeated, list(keys), "left_semi")
    return candidates.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)


#: Column that refers to another table, with that table and its key.
REFERENCES = {
    "sales_order_item": ("sales_order_id", "sales_order", "sales_order_id"),
    "goods_receipt": ("purchase_order_id", "purchase_order", "purchase_order_id"),
    "product": ("category_id", "category", "category_id"),
    "sales_order": ("customer_id", "partner", "partner_id"),
    "purchase_order": ("supplier_id", "partner", "partner_id"),
}
#: What is wrong with a row, by check and table.
ROW_CHECKS = {
    "sales_order_item": {"over_shipment": "shipped_qty > quantity"},
    "production_order": {"over_production": "produced_qty > planned_qty", "missing_branch": "branch_id IS NULL"},
    "inventory_balance": {"negative_stock": "on_hand_qty < 0"},
    "sales_order": {"missing_branch": "branch_id IS NULL"},
    "purchase_order": {"missing_branch": "branch_id IS NULL"},
    "product": {"missing_category": "category_id IS NULL"},
    "goods_receipt": {},
}


def failed_row_checks(t: Tables, name: str) -> DataFrame:
    """One row per row of a table and check that it fails, found in one pass over the table."""
    rows = t[name]
    checks = {check: F.expr(condition) for check, condition in ROW_CHECKS[name].items()}
    if name in REFERENCES:
        ref, parent, key = REFERENCES[name]
        known = t[parent].select(F.col(key).alias(ref)).distinct().withColumn("_known", F.lit(True))
        rows = rows.join(known, ref, "left")
        checks["orphan"] = F.col(ref).isNotNull() & F.col("_known").isNull()
    failed = F.array_compact(F.array(*[F.when(condition, F.lit(check)) for check, condition in checks.items()]))
    return rows.select(F.explode(failed).alias("check_name"), F.lit(name).alias("table_name"), key_text(KEYS[name]).alias("key_value"))


def audit_constraints(t: Tables) -> DataFrame:
    """Violations of keys, references and posting invariants as one table."""
    repeated = [
        duplicate_keys(t[name], KEYS[name]).select(F.lit("duplicate_key").alias("check_name"), F.lit(name).alias("table_name"), key_text(KEYS[name]).alias("key_value"))
        for name in BASE_TABLES
    ]
    return conform(reduce(DataFrame.unionByName, [*repeated, *[failed_row_checks(t, name) for name in ROW_CHECKS]]).distinct(), VIOLATION_COLUMNS)


def repair_production_dates(
    orders: DataFrame,
    start: str = "2024-01-15 00:00:00",
    end: str = "2024-01-29 00:00:00",
    as_of: str = "2025-01-01 00:00:00",
) -> DataFrame:
    """Every production order; those with a null start get both default dates and a new stamp."""
    missing = F.col("start_date").isNull()
    out = orders.select(
        "*",
        missing.alias("repaired"),
    ).withColumns(
        {
            "start_date": F.when(missing, ts_literal(start)).otherwise(F.col("start_date")),
            "end_date": F.when(missing, ts_literal(end)).otherwise(F.col("end_date")),
            "updated_at": F.when(missing, ts_literal(as_of)).otherwise(F.col("updated_at")),
        }
    )
    return out


def complete_inventory_grid(t: Tables, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """A zero balance for every active warehouse and active product pair that has none.

    The result is by definition every missing pair: each active product row
    is expanded with the list of active warehouse ids, which the plan reads as
    one value. So the product side is read once and never shuffled for the
    expansion.
    """
    active_wh = warehouses(t).filter(F.col("is_active") == F.lit(True)).select("warehouse_id")
    ids = active_wh.agg(F.collect_set("warehouse_id")).scalar()
    active_products = t.product.filter(F.col("is_active") == F.lit(True)).select("product_id")
    grid = active_products.withColumn("_ids", ids).select("product_id", F.explode("_ids").alias("warehouse_id"))
    missing = grid.join(t.inventory_balance.select("warehouse_id", "product_id"), ["warehouse_id", "product_id"], "left_anti")
    out = missing.select(
        "warehouse_id",
        "product_id",
        F.lit(0).cast(QTY_T).alias("on_hand_qty"),
        F.lit(0).cast(QTY_T).alias("reserved_qty"),
        ts_literal(as_of).alias("updated_at"),
    )
    return conform(out, "warehouse_id int, product_id bigint, on_hand_qty decimal(18,3), reserved_qty decimal(18,3), updated_at timestamp_ntz")


def unsold_products(t: Tables, year: int = 2024) -> DataFrame:
    """Active products on no sales line of an existing order dated in ``year`` (any status)."""
    orders = t.sales_order.filter(year_range("order_date", year)).select("sales_order_id")
    sold = t.sales_order_item.select("sales_order_id", "product_id").join(orders, "sales_order_id", "left_semi").select("product_id")
    out = t.product.filter(F.col("is_active") == F.lit(True)).join(sold, "product_id", "left_anti")
    return conform(out, "product_id bigint, sku string, product_name string")


def default_warehouse(t: Tables) -> DataFrame:
    """Each branch's default warehouse: its active warehouse with the lowest id."""
    first = (
        warehouses(t)
        .filter((F.col("is_active") == F.lit(True)) & F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.min("warehouse_id").alias("warehouse_id"))
    )
    out = (
        t.branch.select("branch_id", "branch_code")
        .join(first, "branch_id")
        .join(warehouses(t).select("warehouse_id", "warehouse_code"), "warehouse_id")
    )
    return conform(out, "branch_id int, branch_code string, warehouse_id int, warehouse_code string")


def sku_key(sku: str | Column = "sku") -> Column:
    """Natural key of a SKU: letter case and trailing spaces ignored; leading and inner spaces count."""
    c = F.col(sku) if isinstance(sku, str) else sku
    return F.lower(F.rtrim(c))


def load_by_natural_key(target: DataFrame, source: DataFrame, key: Column, id_col: str) -> DataFrame:
    """Source rows whose natural key is not yet in the target; one per key, the lowest id.

    Null keys never match anything, so each row with a null key is new on its
    own. Loading the result again into the grown target adds nothing.
    """
    tgt = target.select(key.alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    src = source.withColumn("_key", key)
    new = src.join(tgt, "_key", "left_anti")
    keyed = new.filter(F.col("_key").isNotNull())
    first = keyed.groupBy("_key").agg(F.min(id_col).alias(id_col))
    chosen = keyed.join(first, ["_key", id_col], "left_semi")
    return chosen.unionByName(new.filter(F.col("_key").isNull())).drop("_key")


def partners_without_address(roles: DataFrame, addresses: DataFrame) -> DataFrame:
    """Partner and role pairs with no address at all, and the address type to create.

    HQ for customers and suppliers, SHIPPING for any other role.
    """
    out = roles.select("partner_id", "role").distinct().join(addresses.select("partner_id"), "partner_id", "left_anti")
    out = out.withColumn("address_type", F.when(F.col("role").isin("CUSTOMER", "SUPPLIER"), F.lit("HQ")).otherwise(F.lit("SHIPPING")))
    return conform(out, "partner_id bigint, role string, address_type string")


def active_bom(bom: DataFrame) -> DataFrame:
    """Per product, the active bill of materials with the highest id."""
    out = bom.filter(F.col("is_active") == F.lit(True)).groupBy("product_id").agg(F.max("bom_id").alias("bom_id"))
    return conform(out, "product_id bigint, bom_id bigint")


def _references(**documents: DataFrame) -> DataFrame:
    """Ledger references (ref_type, ref_id) to documents given as single id columns."""
    parts = [ids.select(F.lit(ref_type).alias("ref_type"), F.col(ids.columns[0]).alias("ref_id")) for ref_type, ids in documents.items()]
    return reduce(DataFrame.unionByName, parts)


def documents_of_year(t: Tables, year: int) -> dict[str, DataFrame]:
    """Keys per table of all that hangs on the orders placed, or production started, in ``year``."""
    so = t.sales_order.filter(year_range("order_date", year)).select("sales_order_id")
    po = t.purchase_order.filter(year_range("order_date", year)).select("purchase_order_id")
    pro = t.production_order.filter(year_range("start_date", year)).select("production_order_id")
    gr = t.goods_receipt.join(po, "purchase_order_id", "left_semi").select("receipt_id")
    return {
        "sales_order": so,
        "sales_order_item": so,
        "purchase_order": po,
        "goods_receipt": gr,
        "production_order": pro,
        "stock_movement": _references(GoodsReceipt=gr, ProductionOrder=pro),
    }


def documents_by_number(t: Tables, sales: str, purchase: str, production: str) -> dict[str, DataFrame]:
    """Keys per table of all that hangs on the orders whose number starts with the text given for their type."""
    so = t.sales_order.filter(F.col("order_number").startswith(sales)).select("sales_order_id")
    po = t.purchase_order.filter(F.col("order_number").startswith(purchase)).select("purchase_order_id")
    pro = t.production_order.filter(F.col("order_number").startswith(production)).select("production_order_id")
    gr = t.goods_receipt.join(po, "purchase_order_id", "left_semi").select("receipt_id")
    shipments = t.document.filter("doc_type = 'SHIPMENT'").join(so, "sales_order_id", "left_semi").select("doc_id")
    owners = [("SHIPMENT", shipments), ("PURCHASE_ORDER", po), ("RECEIPT", gr)]
    lines = [ids.select(F.lit(kind).alias("doc_type"), F.col(ids.columns[0]).alias("doc_id")) for kind, ids in owners]
    return {
        "sales_order": so,
        "sales_order_item": so,
        "document": shipments,
        "document_line": reduce(DataFrame.unionByName, lines),
        "purchase_order": po,
        "goods_receipt": gr,
        "production_order": pro,
        "stock_movement": _references(Shipment=shipments, GoodsReceipt=gr, ProductionOrder=pro),
    }
