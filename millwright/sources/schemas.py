"""Declared schemas of the operating tables.

Every table is read with its declared schema, never an inferred one, so a
file whose columns or types drift fails the job instead of silently changing
results. Ids are 64-bit unless the business key is a small integer (branch,
warehouse, unit, line number); quantities are decimal(18,3), money
decimal(18,4) and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

QTY = DecimalType(18, 3)
MONEY = DecimalType(18, 4)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "branch": _schema(
        ("branch_id", IntegerType()),
        ("branch_code", StringType()),
        ("branch_name", StringType()),
        ("city", StringType()),
        ("is_active", BooleanType()),
    ),
    "warehouse": _schema(
        ("warehouse_id", IntegerType()),
        ("warehouse_code", StringType()),
        ("warehouse_name", StringType()),
        ("branch_id", IntegerType()),
        ("is_active", BooleanType()),
    ),
    "category": _schema(
        ("category_id", LongType()),
        ("category_name", StringType()),
        ("parent_category_id", LongType()),
        ("is_active", BooleanType()),
    ),
    "product": _schema(
        ("product_id", LongType()),
        ("sku", StringType()),
        ("product_name", StringType()),
        ("product_type", StringType()),
        ("category_id", LongType()),
        ("unit_id", IntegerType()),
        ("brand", StringType()),
        ("model", StringType()),
        ("barcode", StringType()),
        ("description", StringType()),
        ("min_stock_level", QTY),
        ("is_active", BooleanType()),
    ),
    "partner": _schema(
        ("partner_id", LongType()),
        ("partner_name", StringType()),
        ("tax_number", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("branch_id", IntegerType()),
        ("is_active", BooleanType()),
    ),
    "inventory_balance": _schema(
        ("warehouse_id", IntegerType()),
        ("product_id", LongType()),
        ("on_hand_qty", QTY),
        ("reserved_qty", QTY),
        ("updated_at", TimestampNTZType()),
    ),
    "sales_order": _schema(
        ("sales_order_id", LongType()),
        ("order_number", StringType()),
        ("customer_id", LongType()),
        ("branch_id", IntegerType()),
        ("order_date", TimestampNTZType()),
        ("status", StringType()),
        ("total_amount", MONEY),
        ("reserved_warehouse_id", IntegerType()),
        ("reserved_at", TimestampNTZType()),
        ("updated_at", TimestampNTZType()),
    ),
    "sales_order_item": _schema(
        ("sales_order_item_id", LongType()),
        ("sales_order_id", LongType()),
        ("line_no", IntegerType()),
        ("product_id", LongType()),
        ("quantity", QTY),
        ("unit_price", MONEY),
        ("shipped_qty", QTY),
    ),
    "purchase_order": _schema(
        ("purchase_order_id", LongType()),
        ("order_number", StringType()),
        ("supplier_id", LongType()),
        ("branch_id", IntegerType()),
        ("order_date", TimestampNTZType()),
        ("expected_date", TimestampNTZType()),
        ("status", StringType()),
        ("total_amount", MONEY),
        ("updated_at", TimestampNTZType()),
    ),
    "goods_receipt": _schema(
        ("receipt_id", LongType()),
        ("purchase_order_id", LongType()),
        ("warehouse_id", IntegerType()),
        ("receipt_number", StringType()),
        ("receipt_date", TimestampNTZType()),
        ("status", StringType()),
    ),
    "production_order": _schema(
        ("production_order_id", LongType()),
        ("order_number", StringType()),
        ("product_id", LongType()),
        ("bom_id", LongType()),
        ("branch_id", IntegerType()),
        ("planned_qty", QTY),
        ("produced_qty", QTY),
        ("source_warehouse_id", IntegerType()),
        ("target_warehouse_id", IntegerType()),
        ("status", StringType()),
        ("start_date", TimestampNTZType()),
        ("end_date", TimestampNTZType()),
        ("updated_at", TimestampNTZType()),
    ),
    "stock_movement": _schema(
        ("movement_id", LongType()),
        ("warehouse_id", IntegerType()),
        ("product_id", LongType()),
        ("movement_type", StringType()),
        ("qty_in", QTY),
        ("qty_out", QTY),
        ("movement_date", TimestampNTZType()),
        ("ref_type", StringType()),
        ("ref_id", LongType()),
        ("note", StringType()),
        ("created_at", TimestampNTZType()),
    ),
}

# Documents of several kinds that share a table, and requests not yet applied; columns a kind doesn't use are null.
DOCUMENT_SCHEMAS: dict[str, StructType] = {
    "document": _schema(
        ("doc_id", LongType()),
        ("doc_type", StringType()),
        ("sales_order_id", LongType()),
        ("customer_id", LongType()),
        ("carrier_id", LongType()),
        ("warehouse_id", IntegerType()),
        ("shipment_number", StringType()),
        ("shipment_date", TimestampNTZType()),
        ("status", StringType()),
        ("product_id", LongType()),
        ("version", StringType()),
        ("is_active", BooleanType()),
    ),
    "document_line": _schema(
        ("line_id", LongType()),
        ("doc_type", StringType()),
        ("doc_id", LongType()),
        ("line_no", IntegerType()),
        ("product_id", LongType()),
        ("quantity", QTY),
        ("unit_price", MONEY),
        ("received_qty", QTY),
        ("purchase_order_item_id", LongType()),
        ("sales_order_item_id", LongType()),
        ("quantity_per", DecimalType(18, 6)),
        ("scrap_rate", DecimalType(9, 4)),
    ),
    "partner_detail": _schema(
        ("partner_detail_id", LongType()),
        ("detail_type", StringType()),
        ("partner_id", LongType()),
        ("role_type", StringType()),
        ("is_active", BooleanType()),
        ("address_type", StringType()),
        ("is_primary", BooleanType()),
        ("address_line", StringType()),
        ("postal_code", StringType()),
        ("district_name", StringType()),
        ("town_name", StringType()),
        ("city_name", StringType()),
    ),
    "request": _schema(
        ("request_id", LongType()),
        ("request_type", StringType()),
        ("order_number", StringType()),
        ("supplier_id", LongType()),
        ("branch_id", IntegerType()),
        ("order_date", TimestampNTZType()),
        ("expected_date", TimestampNTZType()),
        ("customer_id", LongType()),
        ("product_id", LongType()),
        ("bom_id", LongType()),
        ("planned_qty", QTY),
        ("source_warehouse_id", IntegerType()),
        ("target_warehouse_id", IntegerType()),
        ("sales_order_id", LongType()),
        ("quantity", QTY),
        ("unit_price", MONEY),
        ("warehouse_id", IntegerType()),
        ("shipment_number", StringType()),
        ("shipment_date", TimestampNTZType()),
        ("carrier_id", LongType()),
        ("shipment_id", LongType()),
        ("sales_order_item_id", LongType()),
        ("doc_type", StringType()),
        ("doc_id", LongType()),
    ),
}

BASE_TABLES: tuple[str, ...] = tuple(SCHEMAS)
SCHEMAS |= DOCUMENT_SCHEMAS

# Business key of each table: the first column, except balances, which are
# keyed by the (warehouse, product) pair.
KEYS: dict[str, tuple[str, ...]] = {
    name: (schema.fields[0].name,) for name, schema in SCHEMAS.items()
}
KEYS["inventory_balance"] = ("warehouse_id", "product_id")
