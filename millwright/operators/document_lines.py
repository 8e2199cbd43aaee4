"""Detail views over the lines of shipments and purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import conform, pct_decimal

SHIPMENT_LINES_COLUMNS = (
    "shipment_item_id bigint, shipment_id bigint, shipment_number string, shipment_date date, year int, month int, status string, "
    "order_number string, days_to_ship int, customer_name string, carrier_name string, branch_code string, product_name string, quantity decimal(18,3)"
)
PURCHASE_LINES_COLUMNS = (
    "purchase_order_item_id bigint, receipt_id bigint, purchase_order_id bigint, order_date date, status string, supplier_name string, "
    "branch_code string, line_no int, product_name string, category_name string, quantity decimal(18,3), unit_price decimal(18,4), "
    "received_qty decimal(18,3), line_amount decimal(18,4), received_pct decimal(18,1), lead_days int"
)


def shipment_lines(
    document: DataFrame, document_line: DataFrame, sales_order: DataFrame, branch: DataFrame, partner: DataFrame, product: DataFrame
) -> DataFrame:
    """Every shipment line with its order, customer, carrier, branch and product, whatever the shipment's status.

    Lines whose shipment, order, branch, customer or product isn't stored are left out.
    """
    heads = document.filter("doc_type = 'SHIPMENT'").select(
        "doc_id", "sales_order_id", "customer_id", "carrier_id", "shipment_number", "shipment_date", "status"
    )
    lines = document_line.filter("doc_type = 'SHIPMENT'").select(F.col("line_id").alias("shipment_item_id"), "doc_id", "product_id", "quantity")
    partners = partner.select("partner_id", "partner_name")
    out = (
        lines.join(heads, "doc_id")
        .join(sales_order.select("sales_order_id", "order_number", "order_date", "branch_id"), "sales_order_id")
        .join(branch.select("branch_id", "branch_code"), "branch_id")
        .join(partners.toDF("customer_id", "customer_name"), "customer_id")
        .join(partners.toDF("carrier_id", "carrier_name"), "carrier_id", "left")
        .join(product.select("product_id", "product_name"), "product_id")
        .withColumns(
            {
                "shipment_id": F.col("doc_id"),
                "year": F.year("shipment_date"),
                "month": F.month("shipment_date"),
                "days_to_ship": F.datediff(F.to_date("shipment_date"), F.to_date("order_date")),
            }
        )
    )
    return conform(out, SHIPMENT_LINES_COLUMNS)


def purchase_lines(
    document_line: DataFrame, purchase_order: DataFrame, goods_receipt: DataFrame, partner: DataFrame, branch: DataFrame, product: DataFrame, category: DataFrame
) -> DataFrame:
    """Every purchase order line, once per posted receipt of its order or once without a receipt.

    Lines whose order, supplier, branch, product or category isn't stored are left out.
    """
    lines = document_line.filter("doc_type = 'PURCHASE_ORDER'").select(
        F.col("line_id").alias("purchase_order_item_id"), F.col("doc_id").alias("purchase_order_id"), "product_id", "line_no", "quantity", "unit_price", "received_qty"
    )
    receipts = goods_receipt.filter("status = 'POSTED'").select("purchase_order_id", "receipt_id", "receipt_date")
    out = (
        lines.join(purchase_order.select("purchase_order_id", "supplier_id", "branch_id", "order_date", "expected_date", "status"), "purchase_order_id")
        .join(partner.select(F.col("partner_id").alias("supplier_id"), F.col("partner_name").alias("supplier_name")), "supplier_id")
        .join(branch.select("branch_id", "branch_code"), "branch_id")
        .join(product.select("product_id", "product_name", "category_id"), "product_id")
        .join(category.select("category_id", "category_name"), "category_id")
        .join(receipts, "purchase_order_id", "left")
    )
    until = F.when(F.col("receipt_id").isNotNull(), F.col("receipt_date")).otherwise(F.col("expected_date"))
    out = out.withColumns(
        {
            "line_amount": F.round(F.col("quantity") * F.col("unit_price"), 4),
            "received_pct": F.when(F.col("quantity") > 0, pct_decimal("received_qty", "quantity")).otherwise(0),
            "lead_days": F.datediff(F.to_date(until), F.to_date("order_date")),
        }
    )
    return conform(out, PURCHASE_LINES_COLUMNS)
