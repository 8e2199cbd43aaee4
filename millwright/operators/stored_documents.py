"""Stored documents, lines, requests and partner details, each kind as a table of its own.

Heads and lines of several kinds share the tables ``document`` and
``document_line``; these views give each kind the column names that the other
operators use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.sources.tables import Tables


def _lines(t: Tables, kind: str, id_col: str, head_col: str, *columns: str) -> DataFrame:
    return t.document_line.filter(F.col("doc_type") == kind).select(F.col("line_id").alias(id_col), F.col("doc_id").alias(head_col), *columns)


def shipments(t: Tables) -> DataFrame:
    return t.document.filter("doc_type = 'SHIPMENT'").withColumnRenamed("doc_id", "shipment_id")


def shipment_items(t: Tables) -> DataFrame:
    return _lines(t, "SHIPMENT", "shipment_item_id", "shipment_id", "line_no", "sales_order_item_id", "product_id", "quantity")


def purchase_order_items(t: Tables) -> DataFrame:
    return _lines(t, "PURCHASE_ORDER", "purchase_order_item_id", "purchase_order_id", "product_id", "quantity", "received_qty")


def receipt_items(t: Tables) -> DataFrame:
    return t.document_line.filter("doc_type = 'RECEIPT'").select(
        F.col("line_id").alias("receipt_item_id"), F.col("doc_id").alias("receipt_id"), "purchase_order_item_id", "product_id", "quantity"
    )


def boms(t: Tables) -> DataFrame:
    return t.document.filter("doc_type = 'BOM'").select(F.col("doc_id").alias("bom_id"), "product_id", "version", "is_active")


def bom_items(t: Tables) -> DataFrame:
    return t.document_line.filter("doc_type = 'BOM'").select(F.col("doc_id").alias("bom_id"), F.col("product_id").alias("component_id"), "quantity_per", "scrap_rate")


def partner_roles(t: Tables) -> DataFrame:
    return t.partner_detail.filter("detail_type = 'ROLE'").select("partner_id", F.col("role_type").alias("role"), "is_active")


def partner_addresses(t: Tables) -> DataFrame:
    return t.partner_detail.filter("detail_type = 'ADDRESS'")


def requests(t: Tables, kind: str) -> DataFrame:
    """Requests of one kind; ``seq`` gives their order."""
    return t.request.filter(F.col("request_type") == kind).withColumnRenamed("request_id", "seq")
