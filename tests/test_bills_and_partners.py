"""Listings of bills, partners and addresses, and ledger rows of posted documents, against plain SQL."""

from __future__ import annotations

import pytest

from millwright import jobs
from tests.oracle import compare, duckdb_over

LISTINGS_SQL = {
    "bom_listing": """
        SELECT d.doc_id AS bom_id, d.product_id, p.product_name AS parent_name, d.version, l.product_id AS component_id, c.product_name AS component_name,
          l.quantity_per, c.unit_id, l.scrap_rate
        FROM document_line l JOIN document d ON l.doc_type = 'BOM' AND d.doc_type = 'BOM' AND l.doc_id = d.doc_id
        JOIN product p ON p.product_id = d.product_id LEFT JOIN product c ON c.product_id = l.product_id""",
    "component_requirements": """
        SELECT production_order_id, o.bom_id, o.product_id, l.product_id AS component_id, produced_qty, quantity_per, round(quantity_per * produced_qty, 2) AS required_qty
        FROM production_order o JOIN document_line l ON l.doc_type = 'BOM' AND l.doc_id = o.bom_id WHERE o.produced_qty > 0""",
    "active_bom": "SELECT product_id, max(doc_id) AS bom_id FROM document WHERE doc_type = 'BOM' AND is_active GROUP BY product_id",
    "partner_directory": """
        SELECT partner_id, partner_name, is_active, (SELECT string_agg(DISTINCT role_type, ', ' ORDER BY role_type) FROM partner_detail d
          WHERE d.partner_id = p.partner_id AND detail_type = 'ROLE' AND d.is_active) AS roles FROM partner p""",
    "address_directory": """
        SELECT partner_detail_id, partner_id, partner_name, address_type, is_primary, address_line, postal_code, district_name, town_name, city_name
        FROM partner_detail JOIN partner USING (partner_id) WHERE detail_type = 'ADDRESS'""",
    "partners_without_address": """
        SELECT DISTINCT partner_id, role_type AS role, CASE WHEN role_type IN ('CUSTOMER', 'SUPPLIER') THEN 'HQ' ELSE 'SHIPPING' END AS address_type
        FROM partner_detail WHERE detail_type = 'ROLE' AND is_active AND partner_id NOT IN (SELECT partner_id FROM partner_detail WHERE detail_type = 'ADDRESS')""",
}


@pytest.mark.parametrize("name", sorted(LISTINGS_SQL))
def test_listing_equals_sql(spark, sf_small, odd_dir, name):
    for folder in (sf_small, odd_dir):
        found = getattr(jobs, name)(spark, folder)
        assert compare(found, duckdb_over(folder), LISTINGS_SQL[name]) == []
        assert not found.isEmpty()


DERIVED_MOVEMENTS_SQL = """
WITH made AS (SELECT *, coalesce(end_date, start_date, updated_at) AS day FROM production_order WHERE produced_qty > 0)
SELECT r.warehouse_id, l.product_id, 'PURCHASE_RECEIPT' AS movement_type, l.quantity AS qty_in, 0 AS qty_out, r.receipt_date AS movement_date, 'GoodsReceipt' AS ref_type, r.receipt_id AS ref_id
FROM document_line l JOIN goods_receipt r ON l.doc_type = 'RECEIPT' AND l.doc_id = r.receipt_id AND r.status = 'POSTED'
UNION ALL SELECT d.warehouse_id, l.product_id, 'SALES_SHIPMENT', 0, l.quantity, d.shipment_date, 'Shipment', d.doc_id
FROM document_line l JOIN document d ON l.doc_type = 'SHIPMENT' AND d.doc_type = 'SHIPMENT' AND l.doc_id = d.doc_id AND d.status = 'POSTED'
UNION ALL SELECT target_warehouse_id, product_id, 'PRODUCTION_OUTPUT', produced_qty, 0, day, 'ProductionOrder', production_order_id FROM made
UNION ALL SELECT source_warehouse_id, l.product_id, 'PRODUCTION_CONSUMPTION', 0, round(quantity_per * produced_qty, 2), day, 'ProductionOrder', production_order_id
FROM made JOIN document_line l ON l.doc_type = 'BOM' AND l.doc_id = bom_id WHERE round(quantity_per * produced_qty, 2) > 0
"""


def test_derived_ledger_rows_follow_the_stored_documents(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        con = duckdb_over(folder)
        got = jobs.derive_movements(spark, folder).cache()
        assert compare(got.drop("movement_id", "note", "created_at"), con, DERIVED_MOVEMENTS_SQL) == []
        last = con.execute("SELECT max(movement_id) FROM stock_movement").fetchone()[0]
        assert sorted(row.movement_id for row in got.select("movement_id").collect()) == list(range(last + 1, last + 1 + got.count()))
