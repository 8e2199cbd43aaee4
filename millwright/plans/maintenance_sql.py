"""Reference SQL for the writing jobs' reports (DuckDB dialect)."""

from millwright.operators.snapshots_sql import (
    MONTHLY_PRODUCTION_SQL,
    MONTHLY_PURCHASING_SQL,
    MONTHLY_SALES_SQL,
    PRODUCT_PERFORMANCE_SQL,
)

REFRESH_SNAPSHOTS_SQL = f"""
SELECT 'monthly_sales' AS snapshot_name, (SELECT count(*) FROM ({MONTHLY_SALES_SQL})) AS rows_written
UNION ALL SELECT 'monthly_purchasing', (SELECT count(*) FROM ({MONTHLY_PURCHASING_SQL}))
UNION ALL SELECT 'monthly_production', (SELECT count(*) FROM ({MONTHLY_PRODUCTION_SQL}))
UNION ALL SELECT 'product_performance', (SELECT count(*) FROM ({PRODUCT_PERFORMANCE_SQL}))
"""


def _load_report(table: str, keys: str) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys.split(", "))
    return f"""
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS rows_read,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS rows_repeated,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d
         WHERE {null_key} OR ({keys}) IN (SELECT ({keys}) FROM (SELECT DISTINCT * FROM {table})
                                          GROUP BY {keys} HAVING count(*) > 1)) AS rows_rejected"""


_TABLE_KEYS = [
    ("branch", "branch_id"), ("warehouse", "warehouse_id"), ("category", "category_id"), ("product", "product_id"),
    ("partner", "partner_id"), ("inventory_balance", "warehouse_id, product_id"), ("sales_order", "sales_order_id"),
    ("sales_order_item", "sales_order_item_id"), ("purchase_order", "purchase_order_id"), ("goods_receipt", "receipt_id"),
    ("production_order", "production_order_id"), ("stock_movement", "movement_id"),
]

LOAD_BASE_TABLES_SQL = (
    "SELECT table_name, rows_read, rows_repeated, rows_rejected, rows_read - rows_repeated - rows_rejected AS rows_written FROM ("
    + " UNION ALL ".join(_load_report(t, k) for t, k in _TABLE_KEYS)
    + ")"
)

APPLY_STOCK_MOVEMENTS_SQL = """
WITH n AS (
  SELECT warehouse_id, product_id, sum(coalesce(qty_in, 0) - coalesce(qty_out, 0)) AS delta
  FROM (SELECT DISTINCT * FROM stock_movement) GROUP BY 1, 2
), b AS (SELECT DISTINCT * FROM inventory_balance),
bad AS (
  SELECT count(*) AS n FROM n LEFT JOIN b USING (warehouse_id, product_id) WHERE coalesce(b.on_hand_qty, 0) + n.delta < 0
), applied AS (
  SELECT coalesce(b.warehouse_id, n.warehouse_id) AS warehouse_id, coalesce(b.product_id, n.product_id) AS product_id,
         CASE WHEN n.delta IS NOT NULL THEN coalesce(b.on_hand_qty, 0) + n.delta ELSE b.on_hand_qty END AS on_hand_qty,
         CASE WHEN b.warehouse_id IS NULL THEN 0 ELSE b.reserved_qty END AS reserved_qty,
         CASE WHEN n.delta IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE b.updated_at END AS updated_at
  FROM b FULL OUTER JOIN n ON b.warehouse_id = n.warehouse_id AND b.product_id = n.product_id
)
SELECT * FROM applied WHERE (SELECT n FROM bad) = 0
UNION ALL
SELECT warehouse_id, product_id, on_hand_qty, reserved_qty, updated_at FROM inventory_balance WHERE (SELECT n FROM bad) > 0
"""

PURGE_DOCUMENTS_BY_YEAR_SQL = """
WITH so AS (SELECT sales_order_id FROM sales_order WHERE year(order_date) = 2022),
po AS (SELECT purchase_order_id FROM purchase_order WHERE year(order_date) = 2022),
pro AS (SELECT production_order_id FROM production_order WHERE year(start_date) = 2022),
gr AS (SELECT receipt_id FROM goods_receipt WHERE purchase_order_id IN (SELECT * FROM po)),
counts AS (
  SELECT 'sales_order' AS table_name, count(*) FILTER (WHERE sales_order_id IN (SELECT * FROM so)) AS d, count(*) AS n FROM sales_order
  UNION ALL SELECT 'sales_order_item', count(*) FILTER (WHERE sales_order_id IN (SELECT * FROM so)), count(*) FROM sales_order_item
  UNION ALL SELECT 'purchase_order', count(*) FILTER (WHERE purchase_order_id IN (SELECT * FROM po)), count(*) FROM purchase_order
  UNION ALL SELECT 'goods_receipt', count(*) FILTER (WHERE receipt_id IN (SELECT * FROM gr)), count(*) FROM goods_receipt
  UNION ALL SELECT 'production_order', count(*) FILTER (WHERE production_order_id IN (SELECT * FROM pro)), count(*) FROM production_order
  UNION ALL SELECT 'stock_movement',
    count(*) FILTER (WHERE (ref_type = 'GoodsReceipt' AND ref_id IN (SELECT * FROM gr))
                        OR (ref_type = 'ProductionOrder' AND ref_id IN (SELECT * FROM pro))), count(*) FROM stock_movement
)
SELECT table_name, d AS rows_deleted, n - d AS rows_kept FROM counts
"""

REPAIR_PRODUCTION_DATES_SQL = """
SELECT production_order_id, status,
       CASE WHEN start_date IS NULL THEN TIMESTAMP '2024-01-15 00:00:00' ELSE start_date END AS start_date,
       CASE WHEN start_date IS NULL THEN TIMESTAMP '2024-01-29 00:00:00' ELSE end_date END AS end_date,
       CASE WHEN start_date IS NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at,
       start_date IS NULL AS repaired
FROM production_order
"""

PURGE_DOCUMENTS_BY_NUMBER_SQL = """
WITH so AS (SELECT sales_order_id AS id FROM sales_order WHERE starts_with(order_number, 'SO-DNZ-')),
po AS (SELECT purchase_order_id AS id FROM purchase_order WHERE starts_with(order_number, 'PO-DNZ-')),
pro AS (SELECT production_order_id AS id FROM production_order WHERE starts_with(order_number, 'PRO-DNZ-')),
gr AS (SELECT receipt_id AS id FROM goods_receipt WHERE purchase_order_id IN (FROM po)),
sh AS (SELECT doc_id AS id FROM document WHERE doc_type = 'SHIPMENT' AND sales_order_id IN (FROM so)),
marked AS (
  SELECT 'sales_order' AS table_name, sales_order_id IN (FROM so) AS doomed FROM sales_order
  UNION ALL SELECT 'sales_order_item', sales_order_id IN (FROM so) FROM sales_order_item
  UNION ALL SELECT 'purchase_order', purchase_order_id IN (FROM po) FROM purchase_order
  UNION ALL SELECT 'goods_receipt', receipt_id IN (FROM gr) FROM goods_receipt
  UNION ALL SELECT 'production_order', production_order_id IN (FROM pro) FROM production_order
  UNION ALL SELECT 'document', doc_type = 'SHIPMENT' AND doc_id IN (FROM sh) FROM document
  UNION ALL SELECT 'document_line', (doc_type = 'SHIPMENT' AND doc_id IN (FROM sh)) OR (doc_type = 'PURCHASE_ORDER' AND doc_id IN (FROM po))
    OR (doc_type = 'RECEIPT' AND doc_id IN (FROM gr)) FROM document_line
  UNION ALL SELECT 'stock_movement', coalesce((ref_type = 'Shipment' AND ref_id IN (FROM sh)) OR (ref_type = 'GoodsReceipt' AND ref_id IN (FROM gr))
    OR (ref_type = 'ProductionOrder' AND ref_id IN (FROM pro)), false) FROM stock_movement
)
SELECT table_name, count(*) FILTER (WHERE doomed) AS rows_deleted, count(*) FILTER (WHERE doomed IS NOT TRUE) AS rows_kept
FROM marked GROUP BY ALL
"""
