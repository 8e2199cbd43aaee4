"""Reference SQL for the stock ledger and document numbering (DuckDB dialect)."""

_NET = """
SELECT warehouse_id, product_id, sum(coalesce(qty_in, 0) - coalesce(qty_out, 0)) AS delta
FROM (SELECT DISTINCT * FROM stock_movement) GROUP BY 1, 2
"""

NEGATIVE_STOCK_VIOLATIONS_SQL = f"""
SELECT n.warehouse_id, n.product_id, coalesce(b.on_hand_qty, 0) AS on_hand_qty, n.delta,
       coalesce(b.on_hand_qty, 0) + n.delta AS resulting_qty
FROM ({_NET}) n
LEFT JOIN (SELECT DISTINCT warehouse_id, product_id, on_hand_qty FROM inventory_balance) b
  ON b.warehouse_id = n.warehouse_id AND b.product_id = n.product_id
WHERE coalesce(b.on_hand_qty, 0) + n.delta < 0
"""

LEDGER_TOTALS_SQL = """
SELECT product_id, warehouse_id, sum(coalesce(qty_in, 0)) AS total_in, sum(coalesce(qty_out, 0)) AS total_out,
       sum(coalesce(qty_in, 0)) - sum(coalesce(qty_out, 0)) AS net_qty, count(DISTINCT movement_id) AS movements
FROM (SELECT DISTINCT * FROM stock_movement) GROUP BY 1, 2
"""

WAREHOUSE_TOTALS_SQL = """
SELECT ib.warehouse_id, w.warehouse_name, count(*) AS balance_rows, sum(coalesce(on_hand_qty, 0)) AS on_hand,
       sum(coalesce(reserved_qty, 0)) AS reserved,
       sum(coalesce(on_hand_qty, 0)) - sum(coalesce(reserved_qty, 0)) AS available
FROM inventory_balance ib LEFT JOIN warehouse w ON w.warehouse_id = ib.warehouse_id
GROUP BY 1, 2
"""

RECONCILE_INVENTORY_SQL = f"""
WITH b AS (SELECT DISTINCT warehouse_id, product_id, on_hand_qty FROM inventory_balance), n AS ({_NET})
SELECT coalesce(b.warehouse_id, n.warehouse_id) AS warehouse_id, coalesce(b.product_id, n.product_id) AS product_id,
       b.on_hand_qty AS stored_on_hand, n.delta AS ledger_net,
       coalesce(b.on_hand_qty, 0) - coalesce(n.delta, 0) AS difference,
       b.warehouse_id IS NOT NULL AS in_balance, n.warehouse_id IS NOT NULL AS in_ledger
FROM b FULL OUTER JOIN n ON b.warehouse_id = n.warehouse_id AND b.product_id = n.product_id
"""

_DOCS = """
WITH d AS (
  SELECT 'SO' AS doc_type, sales_order_id AS doc_id, branch_id, order_date AS doc_date FROM sales_order
  UNION ALL SELECT 'PO', purchase_order_id, branch_id, order_date FROM purchase_order
  UNION ALL SELECT 'PRO', production_order_id, branch_id, coalesce(start_date, TIMESTAMP '2025-01-01 00:00:00') FROM production_order
  UNION ALL SELECT 'GR', gr.receipt_id, po.branch_id, gr.receipt_date
            FROM goods_receipt gr JOIN purchase_order po ON po.purchase_order_id = gr.purchase_order_id
), docs AS (
  SELECT d.*, b.branch_code, year(d.doc_date) AS year FROM d JOIN branch b ON b.branch_id = d.branch_id
)
"""

BACKFILL_DOCUMENT_NUMBERS_SQL = f"""{_DOCS}
SELECT doc_type, doc_id, branch_id, year, seq,
       doc_type || '-' || substr(branch_code, 1, 3) || '-' || year || '-' || lpad(CAST(seq AS VARCHAR), CAST(greatest(5, length(CAST(seq AS VARCHAR))) AS INTEGER), '0') AS doc_number
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY doc_type, branch_id, year ORDER BY doc_date, doc_id) AS INTEGER) AS seq FROM docs)
"""

REBUILD_NUMBER_SEQUENCES_SQL = f"""{_DOCS}
SELECT doc_type, branch_id, year, CAST(count(*) AS INTEGER) AS last_seq FROM docs GROUP BY 1, 2, 3
"""

MATERIAL_SHORTAGES_SQL = """
WITH needed AS (
  SELECT o.source_warehouse_id AS warehouse_id, l.product_id AS component_product_id,
         sum(round(coalesce(l.quantity_per, 0) * (o.planned_qty - o.produced_qty), 2)) AS needed_qty
  FROM production_order o JOIN document_line l ON l.doc_type = 'BOM' AND l.doc_id = o.bom_id
  WHERE o.status IN ('RELEASED', 'IN_PROGRESS') AND o.planned_qty > o.produced_qty
  GROUP BY ALL
),
held AS (SELECT warehouse_id, product_id, any_value(on_hand_qty) AS on_hand_qty FROM inventory_balance GROUP BY ALL)
SELECT n.warehouse_id, n.component_product_id, n.needed_qty, coalesce(h.on_hand_qty, 0) AS on_hand_qty,
       n.needed_qty - coalesce(h.on_hand_qty, 0) AS short_qty
FROM needed n LEFT JOIN held h ON h.warehouse_id = n.warehouse_id AND h.product_id = n.component_product_id
WHERE n.needed_qty > coalesce(h.on_hand_qty, 0)
"""
