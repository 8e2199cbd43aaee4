"""Reference SQL for listings, dashboards and data-quality reports (DuckDB dialect)."""

from millwright.functions.sql_text import round_ratio_sql

PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.sku, p.product_name, p.product_type, c.category_name, p.unit_id, p.min_stock_level, p.is_active
FROM product p LEFT JOIN category c ON c.category_id = p.category_id
"""

CATEGORY_TREE_SQL = """
SELECT c.category_id, c.category_name, c.parent_category_id, p.category_name AS parent_name, c.is_active
FROM category c LEFT JOIN category p ON p.category_id = c.parent_category_id
"""

DOCUMENT_REGISTER_SQL = """
WITH d AS (
  SELECT 'SO' AS doc_type, sales_order_id AS doc_id, order_number, customer_id AS partner_ref, branch_id, status,
         order_date AS doc_date, total_amount FROM sales_order
  UNION ALL SELECT 'PO', purchase_order_id, order_number, supplier_id, branch_id, status, order_date, total_amount FROM purchase_order
  UNION ALL SELECT 'PRO', production_order_id, order_number, NULL, branch_id, status, start_date, NULL FROM production_order
)
SELECT d.doc_type, d.doc_id, d.order_number, p.partner_name, b.branch_code, d.status, d.doc_date, d.total_amount
FROM d LEFT JOIN partner p ON p.partner_id = d.partner_ref LEFT JOIN branch b ON b.branch_id = d.branch_id
"""

RECENT_MOVEMENTS_SQL = """
SELECT movement_id, movement_date, movement_type, warehouse_id, product_id, qty_in, qty_out, ref_type, ref_id
FROM (SELECT DISTINCT * FROM stock_movement)
ORDER BY movement_date DESC, movement_id DESC LIMIT 50
"""

TABLE_COUNTS_SQL = """
SELECT 'sales_order' AS table_name, year(order_date) AS year, count(*) AS rows FROM sales_order GROUP BY 1, 2
UNION ALL SELECT 'sales_order_item', year(o.order_date), count(*) FROM sales_order_item i
  LEFT JOIN sales_order o ON o.sales_order_id = i.sales_order_id GROUP BY 1, 2
UNION ALL SELECT 'purchase_order', year(order_date), count(*) FROM purchase_order GROUP BY 1, 2
UNION ALL SELECT 'goods_receipt', year(receipt_date), count(*) FROM goods_receipt GROUP BY 1, 2
UNION ALL SELECT 'production_order', year(start_date), count(*) FROM production_order GROUP BY 1, 2
UNION ALL SELECT 'stock_movement', year(movement_date), count(*) FROM stock_movement GROUP BY 1, 2
"""

MOVEMENT_TYPE_COUNTS_SQL = """
SELECT movement_type, count(DISTINCT movement_id) AS movements FROM stock_movement
WHERE year(movement_date) IN (2022, 2023, 2024) GROUP BY 1
"""

QUANTITY_PROFILE_SQL = f"""
SELECT year(o.order_date) AS year, {round_ratio_sql('sum(i.quantity)', 'count(i.quantity)', 3, 3)} AS avg_qty,
       min(i.quantity) AS min_qty, max(i.quantity) AS max_qty, count(i.quantity) AS lines
FROM sales_order_item i JOIN sales_order o ON o.sales_order_id = i.sales_order_id
WHERE year(o.order_date) BETWEEN 2022 AND 2024 GROUP BY 1
"""

REVENUE_BY_PERIOD_SQL = """
SELECT year(order_date) AS year, month(order_date) AS month, count(*) AS order_count,
       coalesce(sum(total_amount), 0) AS revenue
FROM sales_order GROUP BY 1, 2
"""

PRODUCT_ORDER_COUNTS_SQL = """
SELECT p.product_name, count(DISTINCT o.sales_order_id) AS order_count
FROM sales_order_item i JOIN sales_order o ON o.sales_order_id = i.sales_order_id
JOIN product p ON p.product_id = i.product_id
WHERE year(o.order_date) = 2024 GROUP BY 1
"""

PARSE_DOCUMENT_NUMBERS_SQL = """
WITH m AS (
  SELECT sales_order_id, order_number,
         regexp_full_match(order_number, '[A-Z]+-[A-Z]{3}-[0-9]{4}-[0-9]+') AS doc,
         regexp_full_match(order_number, '[A-Z]+-[A-Z]{3}-[0-9]{3}-[0-9]{4}-[0-9]+') AS leg,
         string_split(order_number, '-') AS p
  FROM sales_order WHERE order_number IS NOT NULL
), parts AS (
  SELECT sales_order_id, order_number,
         CASE WHEN doc THEN 'documented' WHEN leg THEN 'legacy' END AS form,
         CASE WHEN doc OR leg THEN p[1] END AS doc_type,
         CASE WHEN doc OR leg THEN p[2] END AS branch_part,
         CASE WHEN doc THEN CAST(p[3] AS INTEGER) WHEN leg THEN CAST(p[4] AS INTEGER) END AS year,
         CASE WHEN doc THEN TRY_CAST(p[4] AS BIGINT) WHEN leg THEN TRY_CAST(p[5] AS BIGINT) END AS seq
  FROM m
)
SELECT *, CASE WHEN form IS NOT NULL THEN doc_type || '-' || branch_part || '-' || lpad(CAST(year AS VARCHAR), 4, '0') || '-'
                 || lpad(CAST(seq AS VARCHAR), CAST(greatest(5, length(CAST(seq AS VARCHAR))) AS INTEGER), '0') END AS canonical
FROM parts
"""

_CASH = """
SELECT year, month, sum(cash_in) AS cash_in, sum(cash_out) AS cash_out, sum(cash_in) - sum(cash_out) AS net FROM (
  SELECT year(order_date) AS year, month(order_date) AS month, coalesce(total_amount, 0) AS cash_in, 0 AS cash_out
  FROM sales_order WHERE status = 'SHIPPED' AND {scope}
  UNION ALL
  SELECT year(order_date), month(order_date), 0, coalesce(total_amount, 0) FROM purchase_order WHERE status = 'RECEIVED' AND {scope}
) GROUP BY 1, 2
"""

BRANCH_SCOPED_CASH_FLOW_SQL = _CASH.format(scope="branch_id IN (SELECT branch_id FROM branch WHERE branch_code IN ('KRV-001'))")

SALES_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (
  SELECT year(order_date) AS year, month(order_date) AS month, sum(coalesce(total_amount, 0)) AS amount, count(*) AS orders
  FROM sales_order WHERE status <> 'CANCELLED' GROUP BY 1, 2
), l AS (SELECT *, lag(amount) OVER (ORDER BY year, month) AS prev_amount FROM m)
SELECT year, month, amount, orders, prev_amount, amount - prev_amount AS change,
       CASE WHEN prev_amount = 0 THEN NULL ELSE {round_ratio_sql('amount - prev_amount', 'prev_amount', 1, 4, 4, 100)} END AS change_pct
FROM l
"""

PURCHASE_STATUS_FUNNEL_SQL = f"""
SELECT status, count(*) AS orders, coalesce(sum(total_amount), 0) AS amount,
       {round_ratio_sql('count(*)', '(SELECT count(*) FROM purchase_order)', 1, times=100)} AS share_pct
FROM purchase_order GROUP BY 1
"""

PRODUCTION_STATUS_MIX_SQL = f"""
SELECT status, count(*) AS orders, coalesce(sum(planned_qty), 0) AS planned, coalesce(sum(produced_qty), 0) AS produced,
       {round_ratio_sql('count(*)', '(SELECT count(*) FROM production_order)', 1, times=100)} AS share_pct
FROM production_order GROUP BY 1
"""

STOCK_BY_CATEGORY_SQL = """
SELECT c.category_id, c.category_name, count(*) AS balance_rows, sum(coalesce(ib.on_hand_qty, 0)) AS on_hand,
       sum(coalesce(ib.reserved_qty, 0)) AS reserved,
       sum(coalesce(ib.on_hand_qty, 0)) - sum(coalesce(ib.reserved_qty, 0)) AS available,
       count(DISTINCT ib.product_id) AS products
FROM inventory_balance ib JOIN product p ON p.product_id = ib.product_id JOIN category c ON c.category_id = p.category_id
GROUP BY 1, 2
"""

PRODUCTION_COMPLETION_RATIO_SQL = f"""
SELECT count(*) AS live_orders, count(*) FILTER (WHERE status = 'COMPLETED') AS completed_orders,
       {round_ratio_sql("count(*) FILTER (WHERE status = 'COMPLETED')", 'count(*)', 1, times=100)} AS completion_pct,
       coalesce(sum(planned_qty), 0) AS planned, coalesce(sum(produced_qty), 0) AS produced,
       {round_ratio_sql('coalesce(sum(produced_qty), 0)', 'coalesce(sum(planned_qty), 0)', 1, 3, 3, 100)} AS produced_pct
FROM production_order WHERE status <> 'CANCELLED'
"""

PLANNED_VS_ACTUAL_PRODUCTION_SQL = """
SELECT year(o.start_date) AS year, month(o.start_date) AS month, b.branch_code, count(*) AS orders,
       coalesce(sum(planned_qty), 0) AS planned, coalesce(sum(produced_qty), 0) AS produced,
       coalesce(sum(planned_qty), 0) - coalesce(sum(produced_qty), 0) AS gap
FROM production_order o JOIN branch b ON b.branch_id = o.branch_id
WHERE o.status <> 'CANCELLED' AND o.start_date IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_RANKING_SQL = """
WITH c AS (
  SELECT so.customer_id, p.partner_name AS customer_name, count(*) AS orders, coalesce(sum(so.total_amount), 0) AS revenue
  FROM sales_order so JOIN partner p ON p.partner_id = so.customer_id
  WHERE so.status <> 'CANCELLED' GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM c
"""

PRODUCT_REVENUE_SHARE_SQL = """
WITH r AS (
  SELECT i.product_id, p.product_name, coalesce(sum(round(i.quantity * i.unit_price, 4)), 0) AS revenue
  FROM sales_order_item i JOIN sales_order o ON o.sales_order_id = i.sales_order_id
  JOIN product p ON p.product_id = i.product_id
  WHERE o.status <> 'CANCELLED' GROUP BY 1, 2
)
SELECT product_id, product_name, revenue,
       CASE WHEN (SELECT sum(revenue) FROM r) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) * 100.0 / CAST((SELECT sum(revenue) FROM r) AS DOUBLE) END AS share_pct
FROM r
"""

COMPLETE_INVENTORY_GRID_SQL = """
SELECT w.warehouse_id, p.product_id, CAST(0 AS DECIMAL(18,3)) AS on_hand_qty, CAST(0 AS DECIMAL(18,3)) AS reserved_qty,
       TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM warehouse w, product p
WHERE w.is_active AND p.is_active
  AND NOT EXISTS (SELECT 1 FROM inventory_balance ib WHERE ib.warehouse_id = w.warehouse_id AND ib.product_id = p.product_id)
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, sku, product_name FROM product p
WHERE is_active AND NOT EXISTS (
  SELECT 1 FROM sales_order_item i JOIN sales_order o ON o.sales_order_id = i.sales_order_id
  WHERE i.product_id = p.product_id AND year(o.order_date) = 2024)
"""

DEFAULT_WAREHOUSE_SQL = """
SELECT b.branch_id, b.branch_code, w.warehouse_id, w.warehouse_code
FROM branch b
JOIN (SELECT branch_id, min(warehouse_id) AS warehouse_id FROM warehouse WHERE is_active GROUP BY 1) f ON f.branch_id = b.branch_id
JOIN warehouse w ON w.warehouse_id = f.warehouse_id
"""

AUDIT_CONSTRAINTS_SQL = """
WITH dup AS (
  SELECT 'branch' AS t, CAST(branch_id AS VARCHAR) AS k FROM (SELECT DISTINCT * FROM branch) GROUP BY branch_id HAVING count(*) > 1
  UNION ALL SELECT 'warehouse', CAST(warehouse_id AS VARCHAR) FROM (SELECT DISTINCT * FROM warehouse) GROUP BY warehouse_id HAVING count(*) > 1
  UNION ALL SELECT 'category', CAST(category_id AS VARCHAR) FROM (SELECT DISTINCT * FROM category) GROUP BY category_id HAVING count(*) > 1
  UNION ALL SELECT 'product', CAST(product_id AS VARCHAR) FROM (SELECT DISTINCT * FROM product) GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'partner', CAST(partner_id AS VARCHAR) FROM (SELECT DISTINCT * FROM partner) GROUP BY partner_id HAVING count(*) > 1
  UNION ALL SELECT 'inventory_balance', warehouse_id || ':' || product_id FROM (SELECT DISTINCT * FROM inventory_balance)
            GROUP BY warehouse_id, product_id HAVING count(*) > 1
  UNION ALL SELECT 'sales_order', CAST(sales_order_id AS VARCHAR) FROM (SELECT DISTINCT * FROM sales_order) GROUP BY sales_order_id HAVING count(*) > 1
  UNION ALL SELECT 'sales_order_item', CAST(sales_order_item_id AS VARCHAR) FROM (SELECT DISTINCT * FROM sales_order_item) GROUP BY sales_order_item_id HAVING count(*) > 1
  UNION ALL SELECT 'purchase_order', CAST(purchase_order_id AS VARCHAR) FROM (SELECT DISTINCT * FROM purchase_order) GROUP BY purchase_order_id HAVING count(*) > 1
  UNION ALL SELECT 'goods_receipt', CAST(receipt_id AS VARCHAR) FROM (SELECT DISTINCT * FROM goods_receipt) GROUP BY receipt_id HAVING count(*) > 1
  UNION ALL SELECT 'production_order', CAST(production_order_id AS VARCHAR) FROM (SELECT DISTINCT * FROM production_order) GROUP BY production_order_id HAVING count(*) > 1
  UNION ALL SELECT 'stock_movement', CAST(movement_id AS VARCHAR) FROM (SELECT DISTINCT * FROM stock_movement) GROUP BY movement_id HAVING count(*) > 1
), v AS (
  SELECT 'duplicate_key' AS check_name, t AS table_name, k AS key_value FROM dup
  UNION ALL SELECT 'orphan', 'sales_order_item', CAST(sales_order_item_id AS VARCHAR) FROM sales_order_item i
    WHERE sales_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_order o WHERE o.sales_order_id = i.sales_order_id)
  UNION ALL SELECT 'orphan', 'goods_receipt', CAST(receipt_id AS VARCHAR) FROM goods_receipt g
    WHERE purchase_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_order o WHERE o.purchase_order_id = g.purchase_order_id)
  UNION ALL SELECT 'orphan', 'product', CAST(product_id AS VARCHAR) FROM product p
    WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category c WHERE c.category_id = p.category_id)
  UNION ALL SELECT 'orphan', 'sales_order', CAST(sales_order_id AS VARCHAR) FROM sales_order o
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM partner p WHERE p.partner_id = o.customer_id)
  UNION ALL SELECT 'orphan', 'purchase_order', CAST(purchase_order_id AS VARCHAR) FROM purchase_order o
    WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM partner p WHERE p.partner_id = o.supplier_id)
  UNION ALL SELECT 'over_shipment', 'sales_order_item', CAST(sales_order_item_id AS VARCHAR) FROM sales_order_item WHERE shipped_qty > quantity
  UNION ALL SELECT 'over_production', 'production_order', CAST(production_order_id AS VARCHAR) FROM production_order WHERE produced_qty > planned_qty
  UNION ALL SELECT 'negative_stock', 'inventory_balance', warehouse_id || ':' || product_id FROM inventory_balance WHERE on_hand_qty < 0
  UNION ALL SELECT 'missing_branch', 'sales_order', CAST(sales_order_id AS VARCHAR) FROM sales_order WHERE branch_id IS NULL
  UNION ALL SELECT 'missing_branch', 'purchase_order', CAST(purchase_order_id AS VARCHAR) FROM purchase_order WHERE branch_id IS NULL
  UNION ALL SELECT 'missing_branch', 'production_order', CAST(production_order_id AS VARCHAR) FROM production_order WHERE branch_id IS NULL
  UNION ALL SELECT 'missing_category', 'product', CAST(product_id AS VARCHAR) FROM product WHERE category_id IS NULL
)
SELECT DISTINCT check_name, table_name, key_value FROM v
"""
