"""Reference SQL for the monthly snapshots (DuckDB dialect)."""

from millwright.functions.sql_text import round_ratio_sql

MONTHLY_SALES_SQL = f"""
WITH o AS (
  SELECT so.*, year(order_date) AS year, month(order_date) AS month, quarter(order_date) AS quarter
  FROM sales_order so WHERE branch_id IN (SELECT branch_id FROM branch)
), h AS (
  SELECT year, month, quarter, branch_id, count(*) AS total_orders,
         count(*) FILTER (WHERE status = 'SHIPPED') AS shipped_orders,
         count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_orders,
         coalesce(sum(total_amount) FILTER (WHERE status <> 'CANCELLED'), 0) AS amount,
         count(*) FILTER (WHERE status <> 'CANCELLED') AS live_orders,
         count(DISTINCT customer_id) FILTER (WHERE status <> 'CANCELLED') AS distinct_customers
  FROM o GROUP BY 1, 2, 3, 4
), l AS (
  SELECT o.year, o.month, o.branch_id, sum(i.quantity) AS quantity, count(DISTINCT i.product_id) AS distinct_products
  FROM o JOIN sales_order_item i USING (sales_order_id) WHERE o.status <> 'CANCELLED' GROUP BY 1, 2, 3
)
SELECT h.year, h.month, h.quarter, h.branch_id, total_orders, shipped_orders, cancelled_orders,
       round(amount, 2) AS live_amount, round(coalesce(l.quantity, 0), 2) AS live_quantity,
       CASE WHEN live_orders > 0 THEN {round_ratio_sql('amount', 'live_orders', 2, 4)} ELSE 0 END AS avg_order,
       distinct_customers, coalesce(l.distinct_products, 0) AS distinct_products,
       TIMESTAMP '2025-01-01 00:00:00' AS refreshed_at
FROM h LEFT JOIN l ON l.year = h.year AND l.month = h.month AND l.branch_id = h.branch_id
"""

MONTHLY_PURCHASING_SQL = f"""
WITH fr AS (SELECT purchase_order_id, min(receipt_date) AS first_receipt_date FROM goods_receipt GROUP BY 1)
SELECT year(po.order_date) AS year, month(po.order_date) AS month, quarter(po.order_date) AS quarter, po.branch_id,
       count(*) AS total_orders, count(*) FILTER (WHERE status = 'RECEIVED') AS received_orders,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_orders,
       round(coalesce(sum(total_amount) FILTER (WHERE status <> 'CANCELLED'), 0), 2) AS live_amount,
       {round_ratio_sql("sum(date_diff('day', CAST(po.order_date AS DATE), CAST(fr.first_receipt_date AS DATE)))", 'count(fr.first_receipt_date)', 2)} AS avg_days_to_receipt,
       count(DISTINCT supplier_id) FILTER (WHERE status <> 'CANCELLED') AS distinct_suppliers,
       TIMESTAMP '2025-01-01 00:00:00' AS refreshed_at
FROM purchase_order po LEFT JOIN fr USING (purchase_order_id)
WHERE po.branch_id IN (SELECT branch_id FROM branch)
GROUP BY 1, 2, 3, 4
"""

MONTHLY_PRODUCTION_SQL = """
SELECT year(start_date) AS year, month(start_date) AS month, quarter(start_date) AS quarter, branch_id,
       count(*) AS total_orders, count(*) FILTER (WHERE status = 'COMPLETED') AS completed_orders,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_orders,
       round(coalesce(sum(planned_qty), 0), 2) AS planned_qty, round(coalesce(sum(produced_qty), 0), 2) AS produced_qty,
       round(avg(CASE WHEN planned_qty > 0 THEN 100 * produced_qty / planned_qty END), 1) AS avg_attainment,
       TIMESTAMP '2025-01-01 00:00:00' AS refreshed_at
FROM production_order
WHERE start_date IS NOT NULL AND branch_id IN (SELECT branch_id FROM branch)
GROUP BY 1, 2, 3, 4
"""

PRODUCT_PERFORMANCE_SQL = """
SELECT year(o.order_date) AS year, month(o.order_date) AS month, i.product_id, o.branch_id,
       round(coalesce(sum(i.quantity), 0), 2) AS quantity,
       round(coalesce(sum(round(i.quantity * i.unit_price, 4)), 0), 2) AS revenue,
       count(DISTINCT o.sales_order_id) AS order_count, TIMESTAMP '2025-01-01 00:00:00' AS refreshed_at
FROM sales_order_item i
JOIN sales_order o ON o.sales_order_id = i.sales_order_id
WHERE o.status <> 'CANCELLED' AND o.branch_id IN (SELECT branch_id FROM branch)
  AND i.product_id IN (SELECT product_id FROM product)
GROUP BY 1, 2, 3, 4
"""

MONTHLY_STOCK_SQL = """
WITH moved AS (
    SELECT warehouse_id, product_id, year(movement_date) * 12 + month(movement_date) - 1 AS m,
        sum(coalesce(qty_in, 0)) AS qty_in, sum(coalesce(qty_out, 0)) AS qty_out
    FROM (SELECT DISTINCT ON (movement_id) * FROM stock_movement) GROUP BY ALL
), months AS (
    SELECT warehouse_id, product_id, unnest(range(first, (SELECT max(m) + 1 FROM moved))) AS m
    FROM (SELECT warehouse_id, product_id, min(m) AS first FROM moved GROUP BY ALL)
)
SELECT warehouse_id, product_id, (m // 12)::int AS year, (m % 12 + 1)::int AS month,
    coalesce(qty_in, 0)::decimal(18,3) AS qty_in, coalesce(qty_out, 0)::decimal(18,3) AS qty_out,
    (sum(coalesce(qty_in, 0) - coalesce(qty_out, 0)) OVER (PARTITION BY warehouse_id, product_id ORDER BY m))::decimal(18,3) AS closing_qty
FROM months LEFT JOIN moved USING (warehouse_id, product_id, m)
"""
