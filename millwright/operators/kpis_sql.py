"""Reference SQL for the aggregate views and reports (DuckDB dialect).

Written from the definitions, not from the DataFrame code, so the tests can
compare the two row by row.
"""

from millwright.functions.sql_text import round_ratio_sql

_FIRST_RECEIPT = "(SELECT purchase_order_id, min(receipt_date) AS first_receipt_date FROM goods_receipt GROUP BY 1)"

KPI_SUMMARY_SQL = f"""
SELECT
  (SELECT count(*) FROM sales_order WHERE status <> 'CANCELLED') AS sales_live,
  (SELECT count(*) FROM sales_order WHERE status = 'SHIPPED') AS sales_shipped,
  (SELECT coalesce(sum(total_amount), 0) FROM sales_order WHERE status = 'SHIPPED') AS sales_shipped_amount,
  (SELECT count(*) FROM sales_order WHERE status IN ('DRAFT', 'APPROVED')) AS sales_open,
  (SELECT count(*) FROM purchase_order WHERE status <> 'CANCELLED') AS purchase_live,
  (SELECT count(*) FROM purchase_order WHERE status = 'RECEIVED') AS purchase_received,
  (SELECT coalesce(sum(total_amount), 0) FROM purchase_order WHERE status = 'RECEIVED') AS purchase_received_amount,
  (SELECT count(*) FROM production_order WHERE status <> 'CANCELLED') AS production_live,
  (SELECT count(*) FROM production_order WHERE status = 'COMPLETED') AS production_completed,
  (SELECT coalesce(sum(produced_qty), 0) FROM production_order WHERE status = 'COMPLETED') AS production_completed_qty,
  (SELECT count(*) FROM inventory_balance WHERE on_hand_qty <= 0) AS stock_nonpositive,
  (SELECT count(*) FROM inventory_balance ib JOIN product p USING (product_id)
    WHERE ib.on_hand_qty > 0 AND ib.on_hand_qty <= p.min_stock_level) AS stock_critical,
  (SELECT CAST({round_ratio_sql("sum(date_diff('day', CAST(po.order_date AS DATE), CAST(fr.first_receipt_date AS DATE)))", 'count(*)', 1)} AS DOUBLE)
     FROM purchase_order po JOIN {_FIRST_RECEIPT} fr USING (purchase_order_id)
    WHERE po.status = 'RECEIVED') AS avg_days_to_receipt
"""

OPERATIONS_KPIS_SQL = """
SELECT
  (SELECT count(*) FROM purchase_order WHERE status = 'APPROVED') AS purchase_approved,
  (SELECT count(*) FROM sales_order WHERE status NOT IN ('SHIPPED', 'CANCELLED')) AS sales_open,
  (SELECT count(*) FROM production_order WHERE status = 'IN_PROGRESS') AS production_in_progress,
  (SELECT count(DISTINCT product_id) FROM inventory_balance WHERE on_hand_qty > 0) AS products_in_stock,
  (SELECT coalesce(sum(on_hand_qty), 0) FROM inventory_balance) AS total_on_hand,
  (SELECT count(*) FROM partner WHERE is_active) AS active_partners,
  (SELECT count(*) FROM product WHERE is_active) AS active_products
"""

SUPPLIER_PERFORMANCE_SQL = f"""
SELECT po.supplier_id, b.branch_code, year(po.order_date) AS year, p.partner_name AS supplier_name,
       count(*) AS order_count, coalesce(sum(po.total_amount), 0) AS total_amount,
       count(*) FILTER (WHERE po.status = 'RECEIVED') AS received_count,
       count(*) FILTER (WHERE po.status = 'CANCELLED') AS cancelled_count,
       {round_ratio_sql("count(*) FILTER (WHERE po.status = 'RECEIVED')", 'count(*)', 1, times=100)} AS received_pct,
       CAST({round_ratio_sql("sum(date_diff('day', CAST(po.order_date AS DATE), CAST(fr.first_receipt_date AS DATE)))", "count(fr.first_receipt_date)", 1)} AS DOUBLE) AS avg_days_to_receipt
FROM purchase_order po
JOIN partner p ON p.partner_id = po.supplier_id
JOIN branch b ON b.branch_id = po.branch_id
LEFT JOIN {_FIRST_RECEIPT} fr ON fr.purchase_order_id = po.purchase_order_id
GROUP BY 1, 2, 3, 4
"""

_SEGMENT = """CASE WHEN recency_days <= 90 AND order_count >= 5 THEN 'VIP'
            WHEN recency_days <= 180 THEN 'ACTIVE'
            WHEN recency_days <= 365 THEN 'PASSIVE'
            ELSE 'CHURN_RISK' END"""

CUSTOMER_ANALYSIS_SQL = f"""
WITH o AS (
  SELECT so.* FROM sales_order so
  WHERE so.status <> 'CANCELLED'
    AND EXISTS (SELECT 1 FROM sales_order_item i WHERE i.sales_order_id = so.sales_order_id)
    AND EXISTS (SELECT 1 FROM partner p WHERE p.partner_id = so.customer_id)
), agg AS (
  SELECT customer_id, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue,
         CAST(min(order_date) AS DATE) AS first_order_date, CAST(max(order_date) AS DATE) AS last_order_date
  FROM o GROUP BY 1
), prod AS (
  SELECT o.customer_id, count(DISTINCT i.product_id) AS distinct_products
  FROM o JOIN sales_order_item i USING (sales_order_id) GROUP BY 1
), base AS (
  SELECT a.*, date_diff('day', a.last_order_date, DATE '2025-01-01') AS recency_days FROM agg a
)
SELECT b.customer_id, p.partner_name AS customer_name, br.branch_code AS home_branch_code, b.order_count, b.revenue,
       {round_ratio_sql('b.revenue', 'b.order_count', 2, 4)} AS avg_order, pr.distinct_products, b.first_order_date,
       b.last_order_date, b.recency_days, {_SEGMENT} AS segment
FROM base b
JOIN partner p ON p.partner_id = b.customer_id
LEFT JOIN branch br ON br.branch_id = p.branch_id
JOIN prod pr ON pr.customer_id = b.customer_id
"""

CUSTOMER_RFM_SQL = f"""
WITH agg AS (
  SELECT so.customer_id, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue,
         CAST(min(order_date) AS DATE) AS first_order_date, CAST(max(order_date) AS DATE) AS last_order_date
  FROM sales_order so
  WHERE so.status <> 'CANCELLED' AND so.customer_id IN (SELECT partner_id FROM partner)
  GROUP BY 1
), base AS (
  SELECT a.*, date_diff('day', a.last_order_date, DATE '2025-01-01') AS recency_days FROM agg a
)
SELECT b.customer_id, p.partner_name AS customer_name, b.order_count, b.revenue,
       {round_ratio_sql('b.revenue', 'b.order_count', 2, 4)} AS avg_order, b.first_order_date, b.last_order_date,
       b.recency_days, {_SEGMENT} AS segment
FROM base b JOIN partner p ON p.partner_id = b.customer_id
"""

BRANCH_SUMMARY_SQL = """
SELECT b.branch_id, b.branch_code, b.branch_name,
  (SELECT count(*) FROM sales_order s WHERE s.branch_id = b.branch_id AND s.status <> 'CANCELLED') AS sales_orders,
  (SELECT coalesce(sum(total_amount), 0) FROM sales_order s WHERE s.branch_id = b.branch_id AND s.status <> 'CANCELLED') AS sales_amount,
  (SELECT coalesce(sum(total_amount), 0) FROM sales_order s WHERE s.branch_id = b.branch_id AND s.status = 'SHIPPED') AS shipped_amount,
  (SELECT count(*) FROM purchase_order s WHERE s.branch_id = b.branch_id AND s.status <> 'CANCELLED') AS purchase_orders,
  (SELECT coalesce(sum(total_amount), 0) FROM purchase_order s WHERE s.branch_id = b.branch_id AND s.status <> 'CANCELLED') AS purchase_amount,
  (SELECT count(*) FROM production_order s WHERE s.branch_id = b.branch_id AND s.status <> 'CANCELLED') AS production_orders,
  (SELECT coalesce(sum(total_amount), 0) FROM sales_order s WHERE s.branch_id = b.branch_id AND s.status <> 'CANCELLED')
  - (SELECT coalesce(sum(total_amount), 0) FROM purchase_order s WHERE s.branch_id = b.branch_id AND s.status <> 'CANCELLED')
    AS estimated_profit
FROM branch b
"""

PRODUCT_SALES_SQL = f"""
SELECT i.product_id, year(o.order_date) AS year, month(o.order_date) AS month, b.branch_code, p.product_name,
       count(DISTINCT o.sales_order_id) AS order_count, coalesce(sum(i.quantity), 0) AS quantity,
       coalesce(sum(round(i.quantity * i.unit_price, 4)), 0) AS revenue,
       {round_ratio_sql('sum(i.unit_price)', 'count(i.unit_price)', 4, 4)} AS avg_unit_price, coalesce(sum(i.shipped_qty), 0) AS shipped_qty,
       CASE WHEN coalesce(sum(i.quantity), 0) = 0 THEN NULL
            ELSE {round_ratio_sql('coalesce(sum(i.shipped_qty), 0)', 'coalesce(sum(i.quantity), 0)', 1, 3, 3, 100)} END AS ship_pct
FROM sales_order_item i
JOIN sales_order o ON o.sales_order_id = i.sales_order_id
JOIN product p ON p.product_id = i.product_id
JOIN branch b ON b.branch_id = o.branch_id
WHERE o.status <> 'CANCELLED'
GROUP BY 1, 2, 3, 4, 5
"""

MONTHLY_CASH_FLOW_SQL = """
WITH f AS (
  SELECT year(order_date) AS year, month(order_date) AS month, coalesce(total_amount, 0) AS cash_in, 0 AS cash_out
  FROM sales_order WHERE status = 'SHIPPED'
  UNION ALL
  SELECT year(order_date), month(order_date), 0, coalesce(total_amount, 0) FROM purchase_order WHERE status = 'RECEIVED'
)
SELECT year, month, sum(cash_in) AS cash_in, sum(cash_out) AS cash_out, sum(cash_in) - sum(cash_out) AS net
FROM f GROUP BY 1, 2
"""

SALES_REPORT_SQL = """
SELECT i.sales_order_item_id, i.sales_order_id, o.order_number, o.order_date, o.status, b.branch_code,
       p.partner_name AS customer_name, pr.product_name, c.category_name, i.quantity, i.unit_price,
       round(i.quantity * i.unit_price, 4) AS line_total, o.total_amount AS order_total
FROM sales_order_item i
JOIN sales_order o ON o.sales_order_id = i.sales_order_id
JOIN partner p ON p.partner_id = o.customer_id
JOIN branch b ON b.branch_id = o.branch_id
JOIN product pr ON pr.product_id = i.product_id
JOIN category c ON c.category_id = pr.category_id
WHERE o.status <> 'CANCELLED' AND CAST(o.order_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

PERIOD_COMPARISON_SQL = f"""
WITH o AS (
  SELECT month(so.order_date) AS month, year(so.order_date) AS y, b.branch_code, coalesce(so.total_amount, 0) AS amt
  FROM sales_order so JOIN branch b ON b.branch_id = so.branch_id
  WHERE so.status <> 'CANCELLED' AND year(so.order_date) IN (2023, 2024)
), g AS (
  SELECT month, branch_code,
         coalesce(sum(amt) FILTER (WHERE y = 2023), 0) AS amount_1, count(*) FILTER (WHERE y = 2023) AS orders_1,
         coalesce(sum(amt) FILTER (WHERE y = 2024), 0) AS amount_2, count(*) FILTER (WHERE y = 2024) AS orders_2
  FROM o GROUP BY 1, 2
)
SELECT *, CASE WHEN amount_1 = 0 THEN NULL ELSE {round_ratio_sql('amount_2 - amount_1', 'amount_1', 1, 4, 4, 100)} END AS growth_pct
FROM g
"""

SUPPLIER_DELIVERY_SQL = f"""
WITH o AS (
  SELECT p.partner_name AS supplier_name, b.branch_code, po.status,
         date_diff('day', CAST(po.order_date AS DATE), CAST(fr.first_receipt_date AS DATE)) AS lead,
         date_diff('day', CAST(po.expected_date AS DATE), CAST(fr.first_receipt_date AS DATE)) AS delay
  FROM purchase_order po
  JOIN partner p ON p.partner_id = po.supplier_id
  JOIN branch b ON b.branch_id = po.branch_id
  LEFT JOIN {_FIRST_RECEIPT} fr ON fr.purchase_order_id = po.purchase_order_id
  WHERE po.status <> 'CANCELLED' AND year(po.order_date) = 2024
)
SELECT supplier_name, branch_code, count(*) AS order_count,
       CAST({round_ratio_sql('sum(lead)', 'count(lead)', 1)} AS DOUBLE) AS avg_lead_days,
       CAST({round_ratio_sql('sum(delay)', 'count(delay)', 1)} AS DOUBLE) AS avg_delay_days,
       count(*) FILTER (WHERE status = 'RECEIVED') AS received_count,
       {round_ratio_sql("count(*) FILTER (WHERE status = 'RECEIVED')", 'count(*)', 1, times=100)} AS received_pct,
       {round_ratio_sql('count(*) FILTER (WHERE delay <= 0)', 'count(delay)', 1, times=100)} AS on_time_pct
FROM o GROUP BY 1, 2
"""

PRODUCTION_PERFORMANCE_SQL = f"""
SELECT o.production_order_id, o.order_number, p.product_name, b.branch_code, o.status,
       CAST(o.start_date AS DATE) AS start_date, CAST(o.end_date AS DATE) AS end_date,
       date_diff('day', CAST(o.start_date AS DATE), CAST(o.end_date AS DATE)) AS duration_days,
       o.planned_qty, o.produced_qty, o.planned_qty - o.produced_qty AS shortfall,
       CASE WHEN o.planned_qty > 0 THEN {round_ratio_sql('o.produced_qty', 'o.planned_qty', 1, 3, 3, 100)} ELSE 0 END AS attainment
FROM production_order o
JOIN product p ON p.product_id = o.product_id
JOIN branch b ON b.branch_id = o.branch_id
WHERE CAST(o.start_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""
