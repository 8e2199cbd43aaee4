"""Reference SQL for order totals and fulfilment roll-up (DuckDB dialect)."""

RECALC_ORDER_TOTALS_SQL = """
WITH c AS (
  SELECT sales_order_id, sum(coalesce(round(quantity * unit_price, 4), 0)) AS computed FROM sales_order_item GROUP BY 1
)
SELECT o.sales_order_id, o.total_amount AS stored_total, CAST(coalesce(c.computed, 0) AS DECIMAL(18,4)) AS computed_total,
       coalesce(o.total_amount <> coalesce(c.computed, 0), true) AS differs
FROM sales_order o LEFT JOIN c ON c.sales_order_id = o.sales_order_id
"""

ROLL_UP_FULFILMENT_SQL = """
WITH l AS (
  SELECT sales_order_id, bool_or(coalesce(shipped_qty, 0) > 0) AS touched,
         bool_or(coalesce(shipped_qty, 0) < coalesce(quantity, 0)) AS open
  FROM sales_order_item GROUP BY 1
)
SELECT o.sales_order_id, o.status AS old_status,
       CASE WHEN l.open THEN 'PARTIALLY_SHIPPED' ELSE 'SHIPPED' END AS new_status
FROM l JOIN sales_order o ON o.sales_order_id = l.sales_order_id
WHERE l.touched
"""
