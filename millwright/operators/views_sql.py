"""Reference SQL for the detail views, written independently of the DataFrame code.

Each constant states in plain SQL (DuckDB dialect, tables registered as views
under their own names) what the matching operator returns; the test suite runs
both and compares them row by row.
"""

from millwright.functions.sql_text import round_ratio_sql

SALES_LINES_SQL = f"""
SELECT i.sales_order_item_id, i.sales_order_id, o.order_number, CAST(o.order_date AS DATE) AS order_date,
       year(o.order_date) AS year, month(o.order_date) AS month, quarter(o.order_date) AS quarter,
       o.status, b.branch_code, p.partner_name AS customer_name, pr.product_name, c.category_name,
       i.quantity, i.unit_price, round(i.quantity * i.unit_price, 4) AS line_total,
       coalesce(i.shipped_qty, 0) AS shipped_qty,
       CASE WHEN i.quantity > 0 THEN {round_ratio_sql('coalesce(i.shipped_qty, 0)', 'i.quantity', 1, 3, 3, 100)} ELSE 0 END AS ship_rate,
       o.total_amount AS order_total
FROM sales_order_item i
JOIN sales_order o ON o.sales_order_id = i.sales_order_id
JOIN partner p ON p.partner_id = o.customer_id
JOIN branch b ON b.branch_id = o.branch_id
JOIN product pr ON pr.product_id = i.product_id
JOIN category c ON c.category_id = pr.category_id
"""

PURCHASE_RECEIPTS_SQL = """
SELECT po.purchase_order_id, gr.receipt_id, CAST(po.order_date AS DATE) AS order_date,
       year(po.order_date) AS year, month(po.order_date) AS month, po.status, b.branch_code,
       p.partner_name AS supplier_name, po.total_amount, CAST(po.expected_date AS DATE) AS expected_date,
       CAST(gr.receipt_date AS DATE) AS receipt_date,
       date_diff('day', CAST(po.order_date AS DATE),
                 CAST(CASE WHEN gr.receipt_id IS NOT NULL THEN gr.receipt_date ELSE po.expected_date END AS DATE)) AS lead_days
FROM purchase_order po
JOIN partner p ON p.partner_id = po.supplier_id
JOIN branch b ON b.branch_id = po.branch_id
LEFT JOIN goods_receipt gr ON gr.purchase_order_id = po.purchase_order_id AND gr.status = 'POSTED'
"""

PRODUCTION_ORDER_DETAILS_SQL = f"""
SELECT o.production_order_id, o.order_number, p.product_name, b.branch_code, o.status,
       CAST(o.start_date AS DATE) AS start_date, year(o.start_date) AS year, month(o.start_date) AS month,
       quarter(o.start_date) AS quarter,
       date_diff('day', CAST(o.start_date AS DATE), CAST(o.end_date AS DATE)) AS duration_days,
       o.planned_qty, o.produced_qty, o.planned_qty - o.produced_qty AS remaining_qty,
       CASE WHEN o.planned_qty > 0 THEN {round_ratio_sql('o.produced_qty', 'o.planned_qty', 1, 3, 3, 100)} ELSE 0 END AS attainment
FROM production_order o
JOIN product p ON p.product_id = o.product_id
JOIN branch b ON b.branch_id = o.branch_id
WHERE o.start_date IS NOT NULL
"""

_STOCK_ROWS = """
SELECT ib.warehouse_id, w.warehouse_name, b.branch_code, ib.product_id, p.product_name, p.category_id,
       p.min_stock_level, coalesce(ib.on_hand_qty, 0) AS on_hand_qty, coalesce(ib.reserved_qty, 0) AS reserved_qty,
       coalesce(ib.on_hand_qty, 0) - coalesce(ib.reserved_qty, 0) AS available_qty,
       CASE WHEN coalesce(ib.on_hand_qty, 0) <= 0 THEN 'OUT_OF_STOCK'
            WHEN coalesce(ib.on_hand_qty, 0) <= p.min_stock_level THEN 'CRITICAL'
            WHEN coalesce(ib.on_hand_qty, 0) <= 1.5 * p.min_stock_level THEN 'LOW'
            ELSE 'NORMAL' END AS stock_band
FROM inventory_balance ib
JOIN warehouse w ON w.warehouse_id = ib.warehouse_id
JOIN branch b ON b.branch_id = w.branch_id
JOIN product p ON p.product_id = ib.product_id
"""

STOCK_STATUS_SQL = f"""
SELECT warehouse_id, warehouse_name, branch_code, product_id, product_name, min_stock_level,
       on_hand_qty, reserved_qty, available_qty, stock_band
FROM ({_STOCK_ROWS}) s
"""

CRITICAL_STOCK_SQL = f"""
SELECT warehouse_id, warehouse_name, branch_code, product_id, product_name, on_hand_qty, min_stock_level, stock_band
FROM ({_STOCK_ROWS}) s
WHERE stock_band IN ('OUT_OF_STOCK', 'CRITICAL')
ORDER BY on_hand_qty, warehouse_id, product_id
LIMIT 100
"""

STOCK_REPORT_SQL = f"""
SELECT s.warehouse_id, s.product_id, s.branch_code, c.category_name, s.product_name, s.on_hand_qty,
       s.reserved_qty, s.available_qty, s.min_stock_level, s.stock_band
FROM ({_STOCK_ROWS}) s
JOIN category c ON c.category_id = s.category_id
WHERE s.on_hand_qty <= 1.5 * s.min_stock_level
"""

STOCK_MOVEMENT_DETAILS_SQL = """
SELECT m.movement_id, CAST(m.movement_date AS DATE) AS movement_date, year(m.movement_date) AS year,
       month(m.movement_date) AS month, quarter(m.movement_date) AS quarter, m.movement_type,
       w.warehouse_name, b.branch_code, p.product_name, c.category_name, m.qty_in, m.qty_out,
       m.qty_in - m.qty_out AS net_qty, m.ref_type, m.ref_id
FROM (SELECT DISTINCT * FROM stock_movement) m
JOIN warehouse w ON w.warehouse_id = m.warehouse_id
JOIN branch b ON b.branch_id = w.branch_id
JOIN product p ON p.product_id = m.product_id
JOIN category c ON c.category_id = p.category_id
"""
