"""Reference SQL for the document line views."""

SHIPMENT_LINES_SQL = """
SELECT l.line_id AS shipment_item_id, d.doc_id AS shipment_id, d.shipment_number, CAST(d.shipment_date AS DATE) AS shipment_date,
       year(d.shipment_date) AS year, month(d.shipment_date) AS month, d.status, o.order_number,
       CAST(d.shipment_date AS DATE) - CAST(o.order_date AS DATE) AS days_to_ship,
       c.partner_name AS customer_name, k.partner_name AS carrier_name, b.branch_code, p.product_name, l.quantity
FROM document_line l
JOIN document d ON d.doc_id = l.doc_id AND d.doc_type = 'SHIPMENT'
JOIN sales_order o ON o.sales_order_id = d.sales_order_id
JOIN branch b ON b.branch_id = o.branch_id
JOIN partner c ON c.partner_id = d.customer_id
JOIN product p ON p.product_id = l.product_id
LEFT JOIN partner k ON k.partner_id = d.carrier_id
WHERE l.doc_type = 'SHIPMENT'
"""

PURCHASE_LINES_SQL = """
SELECT l.line_id AS purchase_order_item_id, r.receipt_id, o.purchase_order_id, CAST(o.order_date AS DATE) AS order_date, o.status,
       s.partner_name AS supplier_name, b.branch_code, l.line_no, p.product_name, c.category_name, l.quantity, l.unit_price, l.received_qty,
       CAST(round(CAST(l.quantity AS DECIMAL(18,3)) * CAST(l.unit_price AS DECIMAL(18,4)), 4) AS DECIMAL(18,4)) AS line_amount,
       CASE WHEN l.quantity > 0 THEN round(100 * CAST(l.received_qty AS DOUBLE) / CAST(l.quantity AS DOUBLE), 1) ELSE 0 END AS received_pct,
       CAST(CASE WHEN r.receipt_id IS NOT NULL THEN r.receipt_date ELSE o.expected_date END AS DATE) - CAST(o.order_date AS DATE) AS lead_days
FROM document_line l
JOIN purchase_order o ON o.purchase_order_id = l.doc_id
JOIN partner s ON s.partner_id = o.supplier_id
JOIN branch b ON b.branch_id = o.branch_id
JOIN product p ON p.product_id = l.product_id
JOIN category c ON c.category_id = p.category_id
LEFT JOIN goods_receipt r ON r.purchase_order_id = o.purchase_order_id AND r.status = 'POSTED'
WHERE l.doc_type = 'PURCHASE_ORDER'
"""

AWAITED_PURCHASE_LINES_SQL = """
WITH drafted AS (
  SELECT l.purchase_order_item_id AS line_id, sum(l.quantity) AS quantity
  FROM document_line l JOIN goods_receipt r ON l.doc_type = 'RECEIPT' AND l.doc_id = r.receipt_id AND r.status = 'DRAFT'
  GROUP BY ALL
),
store AS (SELECT branch_id, min(warehouse_id) AS warehouse_id FROM warehouse WHERE is_active AND branch_id IS NOT NULL GROUP BY ALL),
awaited AS (
  SELECT l.line_id AS purchase_order_item_id, o.purchase_order_id, s.warehouse_id, l.product_id,
         coalesce(l.quantity, 0) - coalesce(l.received_qty, 0) - coalesce(d.quantity, 0) AS quantity
  FROM purchase_order o JOIN store s USING (branch_id)
  JOIN document_line l ON l.doc_type = 'PURCHASE_ORDER' AND l.doc_id = o.purchase_order_id
  LEFT JOIN drafted d ON d.line_id = l.line_id
  WHERE o.status IN ('APPROVED', 'PARTIALLY_RECEIVED')
)
SELECT * FROM awaited WHERE quantity > 0
"""
