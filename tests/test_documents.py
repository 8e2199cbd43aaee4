"""Document creation and shipment posting against one-by-one definitions on built rows."""

from __future__ import annotations

import random
from decimal import Decimal

from millwright.operators import documents

AS_OF = "2025-01-01 00:00:00"


def test_create_orders_number_taken_only_by_accepted_requests(spark):
    existing = spark.createDataFrame([(1, "PO-A-2024-00001")], "purchase_order_id bigint, order_number string")
    partners = spark.createDataFrame([(10, True), (11, False), (12, True)], "partner_id bigint, is_active boolean")
    roles = spark.createDataFrame([(10, "SUPPLIER", True), (12, "CUSTOMER", True)], "partner_id bigint, role string, is_active boolean")
    requests = spark.createDataFrame(
        [
            (1, "PO-A-2024-00001", 10),  # stored number
            (2, "  ", 10),  # blank
            (3, "N1", 11),  # inactive partner: does not take N1
            (4, "N1", 10),  # takes N1
            (5, "N1", 10),  # N1 already taken
            (6, "N2", 12),  # no supplier role
            (7, None, 10),
        ],
        "seq bigint, number string, supplier_id bigint",
    )
    decisions, new = documents.create_orders(requests, existing, partners, roles, "SUPPLIER", "purchase_order_id", "supplier_id")
    got = {r["seq"]: r["reason"] for r in decisions.collect()}
    assert got == {1: "number_used", 2: "number_blank", 3: "partner_inactive", 4: None, 5: "number_used", 6: "role_missing", 7: "number_blank"}
    rows = new.collect()
    assert [(r["purchase_order_id"], r["order_number"], r["status"]) for r in rows] == [(2, "N1", "DRAFT")]


def _fold_shipments(shipments, lines, ordered, shipped, on_hand):
    """Post shipments one by one in seq order (the definition)."""
    left_line = {i: ordered[i] - shipped.get(i, Decimal(0)) for i in ordered}
    left_stock = dict(on_hand)
    out = {}
    for sid, wh, status in sorted(shipments):
        mine = [ln for ln in lines if ln[0] == sid]
        if status != "DRAFT":
            out[sid] = "shipment_not_draft"
            continue
        if not mine:
            out[sid] = "no_lines"
            continue
        per_item, per_stock = {}, {}
        for _, item, product, qty in mine:
            per_item[item] = per_item.get(item, Decimal(0)) + qty
            per_stock[(wh, product)] = per_stock.get((wh, product), Decimal(0)) + qty
        if any(left_line.get(i, Decimal(0)) < q for i, q in per_item.items()):
            out[sid] = "exceeds_ordered"
            continue
        if any(left_stock.get(k, Decimal(0)) < q for k, q in per_stock.items()):
            out[sid] = "insufficient_stock"
            continue
        for i, q in per_item.items():
            left_line[i] -= q
        for k, q in per_stock.items():
            left_stock[k] = left_stock.get(k, Decimal(0)) - q
        out[sid] = None
    return out


def test_post_shipments_equals_one_by_one_posting(spark):
    rng = random.Random(3)
    items = {i: (100 + i % 5, rng.choice([1, 2, 3])) for i in range(1, 13)}  # item -> (order, product)
    ordered = {i: Decimal(rng.randint(0, 10)) for i in items}
    shipped = {i: Decimal(rng.randint(0, 3)) for i in items}
    on_hand = {(w, p): Decimal(rng.randint(0, 15)) for w in (1, 2) for p in (1, 2, 3)}
    shipments = [(sid, rng.choice([1, 2]), "DRAFT" if sid % 7 else "POSTED") for sid in range(1, 16)]
    lines = []
    line_id = 0
    for sid, _, _ in shipments:
        for item in rng.sample(sorted(items), rng.randint(0, 3)):
            line_id += 1
            lines.append((sid, item, items[item][1], Decimal(rng.randint(1, 4))))
    orders_df = spark.createDataFrame([(o, "APPROVED", None) for o in {v[0] for v in items.values()}], "sales_order_id bigint, status string, reserved_warehouse_id int")
    items_df = spark.createDataFrame(
        [(i, items[i][0], items[i][1], ordered[i], shipped[i]) for i in items],
        "sales_order_item_id bigint, sales_order_id bigint, product_id bigint, quantity decimal(18,3), shipped_qty decimal(18,3)",
    )
    bal_df = spark.createDataFrame(
        [(w, p, q, Decimal(0), None) for (w, p), q in on_hand.items()],
        "warehouse_id int, product_id bigint, on_hand_qty decimal(18,3), reserved_qty decimal(18,3), updated_at timestamp_ntz",
    )
    sh_df = spark.createDataFrame(
        [(sid, f"SH{sid}", items[1][0], 1, wh, None, None, status) for sid, wh, status in shipments], documents.SHIPMENT_COLUMNS
    )
    ln_df = spark.createDataFrame(
        [(n + 1, sid, n + 1, item, product, qty) for n, (sid, item, product, qty) in enumerate(lines)], documents.SHIPMENT_ITEM_COLUMNS
    )
    req = spark.createDataFrame([(sid, sid) for sid, _, _ in shipments], "seq bigint, shipment_id bigint")
    out = documents.post_shipments(orders_df, items_df, bal_df, sh_df, ln_df, req, AS_OF)
    got = {r["shipment_id"]: r["reason"] for r in out["decisions"].collect()}
    assert got == _fold_shipments(shipments, lines, ordered, shipped, on_hand)


def test_receipt_lines_never_exceed_the_open_quantity(spark):
    po_items = spark.createDataFrame(
        [(1, 100, 7, Decimal(10), Decimal(2)), (2, 100, 8, Decimal(5), Decimal(0)), (3, 200, 7, Decimal(4), Decimal(0))],
        "purchase_order_item_id bigint, purchase_order_id bigint, product_id bigint, quantity decimal(18,3), received_qty decimal(18,3)",
    )
    receipts = spark.createDataFrame(
        [(50, 100, 1, "GR1", None, "DRAFT"), (51, 100, 1, "GR2", None, "POSTED"), (52, 100, 1, "GR3", None, "DRAFT")], documents.RECEIPT_COLUMNS
    )
    lines = spark.createDataFrame([(1, 52, 1, 7, Decimal(3))], documents.RECEIPT_ITEM_COLUMNS)
    requests = spark.createDataFrame(
        [(1, 50, 1, Decimal(4)), (2, 50, 1, Decimal(2)), (3, 50, 1, Decimal(1)), (4, 51, 2, Decimal(1)), (5, 50, 3, Decimal(1)), (6, 50, 2, Decimal(0))],
        "seq bigint, receipt_id bigint, purchase_order_item_id bigint, qty decimal(18,3)",
    )
    decisions, new = documents.add_receipt_items(po_items, receipts, lines, requests)
    got = {r["seq"]: r["reason"] for r in decisions.collect()}
    # item 1: ordered 10, received 2, 3 pending on a draft receipt -> 5 open
    assert got == {1: None, 2: "exceeds_open", 3: None, 4: "receipt_not_draft", 5: "item_not_on_order", 6: "qty_not_positive"}
    assert sorted(r["receipt_item_id"] for r in new.collect()) == [2, 3]
