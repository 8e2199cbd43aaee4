"""Receipts and shipments posted in one order, against posting them one by one."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millwright.operators import stored_documents as stored
from millwright.plans import documents
from millwright.session import scratch_path
from millwright.sources.store import read_current
from millwright.sources.tables import load_tables

ZERO = Decimal(0)


def one_by_one(t):
    """Decide every request in order; returns decisions and the moved quantities by warehouse and product."""
    ships = {r.shipment_id: r for r in stored.shipments(t).collect()}
    receipts = {r.receipt_id: r for r in t.goods_receipt.collect()}
    lines = defaultdict(list)
    for r in t.document_line.filter("doc_type IN ('SHIPMENT', 'RECEIPT')").collect():
        lines[r.doc_type, r.doc_id].append(r)
    open_qty = {r.sales_order_item_id: (r.quantity or ZERO) - (r.shipped_qty or ZERO) for r in t.sales_order_item.collect()}
    stock = defaultdict(Decimal, {(r.warehouse_id, r.product_id): r.on_hand_qty or ZERO for r in t.inventory_balance.collect()})
    before, posted, decisions, moved = dict(stock), set(), {}, defaultdict(lambda: [ZERO, ZERO])
    for r in t.request.filter("request_type = 'POSTING'").orderBy("request_id").collect():
        own = lines[r.doc_type, r.doc_id]
        if r.doc_type == "RECEIPT":
            head = receipts.get(r.doc_id)
            ok = head is not None and head.status == "DRAFT" and ("RECEIPT", r.doc_id) not in posted
            if ok:
                for line in own:
                    stock[head.warehouse_id, line.product_id] += line.quantity or ZERO
                    moved[head.warehouse_id, line.product_id][0] += line.quantity or ZERO
        elif r.doc_type == "SHIPMENT":
            head = ships.get(r.doc_id)
            per_item, per_product = defaultdict(Decimal), defaultdict(Decimal)
            for line in own:
                per_item[line.sales_order_item_id] += line.quantity or ZERO
                per_product[line.product_id] += line.quantity or ZERO
            ok = head is not None and head.status == "DRAFT" and ("SHIPMENT", r.doc_id) not in posted and bool(own)
            ok = ok and all(open_qty.get(i, ZERO) >= q for i, q in per_item.items()) and all(stock[head.warehouse_id, p] >= q for p, q in per_product.items())
            if ok:
                for i, q in per_item.items():
                    open_qty[i] -= q
                for p, q in per_product.items():
                    stock[head.warehouse_id, p] -= q
                    moved[head.warehouse_id, p][1] += q
        else:
            continue
        decisions[r.request_id] = ok
        if ok:
            posted.add((r.doc_type, r.doc_id))
    return decisions, {key: (before.get(key, ZERO), got, gone, before.get(key, ZERO) + got - gone) for key, (got, gone) in moved.items()}


@pytest.mark.parametrize("sample", ["sf_small", "odd_dir"])
def test_day_equals_posting_one_by_one(spark, request, sample):
    path, store = request.getfixturevalue(sample), scratch_path(spark, "test")
    before = load_tables(spark, path)
    day = documents.close_posting_day(before, store).collect()
    decisions, moved = one_by_one(before)
    assert {(r.warehouse_id, r.product_id): tuple(r)[2:] for r in day} == moved
    assert len(day) == len(moved)
    refused = {r.request_id for r in read_current(spark, store, "refused_posting").collect()}
    assert refused == {seq for seq, ok in decisions.items() if not ok}
    after = load_tables(spark, path, store)
    balances = {(r.warehouse_id, r.product_id): r.on_hand_qty for r in after.inventory_balance.collect()}
    assert all(balances[key] == x[3] for key, x in moved.items())
    new = after.stock_movement.join(before.stock_movement, "movement_id", "left_anti").agg(F.sum("qty_in"), F.sum("qty_out")).first()
    assert tuple(new) == (sum(x[1] for x in moved.values()), sum(x[2] for x in moved.values()))


def test_later_shipments_use_what_a_receipt_brings(spark, sf_tiny):
    """A shipment refused for lack of stock is posted when asked for again behind the receipt."""
    stored_tables = load_tables(spark, sf_tiny)

    def rows(table, *values):
        return documents.as_rows(stored_tables, table, spark.createDataFrame([{k: v for k, v in row.items()} for row in values]))

    quantity = Decimal(5)
    t = stored_tables.replace(
        request=rows("request", *[{"request_id": i, "request_type": "POSTING", "doc_type": kind, "doc_id": doc} for i, kind, doc in ((1, "SHIPMENT", 1), (2, "RECEIPT", 7), (3, "SHIPMENT", 1), (4, "SHIPMENT", 1), (5, "RECEIPT", 7))]),
        document=rows("document", {"doc_id": 1, "doc_type": "SHIPMENT", "sales_order_id": 10, "warehouse_id": 3, "status": "DRAFT"}),
        goods_receipt=rows("goods_receipt", {"receipt_id": 7, "purchase_order_id": 20, "warehouse_id": 3, "status": "DRAFT"}),
        purchase_order=rows("purchase_order", {"purchase_order_id": 20, "supplier_id": 1, "status": "APPROVED"}),
        sales_order=rows("sales_order", {"sales_order_id": 10, "customer_id": 1, "status": "APPROVED"}),
        sales_order_item=rows("sales_order_item", {"sales_order_item_id": 11, "sales_order_id": 10, "product_id": 9, "quantity": quantity}),
        document_line=rows(
            "document_line",
            {"line_id": 1, "doc_type": "SHIPMENT", "doc_id": 1, "product_id": 9, "quantity": quantity, "sales_order_item_id": 11, "purchase_order_item_id": None},
            {"line_id": 2, "doc_type": "RECEIPT", "doc_id": 7, "product_id": 9, "quantity": quantity, "sales_order_item_id": None, "purchase_order_item_id": 3},
            {"line_id": 3, "doc_type": "PURCHASE_ORDER", "doc_id": 20, "product_id": 9, "quantity": quantity, "sales_order_item_id": None, "purchase_order_item_id": None},
        ),
        inventory_balance=stored_tables.inventory_balance.limit(0),
        stock_movement=stored_tables.stock_movement.limit(0),
    )
    store = scratch_path(spark, "test")
    assert [tuple(r) for r in documents.close_posting_day(t, store).collect()] == [(3, 9, ZERO, quantity, quantity, ZERO)]
    reasons = {r.request_id: r.reason for r in read_current(spark, store, "refused_posting").collect()}
    assert reasons == {1: "insufficient_stock", 4: "shipment_not_draft", 5: "already_posted"}
    assert read_current(spark, store, "sales_order").first().status == "SHIPPED"
    assert read_current(spark, store, "purchase_order").first().status == "RECEIVED"
