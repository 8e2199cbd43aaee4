"""Stored requests applied to the tables: what a run writes is what later runs read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millwright.operators import stored_documents as stored
from millwright.plans import documents
from millwright.session import scratch_path
from millwright.sources.tables import load_tables


@pytest.mark.parametrize("sample", ["sf_tiny", "odd_dir"])
@pytest.mark.parametrize("table, create", [
    ("purchase_order", documents.create_purchase_orders),
    ("sales_order", documents.create_sales_orders),
    ("production_order", documents.create_production_orders),
])
def test_created_orders_are_stored_as_drafts_and_refused_a_second_time(spark, request, sample, table, create):
    path, store = request.getfixturevalue(sample), scratch_path(spark, "test")
    before = load_tables(spark, path)
    accepted = create(before, store).filter("accepted").count()
    after = load_tables(spark, path, store)
    new = after[table].join(before[table], f"{table}_id", "left_anti")
    assert accepted == new.filter("status = 'DRAFT'").count() == after[table].count() - before[table].count() > 0
    assert create(after, store).filter("accepted").count() == 0


def test_added_lines_follow_their_orders_lines_and_count_in_the_total(spark, sf_small):
    store = scratch_path(spark, "test")
    before = load_tables(spark, sf_small)
    accepted = documents.add_order_items(before, store).filter("accepted").count()
    after = load_tables(spark, sf_small, store)
    new = after.sales_order_item.join(before.sales_order_item, "sales_order_item_id", "left_anti")
    assert new.count() == accepted > 0
    amounts = after.sales_order_item.join(new.select("sales_order_id").distinct(), "sales_order_id").groupBy("sales_order_id").agg(
        F.sum(F.coalesce(F.round(F.col("quantity") * F.col("unit_price"), 4), F.lit(0))).alias("total")
    )
    assert after.sales_order.join(amounts, "sales_order_id").filter("total_amount <> total OR status <> 'DRAFT'").isEmpty()


def test_created_shipments_and_lines_get_ids_of_their_own(spark, sf_small):
    store = scratch_path(spark, "test")
    before = load_tables(spark, sf_small)
    heads = documents.create_shipments(before, store).filter("accepted").count()
    lines = documents.add_shipment_items(load_tables(spark, sf_small, store), store).filter("accepted").count()
    after = load_tables(spark, sf_small, store)
    assert heads > 0 and lines > 0
    for table, key, added in (("document", "doc_id", heads), ("document_line", "line_id", lines)):
        assert after[table].select(key).distinct().count() == after[table].count() == before[table].count() + added


@pytest.mark.parametrize("kind, post, movement", [
    ("SHIPMENT", documents.post_shipments, "SALES_SHIPMENT"), ("RECEIPT", documents.post_goods_receipts, "PURCHASE_RECEIPT"),
])
def test_posting_moves_stock_and_documents_together(spark, sf_small, kind, post, movement):
    store = scratch_path(spark, "test")
    before = load_tables(spark, sf_small)
    decisions = post(before, store)
    assert decisions.count() == before.request.filter(F.col("doc_type") == kind).count()
    accepted = decisions.filter("accepted")
    after = load_tables(spark, sf_small, store)
    new = after.stock_movement.join(before.stock_movement, "movement_id", "left_anti")
    assert new.filter(F.col("movement_type") != movement).isEmpty() and new.count() > 0
    on_hand = lambda t: t.inventory_balance.agg(F.sum("on_hand_qty")).first()[0]
    assert on_hand(after) - on_hand(before) == new.agg(F.sum(F.col("qty_in") - F.col("qty_out"))).first()[0]
    heads = stored.shipments(after) if kind == "SHIPMENT" else after.goods_receipt
    key = accepted.columns[1]
    assert accepted.count() == accepted.select(key).distinct().count() > 0
    assert heads.join(accepted, key).filter("status <> 'POSTED'").isEmpty()
    assert post(after, store).filter("accepted").join(accepted, key).isEmpty()


def test_prepared_receipts_leave_nothing_to_prepare(spark, sf_small):
    store = scratch_path(spark, "test")
    before = load_tables(spark, sf_small)
    lines = documents.prepare_goods_receipts(before, store).count()
    after = load_tables(spark, sf_small, store)
    assert after.document_line.count() == before.document_line.count() + lines > before.document_line.count()
    assert documents.prepare_goods_receipts(after, store).isEmpty()
