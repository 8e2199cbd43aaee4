"""Runs that apply the stored requests: create orders and shipments, add lines, post shipments and receipts.

Every run decides its requests in their order, writes all rows that the
accepted ones create or change to a store as one step, and returns a decision
for each request. New rows are added to their tables; only tables with changed
rows are written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import QTY_T, conform, ts_literal, zero_if_null
from millwright.functions.sequence import global_row_number
from millwright.operators import documents, ledger, quality, stored_documents as stored
from millwright.sources.schemas import SCHEMAS
from millwright.sources.store import write_tables
from millwright.sources.tables import Tables

AS_OF = "2025-01-01 00:00:00"


def as_rows(t: Tables, table: str, rows: DataFrame, **values: Column) -> DataFrame:
    """Rows with exactly the columns of a table; what neither ``rows`` nor ``values`` gives is null."""
    rows = rows.withColumns(values)
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]])


def with_status(table: DataFrame, key: str, changes: DataFrame, as_of: str) -> DataFrame:
    """The table with the statuses of ``changes`` (key, new_status), stamped where it keeps the time of updates."""
    out = table.join(changes.select(key, "new_status"), key, "left")
    if "updated_at" in table.columns:
        out = out.withColumn("updated_at", F.when(F.col("new_status").isNotNull(), ts_literal(as_of)).otherwise(F.col("updated_at")))
    return out.withColumn("status", F.coalesce("new_status", "status")).select(table.columns)


def _numbered_movements(t: Tables, movements: DataFrame) -> DataFrame:
    """Ledger rows with ids after the last stored movement."""
    last = t.stock_movement.agg(F.coalesce(F.max("movement_id"), F.lit(0))).scalar()
    ranked = global_row_number(movements, ["ref_id", "product_id", "qty_in", "qty_out"], "_rank")
    return as_rows(t, "stock_movement", ranked, movement_id=last + F.col("_rank")).checkpoint(eager=True)


def _create_orders(t: Tables, store: str, table: str, kind: str, partner: str | None, role: str | None, **values: Column) -> DataFrame:
    id_col = f"{table}_id"
    asked = stored.requests(t, kind).withColumnRenamed("order_number", "number")
    decisions, new = documents.create_orders(asked, t[table], t.partner, stored.partner_roles(t), role, id_col, partner)
    new = new.checkpoint(eager=True)
    write_tables(t.spark, store, {}, {table: as_rows(t, table, new, **values)})
    return decisions.join(new.select("seq", id_col), "seq", "left")


def create_purchase_orders(t: Tables, store: str, as_of: str = AS_OF) -> DataFrame:
    """Create draft purchase orders from active suppliers; an order without a date is of today."""
    now = ts_literal(as_of)
    dated = {"order_date": F.coalesce("order_date", now), "updated_at": now, "total_amount": F.lit(0)}
    return _create_orders(t, store, "purchase_order", "PURCHASE_ORDER", "supplier_id", "SUPPLIER", **dated)


def create_sales_orders(t: Tables, store: str, as_of: str = AS_OF) -> DataFrame:
    """Create draft sales orders for active customers; an order without a date is of today."""
    now = ts_literal(as_of)
    dated = {"order_date": F.coalesce("order_date", now), "updated_at": now, "total_amount": F.lit(0)}
    return _create_orders(t, store, "sales_order", "SALES_ORDER", "customer_id", "CUSTOMER", **dated)


def create_production_orders(t: Tables, store: str, as_of: str = AS_OF) -> DataFrame:
    """Create draft production orders with nothing produced yet."""
    return _create_orders(t, store, "production_order", "PRODUCTION_ORDER", None, None, produced_qty=F.lit(0), updated_at=ts_literal(as_of))


def add_order_items(t: Tables, store: str, as_of: str = AS_OF) -> DataFrame:
    """Append lines to draft sales orders and recompute the totals of those orders."""
    asked = stored.requests(t, "SALES_ITEM").select("seq", "sales_order_id", "product_id", F.col("quantity").alias("qty"), F.col("unit_price").alias("price"))
    decisions, lines, totals = documents.add_order_items(t.sales_order, t.sales_order_item, t.product, asked)
    orders = t.sales_order.join(totals.withColumnRenamed("total_amount", "_total"), "sales_order_id", "left").withColumns(
        {
            "total_amount": F.coalesce("_total", "total_amount"),
            "updated_at": F.when(F.col("_total").isNotNull(), ts_literal(as_of)).otherwise(F.col("updated_at")),
        }
    )
    write_tables(t.spark, store, {"sales_order": orders.select(t.sales_order.columns)}, {"sales_order_item": as_rows(t, "sales_order_item", lines)})
    return decisions


def create_shipments(t: Tables, store: str, as_of: str = AS_OF) -> DataFrame:
    """Create draft shipments to the customers of orders open for shipping."""
    asked = stored.requests(t, "SHIPMENT").select("seq", "sales_order_id", "warehouse_id", F.col("shipment_number").alias("number"), "shipment_date", "carrier_id")
    # bills share the documents' ids, so they count when new ids are given
    heads = t.document.withColumnRenamed("doc_id", "shipment_id")
    decisions, new = documents.create_shipments(t.sales_order, t.warehouse, heads, asked, as_of)
    write_tables(t.spark, store, {}, {"document": as_rows(t, "document", new, doc_id=F.col("shipment_id"), doc_type=F.lit("SHIPMENT"))})
    return decisions


def add_shipment_items(t: Tables, store: str) -> DataFrame:
    """Add lines to draft shipments within open quantities and available stock."""
    asked = stored.requests(t, "SHIPMENT_ITEM").select("seq", "shipment_id", "sales_order_item_id", F.col("quantity").alias("qty"))
    decisions, lines = documents.add_shipment_items(
        t.sales_order, t.sales_order_item, t.inventory_balance, stored.shipments(t), stored.shipment_items(t), asked,
        taken_ids=t.document_line.select(F.col("line_id").alias("shipment_item_id")),
    )
    new = as_rows(t, "document_line", lines, line_id=F.col("shipment_item_id"), doc_type=F.lit("SHIPMENT"), doc_id=F.col("shipment_id"))
    write_tables(t.spark, store, {}, {"document_line": new})
    return decisions


DAY_COLUMNS = (
    "warehouse_id int, product_id bigint, on_hand_before decimal(18,3), received_qty decimal(18,3), shipped_qty decimal(18,3), on_hand_after decimal(18,3)"
)


def _postings(t: Tables, kind: str, key: str) -> DataFrame:
    return stored.requests(t, "POSTING").filter(F.col("doc_type") == kind).select("seq", F.col("doc_id").alias(key))


def _shipped_tables(t: Tables, out: dict[str, DataFrame], as_of: str) -> dict[str, DataFrame]:
    """The tables that posted shipments change, without the balances."""
    posted = out["decisions"].filter("accepted").select(F.col("shipment_id").alias("doc_id"), F.lit("POSTED").alias("new_status"))
    return {
        "sales_order": with_status(t.sales_order, "sales_order_id", out["order_status"], as_of),
        "sales_order_item": as_rows(t, "sales_order_item", out["sales_order_item"]),
        "document": with_status(t.document, "doc_id", posted, as_of),
    }


def _received_tables(t: Tables, out: dict[str, DataFrame], as_of: str) -> dict[str, DataFrame]:
    """The tables that posted receipts change, without the balances."""
    received = out["purchase_order_item"].select(F.col("purchase_order_item_id").alias("line_id"), F.col("received_qty").alias("_received"))
    lines = t.document_line.join(received, "line_id", "left").withColumn("received_qty", F.coalesce("_received", "received_qty"))
    posted = out["decisions"].filter("accepted").select("receipt_id", F.lit("POSTED").alias("new_status"))
    return {
        "purchase_order": with_status(t.purchase_order, "purchase_order_id", out["order_status"], as_of),
        "document_line": as_rows(t, "document_line", lines),
        "goods_receipt": with_status(t.goods_receipt, "receipt_id", posted, as_of),
    }


def _post_receipts(t: Tables, as_of: str) -> dict[str, DataFrame]:
    return documents.post_goods_receipts(
        t.purchase_order, stored.purchase_order_items(t), t.goods_receipt, stored.receipt_items(t), _postings(t, "RECEIPT", "receipt_id"), as_of
    )


def post_shipments(t: Tables, store: str, as_of: str = AS_OF) -> DataFrame:
    """Post draft shipments: movements, balances, shipped quantities, shipment and order statuses."""
    asked = _postings(t, "SHIPMENT", "shipment_id")
    out = documents.post_shipments(t.sales_order, t.sales_order_item, t.inventory_balance, stored.shipments(t), stored.shipment_items(t), asked, as_of)
    changed = {**_shipped_tables(t, out, as_of), "inventory_balance": as_rows(t, "inventory_balance", out["inventory_balance"])}
    write_tables(t.spark, store, changed, {"stock_movement": _numbered_movements(t, out["movements"])})
    return out["decisions"]


def post_goods_receipts(t: Tables, store: str, as_of: str = AS_OF) -> DataFrame:
    """Post draft goods receipts: movements, balances, received quantities, receipt and order statuses."""
    out = _post_receipts(t, as_of)
    movements = _numbered_movements(t, out["movements"])
    changed = {**_received_tables(t, out, as_of), "inventory_balance": ledger.apply_movements(t.inventory_balance, movements, as_of)}
    write_tables(t.spark, store, changed, {"stock_movement": movements})
    return out["decisions"]


def close_posting_day(t: Tables, store: str, as_of: str = AS_OF) -> DataFrame:
    """Post receipts and shipments in the order of their requests against one shared stock.

    Goods that a receipt brings in can be shipped by the requests behind it.
    Receipts don't compete for stock, so they are decided first, and what they
    bring is known when the shipments are. Writes movements, balances, lines,
    documents and orders of both kinds as one step, with the refused requests
    and their reasons as ``refused_posting``. Returns what the day did to each
    stock that a posted document names.
    """
    receipts = _post_receipts(t, as_of)
    inbound = receipts["movements"].checkpoint(eager=True)
    order = receipts["decisions"].filter("accepted").select("seq", F.col("receipt_id").alias("ref_id"))
    arrivals = inbound.join(order, "ref_id").groupBy("seq", *ledger.KEY).agg(F.sum("qty_in").alias("quantity"))
    # stock that only a receipt opens has no balance yet, and shipments lower it as well
    balances = ledger.unique_balances(t.inventory_balance)
    opened = as_rows(t, "inventory_balance", inbound.select(*ledger.KEY).distinct().join(balances, ledger.KEY, "left_anti"), on_hand_qty=F.lit(0), reserved_qty=F.lit(0))
    shipments = documents.post_shipments(
        t.sales_order, t.sales_order_item, balances.unionByName(opened), stored.shipments(t), stored.shipment_items(t),
        _postings(t, "SHIPMENT", "shipment_id"), as_of, arrivals,
    )
    movements = _numbered_movements(t, inbound.unionByName(shipments["movements"]))
    received = movements.filter("movement_type = 'PURCHASE_RECEIPT'")
    changed = {
        **_received_tables(t, receipts, as_of),
        **_shipped_tables(t, shipments, as_of),
        "inventory_balance": ledger.apply_movements(as_rows(t, "inventory_balance", shipments["inventory_balance"]), received, as_of),
    }
    refused = [
        out["decisions"].filter("NOT accepted").select(F.col("seq").alias("request_id"), F.lit(kind).alias("doc_type"), F.col(key).alias("doc_id"), "reason")
        for kind, key, out in (("RECEIPT", "receipt_id", receipts), ("SHIPMENT", "shipment_id", shipments))
    ]
    write_tables(t.spark, store, changed, {"stock_movement": movements, "refused_posting": refused[0].unionByName(refused[1])})
    moved = movements.groupBy(*ledger.KEY).agg(F.sum("qty_in").alias("received_qty"), F.sum("qty_out").alias("shipped_qty"))
    before = balances.select(*ledger.KEY, F.col("on_hand_qty").alias("_stored"))
    day = moved.join(before, ledger.KEY, "left").withColumn("on_hand_before", zero_if_null("_stored", QTY_T))
    return conform(day.withColumn("on_hand_after", F.col("on_hand_before") + F.col("received_qty") - F.col("shipped_qty")), DAY_COLUMNS)


def create_goods_receipts(t: Tables, deliveries: DataFrame, lines: DataFrame, store: str, as_of: str = AS_OF) -> DataFrame:
    """Create draft receipts for reported deliveries and fill them; see ``documents.receive_deliveries``.

    Receipts without accepted lines are created too. Returns the decided lines.
    """
    received, decided = documents.receive_deliveries(t.purchase_order, stored.purchase_order_items(t), t.warehouse, deliveries, lines)
    decided = decided.checkpoint(eager=True)
    last_receipt = t.goods_receipt.agg(F.coalesce(F.max("receipt_id"), F.lit(0))).scalar()
    last_line = t.document_line.agg(F.coalesce(F.max("line_id"), F.lit(0))).scalar()
    heads = global_row_number(received, ["delivery_id"], "_rank").withColumn("receipt_id", last_receipt + F.col("_rank")).drop("_rank").checkpoint(eager=True)
    rows = global_row_number(decided.filter("accepted"), ["seq"], "_rank").join(heads.select("delivery_id", "receipt_id"), "delivery_id")
    added = {
        "goods_receipt": as_rows(t, "goods_receipt", heads, receipt_date=ts_literal(as_of), status=F.lit("DRAFT")),
        "document_line": as_rows(
            t, "document_line", rows, line_id=last_line + F.col("_rank"), doc_type=F.lit("RECEIPT"), doc_id=F.col("receipt_id"), quantity=F.col("qty")
        ),
    }
    write_tables(t.spark, store, {}, added)
    return decided


def prepare_goods_receipts(t: Tables, store: str, as_of: str = AS_OF) -> DataFrame:
    """Create a draft receipt, in its branch's default warehouse, for every purchase order still awaiting goods.

    It has a line for each order line with a quantity neither received nor on a
    draft receipt. Returns the new lines; a second run finds nothing to do.
    """
    open_lines = documents.awaited_lines(t.purchase_order, stored.purchase_order_items(t), t.goods_receipt, stored.receipt_items(t), quality.default_warehouse(t))
    open_lines = open_lines.checkpoint(eager=True)
    last_receipt = t.goods_receipt.agg(F.coalesce(F.max("receipt_id"), F.lit(0))).scalar()
    last_line = t.document_line.agg(F.coalesce(F.max("line_id"), F.lit(0))).scalar()
    heads = global_row_number(open_lines.select("purchase_order_id", "warehouse_id").distinct(), ["purchase_order_id"], "_rank")
    heads = heads.withColumn("receipt_id", last_receipt + F.col("_rank")).drop("_rank").checkpoint(eager=True)
    lines = global_row_number(open_lines, ["purchase_order_item_id"], "_rank").join(heads.select("purchase_order_id", "receipt_id"), "purchase_order_id")
    added = {
        "goods_receipt": as_rows(t, "goods_receipt", heads, receipt_date=ts_literal(as_of), status=F.lit("DRAFT")),
        "document_line": as_rows(t, "document_line", lines, line_id=last_line + F.col("_rank"), doc_type=F.lit("RECEIPT"), doc_id=F.col("receipt_id")),
    }
    write_tables(t.spark, store, {}, added)
    return conform(open_lines, "purchase_order_item_id bigint, purchase_order_id bigint, warehouse_id int, product_id bigint, quantity decimal(18,3)")
