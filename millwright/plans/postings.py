"""Posting runs: decide a batch of requests, then write every table it changes.

Each run computes its decisions and all table changes from one version of the
inputs, writes the changed tables to a store and publishes them as one step,
so a reader sees either none or all of a run's changes. The decisions are
returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import QTY_T, conform, ts_literal, zero_if_null
from millwright.operators import ledger, numbering, posting
from millwright.sources.store import write_tables
from millwright.sources.tables import Tables

AS_OF = "2025-01-01 00:00:00"


def _with_ids(rows: DataFrame, existing: DataFrame, id_col: str, order_cols: list[str]) -> DataFrame:
    last = existing.agg(F.max(id_col)).first()[0] or 0
    return ledger.assign_ids(rows, id_col, last, order_cols)


def run_consumption(t: Tables, requests: DataFrame, out_root: str, as_of: str = AS_OF) -> DataFrame:
    """Post consumption requests: consumption rows, outbound movements and new balances."""
    decisions = posting.consumption_decisions(t, requests).checkpoint(eager=True)
    effects = posting.consumption_effects(decisions, as_of)
    consumption = effects.select(F.col("seq").alias("consumption_id"), F.col("order_id").alias("production_order_id"), "warehouse_id", "product_id", F.col("qty").cast(QTY_T).alias("quantity"), F.col("doc_date").alias("consumed_at"))
    moves = ledger.derive_movements(consumption=effects.select("warehouse_id", "product_id", "qty", "doc_date", F.col("seq").alias("ref_id")), created_at=as_of)
    moves = _with_ids(moves.drop("movement_id"), t.stock_movement, "movement_id", ["ref_id"]).select(*[c.split()[0] for c in ledger.MOVEMENT_COLUMNS.split(", ")])
    write_tables(
        t.spark, out_root,
        {"inventory_balance": ledger.apply_movements(t.inventory_balance, moves, as_of)},
        {"production_consumption": consumption, "stock_movement": moves},
    )
    return conform(decisions, posting.DECISION_COLUMNS)


def run_output(t: Tables, requests: DataFrame, out_root: str, as_of: str = AS_OF) -> DataFrame:
    """Post output requests: output rows, inbound movements, raised produced quantities, new balances."""
    decisions = posting.output_decisions(t, requests).checkpoint(eager=True)
    accepted = decisions.filter("accepted")
    output = accepted.select(F.col("seq").alias("output_id"), F.col("order_id").alias("production_order_id"), F.col("qty").cast(QTY_T).alias("quantity"), ts_literal(as_of).alias("produced_at"))
    moves = ledger.derive_movements(
        output=accepted.select(F.col("target_warehouse_id").alias("warehouse_id"), "product_id", "qty", ts_literal(as_of).alias("doc_date"), F.col("seq").alias("ref_id")),
        created_at=as_of,
    )
    moves = _with_ids(moves.drop("movement_id"), t.stock_movement, "movement_id", ["ref_id"]).select(*[c.split()[0] for c in ledger.MOVEMENT_COLUMNS.split(", ")])
    write_tables(
        t.spark, out_root,
        {
            "production_order": posting.raised_production(t.production_order, decisions),
            "inventory_balance": ledger.apply_movements(t.inventory_balance, moves, as_of),
        },
        {"production_output": output, "stock_movement": moves},
    )
    return conform(decisions, posting.DECISION_COLUMNS)


def run_cancel(t: Tables, requests: DataFrame, out_root: str, as_of: str = AS_OF) -> DataFrame:
    """Cancel production orders and write the new production order version."""
    decided = posting.cancel_production_orders(t, requests).checkpoint(eager=True)
    changed = decided.filter("accepted").select("production_order_id", F.col("new_status").alias("_new"))
    orders = t.production_order.join(changed, "production_order_id", "left").withColumns(
        {"status": F.coalesce("_new", "status"), "updated_at": F.when(F.col("_new").isNotNull(), ts_literal(as_of)).otherwise(F.col("updated_at"))}
    ).drop("_new")
    write_tables(t.spark, out_root, {"production_order": orders})
    return decided


def run_transitions(t: Tables, requests: DataFrame, out_root: str, as_of: str = AS_OF) -> DataFrame:
    """Apply status transitions; started orders get a start date and completed ones an end date."""
    decided = posting.transition_orders(t, requests).checkpoint(eager=True)
    ok = decided.filter("accepted")
    stamp = ts_literal(as_of)

    def apply(df: DataFrame, doc_type: str, id_col: str, dated: bool) -> DataFrame:
        ch = ok.filter(F.col("doc_type") == doc_type).select(F.col("doc_id").alias(id_col), "action", F.col("new_status").alias("_new"))
        out = df.join(ch, id_col, "left").withColumn("status", F.coalesce("_new", "status"))
        out = out.withColumn("updated_at", F.when(F.col("_new").isNotNull(), stamp).otherwise(F.col("updated_at")))
        if dated:
            out = out.withColumn("start_date", F.when(F.col("action") == "start", stamp).otherwise(F.col("start_date")))
            out = out.withColumn("end_date", F.when(F.col("action") == "complete", stamp).otherwise(F.col("end_date")))
        return out.drop("_new", "action")

    write_tables(t.spark, out_root, {
        "sales_order": apply(t.sales_order, "SO", "sales_order_id", False),
        "purchase_order": apply(t.purchase_order, "PO", "purchase_order_id", False),
        "production_order": apply(t.production_order, "PRO", "production_order_id", True),
    })
    return decided


def run_reservations(t: Tables, requests: DataFrame, out_root: str, as_of: str = AS_OF) -> DataFrame:
    """Reserve stock: raised reserved quantities, reserved warehouse and time on accepted orders, rejects."""
    decided = posting.reserve_sales_orders(t, requests).checkpoint(eager=True)
    ok = decided.filter("accepted")
    raise_by = posting.open_quantities(t, ok).join(ok, "sales_order_id").groupBy("warehouse_id", "product_id").agg(F.sum("open_qty").alias("_add"))
    balances = ledger.unique_balances(t.inventory_balance).join(raise_by, ["warehouse_id", "product_id"], "full_outer").select(
        "warehouse_id", "product_id",
        F.when(F.col("updated_at").isNull() & F.col("_add").isNotNull(), F.lit(0).cast(QTY_T)).otherwise(F.col("on_hand_qty")).alias("on_hand_qty"),
        (zero_if_null("reserved_qty", QTY_T) + zero_if_null("_add", QTY_T)).alias("reserved_qty"),
        F.when(F.col("_add").isNotNull(), ts_literal(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    marked = ok.select("sales_order_id", F.col("warehouse_id").alias("_wh"))
    orders = t.sales_order.join(marked, "sales_order_id", "left").withColumns(
        {
            "reserved_warehouse_id": F.coalesce("_wh", "reserved_warehouse_id"),
            "reserved_at": F.when(F.col("_wh").isNotNull(), ts_literal(as_of)).otherwise(F.col("reserved_at")),
        }
    ).drop("_wh")
    rejected = decided.filter(~F.col("accepted")).withColumn("reason", F.lit("insufficient_stock"))
    write_tables(t.spark, out_root, {"inventory_balance": conform(balances, ledger.BALANCE_COLUMNS), "sales_order": orders}, {"rejected_reservations": rejected})
    return decided


def run_unreservations(t: Tables, requests: DataFrame, out_root: str, as_of: str = AS_OF) -> DataFrame:
    """Release reservations: lowered reserved quantities; accepted orders lose their reserved warehouse and time."""
    released = posting.unreserve_sales_orders(t, requests).checkpoint(eager=True)
    balances = ledger.unique_balances(t.inventory_balance).join(
        released.select("warehouse_id", "product_id", "reserved_after"), ["warehouse_id", "product_id"], "left"
    ).withColumns(
        {
            "reserved_qty": F.coalesce("reserved_after", "reserved_qty"),
            "updated_at": F.when(F.col("reserved_after").isNotNull(), ts_literal(as_of)).otherwise(F.col("updated_at")),
        }
    ).drop("reserved_after")
    accepted = requests.join(t.sales_order.filter(F.col("status").isin("APPROVED", "RESERVED")), "sales_order_id", "left_semi").select("sales_order_id").withColumn("_clear", F.lit(True))
    orders = t.sales_order.join(accepted, "sales_order_id", "left").withColumns(
        {
            "reserved_warehouse_id": F.when(F.col("_clear"), F.lit(None).cast("int")).otherwise(F.col("reserved_warehouse_id")),
            "reserved_at": F.when(F.col("_clear"), F.lit(None).cast("timestamp_ntz")).otherwise(F.col("reserved_at")),
        }
    ).drop("_clear")
    write_tables(t.spark, out_root, {"inventory_balance": conform(balances, ledger.BALANCE_COLUMNS), "sales_order": orders})
    return released


def run_roll_up(t: Tables, out_root: str, as_of: str = AS_OF) -> DataFrame:
    """Roll shipped quantities up to order statuses and write the new sales order version."""
    rolled = posting.roll_up_fulfilment(t).checkpoint(eager=True)
    orders = t.sales_order.join(rolled.select("sales_order_id", F.col("new_status").alias("_new")), "sales_order_id", "left").withColumns(
        {"status": F.coalesce("_new", "status"), "updated_at": F.when(F.col("_new").isNotNull(), ts_literal(as_of)).otherwise(F.col("updated_at"))}
    ).drop("_new")
    write_tables(t.spark, out_root, {"sales_order": orders})
    return rolled


def run_recalc_totals(t: Tables, out_root: str) -> DataFrame:
    """Recompute order totals and write a sales order version carrying them."""
    compared = posting.recalc_order_totals(t.sales_order, t.sales_order_item).checkpoint(eager=True)
    orders = t.sales_order.join(compared.select("sales_order_id", "computed_total"), "sales_order_id", "left").withColumn(
        "total_amount", F.coalesce("computed_total", "total_amount")
    ).drop("computed_total")
    write_tables(t.spark, out_root, {"sales_order": orders})
    return compared


def run_backfill_numbers(t: Tables, out_root: str) -> DataFrame:
    """Number every document and write the numbers back to each document table."""
    numbers = numbering.backfill_document_numbers(t).checkpoint(eager=True)

    def renumber(df: DataFrame, doc_type: str, id_col: str, number_col: str) -> DataFrame:
        n = numbers.filter(F.col("doc_type") == doc_type).select(F.col("doc_id").alias(id_col), F.col("doc_number").alias("_n"))
        return df.join(n, id_col, "left").withColumn(number_col, F.coalesce("_n", number_col)).drop("_n")

    write_tables(t.spark, out_root, {
        "sales_order": renumber(t.sales_order, "SO", "sales_order_id", "order_number"),
        "purchase_order": renumber(t.purchase_order, "PO", "purchase_order_id", "order_number"),
        "production_order": renumber(t.production_order, "PRO", "production_order_id", "order_number"),
        "goods_receipt": renumber(t.goods_receipt, "GR", "receipt_id", "receipt_number"),
    })
    return numbers


def run_rebuild_sequences(t: Tables, out_root: str) -> DataFrame:
    """Rebuild the counter table from the documents and replace the stored one."""
    counters = numbering.rebuild_number_sequences(t).checkpoint(eager=True)
    write_tables(t.spark, out_root, {"doc_number_sequence": counters})
    return counters


def run_assign_numbers(t: Tables, new_docs: DataFrame, counters: DataFrame, out_root: str) -> DataFrame:
    """Number arriving documents from the counters and upsert the counter table."""
    numbered, upserted = numbering.assign_numbers(new_docs, counters)
    numbered = numbered.checkpoint(eager=True)
    write_tables(t.spark, out_root, {"doc_number_sequence": upserted}, {"assigned_numbers": numbered})
    return numbered


def run_append(t: Tables, table: str, added: DataFrame, out_root: str) -> DataFrame:
    """Add rows to a table; returns them."""
    added = added.checkpoint(eager=True)
    write_tables(t.spark, out_root, {}, {table: added.select(*t[table].columns)})
    return added
