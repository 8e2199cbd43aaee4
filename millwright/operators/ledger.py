"""Stock ledger: netting a batch of movements into balances, checks and reconciliation.

The ledger is append-only and large; one product or one warehouse may hold a
big share of it. Every operator here first removes repeated copies of a
movement (a shuffle on ``movement_id``, which spreads evenly whatever the
product) and then aggregates per (warehouse, product) with partial
aggregation, so a hot key is summed inside each task before anything is
shuffled on it. Balances are one row per key and are joined to the netted
batch, never to raw movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import QTY_T, conform, ts_literal, zero_if_null
from millwright.operators.admission import admit_in_order
from millwright.operators.views import distinct_movements, warehouses
from millwright.sources.tables import Tables

KEY = ["warehouse_id", "product_id"]
BALANCE_COLUMNS = "warehouse_id int, product_id bigint, on_hand_qty decimal(18,3), reserved_qty decimal(18,3), updated_at timestamp_ntz"


def unique_balances(balance: DataFrame) -> DataFrame:
    """Balances with each (warehouse, product) key once; repeated keys are copies."""
    return balance.dropDuplicates(KEY)


def net_movements(movements: DataFrame) -> DataFrame:
    """Net quantity per (warehouse, product) of a batch: sum of in - out, nulls as 0, each movement once."""
    return (
        movements.dropDuplicates(["movement_id"])
        .groupBy(*KEY)
        .agg(F.sum(zero_if_null("qty_in", QTY_T) - zero_if_null("qty_out", QTY_T)).alias("delta"))
    )


def negative_stock_violations(balance: DataFrame, movements: DataFrame) -> DataFrame:
    """Keys the batch would drive below zero (missing balance or null on hand counts as 0)."""
    delta = net_movements(movements)
    bal = unique_balances(balance).select(*KEY, "on_hand_qty")
    out = (
        delta.join(bal, KEY, "left")
        .withColumn("on_hand_qty", zero_if_null("on_hand_qty", QTY_T))
        .withColumn("resulting_qty", F.col("on_hand_qty") + F.col("delta"))
        .filter(F.col("resulting_qty") < 0)
    )
    return conform(
        out,
        "warehouse_id int, product_id bigint, on_hand_qty decimal(18,3), delta decimal(18,3), resulting_qty decimal(18,3)",
    )


def apply_movements(balance: DataFrame, movements: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Balances after adding the netted batch: an upsert on (warehouse, product).

    Touched keys get the new on hand and the ``as_of`` stamp; keys new to the
    balance open with reserved 0; untouched rows pass through unchanged. This
    does not check for negative results; ``post_stock_batch`` does that first.
    """
    delta = net_movements(movements)
    bal = unique_balances(balance).withColumn("_stored", F.lit(True))
    joined = bal.join(delta, KEY, "full_outer")
    touched = F.col("delta").isNotNull()
    out = joined.select(
        *KEY,
        F.when(touched, zero_if_null("on_hand_qty", QTY_T) + F.col("delta")).otherwise(F.col("on_hand_qty")).alias("on_hand_qty"),
        F.when(F.col("_stored").isNull(), F.lit(0).cast(QTY_T)).otherwise(F.col("reserved_qty")).alias("reserved_qty"),
        F.when(touched, ts_literal(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return conform(out, BALANCE_COLUMNS)


def apply_in_order(balance: DataFrame, movements: DataFrame) -> DataFrame:
    """Decide movements one at a time by ``movement_id``: none may leave a balance below zero.

    ``balance`` has one row per key with ``on_hand_qty``, a missing key holds
    nothing; ``movements`` has different ids, the key and ``delta``. A rejected
    movement changes nothing. Returns the movements with ``accepted``.

    Stock that comes in is known beforehand, so only what goes out has to be
    admitted in order. A balance that is negative at first is the exception: it
    takes nothing before the first movement that alone lifts it to zero or more.
    """
    start = movements.join(balance.select(*KEY, "on_hand_qty"), KEY, "left").withColumn("_start", zero_if_null("on_hand_qty", QTY_T))
    lifted = F.col("_start") + F.col("delta") >= 0
    lifts = start.filter(F.col("_start") < 0).groupBy(*KEY).agg(F.min(F.when(lifted, F.struct("movement_id", (F.col("_start") + F.col("delta")).alias("then")))).alias("_lift"))
    below = lifts.withColumn("_below", F.lit(True))
    moves = movements.join(below, KEY, "left").select(
        "movement_id", *KEY, "delta", F.col("_lift.then").alias("_then"),
        # whether a movement meets a negative balance, and what becomes of it there
        F.when(F.col("_below") & F.col("_lift").isNull(), F.lit(False))
        .when(F.col("movement_id") < F.col("_lift.movement_id"), F.lit(False))
        .when(F.col("movement_id") == F.col("_lift.movement_id"), F.lit(True))
        .alias("_settled"),
    ).checkpoint(eager=True)
    free = moves.filter("_settled IS NULL")
    needs = free.filter("delta < 0").select(F.col("movement_id").alias("seq"), *KEY, (-F.col("delta")).alias("need"))
    supply = free.filter("delta > 0").select(F.col("movement_id").alias("seq"), *KEY, F.col("delta").alias("quantity"))
    capacity = balance.select(*KEY, zero_if_null("on_hand_qty", QTY_T).alias("_stored")).join(lifts, KEY, "left")
    capacity = capacity.select(*KEY, F.coalesce("_lift.then", "_stored").alias("capacity"))
    admitted = admit_in_order(needs, capacity, KEY, supply=supply).withColumnRenamed("seq", "movement_id")
    return moves.join(admitted, "movement_id", "left").select("movement_id", *KEY, "delta", F.coalesce("_settled", "accepted", F.lit(True)).alias("accepted"))


def ledger_totals(t: Tables) -> DataFrame:
    """Total in, out and net per product and warehouse, each movement once."""
    out = (
        distinct_movements(t)
        .groupBy("product_id", "warehouse_id")
        .agg(
            F.sum(zero_if_null("qty_in", QTY_T)).alias("total_in"),
            F.sum(zero_if_null("qty_out", QTY_T)).alias("total_out"),
            F.count(F.lit(1)).alias("movements"),
        )
        .withColumn("net_qty", F.col("total_in") - F.col("total_out"))
    )
    return conform(
        out,
        "product_id bigint, warehouse_id int, total_in decimal(18,3), total_out decimal(18,3), net_qty decimal(18,3), movements bigint",
    )


def warehouse_totals(t: Tables) -> DataFrame:
    """Per warehouse with balances: row count and summed on hand, reserved and available."""
    out = (
        t.inventory_balance.groupBy("warehouse_id")
        .agg(
            F.count(F.lit(1)).alias("balance_rows"),
            F.sum(zero_if_null("on_hand_qty", QTY_T)).alias("on_hand"),
            F.sum(zero_if_null("reserved_qty", QTY_T)).alias("reserved"),
        )
        .withColumn("available", F.col("on_hand") - F.col("reserved"))
        .join(warehouses(t).select("warehouse_id", "warehouse_name"), "warehouse_id", "left")
    )
    return conform(
        out,
        "warehouse_id int, warehouse_name string, balance_rows bigint, on_hand decimal(18,3), reserved decimal(18,3), available decimal(18,3)",
    )


def reconcile_inventory(t: Tables) -> DataFrame:
    """Stored on hand against the ledger's net per key, with the drift between them."""
    bal = unique_balances(t.inventory_balance).select(*KEY, F.col("on_hand_qty").alias("stored_on_hand"), F.lit(True).alias("in_balance"))
    net = net_movements(t.stock_movement).select(*KEY, F.col("delta").alias("ledger_net"), F.lit(True).alias("in_ledger"))
    out = (
        bal.join(net, KEY, "full_outer")
        .withColumn("difference", zero_if_null("stored_on_hand", QTY_T) - zero_if_null("ledger_net", QTY_T))
        .withColumn("in_balance", F.coalesce("in_balance", F.lit(False)))
        .withColumn("in_ledger", F.coalesce("in_ledger", F.lit(False)))
    )
    return conform(
        out,
        "warehouse_id int, product_id bigint, stored_on_hand decimal(18,3), ledger_net decimal(18,3), "
        "difference decimal(18,3), in_balance boolean, in_ledger boolean",
    )


MOVEMENT_COLUMNS = (
    "movement_id bigint, warehouse_id int, product_id bigint, movement_type string, qty_in decimal(18,3), "
    "qty_out decimal(18,3), movement_date timestamp_ntz, ref_type string, ref_id bigint, note string, created_at timestamp_ntz"
)


def derive_movements(
    receipt_lines: DataFrame | None = None,
    shipment_lines: DataFrame | None = None,
    consumption: DataFrame | None = None,
    output: DataFrame | None = None,
    components: DataFrame | None = None,
    created_at: str = "2025-01-01 00:00:00",
) -> DataFrame:
    """Ledger rows for posted documents: receipts and output in, shipments and consumption out.

    Each input is a DataFrame of posted document lines with ``warehouse_id``,
    ``product_id``, ``qty``, ``doc_date`` and ``ref_id`` (the source row);
    missing kinds are skipped. Movement ids are left null for the caller to
    assign (see ``assign_ids``). Consumption rows reference the consumption
    they come from. Output rows reference their production order, and so do
    ``components``, which are taken from stock by the bill of what was produced.
    """
    parts = []
    specs = [
        (receipt_lines, "PURCHASE_RECEIPT", "GoodsReceipt", True),
        (shipment_lines, "SALES_SHIPMENT", "Shipment", False),
        (consumption, "PRODUCTION_CONSUMPTION", "ProductionConsumption", False),
        (output, "PRODUCTION_OUTPUT", "ProductionOrder", True),
        (components, "PRODUCTION_CONSUMPTION", "ProductionOrder", False),
    ]
    for df, mtype, ref_type, inbound in specs:
        if df is None:
            continue
        qty = F.col("qty").cast(QTY_T)
        zero = F.lit(0).cast(QTY_T)
        parts.append(
            df.select(
                F.lit(None).cast("bigint").alias("movement_id"),
                F.col("warehouse_id").cast("int").alias("warehouse_id"),
                F.col("product_id").cast("bigint").alias("product_id"),
                F.lit(mtype).alias("movement_type"),
                (qty if inbound else zero).alias("qty_in"),
                (zero if inbound else qty).alias("qty_out"),
                F.col("doc_date").cast("timestamp_ntz").alias("movement_date"),
                F.lit(ref_type).alias("ref_type"),
                F.col("ref_id").cast("bigint").alias("ref_id"),
                F.lit(None).cast("string").alias("note"),
                ts_literal(created_at).alias("created_at"),
            )
        )
    if not parts:
        raise ValueError("derive_movements needs at least one kind of posted document")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, MOVEMENT_COLUMNS)


def assign_ids(df: DataFrame, id_col: str, start_after: int, order_cols: list[str]) -> DataFrame:
    """Give rows consecutive ids after ``start_after`` in ``order_cols`` order.

    Uses a global rank (a range-partitioned sort) so no single task sees all
    rows; ids are repeatable for the same input.
    """
    from millwright.functions.sequence import global_row_number

    return global_row_number(df, order_cols, "_rn").withColumn(id_col, F.col("_rn") + F.lit(start_after)).drop("_rn")


def output_rows_from_orders(production_order: DataFrame) -> DataFrame:
    """Posted output per production order: its produced quantity into the target warehouse."""
    return production_order.filter(F.col("produced_qty") > 0).select(
        F.col("target_warehouse_id").alias("warehouse_id"),
        "product_id",
        F.col("produced_qty").alias("qty"),
        F.coalesce("end_date", "start_date", "updated_at").alias("doc_date"),
        F.col("production_order_id").alias("ref_id"),
    )


def component_rows_from_orders(production_order: DataFrame, bom_item: DataFrame) -> DataFrame:
    """Components that the produced output took by its bill, out of the source warehouse."""
    orders = production_order.select("production_order_id", F.col("source_warehouse_id").alias("warehouse_id"), F.coalesce("end_date", "start_date", "updated_at").alias("doc_date"))
    taken = component_requirements(production_order, bom_item).filter("required_qty > 0").drop("product_id")
    return taken.join(orders, "production_order_id").withColumnsRenamed({"component_id": "product_id", "required_qty": "qty", "production_order_id": "ref_id"})


def component_requirements(orders: DataFrame, bom_item: DataFrame, include_scrap: bool = False) -> DataFrame:
    """One-level bill-of-materials explosion for produced output.

    For each order with produced quantity > 0 and each component of its bill:
    required = round(quantity_per x produced, 2), times (1 + scrap_rate) when
    ``include_scrap``. ``bom_item`` has bom_id, component_id, quantity_per and
    optionally scrap_rate.
    """
    per = F.col("quantity_per")
    if include_scrap:
        per = per * (F.lit(1) + F.coalesce(F.col("scrap_rate"), F.lit(0)))
    out = (
        orders.filter(F.col("produced_qty") > 0)
        .select("production_order_id", "bom_id", "product_id", "produced_qty")
        .join(bom_item, "bom_id")
        .select(
            "production_order_id",
            "bom_id",
            "product_id",
            "component_id",
            "produced_qty",
            "quantity_per",
            F.round(per * F.col("produced_qty"), 2).alias("required_qty"),
        )
    )
    return conform(
        out,
        "production_order_id bigint, bom_id bigint, product_id bigint, component_id bigint, produced_qty decimal(18,3), "
        "quantity_per decimal(18,6), required_qty decimal(18,2)",
    )


def material_shortages(t: Tables, bom_item: DataFrame) -> DataFrame:
    """Components that open production orders still need beyond the stock of their source warehouse.

    An open order needs each component of its bill for the quantity not yet
    produced, without scrap, rounded to 2 places. Reservations don't matter.
    """
    needed = (
        t.production_order.filter(F.col("status").isin("RELEASED", "IN_PROGRESS") & (F.col("planned_qty") > F.col("produced_qty")))
        .select("bom_id", F.col("source_warehouse_id").alias("warehouse_id"), (F.col("planned_qty") - F.col("produced_qty")).alias("open_qty"))
        .join(bom_item, "bom_id")
        .groupBy("warehouse_id", F.col("component_id").alias("product_id"))
        .agg(F.sum(F.round(zero_if_null("quantity_per") * F.col("open_qty"), 2)).alias("needed_qty"))
    )
    out = (
        needed.join(unique_balances(t.inventory_balance).select(*KEY, "on_hand_qty"), KEY, "left")
        .withColumn("on_hand_qty", zero_if_null("on_hand_qty", QTY_T))
        .filter(F.col("needed_qty") > F.col("on_hand_qty"))
        .withColumn("short_qty", F.col("needed_qty") - F.col("on_hand_qty"))
        .withColumnRenamed("product_id", "component_product_id")
    )
    return conform(
        out, "warehouse_id int, component_product_id bigint, needed_qty decimal(18,3), on_hand_qty decimal(18,3), short_qty decimal(18,3)"
    )
