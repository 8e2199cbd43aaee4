"""Document posting as batch operators over tables of requests.

Each operator takes the current tables and a request DataFrame with a unique
``seq`` and returns one decision per request: accepted, or rejected with the
first failed check as the reason (checks run in a fixed order). Results equal
applying the requests one by one in ``seq`` order: checks that do not depend
on earlier requests are plain column expressions, and those that compete for a
limit (stock, planned quantity, availability) go through ``admit_in_order``.
Operators also return the rows to append (consumption, output, movements) and
the new versions of the tables they change, computed from one input version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import MONEY_T, QTY_T, conform, line_total, ts_literal, zero_if_null
from millwright.operators.admission import admit_in_order
from millwright.sources.tables import Tables

DECISION_COLUMNS = "seq bigint, accepted boolean, reason string"


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when all pass (a null test counts as passing)."""
    out = None
    for failed, reason in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out if out is not None else F.lit(None).cast("string"))
    return out


def _decide(pre: DataFrame, admitted: DataFrame | None, limit_reason: str) -> DataFrame:
    """Combine pre-check reasons with the admission result of requests that passed them."""
    out = pre
    if admitted is not None:
        out = out.join(admitted.withColumnRenamed("accepted", "_admitted"), "seq", "left")
        out = out.withColumn(
            "reason", F.when(F.col("reason").isNull() & ~F.col("_admitted"), F.lit(limit_reason)).otherwise(F.col("reason"))
        )
    return out.withColumn("accepted", F.col("reason").isNull())


# Production consumption ---------------------------------------------------------------


def consumption_decisions(t: Tables, requests: DataFrame) -> DataFrame:
    """Decide component consumption requests (seq, order_id, component_id, qty).

    Checks in order: qty_not_positive, order_not_found, order_not_in_progress,
    component_inactive, insufficient_stock. Stock is the component's on hand in
    the order's source warehouse (null or missing as 0), used up by accepted
    requests in seq order. Returns seq, accepted, reason and the request's
    warehouse, component and qty.
    """
    orders = t.production_order.select(
        F.col("production_order_id").alias("order_id"), F.col("status").alias("_status"),
        F.col("source_warehouse_id").alias("warehouse_id"), F.lit(True).alias("_order"),
    ).dropDuplicates(["order_id"])
    products = t.product.select(F.col("product_id").alias("component_id"), F.col("is_active").alias("_active")).dropDuplicates(["component_id"])
    pre = requests.join(orders, "order_id", "left").join(products, "component_id", "left")
    pre = pre.withColumn(
        "reason",
        first_failure(
            [
                (F.col("qty").isNull() | (F.col("qty") <= 0), "qty_not_positive"),
                (F.col("_order").isNull(), "order_not_found"),
                (F.coalesce(F.col("_status") != "IN_PROGRESS", F.lit(True)), "order_not_in_progress"),
                (~F.coalesce(F.col("_active"), F.lit(False)), "component_inactive"),
            ]
        ),
    ).checkpoint(eager=True)
    needs = pre.filter(F.col("reason").isNull()).select(
        "seq", "warehouse_id", F.col("component_id").alias("product_id"), F.col("qty").alias("need")
    )
    capacity = t.inventory_balance.dropDuplicates(["warehouse_id", "product_id"]).select(
        "warehouse_id", "product_id", zero_if_null("on_hand_qty", QTY_T).alias("capacity")
    )
    admitted = admit_in_order(needs, capacity, ["warehouse_id", "product_id"])
    return _decide(pre, admitted, "insufficient_stock").select("seq", "accepted", "reason", "order_id", "warehouse_id", "component_id", "qty")


def post_production_consumption(t: Tables, requests: DataFrame) -> DataFrame:
    """Decisions (seq, accepted, reason) for consumption requests."""
    return conform(consumption_decisions(t, requests), DECISION_COLUMNS)


def consumption_effects(decisions: DataFrame, as_of: str, date_col: str | None = None) -> DataFrame:
    """Consumption rows of accepted requests, ready to append and to turn into outbound movements."""
    date = F.col(date_col) if date_col else ts_literal(as_of)
    return decisions.filter("accepted").select(
        "seq", "order_id", "warehouse_id", F.col("component_id").alias("product_id"), "qty", date.alias("doc_date")
    )


# Production output ---------------------------------------------------------------------


def output_decisions(t: Tables, requests: DataFrame) -> DataFrame:
    """Decide output requests (seq, order_id, qty): qty_not_positive, order_not_found,
    order_not_in_progress, exceeds_planned (produced grows with accepted earlier requests)."""
    orders = t.production_order.select(
        F.col("production_order_id").alias("order_id"), F.col("status").alias("_status"),
        "planned_qty", "produced_qty", "target_warehouse_id", "product_id", F.lit(True).alias("_order"),
    ).dropDuplicates(["order_id"])
    pre = requests.join(orders, "order_id", "left").withColumn(
        "reason",
        first_failure(
            [
                (F.col("qty").isNull() | (F.col("qty") <= 0), "qty_not_positive"),
                (F.col("_order").isNull(), "order_not_found"),
                (F.coalesce(F.col("_status") != "IN_PROGRESS", F.lit(True)), "order_not_in_progress"),
            ]
        ),
    ).checkpoint(eager=True)
    needs = pre.filter(F.col("reason").isNull()).select("seq", "order_id", F.col("qty").alias("need"))
    capacity = orders.select("order_id", (F.col("planned_qty") - F.col("produced_qty")).alias("capacity"))
    admitted = admit_in_order(needs, capacity, ["order_id"])
    return _decide(pre, admitted, "exceeds_planned").select(
        "seq", "accepted", "reason", "order_id", "qty", "target_warehouse_id", "product_id"
    )


def post_production_output(t: Tables, requests: DataFrame) -> DataFrame:
    """Decisions (seq, accepted, reason) for output requests."""
    return conform(output_decisions(t, requests), DECISION_COLUMNS)


def raised_production(orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """Production orders with produced quantity raised by accepted output; status unchanged."""
    added = decisions.filter("accepted").groupBy("order_id").agg(F.sum("qty").alias("_added"))
    out = orders.join(added.withColumnRenamed("order_id", "production_order_id"), "production_order_id", "left")
    return out.withColumn("produced_qty", (F.col("produced_qty") + zero_if_null("_added", QTY_T)).cast(QTY_T)).drop("_added")


# Cancelling production orders --------------------------------------------------------------


def cancel_production_orders(t: Tables, requests: DataFrame) -> DataFrame:
    """Cancel production orders (requests: production_order_id) unless cancelled, completed,
    or in progress with consumption or output posted against them."""
    posted = (
        t.stock_movement.filter(
            F.col("movement_type").isin("PRODUCTION_CONSUMPTION", "PRODUCTION_OUTPUT") & (F.col("ref_type") == "ProductionOrder")
        )
        .select(F.col("ref_id").alias("production_order_id"))
        .distinct()
        .withColumn("_posted", F.lit(True))
    )
    orders = t.production_order.select("production_order_id", "status").dropDuplicates(["production_order_id"])
    df = requests.select("production_order_id").join(orders, "production_order_id", "left").join(posted, "production_order_id", "left")
    df = df.withColumn(
        "reason",
        first_failure(
            [
                (F.col("status") == "CANCELLED", "already_cancelled"),
                (F.col("status") == "COMPLETED", "completed"),
                ((F.col("status") == "IN_PROGRESS") & F.coalesce(F.col("_posted"), F.lit(False)), "has_postings"),
            ]
        ),
    )
    df = df.withColumn("accepted", F.col("reason").isNull()).withColumn(
        "new_status", F.when(F.col("accepted"), F.lit("CANCELLED")).otherwise(F.col("status"))
    )
    return conform(df, "production_order_id bigint, accepted boolean, reason string, new_status string")


# Order status machine --------------------------------------------------------------------------

# Allowed transitions: action -> (document types, source status, target status).
TRANSITIONS: dict[str, tuple[tuple[str, ...], str, str]] = {
    "approve": (("SO", "PO"), "DRAFT", "APPROVED"),
    "release": (("PRO",), "DRAFT", "RELEASED"),
    "start": (("PRO",), "RELEASED", "IN_PROGRESS"),
    "complete": (("PRO",), "IN_PROGRESS", "COMPLETED"),
    "cancel": (("SO", "PO", "PRO"), "DRAFT", "CANCELLED"),
}


def _transition_table(spark) -> DataFrame:
    rows = [(doc, action, src, dst) for action, (docs, src, dst) in TRANSITIONS.items() for doc in docs]
    return F.broadcast(spark.createDataFrame(rows, "doc_type string, action string, source_status string, target_status string"))


def order_headers(t: Tables) -> DataFrame:
    """Status and quantities of every order as (doc_type, doc_id, status, planned_qty, produced_qty)."""
    none = F.lit(None).cast(QTY_T)
    so = t.sales_order.select(F.lit("SO").alias("doc_type"), F.col("sales_order_id").alias("doc_id"), "status", none.alias("planned_qty"), none.alias("produced_qty"))
    po = t.purchase_order.select(F.lit("PO").alias("doc_type"), F.col("purchase_order_id").alias("doc_id"), "status", none.alias("planned_qty"), none.alias("produced_qty"))
    pro = t.production_order.select(F.lit("PRO").alias("doc_type"), F.col("production_order_id").alias("doc_id"), "status", "planned_qty", "produced_qty")
    return so.unionByName(po).unionByName(pro)


def transition_orders(t: Tables, requests: DataFrame, allow_partial: bool = False) -> DataFrame:
    """Apply status transitions (requests: doc_type, doc_id, action) by the status machine.

    A request whose stored status is not the action's source is rejected with
    'invalid_status'; completing short of the planned quantity with
    'output_short' unless ``allow_partial``.
    """
    spark = requests.sparkSession
    heads = order_headers(t).dropDuplicates(["doc_type", "doc_id"])
    df = requests.select("doc_type", "doc_id", "action").join(heads, ["doc_type", "doc_id"], "left").join(
        _transition_table(spark), ["doc_type", "action"], "left"
    )
    short = (F.col("action") == "complete") & (F.coalesce(F.col("produced_qty") < F.col("planned_qty"), F.lit(False)))
    if allow_partial:
        short = F.lit(False)
    df = df.withColumn(
        "reason",
        first_failure(
            [
                (F.col("target_status").isNull() | ~F.coalesce(F.col("status") == F.col("source_status"), F.lit(False)), "invalid_status"),
                (short, "output_short"),
            ]
        ),
    )
    df = df.withColumn("accepted", F.col("reason").isNull()).withColumn(
        "new_status", F.when(F.col("accepted"), F.col("target_status")).otherwise(F.col("status"))
    )
    return conform(df, "doc_type string, doc_id bigint, action string, accepted boolean, reason string, new_status string")


# Sales order totals and fulfilment ---------------------------------------------------------------


def recalc_order_totals(orders: DataFrame, items: DataFrame, id_col: str = "sales_order_id") -> DataFrame:
    """Stored against recomputed totals: sum of each line's quantity x price rounded to 4 places.

    A line with a null factor counts 0 and an order without lines totals 0;
    lines of unknown orders are ignored.
    """
    computed = items.groupBy(id_col).agg(F.sum(zero_if_null(line_total(), MONEY_T)).alias("_computed"))
    out = orders.select(id_col, F.col("total_amount").alias("stored_total")).join(computed, id_col, "left")
    out = out.withColumn("computed_total", zero_if_null("_computed", MONEY_T)).withColumn(
        "differs", F.coalesce(F.col("stored_total") != F.col("computed_total"), F.lit(True))
    )
    return conform(out, f"{id_col} bigint, stored_total decimal(18,4), computed_total decimal(18,4), differs boolean")


def roll_up_fulfilment(t: Tables) -> DataFrame:
    """SHIPPED or PARTIALLY_SHIPPED for every order with a shipped line, from its lines."""
    lines = t.sales_order_item.select(
        "sales_order_id",
        zero_if_null("shipped_qty", QTY_T).alias("shipped"),
        zero_if_null("quantity", QTY_T).alias("qty"),
    )
    per = lines.groupBy("sales_order_id").agg(
        F.bool_or(F.col("shipped") > 0).alias("touched"), F.bool_or(F.col("shipped") < F.col("qty")).alias("open")
    )
    out = (
        per.filter("touched")
        .join(t.sales_order.select("sales_order_id", F.col("status").alias("old_status")), "sales_order_id")
        .withColumn("new_status", F.when(F.col("open"), F.lit("PARTIALLY_SHIPPED")).otherwise(F.lit("SHIPPED")))
    )
    return conform(out, "sales_order_id bigint, old_status string, new_status string")


# Reservations -------------------------------------------------------------------------------------


def open_quantities(t: Tables, order_ids: DataFrame) -> DataFrame:
    """Open quantity per (order, product): sum of quantity - shipped (nulls as 0), kept where positive."""
    items = t.sales_order_item.join(order_ids.select("sales_order_id"), "sales_order_id", "left_semi")
    return (
        items.groupBy("sales_order_id", "product_id")
        .agg(F.sum(zero_if_null("quantity", QTY_T) - zero_if_null("shipped_qty", QTY_T)).alias("open_qty"))
        .filter(F.col("open_qty") > 0)
    )


def reserve_sales_orders(t: Tables, requests: DataFrame) -> DataFrame:
    """Reserve stock for orders (requests: sales_order_id, warehouse_id, seq) in seq order.

    An order is accepted when every product's open quantity is available
    (on hand - reserved, nulls and missing rows as 0) in its warehouse after
    earlier accepted reservations; an order with nothing open is accepted.
    """
    req = requests.select("seq", "sales_order_id", "warehouse_id").checkpoint(eager=True)
    needs = open_quantities(t, req).join(req, "sales_order_id").select("seq", "warehouse_id", "product_id", F.col("open_qty").alias("need"))
    capacity = t.inventory_balance.dropDuplicates(["warehouse_id", "product_id"]).select(
        "warehouse_id", "product_id", (zero_if_null("on_hand_qty", QTY_T) - zero_if_null("reserved_qty", QTY_T)).alias("capacity")
    )
    admitted = admit_in_order(needs, capacity, ["warehouse_id", "product_id"])
    out = req.join(admitted, "seq", "left").withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(True)))
    return conform(out, "sales_order_id bigint, warehouse_id int, accepted boolean")


def unreserve_sales_orders(t: Tables, requests: DataFrame) -> DataFrame:
    """Release reservations of orders (requests: sales_order_id) that are APPROVED or RESERVED.

    Per existing balance row of the reserved warehouse, reserved falls by the
    released open quantity, floored at 0 (a null reserved counts as 0).
    """
    orders = (
        t.sales_order.join(requests.select("sales_order_id"), "sales_order_id", "left_semi")
        .filter(F.col("reserved_warehouse_id").isNotNull() & F.col("status").isin("APPROVED", "RESERVED"))
        .select("sales_order_id", F.col("reserved_warehouse_id").alias("warehouse_id"))
    )
    release = (
        open_quantities(t, orders)
        .join(orders, "sales_order_id")
        .groupBy("warehouse_id", "product_id")
        .agg(F.sum("open_qty").alias("_release"))
    )
    bal = t.inventory_balance.dropDuplicates(["warehouse_id", "product_id"]).select("warehouse_id", "product_id", F.col("reserved_qty").alias("reserved_before"))
    out = bal.join(release, ["warehouse_id", "product_id"]).withColumn(
        "reserved_after", F.greatest(F.lit(0).cast(QTY_T), zero_if_null("reserved_before", QTY_T) - F.col("_release"))
    )
    return conform(out, "warehouse_id int, product_id bigint, reserved_before decimal(18,3), reserved_after decimal(18,3)")
