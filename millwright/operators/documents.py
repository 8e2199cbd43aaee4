"""Creating documents and posting shipments and receipts from request tables.

Requests carry a unique ``seq`` and are decided as if applied one by one in
``seq`` order, the first failed check giving the reason. Checks that only
read stored rows are column expressions; a number may be taken by an earlier
accepted request of the same batch, and shipments compete for order lines
and stock, so those go through ``admit_in_order``. New ids continue after the
largest stored id in ``seq`` order (a range-sliced global numbering).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import MONEY_T, QTY_T, conform, line_total, ts_literal, zero_if_null
from millwright.functions.sequence import global_row_number, running_sums_in_slices, sequence_within, slice_rows
from millwright.operators.admission import admit_in_order, shortages
from millwright.operators.posting import first_failure

SHIPPABLE = ("APPROVED", "RESERVED", "PARTIALLY_SHIPPED")
SHIPMENT_COLUMNS = (
    "shipment_id bigint, shipment_number string, sales_order_id bigint, customer_id bigint, warehouse_id int, "
    "carrier_id bigint, shipment_date timestamp_ntz, status string"
)
SHIPMENT_ITEM_COLUMNS = "shipment_item_id bigint, shipment_id bigint, line_no int, sales_order_item_id bigint, product_id bigint, quantity decimal(18,3)"


def _number(column: str) -> Column:
    """Document numbers are compared and stored in upper case, without outer spaces."""
    return F.upper(F.trim(F.col(column)))


def _new_ids(accepted: DataFrame, existing_ids: DataFrame, id_col: str) -> DataFrame:
    """Ids after the largest stored one, in seq order."""
    base = existing_ids.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    ranked = global_row_number(accepted, ["seq"], "_rank")
    return ranked.withColumn(id_col, base + F.col("_rank")).drop("_rank")


def _first_use(candidates: DataFrame, key: str) -> DataFrame:
    """Lowest seq per key among requests that pass every other check."""
    return candidates.groupBy(key).agg(F.min("seq").alias("_first_seq"))


def create_orders(
    requests: DataFrame,
    existing: DataFrame,
    partners: DataFrame | None,
    roles: DataFrame | None,
    role: str | None,
    id_col: str,
    partner_col: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Create DRAFT orders from requests (seq, number, [partner], ...).

    Checks in order: number_blank; number_used (stored, or taken by an earlier
    accepted request); partner_inactive (missing or inactive); role_missing
    (no active ``role``). Returns (decisions, new order rows).
    """
    req = requests.withColumn("_number", _number("number"))
    used = existing.select(_number("order_number").alias("_number")).filter(F.col("_number").isNotNull()).distinct().withColumn("_stored", F.lit(True))
    req = req.join(used, "_number", "left")
    checks = [(F.col("_number").isNull() | (F.col("_number") == ""), "number_blank"), (F.coalesce(F.col("_stored"), F.lit(False)), "number_used")]
    later = []
    if partner_col is not None:
        active = partners.filter(F.col("is_active") == F.lit(True)).select(F.col("partner_id").alias(partner_col)).withColumn("_active", F.lit(True))
        req = req.join(active, partner_col, "left")
        later.append((F.col("_active").isNull(), "partner_inactive"))
        if role is not None:
            has_role = (
                roles.filter((F.col("role") == role) & (F.col("is_active") == F.lit(True)))
                .select(F.col("partner_id").alias(partner_col))
                .distinct()
                .withColumn("_role", F.lit(True))
            )
            req = req.join(has_role, partner_col, "left")
            later.append((F.col("_role").isNull(), "role_missing"))
    independent = first_failure(checks + later)
    req = req.withColumn("_pre", independent).checkpoint(eager=True)
    first = _first_use(req.filter(F.col("_pre").isNull()), "_number")
    req = req.join(first, "_number", "left")
    taken_earlier = F.coalesce(F.col("_first_seq") < F.col("seq"), F.lit(False))
    req = req.withColumn("reason", first_failure(checks + [(taken_earlier, "number_used")] + later)).withColumn(
        "accepted", F.col("reason").isNull()
    )
    decisions = req.select("seq", "accepted", "reason")
    accepted = req.filter("accepted").drop("_stored", "_active", "_role", "_pre", "_first_seq", "reason", "accepted")
    new_rows = _new_ids(accepted, existing.select(id_col), id_col)
    new_rows = new_rows.withColumn("order_number", F.col("_number")).withColumn("status", F.lit("DRAFT")).drop("_number", "number")
    return decisions, new_rows


def add_order_items(orders: DataFrame, items: DataFrame, products: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append lines (requests: seq, sales_order_id, product_id, qty, price) to DRAFT orders.

    Checks: qty_not_positive, order_not_found, order_not_draft,
    product_not_found. Accepted lines get the next line numbers of their order
    in seq order. Returns (decisions, new lines, recomputed totals of touched orders).
    """
    heads = orders.select("sales_order_id", F.col("status").alias("_status"), F.lit(True).alias("_order")).dropDuplicates(["sales_order_id"])
    known = products.select("product_id", F.lit(True).alias("_product")).dropDuplicates(["product_id"])
    req = requests.join(heads, "sales_order_id", "left").join(known, "product_id", "left")
    req = req.withColumn(
        "reason",
        first_failure(
            [
                (F.col("qty").isNull() | (F.col("qty") <= 0), "qty_not_positive"),
                (F.col("_order").isNull(), "order_not_found"),
                (F.coalesce(F.col("_status") != "DRAFT", F.lit(True)), "order_not_draft"),
                (F.col("_product").isNull(), "product_not_found"),
            ]
        ),
    ).withColumn("accepted", F.col("reason").isNull()).checkpoint(eager=True)
    accepted = req.filter("accepted").select("seq", "sales_order_id", "product_id", "qty", "price")
    last_line = items.groupBy("sales_order_id").agg(F.max("line_no").alias("_last"))
    numbered = sequence_within(accepted, ["sales_order_id"], ["seq"], "_n").join(last_line, "sales_order_id", "left")
    numbered = numbered.withColumn("line_no", (F.coalesce("_last", F.lit(0)) + F.col("_n")).cast("int"))
    new_lines = _new_ids(numbered, items.select("sales_order_item_id"), "sales_order_item_id").select(
        "sales_order_item_id", "sales_order_id", "line_no", "product_id",
        F.col("qty").cast(QTY_T).alias("quantity"), F.col("price").cast(MONEY_T).alias("unit_price"), F.lit(0).cast(QTY_T).alias("shipped_qty"),
    )
    touched = accepted.select("sales_order_id").distinct()
    all_lines = items.join(touched, "sales_order_id", "left_semi").unionByName(new_lines.select(*items.columns))
    totals = all_lines.groupBy("sales_order_id").agg(F.sum(zero_if_null(line_total(), MONEY_T)).cast(MONEY_T).alias("total_amount"))
    return req.select("seq", "accepted", "reason"), new_lines, totals


def create_shipments(orders: DataFrame, warehouses: DataFrame, shipments: DataFrame, requests: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Create DRAFT shipments (requests: seq, sales_order_id, warehouse_id, number, [shipment_date], [carrier_id]).

    Checks: order_not_found, order_not_shippable, warehouse_inactive,
    number_blank, number_used. The shipment takes the order's customer.
    """
    heads = orders.select("sales_order_id", "customer_id", F.col("status").alias("_status"), F.lit(True).alias("_order")).dropDuplicates(["sales_order_id"])
    active = warehouses.filter(F.col("is_active") == F.lit(True)).select("warehouse_id", F.lit(True).alias("_wh"))
    used = shipments.select(_number("shipment_number").alias("_number")).distinct().withColumn("_stored", F.lit(True))
    req = requests.withColumn("_number", _number("number")).join(heads, "sales_order_id", "left").join(active, "warehouse_id", "left").join(used, "_number", "left")
    base_checks = [
        (F.col("_order").isNull(), "order_not_found"),
        (~F.coalesce(F.col("_status").isin(*SHIPPABLE), F.lit(False)), "order_not_shippable"),
        (F.col("_wh").isNull(), "warehouse_inactive"),
        (F.col("_number").isNull() | (F.col("_number") == ""), "number_blank"),
        (F.coalesce(F.col("_stored"), F.lit(False)), "number_used"),
    ]
    req = req.withColumn("_pre", first_failure(base_checks)).checkpoint(eager=True)
    req = req.join(_first_use(req.filter(F.col("_pre").isNull()), "_number"), "_number", "left")
    taken = F.coalesce(F.col("_first_seq") < F.col("seq"), F.lit(False))
    req = req.withColumn("reason", first_failure(base_checks + [(taken, "number_used")])).withColumn("accepted", F.col("reason").isNull())
    accepted = req.filter("accepted")
    if "shipment_date" not in accepted.columns:
        accepted = accepted.withColumn("shipment_date", ts_literal(as_of))
    if "carrier_id" not in accepted.columns:
        accepted = accepted.withColumn("carrier_id", F.lit(None).cast("bigint"))
    new = _new_ids(accepted, shipments.select("shipment_id"), "shipment_id").select(
        "shipment_id", F.col("_number").alias("shipment_number"), "sales_order_id", "customer_id", "warehouse_id",
        "carrier_id", F.coalesce(F.col("shipment_date"), ts_literal(as_of)).alias("shipment_date"), F.lit("DRAFT").alias("status"),
    )
    return req.select("seq", "accepted", "reason"), conform(new, SHIPMENT_COLUMNS)


def _own_reservation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Stock an order holds reserved in its reserved warehouse: open quantity per product."""
    reserved = orders.filter(F.col("reserved_warehouse_id").isNotNull()).select("sales_order_id", F.col("reserved_warehouse_id").alias("warehouse_id"))
    return (
        items.join(reserved, "sales_order_id")
        .groupBy("sales_order_id", "warehouse_id", "product_id")
        .agg(F.sum(zero_if_null("quantity", QTY_T) - zero_if_null("shipped_qty", QTY_T)).alias("_own"))
        .withColumn("_own", F.greatest(F.col("_own"), F.lit(0).cast(QTY_T)))
    )


def add_shipment_items(
    orders: DataFrame, items: DataFrame, balances: DataFrame, shipments: DataFrame, shipment_items: DataFrame, requests: DataFrame,
    taken_ids: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add lines to DRAFT shipments (requests: seq, shipment_id, sales_order_item_id, qty).

    New line ids follow the largest of ``taken_ids`` (column shipment_item_id),
    where other documents' lines share the ids, else of ``shipment_items``.

    Checks in order: qty_not_positive, shipment_not_found, shipment_not_draft,
    order_not_shippable, item_not_found, item_not_on_order,
    ordered_not_positive, exceeds_open (shipped + already on the shipment +
    this qty above ordered; earlier accepted requests count), insufficient_stock
    (on hand - reserved + the order's own reservation below qty; stock is not
    used up by adding lines). Returns (decisions, new shipment lines).
    """
    sh = shipments.select("shipment_id", "sales_order_id", "warehouse_id", F.col("status").alias("_sh_status"), F.lit(True).alias("_sh")).dropDuplicates(["shipment_id"])
    heads = orders.select("sales_order_id", F.col("status").alias("_status"))
    it = items.select(
        "sales_order_item_id", F.col("sales_order_id").alias("_item_order"), "product_id",
        zero_if_null("quantity", QTY_T).alias("_ordered"), zero_if_null("shipped_qty", QTY_T).alias("_shipped"), F.lit(True).alias("_item"),
    ).dropDuplicates(["sales_order_item_id"])
    on_ship = shipment_items.groupBy("shipment_id", "sales_order_item_id").agg(F.sum("quantity").alias("_on_ship"))
    avail = balances.dropDuplicates(["warehouse_id", "product_id"]).select(
        "warehouse_id", "product_id", (zero_if_null("on_hand_qty", QTY_T) - zero_if_null("reserved_qty", QTY_T)).alias("_avail")
    )
    own = _own_reservation(orders, items)
    req = (
        requests.join(sh, "shipment_id", "left")
        .join(heads, "sales_order_id", "left")
        .join(it, "sales_order_item_id", "left")
        .join(on_ship, ["shipment_id", "sales_order_item_id"], "left")
        .join(avail, ["warehouse_id", "product_id"], "left")
        .join(own, ["sales_order_id", "warehouse_id", "product_id"], "left")
    )
    pre_checks = [
        (F.col("qty").isNull() | (F.col("qty") <= 0), "qty_not_positive"),
        (F.col("_sh").isNull(), "shipment_not_found"),
        (F.coalesce(F.col("_sh_status") != "DRAFT", F.lit(True)), "shipment_not_draft"),
        (~F.coalesce(F.col("_status").isin(*SHIPPABLE), F.lit(False)), "order_not_shippable"),
        (F.col("_item").isNull(), "item_not_found"),
        (F.coalesce(F.col("_item_order") != F.col("sales_order_id"), F.lit(True)), "item_not_on_order"),
        (F.col("_ordered") <= 0, "ordered_not_positive"),
    ]
    stock_short = (zero_if_null("_avail", QTY_T) + zero_if_null("_own", QTY_T)) < F.col("qty")
    req = req.withColumn("_pre", first_failure(pre_checks)).withColumn("_stock_short", stock_short).checkpoint(eager=True)
    # only requests that would pass the stock check can use open quantity
    needs = req.filter(F.col("_pre").isNull() & ~F.col("_stock_short")).select("seq", "shipment_id", "sales_order_item_id", F.col("qty").alias("need"))
    capacity = req.select(
        "shipment_id", "sales_order_item_id", (F.col("_ordered") - F.col("_shipped") - zero_if_null("_on_ship", QTY_T)).alias("capacity")
    ).dropDuplicates(["shipment_id", "sales_order_item_id"])
    admitted = admit_in_order(needs, capacity, ["shipment_id", "sales_order_item_id"])
    # for every request, the open quantity used by accepted earlier requests decides exceeds_open
    marked = req.join(admitted, "seq", "left").withColumn("_used", F.when(F.col("accepted"), F.col("qty")).otherwise(F.lit(0)))
    sliced = slice_rows(marked, ["shipment_id", "sales_order_item_id", "seq"])
    with_before = running_sums_in_slices(sliced, ["shipment_id", "sales_order_item_id"], ["seq"], {"_used_before": "_used"}, inclusive=False)
    open_left = F.col("_ordered") - F.col("_shipped") - zero_if_null("_on_ship", QTY_T) - F.col("_used_before")
    decided = with_before.withColumn(
        "reason",
        first_failure(pre_checks + [(open_left < F.col("qty"), "exceeds_open"), (F.col("_stock_short"), "insufficient_stock")]),
    ).withColumn("accepted", F.col("reason").isNull())
    accepted = decided.filter("accepted").select("seq", "shipment_id", "sales_order_item_id", "product_id", "qty")
    last_line = shipment_items.groupBy("shipment_id").agg(F.max("line_no").alias("_last"))
    numbered = sequence_within(accepted, ["shipment_id"], ["seq"], "_n").join(last_line, "shipment_id", "left")
    numbered = numbered.withColumn("line_no", (F.coalesce("_last", F.lit(0)) + F.col("_n")).cast("int"))
    new_lines = _new_ids(numbered, shipment_items.select("shipment_item_id") if taken_ids is None else taken_ids, "shipment_item_id").withColumn("quantity", F.col("qty").cast(QTY_T))
    return decided.select("seq", "accepted", "reason"), conform(new_lines, SHIPMENT_ITEM_COLUMNS)


def post_shipments(
    orders: DataFrame, items: DataFrame, balances: DataFrame, shipments: DataFrame, shipment_items: DataFrame, requests: DataFrame, as_of: str,
    arrivals: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Post DRAFT shipments (requests: seq, shipment_id).

    Checks in order: shipment_not_found, shipment_not_draft, no_lines,
    exceeds_ordered (per order line, shipped + shipment total above ordered),
    insufficient_stock (per product, on hand below the shipment total in its
    warehouse). Shipments compete for order lines and stock in seq order.
    ``arrivals`` (seq, warehouse_id, product_id, quantity) raise the stock that
    later requests find; the returned balances don't hold them. A shipment may
    be asked for again: it is posted once, and then no longer a draft. Lines
    without a quantity count as 0.
    Returns decisions, outbound movements, raised order lines, new balances
    (on hand down, the orders' own reservations released), posted shipments
    and the order status roll-up.
    """
    sh = shipments.select("shipment_id", "sales_order_id", "warehouse_id", F.col("status").alias("_sh_status"), F.lit(True).alias("_sh")).dropDuplicates(["shipment_id"])
    lines = shipment_items.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("_lines"))
    shipment_items = shipment_items.withColumn("quantity", zero_if_null("quantity", QTY_T))
    req = requests.join(sh, "shipment_id", "left").join(lines, "shipment_id", "left")
    pre_checks = [
        (F.col("_sh").isNull(), "shipment_not_found"),
        (F.coalesce(F.col("_sh_status") != "DRAFT", F.lit(True)), "shipment_not_draft"),
        (zero_if_null("_lines") == 0, "no_lines"),
    ]
    req = req.withColumn("_pre", first_failure(pre_checks)).checkpoint(eager=True)
    ok = req.filter(F.col("_pre").isNull()).select("seq", "shipment_id", "warehouse_id")
    per_line = shipment_items.join(ok, "shipment_id")
    # -1 stands for a line of no order, which has nothing open, and for no warehouse, which has no stock
    item_needs = per_line.groupBy("seq", "sales_order_item_id").agg(F.sum("quantity").alias("need")).select(
        "seq", F.lit("line").alias("kind"), F.coalesce("sales_order_item_id", F.lit(-1)).alias("ref_a"), F.lit(0).cast("bigint").alias("ref_b"), "need"
    )
    stock_needs = per_line.groupBy("seq", "warehouse_id", "product_id").agg(F.sum("quantity").alias("need")).select(
        "seq", F.lit("stock").alias("kind"), F.coalesce("warehouse_id", F.lit(-1)).cast("bigint").alias("ref_a"), F.col("product_id").alias("ref_b"), "need"
    )
    # each shipment can be posted once
    document = [F.lit("document").alias("kind"), F.col("shipment_id").alias("ref_a"), F.lit(0).cast("bigint").alias("ref_b")]
    needs = item_needs.unionByName(stock_needs).unionByName(ok.select("seq", *document, F.lit(1).cast(QTY_T).alias("need")))
    cap_items = items.dropDuplicates(["sales_order_item_id"]).select(
        F.lit("line").alias("kind"), F.col("sales_order_item_id").alias("ref_a"), F.lit(0).cast("bigint").alias("ref_b"),
        (zero_if_null("quantity", QTY_T) - zero_if_null("shipped_qty", QTY_T)).alias("capacity"),
    )
    cap_stock = balances.dropDuplicates(["warehouse_id", "product_id"]).select(
        F.lit("stock").alias("kind"), F.col("warehouse_id").cast("bigint").alias("ref_a"), F.col("product_id").alias("ref_b"),
        zero_if_null("on_hand_qty", QTY_T).alias("capacity"),
    )
    capacity = cap_items.unionByName(cap_stock).unionByName(ok.select(*document, F.lit(1).cast(QTY_T).alias("capacity")).distinct())
    keys = ["kind", "ref_a", "ref_b"]
    if arrivals is not None:
        arrivals = arrivals.select(
            "seq", F.lit("stock").alias("kind"), F.col("warehouse_id").cast("bigint").alias("ref_a"), F.col("product_id").alias("ref_b"), "quantity"
        )
    admitted = admit_in_order(needs, capacity, keys, supply=arrivals).checkpoint(eager=True)
    short = shortages(needs, admitted, capacity, keys, arrivals)
    short_kind = short.groupBy("seq").agg(*[F.bool_or(F.col("kind") == kind).alias(f"_{kind}_short") for kind in ("document", "line", "stock")])
    decided = (
        req.join(admitted, "seq", "left")
        .join(short_kind, "seq", "left")
        .withColumn(
            "reason",
            first_failure(
                pre_checks
                + [
                    (F.coalesce(F.col(f"_{kind}_short"), F.lit(False)), reason)
                    for kind, reason in (("document", "shipment_not_draft"), ("line", "exceeds_ordered"), ("stock", "insufficient_stock"))
                ]
            ),
        )
        .withColumn("accepted", F.col("reason").isNull())
        .checkpoint(eager=True)
    )
    posted = decided.filter("accepted").select("shipment_id")
    posted_lines = shipment_items.join(posted, "shipment_id").join(sh.select("shipment_id", "sales_order_id", "warehouse_id"), "shipment_id")
    movements = posted_lines.select(
        F.lit(None).cast("bigint").alias("movement_id"), "warehouse_id", "product_id", F.lit("SALES_SHIPMENT").alias("movement_type"),
        F.lit(0).cast(QTY_T).alias("qty_in"), F.col("quantity").cast(QTY_T).alias("qty_out"), ts_literal(as_of).alias("movement_date"),
        F.lit("Shipment").alias("ref_type"), F.col("shipment_id").alias("ref_id"), F.lit(None).cast("string").alias("note"), ts_literal(as_of).alias("created_at"),
    )
    shipped = posted_lines.groupBy("sales_order_item_id").agg(F.sum("quantity").alias("_add"))
    new_items = items.join(shipped, "sales_order_item_id", "left").withColumn(
        "shipped_qty", (zero_if_null("shipped_qty", QTY_T) + zero_if_null("_add", QTY_T)).cast(QTY_T)
    ).drop("_add")
    out_qty = posted_lines.groupBy("warehouse_id", "product_id").agg(F.sum("quantity").alias("_out"))
    reserved_release = (
        posted_lines.join(orders.select("sales_order_id", F.col("reserved_warehouse_id").alias("_rw")), "sales_order_id")
        .filter(F.col("_rw") == F.col("warehouse_id"))
        .groupBy("warehouse_id", "product_id")
        .agg(F.sum("quantity").alias("_release"))
    )
    new_balances = (
        balances.join(out_qty, ["warehouse_id", "product_id"], "left")
        .join(reserved_release, ["warehouse_id", "product_id"], "left")
        .withColumn("on_hand_qty", (zero_if_null("on_hand_qty", QTY_T) - zero_if_null("_out", QTY_T)).cast(QTY_T))
        .withColumn("reserved_qty", F.greatest(F.lit(0).cast(QTY_T), zero_if_null("reserved_qty", QTY_T) - zero_if_null("_release", QTY_T)).cast(QTY_T))
        .withColumn("updated_at", F.when(F.col("_out").isNotNull(), ts_literal(as_of)).otherwise(F.col("updated_at")))
        .drop("_out", "_release")
    )
    new_shipments = shipments.join(posted.withColumn("_posted", F.lit(True)), "shipment_id", "left").withColumn(
        "status", F.when(F.col("_posted"), F.lit("POSTED")).otherwise(F.col("status"))
    ).drop("_posted")
    touched_orders = posted_lines.select("sales_order_id").distinct()
    per_order = new_items.join(touched_orders, "sales_order_id", "left_semi").groupBy("sales_order_id").agg(
        F.bool_or(zero_if_null("shipped_qty", QTY_T) < zero_if_null("quantity", QTY_T)).alias("_open")
    )
    roll_up = per_order.select("sales_order_id", F.when(F.col("_open"), F.lit("PARTIALLY_SHIPPED")).otherwise(F.lit("SHIPPED")).alias("new_status"))
    return {
        "decisions": decided.select("seq", "shipment_id", "accepted", "reason"),
        "movements": movements,
        "sales_order_item": new_items,
        "inventory_balance": new_balances,
        "shipment": new_shipments,
        "order_status": roll_up,
    }


def post_goods_receipts(
    purchase_orders: DataFrame, po_items: DataFrame, receipts: DataFrame, receipt_items: DataFrame, requests: DataFrame, as_of: str
) -> dict[str, DataFrame]:
    """Post DRAFT goods receipts (requests: seq, receipt_id): receipt_not_found, already_posted, receipt_not_draft.

    Posted receipts write inbound movements per line, raise the order lines'
    received quantities and set their orders RECEIVED when every line is
    fully received, else PARTIALLY_RECEIVED. Receipts only add stock, so
    they never compete; one asked for again is already posted by then. Lines
    without a quantity count as 0.
    """
    first = requests.groupBy("receipt_id").agg(F.min("seq").alias("_first"))
    requests = requests.join(first, "receipt_id", "left")
    receipt_items = receipt_items.withColumn("quantity", zero_if_null("quantity", QTY_T))
    rc = receipts.select("receipt_id", "purchase_order_id", "warehouse_id", F.col("status").alias("_status"), F.lit(True).alias("_rc")).dropDuplicates(["receipt_id"])
    req = requests.join(rc, "receipt_id", "left").withColumn(
        "reason",
        first_failure(
            [
                (F.col("_rc").isNull(), "receipt_not_found"),
                (F.col("_status") == "POSTED", "already_posted"),
                (F.coalesce(F.col("_status") != "DRAFT", F.lit(True)), "receipt_not_draft"),
                (F.col("seq") > F.col("_first"), "already_posted"),
            ]
        ),
    ).withColumn("accepted", F.col("reason").isNull()).checkpoint(eager=True)
    posted = req.filter("accepted").select("receipt_id", "purchase_order_id", "warehouse_id")
    lines = receipt_items.join(posted, "receipt_id")
    movements = lines.select(
        F.lit(None).cast("bigint").alias("movement_id"), "warehouse_id", "product_id", F.lit("PURCHASE_RECEIPT").alias("movement_type"),
        F.col("quantity").cast(QTY_T).alias("qty_in"), F.lit(0).cast(QTY_T).alias("qty_out"), ts_literal(as_of).alias("movement_date"),
        F.lit("GoodsReceipt").alias("ref_type"), F.col("receipt_id").alias("ref_id"), F.lit(None).cast("string").alias("note"), ts_literal(as_of).alias("created_at"),
    )
    received = lines.groupBy("purchase_order_item_id").agg(F.sum("quantity").alias("_add"))
    new_items = po_items.join(received, "purchase_order_item_id", "left").withColumn(
        "received_qty", (zero_if_null("received_qty", QTY_T) + zero_if_null("_add", QTY_T)).cast(QTY_T)
    ).drop("_add")
    touched = posted.select("purchase_order_id").distinct()
    status = new_items.join(touched, "purchase_order_id", "left_semi").groupBy("purchase_order_id").agg(
        F.bool_or(zero_if_null("received_qty", QTY_T) < zero_if_null("quantity", QTY_T)).alias("_open")
    ).select("purchase_order_id", F.when(F.col("_open"), F.lit("PARTIALLY_RECEIVED")).otherwise(F.lit("RECEIVED")).alias("new_status"))
    new_receipts = receipts.join(posted.select("receipt_id").withColumn("_p", F.lit(True)), "receipt_id", "left").withColumn(
        "status", F.when(F.col("_p"), F.lit("POSTED")).otherwise(F.col("status"))
    ).drop("_p")
    return {
        "decisions": req.select("seq", "receipt_id", "accepted", "reason"),
        "movements": movements,
        "purchase_order_item": new_items,
        "goods_receipt": new_receipts,
        "order_status": status,
    }


RECEIPT_COLUMNS = "receipt_id bigint, purchase_order_id bigint, warehouse_id int, receipt_number string, receipt_date timestamp_ntz, status string"
RECEIPT_ITEM_COLUMNS = "receipt_item_id bigint, receipt_id bigint, purchase_order_item_id bigint, product_id bigint, quantity decimal(18,3)"
RECEIVABLE = ("APPROVED", "PARTIALLY_RECEIVED")


def create_receipts(purchase_orders: DataFrame, warehouses: DataFrame, receipts: DataFrame, requests: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Create DRAFT goods receipts (requests: seq, purchase_order_id, warehouse_id, number, [receipt_date]).

    Checks: order_not_found, order_not_receivable (not APPROVED or
    PARTIALLY_RECEIVED), warehouse_inactive, number_blank, number_used.
    """
    heads = purchase_orders.select("purchase_order_id", F.col("status").alias("_status"), F.lit(True).alias("_order")).dropDuplicates(["purchase_order_id"])
    active = warehouses.filter(F.col("is_active") == F.lit(True)).select("warehouse_id", F.lit(True).alias("_wh"))
    used = receipts.select(_number("receipt_number").alias("_number")).distinct().withColumn("_stored", F.lit(True))
    req = requests.withColumn("_number", _number("number")).join(heads, "purchase_order_id", "left").join(active, "warehouse_id", "left").join(used, "_number", "left")
    base_checks = [
        (F.col("_order").isNull(), "order_not_found"),
        (~F.coalesce(F.col("_status").isin(*RECEIVABLE), F.lit(False)), "order_not_receivable"),
        (F.col("_wh").isNull(), "warehouse_inactive"),
        (F.col("_number").isNull() | (F.col("_number") == ""), "number_blank"),
        (F.coalesce(F.col("_stored"), F.lit(False)), "number_used"),
    ]
    req = req.withColumn("_pre", first_failure(base_checks)).checkpoint(eager=True)
    req = req.join(_first_use(req.filter(F.col("_pre").isNull()), "_number"), "_number", "left")
    taken = F.coalesce(F.col("_first_seq") < F.col("seq"), F.lit(False))
    req = req.withColumn("reason", first_failure(base_checks + [(taken, "number_used")])).withColumn("accepted", F.col("reason").isNull())
    accepted = req.filter("accepted")
    if "receipt_date" not in accepted.columns:
        accepted = accepted.withColumn("receipt_date", ts_literal(as_of))
    new = _new_ids(accepted, receipts.select("receipt_id"), "receipt_id").select(
        "receipt_id", "purchase_order_id", "warehouse_id", F.col("_number").alias("receipt_number"),
        F.coalesce(F.col("receipt_date"), ts_literal(as_of)).alias("receipt_date"), F.lit("DRAFT").alias("status"),
    )
    return req.select("seq", "accepted", "reason"), conform(new, RECEIPT_COLUMNS)


def add_receipt_items(po_items: DataFrame, receipts: DataFrame, receipt_items: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add lines to DRAFT receipts (requests: seq, receipt_id, purchase_order_item_id, qty).

    Checks in order: qty_not_positive, receipt_not_found, receipt_not_draft,
    item_not_found, item_not_on_order, exceeds_open (received + already on
    DRAFT receipts + earlier accepted requests + qty above ordered).
    """
    rc = receipts.select("receipt_id", "purchase_order_id", F.col("status").alias("_rc_status"), F.lit(True).alias("_rc")).dropDuplicates(["receipt_id"])
    it = po_items.select(
        "purchase_order_item_id", F.col("purchase_order_id").alias("_item_order"), "product_id",
        zero_if_null("quantity", QTY_T).alias("_ordered"), zero_if_null("received_qty", QTY_T).alias("_received"), F.lit(True).alias("_item"),
    ).dropDuplicates(["purchase_order_item_id"])
    draft_lines = receipt_items.join(receipts.filter(F.col("status") == "DRAFT").select("receipt_id"), "receipt_id", "left_semi")
    pending = draft_lines.groupBy("purchase_order_item_id").agg(F.sum("quantity").alias("_pending"))
    req = requests.join(rc, "receipt_id", "left").join(it, "purchase_order_item_id", "left").join(pending, "purchase_order_item_id", "left")
    pre_checks = [
        (F.col("qty").isNull() | (F.col("qty") <= 0), "qty_not_positive"),
        (F.col("_rc").isNull(), "receipt_not_found"),
        (F.coalesce(F.col("_rc_status") != "DRAFT", F.lit(True)), "receipt_not_draft"),
        (F.col("_item").isNull(), "item_not_found"),
        (F.coalesce(F.col("_item_order") != F.col("purchase_order_id"), F.lit(True)), "item_not_on_order"),
    ]
    req = req.withColumn("_pre", first_failure(pre_checks)).checkpoint(eager=True)
    needs = req.filter(F.col("_pre").isNull()).select("seq", "purchase_order_item_id", F.col("qty").alias("need"))
    capacity = req.select(
        "purchase_order_item_id", (F.col("_ordered") - F.col("_received") - zero_if_null("_pending", QTY_T)).alias("capacity")
    ).dropDuplicates(["purchase_order_item_id"])
    admitted = admit_in_order(needs, capacity, ["purchase_order_item_id"])
    decided = req.join(admitted, "seq", "left").withColumn(
        "reason", F.when(F.col("_pre").isNull() & ~F.coalesce(F.col("accepted"), F.lit(True)), F.lit("exceeds_open")).otherwise(F.col("_pre"))
    ).withColumn("accepted", F.col("reason").isNull())
    accepted = decided.filter("accepted").select("seq", "receipt_id", "purchase_order_item_id", "product_id", F.col("qty").cast(QTY_T).alias("quantity"))
    new_lines = _new_ids(accepted, receipt_items.select("receipt_item_id"), "receipt_item_id")
    return decided.select("seq", "accepted", "reason"), conform(new_lines, RECEIPT_ITEM_COLUMNS)


def receive_deliveries(
    purchase_orders: DataFrame, po_items: DataFrame, warehouses: DataFrame, deliveries: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Draft receipts for reported deliveries, and decisions on their lines.

    ``deliveries`` (delivery_id, purchase_order_id, warehouse_id) give a receipt
    if their order is receivable and the warehouse exists. ``lines`` (seq,
    delivery_id, purchase_order_item_id, product_id, qty) are decided in seq
    order: qty_not_positive, no_receipt, line_not_in_order, exceeds_order (received
    before, accepted on this receipt and this qty above ordered; other drafts
    don't count). Returns (deliveries with a receipt, decided lines).
    """
    orders = purchase_orders.filter(F.col("status").isin(*RECEIVABLE)).select("purchase_order_id")
    received = deliveries.join(orders, "purchase_order_id", "left_semi").join(warehouses.select("warehouse_id"), "warehouse_id", "left_semi").checkpoint(eager=True)
    open_qty = zero_if_null("quantity", QTY_T) - zero_if_null("received_qty", QTY_T)
    items = po_items.select("purchase_order_item_id", F.col("purchase_order_id").alias("_item_order"), open_qty.alias("_open"))
    heads = received.select("delivery_id", F.col("purchase_order_id").alias("_order"))
    asked = lines.join(heads, "delivery_id", "left").join(items, "purchase_order_item_id", "left")
    checks = [
        (F.col("qty").isNull() | (F.col("qty") <= 0), "qty_not_positive"),
        (F.col("_order").isNull(), "no_receipt"),
        (F.coalesce(F.col("_item_order") != F.col("_order"), F.lit(True)), "line_not_in_order"),
    ]
    asked = asked.withColumn("_pre", first_failure(checks)).checkpoint(eager=True)
    competing = asked.filter("_pre IS NULL")
    place = ["delivery_id", "purchase_order_item_id"]
    admitted = admit_in_order(competing.select("seq", *place, F.col("qty").alias("need")), competing.select(*place, F.col("_open").alias("capacity")).distinct(), place)
    reason = F.coalesce("_pre", F.when(~F.col("accepted"), F.lit("exceeds_order")))
    decided = asked.join(admitted, "seq", "left").withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return received, decided.select(*lines.columns, "accepted", "reason")


def awaited_lines(purchase_orders: DataFrame, po_items: DataFrame, receipts: DataFrame, receipt_items: DataFrame, default_warehouses: DataFrame) -> DataFrame:
    """Lines of receivable orders with the quantity neither received nor on a draft receipt, and the warehouse to receive it in."""
    drafted = (
        receipt_items.join(receipts.filter("status = 'DRAFT'"), "receipt_id", "left_semi")
        .groupBy("purchase_order_item_id")
        .agg(F.sum("quantity").alias("_drafted"))
    )
    orders = purchase_orders.filter(F.col("status").isin(*RECEIVABLE)).join(default_warehouses, "branch_id").select("purchase_order_id", "warehouse_id")
    left = zero_if_null("quantity", QTY_T) - zero_if_null("received_qty", QTY_T) - zero_if_null("_drafted", QTY_T)
    lines = po_items.join(orders, "purchase_order_id").join(drafted, "purchase_order_item_id", "left").withColumn("quantity", left)
    return lines.filter(F.col("quantity") > 0).select("purchase_order_item_id", "purchase_order_id", "warehouse_id", "product_id", "quantity")
