"""Material planning: what to make and what to buy for the open sales orders, through bills within bills.

A product's stock counts once, against all that is needed of it, so it can only
be planned after every product that contains it. The plan therefore goes down
the bills level by level: each round plans the products that wait for no other
one and hands their needs to their components. Products that never stop waiting
are on a loop of bills or below one; they are reported, not planned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import QTY_T, conform, zero_if_null
from millwright.operators.ledger import unique_balances
from millwright.operators.quality import active_bom

PLAN_COLUMNS = "product_id bigint, source string, gross_qty decimal(18,3), stock_qty decimal(18,3), net_qty decimal(18,3)"


def open_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Quantity per product still to ship on approved, reserved and partially shipped orders."""
    left = zero_if_null("quantity", QTY_T) - zero_if_null("shipped_qty", QTY_T)
    live = orders.filter(F.col("status").isin("APPROVED", "RESERVED", "PARTIALLY_SHIPPED")).select("sales_order_id")
    return items.withColumn("open_qty", left).filter("open_qty > 0").join(live, "sales_order_id", "left_semi").groupBy("product_id").agg(F.sum("open_qty").alias("open_qty"))


def active_bill_lines(bom: DataFrame, bom_item: DataFrame) -> DataFrame:
    """Lines of each product's active bill: product_id, component_id, quantity_per."""
    bills = active_bom(bom).filter(F.col("product_id").isNotNull())
    return bom_item.join(bills, "bom_id").select("product_id", "component_id", "quantity_per")


def plan_materials(open_qty: DataFrame, balances: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """One row per product needed, with the quantity to make or buy after stock.

    A product needs its open sales plus, for each bill line that holds it,
    ``quantity_per`` times what is to be made of the containing product, rounded
    to 2 places. Nulls count as 0, and so does stock below 0. ``source`` is MAKE
    for products with bill lines, BUY for others, and CYCLE, without quantities,
    for products whose bills lead back to themselves and for all below those.

    Takes as many rounds as the deepest bill has levels. Only products that still
    wait are carried into the next round.
    """
    zero, none = F.lit(0).cast(QTY_T), F.lit(0)
    roles = [
        open_qty.select("product_id", F.col("open_qty").alias("gross_qty"), none.alias("waits_for"), F.lit(False).alias("made")),
        bill_lines.select("product_id", zero.alias("gross_qty"), none.alias("waits_for"), F.lit(True).alias("made")),
        bill_lines.select(F.col("component_id").alias("product_id"), zero.alias("gross_qty"), F.lit(1).alias("waits_for"), F.lit(False).alias("made")),
    ]
    products = (
        reduce(DataFrame.union, roles)
        .groupBy("product_id")
        .agg(F.sum("gross_qty").cast(QTY_T).alias("gross_qty"), F.sum("waits_for").alias("waits_for"), F.max("made").alias("made"))
    )
    stock = unique_balances(balances).groupBy("product_id").agg(F.greatest(F.sum(zero_if_null("on_hand_qty", QTY_T)), zero).alias("stock_qty"))
    waiting = products.join(stock, "product_id", "left").withColumn("stock_qty", zero_if_null("stock_qty", QTY_T)).checkpoint(eager=True)
    bill_lines = bill_lines.checkpoint(eager=True)

    planned = []
    while not (ready := waiting.filter("waits_for = 0")).isEmpty():
        ready = ready.withColumn("net_qty", F.greatest(F.col("gross_qty") - F.col("stock_qty"), zero).cast(QTY_T))
        planned.append(ready.withColumn("source", F.when(F.col("made"), "MAKE").otherwise("BUY")))
        needs = (
            ready.filter("made")
            .select("product_id", "net_qty")
            .join(bill_lines, "product_id")
            .groupBy(F.col("component_id").alias("product_id"))
            .agg(F.sum(F.round(zero_if_null("quantity_per") * F.col("net_qty"), 2)).alias("needed"), F.count("*").alias("settled"))
        )
        waiting = (
            waiting.filter("waits_for > 0")
            .join(needs, "product_id", "left")
            .withColumn("gross_qty", (F.col("gross_qty") + zero_if_null("needed")).cast(QTY_T))
            .withColumn("waits_for", F.col("waits_for") - zero_if_null("settled"))
            .drop("needed", "settled")
            .checkpoint(eager=True)
        )
    unknown = F.lit(None).cast(QTY_T)
    looping = waiting.withColumns({"gross_qty": unknown, "net_qty": unknown, "source": F.lit("CYCLE")})
    plan = reduce(DataFrame.unionByName, [*planned, looping])
    return conform(plan.filter((F.col("gross_qty") > 0) | (F.col("source") == "CYCLE")), PLAN_COLUMNS)
