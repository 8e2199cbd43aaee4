"""The material plan against a recursive version in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from millwright import jobs
from millwright.operators.materials import plan_materials
from tests.oracle import duckdb_over

CENT = Decimal("0.01")


def plan_by_recursion(sales: dict, stock: dict, lines: list[tuple]) -> set[tuple]:
    """Each product asks the products that contain it, which ask theirs."""
    components, containing = defaultdict(set), defaultdict(list)
    for product, component, per in lines:
        components[product].add(component)
        containing[component].append((product, per or 0))

    def above(product):
        found, todo = set(), [product]
        while todo:
            for parent, _ in containing[todo.pop()]:
                if parent not in found:
                    found.add(parent)
                    todo.append(parent)
        return found

    products = {*sales, *components, *containing}
    ancestors = {p: above(p) for p in products}
    looping = {p for p in products if any(a in ancestors[a] for a in ancestors[p] | {p})}
    known = {}

    def net(product):
        if product not in known:
            needed = sum(((per * net(parent)[2]).quantize(CENT, ROUND_HALF_UP) for parent, per in containing[product]), Decimal(0))
            gross = sales.get(product, Decimal(0)) + needed
            held = max(stock.get(product, Decimal(0)), Decimal(0))
            known[product] = gross, held, max(gross - held, Decimal(0))
        return known[product]

    plan = {(p, "CYCLE", None, max(stock.get(p, Decimal(0)), Decimal(0)), None) for p in looping}
    return plan | {(p, "MAKE" if components.get(p) else "BUY", *net(p)) for p in products - looping if net(p)[0] > 0}


def planned(spark, sales: dict, stock: dict, lines: list[tuple]) -> list[tuple]:
    open_qty = spark.createDataFrame(list(sales.items()), "product_id bigint, open_qty decimal(18,3)")
    # half of each stock lies in another warehouse
    balances = [(w, p, q / 2) for p, q in stock.items() for w in (1, 2)]
    balances = spark.createDataFrame(balances, "warehouse_id int, product_id bigint, on_hand_qty decimal(18,3)")
    bills = spark.createDataFrame(lines, "product_id bigint, component_id bigint, quantity_per decimal(18,6)")
    return [tuple(row) for row in plan_materials(open_qty, balances, bills).collect()]


def test_stock_of_a_shared_part_counts_once(spark):
    # bicycles and carts both need wheels, and wheels need spokes
    lines = [(1, 3, Decimal(2)), (2, 3, Decimal(4)), (3, 4, Decimal("20.5")), (1, 4, None)]
    got = planned(spark, {1: Decimal(10), 2: Decimal(5)}, {2: Decimal(1), 3: Decimal(30), 4: Decimal(-8)}, lines)
    assert sorted(got) == [
        (1, "MAKE", Decimal(10), Decimal(0), Decimal(10)),
        (2, "MAKE", Decimal(5), Decimal(1), Decimal(4)),
        (3, "MAKE", Decimal(36), Decimal(30), Decimal(6)),
        (4, "BUY", Decimal(123), Decimal(0), Decimal(123)),
    ]


def test_bills_that_lead_back_to_themselves_are_reported(spark):
    one = Decimal(1)
    # 1 contains 2, which contains 3, which contains 2 again; 4 lies below the loop, 5 beside it
    lines = [(1, 2, one), (2, 3, one), (3, 2, one), (3, 4, one), (1, 5, one), (6, 6, one)]
    got = {row[0]: row[1:] for row in planned(spark, {1: one, 4: one}, {3: one + one}, lines)}
    assert {p for p, row in got.items() if row[0] == "CYCLE"} == {2, 3, 4, 6}
    assert got[3] == ("CYCLE", None, Decimal(2), None)
    assert got[1][0] == "MAKE" and got[5] == ("BUY", one, 0, one)


def test_random_bills_equal_the_recursive_version(spark):
    draw = random.Random(5)
    for loops in (0, 2):
        lines = [(a, draw.randint(a + 1, 40), Decimal(draw.randint(0, 4000)) / 1000) for a in range(1, 30) for _ in range(draw.randint(0, 3))]
        lines += [(draw.randint(20, 40), draw.randint(10, 20), Decimal(1)) for _ in range(loops)]
        sales = {draw.randint(1, 45): Decimal(draw.randint(1, 99999)) / 1000 for _ in range(15)}
        stock = {p: Decimal(draw.randint(-5, 40)) for p in range(1, 45, 2)}
        got = planned(spark, sales, stock, lines)
        assert len(got) == len(set(got)) and set(got) == plan_by_recursion(sales, stock, lines)


def test_nothing_needed_gives_an_empty_plan(spark):
    assert planned(spark, {}, {1: Decimal(4)}, []) == []


def test_stored_orders_and_bills_equal_the_recursive_version(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        con = duckdb_over(folder)
        sales = con.execute("""
            SELECT i.product_id, sum(coalesce(quantity, 0) - coalesce(shipped_qty, 0)) FROM sales_order_item i JOIN sales_order o USING (sales_order_id)
            WHERE o.status IN ('APPROVED', 'RESERVED', 'PARTIALLY_SHIPPED') AND coalesce(quantity, 0) > coalesce(shipped_qty, 0) GROUP BY 1""").fetchall()
        stock = con.execute("SELECT product_id, sum(coalesce(q, 0)) FROM (SELECT DISTINCT warehouse_id, product_id, on_hand_qty AS q FROM inventory_balance) GROUP BY 1").fetchall()
        lines = con.execute("""
            SELECT b.product_id, l.product_id, l.quantity_per FROM document_line l JOIN (
              SELECT product_id, max(doc_id) AS doc_id FROM document WHERE doc_type = 'BOM' AND is_active AND product_id IS NOT NULL GROUP BY 1
            ) b ON l.doc_type = 'BOM' AND l.doc_id = b.doc_id""").fetchall()
        got = [tuple(row) for row in jobs.plan_materials(spark, folder).collect()]
        assert len(got) == len(set(got)) > 0
        assert set(got) == plan_by_recursion(dict(sales), dict(stock), lines)
