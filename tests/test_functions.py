"""Column functions and distributed numbering helpers on small built rows, odd rows included."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from millwright.functions.columns import pct_count, ratio_round
from millwright.functions.doc_numbers import format_doc_number, parse_doc_number
from millwright.functions.labels import label
from millwright.functions.sequence import rank_desc, running_sum_within, sequence_within
from millwright.operators import ledger, quality


def test_ratio_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 16), (-1, 16), (1, 3), (0, 5), (3, 0)], "a bigint, b bigint")
    got = [r[0] for r in df.select(pct_count("a", "b")).collect()]
    assert got == [Decimal("6.3"), Decimal("-6.3"), Decimal("33.3"), Decimal("0.0"), None]
    assert df.select(ratio_round(F.lit(5), F.lit(2), 0)).first()[0] == Decimal("3")


def test_labels_pass_unknown_codes_through(spark):
    df = spark.createDataFrame([("SHIPPED",), ("LOST",), (None,)], "status string")
    got = [r[0] for r in df.select(label("status", "sales_order", "en")).collect()]
    assert got == ["Shipped", "LOST", None]


def test_document_numbers_round_trip_and_odd_forms(spark):
    rows = [
        ("SO-KRV-2024-00042",),
        ("SO-KRV-001-2024-00042",),
        ("SO-KRV-2024-123456",),
        ("so-krv-2024-1",),
        (" SO-KRV-2024-00042",),
        ("SO-KR-2024-00042",),
        ("SO-KRV-2024-",),
    ]
    df = spark.createDataFrame(rows, "n string")
    parts = parse_doc_number("n")
    got = [tuple(r) for r in df.select(parts["form"], parts["seq"], parts["canonical"]).collect()]
    assert got == [
        ("documented", 42, "SO-KRV-2024-00042"),
        ("legacy", 42, "SO-KRV-2024-00042"),
        ("documented", 123456, "SO-KRV-2024-123456"),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]
    one = spark.createDataFrame([("SO", "KRV-001", 2024, 7)], "t string, b string, y int, s int")
    assert one.select(format_doc_number("t", "b", "y", "s")).first()[0] == "SO-KRV-2024-00007"


def test_sequence_and_running_sum_match_one_task_windows(spark):
    rng = random.Random(5)
    # one hot group holds most rows
    rows = [(("hot" if rng.random() < 0.7 else f"g{rng.randint(1, 5)}"), i, rng.randint(-5, 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, id bigint, v bigint")
    seq = {r["id"]: r["n"] for r in sequence_within(df, ["g"], ["id"], "n", slices=7).collect()}
    run = {r["id"]: r["s"] for r in running_sum_within(df, ["g"], ["id"], "v", "s", inclusive=False, slices=7).collect()}
    counts, sums = {}, {}
    for g, i, v in sorted(rows, key=lambda r: r[1]):
        counts[g] = counts.get(g, 0) + 1
        assert seq[i] == counts[g]
        assert run[i] == sums.get(g, 0)
        sums[g] = sums.get(g, 0) + v
    ranked = {r["id"]: r["rank"] for r in rank_desc(df, "v", "rank", slices=5).collect()}
    for g, i, v in rows:
        assert ranked[i] == 1 + sum(1 for _, _, w in rows if w > v)


def test_natural_key_load_treats_case_and_trailing_spaces_alike(spark):
    target = spark.createDataFrame([(1, "RAW-001"), (2, None)], "product_id bigint, sku string")
    source = spark.createDataFrame(
        [(10, "raw-001  "), (11, " RAW-001"), (12, "FG-9"), (13, "fg-9 "), (14, None), (15, None)], "product_id bigint, sku string"
    )
    added = quality.load_by_natural_key(target, source, quality.sku_key("sku"), "product_id")
    assert sorted(r["product_id"] for r in added.collect()) == [11, 12, 14, 15]


def test_apply_movements_opens_new_keys_with_zero_reserved(spark):
    balance = spark.createDataFrame(
        [(1, 1, Decimal("5"), Decimal("2"), None), (1, 2, None, None, None)],
        "warehouse_id int, product_id bigint, on_hand_qty decimal(18,3), reserved_qty decimal(18,3), updated_at timestamp_ntz",
    )
    moves = spark.createDataFrame(
        [(1, 1, 1, Decimal("3"), None), (1, 1, 1, Decimal("3"), None), (2, 1, 2, None, Decimal("1")), (3, 2, 9, Decimal("4"), Decimal("0"))],
        "movement_id bigint, warehouse_id int, product_id bigint, qty_in decimal(18,3), qty_out decimal(18,3)",
    )
    got = {(r["warehouse_id"], r["product_id"]): (r["on_hand_qty"], r["reserved_qty"]) for r in ledger.apply_movements(balance, moves).collect()}
    assert got == {(1, 1): (Decimal("8"), Decimal("2")), (1, 2): (Decimal("-1"), None), (2, 9): (Decimal("4"), Decimal("0"))}
    violations = ledger.negative_stock_violations(balance, moves).collect()
    assert [(r["warehouse_id"], r["product_id"], r["resulting_qty"]) for r in violations] == [(1, 2, Decimal("-1"))]


def test_compat_modes_weight_by_line_count(spark, sf_small):
    from millwright.operators import kpis, snapshots
    from millwright.sources.tables import load_tables

    t = load_tables(spark, sf_small)
    exact = {r["customer_id"]: r for r in kpis.customer_analysis(t).collect()}
    compat = {r["customer_id"]: r for r in kpis.customer_analysis(t, compat=True).collect()}
    assert exact.keys() == compat.keys()
    assert all(compat[k]["revenue"] >= exact[k]["revenue"] for k in exact)
    assert any(compat[k]["revenue"] > exact[k]["revenue"] for k in exact)
    branch = {r["branch_id"]: r for r in kpis.branch_summary(t).collect()}
    branch_compat = {r["branch_id"]: r for r in kpis.branch_summary(t, compat=True).collect()}
    for b, r in branch.items():
        p, m = max(r["purchase_orders"], 1), max(r["production_orders"], 1)
        assert branch_compat[b]["sales_amount"] == r["sales_amount"] * p * m
    monthly = {(r["year"], r["month"], r["branch_id"]): r for r in snapshots.monthly_sales(t).collect()}
    monthly_compat = {(r["year"], r["month"], r["branch_id"]): r for r in snapshots.monthly_sales(t, compat=True).collect()}
    for k, r in monthly.items():
        assert monthly_compat[k]["total_orders"] >= r["total_orders"]
        assert monthly_compat[k]["live_quantity"] == r["live_quantity"]


def test_legacy_number_form_keeps_the_whole_branch_code(spark):
    one = spark.createDataFrame([("SO", "KRV-001", 2024, 7)], "t string, b string, y int, s int")
    got = one.select(format_doc_number("t", "b", "y", "s", whole_code=True).alias("n")).first()[0]
    assert got == "SO-KRV-001-2024-00007"
    parts = parse_doc_number(F.lit(got))
    assert one.select(parts["form"], parts["canonical"]).first() == ("legacy", "SO-KRV-2024-00007")
