"""Approximate distinct counts against the exact monthly snapshot."""

from __future__ import annotations

from millwright import jobs


def test_approximate_distincts_are_exact_for_small_groups(spark, sf_small):
    approx = {(r["year"], r["month"], r["branch_id"]): (r["customers"], r["products"]) for r in jobs.approx_monthly_distinct_customers(spark, sf_small).collect()}
    exact = {(r["year"], r["month"], r["branch_id"]): (r["distinct_customers"], r["distinct_products"]) for r in jobs.monthly_sales(spark, sf_small).collect() if r["total_orders"] - r["cancelled_orders"] > 0}
    live_groups = {k for k, v in exact.items()}
    assert set(approx) <= set(exact)
    for k, (c, p) in approx.items():
        ec, ep = exact[k]
        for a, e in ((c, ec), (p, ep)):
            if e <= 100:
                assert a == e
            else:
                assert abs(a - e) <= 0.15 * e
    assert live_groups
