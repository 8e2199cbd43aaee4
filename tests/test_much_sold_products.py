"""Sums per product: the lines of one product are never brought together in one task."""

from __future__ import annotations

import pytest

from millwright.operators import forecast, kpis, snapshots
from millwright.sources.schemas import SCHEMAS
from millwright.sources.tables import Tables


def one_row(spark, table: str):
    """A table with one made-up row."""
    kinds = {f.name: f.dataType.simpleString() for f in SCHEMAS[table]}
    return spark.range(1).selectExpr(*(f"TIMESTAMP_NTZ'2023-05-06' AS {name}" if kind == "timestamp_ntz" else f"CAST(id AS {kind}) AS {name}" for name, kind in kinds.items()))


def below(plan: list[str], at: int) -> str:
    """The part of a printed plan under one of its lines."""
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    end = next((i for i in range(at + 1, len(plan)) if depth(plan[i]) <= depth(plan[at])), len(plan))
    return "\n".join(plan[at + 1 : end])


@pytest.mark.parametrize("report", [kpis.product_sales, snapshots.product_performance, forecast.demand_history])
def test_lines_are_summed_before_they_are_dealt_out_by_product(spark, report):
    tables = Tables(spark, **{name: one_row(spark, name) for name in ("sales_order", "sales_order_item", "product", "category", "branch")})
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = report(tables)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    by_product = [below(plan, i) for i, line in enumerate(plan) if "Exchange hashpartitioning(product_id" in line and line.count("#") <= 3]
    assert by_product
    assert all("Aggregate" in part for part in by_product if "quantity" in part)
