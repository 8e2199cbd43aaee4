"""Spark SQL access: tables and views as temporary views, reports as SQL table functions.

After ``register_catalog`` a SQL client can run the reports directly, for
example ``SELECT * FROM sales_report(DATE'2024-01-01', DATE'2024-03-31')`` or
``SELECT * FROM sales_report(start_date => ..., end_date => ..., branch => 'KRV-001')``.
The functions are SQL table functions over the registered views, so Catalyst
inlines them and pushes their parameters into the scans like any other
filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import is_live, line_total
from millwright.operators import kpis, reports, snapshots, views
from millwright.sources.schemas import BASE_TABLES
from millwright.sources.tables import Tables

VIEWS = {
    "sales_lines": views.sales_lines,
    "purchase_receipts": views.purchase_receipts,
    "production_order_details": views.production_order_details,
    "stock_status": views.stock_status,
    "stock_movement_details": views.stock_movement_details,
    "critical_stock": views.critical_stock,
    "kpi_summary": kpis.kpi_summary,
    "operations_kpis": kpis.operations_kpis,
    "supplier_performance": kpis.supplier_performance,
    "customer_analysis": kpis.customer_analysis,
    "branch_summary": kpis.branch_summary,
    "product_sales": kpis.product_sales,
    "monthly_cash_flow": kpis.monthly_cash_flow,
    "monthly_sales": snapshots.monthly_sales,
    "monthly_purchasing": snapshots.monthly_purchasing,
    "monthly_production": snapshots.monthly_production,
    "product_performance": snapshots.product_performance,
}

SALES_REPORT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION sales_report(
  start_date DATE, end_date DATE, branch STRING DEFAULT NULL, category BIGINT DEFAULT NULL)
RETURNS TABLE (
  sales_order_item_id BIGINT, sales_order_id BIGINT, order_number STRING, order_date TIMESTAMP_NTZ, status STRING,
  branch_code STRING, customer_name STRING, product_name STRING, category_name STRING, quantity DECIMAL(18,3),
  unit_price DECIMAL(18,4), line_total DECIMAL(18,4), order_total DECIMAL(18,4))
RETURN
  SELECT sales_order_item_id, sales_order_id, order_number, order_date, status, branch_code, customer_name,
         product_name, category_name, quantity, unit_price, line_total, order_total
  FROM live_sales_report_lines
  WHERE order_date >= CAST(start_date AS TIMESTAMP_NTZ) AND order_date < CAST(date_add(end_date, 1) AS TIMESTAMP_NTZ)
    AND (branch IS NULL OR branch_code = branch)
    AND (category IS NULL OR category_id = category)
"""

PRODUCTION_PERFORMANCE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION production_performance(period_start DATE, period_end DATE, branch STRING DEFAULT NULL)
RETURNS TABLE (
  production_order_id BIGINT, order_number STRING, product_name STRING, branch_code STRING, status STRING,
  start_date DATE, end_date DATE, duration_days INT, planned_qty DECIMAL(18,3), produced_qty DECIMAL(18,3),
  shortfall DECIMAL(18,3), attainment DECIMAL(5,1))
RETURN
  SELECT production_order_id, order_number, product_name, branch_code, status, start_date, end_date, duration_days,
         planned_qty, produced_qty, planned_qty - produced_qty, attainment
  FROM production_order_details_all
  WHERE start_date BETWEEN period_start AND period_end AND (branch IS NULL OR branch_code = branch)
"""

#: Arguments and condition of each branch report's table function, over the view of its rows.
BRANCH_REPORTS = {
    "period_comparison": ("branch STRING DEFAULT NULL", "true"),
    "supplier_delivery": ("branch STRING DEFAULT NULL", "true"),
    "stock_report": (
        "branch STRING DEFAULT NULL, category BIGINT DEFAULT NULL, only_low BOOLEAN DEFAULT true",
        "(category IS NULL OR category_id = category) AND (NOT only_low OR on_hand_qty <= min_stock_level * 1.5)",
    ),
    "customer_rfm": ("branch STRING DEFAULT NULL, wanted_segment STRING DEFAULT NULL", "(wanted_segment IS NULL OR segment = wanted_segment)"),
}


def branch_report_rows(t: Tables, years: tuple[int, int] = (2023, 2024), as_of: str = kpis.AS_OF) -> dict[str, DataFrame]:
    """The rows of each branch report for all branches, with what its filters need.

    ``years`` are compared with each other; supplier delivery covers the second.
    Customers carry the code of their home branch.
    """
    homes = t.partner.select(F.col("partner_id").alias("customer_id"), "branch_id").join(
        views.branches(t).select("branch_id", "branch_code"), "branch_id"
    )
    return {
        "period_comparison": reports.period_comparison(t, *years),
        "supplier_delivery": reports.supplier_delivery(t, years[1]),
        "stock_report": reports.stock_report(t, only_low=False).join(t.product.select("product_id", "category_id"), "product_id"),
        "customer_rfm": kpis.customer_rfm(t, as_of).join(homes.drop("branch_id"), "customer_id", "left"),
    }


def register_branch_reports(t: Tables) -> None:
    """Offer the four branch reports as SQL table functions with optional filters."""
    columns = {
        "period_comparison": reports.period_comparison(t).schema,
        "supplier_delivery": reports.supplier_delivery(t).schema,
        "stock_report": reports.stock_report(t).schema,
        "customer_rfm": kpis.customer_rfm(t).schema,
    }
    for name, rows in branch_report_rows(t).items():
        rows.createOrReplaceTempView(f"{name}_rows")
        arguments, condition = BRANCH_REPORTS[name]
        returned = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in columns[name])
        t.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS TABLE ({returned}) "
            f"RETURN SELECT {', '.join(columns[name].names)} FROM {name}_rows WHERE (branch IS NULL OR branch_code = branch) AND {condition}"
        )


def register_catalog(t: Tables) -> list[str]:
    """Register base tables, views and report functions in the session; returns the view names."""
    spark = t.spark
    names = []
    for name in BASE_TABLES:
        t[name].createOrReplaceTempView(name)
        names.append(name)
    for name, build in VIEWS.items():
        build(t).createOrReplaceTempView(name)
        names.append(name)
    lines = views.sales_line_facts(t, order_filter=is_live()).withColumn("line_total", line_total())
    lines.createOrReplaceTempView("live_sales_report_lines")
    details = views.production_order_details(t)
    end_dates = t.production_order.select("production_order_id", F.to_date("end_date").alias("end_date"))
    details.join(end_dates, "production_order_id").createOrReplaceTempView("production_order_details_all")
    spark.sql(SALES_REPORT_FUNCTION)
    spark.sql(PRODUCTION_PERFORMANCE_FUNCTION)
    register_branch_reports(t)
    return names
