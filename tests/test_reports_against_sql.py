"""Views, KPIs, reports and snapshots compared with their reference SQL.

Each case runs the job on the stored tables and the SQL in DuckDB over the same
files, on the regular sample and on the small sample with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from millwright import jobs
from millwright.operators import document_lines_sql, kpis_sql, ledger_sql, listings_sql, posting_sql, snapshots_sql, views_sql
from millwright.plans import maintenance_sql
from tests.conftest import data_root
from tests.oracle import compare, duckdb_over

CASES = {
    "sales_lines": views_sql.SALES_LINES_SQL,
    "purchase_receipts": views_sql.PURCHASE_RECEIPTS_SQL,
    "production_order_details": views_sql.PRODUCTION_ORDER_DETAILS_SQL,
    "stock_status": views_sql.STOCK_STATUS_SQL,
    "critical_stock": views_sql.CRITICAL_STOCK_SQL,
    "stock_report": views_sql.STOCK_REPORT_SQL,
    "stock_movement_details": views_sql.STOCK_MOVEMENT_DETAILS_SQL,
    "kpi_summary": kpis_sql.KPI_SUMMARY_SQL,
    "operations_kpis": kpis_sql.OPERATIONS_KPIS_SQL,
    "supplier_performance": kpis_sql.SUPPLIER_PERFORMANCE_SQL,
    "customer_analysis": kpis_sql.CUSTOMER_ANALYSIS_SQL,
    "customer_rfm": kpis_sql.CUSTOMER_RFM_SQL,
    "branch_summary": kpis_sql.BRANCH_SUMMARY_SQL,
    "product_sales": kpis_sql.PRODUCT_SALES_SQL,
    "monthly_cash_flow": kpis_sql.MONTHLY_CASH_FLOW_SQL,
    "sales_report": kpis_sql.SALES_REPORT_SQL,
    "period_comparison": kpis_sql.PERIOD_COMPARISON_SQL,
    "supplier_delivery": kpis_sql.SUPPLIER_DELIVERY_SQL,
    "production_performance": kpis_sql.PRODUCTION_PERFORMANCE_SQL,
    "monthly_sales": snapshots_sql.MONTHLY_SALES_SQL,
    "monthly_purchasing": snapshots_sql.MONTHLY_PURCHASING_SQL,
    "monthly_production": snapshots_sql.MONTHLY_PRODUCTION_SQL,
    "monthly_stock": snapshots_sql.MONTHLY_STOCK_SQL,
    "product_performance": snapshots_sql.PRODUCT_PERFORMANCE_SQL,
    "negative_stock_violations": ledger_sql.NEGATIVE_STOCK_VIOLATIONS_SQL,
    "ledger_totals": ledger_sql.LEDGER_TOTALS_SQL,
    "warehouse_totals": ledger_sql.WAREHOUSE_TOTALS_SQL,
    "reconcile_inventory": ledger_sql.RECONCILE_INVENTORY_SQL,
    "backfill_document_numbers": ledger_sql.BACKFILL_DOCUMENT_NUMBERS_SQL,
    "rebuild_number_sequences": ledger_sql.REBUILD_NUMBER_SEQUENCES_SQL,
    "product_catalog": listings_sql.PRODUCT_CATALOG_SQL,
    "category_tree": listings_sql.CATEGORY_TREE_SQL,
    "document_register": listings_sql.DOCUMENT_REGISTER_SQL,
    "recent_movements": listings_sql.RECENT_MOVEMENTS_SQL,
    "table_counts": listings_sql.TABLE_COUNTS_SQL,
    "movement_type_counts": listings_sql.MOVEMENT_TYPE_COUNTS_SQL,
    "quantity_profile": listings_sql.QUANTITY_PROFILE_SQL,
    "revenue_by_period": listings_sql.REVENUE_BY_PERIOD_SQL,
    "product_order_counts": listings_sql.PRODUCT_ORDER_COUNTS_SQL,
    "parse_document_numbers": listings_sql.PARSE_DOCUMENT_NUMBERS_SQL,
    "branch_scoped_cash_flow": listings_sql.BRANCH_SCOPED_CASH_FLOW_SQL,
    "sales_month_over_month": listings_sql.SALES_MONTH_OVER_MONTH_SQL,
    "purchase_status_funnel": listings_sql.PURCHASE_STATUS_FUNNEL_SQL,
    "production_status_mix": listings_sql.PRODUCTION_STATUS_MIX_SQL,
    "stock_by_category": listings_sql.STOCK_BY_CATEGORY_SQL,
    "production_completion_ratio": listings_sql.PRODUCTION_COMPLETION_RATIO_SQL,
    "planned_vs_actual_production": listings_sql.PLANNED_VS_ACTUAL_PRODUCTION_SQL,
    "customer_ranking": listings_sql.CUSTOMER_RANKING_SQL,
    "product_revenue_share": listings_sql.PRODUCT_REVENUE_SHARE_SQL,
    "complete_inventory_grid": listings_sql.COMPLETE_INVENTORY_GRID_SQL,
    "unsold_products": listings_sql.UNSOLD_PRODUCTS_SQL,
    "default_warehouse": listings_sql.DEFAULT_WAREHOUSE_SQL,
    "audit_constraints": listings_sql.AUDIT_CONSTRAINTS_SQL,
    "recalc_order_totals": posting_sql.RECALC_ORDER_TOTALS_SQL,
    "roll_up_fulfilment": posting_sql.ROLL_UP_FULFILMENT_SQL,
    "refresh_snapshots": maintenance_sql.REFRESH_SNAPSHOTS_SQL,
    "load_base_tables": maintenance_sql.LOAD_BASE_TABLES_SQL,
    "apply_stock_movements": maintenance_sql.APPLY_STOCK_MOVEMENTS_SQL,
    "purge_documents_by_year": maintenance_sql.PURGE_DOCUMENTS_BY_YEAR_SQL,
    "purge_documents_by_number": maintenance_sql.PURGE_DOCUMENTS_BY_NUMBER_SQL,
    "material_shortages": ledger_sql.MATERIAL_SHORTAGES_SQL,
    "prepare_goods_receipts": document_lines_sql.AWAITED_PURCHASE_LINES_SQL,
    "repair_production_dates": maintenance_sql.REPAIR_PRODUCTION_DATES_SQL,
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sample):
    path = os.path.join(data_root(), sample)
    df = getattr(jobs, name)(spark, path)
    problems = compare(df, duckdb_over(path), CASES[name])
    assert not problems, problems
