"""Reports called from Spark SQL return what the DataFrame jobs return."""

from __future__ import annotations

from millwright import jobs
from millwright.plans.branch_reports import branch_report_pack
from millwright.plans.sql_catalog import register_catalog
from millwright.sources.tables import load_tables


def test_sql_table_functions_match_the_jobs(spark, sf_small):
    names = register_catalog(load_tables(spark, sf_small))
    assert "sales_lines" in names and "sales_order" in names
    via_sql = spark.sql("SELECT * FROM sales_report(DATE'2024-01-01', DATE'2024-03-31')").collect()
    assert sorted(map(tuple, via_sql)) == sorted(map(tuple, jobs.sales_report(spark, sf_small).collect()))
    one_branch = spark.sql("SELECT DISTINCT branch_code FROM sales_report(start_date => DATE'2024-01-01', end_date => DATE'2024-12-31', branch => 'KRV-001')").collect()
    assert [r[0] for r in one_branch] == ["KRV-001"]
    prod = spark.sql("SELECT * FROM production_performance(DATE'2024-01-01', DATE'2024-12-31')").collect()
    assert sorted(map(tuple, prod)) == sorted(map(tuple, jobs.production_performance(spark, sf_small).collect()))
    assert spark.sql("SELECT count(*) FROM kpi_summary").first()[0] == 1
