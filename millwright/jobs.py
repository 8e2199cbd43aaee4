"""Runnable jobs: one function per report, view or posting run, taking (spark, path).

``path`` is the folder holding the operating tables as
``<path>/<table>.parquet``. Each job loads the tables lazily, applies its
operator with the business defaults (report periods, as-of stamps) and returns
a lazy DataFrame; jobs that must also write (snapshots, clean tables, new
table versions) write beneath the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import dashboard, document_lines, kpis, ledger, listings, materials, numbering, posting, quality, reports, snapshots, views
from millwright.operators import stored_documents as stored
from millwright.plans import documents, maintenance, postings
from millwright.session import checkpoint_root, scratch_path
from millwright.sources.tables import load_tables


# Detail views ---------------------------------------------------------------


def sales_lines(spark: SparkSession, path: str) -> DataFrame:
    return views.sales_lines(load_tables(spark, path))


def purchase_receipts(spark: SparkSession, path: str) -> DataFrame:
    return views.purchase_receipts(load_tables(spark, path))


def _tables(spark: SparkSession, path: str, *names: str) -> list[DataFrame]:
    return [spark.read.parquet(f"{path}/{name}.parquet") for name in names]


def shipment_lines(spark: SparkSession, path: str) -> DataFrame:
    return document_lines.shipment_lines(*_tables(spark, path, "document", "document_line", "sales_order", "branch", "partner", "product"))


def purchase_lines(spark: SparkSession, path: str) -> DataFrame:
    names = ("document_line", "purchase_order", "goods_receipt", "partner", "branch", "product", "category")
    return document_lines.purchase_lines(*_tables(spark, path, *names))


def production_order_details(spark: SparkSession, path: str) -> DataFrame:
    return views.production_order_details(load_tables(spark, path))


def stock_status(spark: SparkSession, path: str) -> DataFrame:
    return views.stock_status(load_tables(spark, path))


def stock_movement_details(spark: SparkSession, path: str) -> DataFrame:
    return views.stock_movement_details(load_tables(spark, path))


def critical_stock(spark: SparkSession, path: str) -> DataFrame:
    return views.critical_stock(load_tables(spark, path))


# Aggregate views --------------------------------------------------------------


def kpi_summary(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_summary(load_tables(spark, path))


def operations_kpis(spark: SparkSession, path: str) -> DataFrame:
    return kpis.operations_kpis(load_tables(spark, path))


def supplier_performance(spark: SparkSession, path: str) -> DataFrame:
    return kpis.supplier_performance(load_tables(spark, path))


def customer_analysis(spark: SparkSession, path: str) -> DataFrame:
    return kpis.customer_analysis(load_tables(spark, path))


def branch_summary(spark: SparkSession, path: str) -> DataFrame:
    return kpis.branch_summary(load_tables(spark, path))


def product_sales(spark: SparkSession, path: str) -> DataFrame:
    return kpis.product_sales(load_tables(spark, path))


def monthly_cash_flow(spark: SparkSession, path: str) -> DataFrame:
    return kpis.monthly_cash_flow(load_tables(spark, path))


# Parameterised reports ----------------------------------------------------------


def sales_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.sales_report(load_tables(spark, path), start="2024-01-01", end="2024-03-31")


def period_comparison(spark: SparkSession, path: str) -> DataFrame:
    return reports.period_comparison(load_tables(spark, path), year1=2023, year2=2024)


def supplier_delivery(spark: SparkSession, path: str) -> DataFrame:
    return reports.supplier_delivery(load_tables(spark, path), year=2024)


def stock_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.stock_report(load_tables(spark, path), only_low=True)


def customer_rfm(spark: SparkSession, path: str) -> DataFrame:
    return kpis.customer_rfm(load_tables(spark, path), as_of="2025-01-01 00:00:00")


def production_performance(spark: SparkSession, path: str) -> DataFrame:
    return reports.production_performance(load_tables(spark, path), start="2024-01-01", end="2024-12-31")


# Snapshots ------------------------------------------------------------------------


def monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    return snapshots.monthly_sales(load_tables(spark, path))


def monthly_purchasing(spark: SparkSession, path: str) -> DataFrame:
    return snapshots.monthly_purchasing(load_tables(spark, path))


def monthly_production(spark: SparkSession, path: str) -> DataFrame:
    return snapshots.monthly_production(load_tables(spark, path))


def monthly_stock(spark: SparkSession, path: str) -> DataFrame:
    return snapshots.monthly_stock(load_tables(spark, path))


def product_performance(spark: SparkSession, path: str) -> DataFrame:
    return snapshots.product_performance(load_tables(spark, path))


def approx_monthly_distinct_customers(spark: SparkSession, path: str) -> DataFrame:
    return snapshots.approx_monthly_distinct_customers(load_tables(spark, path))


# Stock ledger -----------------------------------------------------------------------


def negative_stock_violations(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return ledger.negative_stock_violations(t.inventory_balance, t.stock_movement)


def ledger_totals(spark: SparkSession, path: str) -> DataFrame:
    return ledger.ledger_totals(load_tables(spark, path))


def warehouse_totals(spark: SparkSession, path: str) -> DataFrame:
    return ledger.warehouse_totals(load_tables(spark, path))


def reconcile_inventory(spark: SparkSession, path: str) -> DataFrame:
    return ledger.reconcile_inventory(load_tables(spark, path))


# Document numbering -------------------------------------------------------------------


def backfill_document_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Number every document and write the numbers back to the document tables."""
    return postings.run_backfill_numbers(load_tables(spark, path), scratch_path(spark, "numbering"))


def rebuild_number_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the numbering counters and replace the stored counter table."""
    return postings.run_rebuild_sequences(load_tables(spark, path), scratch_path(spark, "numbering"))


# Listings and profiles ------------------------------------------------------------------


def product_catalog(spark: SparkSession, path: str) -> DataFrame:
    return listings.product_catalog(load_tables(spark, path))


def category_tree(spark: SparkSession, path: str) -> DataFrame:
    return listings.category_tree(load_tables(spark, path))


def document_register(spark: SparkSession, path: str) -> DataFrame:
    return listings.document_register(load_tables(spark, path))


def recent_movements(spark: SparkSession, path: str) -> DataFrame:
    return listings.recent_movements(load_tables(spark, path), n=50)


def table_counts(spark: SparkSession, path: str) -> DataFrame:
    return listings.table_counts(load_tables(spark, path))


def movement_type_counts(spark: SparkSession, path: str) -> DataFrame:
    return listings.movement_type_counts(load_tables(spark, path), years=(2022, 2023, 2024))


def quantity_profile(spark: SparkSession, path: str) -> DataFrame:
    return listings.quantity_profile(load_tables(spark, path), 2022, 2024)


def revenue_by_period(spark: SparkSession, path: str) -> DataFrame:
    return listings.revenue_by_period(load_tables(spark, path), grain="month")


def product_order_counts(spark: SparkSession, path: str) -> DataFrame:
    return listings.product_order_counts(load_tables(spark, path), year=2024)


def parse_document_numbers(spark: SparkSession, path: str) -> DataFrame:
    return listings.parse_document_numbers(load_tables(spark, path))


def partner_directory(spark: SparkSession, path: str) -> DataFrame:
    """Partners with the roles their documents show (customer on sales, supplier on purchases)."""
    t = load_tables(spark, path)
    return listings.partner_directory(t.partner, stored.partner_roles(t))


# Dashboards ---------------------------------------------------------------------------------


def branch_scoped_cash_flow(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.branch_scoped_cash_flow(load_tables(spark, path), ["KRV-001"])


def sales_month_over_month(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.sales_month_over_month(load_tables(spark, path))


def purchase_status_funnel(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.purchase_status_funnel(load_tables(spark, path))


def stock_by_category(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.stock_by_category(load_tables(spark, path))


def production_status_mix(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.production_status_mix(load_tables(spark, path))


def production_completion_ratio(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.production_completion_ratio(load_tables(spark, path))


def planned_vs_actual_production(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.planned_vs_actual_production(load_tables(spark, path))


def customer_ranking(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.customer_ranking(load_tables(spark, path))


def product_revenue_share(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.product_revenue_share(load_tables(spark, path))


# Data quality -------------------------------------------------------------------------------


def audit_constraints(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_constraints(load_tables(spark, path))


def complete_inventory_grid(spark: SparkSession, path: str) -> DataFrame:
    """Open zero balances for missing active pairs and append them to the balance table."""
    t = load_tables(spark, path)
    return postings.run_append(t, "inventory_balance", quality.complete_inventory_grid(t), scratch_path(spark, "inventory_grid"))


def unsold_products(spark: SparkSession, path: str) -> DataFrame:
    return quality.unsold_products(load_tables(spark, path), year=2024)


def default_warehouse(spark: SparkSession, path: str) -> DataFrame:
    return quality.default_warehouse(load_tables(spark, path))


def active_bom(spark: SparkSession, path: str) -> DataFrame:
    """Active bill of materials per product."""
    t = load_tables(spark, path)
    return quality.active_bom(stored.boms(t))



# Posting ----------------------------------------------------------------------------------------


def recalc_order_totals(spark: SparkSession, path: str) -> DataFrame:
    """Recompute order totals, flag differences and write a sales order version with the new totals."""
    return postings.run_recalc_totals(load_tables(spark, path), scratch_path(spark, "order_totals"))


def roll_up_fulfilment(spark: SparkSession, path: str) -> DataFrame:
    """Roll shipped quantities up to order statuses and write the new sales order version."""
    return postings.run_roll_up(load_tables(spark, path), scratch_path(spark, "fulfilment"))


# Jobs that write new table versions ------------------------------------------------------------


def refresh_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.refresh_snapshots_job(spark, path)


def load_base_tables(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.load_base_tables_job(spark, path)


def apply_stock_movements(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.apply_stock_movements_job(spark, path)


def purge_documents_by_year(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.purge_documents_by_year_job(spark, path)


def repair_production_dates(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.repair_production_dates_job(spark, path)


def purge_documents_by_number(spark: SparkSession, path: str) -> DataFrame:
    """Delete every order of one branch's numbers with all that hangs on it."""
    return maintenance.purge_documents_by_number_job(spark, path)


def derive_movements(spark: SparkSession, path: str) -> DataFrame:
    """Ledger rows for posted receipts and shipments, production output and the components it took, numbered after the last movement id."""
    t = load_tables(spark, path)
    receipts = t.goods_receipt.filter("status = 'POSTED'").select("receipt_id", "warehouse_id", F.col("receipt_date").alias("doc_date"))
    shipments = stored.shipments(t).filter("status = 'POSTED'").select("shipment_id", "warehouse_id", F.col("shipment_date").alias("doc_date"))
    rows = ledger.derive_movements(
        receipt_lines=stored.receipt_items(t).join(receipts, "receipt_id").withColumnsRenamed({"receipt_id": "ref_id", "quantity": "qty"}),
        shipment_lines=stored.shipment_items(t).join(shipments, "shipment_id").withColumnsRenamed({"shipment_id": "ref_id", "quantity": "qty"}),
        output=ledger.output_rows_from_orders(t.production_order),
        components=ledger.component_rows_from_orders(t.production_order, stored.bom_items(t)),
    )
    last_id = t.stock_movement.agg(F.max("movement_id")).first()[0] or 0
    ranked = ledger.assign_ids(rows.drop("movement_id"), "movement_id", last_id, ["movement_date", "ref_type", "ref_id", "product_id", "qty_in", "qty_out"])
    return ranked.select(*[c.split()[0] for c in ledger.MOVEMENT_COLUMNS.split(", ")])


def material_shortages(spark: SparkSession, path: str) -> DataFrame:
    """Components that open production orders need and their source warehouse lacks."""
    t = load_tables(spark, path)
    return ledger.material_shortages(t, stored.bom_items(t))


def plan_materials(spark: SparkSession, path: str) -> DataFrame:
    """What to make and what to buy for all open sales orders, through bills within bills, after stock."""
    checkpoint_root(spark)
    t = load_tables(spark, path)
    lines = materials.active_bill_lines(stored.boms(t), stored.bom_items(t))
    return materials.plan_materials(materials.open_sales(t.sales_order, t.sales_order_item), t.inventory_balance, lines)


def component_requirements(spark: SparkSession, path: str) -> DataFrame:
    """Components that the produced output took by its bill of materials."""
    t = load_tables(spark, path)
    return ledger.component_requirements(t.production_order, stored.bom_items(t))


def bom_listing(spark: SparkSession, path: str) -> DataFrame:
    """Bills of materials with their components."""
    t = load_tables(spark, path)
    return listings.bom_listing(stored.boms(t), stored.bom_items(t), t.product)


def address_directory(spark: SparkSession, path: str) -> DataFrame:
    """Partner addresses with district, town and city where known."""
    t = load_tables(spark, path)
    return listings.address_directory(t.partner, stored.partner_addresses(t))


def partners_without_address(spark: SparkSession, path: str) -> DataFrame:
    """Partner and active role pairs without any address, with the type of address to create."""
    t = load_tables(spark, path)
    return quality.partners_without_address(stored.partner_roles(t).filter("is_active"), stored.partner_addresses(t))


# Requests applied to the tables -------------------------------------------------------------------


def create_purchase_orders(spark: SparkSession, path: str) -> DataFrame:
    return documents.create_purchase_orders(load_tables(spark, path), scratch_path(spark, "purchase_orders"))


def create_sales_orders(spark: SparkSession, path: str) -> DataFrame:
    return documents.create_sales_orders(load_tables(spark, path), scratch_path(spark, "sales_orders"))


def create_production_orders(spark: SparkSession, path: str) -> DataFrame:
    return documents.create_production_orders(load_tables(spark, path), scratch_path(spark, "production_orders"))


def add_order_items(spark: SparkSession, path: str) -> DataFrame:
    return documents.add_order_items(load_tables(spark, path), scratch_path(spark, "order_items"))


def create_shipments(spark: SparkSession, path: str) -> DataFrame:
    return documents.create_shipments(load_tables(spark, path), scratch_path(spark, "shipments"))


def add_shipment_items(spark: SparkSession, path: str) -> DataFrame:
    return documents.add_shipment_items(load_tables(spark, path), scratch_path(spark, "shipment_items"))


def post_shipments(spark: SparkSession, path: str) -> DataFrame:
    return documents.post_shipments(load_tables(spark, path), scratch_path(spark, "shipment_postings"))


def post_goods_receipts(spark: SparkSession, path: str) -> DataFrame:
    return documents.post_goods_receipts(load_tables(spark, path), scratch_path(spark, "receipt_postings"))


def close_posting_day(spark: SparkSession, path: str) -> DataFrame:
    return documents.close_posting_day(load_tables(spark, path), scratch_path(spark, "posting_day"))


def prepare_goods_receipts(spark: SparkSession, path: str) -> DataFrame:
    return documents.prepare_goods_receipts(load_tables(spark, path), scratch_path(spark, "goods_receipts"))


def status_labels(spark: SparkSession, path: str, locale: str = "tr") -> DataFrame:
    """Every status, movement type and document type in use, with its display label and row count."""
    return listings.code_labels(load_tables(spark, path), locale)


def calendar(spark: SparkSession, path: str) -> DataFrame:
    """Calendar dimension covering every day from the first to the last stored ledger movement."""
    from millwright.operators import masterdata

    return masterdata.calendar_for(load_tables(spark, path).stock_movement, "movement_date")
