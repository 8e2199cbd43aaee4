"""Branch scoping carries through operators that have no branch column."""

from __future__ import annotations

import pandas as pd

from millwright.operators import dashboard, kpis, ledger
from millwright.sources.tables import load_tables


def test_scoped_bundle_limits_kpis_and_ledger_to_allowed_branches(spark, sf_small):
    t = load_tables(spark, sf_small)
    scoped = dashboard.scope_to_branches(t, ["ALM-001"])
    branch = pd.read_parquet(f"{sf_small}/branch.parquet")
    allowed = set(branch[branch.branch_code == "ALM-001"].branch_id)
    so = pd.read_parquet(f"{sf_small}/sales_order.parquet")
    live = so[so.branch_id.isin(allowed) & so.status.notna() & (so.status != "CANCELLED")]
    assert kpis.kpi_summary(scoped).first()["sales_live"] == len(live)
    wh = pd.read_parquet(f"{sf_small}/warehouse.parquet")
    allowed_wh = set(wh[wh.branch_id.isin(allowed)].warehouse_id)
    keys = {r["warehouse_id"] for r in ledger.ledger_totals(scoped).collect()}
    assert keys and keys <= allowed_wh
