"""Runs that load reported master data: partners, their roles and their addresses.

Every run writes what it adds or changes to a store as one step and says what
became of each report. Run again on its own result, it adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.sequence import global_row_number
from millwright.operators import masterdata, stored_documents as stored
from millwright.plans.documents import as_rows
from millwright.sources.store import write_tables
from millwright.sources.tables import Tables


def _new_rows(t: Tables, table: str, rows: DataFrame, order: list[str], **values) -> DataFrame:
    """Rows of a table with ids, its first column, after the largest stored one."""
    key = t[table].columns[0]
    last = t[table].agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    return as_rows(t, table, global_row_number(rows, order, "_rank"), **{key: last + F.col("_rank")}, **values)


def load_partners(t: Tables, reports: DataFrame, order: list[str], store: str) -> DataFrame:
    """Add reported partners known neither by name nor by tax number.

    ``reports`` has columns of ``partner`` and is decided in the order of
    ``order``. Names are equal without regard to case and trailing spaces; an
    empty tax number is none. Returns the reports with an ``outcome``: ``no_name``,
    ``name_known``, ``tax_number_known`` or ``added``.
    """
    nameless = F.coalesce(F.trim("partner_name") == "", F.lit(True))
    tax = F.when(F.col("tax_number") != "", F.col("tax_number"))
    decided = masterdata.insert_missing(t.partner, reports.filter(~nameless), order, name=masterdata.name_key("partner_name"), tax_number=tax)
    decided = decided.checkpoint(eager=True)
    write_tables(t.spark, store, {}, {"partner": _new_rows(t, "partner", decided.filter("added"), order)})
    outcome = F.coalesce(F.concat("known_by", F.lit("_known")), F.lit("added"))
    return decided.select(*reports.columns, outcome.alias("outcome")).unionByName(reports.filter(nameless).withColumn("outcome", F.lit("no_name")))


def load_partner_roles(t: Tables, reports: DataFrame, store: str) -> DataFrame:
    """Give partners the roles reported under their names (``seq``, ``name``, ``role_type``); see ``masterdata.add_roles``."""
    held = stored.partner_roles(t).withColumnRenamed("role", "role_type")
    out = masterdata.add_roles(t.partner, held, reports).checkpoint(eager=True)
    new = _new_rows(t, "partner_detail", out.filter("outcome = 'added'"), ["seq", "partner_id"], detail_type=F.lit("ROLE"), is_active=F.lit(True))
    write_tables(t.spark, store, {}, {"partner_detail": new})
    return out


def merge_partner_addresses(t: Tables, reports: DataFrame, store: str) -> DataFrame:
    """Merge reported addresses into those of known partners; see ``masterdata.merge_addresses``.

    Reports without a type are passed over; those of unknown partners are
    written as ``unmatched_address``. Returns all addresses of the partners and
    types that were reported.
    """
    typed = reports.filter("address_type IS NOT NULL")
    known = typed.join(t.partner.select("partner_id"), "partner_id", "left_semi")
    merged = masterdata.merge_addresses(stored.partner_addresses(t), known).checkpoint(eager=True)
    # of an address stored several times only the row with the smallest id is primary
    text = {name: F.coalesce(name, F.lit("")) for name in masterdata.ADDRESS[2:]}
    one = stored.partner_addresses(t).withColumns(text).groupBy(*masterdata.ADDRESS).agg(F.min("partner_detail_id").alias("_kept"))
    changed = merged.filter("NOT is_new").join(one, masterdata.ADDRESS).select(*masterdata.ADDRESS, F.col("is_primary").alias("_primary"), "_kept")
    addresses = stored.partner_addresses(t).withColumns({f"_{name}": column for name, column in text.items()})
    changed = changed.withColumnsRenamed({name: f"_{name}" for name in text})
    addresses = addresses.join(changed, [*masterdata.ADDRESS[:2], *[f"_{name}" for name in text]], "left")
    flag = F.when(F.col("_kept").isNull(), F.col("is_primary")).otherwise(F.col("_primary") & (F.col("_kept") == F.col("partner_detail_id")))
    kept = t.partner_detail.filter("detail_type <> 'ADDRESS'").unionByName(addresses.withColumn("is_primary", flag).select(t.partner_detail.columns))
    new = _new_rows(t, "partner_detail", merged.filter("is_new"), masterdata.ADDRESS, detail_type=F.lit("ADDRESS"))
    unmatched = reports.join(t.partner.select("partner_id"), "partner_id", "left_anti")
    write_tables(t.spark, store, {"partner_detail": kept.unionByName(new)}, {"unmatched_address": unmatched})
    return merged.select(*masterdata.ADDRESS, "is_primary")
