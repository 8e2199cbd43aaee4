"""Document numbering per type, branch and year.

Numbers read TYPE-BBB-YYYY-SEQ and count from 1 within (type, branch, year)
by document date, then id. There are only a handful of such groups (types x
branches x years), so a window partitioned by the group would put a whole
branch-year in one task; ``sequence_within`` numbers them through range
slices instead, and the counter table (one row per group) is small enough to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import conform, ts_literal
from millwright.functions.doc_numbers import format_doc_number
from millwright.functions.sequence import sequence_within
from millwright.operators.views import branches
from millwright.sources.tables import Tables

UNSTARTED_DATE = "2025-01-01 00:00:00"
GROUP = ["doc_type", "branch_id", "year"]
NUMBER_COLUMNS = "doc_type string, doc_id bigint, branch_id int, year int, seq int, doc_number string"
COUNTER_COLUMNS = "doc_type string, branch_id int, year int, last_seq int"


def numbered_documents(t: Tables, types: tuple[str, ...] = ("SO", "PO", "PRO", "GR"), unstarted: str = UNSTARTED_DATE) -> DataFrame:
    """Documents to number: doc_type, doc_id, branch_id, branch_code, doc_date, year.

    SO and PO by order date; PRO by start date, a null start meaning
    ``unstarted``; GR by receipt date under its purchase order's branch.
    Documents without a known branch (or GR without its order) are left out.
    """
    parts = []
    if "SO" in types:
        parts.append(t.sales_order.select(F.lit("SO").alias("doc_type"), F.col("sales_order_id").alias("doc_id"), "branch_id", F.col("order_date").alias("doc_date")))
    if "PO" in types:
        parts.append(t.purchase_order.select(F.lit("PO").alias("doc_type"), F.col("purchase_order_id").alias("doc_id"), "branch_id", F.col("order_date").alias("doc_date")))
    if "PRO" in types:
        parts.append(
            t.production_order.select(
                F.lit("PRO").alias("doc_type"),
                F.col("production_order_id").alias("doc_id"),
                "branch_id",
                F.coalesce(F.col("start_date"), ts_literal(unstarted)).alias("doc_date"),
            )
        )
    if "GR" in types:
        order_branch = t.purchase_order.select("purchase_order_id", "branch_id")
        parts.append(
            t.goods_receipt.join(order_branch, "purchase_order_id").select(
                F.lit("GR").alias("doc_type"), F.col("receipt_id").alias("doc_id"), "branch_id", F.col("receipt_date").alias("doc_date")
            )
        )
    docs = parts[0]
    for p in parts[1:]:
        docs = docs.unionByName(p)
    return docs.join(branches(t).select("branch_id", "branch_code"), "branch_id").withColumn("year", F.year("doc_date"))


def _with_number(df: DataFrame) -> DataFrame:
    return df.withColumn("doc_number", format_doc_number("doc_type", "branch_code", "year", "seq"))


def backfill_document_numbers(t: Tables, types: tuple[str, ...] = ("SO", "PO", "PRO", "GR")) -> DataFrame:
    """Number every document from 1 within type, branch and year, by date then id."""
    docs = numbered_documents(t, types)
    out = _with_number(sequence_within(docs, GROUP, ["doc_date", "doc_id"], "seq"))
    return conform(out, NUMBER_COLUMNS)


def number_sequences(docs: DataFrame) -> DataFrame:
    """Counter per type, branch and year: the number of documents."""
    return conform(docs.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("last_seq")), COUNTER_COLUMNS)


def rebuild_number_sequences(t: Tables, types: tuple[str, ...] = ("SO", "PO", "PRO", "GR")) -> DataFrame:
    """Rebuild the counter table from the stored documents."""
    return number_sequences(numbered_documents(t, types))


def assign_numbers(new_docs: DataFrame, counters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Continue each counter for newly arriving documents.

    ``new_docs`` has doc_type, doc_id, branch_id, branch_code, doc_date and
    year; ``counters`` has doc_type, branch_id, year, last_seq. New keys start
    at 1. Returns (numbered documents, upserted counters).
    """
    local = sequence_within(new_docs, GROUP, ["doc_date", "doc_id"], "_n")
    state = counters.select(*GROUP, F.col("last_seq").alias("_base"))
    numbered = local.join(state, GROUP, "left").withColumn("seq", F.coalesce("_base", F.lit(0)) + F.col("_n"))
    numbered = conform(_with_number(numbered), NUMBER_COLUMNS)
    grown = new_docs.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_added"))
    upserted = counters.join(grown, GROUP, "full_outer").select(
        *GROUP, (F.coalesce("last_seq", F.lit(0)) + F.coalesce("_added", F.lit(0))).alias("last_seq")
    )
    return numbered, conform(upserted, COUNTER_COLUMNS)


def split_documents(t: Tables, cutoff: str, types: tuple[str, ...] = ("SO", "PO", "PRO")) -> tuple[DataFrame, DataFrame]:
    """Documents dated before ``cutoff`` (already numbered) and from it on (arriving)."""
    docs = numbered_documents(t, types)
    cut = ts_literal(cutoff)
    return docs.filter(F.col("doc_date") < cut), docs.filter(F.col("doc_date") >= cut)
