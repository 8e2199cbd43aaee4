"""Jobs that write: snapshot refresh, clean loads, ledger posting, purges and repairs.

Every job computes all of its outputs from one version of its inputs, writes
them as new table versions and publishes those together as one step (see
``sources.store``). Readers therefore never see half-written or mixed versions,
and a job that fails part-way leaves the current versions untouched.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import QTY_T, conform, ts_literal
from millwright.operators import ledger, quality, snapshots
from millwright.session import scratch_path
from millwright.sources.schemas import BASE_TABLES, KEYS
from millwright.sources.store import publish, read_current, write_tables, write_version
from millwright.sources.tables import Tables, load_tables, read_table

SNAPSHOT_BUILDERS = {
    "monthly_sales": snapshots.monthly_sales,
    "monthly_purchasing": snapshots.monthly_purchasing,
    "monthly_production": snapshots.monthly_production,
    "product_performance": snapshots.product_performance,
}


def refresh_snapshots(t: Tables, out_root: str, refreshed_at: str = snapshots.REFRESHED_AT) -> DataFrame:
    """Rebuild the four monthly snapshots in full, each as a new version partitioned by year.

    Returns rows written per snapshot, counted from the written version.
    """
    spark = t.spark

    def refresh(name: str) -> tuple[str, str, int]:
        version = write_version(SNAPSHOT_BUILDERS[name](t, refreshed_at), out_root, name, partition_by=["year"])
        return name, version, spark.read.parquet(os.path.join(out_root, name, version)).count()

    written = run_concurrently(refresh, list(SNAPSHOT_BUILDERS))
    publish(spark, out_root, {name: version for name, version, _ in written})
    counts = [(name, rows) for name, _, rows in written]
    return spark.createDataFrame(counts, "snapshot_name string, rows_written bigint")


def run_concurrently(task, items: list, workers: int = 4) -> list:
    """Run independent Spark jobs from several driver threads so their stages share the cluster."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(task, items))


def clean_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table's rows with copies counted and a rejection reason.

    Exact repeats collapse into one row (``copies`` counts them); a row is
    rejected when its key is null ('null_key') or another distinct row has
    the same key ('conflicting_key').
    """
    df = read_table(spark, base, name, verify=True)
    keys = list(KEYS[name])
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    # a key-only partial aggregate finds the keys stored more than once (few, so
    # adaptive execution broadcasts them); only their rows and rows with a null
    # key are compared column by column, the rest pass through unshuffled
    keyed = df.filter(~null_key)
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_stored")).filter(F.col("_stored") > 1).select(*keys)
    single = keyed.join(repeated, keys, "left_anti").withColumn("_copies", F.lit(1).cast("long"))
    multi = keyed.join(repeated, keys, "left_semi").unionByName(df.filter(null_key))
    grouped = multi.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = grouped.filter(~null_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("_distinct"))
    flagged_multi = grouped.join(per_key, keys, "left").withColumn(
        "_reason",
        F.when(null_key, F.lit("null_key")).when(F.col("_distinct") > 1, F.lit("conflicting_key")),
    ).drop("_distinct")
    return single.withColumn("_reason", F.lit(None).cast("string")).unionByName(flagged_multi)


def load_base_tables(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Read the raw tables with declared schemas, drop exact repeats, quarantine null or conflicting keys.

    Kept rows are written as typed clean tables (``out_root/clean/<table>``)
    and rejected rows to ``out_root/quarantine/<table>`` with the table name
    and reason. Returns per table: rows read, repeated, rejected and written.
    """
    clean, quarantine = os.path.join(out_root, "clean"), os.path.join(out_root, "quarantine")

    def load(name: str) -> tuple:
        flagged = clean_table(spark, base, name).checkpoint(eager=True)
        columns = [c for c in flagged.columns if not c.startswith("_")]
        kept = write_version(flagged.filter(F.col("_reason").isNull()).select(*columns), clean, name)
        rejected = flagged.filter(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), F.col("_copies").alias("copies"), *columns
        )
        set_aside = write_version(rejected, quarantine, name)
        stats = flagged.agg(
            F.sum("_copies").alias("rows_read"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.col("_reason")).alias("rows_rejected"),
        ).first()
        read_n = stats["rows_read"] or 0
        distinct_n = stats["distinct_rows"] or 0
        rejected_n = stats["rows_rejected"] or 0
        return kept, set_aside, (name, read_n, read_n - distinct_n, rejected_n, distinct_n - rejected_n)

    loaded = run_concurrently(load, list(BASE_TABLES))
    publish(spark, quarantine, {report[0]: version for _, version, report in loaded})
    publish(spark, clean, {report[0]: version for version, _, report in loaded})
    report = [report for _, _, report in loaded]
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_repeated bigint, rows_rejected bigint, rows_written bigint")


def post_stock_batch(t: Tables, movements: DataFrame, out_root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Post a ledger batch to the stored balances, or reject the whole batch.

    The batch is checked in full first; if any key would fall below zero the
    batch and its violating keys are recorded under ``rejected`` and the
    balances stay as they are. Otherwise a new balance version is written.
    Returns the balances that are current after the job.
    """
    balance = t.inventory_balance
    violations = ledger.negative_stock_violations(balance, movements).checkpoint(eager=True)
    if violations.isEmpty():
        write_tables(t.spark, out_root, {"inventory_balance": ledger.apply_movements(balance, movements, as_of)})
        return read_current(t.spark, out_root, "inventory_balance")
    write_tables(t.spark, out_root, {}, {"rejected_batches": violations.withColumn("rejected_at", ts_literal(as_of))})
    return conform(balance, ledger.BALANCE_COLUMNS)


def purge_documents(t: Tables, doomed: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Delete doomed documents with their lines, receipts and ledger rows; report counts.

    ``doomed`` holds per table the distinct keys to delete. New versions of the
    tables are written without them, counting as they are written, and the net
    of the purged movements is taken off the stored balances.
    """
    def write_kept(name: str) -> tuple[str, tuple]:
        keys = doomed[name].distinct()
        counted = Observation()
        marked = t[name].join(keys.withColumn("_doomed", F.lit(True)), keys.columns, "left").observe(
            counted, F.count("_doomed").alias("deleted"), F.count(F.lit(1)).alias("stored")
        )
        version = write_version(marked.where(F.col("_doomed").isNull()).select(t[name].columns), out_root, name)
        deleted, stored = counted.get["deleted"], counted.get["stored"]
        return version, (name, deleted, stored - deleted)

    written = run_concurrently(write_kept, list(doomed))
    purged = t.stock_movement.join(doomed["stock_movement"], ["ref_type", "ref_id"], "left_semi")
    balances = (
        t.inventory_balance.join(ledger.net_movements(purged), ["warehouse_id", "product_id"], "left")
        .withColumn("on_hand_qty", F.when(F.col("delta").isNotNull(), F.coalesce("on_hand_qty", F.lit(0).cast(QTY_T)) - F.col("delta")).otherwise(F.col("on_hand_qty")))
    )
    versions = {row[0]: version for version, row in written}
    versions["inventory_balance"] = write_version(conform(balances, ledger.BALANCE_COLUMNS), out_root, "inventory_balance")
    publish(t.spark, out_root, versions)
    return t.spark.createDataFrame([row for _, row in written], "table_name string, rows_deleted bigint, rows_kept bigint")


def repair_production_dates(t: Tables, out_root: str) -> DataFrame:
    """Fill missing production start dates, write the repaired table and return the repair report."""
    repaired = quality.repair_production_dates(t.production_order)
    write_tables(t.spark, out_root, {"production_order": repaired.drop("repaired")})
    return conform(
        repaired,
        "production_order_id bigint, status string, start_date timestamp_ntz, end_date timestamp_ntz, updated_at timestamp_ntz, repaired boolean",
    )


# Jobs taking (spark, path) ---------------------------------------------------------------


def refresh_snapshots_job(spark: SparkSession, path: str) -> DataFrame:
    return refresh_snapshots(load_tables(spark, path), scratch_path(spark, "snapshots"))


def load_base_tables_job(spark: SparkSession, path: str) -> DataFrame:
    return load_base_tables(spark, path, scratch_path(spark, "base_tables"))


def apply_stock_movements_job(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return post_stock_batch(t, t.stock_movement, scratch_path(spark, "stock_posting"))


def purge_documents_by_year_job(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return purge_documents(t, quality.documents_of_year(t, 2022), scratch_path(spark, "purge"))


def purge_documents_by_number_job(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return purge_documents(t, quality.documents_by_number(t, "SO-DNZ-", "PO-DNZ-", "PRO-DNZ-"), scratch_path(spark, "purge"))


def repair_production_dates_job(spark: SparkSession, path: str) -> DataFrame:
    return repair_production_dates(load_tables(spark, path), scratch_path(spark, "repair"))
