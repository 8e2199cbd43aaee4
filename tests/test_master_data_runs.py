"""Master-data runs on stored tables: what they write, and that a second run adds nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from millwright.operators import stored_documents as stored
from millwright.plans import masterdata
from millwright.session import scratch_path
from millwright.sources.store import read_current
from millwright.sources.tables import load_tables


def test_partners_and_roles_are_added_once(spark, sf_tiny):
    store = scratch_path(spark, "test")
    before = load_tables(spark, sf_tiny)
    # made-up names, one of them reported twice and one without a name
    reports = before.partner.limit(3).select(
        F.explode(F.array(F.lit("Made-up One"), F.lit("made-up one "), F.lit("Made-up Two"), F.lit(" "))).alias("partner_name"),
        *[c for c in before.partner.columns if c not in ("partner_name", "tax_number")], F.lit(None).cast("string").alias("tax_number"),
    )
    order = ["partner_name", "partner_id"]
    first = masterdata.load_partners(before, reports, order, store)
    assert {r.outcome: r["count"] for r in first.groupBy("outcome").count().collect()} == {"added": 2, "name_known": 7, "no_name": 3}
    after = load_tables(spark, sf_tiny, store)
    assert after.partner.count() == after.partner.select("partner_id").distinct().count() == before.partner.count() + 2
    assert masterdata.load_partners(after, reports, order, store).filter("outcome = 'added'").isEmpty()

    roles = spark.createDataFrame([(1, "MADE-UP ONE", "CARRIER"), (2, "made-up one", "CARRIER"), (3, "nobody at all", "CARRIER")], "seq bigint, name string, role_type string")
    outcomes = lambda t: {r.seq: r.outcome for r in masterdata.load_partner_roles(t, roles, store).collect()}
    assert outcomes(after) == {1: "added", 2: "held", 3: "unknown_partner"}
    assert outcomes(load_tables(spark, sf_tiny, store)) == {1: "held", 2: "held", 3: "unknown_partner"}


def test_merged_addresses_are_stored_with_one_primary(spark, sf_tiny):
    store = scratch_path(spark, "test")
    before = load_tables(spark, sf_tiny)
    reports = stored.partner_addresses(before).select(
        F.col("partner_detail_id").alias("seq"), "partner_id", "address_type", F.concat("address_line", F.lit(" b")).alias("address_line"), "postal_code", F.lit(True).alias("is_primary")
    )
    reports = reports.unionByName(reports.limit(1).withColumn("partner_id", F.lit(-5).cast("bigint")))
    merged = masterdata.merge_partner_addresses(before, reports, store)
    after = load_tables(spark, sf_tiny, store)
    assert after.partner_detail.count() == after.partner_detail.select("partner_detail_id").distinct().count() > before.partner_detail.count()
    primary = stored.partner_addresses(after).filter("is_primary").join(reports, ["partner_id", "address_type"], "left_semi")
    assert primary.groupBy("partner_id", "address_type").count().filter("count > 1").isEmpty()
    assert [r.partner_id for r in read_current(spark, store, "unmatched_address").collect()] == [-5]
    again = masterdata.merge_partner_addresses(after, reports, scratch_path(spark, "test"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
