"""Every branch's pack of reports: period comparison, supplier delivery, stock and customer value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.plans.sql_catalog import branch_report_rows, register_branch_reports
from millwright.session import scratch_path
from millwright.sources.store import publish, write_version
from millwright.sources.tables import load_tables


def branch_report_pack(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Write the four reports with one folder per branch and count the rows of each.

    All branches' rows of a report come from one pass, not from a run per
    branch. Every branch code is listed for every report, with 0 rows where the
    report is empty. The reports are also offered as SQL table functions.
    """
    t = load_tables(spark, path)
    register_branch_reports(t)
    store = store or scratch_path(spark, "branch_reports")
    codes = t.branch.select("branch_code").distinct()
    versions, counts = {}, []
    for name, rows in branch_report_rows(t).items():
        rows = rows.where("branch_code is not null").withColumn("branch", F.col("branch_code"))
        versions[name] = write_version(rows, store, name, partition_by=["branch"])
        written = spark.read.schema(rows.schema).parquet(f"{store}/{name}/{versions[name]}")
        found = written.groupBy("branch_code").agg(F.count("*").alias("row_count"))
        counts.append(codes.join(found, "branch_code", "left").select(F.lit(name).alias("report_name"), "branch_code", F.coalesce("row_count", F.lit(0)).alias("row_count")))
    publish(spark, store, versions)
    return reduce(DataFrame.unionAll, counts)
