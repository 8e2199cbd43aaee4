"""A store of table versions in which one run changes several tables at once.

A run writes its tables as new folders (``<store>/<table>/<version>``) and then
appends one file to the store's log that names them all. Readers follow the
log, so they see every change of a run or none. A version either replaces its
table or adds rows to it; an addition costs what it adds, however large the
table is. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_COLUMNS = "entry string, table_name string, version string, adds boolean"


def _log(store: str) -> str:
    return os.path.join(store, "_published")


def new_version_name() -> str:
    """A name that sorts by creation time and never repeats."""
    return f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, store: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write rows to a new folder of a table; readers don't see it before ``publish``."""
    version = new_version_name()
    df.write.mode("errorifexists").parquet(os.path.join(store, table, version), partitionBy=partition_by)
    return version


def publish(spark: SparkSession, store: str, replaced: dict[str, str], added: dict[str, str] | None = None) -> None:
    """Make written versions current together: one file with one line for each table."""
    entry = new_version_name()
    lines = [(entry, table, version, False) for table, version in replaced.items()]
    lines += [(entry, table, version, True) for table, version in (added or {}).items()]
    spark.createDataFrame(lines, LOG_COLUMNS).coalesce(1).write.mode("append").json(_log(store))


def write_tables(spark: SparkSession, store: str, replaced: dict[str, DataFrame], added: dict[str, DataFrame] | None = None) -> None:
    """Write all tables of a run, then publish them as one step."""
    written = [{name: write_version(df, store, name) for name, df in group.items()} for group in (replaced, added or {})]
    publish(spark, store, *written)


def current_versions(spark: SparkSession, store: str) -> dict[str, tuple[bool, list[str]]]:
    """Per table of a store: whether it was replaced, and the folders that make up its rows now.

    A store without a log is empty.
    """
    try:
        log = spark.read.schema(LOG_COLUMNS).json(_log(store))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    replaced = log.where(~F.col("adds")).groupBy("table_name").agg(F.max("entry").alias("since"))
    live = log.join(replaced, "table_name", "left").where(F.col("since").isNull() | (F.col("entry") >= F.col("since")))
    folders = live.groupBy("table_name").agg(F.count("since").alias("replaced"), F.sort_array(F.collect_list("version")).alias("versions"))
    return {row.table_name: (row.replaced > 0, [os.path.join(store, row.table_name, v) for v in row.versions]) for row in folders.collect()}


def read_current(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The current rows that a store holds of a table."""
    _, folders = current_versions(spark, store)[table]
    return spark.read.parquet(*folders)
