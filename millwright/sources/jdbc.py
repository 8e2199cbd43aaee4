"""Copying tables between an operating SQL database and the cluster over JDBC.

Reads are split into parallel range queries on a numeric key column so each
task pulls its own slice; writes go out in batched inserts, one connection per
partition. The database's JDBC driver must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.sources.schemas import KEYS, SCHEMAS


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partitions: int = 64,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read one operating table in ``partitions`` parallel slices of its first key column.

    ``bounds`` are the key's low and high values; when omitted they are read
    with one small aggregate query first. Columns are cast to the declared
    schema so a copied table is indistinguishable from a stored one.
    """
    props = dict(properties or {})
    key = KEYS[table][0]
    if bounds is None:
        b = (
            spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props)
            .first()
        )
        bounds = (int(b["lo"] or 0), int(b["hi"] or 0))
    df = spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=bounds[0],
        upperBound=bounds[1] + 1,
        numPartitions=partitions,
        properties=props,
    )
    schema = SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000, mode: str = "append") -> None:
    """Insert rows into ``table`` in batches of ``batch_size``, one connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def copy_tables_from_database(spark: SparkSession, url: str, tables: list[str], target: str, properties: dict[str, str] | None = None) -> dict[str, str]:
    """Copy operating tables to Parquet under a new ``target`` (``<target>/<table>.parquet``)."""
    written = {}
    for name in tables:
        path = f"{target}/{name}.parquet"
        read_table_jdbc(spark, url, name, properties).write.mode("errorifexists").parquet(path)
        written[name] = path
    return written
