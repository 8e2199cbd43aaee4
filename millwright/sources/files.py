"""File sinks and sources: the demand and forecast CSV files.

They are written with a header row and no byte-order mark and read back with a
declared schema (never inferred).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEMAND_SCHEMA = (
    "year int, month int, branch_code string, product_id bigint, product_name string, category_name string, "
    "quantity decimal(18,3), revenue decimal(18,4), order_count bigint"
)
FORECAST_SCHEMA = (
    "year int, month int, branch_code string, product_id bigint, product_name string, category_name string, "
    "forecast_total double, forecast_branch double"
)


#: Keep every text as it is: outer spaces, quotes, backslashes, line breaks, and empty text. Null is written as \\N.
TEXT_AS_STORED = {
    "header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N",
}


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Write ``df`` as CSV with a header row (columns in the given order) to a new ``path``."""
    out = df.select(*columns) if columns else df
    out.write.mode("errorifexists").options(**TEXT_AS_STORED).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with a header row and a declared schema; malformed rows fail the read."""
    return spark.read.options(**TEXT_AS_STORED).options(mode="FAILFAST", multiLine=True).schema(schema).csv(path)


def read_demand_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, DEMAND_SCHEMA)
