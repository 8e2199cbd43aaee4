"""Typed scans of the operating tables.

``load_tables`` returns a lazy bundle: a table is read (with its declared
schema) the first time an operator asks for it, so a query only scans the
files it needs and Catalyst prunes columns and pushes filters into each
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.sources.schemas import SCHEMAS
from millwright.sources.store import current_versions


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Fail when the stored columns differ in name or type from the declaration."""
    got = [(f.name, f.dataType) for f in stored.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored columns {got} differ from declared {want}")


def read_table(spark: SparkSession, base: str, name: str, verify: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``verify`` the file footer is compared with the declaration first
    (a metadata read, no data scan) and a mismatch raises ``SchemaMismatch``.
    """
    declared = SCHEMAS[name]
    path = table_path(base, name)
    if verify:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazily loaded bundle of the operating tables under one folder.

    Attribute access (``t.sales_order``) reads the table on first use.
    Tables may also be supplied directly, which is how tests and jobs pass
    in-memory or derived versions of a table.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, **frames: DataFrame):
        self._spark = spark
        self._base = base
        self._frames: dict[str, DataFrame] = dict(frames)

    @property
    def spark(self) -> SparkSession:
        return self._spark

    @property
    def base(self) -> str | None:
        return self._base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if name not in SCHEMAS or self._base is None:
                raise AttributeError(f"no table {name!r}")
            frames[name] = read_table(self._spark, self._base, name)
        return frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle sharing this one's tables except the given replacements."""
        out = Tables(self._spark, self._base, **self._frames)
        out._frames.update(frames)
        return out


def load_tables(spark: SparkSession, base: str, store: str | None = None, **frames: DataFrame) -> Tables:
    """Bundle of the operating tables stored as ``<base>/<name>.parquet``.

    With a ``store`` that earlier runs wrote to, a table that they replaced is
    read from there, and rows that they added follow the table's own.
    """
    for name, (replaced, folders) in (current_versions(spark, store) if store else {}).items():
        if name in SCHEMAS and name not in frames:
            paths = folders if replaced else [table_path(base, name), *folders]
            frames[name] = spark.read.schema(SCHEMAS[name]).parquet(*paths)
    return Tables(spark, base, **frames)
