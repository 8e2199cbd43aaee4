"""Tables that a stream writes as one version per micro-batch.

Every attempt of a batch writes to folders of its own and is listed in an
append-only index once all of them are complete. Attempts of one batch read the
same input and give the same rows, so any listed one will do; nothing is
overwritten or deleted, and a replayed batch is harmless.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "batch_id long, attempt string, table_name string, folder string"


class BatchTables:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir

    def _folders(self, table: str) -> dict[int, str]:
        """The folder of each completed batch; an index that can't be read is an error."""
        try:
            index = self.spark.read.schema(INDEX_SCHEMA).json(os.path.join(self.out_dir, "index"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        rows = index.filter(F.col("table_name") == table).groupBy("batch_id").agg(F.max_by("folder", "attempt").alias("folder")).collect()
        return {row.batch_id: row.folder for row in rows}

    def before(self, batch_id: int, table: str) -> DataFrame | None:
        """The version that the batch before wrote; None for the first batch, which starts from the opening state."""
        if batch_id == 0:
            return None
        folder = self._folders(table).get(batch_id - 1)
        if folder is None:
            raise RuntimeError(f"table {table} after batch {batch_id - 1} is missing in {self.out_dir}; only batch 0 starts without one")
        return self.spark.read.parquet(folder)

    def latest(self, table: str) -> DataFrame | None:
        """The version of the last completed batch, None before the first."""
        folders = self._folders(table)
        return self.spark.read.parquet(folders[max(folders)]) if folders else None

    def all_batches(self, table: str) -> DataFrame | None:
        """The rows of every completed batch."""
        folders = self._folders(table)
        return self.spark.read.parquet(*folders.values()) if folders else None

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        attempt = uuid.uuid4().hex
        lines = []
        for name, rows in tables.items():
            folder = os.path.join(self.out_dir, name, f"batch={batch_id}", f"attempt={attempt}")
            rows.write.mode("errorifexists").parquet(folder)
            lines.append((batch_id, attempt, name, folder))
        self.spark.createDataFrame(lines, INDEX_SCHEMA).coalesce(1).write.mode("append").json(os.path.join(self.out_dir, "index"))
