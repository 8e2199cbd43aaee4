"""Combining single-row aggregates without joins.

Headline measures come from several one-row aggregates (one per table).
``one_row`` turns each of their columns into a scalar subquery over a
one-row relation; Catalyst merges subqueries that read the same table, so
every table is still scanned once, and no join is planned at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def one_row(spark: SparkSession, *aggregates: DataFrame) -> DataFrame:
    """One row holding every column of the given single-row aggregates."""
    cols = []
    for agg in aggregates:
        for name in agg.columns:
            cols.append(agg.select(name).scalar().alias(name))
    return spark.range(1).select(*cols)


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` over all of the session's shuffle partitions.

    Adaptive execution merges partitions until there is about one for each core,
    judging by their compressed size. Sums over very many groups need several
    times that in memory; partitions that are dealt out here are not merged.
    """
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
