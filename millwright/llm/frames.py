"""Shared steps of the operators: stored intermediates, Python steps, sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millwright.session import scratch_path, ship_package

#: Rows handed to one step of vectorised work; bounds what a task holds beside its Arrow batch.
SLICE_ROWS = 512


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh shared folder and read it back.

    This cuts the lineage, so that a lost executor costs a re-read and not the
    whole history, and it lets later joins plan with real sizes.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def bounded_sample(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of a frame, chosen by a hash of ``key``, or all if there are no more."""
    share = min(1.0, rows / max(1, frame.count()))
    return frame.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))


def map_arrow(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand on every worker."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def arrow_column(spark: SparkSession, function: Callable, returns: str, *columns: Column) -> Column:
    """A column computed from Arrow batches by ``function(iterator) -> iterator``.

    It counts as non-deterministic, so that a filter on one of its fields does
    not run it a second time.
    """
    ship_package(spark)
    kinds = {1: (Iterator[pa.Array], Iterator[pa.Array])}
    function.__annotations__ = {"batches": kinds[len(columns)][0], "return": kinds[len(columns)][1]}
    return F.arrow_udf(function, returns).asNondeterministic()(*columns)


def utf8(text: str | Column = "text") -> Column:
    """The text as UTF-8 bytes; null stays null."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def slices(array: pa.Array, rows: int = SLICE_ROWS) -> Iterable[list]:
    """The values of a batch in short lists, so that one batch of long texts is never unpacked at once."""
    for start in range(0, len(array), rows):
        yield array.slice(start, rows).to_pylist()


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches that arrive sorted by ``key`` into one table per key value.

    A group may span batches. It is held whole, so callers bound the size of
    their groups before they deal them out.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)
