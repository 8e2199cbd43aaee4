"""Ordered numbering and running sums that never put a whole group in one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every
row of a group to one task; with a few groups (document type x branch x year)
or one hot key (a product holding a third of the ledger) that task holds most
of the data. These helpers split each group across tasks instead:

1. range-partition the rows on (group, order) so every task gets a contiguous,
   bounded slice, and record the slice number as data (checkpointed, so a
   retried task sees the same slices);
2. count (or sum) each group's rows per slice - a small table;
3. turn those into per-slice offsets with a window over the small table;
4. number (or sum) rows inside each slice with a window over the bounded
   (slice, group) chunk and add the offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.session import checkpoint_root

_SLICE = "_slice"


def _sliced(df: DataFrame, keys: list[str], slices: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    # without an explicit count, adaptive execution sizes the slices to the data
    # (it only merges neighbouring ranges, so each slice stays one contiguous range)
    ranged = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    return ranged.withColumn(_SLICE, F.spark_partition_id()).checkpoint(eager=True)


def _offsets(stats: DataFrame, group_cols: list[str], measure: str) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return stats.withColumn("_offset", F.coalesce(F.sum(measure).over(w), F.lit(0)))


def sequence_within(
    df: DataFrame, group_cols: list[str], order_cols: list[str], name: str, slices: int | None = None
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in ``order_cols`` order.

    ``order_cols`` must break all ties (end with a unique id) for the numbers
    to be repeatable.
    """
    sliced = _sliced(df, group_cols + order_cols, slices)
    stats = _offsets(sliced.groupBy(_SLICE, *group_cols).agg(F.count(F.lit(1)).alias("_n")), group_cols, "_n")
    local = Window.partitionBy(_SLICE, *group_cols).orderBy(*order_cols)
    out = sliced.withColumn("_local", F.row_number().over(local)).join(
        stats.select(_SLICE, *group_cols, "_offset"), [_SLICE, *group_cols]
    )
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(_SLICE, "_local", "_offset")


def global_row_number(df: DataFrame, order_cols: list[str], name: str, slices: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N over all rows in ``order_cols`` order."""
    marked = df.withColumn("_all", F.lit(0))
    return sequence_within(marked, ["_all"], order_cols, name, slices).drop("_all")


def rank_desc(df: DataFrame, value: str, name: str, slices: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly higher ``value`` (ties share a rank).

    Range partitioning keeps equal values in one slice, so the global rank is
    the row count of all earlier slices plus the rank inside the slice.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = F.col(value).desc()
    ranged = df.repartitionByRange(slices, order) if slices else df.repartitionByRange(order)
    sliced = ranged.withColumn(_SLICE, F.spark_partition_id()).checkpoint(eager=True)
    counts = sliced.groupBy(_SLICE).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    # one row per slice: this window runs over a few hundred rows at most
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    local = Window.partitionBy(_SLICE).orderBy(order)
    out = sliced.withColumn("_local", F.rank().over(local)).join(F.broadcast(offsets.select(_SLICE, "_offset")), _SLICE)
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(_SLICE, "_local", "_offset")


def slice_rows(df: DataFrame, keys: list[str], slices: int | None = None) -> DataFrame:
    """Range-partition rows on ``keys`` and record the slice number as a checkpointed column.

    Callers that compute several running sums over the same rows slice once
    and reuse the slices with ``running_sums_in_slices``.
    """
    return _sliced(df, keys, slices)


def running_sums_in_slices(
    sliced: DataFrame, group_cols: list[str], order_cols: list[str], values: dict[str, str], inclusive: bool = True
) -> DataFrame:
    """Running sums of several columns within each group over pre-sliced rows.

    ``values`` maps each output name to the column it sums.
    """
    aggs = [F.sum(col).alias(f"_s_{name}") for name, col in values.items()]
    stats = sliced.groupBy(_SLICE, *group_cols).agg(*aggs)
    before = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    for name in values:
        stats = stats.withColumn(f"_o_{name}", F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)))
    end = Window.currentRow if inclusive else -1
    local = Window.partitionBy(_SLICE, *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    out = sliced
    for name, col in values.items():
        out = out.withColumn(f"_l_{name}", F.coalesce(F.sum(col).over(local), F.lit(0)))
    out = out.join(stats.select(_SLICE, *group_cols, *[f"_o_{n}" for n in values]), [_SLICE, *group_cols])
    for name in values:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.col(f"_l_{name}")).drop(f"_o_{name}", f"_l_{name}")
    return out


def running_sum_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value: str,
    name: str,
    inclusive: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Add ``name`` = running sum of ``value`` within each group in ``order_cols`` order.

    With ``inclusive=False`` the current row is left out (sum of earlier rows).
    """
    sliced = _sliced(df, group_cols + order_cols, slices)
    return running_sums_in_slices(sliced, group_cols, order_cols, {name: value}, inclusive).drop(_SLICE)
