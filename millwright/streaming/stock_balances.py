"""Stock balances kept current from the ledger read as a stream.

Each movement is applied on arrival, in movement id order: it is rejected
(and changes nothing) when it would leave its (warehouse, product) balance
below zero, otherwise it is added. Back-dated movements apply on arrival, so
there is no watermark. A repeated movement id is applied once: movements of
a key arrive in id order, so the key's last applied id filters copies.

The state per key (balance, rejected count, last applied id) is a table with
one version per micro-batch: a batch reads the version of the batch before and
writes its own with the movements that it rejected. The stream's checkpoint
records which files each batch read, so a restart replays or resumes batches
exactly.

A batch is dealt out once, by key and in id order behind the key's state, and
each task goes through its keys holding one balance at a time. Only a key with
very many movements in a batch (``LONG_KEY``) takes another way: its movements
compete for the balance like requests for stock, so they are decided by
``ledger.apply_in_order``, which spreads them over many tasks but stores them
several times.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.columns import QTY_T, conform, zero_if_null
from millwright.operators.ledger import KEY, apply_in_order, unique_balances
from millwright.session import scratch_path, ship_package
from millwright.sources.schemas import SCHEMAS
from millwright.streaming.batch_tables import BatchTables

STATE_COLUMNS = "warehouse_id int, product_id bigint, on_hand_qty decimal(18,3), reserved_qty decimal(18,3), rejected_movements bigint, last_id bigint"

#: States and movements that a task goes through, quantities in thousandths; a state has no ``movement_id``.
APPLIED_COLUMNS = "warehouse_id int, product_id bigint, movement_id bigint, quantity bigint, reserved_qty bigint, rejected_movements bigint, last_id bigint"

#: A key with more movements than this in one batch is spread over many tasks.
LONG_KEY = 1_000_000


def opening_state(balance: DataFrame) -> DataFrame:
    """The state before the first movement: opening balances (nulls as 0), nothing rejected, nothing applied."""
    opening = {"on_hand_qty": zero_if_null("on_hand_qty", QTY_T), "reserved_qty": zero_if_null("reserved_qty", QTY_T), "rejected_movements": F.lit(0), "last_id": F.lit(-1)}
    return conform(unique_balances(balance).withColumns(opening), STATE_COLUMNS)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply movements that come sorted by key and id, each key's state (without an id) before them.

    Gives the rejected movements as they came, and the new state of each key behind its last row.
    """
    key, state = None, None
    for batch in batches:
        out = []
        for *place, movement, quantity, reserved, rejected, last in zip(*(column.to_pylist() for column in batch.columns)):
            if place != key:
                if key is not None:
                    out.append((*key, None, *state))
                key, state = place, [0, 0, 0, None]
            if movement is None:
                state = [quantity, reserved, rejected, last]
            elif state[3] is None or movement > state[3]:
                state[3] = movement
                if state[0] + quantity < 0:
                    state[2] += 1
                    out.append((*place, movement, quantity, None, None, None))
                else:
                    state[0] += quantity
        if out:
            yield _batch(out)
    if key is not None:
        yield _batch([(*key, None, *state)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32()] + [pa.int64()] * 6
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], [column.split()[0] for column in APPLIED_COLUMNS.split(", ")])


def next_state(state: DataFrame, movements: DataFrame, long_key: int = LONG_KEY) -> tuple[DataFrame, DataFrame]:
    """The state after a batch of ``movements`` (movement_id, key, delta), and the rejected ones."""
    spark = state.sparkSession
    ship_package(spark)
    long_keys = movements.groupBy(*KEY).count().filter(F.col("count") > long_key).select(*KEY).collect()  # one for each LONG_KEY rows at most
    if long_keys:
        apart = F.broadcast(spark.createDataFrame(long_keys, "warehouse_id int, product_id bigint"))
        long_state, long_rejected = _next_state_of_long_keys(*(rows.join(apart, KEY, "left_semi") for rows in (state, movements)))
        state, movements = (rows.join(apart, KEY, "left_anti") for rows in (state, movements))

    def thousandths(name: str) -> Column:
        return (F.col(name) * 1000).cast("bigint")

    def quantity(name: str) -> Column:
        return (F.col(name).cast("decimal(18,0)") / 1000).cast(QTY_T)

    before = state.select(*KEY, F.lit(None).cast("bigint").alias("movement_id"), thousandths("on_hand_qty").alias("quantity"), thousandths("reserved_qty").alias("reserved_qty"), "rejected_movements", "last_id")
    new = movements.filter("movement_id IS NOT NULL").select(*KEY, "movement_id", thousandths("delta").alias("quantity"))
    in_order = before.unionByName(new, allowMissingColumns=True).repartition(*KEY).sortWithinPartitions(*KEY, "movement_id")
    # both results are read from one run
    folder = scratch_path(spark, "applied_movements")
    in_order.mapInArrow(_apply, APPLIED_COLUMNS).write.parquet(folder)
    applied = spark.read.schema(APPLIED_COLUMNS).parquet(folder)
    after = applied.filter("movement_id IS NULL").withColumns({"on_hand_qty": quantity("quantity"), "reserved_qty": quantity("reserved_qty")})
    after, rejected = conform(after, STATE_COLUMNS), applied.filter("movement_id IS NOT NULL").select("movement_id", *KEY, quantity("quantity").alias("delta"))
    return (after.unionByName(long_state), rejected.unionByName(long_rejected)) if long_keys else (after, rejected)


def _next_state_of_long_keys(state: DataFrame, movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``next_state`` with the movements of each key spread over many tasks."""
    new = (
        movements.dropDuplicates(["movement_id"])
        .join(state.select(*KEY, "last_id"), KEY, "left")
        .filter(F.col("last_id").isNull() | (F.col("movement_id") > F.col("last_id")))
        .select("movement_id", *KEY, "delta")
    )
    decided = apply_in_order(state, new)
    changes = decided.groupBy(*KEY).agg(
        F.sum(F.when(F.col("accepted"), F.col("delta"))).alias("_delta"), F.count_if(~F.col("accepted")).alias("_rejected"), F.max("movement_id").alias("_last")
    )
    after = state.join(changes, KEY, "full_outer").withColumns(
        {
            "on_hand_qty": zero_if_null("on_hand_qty", QTY_T) + zero_if_null("_delta", QTY_T),
            "reserved_qty": zero_if_null("reserved_qty", QTY_T),
            "rejected_movements": zero_if_null("rejected_movements") + zero_if_null("_rejected"),
            "last_id": F.coalesce("_last", "last_id"),
        }
    )
    return conform(after, STATE_COLUMNS), decided.filter("NOT accepted").select("movement_id", *KEY, "delta")


def start_balance_stream(
    spark: SparkSession, ledger_dir: str, balance: DataFrame, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the stream over ledger files in ``ledger_dir``; runs until the files present are processed."""
    reader = spark.readStream.schema(SCHEMAS["stock_movement"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    movements = reader.parquet(ledger_dir).select("movement_id", *KEY, (zero_if_null("qty_in", QTY_T) - zero_if_null("qty_out", QTY_T)).alias("delta"))

    def process(batch: DataFrame, batch_id: int) -> None:
        tables = BatchTables(batch.sparkSession, out_dir)
        earlier = tables.before(batch_id, "state")
        state, rejected = next_state(opening_state(balance) if earlier is None else earlier, batch)
        tables.write(batch_id, {"state": state, "rejects": rejected})

    return movements.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process).trigger(availableNow=True).start()


def current_balances(spark: SparkSession, out_dir: str, balance: DataFrame) -> DataFrame:
    """Balances after everything the stream has processed (the opening balances before any batch)."""
    state = BatchTables(spark, out_dir).latest("state")
    return (opening_state(balance) if state is None else state).drop("last_id")
