"""Movements decided in order, and the stock stream's state from batch to batch."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pytest

from millwright.operators import ledger
from millwright.session import checkpoint_root, scratch_path
from millwright.streaming.batch_tables import BatchTables
from millwright.streaming.stock_balances import next_state, opening_state

MOVES = "movement_id bigint, warehouse_id int, product_id bigint, delta decimal(18,3)"


def one_by_one(balance, moves):
    state = {key: [on_hand or Decimal(0), 0] for key, on_hand in balance.items()}
    accepted = {}
    for movement, w, p, delta in sorted(moves):
        own = state.setdefault((w, p), [Decimal(0), 0])
        accepted[movement] = own[0] + delta >= 0
        own[0 if accepted[movement] else 1] += delta if accepted[movement] else 1
    return accepted, state


def test_no_movement_leaves_a_balance_below_zero(spark):
    pick = random.Random(11)
    balance = {(1, 1): Decimal(9), (1, 2): Decimal(-20), (1, 3): None, (2, 1): Decimal(-500), (2, 2): Decimal(-1)}
    moves = [(i, pick.choice((1, 1, 2)), pick.choice((1, 2, 3, 4)), Decimal(pick.randint(-12, 12))) for i in range(300)]
    moves += [(1000 + i, 1, 1, Decimal((-1) ** i * 7)) for i in range(200)]
    stored = spark.createDataFrame([(w, p, q, None, None) for (w, p), q in balance.items()], ledger.BALANCE_COLUMNS)
    found = ledger.apply_in_order(stored, spark.createDataFrame(moves, MOVES).repartition(5)).collect()
    accepted, state = one_by_one(balance, moves)
    assert {r.movement_id: r.accepted for r in found} == accepted and len(found) == len(moves)

    # two batches that share some rows give the same as one
    half = len(moves) // 2
    first, _ = next_state(opening_state(stored), spark.createDataFrame(moves[:half], MOVES))
    both, rejected = next_state(first.checkpoint(), spark.createDataFrame(moves[half - 20 :] + moves[-3:], MOVES))
    assert {(r.warehouse_id, r.product_id): [r.on_hand_qty, r.rejected_movements] for r in both.collect()} == state
    assert {r.movement_id for r in rejected.collect()} == {m for m, *_ in moves[half:] if not accepted[m]}


@pytest.mark.parametrize("long_key", [0, 60, 1000])
def test_each_way_of_applying_movements_gives_the_same(spark, long_key):
    pick = random.Random(5)
    balance = {(1, 1): Decimal("9.125"), (1, 2): Decimal(-20), (2, 1): None, (3, 3): Decimal(4)}
    moves = [(i, pick.choice((1, 1, 1, 2)), pick.choice((1, 2)), Decimal(pick.randint(-12000, 12000)) / 1000) for i in range(400)]
    stored = spark.createDataFrame([(w, p, q, None, None) for (w, p), q in balance.items()], ledger.BALANCE_COLUMNS)
    after, rejected = next_state(opening_state(stored), spark.createDataFrame(moves + moves[::7], MOVES).repartition(3), long_key)
    accepted, state = one_by_one(balance, moves)
    assert sorted((r.warehouse_id, r.product_id, r.on_hand_qty, r.rejected_movements) for r in after.collect()) == sorted((*key, *own) for key, own in state.items())
    assert sorted(r.movement_id for r in rejected.collect()) == [m for m in sorted(accepted) if not accepted[m]]


def test_a_batch_is_stored_in_less_room_than_its_movements(spark):
    """What a batch leaves in the scratch folder: its states and rejected movements, not copies of all movements."""
    folder = checkpoint_root(spark).removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)
    moves = spark.range(100_000).selectExpr("id AS movement_id", "int(id % 3) AS warehouse_id", "id % 50 AS product_id", "CAST(hash(id) % 1000 / 1000 AS decimal(18,3)) + 1 AS delta")
    before = size()
    after, rejected = next_state(opening_state(spark.createDataFrame([], ledger.BALANCE_COLUMNS)), moves)
    assert after.count() == 150 and rejected.count() == 0
    assert size() - before < 100_000 * 8


def test_replayed_batches_are_read_once(spark):
    tables = BatchTables(spark, scratch_path(spark, "test"))
    assert tables.latest("t") is None and tables.before(0, "t") is None
    for batch, value in ((0, 1), (1, 2), (1, 2)):
        tables.write(batch, {"t": spark.createDataFrame([(value,)], "x int")})
    assert sorted(r.x for r in tables.all_batches("t").collect()) == [1, 2]
    assert tables.latest("t").first().x == 2 and tables.before(1, "t").first().x == 1
