"""Ordered admission against a one-by-one fold over small built request sets."""

from __future__ import annotations

import random
from decimal import Decimal

from millwright.operators.admission import admit_in_order


def fold(needs, capacity, supply=()):
    """Decide requests one by one in seq order (the definition)."""
    left = dict(capacity)
    supply = sorted(supply)
    by_seq = {}
    for seq, res, need in needs:
        by_seq.setdefault(seq, {}).setdefault(res, Decimal(0))
        by_seq[seq][res] += need
    out = {}
    for seq in sorted(by_seq):
        req = by_seq[seq]
        while supply and supply[0][0] < seq:
            _, res, quantity = supply.pop(0)
            left[res] = left.get(res, Decimal(0)) + quantity
        ok = all(left.get(r, Decimal(0)) >= q for r, q in req.items())
        if ok:
            for r, q in req.items():
                left[r] = left.get(r, Decimal(0)) - q
        out[seq] = ok
    return out


def run(spark, needs, capacity, supply=None, last_rows=0):
    n_df = spark.createDataFrame(
        [(s, r[0], r[1], q) for s, r, q in needs], "seq bigint, warehouse_id int, product_id bigint, need decimal(18,3)"
    )
    c_df = spark.createDataFrame(
        [(r[0], r[1], c) for r, c in capacity.items()], "warehouse_id int, product_id bigint, capacity decimal(18,3)"
    )
    s_df = None if supply is None else spark.createDataFrame(
        [(s, r[0], r[1], q) for s, r, q in supply], "seq bigint, warehouse_id int, product_id bigint, quantity decimal(18,3)"
    )
    got = admit_in_order(n_df, c_df, ["warehouse_id", "product_id"], supply=s_df, last_rows=last_rows)
    return {r["seq"]: r["accepted"] for r in got.collect()}


def test_rejected_request_uses_nothing(spark):
    res = (1, 10)
    needs = [(1, res, Decimal(8)), (2, res, Decimal(5)), (3, res, Decimal(2))]
    assert run(spark, needs, {res: Decimal(10)}) == {1: True, 2: False, 3: True}


def test_missing_resource_has_no_capacity(spark):
    needs = [(1, (1, 1), Decimal(1)), (2, (1, 2), Decimal(0))]
    assert run(spark, needs, {}) == {1: False, 2: True}


def test_random_single_and_multi_resource_batches(spark):
    rng = random.Random(7)
    for trial in range(3):
        resources = [(w, p) for w in (1, 2) for p in range(1, 4)]
        capacity = {r: Decimal(rng.randint(-2, 30)) for r in resources if rng.random() < 0.9}
        needs = []
        for seq in rng.sample(range(1, 400), 60):
            for r in rng.sample(resources, rng.choice([1, 1, 2, 3])):
                needs.append((seq, r, Decimal(rng.randint(0, 12))))
        # a hot resource that every request touches once in a while
        needs += [(seq, (1, 1), Decimal(1)) for seq in range(500, 520)]
        assert run(spark, needs, capacity) == fold(needs, capacity), f"trial {trial}"
        if trial:
            continue
        # supplies arrive between the requests; a small remainder is decided in one task
        supply = [(seq, rng.choice(resources), Decimal(rng.randint(0, 9))) for seq in rng.sample(range(600, 900), 30)]
        later = [(seq + 400, r, q) for seq, r, q in needs if seq + 400 not in {x[0] for x in supply}]
        for last_rows in (0, 40):
            assert run(spark, later, capacity, supply, last_rows) == fold(later, capacity, supply), f"trial {trial}, {last_rows}"


def test_a_chain_of_waiting_requests_needs_no_round_for_each(spark):
    # each request also needs what the one before it needs, so only one after the other can be decided
    needs = [(seq, (1, seq + k), Decimal(1)) for seq in range(1, 200) for k in (0, 1)]
    capacity = {(1, p): Decimal(1) for p in range(1, 202)}
    frame = spark.createDataFrame([(s, r[1], q) for s, r, q in needs], "seq bigint, product_id bigint, need decimal(18,3)")
    limits = spark.createDataFrame([(r[1], c) for r, c in capacity.items()], "product_id bigint, capacity decimal(18,3)")
    stats = {}
    got = {r.seq: r.accepted for r in admit_in_order(frame, limits, ["product_id"], stats).collect()}
    assert got == fold(needs, capacity) and stats["rounds"] == 1
