"""Ordered admission of requests that compete for limited resources.

Requests are decided one at a time in ``seq`` order: a request is accepted
when every resource it needs still has at least the needed amount left, and
an accepted request uses that amount up; a rejected one uses nothing. With
10 units and requests for 8, 5 and 2 the answer is accept, reject, accept, so
a plain running sum is not enough.

Deciding strictly one by one would serialise the whole batch. Instead each
round bounds, for every undecided request and resource, what earlier requests
can have used:

* at least the needs of earlier requests already accepted, and
* at most that plus the needs of earlier requests still undecided.

Resources that have enough for all of their requests are left out first. If a
request fits even under the upper bound on all its resources it is accepted; if it fails on some resource under the lower bound it is rejected;
otherwise it waits for the next round. The earliest undecided request always
has no undecided predecessors, so every round decides at least one request,
and in practice a few rounds leave only a small remainder. Running sums per
resource use range slices (``running_sum_within``), so a hot resource is spread
over many tasks, and the undecided remainder is checkpointed between rounds.
Once the remainder is small, one task decides it one by one: chains of requests
that wait for each other would need a round for each link.

A resource may also grow: supplies arrive at a place in the order and serve the
requests behind them. What a request finds is then known before any is decided.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.sequence import running_sums_in_slices, slice_rows
from millwright.session import checkpoint_root, ship_package

#: A remainder of up to so many undecided rows, one per request and resource, is decided in one task.
LAST_ROWS = 50_000


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide requests that come in order; ``left`` is what settled requests before each one leave of a resource."""
    used: dict[str, object] = {}
    out = []
    rows = (row for batch in batches for row in batch.to_pylist())
    for seq, wanted in groupby(rows, itemgetter("seq")):
        wanted = list(wanted)
        accepted = all(row["left"] - used.get(row["resource"], 0) >= row["need"] for row in wanted)
        for row in wanted if accepted else ():
            used[row["resource"]] = used.get(row["resource"], 0) + row["need"]
        out.append({"seq": seq, "accept": accepted, "reject": not accepted})
    yield pa.RecordBatch.from_pylist(out, pa.schema([("seq", pa.int64()), ("accept", pa.bool_()), ("reject", pa.bool_())]))


def with_supply(needs: DataFrame, supply: DataFrame, resource_cols: list[str]) -> DataFrame:
    """Needs (seq, resource, capacity) in slices, with ``capacity`` raised by what was supplied before each.

    ``supply`` has ``seq``, the resource and a ``quantity``; no request has the seq of a supply.
    """
    arriving = supply.select(*resource_cols, "seq", F.col("quantity").alias("_arrives"))
    both = needs.withColumn("_asks", F.lit(True)).unionByName(arriving, allowMissingColumns=True)
    sums = running_sums_in_slices(slice_rows(both, resource_cols + ["seq"]), resource_cols, ["seq"], {"_arrived": "_arrives"}, inclusive=False)
    return sums.filter("_asks").withColumn("capacity", F.col("capacity") + F.col("_arrived")).drop("_asks", "_arrives", "_arrived").checkpoint(eager=True)


def admit_in_order(
    needs: DataFrame,
    capacity: DataFrame,
    resource_cols: list[str],
    stats: dict | None = None,
    supply: DataFrame | None = None,
    last_rows: int = LAST_ROWS,
) -> DataFrame:
    """Decide requests in ``seq`` order against resource capacities.

    ``needs`` has one row per (seq, resource) with a non-negative ``need``; a
    request may need several resources. ``capacity`` has one row per resource
    with ``capacity`` (a missing resource has capacity 0). Requests listed in
    ``needs`` are decided; returns (seq, accepted). ``supply`` (seq, resource,
    ``quantity``) raises a resource for the requests behind it. ``stats``, when
    given, receives the number of rounds used.
    """
    spark = needs.sparkSession
    checkpoint_root(spark)
    cap = capacity.select(*resource_cols, F.col("capacity"))
    none = F.lit(0).cast(cap.schema["capacity"].dataType)
    wanted = needs.groupBy("seq", *resource_cols).agg(F.sum("need").alias("need")).checkpoint(eager=True)
    scarce = (
        wanted.groupBy(*resource_cols)
        .agg(F.sum("need").alias("_all"))
        .join(cap, resource_cols, "left")
        .withColumn("capacity", F.coalesce("capacity", none))
        .filter(F.col("_all") > F.col("capacity"))
        .drop("_all")
    )
    rows = wanted.join(scarce, resource_cols).withColumn("state", F.lit("open"))
    rows = slice_rows(rows, resource_cols + ["seq"]) if supply is None else with_supply(rows, supply.join(scarce.select(*resource_cols), resource_cols, "left_semi"), resource_cols)
    used = 0
    # every round decides at least the earliest open request, so this ends
    while undecided := rows.filter(F.col("state") == "open").count():
        used += 1
        acc = F.when(F.col("state") == "accepted", F.col("need")).otherwise(F.lit(0))
        und = F.when(F.col("state") == "open", F.col("need")).otherwise(F.lit(0))
        # only resources that still have undecided requests need new running sums
        contested = rows.filter(F.col("state") == "open").select(*resource_cols).distinct()
        live = (
            rows.filter(F.col("state") != "rejected")
            .join(contested, resource_cols, "left_semi")
            .withColumn("acc_need", acc)
            .withColumn("und_need", und)
        )
        sums = running_sums_in_slices(
            live, resource_cols, ["seq"], {"acc_before": "acc_need", "und_before": "und_need"}, inclusive=False
        )
        waiting = sums.filter(F.col("state") == "open").withColumn("left", F.col("capacity") - F.col("acc_before"))
        if undecided <= last_rows:
            ship_package(spark)
            rest = waiting.select("seq", F.to_json(F.struct(*resource_cols)).alias("resource"), "need", "left")
            in_order = rest.repartition(1).sortWithinPartitions("seq")
            verdicts = in_order.mapInArrow(_one_by_one, "seq long, accept boolean, reject boolean")
        else:
            verdicts = waiting.groupBy("seq").agg(
                F.bool_and(F.col("left") - F.col("und_before") >= F.col("need")).alias("accept"), F.bool_or(F.col("left") < F.col("need")).alias("reject")
            )
        new_state = F.when(F.col("reject"), F.lit("rejected")).when(F.col("accept"), F.lit("accepted"))
        verdicts = verdicts.select("seq", new_state.alias("new_state")).filter(F.col("new_state").isNotNull())
        rows = (
            rows.join(verdicts, "seq", "left")
            .withColumn("state", F.coalesce(F.col("new_state"), F.col("state")))
            .drop("new_state")
            .checkpoint(eager=True)
        )
    if stats is not None:
        stats["rounds"] = used
    decided = rows.groupBy("seq").agg(F.bool_and(F.col("state") == "accepted").alias("accepted"))
    return wanted.select("seq").distinct().join(decided, "seq", "left").select("seq", F.coalesce("accepted", F.lit(True)).alias("accepted"))


def shortages(needs: DataFrame, admitted: DataFrame, capacity: DataFrame, resource_cols: list[str], supply: DataFrame | None = None) -> DataFrame:
    """Resources (seq, resource) that each rejected request found short, given what ``admitted`` accepted before it."""
    used = needs.join(admitted, "seq").withColumn("_used", F.when(F.col("accepted"), F.col("need")).otherwise(F.lit(0)))
    used = used.join(capacity.select(*resource_cols, "capacity"), resource_cols, "left").withColumn("capacity", F.coalesce("capacity", F.lit(0)))
    used = slice_rows(used, resource_cols + ["seq"]) if supply is None else with_supply(used, supply, resource_cols)
    before = running_sums_in_slices(used, resource_cols, ["seq"], {"_before": "_used"}, inclusive=False)
    return before.filter(~F.col("accepted") & (F.col("capacity") - F.col("_before") < F.col("need"))).select("seq", *resource_cols)
