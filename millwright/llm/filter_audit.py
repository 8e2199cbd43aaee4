"""Audit of how document filters interact, for every order in which they could run.

Each document has a mask of the filters that it fails. Spark counts documents by
part and mask; all else follows from these few counts. A Gray-code walk visits
every subset of filters by toggling one filter at a time: each mask keeps a
counter of its active failures, and a mask joins or leaves the running survivors
when its counter reaches or leaves zero. The survivors of all subsets are
stored, and a step of an order is the difference of two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from millwright.llm.frames import map_arrow, slices, stored, utf8

LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_UPPER_PERCENT = 5
#: A document fails filters A to E if it has few words, repeats its words, is
#: written in capitals, holds one of ``SYMBOLS``, or equals an earlier document.
TEXT_FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Second and later bytes of a code point in UTF-8.
_CONTINUED = bytes(range(0x80, 0xC0))


def _own_failures(text: bytes) -> int:
    """Mask of the filters A to D, which look at one text alone."""
    words = text.split()
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_UPPER_PERCENT * len(text.translate(None, _CONTINUED))) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def text_failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``failures``, a mask of ``TEXT_FILTERS``, per document.

    Words lie between ASCII white space. A document fails the last filter if a
    smaller ``doc_id`` has exactly its text. Null texts are empty, null sources
    become the empty string. Repeated rows with one ``doc_id`` are no copies of
    each other; a row without ``doc_id`` is no copy and has none.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, digests = [], []
            for texts in slices(batch.column(2), 64):
                masks += [_own_failures(text or b"") for text in texts]
                digests += [hashlib.blake2b(text or b"", digest_size=16).digest() for text in texts]
            own = [pa.array(masks, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.record_batch([batch.column(0), batch.column(1), *own], names=["doc_id", "part", "failures", "digest"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), utf8().alias("text"))
    judged = stored(map_arrow(texts, judge, "doc_id long, part string, failures int, digest binary"), "text-failures")
    # joining on the id as well keeps a text with very many copies from meeting in one task
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("failures") + F.when(copy, 16).otherwise(0)).alias("failures"))


def survivors_by_subset(cells: np.ndarray) -> np.ndarray:
    """Survivors of every subset of filters, from counts by failure mask.

    The first axis of ``cells`` is the mask, that of the result the subset; the
    others are kept.
    """
    count = len(cells)
    active = np.zeros(count, dtype=np.int64)
    running = cells.sum(axis=0)
    out = np.empty_like(cells)
    out[0] = running
    subset, masks = 0, np.arange(count)
    for step in range(1, count):
        toggled = step & -step  # the bit in which neighbouring Gray codes differ
        subset ^= toggled
        failing = (masks & toggled) > 0
        if subset & toggled:
            running = running - cells[failing & (active == 0)].sum(axis=0)
            active[failing] += 1
        else:
            active[failing] -= 1
            running = running + cells[failing & (active == 0)].sum(axis=0)
        out[subset] = running
    return out


def filter_interactions(failures: DataFrame, filters: str, outcomes: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each place of every order of the filters, per part.

    ``failures`` has ``part``, ``failures`` (bit ``i`` set if the row fails the
    filter of letter ``i`` of ``filters``) and a boolean column for each of
    ``outcomes``. Returns one row per part, order and step: rows ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing its filter but removed
    earlier), ``unique_fails`` (failing no other filter), ``<outcome>_lost``
    (removed here with that outcome) and ``shapley`` (removed by its filter
    summed over all orders). An empty table has no parts and gives no rows.
    """
    size, names = 1 << len(filters), ["n", *outcomes]
    counted = failures.groupBy("part", "failures").agg(F.count("*").alias("n"), *[F.count_if(F.coalesce(name, F.lit(False))).alias(name) for name in outcomes])
    cells = counted.groupBy("part").agg(F.collect_list(F.struct("failures", *names)).alias("cells"))  # at most one for each mask
    orders = list(permutations(range(len(filters))))
    chosen = np.array(orders)
    after = np.cumsum(1 << chosen, axis=1)
    before = after - (1 << chosen)
    labels = np.repeat(["".join(filters[i] for i in order) for order in orders], len(filters))
    steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
    columns = ["kept", "removed", "redundant", "unique_fails", *[f"{name}_lost" for name in outcomes], "shapley"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts, found in zip(slices(batch.column(0), 64), slices(batch.column(1), 64)):
                table = np.zeros((size, len(names), len(parts)), dtype=np.int64)
                for i, own in enumerate(found):
                    for cell in own:
                        table[cell["failures"], :, i] = [cell[name] for name in names]
                left = survivors_by_subset(table)
                removed = left[before] - left[after]  # order, step, measure, part
                failing = np.stack([left[0, 0] - left[1 << i, 0] for i in range(len(filters))])
                shapley = np.stack([removed[:, :, 0][chosen == i].sum(axis=0) for i in range(len(filters))])
                alone = table[[1 << i for i in range(len(filters))], 0]
                values = [left[after][:, :, 0], removed[:, :, 0], failing[chosen] - removed[:, :, 0], alone[chosen]]
                values += [removed[:, :, k] for k in range(1, len(names))] + [shapley[chosen]]
                flat = [pa.array(np.moveaxis(v, 2, 0).reshape(-1)) for v in values]
                keys = [pa.array(np.repeat(np.array(parts, dtype=object), len(steps)), pa.string()), pa.array(np.tile(labels, len(parts))), pa.array(np.tile(steps, len(parts)))]
                yield pa.record_batch(keys + flat, names=["part", "filter_order", "step", *columns])

    return map_arrow(cells, walk, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in columns))
