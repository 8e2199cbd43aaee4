"""Near-duplicate vectors by random hyperplanes.

Vectors are signed by the sides of random hyperplanes they lie on, several
signs to a bucket key and one key for each of several tables. Buckets are
compared in tiles of bounded size: a bucket of many vectors is split into
blocks, and every two blocks meet in one tile. Within a tile all cosines are
exact. A pair that meets in several tables counts in the first of them only,
so links are counted without ever listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from millwright.llm.components import connected_components
from millwright.llm.frames import map_arrow, sorted_groups, stored
from millwright.llm.vectors import is_usable, matrix, unit, usable

#: Chance that a pair right at the threshold shares no bucket.
MISSED = 1e-4
#: Vectors in half a tile.
BLOCK_ROWS = 1024
SEED = 20240229


def table_shape(rows: int, cosine: float) -> tuple[int, int]:
    """Signs per key and number of tables.

    Keys grow with the logarithm of the input, so that buckets keep their size;
    the tables follow from the chance that a pair at the threshold is missed.
    """
    signs = max(6, min(24, round(math.log2(max(2, rows) / 128))))
    agree = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log(1 - agree))


def _count_links(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for tile in sorted_groups(batches, "tile"):
        first = tile.column("table")[0].as_py()
        ids, copies = tile.column("id").to_numpy(), tile.column("copies").to_numpy()
        keys = matrix(tile.column("keys"))
        side = tile.column("side").to_numpy()
        rows = unit(matrix(tile.column("embedding")))
        left, right = (side != 1).nonzero()[0], (side != 0).nonzero()[0]  # 2: a block that meets itself
        near = rows[left] @ rows[right].T >= cosine
        if side[0] == 2:
            near &= np.tri(len(left), k=-1, dtype=bool)
        a, b = near.nonzero()
        a, b = left[a], right[b]
        new = ~(keys[a, :first] == keys[b, :first]).any(axis=1)
        a, b = a[new], b[new]
        if not len(a):
            continue
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        label = np.arange(len(ids))
        while True:  # smallest row that links reach within the tile
            low = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
            if (label == before).all():
                break
        linked = links > 0
        columns = [pa.array(ids[linked]), pa.array(ids[label[linked]]), pa.array(links[linked].astype(np.int64))]
        yield pa.record_batch(columns, names=["id", "other", "links"])


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per vector with its number of links and its group.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine``. ``component_id`` is the smallest id that links reach, itself
    included; ``kept`` marks that vector. Rows whose vector is null, zero or not
    finite have no links. All vectors with a direction have the same length.
    Each row counts as a link partner, those with the same id too, and has the
    links and group of its own vector.
    """
    found = usable(vectors)
    # exact copies share one representative, so a group of copies costs one row
    digest = F.sha2(F.array_join(F.transform("embedding", lambda x: (x + 0.0).cast("string")), ","), 256)
    marked = stored(found.withColumn("digest", digest), "vectors")
    classes = marked.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    classes = stored(classes.withColumn("vec_id", F.col("id")), "vector-classes")
    shared = stored(classes.groupBy("vec_id").count().where("count > 1").select("vec_id", F.lit(True).alias("shared")), "vector-shared-ids")
    several = not shared.isEmpty()
    if several:  # different vectors of one id need keys of their own, beyond all ids
        own = F.lit(1 << 62) + F.pmod(F.xxhash64("digest"), F.lit(1 << 61))
        classes = stored(classes.join(shared, "vec_id", "left").withColumn("id", F.when(F.col("shared"), own).otherwise(F.col("id"))), "vector-classes")
    rows, size = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    signs, tables = table_shape(rows, cosine)
    planes = np.random.default_rng(SEED).standard_normal((size or 1, tables * signs))
    weights = 1 << np.arange(signs)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sides = unit(matrix(batch.column(3))) @ planes > 0
            keys = (sides.reshape(len(sides), tables, signs) * weights).sum(axis=2).astype(np.int32)
            keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel())
            yield pa.record_batch([*batch.columns[1:], keys], names=["id", "copies", "embedding", "keys"])

    signed = stored(map_arrow(classes.select("digest", "id", "copies", "embedding"), sign, "id long, copies long, embedding array<double>, keys array<int>"), "vector-signs")
    placed = signed.select("*", F.posexplode("keys").alias("table", "key"))
    # only the few full buckets are looked up, so the vectors needn't be shuffled for that
    blocks = placed.groupBy("table", "key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("blocks > 1")
    placed = placed.join(stored(blocks, "vector-blocks"), ["table", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id", "table"), "blocks"))
    # block i meets itself and every other block once
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
        F.least("block", j).alias("i"), F.greatest("block", j).alias("j"),
        F.when(F.col("block") == j, 2).when(F.col("block") < j, 0).otherwise(1).alias("side"),
    ))
    tiles = placed.withColumn("meet", F.explode(meets)).select(
        F.xxhash64("table", "key", "meet.i", "meet.j").alias("tile"), "table", F.col("meet.side").alias("side"), "id", "copies", "embedding", "keys"
    )
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    counted = stored(map_arrow(tiles, lambda batches: _count_links(batches, cosine), "id long, other long, links long"), "vector-links")
    labels = connected_components(counted.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = counted.groupBy("id").agg(F.sum("links").alias("links"))
    groups = classes.select("digest", "id", "vec_id", "copies").join(links, "id", "left").join(labels, "id", "left")
    groups = groups.withColumn("component", F.coalesce("component", "id"))
    if several:
        groups = groups.join(groups.groupBy("component").agg(F.min("vec_id").alias("least")), "component").withColumn("component", F.col("least"))
    groups = stored(groups.select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id")), "vector-groups")
    own = marked.select("vec_id", "digest").join(groups, "digest").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~is_usable()).select(F.col("vec_id").cast("long")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return own.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
