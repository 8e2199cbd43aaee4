"""Approximate nearest neighbours by balanced posting lists.

Vectors are listed under the centroids near them; one that lies between several
centroids is listed under each. Centroids are moved from short lists into long
ones while they are learned; lists that still are long are read in blocks. A
query finds centroids by walking a graph of neighbouring centroids and reads the
lists whose distance is within a ratio of the nearest one's. The
ratio is measured on a sample when the index is fitted, for a wanted recall. If
these lists hold too few vectors, the query reads farther ones too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from millwright.llm.frames import bounded_sample, map_arrow, sorted_groups, stored
from millwright.llm.vectors import matrix, unit, usable

#: Vectors from which centroids, graph and ratio are learned: so many for each list, but never fewer than FEWEST.
TRAINING_VECTORS, FEWEST = 8, 20_000
#: The centroids are broadcast: 100 MB for vectors of 768 numbers. A billion vectors need no more lists.
MOST_LISTS = 16_384
GRAPH_LINKS = 12
#: A vector is also listed under centroids this much farther than the nearest, up to COPIES lists.
LISTED_RATIO, COPIES = 1.05, 2
WANTED_RECALL = 0.97
#: Vectors, and queries, that meet in one step.
BLOCK_ROWS = 4096
#: Distances that are held at a time.
DISTANCES = 1 << 22
SEED = 11


class Index(NamedTuple):
    centroids: np.ndarray
    #: The graph: the centroids nearest to each one.
    neighbours: np.ndarray
    #: Centroids are compared region by region; ``region`` says where each one lies.
    region: np.ndarray
    middles: np.ndarray
    ratio: float


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * a @ b.T))


def _parts(rows: np.ndarray, width: int) -> list[np.ndarray]:
    """The rows in parts whose distances to ``width`` others fit in memory."""
    return np.array_split(rows, len(rows) * width // DISTANCES + 1)


def walk(rows: np.ndarray, index: Index, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, centroid and distance for the centroids reached that lie within ``ratio`` of a row's nearest one.

    The walk begins in the region nearest to the row. From every centroid within
    the ratio it follows the graph into regions not seen yet.
    """
    members = np.split(index.region.argsort(kind="stable"), np.bincount(index.region).cumsum()[:-1])
    nearest = np.full(len(rows), np.inf)
    entered = np.zeros((len(rows), len(members)), dtype=bool)
    enter = entered.copy()
    enter[np.arange(len(rows)), (rows @ index.middles.T).argmax(axis=1)] = True
    found = [(np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0))]
    while enter.any():
        entered |= enter
        seen = []
        for region in enter.any(axis=0).nonzero()[0]:
            at = enter[:, region].nonzero()[0]
            far = _distances(rows[at], index.centroids[members[region]])
            nearest[at] = np.minimum(nearest[at], far.min(axis=1))
            row, centroid = (far <= ratio * nearest[at, None]).nonzero()
            seen.append((at[row], members[region][centroid], far[row, centroid]))
        row, centroid, far = map(np.concatenate, zip(*seen))
        near = far <= ratio * nearest[row]
        found.append((row[near], centroid[near], far[near]))
        enter = np.zeros_like(entered)
        enter[row[near, None], index.region[index.neighbours[centroid[near]]]] = True
        enter &= ~entered
    row, centroid, far = map(np.concatenate, zip(*found))
    near = far <= ratio * nearest[row]
    return row[near], centroid[near], far[near]


def lists_of(rows: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row and a list that holds it, nearest list first."""
    row, centroid, far = walk(rows, index, LISTED_RATIO)
    order = np.lexsort((centroid, far, row))
    row, centroid = row[order], centroid[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < COPIES
    return row[first], centroid[first]


def lists_for(rows: np.ndarray, index: Index, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a list that it reads.

    A query's lists hold ``least`` different vectors, or are all lists. A query in
    a small group far from the rest has its nearest centroid so close that no
    other is within the ratio; there the ratio counts from the list that makes it
    enough.
    """
    row, centroid, _ = walk(rows, index, index.ratio)
    wanted = least * COPIES  # as a vector may be in so many of the lists
    few = (np.bincount(row, sizes[centroid], minlength=len(rows)) < wanted).nonzero()[0]
    enough = ~np.isin(row, few)
    read = [(row[enough], centroid[enough])]
    for part in _parts(few, len(sizes)):
        far = _distances(rows[part], index.centroids)
        order = far.argsort(axis=1, kind="stable")
        last = np.minimum((sizes[order].cumsum(axis=1) < wanted).sum(axis=1), len(sizes) - 1)
        reach = far[np.arange(len(part)), order[np.arange(len(part)), last]]
        row, centroid = (far <= index.ratio * reach[:, None]).nonzero()
        read.append((part[row], centroid))
    row, centroid = map(np.concatenate, zip(*read))
    return row, centroid


def balanced_centroids(rows: np.ndarray, lists: int, draw: np.random.Generator) -> np.ndarray:
    """Centroids by spherical k-means; those of short lists move into long ones, which splits them."""
    centroids = rows[draw.choice(len(rows), lists, replace=False)]
    for turns_left in reversed(range(12)):
        nearest = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in _parts(rows, lists)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        usual = np.abs(sums).max(axis=1) > 1e-9
        centroids[usual] = unit(sums[usual])
        if turns_left > 2:
            held = np.bincount(nearest, minlength=lists)
            order = held.argsort(kind="stable")
            splits = min((held > 2 * held.mean()).sum(), (held < held.mean() / 2).sum())
            ends = held.cumsum()
            for short, long in zip(order[:splits], order[::-1]):
                centroids[short] = rows[nearest.argsort(kind="stable")[draw.integers(ends[long] - held[long], ends[long])]]
    return centroids


def link(centroids: np.ndarray, ratio: float = 1.0) -> Index:
    """The graph of the nearest centroids, and their regions."""
    near = [(part @ centroids.T).argsort(axis=1)[:, ::-1][:, : GRAPH_LINKS + 1] for part in _parts(centroids, len(centroids))]
    middles = balanced_centroids(centroids, max(1, round(len(centroids) ** 0.5)), np.random.default_rng(SEED))
    used, region = np.unique((centroids @ middles.T).argmax(axis=1), return_inverse=True)
    return Index(centroids, np.concatenate(near), region, middles[used], ratio)


def fit_index(sample: np.ndarray, lists: int, neighbours: int = 5) -> Index:
    """Learn the centroids, their graph and the ratio for queries."""
    draw = np.random.default_rng(SEED)
    sample = unit(sample)
    index = link(balanced_centroids(sample, min(lists, len(sample)), draw))
    queries = sample[draw.choice(len(sample), min(len(sample), 400), replace=False)]
    true = np.concatenate([(part @ sample.T).argsort(axis=1)[:, ::-1][:, 1 : neighbours + 1] for part in _parts(queries, len(sample))])
    far = _distances(queries, index.centroids)
    row, centroid = lists_of(sample[true.ravel()], index)
    needed = np.full(true.size, np.inf)
    np.minimum.at(needed, row, far[row // max(1, true.shape[1]), centroid])
    needed = needed.reshape(true.shape) / np.maximum(far.min(axis=1), 1e-9)[:, None]
    return index._replace(ratio=float(max(1.0, np.quantile(needed, WANTED_RECALL))) * 1.0001 if needed.size else 1.0)


def _meet(batches: Iterator[pa.RecordBatch], neighbours: int) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, "tile"):
        query = group.column("query").to_numpy(zero_copy_only=False)
        rows = unit(matrix(group.column("embedding")))
        ids = group.column("id").to_numpy()
        asked, listed = query.nonzero()[0], (~query).nonzero()[0]
        if not len(asked) or not len(listed):
            continue
        listed = listed[ids[listed].argsort(kind="stable")]
        for part in np.array_split(asked, len(asked) // 512 + 1):
            score = rows[part] @ rows[listed].T
            # one more than asked for, as the query's own vector is among them
            best = (-score).argsort(axis=1, kind="stable")[:, : neighbours + 1]
            columns = [np.repeat(ids[part], best.shape[1]), ids[listed][best.ravel()], np.take_along_axis(score, best, 1).ravel()]
            yield pa.record_batch([pa.array(c) for c in columns], names=["query_id", "id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 5) -> DataFrame:
    """The nearest vectors found for each query, by cosine in double precision.

    ``queries`` has rows of ``vectors``; a query's own id is no candidate. Equal
    scores go to the smaller id. Rows whose vector is null, zero or not finite
    take no part. A query has fewer rows only when there are fewer candidates.
    """
    spark = vectors.sparkSession
    key = F.sha2(F.array_join(F.transform("embedding", lambda x: (x + 0.0).cast("string")), ","), 256)
    found = stored(usable(vectors).distinct().withColumn("digest", key), "neighbour-vectors")
    asked = usable(queries).distinct()
    # of equal vectors only the smallest ids can be among the nearest
    rank = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    least = stored(found.withColumn("rank", rank).where(F.col("rank") <= neighbours + 1), "neighbour-classes")
    members = least.groupBy("digest").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    members = members.select(F.col("ids")[0].alias("id"), "ids")
    classes = least.where("rank = 1").select(F.col("vec_id").alias("id"), "embedding")
    total = classes.count()
    lists = min(MOST_LISTS, max(1, round(total**0.5 / 2)))
    sample = bounded_sample(classes, "id", max(FEWEST, TRAINING_VECTORS * lists)).select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit_index(matrix(sample.column(0)), lists, neighbours)

    def place(batches: Iterator[pa.RecordBatch], lists: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                row, place = lists(unit(matrix(part.column(1))))
                yield pa.record_batch([*part.take(pa.array(row)).columns, pa.array(place)], names=["id", "embedding", "query", "list"])

    kind = "id long, embedding array<double>, query boolean, list long"
    shared = spark.sparkContext.broadcast(index)
    listed = map_arrow(classes.withColumn("query", F.lit(False)), lambda batches: place(batches, lambda rows: lists_of(rows, shared.value)), kind)
    listed = stored(listed, "neighbour-lists")
    held = np.zeros(len(index.centroids), dtype=np.int64)
    for row in listed.groupBy("list").agg(F.count("*").alias("vectors")).collect():
        held[row.list] = row.vectors
    asking = asked.select(F.col("vec_id").alias("id"), "embedding", F.lit(True).alias("query"))
    # one more than asked for, as the query's own vector is among them
    asking = map_arrow(asking, lambda batches: place(batches, lambda rows: lists_for(rows, shared.value, held, neighbours + 1)), kind)
    placed = listed.union(stored(asking, "neighbour-queries"))
    sizes = placed.groupBy("list").agg(
        F.greatest(F.lit(1), F.ceil(F.count_if(~F.col("query")) / BLOCK_ROWS)).alias("blocks"), F.greatest(F.lit(1), F.ceil(F.count_if("query") / BLOCK_ROWS)).alias("turns")
    )
    # each block of a list meets each block of its queries
    placed = placed.join(F.broadcast(sizes), "list").withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("query"), F.col("turns")).otherwise(F.col("blocks"))))
    others = F.sequence(F.lit(0), F.when(F.col("query"), F.col("blocks")).otherwise(F.col("turns")) - 1)
    placed = placed.withColumn("other", F.explode(others))
    tile = F.when(F.col("query"), F.xxhash64("list", "other", "own")).otherwise(F.xxhash64("list", "own", "other"))
    tiles = placed.select(tile.alias("tile"), "id", "query", "embedding").repartition("tile").sortWithinPartitions("tile")
    near = map_arrow(tiles, lambda batches: _meet(batches, neighbours), "query_id long, id long, score double")
    near = near.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    near = near.join(members, "id").select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
