"""Near-duplicate documents by fast similarity sketches.

1. A document is the set of hashes of its distinct word shingles. Sets that are
   equal are handled as one from then on.
2. Each set is sketched in rounds: in round r every element is thrown into one
   hashed bin with a value that begins with r, and a bin keeps its smallest
   value. Rounds end when all bins are full; after as many rounds as there are
   bins, round r fills bin r mod bins for certain, so no bin stays empty.
3. Bands of bins are bucket keys. Every member of a bucket is compared, on full
   sets, with the bucket's hub: the member that shares the most buckets. So a
   bucket of n members costs n comparisons, not n squared.
4. Members that miss a hub can still be linked to another member of it. Such a
   pair must share differences from the hub (see ``_links_by_differences``),
   which an index on differences finds without comparing all members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from millwright.llm.components import connected_components
from millwright.llm.frames import map_arrow, slices, stored, utf8

SHINGLE_WORDS = 5
#: A pair at 80 % similarity shares no band with a chance below 1 in 20,000.
BANDS, BAND_BINS = 26, 5
BINS = BANDS * BAND_BINS

#: Size of the filter that keeps texts without a partner out of the comparison, 8 MB.
FILTER_BITS = 1 << 26
_BITMAP_BITS = 1 << 15  # of one row of Spark's bitmap functions

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[bytes | None], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    Words are separated by ASCII white space, ASCII capitals count as small
    letters. A text of fewer than ``width`` words has its whole word sequence
    as its one shingle; one without words has none.
    """
    words = [(text or b"").lower().split() for text in texts]
    total = sum(map(len, words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, total)
    rolled = hashes[: max(0, total - width + 1)].copy()
    for i in range(1, width):
        rolled = _mixed(rolled + _ODD) + hashes[i : len(rolled) + i]
    sets, start = [], 0
    for own in words:
        if len(own) >= width:
            sets.append(np.unique(rolled[start : start + len(own) - width + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(own), seed=len(own))] if own else [], np.uint64))
        start += len(own)
    return sets


def sketch(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values per non-empty set; equal values in a bin have the chance of the sets' similarity."""
    empty = np.uint64(2**64 - 1)
    table = np.full(len(sets) * bins, empty)
    elements = np.concatenate(sets) if sets else np.array([], np.uint64)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for r in range(2 * bins):
        thrown = _mixed(elements + np.uint64((r + 1) * int(_ODD) % 2**64))
        bin_ = (thrown % np.uint64(bins)).astype(np.int64) if r < bins else r - bins
        np.minimum.at(table, row * bins + bin_, (np.uint64(r) << np.uint64(48)) | (thrown >> np.uint64(16)))
        open_ = (table.reshape(-1, bins) == empty).any(axis=1)[row]
        elements, row = elements[open_], row[open_]
        if not len(row):
            break
    return table.reshape(-1, bins)


def band_keys(table: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """A 64-bit bucket key for each row and band."""
    parts = table.reshape(len(table), bands, table.shape[1] // bands)
    keys = np.arange(bands, dtype=np.uint64)[None, :] * _ODD
    for i in range(parts.shape[2]):
        keys = _mixed(keys + parts[:, :, i])
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, texts in zip(slices(batch.column(0), 256), slices(batch.column(1), 256)):
            sets = shingle_sets(texts)
            filled = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            for i, row in zip(filled, band_keys(sketch([sets[i] for i in filled]))):
                keys[i] = row
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            columns = [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "digest", "bands"])


def _sets_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets of the documents in ``ids``, and of a few others.

    The texts aren't shuffled for this: the ids travel to them as a bitmap of
    hashed ids. It has a fixed size, and a full one only lets more texts pass.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    row, bit = F.floor(place / _BITMAP_BITS), F.pmod(place, F.lit(_BITMAP_BITS))
    marks = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for part in ids.groupBy(row.alias("row")).agg(F.bitmap_construct_agg(bit).alias("bits")).collect():
        marks[part.row] = np.frombuffer(part.bits, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(marks.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            place = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((marks[place >> 3] >> (place & 7) & 1).astype(bool)))
            for ids, texts in zip(slices(batch.column(0), 256), slices(batch.column(1), 256)):
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())], names=["doc_id", "shingles"])

    return map_arrow(documents.where("doc_id is not null").select("doc_id", "text", place.alias("place")), run, "doc_id long, shingles binary")


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each document adds to and lacks of its hub's set."""
    for batch in batches:
        for docs, hubs, own, other in zip(*(slices(batch.column(i), 256) for i in range(4))):
            sizes, added, lacking = [], [], []
            for a, b in zip(own, other):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                sizes.append(len(b))
                added.append(np.setdiff1d(a, b, assume_unique=True).view(np.int64))
                lacking.append(np.setdiff1d(b, a, assume_unique=True).view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.record_batch(
                [pa.array(docs, pa.int64()), pa.array(hubs, pa.int64()), pa.array(sizes, pa.int64()), pa.array(added, longs), pa.array(lacking, longs)],
                names=["doc_id", "hub", "hub_size", "added", "lacking"],
            )


def _hub_pairs(classes: DataFrame) -> DataFrame:
    """Every document with the hubs of its buckets."""
    keys = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(keys.join(shared, "band"), "near-buckets")
    reach = buckets.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    hubs = buckets.join(reach, "doc_id").groupBy("band").agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("id"))).alias("top"))
    return buckets.join(hubs.select("band", (-F.col("top.id")).alias("hub")), "band").where("doc_id != hub").select("doc_id", "hub").distinct()


def _links_by_differences(compared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links between members of a hub's buckets that the hub itself doesn't connect.

    Members differ from hub c by what they add and what they lack; how similar
    two of them are follows exactly from the numbers of these differences and of
    the shared ones. So a link asks for a least number of shared differences,
    which is above zero if one of the two misses c. Every document that misses
    c searches among all members of c. Of n differences, k of them shared, one
    of the first n - k + 1 is shared in any common order, so only those are
    joined, the rarest first.
    """
    added, lacking = F.size("added"), F.size("lacking")
    members = compared.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    torn = members.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("hub")
    # above zero for those that miss the hub
    short = percent * added + 100 * lacking - (100 - percent) * F.col("hub_size")
    members = stored(members.join(torn, "hub").withColumn("short", short), "near-members")
    # x shares at least short / 100 differences with any y, and y at least this many with any x that misses the hub
    least = F.when(F.col("short") > 0, F.ceil(F.col("short") / 100)), F.ceil((percent * added + 100 * lacking + 1) / (100 + percent))
    first = [added + lacking - n + 1 for n in least]
    sides = F.concat(*(F.transform(name, lambda x: F.struct(F.lit(side).alias("side"), x.alias("shingle"))) for name, side in (("added", 1), ("lacking", 0))))
    parts = members.select("hub", "doc_id", "component", "hub_size", added.alias("a"), lacking.alias("l"), first[0].alias("first_x"), first[1].alias("first_y"), F.explode(sides).alias("part"))
    uses = parts.groupBy("hub", "part").agg(F.count("*").alias("uses"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    # differences within one component come first, as no pair in question shares them
    order = F.row_number().over(Window.partitionBy("hub", "doc_id").orderBy(F.coalesce("uses", F.lit(0)), "part"))
    parts = parts.join(uses.select("hub", "part", "uses"), ["hub", "part"], "left").withColumn("place", order).where("uses is not null")
    parts = stored(parts.where("place <= greatest(first_x, first_y)"), "near-differences")
    x = parts.where("place <= first_x").select("hub", "part", F.col("doc_id").alias("x"), F.col("component").alias("cx"), F.col("a").alias("ax"), F.col("l").alias("lx"))
    y = parts.where("place <= first_y").select("hub", "part", "hub_size", F.col("doc_id").alias("y"), F.col("component").alias("cy"), F.col("a").alias("ay"), F.col("l").alias("ly"))
    # shared differences can't exceed the smaller count on each side
    most = F.least("lx", "ly") + F.least("ax", "ay")
    possible = 100 * (F.col("hub_size") - F.col("lx") - F.col("ly") + most) >= percent * (F.col("hub_size") + F.col("ax") + F.col("ay") - most)
    found = x.join(y, ["hub", "part"]).where("cx != cy").where(possible).select("hub", "x", "y").distinct()
    own = lambda name, *more: members.select("hub", *more, F.col("doc_id").alias(name), F.col("added").alias(f"a{name}"), F.col("lacking").alias(f"l{name}"))
    pairs = found.join(own("x"), ["hub", "x"]).join(own("y", "hub_size"), ["hub", "y"])
    both = F.size(F.array_intersect("ax", "ay")) + F.size(F.array_intersect("lx", "ly"))
    common = F.col("hub_size") - F.size("lx") - F.size("ly") + both
    return pairs.where(100 * common >= percent * (F.col("hub_size") + F.size("ax") + F.size("ay") - both)).select(F.col("x").alias("a"), F.col("y").alias("b"))


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document with its set size and the group it belongs to.

    Documents are linked when 100 * intersection >= ``percent`` * union of
    their shingle sets. ``component_id`` is the smallest id that links reach,
    itself included; ``kept`` marks that document. A document without words is
    linked with nothing. Rows with the same id count as one document; rows
    without an id are kept and belong to no group.
    """
    documents = documents.select(F.col("doc_id").cast("long"), utf8().alias("text"))
    signed = stored(map_arrow(documents, _signatures, "doc_id long, n_shingles long, digest binary, bands array<long>"), "near-signatures")
    with_words = signed.where("digest is not null and doc_id is not null")
    classes = with_words.groupBy("digest").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("doc_id"))
    classes = stored(classes, "near-classes")
    pairs = stored(_hub_pairs(classes), "near-pairs")
    involved = pairs.select("doc_id").union(pairs.select("hub")).distinct()
    sets = stored(_sets_of(documents, involved), "near-sets")
    both = pairs.join(sets, "doc_id").join(sets.toDF("hub", "other"), "hub").select("doc_id", "hub", "shingles", "other")
    compared = map_arrow(both, _differences, "doc_id long, hub long, hub_size long, added array<long>, lacking array<long>")
    compared = stored(compared, "near-compared")
    linked = 100 * (F.col("hub_size") - F.size("lacking")) >= percent * (F.col("hub_size") + F.size("added"))
    links = compared.where(linked).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    labels = connected_components(links)
    more = stored(_links_by_differences(compared, labels, percent), "near-more-links")
    if not more.isEmpty():
        # components found so far are nodes of the second pass
        names = labels.select(F.col("id").alias("a"), F.col("component").alias("b"))
        labels = connected_components(names.union(more))
    groups = classes.select("digest", F.col("doc_id").alias("id")).join(labels, "id", "left")
    groups = stored(groups.select("digest", F.coalesce("component", "id").alias("component_id")), "near-groups")
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )
