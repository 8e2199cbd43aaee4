"""Grouping of spelling variants: frequent words one edit apart from a far more frequent one.

Near words are found by comparing every word with a sorted list of words. The
list is read prefix by prefix: neighbours in it share their longest common
prefix, and so the rows of the edit matrix up to there, which are computed
once. With at most one edit only three entries of a row matter. A word skips
the whole range of the list that shares a prefix as soon as that prefix is more
than one edit away.

Two words with one edit between them share their first half or their last half,
so only words that share a half are compared, in lists of their own. A list that
is still long is dealt out again by the halves of what its words don't share,
until all lists are short. Every pair of near words meets in exactly one list.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from millwright.llm.frames import map_arrow, slices, stored, utf8

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A variant's form occurs at least so many times as often.
FORM_FACTOR = 5
#: Longer lists are dealt out again.
LIST_WORDS = 1_000
#: Pairs of words and characters of words compared together; bounds the memory of a task.
PAIRS_AT_ONCE, CHARACTERS_AT_ONCE = 1 << 20, 1 << 23
#: Different words counted in a task before they go on to be summed.
COUNTED_AT_ONCE = 200_000

# runs of the letters A-Z, a-z and U+00C0 to U+00FF, in UTF-8 and after lower-casing A-Z
_WORDS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts.

    Words are unbroken runs of Latin letters with or without accents, the
    letters A to Z in lower case. Null texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            return pa.record_batch([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for texts in slices(batch.column(0), 64):
                for text in texts:
                    counts.update(_WORDS.findall((text or b"").lower()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
                    counts.clear()
        yield flush()

    return map_arrow(documents.select(utf8().alias("text")), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _lists(words: DataFrame, list_words: int) -> DataFrame:
    """Deal words out to lists that share ``front`` first and ``back`` last characters.

    ``size`` is the length of a list's shorter words; the others have one
    character more. Pairs that share their first ``apart`` characters belong to
    another list.
    """
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).withColumns({"front": F.lit(0), "back": F.lit(0), "apart": F.lit(None).cast("int")})
    free = F.col("size") - F.col("front") - F.col("back")
    done = None
    while True:
        first, last = F.ceil(free / 2).cast("int"), F.floor(free / 2).cast("int")
        ahead = F.struct((F.col("front") + first).alias("front"), "back", "apart")
        behind = F.struct("front", (F.col("back") + last).alias("back"), F.least("apart", F.col("front") + first).alias("apart"))
        rows = rows.select("word", "n", "size", F.explode(F.array(ahead, behind)).alias("part")).select("word", "n", "size", "part.*")
        shared = F.concat(F.substring("word", F.lit(1), F.col("front")), F.lit(" "), F.expr("right(word, back)"))
        rows = rows.withColumn("list", F.concat_ws(" ", F.lpad(F.col("size").cast("string"), 9, "0"), "front", "back", F.coalesce("apart", F.lit(0)), shared))
        lengths = rows.groupBy("list").agg(F.count("*").alias("words"), F.min(F.length("word") - F.col("size")).alias("longer"))
        lengths = lengths.where("words > 1 and longer = 0").drop("longer")
        rows = stored(rows.join(lengths, "list"), "spelling-lists")
        # with one free character left a list holds no more than the alphabet allows
        short = (F.col("words") <= list_words) | (free <= 1)
        done = rows.where(short) if done is None else done.unionByName(rows.where(short))
        rows = rows.where(~short).drop("list", "words")
        if rows.isEmpty():
            return done


def near_pairs(codes: np.ndarray, lengths: np.ndarray, starts: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of one of the words ``word`` and another of its list that are exactly one edit apart.

    ``codes`` has one row of characters per word, filled up with zeros and two
    more columns of them. The words of a list are sorted and follow each other;
    ``starts`` are the lists' first positions.
    """
    count = len(codes)
    differ = codes[1:] != codes[:-1]
    common = np.zeros(count, dtype=np.int64)  # longest prefix shared with the word before
    common[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), codes.shape[1])
    common[starts] = -1
    nodes = np.asarray(starts)  # first word of each range that shares a prefix of the current depth
    node = np.searchsorted(nodes, word, "right") - 1
    # edits between the prefix and the word's first depth - 1, depth and depth + 1 characters
    row = np.tile(np.array([[2], [0], [1]], dtype=np.int8), len(word))
    near: list[tuple[np.ndarray, np.ndarray]] = []
    for depth in range(int(lengths.max(initial=0))):
        longer = ((common <= depth) & (lengths > depth)).nonzero()[0]
        children = np.bincount(np.searchsorted(nodes, longer, "right") - 1, minlength=len(nodes))
        ends = children.cumsum()
        each = children[node]
        pick = np.repeat(np.arange(len(node)), each)
        child = np.arange(len(pick)) - np.repeat(each.cumsum() - each, each) + (ends - children)[node[pick]]
        word, (left, middle, right) = word[pick], row[:, pick]
        letter = codes[longer[child], depth]
        before = codes[word, depth - 1] if depth else np.zeros_like(letter)
        low = np.minimum(middle + 1, left + (before != letter))
        same = np.minimum(np.minimum(right, low) + 1, middle + (codes[word, depth] != letter))
        high = np.minimum(same + 1, right + (codes[word, depth + 1] != letter))
        row = np.minimum(np.stack([low, same, high]), 2).astype(np.int8)
        keep = row.min(axis=0) <= 1  # a word skips the rest of the range
        word, node, row, nodes = word[keep], child[keep], row[:, keep], longer
        other = nodes[node]
        shift = lengths[word] - depth - 1
        whole = ((lengths[other] == depth + 1) & (abs(shift) <= 1)).nonzero()[0]
        found = whole[row[shift[whole] + 1, whole] == 1]
        near.append((word[found], other[found]))
        if not len(word):
            break
    return tuple(np.concatenate(side) for side in zip(*near)) if near else (np.empty(0, int), np.empty(0, int))


def _compare(table: pa.Table) -> pa.RecordBatch:
    """Near words of some whole lists: their number for each word, and the most frequent one."""
    spelled = np.array(table["spelled"].to_pylist())
    width = spelled.dtype.itemsize // 4
    codes = np.zeros((len(spelled), width + 2), dtype=np.uint32)
    codes[:, :width] = spelled.view(np.uint32).reshape(len(spelled), width)
    lengths = (codes > 0).sum(axis=1)
    lists = table["list"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1]]))
    pairs = int((np.diff(np.append(starts, len(lists))) ** 2).sum())
    parts = np.array_split(np.arange(len(lists)), pairs // (2 * PAIRS_AT_ONCE) + 1)
    word, other = (np.concatenate(side) for side in zip(*(near_pairs(codes, lengths, starts, part) for part in parts)))

    words = table["word"].to_pylist()
    # pairs between two of the longer words, or that share more than they should here, meet in another list
    heads: dict[str, int] = {}
    head = np.array([-1 - i if apart is None else heads.setdefault(w[:apart], len(heads)) for i, (w, apart) in enumerate(zip(words, table["apart"].to_pylist()))])
    size = table["size"].to_numpy()
    own = (head[word] != head[other]) & (np.minimum(lengths[word], lengths[other]) == size[word])
    word, other = word[own], other[own]

    n = table["n"].to_numpy()
    alphabetic = np.empty(len(words), dtype=np.int64)
    alphabetic[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((alphabetic[other], -n[other], word))
    word, other = word[order], other[order]
    found, first, counts = np.unique(word, return_index=True, return_counts=True)
    best = other[first]
    columns = [table["word"].take(found).combine_chunks(), pa.array(counts), table["word"].take(best).combine_chunks(), pa.array(n[best])]
    return pa.record_batch(columns, names=["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """Per word with near words: their number ``n_near``, and the most frequent one with its count.

    ``words`` has different words, at least two characters long, and their
    counts ``n``. Near words differ by exactly one inserted, deleted or replaced
    code point. Of equally frequent ones the first in code-point order is taken.
    """
    backwards = F.col("back") > F.col("front")
    lists = _lists(words, list_words).select("list", "words", "word", "n", "size", "apart", F.when(backwards, F.reverse("word")).otherwise(F.col("word")).alias("spelled"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        pairs = characters = 0
        last = None
        for batch in batches:
            names, sizes, lengths = (batch.column(i).to_pylist() for i in (0, 1, 4))
            begun = 0
            for i, name in enumerate(names):
                if name != last:
                    if pairs > PAIRS_AT_ONCE or characters > CHARACTERS_AT_ONCE:
                        yield _compare(pa.Table.from_batches([*held, batch.slice(begun, i - begun)]))
                        held, begun, pairs, characters = [], i, 0, 0
                    last = name
                    pairs += sizes[i] ** 2
                    characters += sizes[i] * lengths[i]
            held.append(batch.slice(begun))
        if sum(len(batch) for batch in held):
            yield _compare(pa.Table.from_batches(held))

    dealt = lists.repartition("list").sortWithinPartitions("list", "spelled")
    found = map_arrow(dealt, compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last; forms grow in frequency, so there are no circles."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.toDF("root", "next")
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(counts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, factor: int = FORM_FACTOR, list_words: int = LIST_WORDS) -> DataFrame:
    """Group the words of ``word_counts`` that are spelling variants of each other.

    Takes ``word`` (different values) and ``n``; words shorter than
    ``least_length`` or rarer than ``least_count`` are left out, as are nulls.
    A word's ``form`` is its most frequent near word, if that is at least
    ``factor`` times as frequent; ``root`` is the end of the chain of forms, or
    the word itself. An empty table gives no rows.
    """
    if least_length < 2 or factor < 2:
        raise ValueError("words need two characters at least, and forms a factor of 2 or more")
    words = stored(counts.select("word", "n").where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "spelling-words")
    found = words.join(near_words(words, list_words), "word", "left")
    is_form: Column = F.col("form_n") >= factor * F.col("n")
    found = stored(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")),
        "spelling-forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
