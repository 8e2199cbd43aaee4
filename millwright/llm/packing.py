"""Packing of documents into training sequences of bounded length.

Documents keep their order. Sequences are cut at document or sentence ends so
that padding and penalties for split documents are smallest together: a
dynamic programme over the possible cuts, whose best predecessor within one
sequence length comes from a monotone queue. Sequences whose length is a power
of two need no padding, which the end of each partition uses.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, functions as F

from millwright.llm.byte_bpe import MergeReplay
from millwright.llm.frames import map_arrow

SEQUENCE_TOKENS = 4096
#: Put behind each document.
END_ID = 2
#: Cost in tokens of padding of cutting a document at a sentence end, or elsewhere.
SENTENCE_CUT, OTHER_CUT = 12, 96
#: A stretch without a sentence end may be cut every so many tokens.
FREE_CUT_EVERY = 256
#: Tokens for which cuts are chosen together.
BLOCK_TOKENS = 1 << 19
#: Texts that are encoded together.
TEXTS_AT_ONCE = 1024
#: Words whose ids a worker keeps, about 150 bytes each.
KEPT_WORDS = 400_000

PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

# a full stop or comma that ends a word is a token of its own in any case
_LAST_MARK = r"([a-z0-9])([.,])([ \n])"

# a word of lower-case Latin letters, with or without accents, in UTF-8: the tokenizer leaves it as it is
_LETTER, _MARK = rb"[a-z]|\xc3[\x9f-\xb6\xb8-\xbf]", rb"[!-&(-/:-@\[-`{-~]"
_PLAIN_WORD = re.compile(rb"(?:%s)+" % _LETTER)
# with ASCII marks other than the apostrophe, letters and marks are parts that are encoded each on its own
_PART = re.compile(rb"(?:%s)+|%s+" % (_LETTER, _MARK))
_MARKED_WORD = re.compile(rb"(?:%s|%s)+" % (_LETTER, _MARK))


def _word_merges(path: str) -> MergeReplay:
    """The merges of a ``tokenizers`` file, for words that are a single part."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ids, end = model["vocab"], model["end_of_word_suffix"]
    # the letters that stand for single bytes: printable ones for themselves, the others from U+0100 on
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    letters = [chr(b if b in printable else next(others)) for b in range(256)]
    merges = [tuple(pair) for pair in model["merges"]]
    return MergeReplay(
        {(ids[a], ids[b]): i for i, (a, b) in enumerate(merges)},
        [ids[x] for x in letters],
        [ids[x + end] for x in letters],
        {i: ids[a + b] for i, (a, b) in enumerate(merges)},
    )


class WordTokens:
    """Token ids by a ``tokenizers`` file that drops white space and the case of letters.

    Words between white space are encoded independently of each other, so each
    distinct one is encoded once and then kept: plain words by merging all new
    ones together, all others by the tokenizer library.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.merges = _word_merges(path)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        ends = self.tokenizer.encode_batch([". ! ? … 。 ！ ？"], add_special_tokens=False)[0].ids
        self.sentence_ends = np.array(ends, dtype="<u4")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed little-endian unsigned 32-bit ids of each text."""
        lower = pc.ascii_lower(pc.fill_null(texts, ""))
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(lower, _LAST_MARK, r"\1 \2\3"))
        words = split.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary.cast(pa.binary()).to_pylist())
        # copy the ids of each word to its place
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = lengths.cumsum() - lengths
        word = words.indices.to_numpy()
        ends = np.append(0, lengths[word].cumsum())
        place = np.repeat(starts[word] - ends[:-1], lengths[word]) + np.arange(ends[-1])
        data = np.frombuffer(b"".join(ids), "<u4")[place].tobytes()
        bounds = (4 * ends[np.append(0, pc.list_value_length(split).to_numpy().cumsum())]).tolist()
        return [data[start:end] for start, end in zip(bounds, bounds[1:])]

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of different words."""
        known = self.known
        if len(known) > KEPT_WORDS:
            known.clear()
        new = [word for word in words if word not in known]
        plain = list(filter(_PLAIN_WORD.fullmatch, new))
        others = set(new).difference(plain)
        marked = {word: _PART.findall(word) for word in filter(_MARKED_WORD.fullmatch, others)}
        plain += {part for parts in marked.values() for part in parts}.difference(known, plain)
        known.update(zip(plain, self.merges.encode(plain)))
        known.update((word, b"".join([known[part] for part in parts])) for word, parts in marked.items())
        others = list(others.difference(marked))
        found = self.tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False)
        known.update((word, array("I", x.ids).tobytes()) for word, x in zip(others, found))
        return list(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def _kept_tokens(path: str) -> WordTokens:
    """One tokenizer for each worker process, which keeps the words met in earlier tasks."""
    return WordTokens(path)


def choose_cuts(places: list[int], costs: list[int], last: bool, size: int = SEQUENCE_TOKENS) -> list[int]:
    """The places of ``places`` (ascending, the first is the start) where sequences end.

    ``costs[i]`` is the penalty of cutting there. Neighbouring places lie at
    most ``size`` apart. With ``last``, all tokens up to the final place are
    dealt out, the rest after the last full sequence in powers of two where
    that costs less than padding; else the tokens behind the last cut stay for
    the next block.
    """
    n = len(places)
    best, back = [0] * n, [0] * n
    queue: deque[tuple[int, int]] = deque()  # (cost + place, index), both ascending
    for j in range(1, n):
        value = best[j - 1] + places[j - 1]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j - 1))
        while places[j] - places[queue[0][1]] > size:
            queue.popleft()
        value, back[j] = queue[0]
        best[j] = value + size - places[j] + costs[j]
    end = places[-1]
    near = [i for i in range(n - 1, -1, -1) if end - places[i] < size or not last and end - places[i] <= size]
    cuts: list[int] = []
    if last:
        rest = lambda length: min((size - length) if length else 0, length.bit_count() * OTHER_CUT)
        i = min(near, key=lambda i: best[i] + rest(end - places[i]))
        length, place = end - places[i], places[i]
        if length and length.bit_count() * OTHER_CUT <= size - length:
            for bit in range(length.bit_length() - 1, -1, -1):
                if length >> bit & 1:
                    place += 1 << bit
                    cuts.append(place)
        elif length:
            cuts.append(end)
        cuts.reverse()
    else:
        i = min(near, key=best.__getitem__)
    while i:
        cuts.append(places[i])
        i = back[i]
    return cuts[::-1]


def _possible_cuts(ids: np.ndarray, bounds: list[int], sentence_ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Places where ``ids`` may be cut, with penalties; ``bounds`` are the document ends."""
    cost = np.full(len(ids) + 1, -1, dtype=np.int64)
    ends = np.isin(ids, sentence_ends).nonzero()[0] + 1
    cost[ends] = SENTENCE_CUT
    cost[0] = 0
    cost[bounds] = 0
    places = (cost >= 0).nonzero()[0]
    gaps = np.diff(places)
    for i in (gaps > FREE_CUT_EVERY).nonzero()[0]:
        free = np.arange(places[i] + FREE_CUT_EVERY, places[i + 1], FREE_CUT_EVERY)
        cost[free] = OTHER_CUT
    places = (cost >= 0).nonzero()[0]
    if places[-1] != len(ids):
        raise ValueError("the last document must end the block")
    return places.tolist(), cost[places].tolist()


def pack_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Deal the token ids of all documents out to sequences of at most 4096 tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that Spark can
    read. Returns one row per piece of a document: ``start`` counts the
    document's ids before it, ``ids`` holds its packed ids, ``offset`` its place
    in the sequence. Every document ends with id 2, so null and empty texts
    yield one piece of that id. Rows that repeat are packed each on its own.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _kept_tokens(SparkFiles.get(name))
        sequence = TaskContext.get().partitionId() << 33
        end_id = array("I", [END_ID]).tobytes()
        held: list[tuple[int, int, bytes, int]] = []  # doc_id, ids before, packed ids, ids in all
        tokens = 0

        def deal(last: bool) -> pa.RecordBatch:
            nonlocal held, tokens, sequence
            data = b"".join([x[2] for x in held])
            bounds = np.cumsum([len(x[2]) // 4 for x in held]).tolist()
            cuts = choose_cuts(*_possible_cuts(np.frombuffer(data, "<u4"), bounds, words.sentence_ends), last)
            out, at, rest = [], 0, []
            cut, begun = 0, 0
            for (doc, before, packed, total), end in zip(held, bounds):
                while at < end:
                    if cut == len(cuts):
                        rest.append((doc, before + at - (end - len(packed) // 4), data[4 * at : 4 * end], total))
                        at = end
                        break
                    stop = min(end, cuts[cut])
                    out.append((doc, before + at - (end - len(packed) // 4), data[4 * at : 4 * stop], total, sequence, at - begun))
                    at = stop
                    if at == cuts[cut]:
                        cut, begun, sequence = cut + 1, at, sequence + 1
            held, tokens = rest, sum(len(x[2]) // 4 for x in rest)
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*out) if out else [[]] * 6
            names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.record_batch([pa.array(list(c), type=k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                for doc, packed in zip(part.column(0).to_pylist(), words.encode(part.column(1))):
                    packed += end_id
                    held.append((doc, 0, packed, len(packed) // 4))
                    tokens += len(packed) // 4
                if tokens >= BLOCK_TOKENS:
                    yield deal(False)
        if held:
            yield deal(True)

    return map_arrow(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, PIECES)
