"""Byte-level BPE encoding by merge replay over many distinct words at once.

Words are laid out as rows of byte tokens with an index of the places where two
neighbours can be merged. Merges only touch their own word, so all words go
ahead together: each applies its merges in rank order, and only the pairs next
to a merged place are looked up again. Long words are laid out as one chain with
an inverted index from each pair to its places, so that a word with many equal
pairs costs one pass over them. The ids equal those of encoding every word alone.

Every worker process keeps a table of the words and parts of words that it has
met, for later tasks too.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession, functions as F

from millwright.llm.frames import arrow_column, slices

#: Public split pattern of the vocabulary: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words, and parts of words, whose ids a worker keeps, about 150 bytes each.
KEPT_WORDS = 800_000
#: Words of up to so many bytes are merged together as rows of that width, so many rows at once.
ROW_BYTES, ROWS_AT_ONCE = (8, 16, 32, 64), 1 << 14

# one space between two other characters always starts a new word of the split pattern
_LONE_SPACE = re.compile(r" (?<=\S )(?=\S)")


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Merges:
    """A merge list as sorted arrays: pairs of ids, the order in which they merge, and the ids they make."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, pairs: dict[tuple[int, int], int], made: dict[int, int] | None = None):
        keys = np.fromiter((a << 32 | b for a, b in pairs), dtype=np.int64, count=len(pairs))
        order = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
        by_key = keys.argsort()
        self.keys, self.order = np.append(keys[by_key], -1), np.append(order[by_key], self.NONE)
        self.made = np.arange(order.max(initial=0) + 1, dtype=np.int32)
        for place, token in (made or {}).items():
            self.made[place] = token

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Order of the merge of each pair, ``NONE`` where there is none; ids below 0 merge with nothing."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], self.NONE)


def merge_rows(tokens: np.ndarray, merges: Merges) -> np.ndarray:
    """Apply all merges to rows of token ids, each row in rank order; -1 fills rows up and stands for merged places.

    The first and last column must be -1.
    """
    rows, width = tokens.shape
    after = np.tile(np.arange(1, width + 1, dtype=np.int32), (rows, 1))
    before = after - 2
    order = np.full((rows, width), merges.NONE, dtype=np.int32)
    order[:, :-1] = merges.find(tokens[:, :-1], tokens[:, 1:])
    row = np.arange(rows)
    while len(row):
        open_order = order[row]
        left = open_order.argmin(axis=1)  # the lowest rank, and of equal ones the first
        rank = open_order[np.arange(len(row)), left]
        more = rank < merges.NONE
        row, left, rank = row[more], left[more], rank[more]
        right = after[row, left]
        following, previous = after[row, right], before[row, left]
        token = merges.made[rank]
        tokens[row, left], tokens[row, right] = token, -1
        order[row, right] = merges.NONE
        after[row, left], before[row, following] = following, left
        order[row, left] = merges.find(token, tokens[row, following])
        order[row, previous] = merges.find(tokens[row, previous], token)
    return tokens


class MergeReplay:
    """Encodes many words at once.

    ``pairs`` maps pairs of ids to the order of their merge, ``made`` that order
    to the new id (the same number if left out). ``letters`` has the id of each
    byte, ``last_letters`` that of a word's last byte where it differs.
    """

    def __init__(self, pairs: dict[tuple[int, int], int], letters: list[int], last_letters: list[int] | None = None, made: dict[int, int] | None = None):
        self.pairs, self.merges = pairs, Merges(pairs, made)
        self.letters, self.last_letters = (np.array(x, dtype=np.int32) for x in (letters, last_letters or letters))

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        out: list[bytes] = [b""] * len(words)
        low = 0
        for high in ROW_BYTES:
            chosen = ((lengths > low) & (lengths <= high)).nonzero()[0]
            for i in range(0, len(chosen), ROWS_AT_ONCE):
                self._encode_rows(words, chosen[i : i + ROWS_AT_ONCE], lengths, out)
            low = high
        for i in (lengths > low).nonzero()[0].tolist():
            out[i] = self._encode_long(words[i])
        return out

    def _encode_rows(self, words: list[bytes], chosen: np.ndarray, lengths: np.ndarray, out: list[bytes]) -> None:
        own = lengths[chosen]
        tokens = np.full((len(own), int(own.max()) + 2), -1, dtype=np.int32)
        filled = np.arange(tokens.shape[1] - 2) < own[:, None]
        data = np.frombuffer(b"".join([words[i] for i in chosen.tolist()]), np.uint8)
        tokens[:, 1:-1][filled] = self.letters[data]
        tokens[np.arange(len(own)), own] = self.last_letters[data[own.cumsum() - 1]]
        tokens = merge_rows(tokens, self.merges)
        kept = tokens >= 0
        ids = tokens[kept].astype("<u4").tobytes()
        ends = (4 * kept.sum(axis=1).cumsum()).tolist()
        for i, start, end in zip(chosen.tolist(), [0, *ends], ends):
            out[i] = ids[start:end]

    def _encode_long(self, word: bytes) -> bytes:
        data = np.frombuffer(word, np.uint8)
        tokens = [*self.letters[data[:-1]].tolist(), int(self.last_letters[data[-1]]), -1]
        self._replay(tokens, list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1)))
        return np.array([token for token in tokens if token >= 0], dtype="<u4").tobytes()

    def _replay(self, tokens: list[int], after: list[int], before: list[int]) -> None:
        pairs, made = self.pairs, self.merges.made.tolist()
        places: defaultdict[int, list[int]] = defaultdict(list)
        for i, pair in enumerate(zip(tokens, tokens[1:])):
            if (rank := pairs.get(pair)) is not None:
                places[rank].append(i)
        ranks = list(places)
        heapq.heapify(ranks)
        while ranks:
            rank = heapq.heappop(ranks)
            todo = sorted(places.pop(rank, ()))
            for n, i in enumerate(todo):
                j = after[i]
                if tokens[i] < 0 or tokens[j] < 0 or pairs.get((tokens[i], tokens[j])) != rank:
                    continue  # a neighbour was merged meanwhile
                k, h = after[j], before[i]
                tokens[i], tokens[j] = made[rank], -2
                after[i], before[k] = k, i
                lower = False
                for left, right in ((h, i), (i, k)):
                    if left >= 0 and (new := pairs.get((tokens[left], tokens[right]))) is not None:
                        if new not in places:
                            heapq.heappush(ranks, new)
                        places[new].append(left)
                        lower |= new < rank
                if lower:  # the new pair goes first, then the rest of this one
                    places[rank] = todo[n + 1 :]
                    heapq.heappush(ranks, rank)
                    break


def byte_merges(ranks: dict[bytes, int]) -> MergeReplay:
    """Merges of a rank file, in which a token's rank is also its id."""
    pairs = {
        (ranks[token[:i]], ranks[token[i:]]): rank
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    }
    return MergeReplay(pairs, [ranks.get(bytes([b]), -1) for b in range(256)])


class TextEncoder:
    """Encodes whole texts and decodes them, keeping the ids of the words and parts that it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.given = ranks, pattern
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.replay = byte_merges(ranks)
        self.pattern = regex.compile(pattern)
        self.words: dict[object, bytes] = {}
        self._forget_parts()

    def __reduce__(self) -> tuple:
        return TextEncoder, self.given

    def _forget_parts(self) -> None:
        # a part that is a token needs no merges
        self.parts = {token.decode(): rank.to_bytes(4, "little") for token, rank in self.given[0].items() if _is_text(token)}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            words: list[object] = _LONE_SPACE.split(text or "")
            words[0] = (words[0],)  # the only word without a space in front
            split.append(words)
        known = self.words
        if len(known) > KEPT_WORDS:
            known.clear()
        if len(self.parts) > KEPT_WORDS:
            self._forget_parts()
        new = list(set().union(*split) - known.keys())
        parts = [self.pattern.findall(w[0] if isinstance(w, tuple) else " " + w) for w in new]
        unmet = list({part for word in parts for part in word} - self.parts.keys())
        self.parts.update(zip(unmet, self.replay.encode([part.encode() for part in unmet])))
        known.update((word, b"".join([self.parts[p] for p in part])) for word, part in zip(new, parts))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def round_trip(spark: SparkSession, ranks: dict[bytes, int], text: str | Column = "text") -> Column:
    """A struct column with a text's token ``ids`` and the bytes ``decoded`` from them.

    The ids are packed as little-endian unsigned 32-bit integers. Special tokens
    have no meaning in the text. Null and empty texts give empty values.
    """
    # one vocabulary of a fixed size; a worker process unpacks it once and keeps it, with the words met since
    shared = spark.sparkContext.broadcast(TextEncoder(ranks))
    names = ["ids", "decoded"]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value
        for batch in batches:
            ids = [packed for part in slices(batch) for packed in encoder.encode(part)]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())], names=names)

    return arrow_column(spark, run, "struct<ids: binary, decoded: binary>", F.col(text) if isinstance(text, str) else text)
