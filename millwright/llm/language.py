"""Language identification by unigram pieces over all segmentations.

A fixed public vocabulary gives the pieces; each language has its own piece
probabilities. The probability of a word is the sum over all its segmentations
into pieces, found by a forward pass, and a text is the product of its words.
Neither pieces nor words have a greatest length.
Training re-estimates the piece probabilities from their expected counts in
the words of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millwright.llm.frames import arrow_column, bounded_sample, map_arrow, slices, stored

#: About so many labelled documents are used for training.
TRAINING_DOCUMENTS = 5_000
ROUNDS = 3
#: Bytes of words, all filled up to the longest, that are laid out together; bounds the memory of a task.
BYTES_AT_ONCE = 1 << 18
#: Added to every expected count.
SMOOTHING = 0.1
#: Words whose scores a worker keeps.
KEPT_WORDS = 250_000
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    pieces: dict[bytes, int]
    #: One row per piece, one column per language.
    probabilities: np.ndarray


class PieceIndex:
    """A prefix tree of the vocabulary in sorted arrays, to look up many places at once."""

    def __init__(self, pieces: dict[bytes, int]):
        nodes = {b"": 0}
        for piece in pieces:
            for i in range(1, len(piece) + 1):
                nodes.setdefault(piece[:i], len(nodes))
        keys = np.array([-1] + [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix], dtype=np.int64)
        self.child = keys.argsort()  # nodes are numbered in the order of their keys' creation
        self.keys = np.append(keys[self.child], np.iinfo(np.int64).max)
        self.piece = np.array([pieces.get(prefix, -1) for prefix in nodes], dtype=np.int64)
        self.longest = max(map(len, pieces), default=0)

    def find(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and number of every piece in ``data``; ``room`` counts the bytes from each place to its word's end."""
        place, node = np.arange(len(data)), np.zeros(len(data), dtype=np.int64)
        found = []
        length = 0
        while len(place):
            key = node << 8 | data[place + length]
            at = np.searchsorted(self.keys, key)
            hit = self.keys[at] == key
            place, node = place[hit], self.child[at[hit]]
            length += 1
            piece = self.piece[node]
            whole = piece >= 0
            found.append((place[whole], np.full(whole.sum(), length), piece[whole]))
            longer = room[place] > length
            place, node = place[longer], node[longer]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3


class Lattice:
    """All places where vocabulary pieces fit into a list of words."""

    def __init__(self, words: list[bytes], index: PieceIndex):
        self.longest = index.longest
        self.last = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self.words, self.width = len(words), int(self.last.max(initial=0)) + 1
        ends = self.last.cumsum()
        word_of = np.repeat(np.arange(self.words), self.last)
        data = np.frombuffer(b"".join(words), np.uint8)
        place, self.length, self.piece = index.find(data, ends[word_of] - np.arange(len(data)))
        self.word = word_of[place]
        self.start = place - (ends - self.last)[self.word]
        self.end = self.start + self.length

    def log_sums(self, probabilities: np.ndarray, backwards: bool = False) -> np.ndarray:
        """Log of the summed probability of each word up to each place (or from there on), by language."""
        to, back = (self.last[self.word] - self.start if backwards else self.end), self.length
        key = to * self.width + back  # a word has at most one piece of each length at a place
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.diff(key[order], prepend=-1, append=-1)).tolist()
        total = np.zeros((self.width, self.words, probabilities.shape[1]))
        total[0] = 1
        scale = np.zeros(total.shape[1:])
        logs = np.zeros_like(total)
        at = 0
        for first, behind in zip(cuts, cuts[1:]):
            part = order[first:behind]
            place, length = int(to[part[0]]), int(back[part[0]])
            if place > at:
                self._close(total, scale, logs, at)
                at = place
            word = self.word[part]
            total[place, word] += total[place - length, word] * probabilities[self.piece[part]]
        self._close(total, scale, logs, at)
        return logs

    def _close(self, total: np.ndarray, scale: np.ndarray, logs: np.ndarray, at: int) -> None:
        """Take the logs of the sums at a place; now and then scale them, so that long words don't reach zero."""
        with np.errstate(divide="ignore"):
            logs[at] = np.log(total[at]) + scale
        if at and at % 16 == 0:
            factor = np.where(total[at] > 0, total[at], 1)
            scale += np.log(factor)
            with np.errstate(over="ignore"):
                near = slice(max(0, at - self.longest), at + 1)  # no piece reaches farther back
                total[near] = np.minimum(total[near] / factor, 1e300)

    def scores(self, probabilities: np.ndarray) -> np.ndarray:
        """Log probability of each word by language."""
        return self.log_sums(probabilities)[self.last, np.arange(self.words)]

    def expected(self, probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece when the words occur ``counts`` times, for one language."""
        before = self.log_sums(probabilities)[:, :, 0]
        after = self.log_sums(probabilities, backwards=True)[:, :, 0]
        whole = before[self.last, np.arange(self.words)]
        rest = after[self.last[self.word] - self.end, self.word]
        share = np.exp(before[self.start, self.word] + np.log(probabilities[self.piece, 0]) + rest - whole[self.word])
        return np.bincount(self.piece, share * counts[self.word], len(probabilities))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words between white space."""
    return (text or "").lower().encode("utf-8", "replace").split()


def word_parts(words: list[bytes]) -> Iterator[np.ndarray]:
    """Positions of words in parts that can be laid out together, words of similar length in one part."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = lengths.argsort(kind="stable")
    first = 0
    while first < len(order):
        # filled up to the longest of the part, at least one word
        near = lengths[order[first : first + BYTES_AT_ONCE // 2]]
        fits = (near + 2) * np.arange(1, len(near) + 1) <= BYTES_AT_ONCE
        behind = first + max(1, int(fits.sum()))
        yield order[first:behind]
        first = behind


class WordScores:
    """Scores words by language, keeping those that it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.index = PieceIndex(model.pieces)
        self.forget()

    def __reduce__(self) -> tuple:
        return WordScores, (self.model,)

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.scores = np.empty((0, len(self.model.languages)))

    def learn(self, texts: list[list[bytes]]) -> None:
        """Score the new words of some texts."""
        if len(self.known) > KEPT_WORDS:
            self.forget()
        new = list(set().union(*texts) - self.known.keys())
        found = np.empty((len(new), len(self.model.languages)))
        for part in word_parts(new):
            found[part] = Lattice([b" " + new[i] for i in part.tolist()], self.index).scores(self.model.probabilities)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = np.concatenate([self.scores, found])

    def predict(self, text: str | None, words: list[bytes]) -> dict:
        """The most likely language of a text with the given words, all of them learned."""
        languages = self.model.languages
        if not languages or not words or not any(map(str.isalpha, text)):
            return {"lang": UNKNOWN, "score": 0.0}
        mean = self.scores[list(map(self.known.__getitem__, words))].mean(axis=0)
        share = np.exp(mean - mean.max())
        return {"lang": languages[int(share.argmax())], "score": float(1 / share.sum())}


def fit_language_model(documents: DataFrame, pieces: dict[bytes, int], training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang``; rows without either teach nothing.

    ``pieces`` maps byte strings to numbers from 0 and holds every single byte.
    About ``training_documents`` documents, chosen by a hash of their text, are
    used. Word counts and expected piece counts are summed by Spark; only one
    number per piece and language comes back.
    """
    sample = bounded_sample(documents.where("lang is not null"), "text", training_documents).select("text", "lang")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, langs in zip(slices(batch.column(0)), slices(batch.column(1))):
                split = [split_words(text) for text in texts]
                lang = [name for name, own in zip(langs, split) for _ in own]
                yield pa.record_batch([pa.array(lang, pa.string()), pa.array([w for own in split for w in own], pa.binary())], names=["lang", "word"])

    counted = stored(map_arrow(sample, words, "lang string, word binary").groupBy("lang", "word").count(), "language-words")
    languages = [row.lang for row in counted.select("lang").distinct().orderBy("lang").collect()]
    sizes = np.zeros(len(pieces))
    for piece, number in pieces.items():
        sizes[number] = 2.0 ** (-8 * len(piece))  # at first a piece is as likely as its bytes drawn evenly
    index = PieceIndex(pieces)
    probabilities = np.repeat((sizes / sizes.sum())[:, None], len(languages), axis=1)
    for _ in range(ROUNDS):
        shared = documents.sparkSession.sparkContext.broadcast((index, probabilities))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, probabilities = shared.value
            sums = np.zeros(probabilities.shape)
            for batch in batches:
                langs = np.array(batch.column(0).to_pylist())
                for i, name in enumerate(languages):
                    chosen = (langs == name).nonzero()[0]
                    own = batch.take(pa.array(chosen))
                    found, counts = own.column(1).to_pylist(), own.column(2).to_numpy()
                    for part in word_parts(found):
                        lattice = Lattice([b" " + found[w] for w in part.tolist()], index)
                        sums[:, i] += lattice.expected(probabilities[:, i : i + 1], counts[part])
            piece, i = sums.nonzero()
            yield pa.record_batch([pa.array(piece), pa.array(i), pa.array(sums[piece, i])], names=["piece", "i", "n"])

        found = map_arrow(counted, expect, "piece long, i long, n double").groupBy("piece", "i").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(probabilities.shape, SMOOTHING)
        counts[found["piece"].to_numpy(), found["i"].to_numpy()] += found["n"].to_numpy()
        probabilities = counts / counts.sum(axis=0)
    return LanguageModel(languages, pieces, probabilities)


def predict_language(spark: SparkSession, model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct column with the most likely ``lang`` and its ``score`` from 0 to 1.

    The score is the language's share of the probability per word, so that it
    doesn't depend on the length of the text: low where languages are mixed.
    Null texts and texts without a letter are ``und`` with score 0. Of equally
    likely languages the first by name is taken.
    """
    # a worker process unpacks the model once and keeps it, with the words met since
    shared = spark.sparkContext.broadcast(WordScores(model))
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = shared.value
        for batch in batches:
            out = []
            for texts in slices(batch):
                split = [split_words(text) for text in texts]
                scores.learn(split)
                out += map(scores.predict, texts, split)
            yield pa.array(out, type=kind)

    return arrow_column(spark, run, "struct<lang: string, score: double>", F.col(text) if isinstance(text, str) else text)
