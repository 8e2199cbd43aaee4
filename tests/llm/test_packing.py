"""Packing: every id once, sequences without gaps, little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millwright.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_the_library(path):
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    pick = random.Random(3)
    texts = ["", "Hello, World. It's 1.5, e.g. 'S a.b, ...", "İstanbul ΣΑΣ. ÀÉ, e\u0301. x\u00a0y", "<|endoftext|> a..", "no. 5, x., (a), é. é,", "\x1c. a\x1d, b"]
    texts += ["".join(pick.choice("abst  \n'.,é1ßÀ!\u0301") for _ in range(pick.randrange(300))) for _ in range(400)]
    texts += [" ".join("".join(pick.choices("aehinorstuéßüç", k=pick.randrange(1, 80))) for _ in range(40)) for _ in range(40)] + ["a" * 5000, "a" * 60 + "1", "x,," * 40 + "É"]
    found = packing.WordTokens(path).encode(pa.array(texts))
    for text, packed in zip(texts, found):
        assert list(memoryview(packed).cast("I")) == library.encode(text, add_special_tokens=False).ids, text


def brute_force(places, costs, size):
    best = [0]
    for j in range(1, len(places)):
        best.append(min(best[i] + size - (places[j] - places[i]) for i in range(j) if places[j] - places[i] <= size) + costs[j])
    return best[-1]


def test_cuts_are_the_cheapest():
    pick = random.Random(2)
    for _ in range(50):
        places = [0]
        while len(places) < 60:
            places.append(places[-1] + pick.randrange(1, 30))
        costs = [pick.choice((0, 5, 20)) for _ in places]
        # a last place one full sequence further on, so that no rest is left
        size = 64
        cuts = packing.choose_cuts(places, costs, True, size)
        assert cuts[-1] == places[-1] and all(0 < b - a <= size for a, b in zip([0, *cuts], cuts))
        if set(cuts) <= set(places):
            spent = sum(size - (b - a) for a, b in zip([0, *cuts], cuts)) + sum(costs[places.index(c)] for c in cuts)
            assert spent <= brute_force(places, costs, size) + costs[-1] + size


def test_every_id_once(spark, path):
    pick = random.Random(4)
    texts = [None, "", "word " * 30_000, "a. " * 9_000] + [" ".join(pick.choice(("red", "green.", "blue,")) for _ in range(pick.randrange(600))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        at, ids = 0, b""
        for start, packed, total in sorted(pieces[i]):
            assert start == at
            ids += packed
            at += len(packed) // 4
        assert at == total
        assert list(memoryview(ids).cast("I")) == library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    padding = used = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
        used += at
        padding += 0 if at.bit_count() == 1 else packing.SEQUENCE_TOKENS - at
    assert padding < 0.02 * used


def test_empty_table(spark, path):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
