"""Merge replay against the tokenizer library."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from millwright.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


TEXTS = [
    None, "", " ", "  a", "a  b\n\n c \t d ", "I'll we're it's 'tis  x'", "Größe über 1234 €5,00!!! …", "日本語 のテスト\u00a0\u2003x",
    "\n", "a\n b", "<|endoftext|>", "e\u0301 e\u0301", "a" * 5000, "🙂🙃 🙂", "x \n y",
]


def test_equals_the_library(ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(5)
    texts = TEXTS + ["".join(pick.choice("abehnorst  \n'.,é1𝄞ß") for _ in range(pick.randrange(300))) for _ in range(400)]
    found = byte_bpe.TextEncoder(ranks).encode(texts)
    for text, packed in zip(texts, found):
        assert list(memoryview(packed).cast("I")) == library.encode_ordinary(text or ""), text


def test_lower_ranks_that_arise_go_first():
    letters = {bytes([b]): b for b in range(256)}
    ranks = letters | {b"ab": 400, b"abc": 300, b"bc": 500, b"ca": 450}
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    words = ["".join(pick.choice("abc") for _ in range(pick.randrange(1, 14))) for _ in range(500)]
    words += ["".join(pick.choice("abc") for _ in range(200)), "ab" * 900]  # too long to be merged as rows
    found = byte_bpe.byte_merges(ranks).encode([w.encode() for w in words])
    assert [list(memoryview(x).cast("I")) for x in found] == [library.encode_ordinary(w) for w in words]


def test_round_trip(spark, ranks):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(0, None), (None, "x")]
    coded = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", byte_bpe.round_trip(spark, ranks).alias("coded"))
    for row in coded.select("doc_id", "coded.*").collect():
        text = "x" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert bytes(row.decoded).decode() == text
