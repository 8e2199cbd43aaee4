"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from millwright.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, least_length=6, least_count=5, factor=5):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= factor * words[w]}
    out = {}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None)
    return out


def as_dict(frame):
    rows = frame.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("list_words", [spelling.LIST_WORDS, 3])
def test_equals_comparing_all_pairs(spark, list_words):
    pick = random.Random(6)
    counts = {"".join(pick.choice("abé") for _ in range(pick.choice((5, 6, 6, 7, 7, 8, 9)))): pick.choice((4, 5, 6, 30, 31, 200, 6000)) for _ in range(700)}
    counts |= {"aaaaaaaaaaaa" + "b" * i: 5 ** (i % 7 + 1) for i in range(12)} | {"x" * 3000: 5, "x" * 3001: 25, "x" * 2999 + "y": 25, "ÿþÿþÿþ": 5, "𝄞ÿþÿþÿþ": 50}
    frame = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long").repartition(4)
    assert as_dict(spelling.spelling_variants(frame, list_words=list_words)) == brute_force(counts)


def test_long_lists_are_dealt_out_by_what_is_not_shared(spark):
    """All words share both ends, so halves alone would leave one list with every word."""
    pick = random.Random(9)
    words = sorted({"start" + "".join(pick.choice("abcd") for _ in range(5)) + "end" for _ in range(400)})
    lists = spelling._lists(spark.createDataFrame([(w, 5) for w in words], "word string, n long"), 20)
    assert lists.groupBy("list").count().agg({"count": "max"}).first()[0] <= 20
    found = {r.word: r.n_near for r in spelling.near_words(spark.createDataFrame([(w, 5) for w in words], "word string, n long"), 20).collect()}
    near = {w: sum(one_edit(w, v) for v in words) for w in words}
    assert found == {w: n for w, n in near.items() if n}


def test_counts_words_of_whole_texts(spark):
    texts = [None, "", "Ab ab AB×c ÀB àb a1b", "x-y_z", "word " * 50_000, "straße Œuvre"]
    frame = spark.createDataFrame([(t, "n") for t in texts + texts[2:3]], "text string, word string")
    expected = Counter()
    for text in texts + texts[2:3]:
        plain = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        expected.update(re.findall("[A-Za-zÀ-ÿ]+", plain))
    assert {r.word: r.n for r in spelling.word_counts(frame).collect()} == expected


def test_empty_table(spark):
    nothing = spelling.word_counts(spark.createDataFrame([], "text string"))
    assert spelling.spelling_variants(nothing).count() == 0
