"""Segmentation sums against enumeration, and held-out accuracy."""

from __future__ import annotations

from functools import cache

import numpy as np

from millwright.llm import language

# invented words for the test, each language with its own
WORDS = {"xa": ["lorim", "besta", "korun", "timba"], "xb": ["çedrü", "vokti", "lorna", "zimba"]}


def pieces():
    return {p: i for i, p in enumerate([bytes([b]) for b in range(256)] + [b"lo", b"or", b"lor", b" l", b"im", b"ba", b"kt"])}


def every_way(word, known, chance):
    @cache
    def rest(at):
        return 1.0 if at == len(word) else sum(chance[known[word[at:end]]] * rest(end) for end in range(at + 1, len(word) + 1) if word[at:end] in known)

    return rest(0)


def test_sums_over_all_segmentations():
    known = pieces()
    known |= {b"lorimbestakorun": len(known), b"timbalorimbestakorun": len(known) + 1}
    chance = np.random.default_rng(1).random((len(known), 2))
    index = language.PieceIndex(known)
    words = [b" lorim", b"x", b" loriba", b" korunlorimbestakoruntimbalorimbestakorun", b"lorim" * 12]
    scores = language.Lattice(words, index).scores(chance)
    for word, score in zip(words, scores):
        assert np.allclose(score, [np.log(every_way(word, known, chance[:, i])) for i in range(2)])
    # each segmentation covers the whole word
    expected = language.Lattice(words, index).expected(chance[:, :1], np.array([2, 1, 3, 1, 2]))
    sizes = np.array([len(p) for p in known])
    assert np.isclose((expected * sizes).sum(), 2 * 6 + 1 + 3 * 7 + 41 + 2 * 60)


def test_very_long_words_keep_their_sums():
    index = language.PieceIndex({bytes([b]): b for b in range(256)})
    scores = language.Lattice([b"z" * 20_000, b"ab"], index).scores(np.array([[1e-6, 0.5]] * 256))
    assert np.allclose(scores, np.outer([20_000, 2], np.log([1e-6, 0.5])))
    parts = [part.tolist() for part in language.word_parts([b"a" * n for n in (3, 900_000, 1, 2)])]
    assert parts == [[2, 3, 0], [1]]


def test_held_out_and_odd_rows(spark):
    draw = np.random.default_rng(2)
    texts = [(" ".join(draw.choice(WORDS[name], 12)), name) for name in WORDS for _ in range(40)]
    train = spark.createDataFrame(texts + [(None, "xa"), ("lorim", None), ("", "xb")], "text string, lang string")
    model = language.fit_language_model(train, pieces())
    odd = [None, "", "12 34 ...", "LORIM besta", "çedrü " * 50_000, "z" * 5000]
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(odd + [t for t, _ in texts])], "i int, text string")
    found = {r.i: r.p for r in asked.select("i", language.predict_language(spark, model).alias("p")).collect()}
    assert found[5].lang in ("xa", "xb")
    assert [found[i].lang for i in range(5)] == ["und", "und", "und", "xa", "xb"]
    assert all(0 <= p.score <= 1 for p in found.values())
    assert np.mean([found[i + 6].lang == name for i, (_, name) in enumerate(texts)]) > 0.97


def test_equally_likely_languages_and_an_empty_table(spark):
    train = spark.createDataFrame([("lorim", name) for name in ("xc", "xb", "xa")] * 3, "text string, lang string")
    model = language.fit_language_model(train, pieces())
    asked = spark.createDataFrame([("lorim lorim", "a name that clashes")], "text string, lang string")
    assert asked.select(language.predict_language(spark, model).alias("p")).first().p.lang == "xa"
    assert asked.limit(0).select(language.predict_language(spark, model)).count() == 0


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = language.fit_language_model(none, pieces())
    assert spark.createDataFrame([("abc",)], "text string").select(language.predict_language(spark, model).alias("p")).first().p.lang == "und"
