"""Near duplicates and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from millwright.llm import near_duplicates as near
from millwright.llm.components import connected_components


def groups(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def shingles(text):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components(spark):
    pick = random.Random(8)
    links = [(i, i + 1) for i in range(0, 60, 2)] + [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(150, 260)]
    links += [(pick.randrange(300, 400), pick.randrange(300, 400)) for _ in range(70)] + [(5, 5), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert found == groups({n for x in real for n in x}, real)


def test_sketch_estimates_similarity():
    pick = np.random.default_rng(1)
    base = pick.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = near.sketch([np.unique(base[:2000]), np.unique(base[500:2500])], 2000)
    assert abs((a == b).mean() - 0.6) < 0.05
    full = near.sketch([base[:1], base[:3]])
    assert (full < 2**63).all()


@pytest.mark.parametrize("percent", [80, 85])
def test_equals_brute_force(spark, percent):
    pick = random.Random(percent)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    texts = [None, "", " \n", "one two", "One  two", "one two three four five", "a b c d e f " * 40, "a b c d e f " * 41]
    for _ in range(6):
        base = [word() for _ in range(pick.choice((40, 150, 300)))]
        for _ in range(pick.choice((2, 5, 60))):
            copy = list(base)
            for _ in range(pick.randrange(1 + len(base) // 25)):
                i = pick.randrange(len(copy))
                copy[i : i + pick.randrange(2)] = [word()] * pick.randrange(3)
            texts.append(" ".join(copy))
    texts += texts[20:30]
    texts += [" ".join(word() for _ in range(50)) for _ in range(40)]
    pick.shuffle(texts)
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    wanted = groups(range(len(sets)), links)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near.near_duplicates(frame, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), wanted[i], wanted[i] == i) for i in wanted}


def test_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None)]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found)[1:] == [(1, True), (1, True), (2, True)]
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_that_the_hub_misses(spark):
    """Documents 2 and 3 miss hub 1, but not each other; document 4 is far from all."""
    rows = [
        (2, 1, 100, list(range(1000, 1010)), list(range(10))),
        (3, 1, 100, list(range(1017, 999, -1)), list(range(17, -1, -1))),
        (4, 1, 100, list(range(2000, 2018)), list(range(40, 58))),
    ]
    compared = spark.createDataFrame(rows, "doc_id long, hub long, hub_size long, added array<long>, lacking array<long>")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "id long, component long")
    found = near._links_by_differences(compared, labels, 85).collect()
    assert {frozenset((r.a, r.b)) for r in found} == {frozenset((2, 3))}


def test_links_between_members_with_other_nearest_hubs(spark):
    """Documents 3 and 4 both miss hub 5, and each is linked to a hub of its own, which the other isn't compared with."""
    rows = [
        (3, 5, 100, list(range(1000, 1014)), list(range(14))),
        (4, 5, 100, list(range(1002, 1016)), list(range(2, 16))),
        (3, 1, 100, [7000], [7001]),
        (4, 2, 100, [8000], [8001]),
        (6, 1, 100, list(range(2000, 2040)), list(range(40))),
        (7, 2, 100, list(range(3000, 3040)), list(range(40))),
    ]
    compared = spark.createDataFrame(rows, "doc_id long, hub long, hub_size long, added array<long>, lacking array<long>")
    labels = spark.createDataFrame([(1, 1), (3, 1), (2, 2), (4, 2)], "id long, component long")
    found = near._links_by_differences(compared, labels, 80).collect()
    assert {frozenset((r.a, r.b)) for r in found} == {frozenset((3, 4))}
