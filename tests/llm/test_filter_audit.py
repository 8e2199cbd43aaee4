"""Filter interactions against running the filters one by one, in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from millwright.llm import filter_audit, jobs

SCHEMA = "doc_id long, text string, source string"


def failing(rows):
    """Letters of the filters that each row fails, straight from their definitions."""
    out = []
    for doc, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        copy = doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows)
        out.append(fails + "E" * copy)
    return out


def one_by_one(rows, labels):
    """Every order applied document by document; ``labels`` maps ids to (good, toxic)."""
    fails = failing(rows)
    out = {}
    for part in {source or "" for _, _, source in rows}:
        own = [(doc, f) for (doc, _, source), f in zip(rows, fails) if (source or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                total[name] += len(gone)
                lost = [sum(labels.get(doc, (0, 0))[k] for doc, _ in gone) for k in (0, 1)]
                out[part, order, step] = [len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == name for _, f in own), *lost]
        for key in [k for k in out if k[0] == part]:
            out[key].append(total[key[1][key[2] - 1]])
    return {key: tuple(values) for key, values in out.items()}


def made_rows():
    pick = random.Random(3)
    words = ["one", "Two", "THREE", "a#b", "vier", "é", "ÀÉ", "x y", "|"] + [f"w{i}" for i in range(60)]
    texts = [None, "", " ", "A", "word " * 60, " ".join(f"t{i}" for i in range(70)), "long " * 200_000]
    texts += [pick.choice(" \n\t").join(pick.choices(words, k=pick.choice((3, 49, 50, 51, 80)))) for _ in range(60)]
    rows = [(i, pick.choice(texts), pick.choice((None, "", "a", "b"))) for i in range(150)]
    return rows + rows[:3] + [(rows[0][0], rows[0][1], "b"), (None, texts[-1], "a")]


def as_dict(frame):
    rows = frame.collect()
    out = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_equals_running_the_filters(spark, tmp_path):
    rows = made_rows()
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 150, 2)} | {1: (1, 0)}
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, g, int(t)) for i, (g, t) in labels.items()] + [(3, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.filter_interactions(spark, str(tmp_path))
    assert found.columns == "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    assert as_dict(found) == one_by_one(rows, labels)


def test_empty_table_and_clashing_names(spark):
    empty = filter_audit.text_failures(spark.createDataFrame([], SCHEMA))
    assert filter_audit.filter_interactions(empty, "ABCDE").count() == 0
    extra = spark.createDataFrame([(1, "a b", "s", 7, "d", 3)], SCHEMA + ", failures int, digest string, part int")
    assert [tuple(r) for r in filter_audit.text_failures(extra).collect()] == [(1, "s", 1)]


def test_other_filters(spark):
    rows = spark.createDataFrame([("p", 0), ("p", 1), ("p", 3), ("p", 2)], "part string, failures int")
    found = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.shapley) for r in filter_audit.filter_interactions(rows, "xy").collect()}
    assert found == {("xy", 1): (2, 2, 0, 3), ("xy", 2): (1, 1, 1, 3), ("yx", 1): (2, 2, 0, 3), ("yx", 2): (1, 1, 1, 3)}
