"""License templates against brute force and odd rows."""

from __future__ import annotations

import re

from millwright.llm import licenses


def brute_force(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [i for _, p in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]


def scan(text: str | None) -> dict:
    automata = [licenses.compile_template(a, b, True) for a, b in licenses.PHRASES]
    automata += [licenses.compile_template(a, b) for a, b in licenses.TEMPLATES]
    return licenses.find_licenses(None if text is None else text.encode(), automata)


def test_statements_equal_brute_force():
    texts = [
        None, "", "under the MIT license", "UNDER the-MIT_license, under the mit license2 Apache License, Version 2.0",
        "cc by nc by nc CC BY-NC 4.0 über the mit license", "ünder under the mit license " * 40,
    ]
    for text in texts:
        assert sorted(m["start"] for m in scan(text)["matches"] if m["stated"]) == sorted(brute_force(text))


def test_template_parts():
    a = licenses.compile_template("x", "<<optional>>Title<</optional>> alpha beta <<var 2>> gamma<<optional>>delta<</optional>> end")
    for text, n in (("alpha beta gamma end", 4), ("alpha beta u v gamma delta end", 7), ("alpha beta u v w gamma end", 0), ("alpha beta gamma", 0), ("alpha beta gamma delta delta end", 0)):
        assert a.walk(licenses.split_words(text.encode()), 0) == n


def test_full_text_needs_exact_wording():
    mit = re.sub(r"<<optional>>.*?<</optional>>", "", dict(licenses.TEMPLATES[::-1])["mit"], flags=re.S).replace("<<var 12>>", "the authors")
    assert {m["label"] for m in scan("Copyright (c) someone. " + mit)["matches"]} == {"mit"}
    assert not scan(mit.replace("without limitation", "with limitation"))["matches"]


def test_column_over_odd_rows(spark):
    rows = [(1, None), (1, None), (None, "under the MIT license"), (2, ""), (3, "x " * 200_000 + "cc by nc")]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", licenses.license_matches(spark).alias("f")).select("doc_id", "f.*").collect()
    assert [(r.n_words, len(r.matches), r.covered) for r in found] == [(0, 0, 0), (0, 0, 0), (4, 1, 4), (0, 0, 0), (200_003, 1, 3)]
    assert spark.createDataFrame([], "text string").select(licenses.license_matches(spark)).count() == 0
