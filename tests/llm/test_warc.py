"""Archives survive a round trip through the file format."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from millwright.llm import warc


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1500)


def test_round_trip(spark, tmp_path, small_chunks):
    pick = random.Random(6)
    pages = [None, "", "\r\n", "\r\n\r\n", "x\r\n", "x\r\n\r\n\r\n", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "é" * 3000, "a" * 999, "a" * 999, "b" * 1000]
    pages += ["".join(pick.choice("\r\n\r\nab€") for _ in range(pick.randrange(5000))) for _ in range(200)]
    pages += ["c" * 40_000] * 5 + pages[-3:] + ["b" * 1000]
    rows = [(i, None if i % 7 == 0 else f"http://a.org/\r\n{i}", p) for i, p in enumerate(pages)] + [(None, "u", "b" * 1000)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"))
    chunks = warc.read_archive(spark, str(tmp_path / "archive"))
    texts = defaultdict(list)
    for r in chunks.collect():
        texts[r.page_id].append((r.chunk, bytes(r.payload), r.record_type))
    largest = {}
    for i, _, p in rows:
        if len((p or "").encode()) >= 1000:
            largest[p] = max(largest.get(p, -1), -1 if i is None else i)
    found = {r.page_id: r for r in warc.list_records(chunks).collect()}
    assert len(found) == len(rows)
    for i, _, p in rows:
        data, r = (p or "").encode(), found[i]
        revisit = p in largest and largest[p] != i
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", largest[p]) if revisit else ("response", None))
        parts = sorted(texts[i])
        assert [n for n, _, _ in parts] == list(range(1, len(parts) + 1))
        assert b"".join(x for _, x, _ in parts) == (b"" if revisit else data)
        assert revisit or len(parts) == max(1, -(-len(data) // 1500))


def test_empty_and_repeated(spark, tmp_path):
    kind = "page_id long, url string, html string"
    warc.write_archive(spark.createDataFrame([], kind), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0
    warc.write_archive(spark.createDataFrame([(1, "u", "d" * 2000)] * 3 + [(0, "u", "d" * 2000)], kind), str(tmp_path / "same"))
    found = warc.list_records(warc.read_archive(spark, str(tmp_path / "same"), payloads=False)).collect()
    assert sorted(r.record_type for r in found) == ["response"] * 3 + ["revisit"]


def test_one_page_id_with_two_payloads(spark, tmp_path):
    """Each revisit reports the payload that its page had, not another one of the same page id."""
    rows = [(1, "u", "a" * 1500), (2, "u", "b" * 9000), (9, "u", "a" * 1500), (9, "u", "b" * 9000), (9, "u", "c")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "two"))
    found = warc.list_records(warc.read_archive(spark, str(tmp_path / "two"), payloads=False)).collect()
    kind = lambda i: ("response", None) if i == 9 else ("revisit", 9)
    wanted = [(i, len(p), hashlib.sha1(p.encode()).hexdigest(), *kind(i)) for i, _, p in rows]
    assert sorted(map(tuple, found), key=lambda r: r[:3]) == sorted(wanted, key=lambda r: r[:3])
