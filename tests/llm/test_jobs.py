"""Every job over the stored tables, null and repeated rows included, against a plain Python version."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from millwright.llm import jobs

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def stored(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def texts(odd_dir) -> dict[int, str | None]:
    return {d["doc_id"]: d["text"] for d in stored(odd_dir, "documents")}


def by_key(frame, key: str) -> dict:
    rows = frame.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def ids_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def groups(size: int, links) -> list[int]:
    """The smallest member that links reach, for each member."""
    label = list(range(size))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        label[high] = low
    return [top(i) for i in range(size)]


def test_license_scan(spark, odd_dir, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = by_key(jobs.license_scan(spark, odd_dir), "doc_id")
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        row, starts, labels = found[doc_id], [i for i, _ in places], {label for _, label in places}
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_near_duplicate_documents(spark, odd_dir, texts):
    ids = sorted(texts)
    sets, holders = [], defaultdict(list)
    for place, doc_id in enumerate(ids):
        words = re.findall(r"[^\x20\x09-\x0D]+", (texts[doc_id] or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
        for shingle in sets[-1]:
            holders[shingle].append(place)
    partners = [set() for _ in ids]
    for places in holders.values():
        for place in places:
            partners[place].update(p for p in places if p < place)
    links = [(a, b) for a in range(len(ids)) for b in partners[a] if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = by_key(jobs.near_duplicate_documents(spark, odd_dir), "doc_id")
    wanted = {doc_id: (len(s), ids[g], ids[g] == doc_id) for doc_id, s, g in zip(ids, sets, groups(len(ids), links))}
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == wanted


def test_byte_bpe_round_trip(spark, odd_dir, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    coder = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = by_key(jobs.byte_bpe_round_trip(spark, odd_dir), "doc_id")
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = coder.encode_ordinary(text or "")
        digests = [hashlib.sha256(data).hexdigest() for data in (ids_bytes(ids), (text or "").encode())]
        assert list(found[doc_id])[1:4] == [len(ids), *digests]


def test_document_languages(spark, odd_dir, texts):
    known = {d["doc_id"]: d["lang"] for d in stored(odd_dir, "documents")}
    found = by_key(jobs.document_languages(spark, odd_dir), "doc_id")
    assert found.keys() == texts.keys()
    hits = []
    for doc_id, row in found.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in texts[doc_id] or ""))
        if row.held_out and row.lang_pred != "und" and known[doc_id]:
            hits.append(row.lang_pred == known[doc_id])
    assert sum(hits) >= 0.95 * len(hits) > 0


@pytest.fixture(scope="module")
def vectors(odd_dir) -> tuple[list[int], np.ndarray, set[int]]:
    rows = {v["vec_id"]: v["embedding"] for v in stored(odd_dir, "embeddings")}
    ids = sorted(i for i, v in rows.items() if v and None not in v and np.isfinite(v).all() and any(v))
    found = np.array([rows[i] for i in ids], dtype=float)
    return ids, found / np.linalg.norm(found, axis=1)[:, None], set(rows)


def test_nearest_vectors(spark, odd_dir, vectors):
    ids, unit, _ = vectors
    found = defaultdict(list)
    for row in jobs.nearest_vectors(spark, odd_dir).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row)
    queries = [k for k, i in enumerate(ids) if i % 50 == 0]
    assert sorted(found) == [ids[k] for k in queries]
    hits = 0
    for k in queries:
        score = dict(zip(ids, unit @ unit[k]))
        mine = found[ids[k]]
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5] and ids[k] not in {r.vec_id for r in mine}
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in mine)
        fifth = sorted((s for i, s in score.items() if i != ids[k]), reverse=True)[4]
        hits += sum(r.score >= fifth - 1e-12 for r in mine)
    assert hits >= 0.9 * 5 * len(queries)


def test_near_duplicate_vectors(spark, odd_dir, vectors):
    ids, unit, every = vectors
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    wanted = {i: (0, i, True) for i in every}
    wanted |= {i: (int(n), ids[g], ids[g] == i) for i, n, g in zip(ids, linked.sum(axis=1), groups(len(ids), zip(*linked.nonzero())))}
    found = by_key(jobs.near_duplicate_vectors(spark, odd_dir), "vec_id")
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == wanted


def test_archive_pages(spark, odd_dir):
    payloads = {p["page_id"]: (p["html"] or "").encode() for p in stored(odd_dir, "pages")}
    last = {payload: page_id for page_id, payload in sorted(payloads.items())}
    found = by_key(jobs.archive_pages(spark, odd_dir), "page_id")
    assert found.keys() == payloads.keys()
    for page_id, payload in payloads.items():
        first_hand = len(payload) < 1000 or last[payload] == page_id
        kind = ("response", None) if first_hand else ("revisit", last[payload])
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), *kind)


def test_pack_sequences(spark, odd_dir, texts):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = jobs.pack_sequences(spark, odd_dir).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, at = [*coder.encode(text or "", add_special_tokens=False).ids, 2], 0
        for piece in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids)) and piece.length > 0
            assert piece.ids_crc32 == zlib.crc32(ids_bytes(ids[at : at + piece.length]))
            at += piece.length
        assert at == len(ids)
    for sequence in sequences.values():
        at = 0
        for piece in sorted(sequence, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 4096


def test_document_severity(spark, odd_dir, texts):
    toxic = {label["doc_id"]: label["toxic"] == 1 for label in stored(odd_dir, "labels") if label["toxic"] is not None}
    found = by_key(jobs.document_severity(spark, odd_dir), "doc_id")
    assert found.keys() == texts.keys()
    assert all(0 <= row.toxic_probability <= 1 for row in found.values())
    labelled = [(found[i].toxic, is_toxic) for i, is_toxic in toxic.items() if i in found and texts[i]]
    assert sum(flag == is_toxic for flag, is_toxic in labelled) >= 0.9 * len(labelled) > 0


def test_url_filter(spark, odd_dir):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    pages = {p["page_id"]: p["url"] for p in stored(odd_dir, "pages")}
    found = by_key(jobs.url_filter(spark, odd_dir), "page_id")
    assert found.keys() == pages.keys()
    for page_id, url in pages.items():
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups() if url and "://" in url else ("", "")
        host = host.translate(LOWER)
        fits = [(h + p, verdict) for (h, p), verdict in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda fit: len(fit[0]), default=(None, found[page_id].verdict))
        assert tuple(found[page_id])[1:] == (host, path, rule, verdict) and verdict in ("allow", "block")
