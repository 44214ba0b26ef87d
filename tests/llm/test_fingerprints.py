"""Fingerprints estimate the similarity of word shingles."""

from __future__ import annotations

import hashlib
import re

from tidemark.llm import fingerprints


ASCII = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _similarity(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_follows_the_similarity_of_shingles(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "TASK_BYTES", 4000)
    found = {row.doc_id: row for row in fingerprints.fingerprint_documents(docs.repartition(3)).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for doc_id, following in zip(ids, ids[1:] + ids[:1], strict=True):
        text, row = texts[doc_id], found[doc_id]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + texts[following][:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(row.near_edited - _similarity(_shingles(text), _shingles(edited))) < 0.12
        assert abs(row.near_next - _similarity(_shingles(text), _shingles(texts[following]))) < 0.12
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint


def test_odd_rows(spark):
    rows = [(5, None), (None, "left out"), (3, "a b"), (3, "a b")]
    found = fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    # Unlike texts still match in a few bins by chance.
    assert [(row.doc_id, round(row.near_next, 1)) for row in found] == [(3, 1.0), (3, 0.0), (5, 0.0)]
    assert fingerprints.fingerprint_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
