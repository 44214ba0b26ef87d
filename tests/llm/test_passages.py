"""Suffix order and repeated passages against plain computations."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import passage_dedup
from tidemark.llm.suffixes import equal_prefixes, suffix_order

from .conftest import sentence


def test_suffixes_are_in_order():
    rng = np.random.default_rng(3)
    for size in range(60):
        for symbols in (1, 2, 5, 256):
            text = rng.integers(0, symbols, size).astype(np.uint8)
            assert suffix_order(text).tolist() == sorted(range(size), key=lambda i: text[i:].tobytes())


def test_prefixes_are_compared_byte_by_byte():
    data = np.frombuffer(b"abcdefghijklmnop" * 2 + b"abcdefghijklmnoX", np.uint8)
    assert equal_prefixes(data, np.array([0, 0, 1]), np.array([16, 32, 17]), 16).tolist() == [True, False, True]


@pytest.mark.parametrize("common_bytes", [0, passage_dedup.COMMON_BYTES])
def test_very_common_passages_and_periodic_texts(spark, monkeypatch, common_bytes):
    """One footer under many different texts, and texts that repeat themselves, by either way of comparing."""
    import random

    monkeypatch.setattr(passage_dedup, "COMMON_BYTES", common_bytes)
    rng = random.Random(5)
    footer = sentence(rng, 50)
    texts = [f"{sentence(rng, 20 + k)} {footer} {sentence(rng, k)}" for k in range(40)]
    texts += ["a" * 700, "a" * 199, sentence(rng, 8)[:40].ljust(40, "x") * 7, sentence(rng, 80)]
    seen: dict[str, list[tuple[int, int]]] = {}
    for k, text in enumerate(texts):
        for i in range(len(text) - 199):
            seen.setdefault(text[i : i + 200], []).append((k, i))
    gone = [np.zeros(len(text), bool) for text in texts]
    for places in seen.values():
        for k, i in places if len(places) > 1 else ():
            gone[k][i : i + 200] = True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row.doc_id: bytes(row.kept).decode() for row in passage_dedup.remove_repeated_passages(docs).collect()}
    assert found == {k: "".join(c for c, out in zip(text, gone[k], strict=True) if not out) for k, text in enumerate(texts)}
