"""Token alignment against a plain computation over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import alignment
from tidemark.llm.perfecthash import PerfectHash, build


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).choice(1 << 40, 20_000, replace=False)
    assert sorted(PerfectHash(build(keys)).numbers(keys).tolist()) == list(range(len(keys)))
    assert build(keys[:0]) == []


def _plain(texts, first_path, second_path):
    """(n_a, n_b, groups, links) of each text from whole encodings; None where they do not spell it."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(first_path), sentencepiece.SentencePieceProcessor(model_file=second_path)
    first.encode_special_tokens = True
    tables = alignment.Aligner(first_path, second_path)
    found = {}
    for doc_id, text in texts.items():
        a, b = first.encode(" " + text, add_special_tokens=False).ids if text else [], second.encode(text)
        spelled = [[tables.first_bytes[i] for i in a], [tables.second_bytes[i] for i in b]]
        found[doc_id] = None
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelled):
            continue
        ends = [np.cumsum([len(t) for t in x]).tolist() for x in spelled]
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if max(([0] + ends[0])[i], ([0] + ends[1])[j]) < min(ends[0][i], ends[1][j])]
        groups, i, j = [], 0, 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        found[doc_id] = len(a), len(b), groups, links
    return found


def test_tokens_are_aligned_and_counted(spark, monkeypatch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    # Small bounds, so that there are several hashes, branches and lookup passes.
    for name, value in {"SHARD_PAIRS": 20, "PASS_PAIRS": 50, "GROUP_ROWS": 10, "FAN_IN": 2, "CACHED_CHUNKS": 5}.items():
        monkeypatch.setattr(alignment, name, value)
    # Made-up texts with odd white space, other scripts and strings of special tokens.
    texts = ["Hello, wonderful world!", " two  spaces \n\n and\tlines\n x ", "déjà vu 　wide space", "<|endoftext|> </s> <0x41>", "日本語 の テキスト 🙂🙂", "a▁b", "", " ", "\n", "it's 12345 it's\r\n", "x" * 3000 + " end", "Hello, wonderful world!"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rows = [*enumerate(texts), (90, None), (None, "left out")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    expected = _plain({**dict(enumerate(texts)), 90: ""}, *paths)
    counts = Counter(pair for x in expected.values() if x for pair in set(x[3]))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    found = {row.doc_id: tuple(row)[1:] for row in alignment.align_tokenizers(docs, *paths).collect()}
    assert sum(x is None for x in expected.values()) == 3
    assert found == {
        doc_id: (0, 0, 0, 0, 0, 0, "") if x is None else (x[0], x[1], len(x[2]), len(x[3]), sum(counts[p] == best[p[0]] for p in x[3]), sum(counts[p] for p in x[3]), hashlib.sha256(";".join(x[2]).encode()).hexdigest())
        for doc_id, x in expected.items()
    }
    assert alignment.align_tokenizers(docs.where("false"), *paths).count() == 0
