"""Each exact operator against a plain computation over the same small rows."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest

from tidemark.llm.decontamination import decontaminate, find_contamination
from tidemark.llm.line_dedup import dedup_lines
from tidemark.llm.near_duplicates import group_near_duplicates
from tidemark.llm.packing import fillings, pack_documents
from tidemark.llm.passage_dedup import remove_repeated_passages
from tidemark.llm.vector_search import top_k, whole_vectors

ASCII = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def test_lines_stay_only_in_their_first_document(docs, texts):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII)

    owner = {}
    for doc_id in sorted(texts):
        for line in texts[doc_id].split("\n"):
            owner.setdefault(key(line), doc_id)
    kept = dedup_lines(docs)
    assert kept.columns == ["doc_id", "text", "_id", "n_lines", "n_dropped"]
    for row in kept.collect():
        lines = texts[row.doc_id].split("\n")
        left = [line for line in lines if len(key(line)) < 10 or owner[key(line)] == row.doc_id]
        assert ((row.text or "").split("\n"), row.n_lines, row.n_dropped) == (left or [""], len(lines), len(lines) - len(left))


def test_repeated_passages_go_everywhere(docs, texts):
    data = {doc_id: text.encode() for doc_id, text in texts.items()}
    seen = {}
    for doc_id, text in data.items():
        for i in range(len(text) - 199):
            seen.setdefault(text[i : i + 200], []).append((doc_id, i))
    gone = {doc_id: np.zeros(len(text), bool) for doc_id, text in data.items()}
    for places in seen.values():
        for doc_id, i in places if len(places) > 1 else ():
            gone[doc_id][i : i + 200] = True
    found = {row.doc_id: row for row in remove_repeated_passages(docs).collect()}
    assert found.keys() == data.keys() and any(g.any() for g in gone.values())
    for doc_id, g in gone.items():
        runs = int((np.diff(np.concatenate(([0], g.astype(int)))) == 1).sum())
        left = bytes(b for b, out in zip(data[doc_id], g, strict=True) if not out)
        assert (found[doc_id].n_removed, found[doc_id].n_spans, bytes(found[doc_id].kept)) == (g.sum(), runs, left)


def test_near_duplicates_are_linked(docs, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert len(set(group.values())) < len(group)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in group_near_duplicates(docs).collect()} == {k: (len(sets[k]), group[k]) for k in sets}


def test_a_large_family_is_one_group(spark):
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*words[: i % 110], f"new{i}", *words[i % 110 + 1 :]])) for i in range(150)]
    groups = group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {row.component_id for row in groups.collect()} == {0}


def test_benchmark_windows_are_found(spark, docs, texts):
    inside = " ".join(texts[17].split()[100:130])
    items = spark.createDataFrame([(10, inside.upper()), (9, "one two"), (9, "one two"), (3, None), (4, "..."), (None, texts[1])], "item_id bigint, text string")
    found = {row.doc_id: row for row in find_contamination(docs, items).collect()}
    assert (found[17].n_hit, found[17].items) == (30, ["10"])
    assert (found[6].n_hit, found[6].items, found[7].n_hit) == (2, ["9"], 2)
    assert found[1].n_hit == found[1].n_words == 90 and found[1].items == []
    assert (found[4].n_words, found[4].n_hit, found[8].n_hit) == (0, 0, 0)
    assert {row.doc_id for row in decontaminate(docs, items).collect()} == set(texts) - {1, 2, 3, 6, 7}


def test_packing_keeps_every_token(docs, texts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    rows = pack_documents(docs, path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = set()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected |= {(doc_id, k // 64, k, len(ids[k : k + 64]), zlib.crc32(ids[k : k + 64])) for k in range(0, len(ids), 64)}
    assert {tuple(row[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")) for row in rows} == expected and len(rows) == len(expected)
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 64


def test_two_pieces_replace_the_smallest_where_they_fit_better():
    assert fillings({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]
    assert fillings({5: 7}, 10) == [([5, 5], 3), ([5], 1)]


def test_top_k_breaks_ties_by_id_and_skips_broken_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, [-1.0, 2.0]), (4, None), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [0.0, 0.001])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    found = [tuple(row) for row in top_k(vectors, vectors.where("vec_id = 0"), 3).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 256 * 256 + 128 * 128), (0, 2, 2, 256 * 256 + 128 * 128), (0, 3, 3, -256 * 256 + 128 * 512)]


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    items = none.selectExpr("doc_id AS item_id", "text")
    for found in (dedup_lines(none), remove_repeated_passages(none), group_near_duplicates(none), find_contamination(none, items)):
        assert found.count() == 0
