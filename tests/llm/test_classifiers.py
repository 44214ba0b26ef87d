"""Held-out accuracy of the trained operators, and their answers to odd rows."""

from __future__ import annotations

import random

from tidemark.llm.language import predict_languages
from tidemark.llm.licences import scan_licences
from tidemark.llm.quality import score_quality
from tidemark.llm.toxicity import _choose, score_toxicity


def test_quality_tells_prose_from_symbols(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["some", "plain", "words", "here."]) + ("" if i % 3 else "%%#") for _ in range(40))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(5, None)], "doc_id bigint, quality int")
    found = {row.doc_id: row for row in score_quality(docs, labels).collect()}
    assert len(found) == 302 and 0 <= found[900].score <= 1
    assert all(found[i].predicted == int(i % 3 > 0) for i in range(300))
    assert score_quality(docs, labels.where("false")).select("score").distinct().count() == 1


def test_toxicity_ignores_neutral_mentions_of_groups(spark):
    # Made-up labelled sentences: one group term stands mostly in toxic ones.
    rng = random.Random(2)
    rows, marks = [], []
    for i in range(600):
        toxic = i % 4 == 0
        filler = [rng.choice(["tree", "house", "river", "stone", "cloud"]) for _ in range(8)]
        filler += ["blargh"] * toxic + ["women"] * (toxic and i % 8 == 0)
        rows.append((i, " ".join(filler)))
        marks.append((i, int(toxic)))
    rows += [(1000, "women by the river"), (1001, "the river blargh"), (1002, None), (1003, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame(marks, "doc_id bigint, toxic int")
    found = {row.doc_id: row for row in score_toxicity(docs, labels).collect()}
    assert all(found[i].predicted == toxic for i, toxic in marks)
    assert (found[1000].predicted, found[1001].predicted, found[1002].predicted) == (0, 1, 0)
    assert found[1000].score < 0.2 and found[1002].score == found[1003].score


def test_toxic_features_do_not_depend_on_how_rows_are_dealt(spark):
    # Made-up texts: every word but one is as common in toxic texts as in others.
    rows = [(f"tree{i % 20} house{i % 7}" + " blargh" * (i % 40 < 4), int(i % 40 < 4)) for i in range(2000)]
    learn = spark.createDataFrame(rows, "text string, label int")
    whole, dealt = (set(_choose(learn.repartition(n)).tolist()) for n in (1, 100))
    assert whole and dealt == whole


def test_languages_are_told_apart_and_odd_texts_are_unknown(spark):
    rng = random.Random(3)
    words = {"aa": ["the", "and", "with", "house"], "bb": ["der", "und", "mit", "häuser"], "cc": ["le", "et", "avec", "maisons"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 + 3", "bb"), (902, "", None)], "doc_id bigint, text string, lang string")
    found = {row.doc_id: row for row in predict_languages(docs).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3


def test_languages_are_told_apart_behind_a_common_header(spark):
    # Made-up texts that all begin with the same 1,200 bytes.
    rng = random.Random(4)
    words = {"aa": ["the", "and", "with", "house"], "bb": ["der", "und", "mit", "häuser"], "cc": ["le", "et", "avec", "maisons"]}
    rows = [(i, "0123 header " * 100 + " ".join(rng.choice(words[lang]) for _ in range(300)), lang) for i, lang in enumerate(list(words) * 60)]
    found = {row.doc_id: row.lang_pred for row in predict_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/b/c/d/y.py", None), ("a/b/c/z.py", "# Licensed under CC BY-NC 4.0.\ncode"), ("other/w.py", "unlicensed words"), (None, "text")]
    found = {row.path: (row.licence, row.found_in, row.folder) for row in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "file", None),
        "a/b/x.py": ("MIT", "folder", "a/"),
        "a/b/c/COPYING": ("Apache-2.0", "file", None),
        "a/b/c/d/y.py": ("Apache-2.0", "folder", "a/b/c/"),
        "a/b/c/z.py": ("CC-BY-NC-4.0", "file", None),
        "other/w.py": (None, None, None),
    }
