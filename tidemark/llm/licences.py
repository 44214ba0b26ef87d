"""Find the licence of every file from its own notices and the licence files above it.

One-line notices, file headers and whole licence texts are templates. Each is compared
with the run of as many words of a file that is best aligned with it, by the cosine
of their sparse TF-IDF vectors, so line breaks, comment signs and surrounding text
do not matter. A file without a licence of its own takes that of the licence file
in the nearest folder above it, found by joining the folders of its path.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: One-line notices by which licences are recognised.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
#: A text is compared if it has one of these words; every template has one.
CUES = ("licen", "copyright", "permission", "permitted")
LICENCE_FILE = "(?i)^(licen[cs]e|copying|unlicense)([-._].*)?$"


#: What separates words; a point before a digit does not.
SEPARATOR = "[^a-z0-9.]+|[.](?![0-9])"
#: Part of a template's word pairs that a text needs for a closer look.
LEAST_SHARED = 0.1


def licence_templates() -> list[tuple[str, str]]:
    """(licence, text) of the one-line notices, standard file headers and whole licence texts."""
    files = sorted((resources.files(__package__) / "licence_texts").iterdir(), key=lambda file: file.name)
    texts = [(re.sub(r"(\.header.*)?\.txt$", "", file.name), file.read_text("utf-8")) for file in files if file.name.endswith(".txt")]
    # The Affero text is that of the GPL but for the name and one section.
    affero = [("AGPL-3.0", text.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")) for licence, text in texts if licence == "GPL-3.0"]
    return [*NOTICES, *texts, *affero]


def _template_tables(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> tuple[DataFrame, ...]:
    """Templates, the places of word pairs that a template has once, template vectors of length 1, and the weights of words."""
    words = [re.sub(SEPARATOR, " ", text.lower()).split() for _, text in templates]
    licences = defaultdict(set)
    for (licence, _), found in zip(templates, words, strict=True):
        for word in found:
            licences[word].add(licence)
    count = len({licence for licence, _ in templates})
    idf = {word: math.log(1 + count / len(having)) for word, having in licences.items()}
    known, pairs, vectors = [], [], []
    for k, ((licence, _), found) in enumerate(zip(templates, words, strict=True)):
        both = list(zip(found, found[1:], strict=False))
        once = {pair for pair, n in Counter(both).items() if n == 1}
        placed = [(k, f"{a} {b}", place, idf[a] * idf[b]) for place, (a, b) in enumerate(both) if (a, b) in once]
        weights = {word: (1 + math.log(n)) * idf[word] for word, n in Counter(found).items()}
        norm = math.hypot(*weights.values())
        known.append((k, licence, len(found), sum(pair[3] for pair in placed)))
        pairs += placed
        vectors += [(k, word, weight / norm) for word, weight in weights.items()]

    def table(rows: list[tuple], *names: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(pa.table(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))))

    return table(known, "template", "licence", "size", "pairs_weight"), table(pairs, "template", "pair", "place", "pair_weight"), table(vectors, "template", "word", "template_weight"), table(list(idf.items()), "word", "idf")


def _own_licences(files: DataFrame, templates: Sequence[tuple[str, str]], least_similarity: float) -> DataFrame:
    """(path, best) of files with a licence of their own; ``best`` has evidence, similarity and licence."""
    known, pairs, vectors, weights = _template_tables(files.sparkSession, templates)
    has_cue = " OR ".join(f"contains(lower(text), '{cue}')" for cue in CUES)
    key = ["path", "_text"]
    texts = files.where(has_cue).withColumn("_text", F.xxhash64("text")).dropDuplicates(key)
    texts = texts.select(*key, F.expr(f"filter(split(regexp_replace(lower(text), '{SEPARATOR}', ' '), ' '), w -> w != '')").alias("words"))

    # A word pair that is also in a template tells where the template would begin.
    paired = texts.select(*key, F.posexplode(F.expr("transform(words, (w, i) -> concat(w, ' ', get(words, i + 1)))")).alias("at", "pair"))
    begins = paired.join(pairs, "pair").groupBy(*key, "template", (F.col("at") - F.col("place")).alias("begin")).agg(F.sum("pair_weight").alias("shared"))
    aligned = begins.groupBy(*key, "template").agg(F.max(F.struct("shared", "begin"))["begin"].alias("begin"), F.sum("shared").alias("shared"))
    aligned = aligned.join(known, "template").where(F.col("shared") >= LEAST_SHARED * F.col("pairs_weight"))

    window = F.expr("slice(words, int(greatest(begin, 0) + 1), int(size + least(begin, 0)))")
    counted = texts.join(aligned, key).select(*key, "template", "licence", "size", F.explode(window).alias("word")).groupBy(*key, "template", "licence", "size", "word").count()
    # A word that is in no template weighs as much as one that only one licence has.
    weight = (1 + F.log("count")) * F.coalesce("idf", F.lit(math.log(1 + len({licence for licence, _ in templates}))))
    compared = counted.join(weights, "word", "left").join(vectors, ["template", "word"], "left").withColumn("weight", weight)
    similarity = F.sum(F.col("weight") * F.col("template_weight")) / F.sqrt(F.sum(F.col("weight") ** 2))
    similar = compared.groupBy(*key, "template", "licence", "size").agg(similarity.alias("similarity")).where(F.col("similarity") >= least_similarity)
    # Long templates contain or mention short ones, so they count for more.
    evidence = F.col("similarity") * F.log1p("size")
    return similar.groupBy("path").agg(F.max(F.struct(evidence.alias("evidence"), "similarity", "licence")).alias("best"))


def scan_licences(files: DataFrame, templates: Sequence[tuple[str, str]] | None = None, least_similarity: float = 0.7) -> DataFrame:
    """The licence of each of ``files`` (path, text), with how it was found.

    Returns path, licence, similarity and found_in: ``file`` for a notice of its
    own, ``folder`` for an inherited one, with the folder in ``folder``. Licences are
    known by ``templates`` (licence, text), those of ``licence_templates`` by default. A file
    without either has nulls, as has one whose text is null. A path that appears
    twice is one file; rows without a path are left out. Folders end at ``/``.
    """
    files = files.where("path IS NOT NULL").select("path", "text")
    own = _own_licences(files, licence_templates() if templates is None else templates, least_similarity)

    folder = F.regexp_extract("path", "^(.*/)?[^/]*$", 1)
    named = own.where(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(F.max("best").alias("inherited"))
    folders = files.select(folder.alias("_folder")).distinct()
    above = folders.select("_folder", F.explode(F.expr("transform(sequence(0, size(split(_folder, '(?<=/)'))), n -> array_join(slice(split(_folder, '(?<=/)'), 1, n), ''))")).alias("folder"))
    nearest = above.distinct().join(named, "folder").groupBy("_folder").agg(F.max_by(F.struct("folder", "inherited"), F.length("folder")).alias("above"))

    found = files.select("path").distinct().withColumn("_folder", folder).join(own, "path", "left").join(nearest, "_folder", "left")
    chosen = F.coalesce("best", "above.inherited")
    where = F.when(F.col("best").isNotNull(), "file").when(F.col("above").isNotNull(), "folder")
    return found.select("path", chosen["licence"].alias("licence"), chosen["similarity"].alias("similarity"), where.alias("found_in"), F.when(F.col("best").isNull(), F.col("above.folder")).alias("folder"))
