"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Texts with equal shingle sets are one class from the start. For the rest, sets
that are similar enough must share tokens among the first ones of each, under
whatever order of all tokens. A document stays a candidate only if it passes this
test under every order used: first by token hash, then from rare to frequent
tokens, counted among the candidates left. Documents that share a rare prefix
token form a family. Families are compared in blocks, where pairs must also share
prefix tokens under further orders before their sets are intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bitfilter import BitFilter
from .components import components
from .repeats import repeated_places
from .tables import documents, saved, without_ids
from .textblocks import NOT_SPACE, mix, shingle_hashes, span_hashes, text_blocks, words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: The hash-ordered prefix is extended by one token for so many in the set.
MORE_SHARED = 12
#: Shingles of the corpus for which one task compares prefix tokens.
BUCKET_SHINGLES = 2 << 20
#: Documents of a family that are compared in one task.
BLOCK_DOCUMENTS = 64
#: Odd factors that reorder the token hashes.
ORDERS = (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document; a text of few words is one shingle."""
    starts, ends, firsts = words(data, offsets, NOT_SPACE)
    hashes = span_hashes(data, starts, ends, lower=True)
    shingles = shingle_hashes(hashes, SHINGLE_WORDS)
    found = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            found.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
        else:
            found.append(shingle_hashes(hashes[a:b], b - a) if b > a else shingles[:0])
    return found


def least_shared(size: int) -> int:
    """Tokens that a set of this size has in common with any similar one."""
    return -(-SIMILAR_PERCENT * size // 100)


def more_shared(size: int) -> int:
    """By how many tokens the hash-ordered prefix is extended, so that as many must be shared."""
    return max(1, size // MORE_SHARED)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        sets = shingle_sets(data, offsets)
        columns = [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "signature"])


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, tokens) of the wanted documents."""
    passing = BitFilter(wanted, "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passing.passes(batch.column("doc_id").to_numpy().view(np.uint64)), pa.bool_()))
            for rows, data, offsets in text_blocks([batch]):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), _lists(shingle_sets(data, offsets))], ["doc_id", "tokens"])

    return docs.mapInArrow(read, "doc_id bigint, tokens array<bigint>").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _candidates(docs: DataFrame, heads: DataFrame, firsts: DataFrame) -> DataFrame:
    """Documents of ``firsts`` that share enough tokens of their hash-ordered prefixes with others."""
    passing = BitFilter(firsts, "doc_id")

    def prefixes(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        compared = passing.passes(rows.column("doc_id").to_numpy().view(np.uint64))
        tokens = [s[: (len(s) - least_shared(len(s)) + more_shared(len(s))) * c] for s, c in zip(shingle_sets(data, offsets), compared.tolist(), strict=True)]
        tokens_before = np.concatenate(([0], np.cumsum([len(t) for t in tokens]))).astype(np.int64)
        return mix(np.concatenate(tokens)), np.arange(tokens_before[-1]), tokens_before

    shingles = heads.agg(F.sum("n_shingles")).first()[0] or 0
    found = repeated_places(docs, prefixes, max(4, shingles // BUCKET_SHINGLES), np.uint32)
    shared = F.expr("aggregate(transform(runs, (x, i) -> IF(i % 2 = 0, 1 - x, x)), 0, (n, x) -> n + x)")
    needed = F.expr(f"greatest(1, ceil({SIMILAR_PERCENT} * n_shingles / 100) div {MORE_SHARED})")
    return found.join(heads.select("doc_id", "n_shingles"), "doc_id").where(shared >= needed).select("doc_id").join(firsts, "doc_id", "left_semi")


def _rare_prefixes(sets: DataFrame) -> DataFrame:
    """(token, doc_id) of the rarest tokens of each set, without tokens that no other set has."""
    tokens = sets.select("doc_id", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    repeated = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ordered = tokens.join(repeated, "token").groupBy("doc_id", "size").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("common"))
    kept = f"size(common) - CAST(ceil({SIMILAR_PERCENT} * size / 100) AS int) + 1"
    return ordered.where(f"{kept} > 0").select("doc_id", F.explode(F.expr(f"slice(common, 1, {kept})")).alias("t")).select("t.token", "doc_id")


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    place = (np.cumsum(common) - 1)[column]
    owner, place = owner[common[column]], place[common[column]]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(common.sum()), 8192):
        part = (place >= first) & (place < first + 8192)
        matrix = np.zeros((len(sets), 8192), np.float32)
        matrix[owner[part], place[part] - first] = 1
        total += matrix @ matrix.T
    return total


def similar(sets: list[np.ndarray], open_pairs: np.ndarray) -> np.ndarray:
    """Which of the ``open_pairs`` are similar enough; sets are not empty."""
    for factor in ORDERS:
        if not open_pairs.any():
            return open_pairs
        keys = [s * np.uint64(factor) for s in sets]
        heads = [np.partition(k, m - 1)[:m] if (m := len(k) - least_shared(len(k)) + 1) < len(k) else k for k in keys]
        open_pairs = open_pairs & (_intersections(heads) > 0)
    sizes = np.array([len(s) for s in sets])
    shared = _intersections(sets)
    return open_pairs & (100 * shared >= SIMILAR_PERCENT * (sizes[:, None] + sizes - shared))


def _links(batch: pa.Table, across: bool) -> pa.Table:
    """Links between the documents of a block, or across two blocks between components."""
    ids, sets = batch.column("doc_id").to_numpy(), [np.array(s, np.int64).view(np.uint64) for s in batch.column("tokens").to_pylist()]
    open_pairs = ~np.eye(len(ids), dtype=bool)
    if across:
        root, outside = batch.column("root").to_numpy(), batch.column("outside").to_numpy(zero_copy_only=False)
        open_pairs = (root[:, None] != root) & (outside[:, None] | outside)
    linked = similar(sets, open_pairs)
    label = np.arange(len(ids))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(ids)).min(axis=1, initial=len(ids)))
        if (lower == label).all():
            break
        label = lower
    joined = label != np.arange(len(ids))
    return pa.table({"a": ids[label[joined]], "b": ids[joined]})


def _family_links(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar documents of each family."""
    members = families.select("node", "root").unionByName(families.select(F.col("root").alias("node"), "root").distinct()).select(F.col("node").alias("doc_id"), F.col("root").alias("family"))
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    placed = members.join(blocks, "family").join(sets, "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    placed = saved(placed, "family-blocks")

    # The first document of a large family is in each of its blocks, which joins most of them at once.
    guests = placed.where("doc_id = family AND blocks > 1").withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).where("other != block").withColumn("block", F.col("other")).drop("other")
    within = placed.unionByName(guests).select("family", "block", "doc_id", "tokens").groupBy("family", "block").applyInArrow(lambda group: _links(group, False), "a bigint, b bigint")
    within = saved(within, "links-within")

    large = placed.where("blocks > 1").join(components(within), F.col("doc_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "doc_id")).drop("node")
    sizes = large.groupBy("family", "root").count()
    main = sizes.groupBy("family").agg(F.max(F.struct("count", "root")).alias("main"), F.count("*").alias("parts")).where("parts > 1").select("family", F.col("main.root").alias("main"))
    large = saved(large.join(main, "family").withColumn("outside", F.col("root") != F.col("main")), "family-outsiders")
    asking = large.where("outside").select("family", F.col("block").alias("first")).distinct()
    left = large.where("outside").select("family", F.col("block").alias("first"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("second"), "doc_id", "tokens", "root", "outside")
    right = large.join(asking, "family").select("family", "first", F.col("block").alias("second"), "doc_id", "tokens", "root", "outside").where("first != second OR NOT outside")
    across = left.unionByName(right).groupBy("family", "first", "second").applyInArrow(lambda group: _links(group, True), "a bigint, b bigint")
    return within.unionByName(across)


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Put documents (doc_id, text) that are linked by similarity into one component.

    Words are separated by ASCII white space and compared in ASCII lower case. Two
    documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least 0.8. Returns doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to. Null texts and texts without words have no
    shingles and no links. Rows without an id are left out; of rows that repeat
    an id with another text, one counts.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    heads = saved(docs.mapInArrow(_signatures, "doc_id bigint, n_shingles bigint, signature binary"), "shingle-signatures")
    classes = saved(heads.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("first")), "shingle-classes")
    candidates = saved(_candidates(docs, heads, classes.select(F.col("first").alias("doc_id"))), "candidates")

    sets = saved(_full_sets(docs, candidates), "shingle-sets")
    postings = saved(_rare_prefixes(sets), "rare-prefixes")
    leaders = saved(postings.groupBy("token").agg(F.min("doc_id").alias("a")), "prefix-leaders")
    families = components(postings.join(leaders, "token").select("a", F.col("doc_id").alias("b")))
    roots = components(_family_links(sets, families))

    classes = classes.join(roots, F.col("first") == F.col("node"), "left").select("signature", F.coalesce("root", "first").alias("component_id"))
    found = heads.select("doc_id", "n_shingles", "signature").dropDuplicates(["doc_id"]).join(classes, "signature", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group; rows without an id stay."""
    return without_ids(docs, group_near_duplicates(docs).where("component_id != doc_id").select("doc_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(documents(spark, sf_dir))
