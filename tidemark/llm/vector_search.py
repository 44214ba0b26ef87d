"""Exact top-k search by inner product.

Every query meets every vector, block by block. Within a pair of blocks the
scores are accumulated term at a time: each component of the queries is a term,
its postings are the vectors in which it is not zero, and their products are
added to one dense array of scores. Each pair keeps its k best, and these are
merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_VECTORS = 2048
BLOCK_QUERIES = 256
#: Vectors that one copy of the queries is sent to.
GROUP_VECTORS = 16_384

BLOCK = "ids binary, width int, weights binary"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) as whole numbers floor(256 * x), without vectors that hold a null or no finite number."""
    value = F.col("embedding").cast("array<double>")
    usable = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    return vectors.select("vec_id", value.alias("embedding")).where(usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.expr("transform(embedding, x -> floor(256 * x))").alias("embedding"))


def _blocks(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), size):
                rows = batch.slice(first, size)
                lists = rows.column("embedding")
                lengths = np.diff(lists.offsets.to_numpy())
                weights = np.zeros((len(rows), int(lengths.max(initial=0))), np.int64)
                weights[np.arange(weights.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([rows.column("vec_id").to_numpy().tobytes()]), pa.array([weights.shape[1]], pa.int32()), pa.array([weights.tobytes()])], ["ids", "width", "weights"])

    return pack


def _accumulate(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(queries), len(vectors)), np.int64)
    for term in range(min(queries.shape[1], vectors.shape[1])):
        asking, posting = np.flatnonzero(queries[:, term]), np.flatnonzero(vectors[:, term])
        if len(posting) > len(vectors) // 2:
            posting = slice(None)
        weights = vectors[posting, term]
        for query in asking:
            scores[query, posting] += queries[query, term] * weights
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    place = np.arange(len(scores))
    if len(scores) > k:
        place = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return place[np.lexsort((ids[place], -scores[place]))[:k]]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both have vec_id (bigint) and embedding (array<bigint>); a query never finds
    its own id. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id. Vectors of unequal length are compared over the shorter one.
    An empty side gives no rows.
    """
    groups = max(1, -(-vectors.count() // GROUP_VECTORS))
    stored = vectors.mapInArrow(_blocks(BLOCK_VECTORS), BLOCK).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    asked = queries.mapInArrow(_blocks(BLOCK_QUERIES), BLOCK).select(*(F.col(c).alias(f"query_{c}") for c in ("ids", "width", "weights")))
    asked = asked.withColumn("group", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                scores = _accumulate(np.frombuffer(row["query_weights"], np.int64).reshape(len(query_ids), -1), np.frombuffer(row["weights"], np.int64).reshape(len(ids), -1))
                out = []
                for query_id, own in zip(query_ids, scores, strict=True):
                    others = np.flatnonzero(ids != query_id)
                    best = others[_best(own[others], ids[others], k)]
                    out.append((np.full(len(best), query_id), ids[best], own[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    found = stored.join(asked, "group").drop("group").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    ranked = found.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
