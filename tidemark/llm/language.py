"""Tell the language of texts with string kernels.

Two pieces of text are as alike as the n-grams of two to four bytes that both
contain (the blended spectrum, by presence, normalised). Landmark pieces give a
Nyström approximation of this kernel, on which one ridge regression per language
is trained against all others. As the kernel is a dot product of n-gram vectors,
landmarks and regressions fold into one weight matrix, and a batch of pieces is
scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import held_out
from .tables import documents, saved
from .textblocks import spans, text_blocks

UNKNOWN = "und"
BUCKETS = 4096
NGRAM_BYTES = (2, 3, 4)
PIECE_BYTES = 512
#: Pieces whose n-gram vectors are in memory at once.
BATCH_PIECES = 1024
#: Documents to learn from per language, by id hash; and landmarks per language.
TRAINING_ROWS = 2000
LANDMARKS = 40


def pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first and last byte of the pieces that texts are cut into; an empty text has none."""
    counts = -(-np.diff(offsets) // PIECE_BYTES)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[owner] + spans(np.zeros(len(counts), np.int64), counts) * PIECE_BYTES
    return owner, starts, np.minimum(starts + PIECE_BYTES, offsets[owner + 1])


def ngram_vectors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which n-grams each piece contains, scaled to length 1."""
    found = np.zeros((len(starts), BUCKETS), np.float32)
    flat, first = found.reshape(-1), starts[0]
    part = data[first : ends[-1]].astype(np.uint32)
    row = np.repeat(np.arange(len(starts)) * BUCKETS, ends - starts)
    room = np.repeat(ends - first, ends - starts)
    code = part.copy()
    for size in range(2, max(NGRAM_BYTES) + 1):
        code = code[:-1] * np.uint32(0x01000193) ^ part[size - 1 :]
        if size in NGRAM_BYTES:
            inside = np.arange(size, len(part) + 1) <= room[: len(code)]
            bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
            flat[(row[: len(code)] + bucket)[inside]] = 1
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def _vector_batches(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    owner, starts, ends = pieces(offsets)
    for k in range(0, len(owner), BATCH_PIECES):
        part = slice(k, k + BATCH_PIECES)
        yield owner[part], ngram_vectors(data, starts[part], ends[part]), ends[part] - starts[part]


def _lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        at = rows.schema.get_field_index("text")
        yield rows.set_column(at, "text", pc.utf8_lower(rows.column(at)))


class LanguageModel:
    """Weights (n-gram buckets by languages) and the languages they stand for."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    def predict(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language and its score per document: the mean over its pieces, by their length."""
        total = np.zeros((len(rows), len(self.languages)))
        for owner, vectors, sizes in _vector_batches(rows, data, offsets):
            np.add.at(total, owner, (vectors @ self.weights) * sizes[:, None])
        total /= np.maximum(np.diff(offsets), 1)[:, None]
        return total.argmax(axis=1), np.clip(total.max(axis=1), 0, 1)


def _sample(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """About ``rows_per_language`` whole documents of each language, chosen by the hash of their id."""
    # One row per language, as many as the model holds on the driver.
    sizes = docs.groupBy("lang").count()
    sizes = sizes.select("lang", (F.lit(rows_per_language) / F.col("count")).alias("_share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return docs.join(F.broadcast(sizes), "lang").where(place < F.col("_share")).select("lang", "text")


def fit_languages(docs: DataFrame, rows_per_language: int = TRAINING_ROWS, ridge: float = 1e-3) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang)."""
    sample = saved(_sample(docs.where("text IS NOT NULL AND lang IS NOT NULL"), rows_per_language), "language-sample")
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32))
    ranked = sample.withColumn("_rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY xxhash64(text), text)"))
    marks = []
    for rows, data, offsets in text_blocks(_lowered(ranked.where(F.col("_rank") <= LANDMARKS).select("text", F.xxhash64("text").alias("hash")).toArrow().to_batches())):
        owner, _, ends = pieces(offsets)
        there, first, counts = np.unique(owner, return_index=True, return_counts=True)
        # Any piece of a text, as many texts may begin alike; a short last piece is extended to the front.
        ends = ends[first + rows.column("hash").to_numpy()[there] % counts]
        starts = np.maximum(ends - PIECE_BYTES, offsets[there])
        if len(there):
            marks.append(np.vstack([ngram_vectors(data, starts[k : k + 1], ends[k : k + 1]) for k in range(len(there))]))
    landmarks = np.vstack(marks) if marks else np.zeros((1, BUCKETS), np.float32)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    large = values > 1e-6
    project = (landmarks.T @ (vectors[:, large] / np.sqrt(values[large]))).astype(np.float32)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = project.shape[1]
        total = np.zeros((size, size + len(languages)))
        for rows, data, offsets in text_blocks(_lowered(batches)):
            target = np.array([languages.index(lang) for lang in rows.column("lang").to_pylist()])
            for owner, grams, _ in _vector_batches(rows, data, offsets):
                mapped = grams @ project
                total[:, :size] += mapped.T @ mapped
                total[:, size:] += mapped.T @ np.eye(len(languages))[target[owner]]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    summed = sample.mapInArrow(sums, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(project.shape[1] * (project.shape[1] + len(languages)))
    total[summed["place"]] = summed["value"]
    total = total.reshape(project.shape[1], -1)
    gram, target = total[:, : project.shape[1]], total[:, project.shape[1] :]
    solved = np.linalg.solve(gram + ridge * (np.trace(gram) / len(gram) + 1e-9) * np.eye(len(gram)), target)
    return LanguageModel(languages, (project @ solved).astype(np.float32))


def predict_languages(docs: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """Predict the language of every text of ``docs`` (doc_id, text, lang).

    ``lang`` is only learned from, outside the held-out fold and where it is not
    null. Returns doc_id, held_out, lang_pred and score (0 to 1). Texts that are
    null or have no letter are ``und`` with score 0, as is everything if there is
    nothing to learn from.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "lang")
    model = fit_languages(docs.where(~held_out(folds, fold)))
    names = np.array(model.languages, object)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(_lowered(batches)):
            best, score = model.predict(rows, data, offsets)
            letters = np.array([any(map(str.isalpha, text or "")) for text in rows.column("text").to_pylist()], bool)
            found = np.where(letters, names[best], UNKNOWN)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, pa.string()), pa.array(np.where(letters, score, 0.0))], ["doc_id", "lang_pred", "score"])

    found = docs.select("doc_id", "text").mapInArrow(apply, "doc_id bigint, lang_pred string, score double")
    return found.select("doc_id", held_out(folds, fold).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those marked with one."""
    return predict_languages(documents(spark, sf_dir))
