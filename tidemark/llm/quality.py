"""Score document quality with a regularised quadratic discriminant.

Each text is reduced to a few statistics of its characters and words, transformed
so that they are roughly normal. Two normal densities, one per label, are fitted
from sums over all labelled rows; their covariances are shrunk towards the pooled
variances. The score is the logistic of the difference of log densities, which
come from Mahalanobis distances with Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import held_out, training_labels
from .tables import documents, saved
from .textblocks import NOT_SPACE, span_hashes, text_blocks, words

STATISTICS = ("word_length", "word_spread", "upper", "digits", "marks", "symbols", "bars", "sentences", "lines", "accents", "distinct_words", "bare_words")
#: Words of usual kind that are added to each text, so that short texts don't stand out by chance.
USUAL_WORDS = 10
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "marks": b"!?:;\"'()-/",
    "symbols": b"#$%&*@^~+=<>_\\",
    "bars": b"|[]{}",
    "sentences": b".,",
    "lines": b"\n",
    "accents": bytes(range(0xC0, 0x100)),
}


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The transformed statistics of each document of a block, one row each."""
    sizes = np.diff(offsets)
    starts, ends, firsts = words(data, offsets, NOT_SPACE)
    n_words = np.diff(firsts)
    owner = np.repeat(np.arange(len(sizes)), n_words)

    def per_document(values: np.ndarray, usual: float) -> np.ndarray:
        return (np.bincount(owner, values, len(sizes)) + USUAL_WORDS * usual) / (n_words + USUAL_WORDS)

    out = {}
    for name, members in _CLASSES.items():
        marked = np.zeros(256, np.int64)
        marked[np.frombuffer(members, np.uint8)] = 1
        total = np.concatenate(([0], np.cumsum(marked[data])))
        out[name] = np.log((total[offsets[1:]] - total[offsets[:-1]] + 0.5) / (sizes + 50))
    letters = np.log(ends - starts)
    out["word_length"] = per_document(letters, 1.5)
    out["word_spread"] = np.sqrt(np.maximum(per_document(letters**2, 2.6) - out["word_length"] ** 2, 0))
    last = data[np.maximum(ends - 1, 0)] if len(data) else data
    out["bare_words"] = per_document(((last | 32) >= 97) & ((last | 32) <= 122) | (last >= 128), 0.9)
    hashes = span_hashes(data, starts, ends, lower=True)
    key = np.sort((hashes >> np.uint64(24)) | (owner.astype(np.uint64) << np.uint64(40)))
    new = np.concatenate(([True], key[1:] != key[:-1]))[: len(key)]
    distinct = np.bincount((key[new] >> np.uint64(40)).astype(np.int64), minlength=len(sizes))
    out["distinct_words"] = np.log((distinct + 1) / (n_words + 1)) / np.log(n_words + 3)
    return np.stack([out[name] for name in STATISTICS], axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        values = text_statistics(data, offsets)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["doc_id", "statistics"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per label and task: rows, sums and sums of products."""
    total = np.zeros((2, 1 + len(STATISTICS), 1 + len(STATISTICS)))
    for rows in batches:
        values = np.array(rows.column("statistics").flatten()).reshape(-1, len(STATISTICS))
        values = np.hstack([np.ones((len(values), 1)), values])
        label = rows.column("label").to_numpy()
        for k in (0, 1):
            total[k] += values[label == k].T @ values[label == k]
    yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array([t.ravel().tolist() for t in total], pa.list_(pa.float64()))], ["label", "sums"])


class QuadraticDiscriminant:
    """Normal densities of two classes, from the sums that ``_sums`` gives."""

    def __init__(self, sums: np.ndarray, shrinkage: float = 0.05):
        counts = sums[:, 0, 0]
        self.fitted = bool((counts > 1).all())
        self.share = float((counts[1] + 1) / (counts.sum() + 2))
        if not self.fitted:
            return
        self.means = sums[:, 0, 1:] / counts[:, None]
        spread = sums[:, 1:, 1:] / counts[:, None, None] - self.means[:, :, None] * self.means[:, None, :]
        pooled = np.diag(np.diag(np.average(spread, axis=0, weights=counts)) + 1e-4)
        weight = shrinkage + (1 - shrinkage) * len(STATISTICS) / (len(STATISTICS) + counts)[:, None, None]
        factors = np.linalg.cholesky((1 - weight) * spread + weight * pooled)
        self.whiten = np.linalg.inv(factors)
        self.constant = np.log([1 - self.share, self.share]) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1; the share of that label if a class had too few rows."""
        if not self.fitted:
            return np.full(len(values), self.share)
        zero, one = (self.constant[k] - 0.5 * (((values - self.means[k]) @ self.whiten[k].T) ** 2).sum(axis=1) for k in (0, 1))
        return 1 / (1 + np.exp(np.clip(zero - one, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, threshold: float = 0.7) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) as ``labels`` (doc_id, quality) marks it.

    Labels of the held-out fold are not learned from. Returns doc_id, held_out,
    score (0 to 1) and predicted. Null and empty texts are scored by their
    statistics like any other; without labels of both kinds all scores are equal.
    """
    measured = saved(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_measure, "doc_id bigint, statistics array<double>"), "text-statistics")
    learn = measured.join(training_labels(labels, "quality", folds, fold), "doc_id").select("label", "statistics")
    size = 1 + len(STATISTICS)
    summed = learn.mapInArrow(_sums, "label int, sums array<double>").select("label", F.posexplode("sums").alias("place", "value")).groupBy("label", "place").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros((2, size * size))
    for row in summed:
        sums[row.label, row.place] = row.value
    model = QuadraticDiscriminant(sums.reshape(2, size, size))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            score = model.score(np.array(rows.column("statistics").flatten()).reshape(-1, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    scored = measured.mapInArrow(apply, "doc_id bigint, score double")
    return scored.select("doc_id", held_out(folds, fold).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return score_quality(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
