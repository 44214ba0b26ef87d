"""Score toxicity with a classifier that does not react to the groups a text names.

A logistic regression over the presence of words and word beginnings. Training
makes counterfactual copies of the labelled sentences in which each identity term
is swapped for another of its kind, and penalises every change of score between a
sentence and its copy. A neutral mention of a group then does not raise a score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import held_out, training_labels
from .tables import documents, saved
from .textblocks import ALPHANUMERIC, span_hashes, text_blocks, words

#: Identity terms by kind; a term is swapped for the next of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("gay", "lesbian", "straight", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)
BUCKETS = 1 << 20
#: Bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Labelled documents to learn from, those with the smallest id hashes; more are not read.
TRAINING_ROWS = 30_000
FEATURES = 600
#: Texts with at least this score are predicted to be toxic.
THRESHOLD = 0.7


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, bucket) of each word and word beginning; repeats are kept."""
    starts, ends, firsts = words(data, offsets, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    hashes = span_hashes(data, starts, np.vstack([ends, *(np.minimum(starts + size, ends) for size in BEGINNINGS)]), lower=True)
    found, owners = [hashes[0]], [owner]
    for size, beginnings in zip(BEGINNINGS, hashes[1:], strict=True):
        longer = ends - starts > size
        found.append(beginnings[longer] ^ np.uint64(size))
        owners.append(owner[longer])
    return np.concatenate(owners), (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int64)


def presence(data: np.ndarray, offsets: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """0/1 matrix of documents by chosen features; ``place`` gives a bucket's column or -1."""
    owners, buckets = features(data, offsets)
    column = place[buckets]
    matrix = np.zeros((len(offsets) - 1, size), np.float32)
    matrix[owners[column >= 0], column[column >= 0]] = 1
    return matrix


def identity_swapper(terms: Sequence[Sequence[str]]):
    """A function that swaps every identity term of a text for the next of its kind."""
    following = {term: kind[(k + 1) % len(kind)] for kind in terms for k, term in enumerate(kind)}
    if not following:
        return lambda text: text
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, following)) + r")\b", re.IGNORECASE)
    return lambda text: pattern.sub(lambda m: following.get(m[0].lower(), m[0]), text)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each feature is."""
    toxic, other = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for rows, data, offsets in text_blocks(batches):
        owners, buckets = features(data, offsets)
        pairs = np.unique(owners * BUCKETS + buckets)
        label = rows.column("label").to_numpy()[pairs // BUCKETS] == 1
        toxic += np.bincount(pairs[label] % BUCKETS, minlength=BUCKETS)
        other += np.bincount(pairs[~label] % BUCKETS, minlength=BUCKETS)
    # Also those in no toxic document here: other tasks may have seen them in one.
    there = np.flatnonzero(toxic + other)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(toxic[there]), pa.array(other[there])], ["bucket", "toxic", "other"])


class Classifier:
    """Weights of the chosen features; fitted by Newton steps on the driver."""

    def __init__(self, buckets: np.ndarray):
        self.buckets, self.weights, self.bias = buckets, np.zeros(len(buckets)), 0.0

    def place(self) -> np.ndarray:
        place = np.full(BUCKETS, -1, np.int32)
        place[self.buckets] = np.arange(len(self.buckets))
        return place

    def fit(self, x: np.ndarray, y: np.ndarray, swapped: np.ndarray, ridge: float = 0.1, fairness: float = 10.0, steps: int = 12) -> Classifier:
        """Minimise log loss + ridge * |w|^2 + fairness * (score change of each swapped row)^2."""
        self.bias = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        changed = x - swapped
        changed = changed[changed.any(axis=1)].astype(np.float64)
        penalty = 2 * ridge * np.eye(x.shape[1] + 1)
        penalty[1:, 1:] += 2 * fairness * changed.T @ changed
        penalty[0, 0] = 1e-6
        w = np.concatenate(([self.bias], self.weights))
        x = np.hstack([np.ones((len(x), 1), np.float32), x])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - y) + penalty @ w
            curve = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x + penalty
            step = np.linalg.solve(curve, slope)
            w = w - step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
            if np.abs(step).max() < 1e-4:
                break
        self.bias, self.weights = float(w[0]), w[1:]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -500, 500)))


def _choose(learn: DataFrame) -> np.ndarray:
    """The features that most surely stand in toxic documents more often than in others."""
    rows = learn.groupBy("label").count().collect()
    size = {row["label"]: row["count"] for row in rows}
    ones, zeros = size.get(1, 0), size.get(0, 0)
    counts = learn.mapInArrow(_counts, "bucket bigint, toxic bigint, other bigint").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    rate, usual = F.col("toxic") / max(ones, 1), (F.col("toxic") + F.col("other") + 1) / max(ones + zeros, 1)
    certainty = (rate - usual) / F.sqrt(usual / max(ones, 1))
    chosen = counts.where("toxic >= 3").withColumn("certainty", certainty).where("certainty > 4").orderBy(F.desc("certainty"), "bucket").limit(FEATURES)
    return np.array([row.bucket for row in chosen.collect()], np.int64)


def fit_classifier(docs: DataFrame, labels: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, training_rows: int = TRAINING_ROWS) -> Classifier:
    """Learn from the texts of ``labels`` (doc_id, label), at most ``training_rows`` of them."""
    sample = saved(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows), "toxicity-sample")
    learn = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["text", "label"])
    learn = saved(learn, "toxicity-texts")
    model = Classifier(_choose(learn))
    place, swap = model.place(), identity_swapper(identity_terms)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            x = presence(data, offsets, place, len(model.buckets))
            copies = pa.record_batch([pa.array([swap(text or "") for text in rows.column("text").to_pylist()], pa.string())], ["text"])
            y = np.vstack([presence(d, o, place, len(model.buckets)) for _, d, o in text_blocks([copies])])
            pack = [pa.array([np.packbits(row).tobytes() for row in m.astype(bool)], pa.binary()) for m in (x, y)]
            yield pa.RecordBatch.from_arrays([rows.column("label"), *pack], ["label", "x", "swapped"])

    found = learn.mapInArrow(rows_of, "label int, x binary, swapped binary").toPandas()
    if found.empty or not len(model.buckets):
        model.bias = float(np.log((found["label"].sum() + 0.5) / (len(found) - found["label"].sum() + 0.5)))
        return model
    x, swapped = (np.unpackbits(np.frombuffer(b"".join(found[c]), np.uint8).reshape(len(found), -1), axis=1, count=len(model.buckets)).astype(np.float32) for c in ("x", "swapped"))
    return model.fit(x, found["label"].to_numpy(np.float64), swapped)


def _scorer(docs: DataFrame, labels: DataFrame, folds: int, fold: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray]]]:
    """A function from batches of texts to their rows and scores."""
    model = fit_classifier(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), training_labels(labels, "toxic", folds, fold))
    place = docs.sparkSession.sparkContext.broadcast(model.place())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for rows, data, offsets in text_blocks(batches):
            yield rows, model.score(presence(data, offsets, place.value, len(model.buckets)))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) as ``labels`` (doc_id, toxic) marks it.

    Labels of the held-out fold are not learned from. Returns doc_id, held_out,
    score (0 to 1) and predicted, one row for each row of ``docs``, repeated ones
    too. A null or empty text has the score of a text without any telling word;
    without labels this is the same for all.
    """
    score = _scorer(docs, labels, folds, fold)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores in score(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(apply, "doc_id bigint, score double")
    return scored.select("doc_id", held_out(folds, fold).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the rows predicted to be toxic, in one pass over the texts."""
    score = _scorer(docs, labels, folds, fold)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores in score(batches):
            yield rows.filter(pa.array(scores < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_toxicity(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
