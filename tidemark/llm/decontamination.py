"""Find documents that contain passages of benchmark items.

A set join with a prefix filter: each item is cut into windows of thirteen words,
and a document contains a window only if it contains the window's rarest shingle.
So only that shingle is searched in the documents. Its place in the window fixes
where the window would start, which gives the bounds on length and position, and
what remains is compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bitfilter import BitFilter
from .tables import documents, saved, without_ids
from .textblocks import ALPHANUMERIC, ASCII_LOWER, shingle_hashes, span_hashes, text_blocks, words

WINDOW_WORDS = 13
SHINGLE_WORDS = 4

WINDOWS = "item_id string, window_text string, window_words int, shingle bigint, shingle_words int, position int"


def _lowered_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, last: int) -> str:
    return " ".join(ASCII_LOWER[data[a:b]].tobytes().decode() for a, b in zip(starts[first:last], ends[first:last], strict=True))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item, with all its shingles."""
    for rows, data, offsets in text_blocks(batches):
        starts, ends, firsts = words(data, offsets, ALPHANUMERIC)
        hashes = span_hashes(data, starts, ends, lower=True)
        out: list[dict] = []
        for item, a, b in zip(rows.column("item_id").to_pylist(), firsts[:-1], firsts[1:], strict=True):
            size = min(WINDOW_WORDS, int(b - a))
            shingle = min(SHINGLE_WORDS, size)
            if not size:
                continue
            own = shingle_hashes(hashes[a:b], shingle).view(np.int64).tolist()
            for first in range(b - a - size + 1):
                text = _lowered_words(data, starts, ends, a + first, a + first + size)
                out += [{"item_id": item, "window_text": text, "window_words": size, "shingle": own[first + k], "shingle_words": shingle, "position": k} for k in range(size - shingle + 1)]
        yield pa.RecordBatch.from_pylist(out, pa.schema([("item_id", pa.string()), ("window_text", pa.string()), ("window_words", pa.int32()), ("shingle", pa.int64()), ("shingle_words", pa.int32()), ("position", pa.int32())]))


def _shingles(docs: DataFrame, wanted: BitFilter, sizes: list[int]) -> DataFrame:
    """Where in ``docs`` shingles that pass ``wanted`` stand."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            starts, ends, firsts = words(data, offsets, ALPHANUMERIC)
            hashes = span_hashes(data, starts, ends, lower=True)
            limits = np.repeat(firsts[1:], np.diff(firsts))
            found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for size in sizes:
                own = shingle_hashes(hashes, size)
                at = np.flatnonzero(wanted.passes(own))
                at = at[at + size <= limits[at]]
                found.append(own[at])
                places.append(at)
            yield from _located(rows, data, starts, ends, firsts, np.concatenate(found), np.concatenate(places))

    return docs.mapInArrow(find, "doc_id bigint, n_words bigint, matches array<struct<shingle: bigint, word: int, context: string, context_word: int>>")


def _located(rows, data, starts, ends, firsts, found, places) -> Iterator[pa.RecordBatch]:
    owner = np.searchsorted(firsts, places, side="right") - 1
    order = np.argsort(owner, kind="stable")
    found, places, owner = found[order].view(np.int64), places[order], owner[order]
    low = np.maximum(places - WINDOW_WORDS + 1, firsts[owner])
    high = np.minimum(places + WINDOW_WORDS, firsts[owner + 1])
    contexts = [_lowered_words(data, starts, ends, a, b) for a, b in zip(low, high, strict=True)]
    matches = pa.StructArray.from_arrays([pa.array(found), pa.array((places - firsts[owner]).astype(np.int32)), pa.array(contexts, pa.string()), pa.array((low - firsts[owner]).astype(np.int32))], ["shingle", "word", "context", "context_word"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)).astype(np.int32)), matches)
    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(firsts)), lists], ["doc_id", "n_words", "matches"])


def _counts(docs: DataFrame, wanted: BitFilter, sizes: list[int]) -> DataFrame:
    """How often each shingle that passes ``wanted`` stands in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches):
            starts, ends, _ = words(data, offsets, ALPHANUMERIC)
            hashes = span_hashes(data, starts, ends, lower=True)
            for size in sizes:
                own = shingle_hashes(hashes, size)
                found, n = np.unique(own[wanted.passes(own)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return docs.mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of ``docs`` (doc_id, text) lie in windows of ``benchmark`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, in ASCII lower
    case. An item shorter than a window is one window; an item without words
    matches nothing, and one without an id is searched but not named. Returns per
    document: doc_id, n_words, n_hit (words inside any window found) and items
    (the sorted ids, as strings). Null or empty texts have no words. Repeated
    items count once; documents without an id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    windows = saved(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(_windows, WINDOWS), "benchmark-windows")
    sizes = sorted(row.shingle_words for row in windows.select("shingle_words").distinct().collect())

    seen = _counts(docs, BitFilter(windows, "shingle"), sizes)
    rarest = F.min_by(F.struct("shingle", "position"), F.struct(F.coalesce("n", F.lit(0)), "shingle", "position"))
    prefixes = windows.join(seen, "shingle", "left").groupBy("window_text", "window_words").agg(rarest.alias("rarest"), F.collect_set("item_id").alias("items"))
    prefixes = saved(prefixes.select("window_text", "window_words", "rarest.*", "items"), "benchmark-prefixes")

    scanned = saved(_shingles(docs, BitFilter(prefixes, "shingle"), sizes), "benchmark-matches")
    candidates = scanned.select("doc_id", "n_words", F.explode("matches").alias("m")).select("doc_id", "n_words", "m.*").join(prefixes, "shingle")
    candidates = candidates.withColumn("first", F.col("word") - F.col("position")).where("first >= 0 AND first + window_words <= n_words")
    exact = "array_join(slice(split(context, ' '), first - context_word + 1, window_words), ' ') = window_text"
    hits = candidates.where(exact).select("doc_id", "first", "window_words", "items")

    n_hit = hits.select("doc_id", F.explode(F.expr("sequence(first, first + window_words - 1)")).alias("word")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    items = hits.select("doc_id", F.explode("items").alias("item")).groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = scanned.select("doc_id", "n_words").join(n_hit, "doc_id", "left").join(items, "doc_id", "left")
    return found.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> F.Column:
    """At least a twentieth of the words lie in benchmark windows."""
    return F.expr("n_hit > 0 AND 20 * n_hit >= n_words")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that are contaminated; rows without an id stay."""
    return without_ids(docs, find_contamination(docs, benchmark).where(is_contaminated()).select("doc_id"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how much of it is benchmark text and a digest of the items it holds."""
    found = find_contamination(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
