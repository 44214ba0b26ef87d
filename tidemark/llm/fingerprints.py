"""Fingerprint documents so that the likeness of two fingerprints estimates the likeness of the texts.

One-permutation MinHash: each shingle is hashed once, the hash chooses a bin, and
each bin keeps its smallest value. A bin without shingles borrows from a random
other one, the same for all documents. Only a few bits of each bin are stored, and
the likeness is corrected for the matches that so few bits give by chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents
from .textblocks import NOT_SPACE, mix, shingle_hashes, span_hashes, text_blocks, words

SHINGLE_WORDS = 5
BINS = 1024
#: Bits stored of each bin.
BITS = 4
#: Random picks of a donor before all filled bins are ranked.
QUICK_PICKS = 20
#: Documents whose bins are filled at once, which bounds the memory for very short texts.
GROUP_DOCUMENTS = 512
#: Text that one task puts in order.
TASK_BYTES = 32 << 20

_EMPTY = np.uint64((1 << 64) - 1)


def _bins(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest shingle hash in each bin of each document, or ``_EMPTY``."""
    starts, ends, firsts = words(data, offsets, NOT_SPACE)
    hashes = span_hashes(data, starts, ends, lower=True)
    shingles = shingle_hashes(hashes, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))[: len(shingles)]
    inside = np.arange(len(shingles)) + SHINGLE_WORDS <= firsts[owner + 1]
    shingles, owner = shingles[inside], owner[inside]
    short = [(k, shingle_hashes(hashes[a:b], b - a)) for k, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)) if 0 < b - a < SHINGLE_WORDS]
    if short:
        shingles = np.concatenate([shingles, *(h for _, h in short)])
        owner = np.concatenate([owner, [k for k, _ in short]])
    bins = np.full((len(offsets) - 1) * BINS, _EMPTY)
    np.minimum.at(bins, owner * BINS + (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64), shingles)
    return bins.reshape(-1, BINS)


@cache
def _orders() -> tuple[np.ndarray, np.ndarray]:
    """For each bin: a few random picks among all bins (one row per turn), and the place of every bin in a random order."""
    picks = mix(np.arange(QUICK_PICKS * BINS, dtype=np.uint64)).reshape(QUICK_PICKS, BINS) & np.uint64(BINS - 1)
    places = mix(np.arange(1 << 32, (1 << 32) + BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS).argsort(axis=1).argsort(axis=1)
    return picks.astype(np.int32), places.astype(np.uint16)


def _densify(bins: np.ndarray) -> np.ndarray:
    """Let each empty bin take the value of the first filled one in an order of its own.

    The order is a few random picks, which settle most bins of long texts, then all
    bins by their places. Bins of texts without words stay empty.
    """
    picks, places = _orders()
    empty = bins == _EMPTY
    values, filled = bins.ravel(), bins.ravel().copy()
    still = np.flatnonzero(empty & ~empty.all(axis=1)[:, None]).astype(np.int32)
    for pick in picks:
        column = still & (BINS - 1)
        found = values[still - column + pick[column]]
        filled[still] = found
        still = still[found == _EMPTY]
    filled = filled.reshape(bins.shape)
    cuts = np.searchsorted(still, np.arange(len(bins) + 1) * BINS)
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        column, donors = still[cuts[k] : cuts[k + 1]] & (BINS - 1), np.flatnonzero(~empty[k])
        filled[k, column] = bins[k, donors[places[column][:, donors].argmin(axis=1)]]
    return filled


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Packed fingerprints, one row of bytes for each document.

    The value of a bin is mixed with the bin's number before its low bits are
    taken, so that two different shingles that fill many bins match by chance in few.
    """
    found = []
    for first in range(0, len(offsets) - 1, GROUP_DOCUMENTS):
        own = offsets[first : first + GROUP_DOCUMENTS + 1]
        bins = _densify(_bins(data[own[0] : own[-1]], own - own[0]))
        low = (mix(bins + np.arange(BINS, dtype=np.uint64)) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        found.append(np.packbits(np.unpackbits(low[:, :, None], axis=2)[:, :, 8 - BITS :].reshape(len(low), -1), axis=1))
    return np.concatenate(found) if found else np.zeros((0, BINS * BITS // 8), np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind each two fingerprints."""
    differ = np.unpackbits(a ^ b, axis=1).reshape(len(a), BINS, BITS).any(axis=2)
    chance = 1 / (1 << BITS)
    return np.clip((1 - differ.mean(axis=1) - chance) / (1 - chance), 0, 1)


def _texts(column: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [text.encode() for text in column]
    return np.frombuffer(b"".join(encoded), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in encoded]))).astype(np.int64)


def _with_followers(docs: DataFrame) -> DataFrame:
    """Deal out ``docs`` in ranges of ascending doc_id, each followed by a copy of the next range's first row.

    Copies are marked ``guest``; there is one for each range. The last range is
    followed by the first document of all. The limits of the ranges are ids that
    exist, so a limit is at the same time the first document of its range.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // TASK_BYTES))
    steps = [k / parts for k in range(parts)]
    limits = docs.agg(F.percentile_approx("doc_id", steps, 20 * parts), F.min("doc_id")).first()
    limits = np.array(sorted({*(limits[0] or []), limits[1]} - {None}), np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(limits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            own = np.searchsorted(shared.value, ids, side="right") - 1
            first = np.flatnonzero(shared.value[own] == ids) if len(ids) else own
            for rows, part, guest in ((batch, own, False), (batch.take(pa.array(first)), (own[first] - 1) % max(1, len(shared.value)), True)):
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array([guest] * len(rows), pa.bool_()), *rows.columns], ["part", "guest", "doc_id", "text"])

    placed = docs.mapInArrow(place, "part int, guest boolean, doc_id bigint, text string")
    return placed.repartitionById(max(1, len(limits)), F.col("part")).sortWithinPartitions("part", "guest", "doc_id", "text")


def _edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of the following text."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: tuple[list, list, list, np.ndarray] | None = None
    for rows, data, offsets in text_blocks(batches):
        ids, guest = rows.column("doc_id").to_pylist(), rows.column("guest").to_pylist()
        texts, prints = [text or "" for text in rows.column("text").to_pylist()], fingerprints(data, offsets)
        if held:
            ids, guest, texts, prints = held[0] + ids, held[1] + guest, held[2] + texts, np.vstack([held[3], prints])
        held = ids[-1:], guest[-1:], texts[-1:], prints[-1:]
        own = np.flatnonzero(~np.array(guest[:-1], bool))
        if len(own):
            edited = [_edited(texts[k], texts[k + 1]) for k in own.tolist()]
            edited_prints = fingerprints(*_texts(edited))
            columns = {
                "doc_id": pa.array([ids[k] for k in own.tolist()], pa.int64()),
                "n_chars": pa.array([len(texts[k]) for k in own.tolist()], pa.int64()),
                "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
                "fingerprint": [base64.b64encode(x).decode() for x in prints[own]],
                "edited_fingerprint": [base64.b64encode(x).decode() for x in edited_prints],
                "near_edited": likeness(prints[own], edited_prints),
                "near_next": likeness(prints[own], prints[own + 1]),
            }
            yield pa.RecordBatch.from_pydict(columns)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each of ``docs`` (doc_id, text), and how it compares with an edited copy and with the next document.

    The shingles are runs of five words, separated by ASCII white space and taken in
    ASCII lower case; a text of fewer words is one shingle. The edited copy has the
    last quarter of the characters replaced by the beginning of the next document,
    in the order of doc_id; the last is followed by the first. Returns doc_id,
    n_chars, edited_sha256, fingerprint and edited_fingerprint (Base64), near_edited
    and near_next (estimated Jaccard similarity).

    A null text is empty. Texts without words have equal fingerprints, whose likeness
    to others is near 0. Rows without an id have no place in the order and are left
    out. Rows that repeat an id follow each other in the order of their texts.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_followers(docs).mapInArrow(_compare, schema)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_documents(documents(spark, sf_dir))
