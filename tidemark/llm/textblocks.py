"""Whole texts as byte arrays: word boundaries and hashes for many documents at once.

Python workers receive Arrow batches. The helpers here cut them into blocks of a
few megabytes and work on the raw UTF-8 bytes with NumPy, so no Python object is
made per word. Hashes are 64 bits and depend on the bytes alone, never on the
process, so they can be joined across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20
#: Bytes over which hashes share one running sum.
PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

_codes = np.arange(256)
ASCII_LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
#: Bytes of words that are separated by ASCII white space.
NOT_SPACE = ~np.isin(_codes, [32, 9, 10, 11, 12, 13])
#: Bytes of words made of ASCII letters, ASCII digits and everything beyond ASCII.
ALPHANUMERIC = ((_codes >= 48) & (_codes <= 57)) | ((_codes >= 65) & (_codes <= 90)) | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into (rows, bytes, offsets) of about ``max_bytes`` of text; null texts are empty.

    A document is never split, so one longer than the bound makes a block of its own.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if len(texts) == 0:
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, for one piece and the longest span that starts in it."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(PIECE_BYTES + 1024, base, np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_LOWER_VALUES = _BYTE_VALUES[ASCII_LOWER]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False, longest: int = 32) -> np.ndarray:
    """Hashes of byte spans with ascending starts; ``lower`` takes A-Z as a-z.

    ``ends`` may have several rows, each with an end for every start. Spans of up
    to ``longest`` bytes (1,000 at most) come from running sums over pieces of the
    data, so that a text of any length needs little memory. Such sums have known
    collisions between long strings, so longer spans are hashed by XXH3.
    """
    values, (up, down) = _LOWER_VALUES if lower else _BYTE_VALUES, _powers()
    found = np.empty(ends.shape, np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + PIECE_BYTES, PIECE_BYTES))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        first, own = k * PIECE_BYTES, np.s_[..., cuts[k] : cuts[k + 1]]
        piece = data[first : first + PIECE_BYTES + longest]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * up[: len(piece)], out=sums[1:])
        a, b = starts[own] - first, np.minimum(ends[own] - first, len(piece))
        found[own] = mix((sums[b] - sums[a]) * down[a])
    for k in zip(*np.nonzero(ends - starts > longest), strict=True):
        span = data[starts[k[-1]] : ends[k]]
        found[k] = xxhash.xxh3_64_intdigest((ASCII_LOWER[span] if lower else span).tobytes())
    return found


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each document's first word (one more at the end).

    Words are the longest runs of bytes marked in ``is_word`` within a document.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; entry i starts at word i. Runs may cross documents."""
    n = max(0, len(word_hashes) - size + 1)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + word_hashes[k : k + n]
    return mix(total)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    found = np.repeat(starts - ends + lengths, lengths)
    found += np.arange(total)
    return found
