"""Suffix order of a text by a difference cover modulo 3."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``text``, an array of integers from 0, start, in ascending order.

    Suffixes at places 1 and 2 modulo 3 are sampled. Their first three symbols are
    sorted and named; while names repeat, the order of the string of names gives that
    of the samples. The remaining suffixes are sorted by their first symbol and
    the sample behind it, and merged with the samples.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    symbols = np.zeros(n + 4, np.int64)
    symbols[:n] = text
    symbols[:n] += 1
    many = int(symbols.max()) + 1
    pairs = symbols[:-1] * many + symbols[1:]
    if many * many * max(many, n + 2) >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # The place behind the last symbol may be a sample, so that the names of places 1 end with a lower one.
    ones, twos = np.arange(1, n + 1, 3), np.arange(2, n, 3)
    samples = np.concatenate((ones, twos))
    triples = pairs[samples] * many + symbols[samples + 2]
    order = np.argsort(triples)
    names = np.empty(len(samples), np.int64)
    names[order] = np.cumsum(np.concatenate(([0], np.diff(triples[order]) != 0)))
    if names.max() + 1 < len(samples):
        order = suffix_order(names)
    rank = np.zeros(n + 4, np.int64)
    rank[samples[order]] = np.arange(1, len(samples) + 1)
    sampled = samples[order]
    sampled = sampled[sampled < n]

    rest = np.arange(0, n, 3)
    keys = symbols[rest] * (n + 2) + rank[rest + 1]
    by_key = np.argsort(keys)
    rest, keys = rest[by_key], keys[by_key]
    one, two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(symbols[one] * (n + 2) + rank[one + 1], keys)
    before += np.searchsorted(pairs[two] * (n + 2) + rank[two + 2], pairs[rest] * (n + 2) + rank[rest + 2])
    merged, open_places = np.empty(n, np.int64), np.ones(n, bool)
    places = before + np.arange(len(rest))
    merged[places], open_places[places] = rest, False
    merged[open_places] = sampled
    return merged


def equal_prefixes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes (a multiple of 8) from each place in ``a`` equal those from ``b``."""
    windows = np.zeros(len(data), np.uint64)
    for k in range(min(8, len(data))):
        windows[: len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(8 * k)
    same = np.arange(len(a))
    for k in range(0, length, 8):
        same = same[windows[a[same] + k] == windows[b[same] + k]]
    found = np.zeros(len(a), bool)
    found[same] = True
    return found
