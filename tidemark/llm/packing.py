"""Pack tokenised documents into sequences of bounded length with few gaps.

The packing is decided on the histogram of piece lengths, which has at most one
row per length however large the corpus is. The rule is best-two-fit: a sequence
is filled greedily, longest piece first; then its smallest piece gives way to two
unpacked pieces if these fill the widened gap more tightly. A filling found once
is repeated for as long as the counts allow. Pieces find their place by their
rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, saved
from .textblocks import spans, text_blocks

SEQUENCE_LENGTH = 2048
#: Rows of one slice within which pieces of equal length are ranked by one task.
SLICE_ROWS = 50_000
#: Distinct words a worker keeps the ids of.
CACHED_WORDS = 600_000
#: Byte-level vocabularies write bytes that are no printable Latin-1 character as U+0100 and up, in byte order.
_printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_ALPHABET = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _printable)}

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    For vocabularies that lower the case, drop white space and keep letters apart
    from other characters. The ids of a text are then those of its words, one
    after the other, and those of a word are its letters' ids and its mark's.
    Each distinct run of letters is encoded once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.plain = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?|%$&#*]*)").fullmatch

    def _encode(self, part: str) -> bytes:
        return np.array(self.encoder.encode(part, add_special_tokens=False).ids, np.uint32).tobytes()

    def _letters(self, run: str) -> bytes:
        """A run of lower-case Latin letters goes to the merge table at once, as UTF-8 in its byte alphabet."""
        symbols = run if run.isascii() else run.encode().decode("latin-1").translate(BYTE_ALPHABET)
        return np.array([token.id for token in self.encoder.model.tokenize(symbols)], np.uint32).tobytes()

    def _ids(self, word: str) -> bytes:
        known = self.known
        if (ids := known.get(word)) is not None:
            return ids
        if not (match := self.plain(word)):
            return self._encode(word)
        letters, marks = match.groups()
        if (ids := known.get(letters)) is None:
            ids = known[letters] = self._letters(letters)
        if not marks:
            return ids
        if (more := known.get(marks)) is None:
            more = known[marks] = self._encode(marks)
        return ids + more

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, one text after the other, and the number of ids of each."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        n_words = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        ids = list(map(self._ids, coded.dictionary.to_pylist()))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, starts, codes = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(lengths) - lengths, coded.indices.to_numpy()
        ends, last = np.concatenate(([0], np.cumsum(lengths[codes]))), np.cumsum(n_words)
        return flat[spans(starts[codes], lengths[codes])], ends[last] - ends[last - n_words]


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = 0) -> DataFrame:
    """Tokenise every text, add ``end_id`` and cut what is longer than ``length``.

    One row per piece: its place in the document and the CRC-32 of its ids as
    little-endian 32-bit numbers. A null or empty text has the one id ``end_id``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for rows, _, _ in text_blocks(batches):
            ids, counts = tokenizer.encode(pc.fill_null(rows.column("text"), ""))
            out: list[tuple] = []
            first = 0
            for doc_id, count in zip(rows.column("doc_id").to_pylist(), counts.tolist(), strict=True):
                own = np.append(ids[first : first + count], np.uint32(end_id)).astype("<u4")
                first += count
                for piece, start in enumerate(range(0, len(own), length)):
                    part = own[start : start + length]
                    out.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def _best_pair(counts: np.ndarray, room: int, above: int) -> tuple[int, int] | None:
    """Two available lengths with the largest sum that is over ``above`` and at most ``room``."""
    there = np.flatnonzero(counts[: room + 1])
    if not len(there):
        return None
    partner = np.searchsorted(there, room - there, side="right") - 1
    usable = partner >= 0
    one, two = there[usable], there[partner[usable]]
    alone = (one == two) & (counts[one] < 2)
    lower = partner[usable][alone] - 1
    two[alone] = np.where(lower >= 0, there[lower], -room - 1)
    if not len(one) or (best := int(np.argmax(one + two))) < 0 or one[best] + two[best] <= above:
        return None
    return int(one[best]), int(two[best])


def fillings(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Best-two-fit on counts per length: (lengths in one sequence, how many such sequences)."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    found = []
    while counts.any():
        before, inside, gap = counts.copy(), [], capacity
        while gap and len(there := np.flatnonzero(counts[: gap + 1])):
            inside.append(int(there[-1]))
            counts[there[-1]] -= 1
            gap -= int(there[-1])
        if gap and len(inside) > 1 and (pair := _best_pair(counts, gap + inside[-1], inside[-1])):
            counts[inside.pop()] += 1
            inside += pair
        need = Counter(inside)
        times = min(int(before[length]) // n for length, n in need.items())
        counts = before
        for length, n in need.items():
            counts[length] -= n * times
        found.append((inside, times))
    return found


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give each of ``pieces`` (doc_id, piece, length, ...) a ``sequence_id`` and ``offset``.

    ``pieces`` must be a stored table: it is read more than once. Lengths are 1 to
    ``capacity``; sequences are filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    slices = max(1, pieces.count() // SLICE_ROWS)
    pieces = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    sizes = pieces.groupBy("length", "_slice").count()
    histogram = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    slots, used, sequence = [], Counter(), 0
    for lengths, times in fillings(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + times, sequence - used[length], offset))
            used[length] += times
            offset += length
        sequence += times
    places = spark.createDataFrame(slots, "length bigint, first bigint, last bigint, shift bigint, offset bigint")

    per_length = "PARTITION BY length ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    before = sizes.select("length", "_slice", F.expr(f"coalesce(sum(count) OVER ({per_length}), 0)").alias("_before"))
    ranked = pieces.withColumn("_rank", F.expr("row_number() OVER (PARTITION BY length, _slice ORDER BY doc_id, piece) - 1"))
    ranked = ranked.join(before, ["length", "_slice"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    return _placed(ranked, places)


def _placed(ranked: DataFrame, places: DataFrame) -> DataFrame:
    """Look up each rank in the few intervals of its length."""
    table = places.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("first", "last", "shift", "offset"))).alias("_slots"))
    found = ranked.join(F.broadcast(table), "length").withColumn("_slot", F.expr("filter(_slots, s -> _rank >= s.first AND _rank < s.last)[0]"))
    found = found.withColumn("sequence_id", F.col("_rank") + F.col("_slot.shift")).withColumn("offset", F.col("_slot.offset"))
    return found.drop("_slice", "_rank", "_before", "_slots", "_slot")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset. Only documents longer than a sequence are cut. Equal rows are packed
    once each; an empty table gives no rows.
    """
    return pack(saved(token_pieces(docs, tokenizer_path, capacity, end_id), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens of the word-level vocabulary in ``TOKENIZER_DIR``."""
    packed = pack_documents(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
