"""Align the tokens of two tokenizers and measure how usual each pairing is.

Two tokens are linked where their bytes overlap. A first pass over the texts counts
in how many documents each pair of ids is linked. The distinct pairs get a minimal
perfect hash, by which their counts become dense vectors that are summed as a
tree. A second pass aligns the texts again and looks up the count of each link;
the key stored beside a count proves that it belongs to the pair.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .packing import BYTE_ALPHABET
from .perfecthash import PerfectHash, build
from .tables import documents, saved
from .textblocks import span_hashes, spans, text_blocks

#: How byte-level vocabularies divide a text before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct chunks of text whose alignment a task keeps.
CACHED_CHUNKS = 400_000
#: Chunks that are encoded in one call.
CHUNKS_AT_ONCE = 1024
#: Pairs of one perfect hash, and of the table that one lookup pass holds in memory.
SHARD_PAIRS, PASS_PAIRS = 1 << 18, 1 << 22
#: Counted rows that one task turns into a dense vector, and vectors that one task adds up.
GROUP_ROWS, FAN_IN = 1 << 22, 32
NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@dataclass
class Alignments:
    """Both tokenizers' ids of many chunks of text, one chunk after the other, and how their tokens lie to each other."""

    first: np.ndarray
    second: np.ndarray
    #: Byte offsets where the tokens and the chunks end.
    first_ends: np.ndarray
    second_ends: np.ndarray
    chunk_ends: np.ndarray

    def __post_init__(self):
        self.common = np.intersect1d(self.first_ends, self.second_ends, assume_unique=True)
        # Between two neighbouring ends lies one stretch of bytes that two tokens share.
        ends = np.union1d(self.first_ends, self.second_ends)
        self.linked = np.searchsorted(self.first_ends, ends), np.searchsorted(self.second_ends, ends)
        until = [np.searchsorted(x, self.chunk_ends, side="right") for x in (self.first_ends, self.second_ends, self.common, ends)]
        #: Tokens of both, groups and links of each chunk; and where the links of each begin.
        self.numbers = [np.diff(x, prepend=0) for x in until]
        self.link_starts = np.concatenate(([0], until[3]))

    def pairs(self, width: int) -> np.ndarray:
        """Every link as one number."""
        return self.first[self.linked[0]] * width + self.second[self.linked[1]]

    def groups(self) -> list[bytes]:
        """The groups of each chunk as text, each followed by a semicolon."""
        group = np.searchsorted(self.common, self.first_ends), np.searchsorted(self.common, self.second_ends)
        last = np.isin(self.first_ends, self.common, assume_unique=True), np.isin(self.second_ends, self.common, assume_unique=True)
        before = np.concatenate(([0], np.searchsorted(self.second_ends, self.common, side="right")))[group[0]], np.searchsorted(self.first_ends, self.common, side="right")[group[1]]
        signs = np.empty(len(self.first) + len(self.second), np.int64)
        signs[np.arange(len(self.first)) + before[0]] = 4 * self.first + last[0]
        signs[np.arange(len(self.second)) + before[1]] = 4 * self.second + 2 * last[1]
        distinct, place = np.unique(signs, return_inverse=True)
        written = [b"%d%c" % (x >> 2, b",|;"[x & 3]) for x in distinct.tolist()]
        text = b"".join(map(written.__getitem__, place.tolist()))
        ends = np.concatenate(([0], np.cumsum(np.array([len(w) for w in written], np.int64)[place])))
        cuts = ends[np.concatenate(([0], np.cumsum(self.numbers[0] + self.numbers[1])))].tolist()
        return [text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and a sentencepiece model (B).

    Neither joins a character that is no white space with a space or line feed after
    it. Texts are cut there into chunks, mostly words, and each distinct chunk of a
    block is encoded once.
    """

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        import sentencepiece
        import tiktoken

        with open(byte_level_path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {token["content"] for token in vocabulary["added_tokens"]}
        letters = {chr(BYTE_ALPHABET.get(byte, byte)): byte for byte in range(256)}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        merged = [ranks[bytes(letters[c] for part in (m.split(" ") if isinstance(m, str) else m) for c in part)] for m in vocabulary["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the ids in {byte_level_path} do not follow the order of its merges")
        self.first = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token

        self.second = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_path)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.width = len(pieces)
        self.sizes = [np.array([len(x) for x in table], np.int64) for table in (self.first_bytes, self.second_bytes)]
        plain = [p for i, p in enumerate(pieces) if not self.second.is_byte(i)]
        apart = {" ": not any("▁" in p.lstrip("▁") for p in plain), "\n": not any("\n" in p for p in plain)}
        self.cuts = [ord(c) for c, never_joined in apart.items() if never_joined]

    def chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the chunks of texts that each begin with an added space, and which ends are safe to go on after.

        A byte that may belong to white space beyond ASCII is not safe.
        """
        safe = (data > 32) & (data != 127)
        safe[1:] &= (data[1:] < 128) | ~np.isin(data[:-1], [0xC2, 0x9A, 0x80, 0x81])
        cut = np.isin(data, self.cuts)
        cut[1:] &= safe[:-1]
        cut[offsets[:-1]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        return starts, ends, safe[ends - 1]

    def _encode(self, chunks: list[bytes]) -> list[tuple[list[int], list[int], list[int]]]:
        """(A ids, B ids, sizes of the chunks); chunks that are not spelled back byte for byte have no ids and size 0."""
        whole = b"".join(chunks)
        text = whole.decode()
        first = self.first.encode_ordinary(text)
        if text == " ":
            second = [self.second.piece_to_id("▁")]
        else:  # the model puts a space before whatever it encodes
            second = self.second.encode(text[1:]) if text[0] == " " else self.second.encode(text)[1:]
        if b"".join(map(self.first_bytes.__getitem__, first)) == whole == b"".join(map(self.second_bytes.__getitem__, second)):
            return [(first, second, [len(c) for c in chunks])]
        half = len(chunks) // 2
        return self._encode(chunks[:half]) + self._encode(chunks[half:]) if half else [([], [], [0])]

    def align(self, chunks: list[bytes], safe: list[bool]) -> Alignments:
        cuts = sorted({*range(0, len(chunks), CHUNKS_AT_ONCE), *(k + 1 for k, good in enumerate(safe) if not good), len(chunks)})
        found = [part for a, b in zip(cuts[:-1], cuts[1:], strict=True) for part in self._encode(chunks[a:b])]
        first, second, sizes = (np.array([x for part in found for x in part[k]], np.int64) for k in range(3))
        return Alignments(first, second, np.cumsum(self.sizes[0][first]), np.cumsum(self.sizes[1][second]), np.cumsum(sizes))

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int, Alignments]]:
        """(rows, owner, code, kept, fresh): document ``owner[k]`` has chunk ``code[k]`` next.

        Chunks keep their number from block to block. Of those seen before, the first
        ``kept`` are still valid, and ``fresh`` follow them. Documents that either
        tokenizer does not spell back have no chunks.
        """
        known: dict[int, int] = {}
        spelled = np.zeros(0, bool)
        for rows, data, offsets in text_blocks(batches, max_bytes=4 << 20):
            there = np.flatnonzero(np.diff(offsets))
            data = np.insert(data, offsets[there], 32)
            own = np.concatenate(([0], np.cumsum(np.diff(offsets)[there] + 1)))
            starts, ends, safe = self.chunks(data, own) if len(there) else (own[:0], own[:0], own[:0])
            coded = pa.array(span_hashes(data, starts, ends)).dictionary_encode()
            code, hashes = coded.indices.to_numpy(), coded.dictionary.to_pylist()
            example = np.zeros(len(hashes), np.int64)
            example[code] = np.arange(len(code))
            if len(known) > CACHED_CHUNKS:
                known = {}
            kept, text = len(known), data.tobytes()
            new = example[[k for k, key in enumerate(hashes) if known.setdefault(key, len(known)) >= kept]].astype(np.int64)
            fresh = self.align([text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)], safe[new].tolist())
            spelled = np.concatenate([spelled[:kept], fresh.numbers[0] > 0])
            code = np.array([known[key] for key in hashes], np.int64)[code]
            owner = there[np.searchsorted(own, starts, side="right") - 1]
            if not spelled[code].all():
                good = ~np.isin(owner, owner[~spelled[code]])
                owner, code = owner[good], code[good]
            yield rows, owner, code, kept, fresh


@cache
def _aligner(byte_level_path: str, sentencepiece_path: str) -> Aligner:
    return Aligner(byte_level_path, sentencepiece_path)


def _count_pairs(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """(task, pair, n): in how many documents each pair is linked, with one row for each task that met it."""

    def merged(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, place = np.unique(np.concatenate(pairs), return_inverse=True)
        return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, none = _aligner(*paths), np.zeros(0, np.int64)
        total, links, firsts = (none, none), none, np.zeros(1, np.int64)
        span = len(aligner.first_bytes) * aligner.width
        for rows, owner, code, kept, fresh in aligner.blocks(batches):
            links = np.concatenate([links[: firsts[kept]], fresh.pairs(aligner.width)])
            firsts = np.concatenate([firsts[: kept + 1], firsts[kept] + fresh.link_starts[1:]])
            chunks = pc.unique(pa.array(code * len(rows) + owner)).to_numpy()
            owner, code = chunks % len(rows), chunks // len(rows)
            sizes = firsts[code + 1] - firsts[code]
            held = pc.unique(pa.array(np.repeat(owner, sizes) * span + links[spans(firsts[code], sizes)])).to_numpy()
            counts = pc.value_counts(pa.array(held % span))
            total = merged([total[0], counts.field("values").to_numpy()], [total[1], counts.field("counts").to_numpy()])
        task = np.full(len(total[0]), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([pa.array(task), pa.array(total[0]), pa.array(total[1])], ["task", "pair", "n"])

    return docs.mapInArrow(count, "task bigint, pair bigint, n bigint")


def _perfect_hashes(counts: DataFrame) -> DataFrame:
    """(shard, size, levels): a perfect hash of the distinct pairs of each shard."""

    def hashed(table: pa.Table) -> pa.Table:
        return pa.table({"shard": table.column("shard")[:1], "size": pa.array([len(table)], pa.int64()), "levels": pa.array([build(table.column("pair").to_numpy())], pa.list_(pa.binary()))})

    return counts.select("shard", "pair").distinct().groupBy("shard").applyInArrow(hashed, "shard bigint, size bigint, levels array<binary>")


def _vectors(shard: int, branch: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    return pa.table({"shard": pa.array([shard], pa.int64()), "branch": pa.array([branch], pa.int64()), "keys": pa.array([keys.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})


def _dense_counts(counts: DataFrame, hashes: DataFrame, branches: int) -> DataFrame:
    """(shard, keys, counts): each shard's pairs and their summed counts, both in the order of its perfect hash."""

    def dense(rows: pa.Table, own: pa.Table) -> pa.Table:
        if not len(rows):
            return _vectors(0, 0, np.zeros(0), np.zeros(0)).slice(0, 0)
        pairs, size = rows.column("pair").to_numpy(), own.column("size")[0].as_py()
        number = PerfectHash(own.column("levels")[0].as_py()).numbers(pairs)
        keys, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
        keys[number] = pairs
        np.add.at(total, number, rows.column("n").to_numpy())
        return _vectors(rows.column("shard")[0].as_py(), rows.column("branch")[0].as_py(), keys, total)

    def add(table: pa.Table) -> pa.Table:
        keys, total = 0, 0
        for own, n in zip(table.column("keys"), table.column("counts"), strict=True):
            # Where a branch never met a pair, its key and count are 0.
            keys, total = np.maximum(keys, np.frombuffer(own.as_py(), np.int64)), total + np.frombuffer(n.as_py(), np.int64)
        return _vectors(table.column("shard")[0].as_py(), table.column("branch")[0].as_py(), keys, total)

    schema = "shard bigint, branch bigint, keys binary, counts binary"
    spread = hashes.withColumn("branch", F.explode(F.expr(f"sequence(0L, {branches - 1}L)")))
    found = counts.groupBy("shard", "branch").cogroup(spread.groupBy("shard", "branch")).applyInArrow(dense, schema)
    while branches > 1:
        found = found.withColumn("branch", F.expr(f"branch div {FAN_IN}")).groupBy("shard", "branch").applyInArrow(add, schema)
        branches = -(-branches // FAN_IN)
    return found.drop("branch")


def _highest(tables: DataFrame, width: int) -> np.ndarray:
    """For each A id the highest count of its pairs."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts"), strict=True):
                ids, place = np.unique(np.frombuffer(keys.as_py(), np.int64) // width, return_inverse=True)
                top = np.zeros(len(ids), np.int64)
                np.maximum.at(top, place, np.frombuffer(counts.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(top)], ["id", "top"])

    found = tables.mapInArrow(own, "id bigint, top bigint").groupBy("id").agg(F.max("top").alias("top")).toPandas()
    highest = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    highest[found["id"].to_numpy(np.int64)] = found["top"].to_numpy(np.int64)
    return highest


class PairCounts:
    """The counts of the pairs of some shards, as narrow as their numbers allow."""

    def __init__(self, rows: list, shards: int):
        self.shards, self.tables = shards, {}
        for row in rows:
            keys, counts = np.frombuffer(row.keys, np.int64), np.frombuffer(row.counts, np.int64)
            self.tables[row.shard] = row.levels, keys.astype(np.min_scalar_type(keys.max())), counts.astype(np.min_scalar_type(counts.max()))
        self.hashes: dict[int, PerfectHash] = {}

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for those of other shards."""
        found, shard = np.zeros(len(pairs), np.int64), pairs % self.shards
        for own, (levels, keys, counts) in self.tables.items():
            if own not in self.hashes:
                self.hashes[own] = PerfectHash(levels)
            there = np.flatnonzero(shard == own)
            number = self.hashes[own].numbers(pairs[there])
            if (keys[number] != pairs[there]).any():
                raise ValueError("a pair was not counted: the documents changed between the two passes")
            found[there] = counts[number]
        return found


def _measure(docs: DataFrame, paths: tuple[str, str], counts: PairCounts, highest: np.ndarray) -> DataFrame:
    """Token, group and link numbers of every document, and what its links in ``counts`` add up to."""
    table, tops = docs.sparkSession.sparkContext.broadcast(counts), docs.sparkSession.sparkContext.broadcast(highest)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, numbers, texts = _aligner(*paths), np.zeros((6, 0), np.int64), []
        for rows, owner, code, kept, fresh in aligner.blocks(batches):
            pairs = fresh.pairs(aligner.width)
            count = table.value.of(pairs)
            best = (count > 0) & (count == tops.value[pairs // aligner.width])
            per_chunk = [np.diff(np.concatenate(([0], np.cumsum(x, dtype=np.int64)))[fresh.link_starts]) for x in (best, count)]
            numbers = np.hstack([numbers[:, :kept], np.vstack([*fresh.numbers, *per_chunk])])
            texts[kept:] = fresh.groups()
            sums = [np.bincount(owner, x[code], len(rows)).astype(np.int64) for x in numbers]
            chunks, cuts = code.tolist(), np.searchsorted(owner, np.arange(len(rows) + 1)).tolist()
            groups = [hashlib.sha256(b"".join([texts[c] for c in chunks[a:b]])[:-1]).hexdigest() if b > a else "" for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, sums), pa.array(groups, pa.string())], ["doc_id", *NUMBERS, "groups_sha256"])

    return docs.mapInArrow(measure, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in NUMBERS) + ", groups_sha256 string")


def align_tokenizers(docs: DataFrame, byte_level_path: str, sentencepiece_path: str) -> DataFrame:
    """Align the tokens that two tokenizers give for each of ``docs`` (doc_id, text).

    Both encode a space and the text: a byte-level BPE (A) and a sentencepiece model
    with byte fallback (B). Byte offsets where tokens of both end cut the tokens into
    groups; tokens whose bytes overlap are linked. Returns doc_id, n_a, n_b (tokens),
    n_groups, n_links, n_best (links whose pair of ids is linked in as many documents
    as any pair of its A id), count_sum (those documents, summed over all links) and
    groups_sha256 (digest of ``a1,a2|b1;a3|b2,b3``).

    A text that is null or empty, or that a tokenizer does not spell back byte for
    byte, has zeros and an empty digest. Rows without an id are left out. Repeated
    rows count as documents of their own and are returned once.
    """
    docs, paths = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), (byte_level_path, sentencepiece_path)
    counted = saved(_count_pairs(docs, paths), "pair-counts")
    distinct, rows = counted.agg(F.approx_count_distinct("pair"), F.count("*")).first()
    shards, branches = -(-distinct // SHARD_PAIRS) or 1, -(-rows // GROUP_ROWS) or 1
    branches = -(-branches // shards)
    counted = counted.withColumn("shard", F.col("pair") % shards).withColumn("branch", F.col("task") % branches)
    hashes = saved(_perfect_hashes(counted), "pair-hashes")
    tables = saved(_dense_counts(counted, hashes, branches).join(hashes, "shard"), "pair-tables")
    highest = _highest(tables, _aligner(*paths).width)

    # One pass over the texts for as many shards as fit into memory at once; a vocabulary pair rarely needs a second.
    passes: list[list[int]] = [[]]
    held = 0
    for shard, size in tables.select("shard", "size").collect():
        if held + size > PASS_PAIRS and passes[-1]:
            passes.append([])
            held = 0
        passes[-1].append(shard)
        held += size
    found = None
    for number, own in enumerate(passes):
        counts = PairCounts(tables.where(F.col("shard").isin(own)).collect() if own else [], shards)
        part = _measure(docs, paths, counts, highest).withColumn("pass", F.lit(number))
        found = part if found is None else found.unionByName(part)
    once = found.dropDuplicates(["doc_id", "groups_sha256", "pass"])
    return once.groupBy("doc_id", *NUMBERS[:4], "groups_sha256").agg(*(F.sum(c).alias(c) for c in NUMBERS[4:])).select("doc_id", *NUMBERS, "groups_sha256")


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer divide all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(documents(spark, sf_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
