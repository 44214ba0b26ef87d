"""Remove every passage that occurs anywhere else in the corpus, byte for byte.

Each passage has an anchor: of the strings of ``ANCHOR_BYTES`` in it, the one with
the lowest hash. Equal passages have equal anchors, so only text around repeated
anchors is compared, and it is sent to the task of its anchor. Passages that follow
each other mostly share an anchor and travel as one piece of text. Each task sorts
the suffixes of its pieces by a difference cover and compares neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bitfilter import BitFilter
from .repeats import repeated_places
from .suffixes import equal_prefixes, suffix_order
from .tables import documents, saved
from .textblocks import span_hashes, spans, text_blocks

PASSAGE_BYTES = 200
ANCHOR_BYTES = 100
#: Passage starts whose anchors are found at a time.
STEP = 1 << 20
#: Bytes of text for whose anchors one task compares names.
BUCKET_TEXT_BYTES = 64 << 20
#: Bytes of pieces whose suffixes one task sorts.
BUCKET_PIECE_BYTES = 4 << 20
#: Anchors with more bytes of pieces are compared passage by passage, over all tasks.
COMMON_BYTES = 2 << 20

PIECES = "anchor bigint, doc_id bigint, start int, length int, piece binary, repeated boolean"


def anchored(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with the same anchor: first and last start, place of the anchor and its hash."""
    inside = np.zeros(len(data), bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        inside[a : max(a, b - PASSAGE_BYTES + 1)] = True
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
    for begin in range(0, len(data) - PASSAGE_BYTES + 1, STEP):
        part = data[begin : begin + STEP + PASSAGE_BYTES - 1]
        at = np.arange(len(part) - ANCHOR_BYTES + 1)
        hashes = span_hashes(part, at, at + ANCHOR_BYTES, longest=ANCHOR_BYTES)
        # The lower bits hold the place, so that the first of equal hashes is lowest.
        lowest = (hashes & ~np.uint64(2 * STEP - 1)) | at.astype(np.uint64)
        width, wanted = 1, PASSAGE_BYTES - ANCHOR_BYTES + 1
        while width < wanted:
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        place = (lowest & np.uint64(2 * STEP - 1)).astype(np.int64)
        own, change = inside[begin : begin + len(place)], place[1:] != place[:-1]
        first = np.flatnonzero(own & np.concatenate(([True], change | ~own[:-1])))
        last = np.flatnonzero(own & np.concatenate((change | ~own[1:], [True])))
        found.append((first + begin, last + begin, place[first] + begin, hashes[place[first]]))
    first, last, place, names = (np.concatenate(x) for x in zip(*found, strict=True))
    return first, last, place, names


def _anchors(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, _, places, names = anchored(data, offsets)
    return names, places, offsets


def _in_block(rows: pa.RecordBatch, column: str, offsets: np.ndarray) -> np.ndarray:
    """The starts in the runs of ``column``, as places in the block."""
    lists = rows.column(column)
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    runs = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, 2)
    return spans(runs[:, 0] + offsets[np.repeat(np.arange(len(rows)), counts // 2)], runs[:, 1] - runs[:, 0] + 1)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of all passages around repeated anchors; of equal pieces in a block, one has its text."""
    for rows, data, offsets in text_blocks(batches):
        first, last, places, names = anchored(data, offsets)
        wanted = np.isin(places, _in_block(rows, "anchors", offsets))
        first, ends, names = first[wanted], last[wanted] + PASSAGE_BYTES, names[wanted]
        owner = np.searchsorted(offsets, first, side="right") - 1
        ids = rows.column("doc_id").to_numpy()[owner]
        cuts = np.searchsorted(np.cumsum(ends - first), np.arange(0, int((ends - first).sum()) + 1, 16 << 20))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(first)], strict=True):
            texts = [data[x:y].tobytes() for x, y in zip(first[a:b].tolist(), ends[a:b].tolist(), strict=True)]
            index: dict[bytes, int] = {}
            which = np.array([index.setdefault(text, k) for k, text in enumerate(texts)], np.int64)
            repeated = np.bincount(which, minlength=len(texts))[which] > 1
            sent = pa.array([text if k == w else None for k, (text, w) in enumerate(zip(texts, which.tolist(), strict=True))], pa.binary())
            columns = [pa.array(names[a:b].view(np.int64)), pa.array(ids[a:b]), pa.array((first - offsets[owner])[a:b], pa.int32()), pa.array((ends - first)[a:b], pa.int32()), sent, pa.array(repeated)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "length", "piece", "repeated"])


def _compare(table: pa.Table) -> pa.Table:
    """Runs of repeated passages in the pieces of some anchors."""
    index: dict[bytes, int] = {}
    which = np.array([index.setdefault(piece, len(index)) for piece in table.column("piece").to_pylist()], np.int64)
    texts = list(index)
    whole = np.bincount(which, weights=1 + table.column("repeated").to_numpy().astype(int)) > 1
    anchor = np.zeros(len(texts), np.int64)
    anchor[which] = table.column("anchor").to_numpy()

    # Passages of one piece differ, so an anchor needs two pieces, one of them not yet known to be repeated.
    _, group = np.unique(anchor, return_inverse=True)
    sort = np.flatnonzero(((np.bincount(group) > 1) & (np.bincount(group, weights=~whole) > 0))[group])
    data = np.frombuffer(b"".join(texts[k] for k in sort), np.uint8)
    sizes = np.array([len(texts[k]) for k in sort], np.int64)
    begins = np.cumsum(sizes) - sizes
    starts = np.zeros(len(data), bool)
    starts[spans(begins, sizes - PASSAGE_BYTES + 1)] = True
    order = suffix_order(data)
    order = order[starts[order]]
    same = equal_prefixes(data, order[:-1], order[1:], PASSAGE_BYTES)
    found = np.zeros(len(data) + 2, bool)
    found[order[:-1][same] + 1] = found[order[1:][same] + 1] = True

    # Each piece ends with places where no passage starts, so runs never join two pieces.
    first, last = np.flatnonzero(found[1:] & ~found[:-1]), np.flatnonzero(found[:-1] & ~found[1:]) - 1
    piece = np.searchsorted(begins, first, side="right") - 1
    open_runs = ~whole[sort[piece]]
    piece, first, last = piece[open_runs], first[open_runs] - begins[piece[open_runs]], last[open_runs] - begins[piece[open_runs]]
    row_of = np.zeros(len(texts), np.int64)
    row_of[which] = np.arange(len(which))
    copies = np.flatnonzero(whole[which])
    rows = np.concatenate((row_of[sort[piece]], copies))
    length = table.column("length").to_numpy().astype(np.int64)
    start = table.column("start").to_numpy().astype(np.int64)[rows]
    first = np.concatenate((first, np.zeros(len(copies), np.int64))) + start
    last = np.concatenate((last, length[copies] - PASSAGE_BYTES)) + start
    return pa.table({"doc_id": table.column("doc_id").to_numpy()[rows], "first": pa.array(first, pa.int32()), "last": pa.array(last, pa.int32())})


def _compare_common(pieces: DataFrame) -> DataFrame:
    """As ``_compare``, for anchors with too many pieces for one task: passages meet by their MD5 digests."""
    passages = F.expr(f"transform(sequence(0, length - {PASSAGE_BYTES}), i -> struct(start + i AS first, unhex(md5(substring(piece, i + 1, {PASSAGE_BYTES}))) AS digest))")
    passages = pieces.where("NOT repeated").select("doc_id", F.explode(passages).alias("p")).select("doc_id", "p.*")
    known = pieces.where("repeated").select(F.explode(F.expr(f"transform(sequence(0, length - {PASSAGE_BYTES}), i -> unhex(md5(substring(piece, i + 1, {PASSAGE_BYTES}))))")).alias("digest"), F.lit(2).alias("n"))
    repeated = passages.select("digest", F.lit(1).alias("n")).unionByName(known).groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1")
    return passages.join(repeated, "digest", "left_semi").select("doc_id", "first", F.col("first").alias("last"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, passages): where repeated passages start in ``docs`` (doc_id, text), as runs (first, last, first, last, ...)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchors = saved(repeated_places(docs, _anchors, max(4, size // BUCKET_TEXT_BYTES), np.uint32).withColumnRenamed("runs", "anchors"), "repeated-anchors")
    pieces = saved(_with_ids(docs, anchors).join(anchors, "doc_id").mapInArrow(_pieces, PIECES), "passage-pieces")

    sent = pieces.where("piece IS NOT NULL")
    sizes = sent.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    common = saved(sizes.where(F.col("bytes") > COMMON_BYTES).select("anchor"), "common-anchors")
    buckets = max(4, (sent.agg(F.sum("length")).first()[0] or 0) // BUCKET_PIECE_BYTES)
    others = sent.join(common, "anchor", "left_anti").withColumn("bucket", F.pmod("anchor", F.lit(buckets)))
    found = others.groupBy("bucket").applyInArrow(_compare, "doc_id bigint, first int, last int")
    found = found.unionByName(_compare_common(sent.join(common, "anchor", "left_semi")))
    found = found.unionByName(pieces.where("repeated").selectExpr("doc_id", "start AS first", f"start + length - {PASSAGE_BYTES} AS last"))
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("passages"))


def _with_ids(docs: DataFrame, ids: DataFrame, wanted: bool = True) -> DataFrame:
    """The rows of ``docs`` that may have one of the ``ids``, or the others, without a shuffle."""
    passing = BitFilter(ids, "doc_id")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield rows.filter(pa.array(passing.passes(rows.column("doc_id").to_numpy().view(np.uint64)) == wanted, pa.bool_()))

    return docs.mapInArrow(split, "doc_id bigint, text string")


def _cover(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        size = len(data)
        starts = _in_block(rows, "passages", offsets)
        gone = _cover(starts, starts + PASSAGE_BYTES, size)
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        first[offsets[:-1][offsets[:-1] < size]] = gone[offsets[:-1][offsets[:-1] < size]]
        totals = [np.concatenate(([0], np.cumsum(x)))[offsets] for x in (gone, first)]
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(offsets)), *(pa.array(np.diff(t)) for t in totals), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each byte of ``docs`` (doc_id, text) that a repeated passage covers.

    A passage is any 200 bytes of UTF-8 within one document; it is repeated if the
    same bytes start anywhere else, in the same document too. All its occurrences
    go. Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the
    remaining bytes, which may begin or end within a character. A null text is
    empty. Ids must be unique and not null; rows without one are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    passages = saved(repeated_passages(docs), "repeated-passages")
    touched = _with_ids(docs, passages).join(passages, "doc_id", "left")
    others = _with_ids(docs, passages, wanted=False).selectExpr("doc_id", "text", "CAST(NULL AS array<int>) AS passages")
    return touched.unionByName(others).mapInArrow(_remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many bytes repeated passages take and the digest of the rest."""
    return remove_repeated_passages(documents(spark, sf_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
