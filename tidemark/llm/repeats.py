"""Find names that occur more than once in a corpus, such as hashes of strings or tokens.

Texts are taken in blocks. A block sends each of its names once, packed with all
others that go to the same bucket, and learns which of them other blocks have too.
So a name that is everywhere costs one entry per block, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textblocks import text_blocks

REQUEST = "bucket int, block bigint, kind int, names binary, places binary"
ANSWER = "block bigint, kind int, names binary, places binary"
NAMES, KNOWN, DOCUMENTS = 0, 1, 2

#: Turns (rows, bytes, offsets) of a block into names, their places, and where the places of each document start.
Named = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _requests(named: Named, buckets: int, name_type: type):
    """Send each name to its bucket, once per block."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows, data, offsets in text_blocks(batches, max_bytes=4 << 20):
            block += 1
            names, places, offsets = named(rows, data, offsets)
            order = np.argsort(names)
            names, places = names[order], places[order].astype(np.uint32)
            new = np.concatenate(([True], names[1:] != names[:-1]))[: len(names)]
            alone = new & np.concatenate((new[1:], [True]))[: len(names)]
            out = [(block % buckets, DOCUMENTS, rows.column("doc_id").to_numpy(), offsets), (block % buckets, KNOWN, names[:0], places[~alone])]
            names, places = names[new], places[new]
            bucket = (names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            out += [(k, NAMES, names[a:b].astype(name_type), places[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array([block] * len(out), pa.int64()), pa.array(columns[1], pa.int32()), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in columns[2:])], ["bucket", "block", "kind", "names", "places"])

    return send


def _answers(table: pa.Table, name_type: type) -> pa.Table:
    """Keep the places whose name came from more than one block."""
    kinds = table.column("kind").to_numpy()
    names = [np.frombuffer(b, name_type) if kind == NAMES else np.zeros(0, name_type) for b, kind in zip(table.column("names").to_pylist(), kinds, strict=True)]
    every = np.concatenate(names)
    order = np.argsort(every)
    equal = every[order[1:]] == every[order[:-1]]
    repeated = np.zeros(len(every), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    ends = np.cumsum([len(n) for n in names])
    places = table.column("places").to_pylist()
    for k in np.flatnonzero(kinds == NAMES):
        places[k] = np.frombuffer(places[k], np.uint32)[repeated[ends[k] - len(names[k]) : ends[k]]].tobytes()
    kept = [kind != NAMES or len(p) > 0 for kind, p in zip(kinds, places, strict=True)]
    table = pa.table({"block": table.column("block"), "kind": table.column("kind"), "names": pa.array([b if kind == DOCUMENTS else b"" for b, kind in zip(table.column("names").to_pylist(), kinds, strict=True)], pa.binary()), "places": pa.array(places, pa.binary())})
    return table.filter(pa.array(kept))


def _per_document(table: pa.Table) -> pa.Table:
    """Turn the places found in a block into runs (first, last, first, last, ...) within its documents."""
    rows = table.to_pylist()
    own = next(row for row in rows if row["kind"] == DOCUMENTS)
    ids, offsets = np.frombuffer(own["names"], np.int64), np.frombuffer(own["places"], np.int64)
    places = np.unique(np.concatenate([np.frombuffer(row["places"], np.uint32) for row in rows if row["kind"] != DOCUMENTS])).astype(np.int64)
    owner = np.searchsorted(offsets, places, side="right") - 1
    new = np.flatnonzero(np.concatenate(([True], (np.diff(places) != 1) | (np.diff(owner) != 0)))[: len(places)])
    first, last, owner = places[new], places[np.append(new[1:], len(places))[: len(new)] - 1], owner[new]
    runs = np.stack([first - offsets[owner], last - offsets[owner]], axis=1)
    cuts = np.searchsorted(owner, np.arange(len(ids) + 1))
    there = np.flatnonzero(np.diff(cuts))
    return pa.table({"doc_id": pa.array(ids[there], pa.int64()), "runs": pa.array([runs[cuts[k] : cuts[k + 1]].ravel().tolist() for k in there], pa.list_(pa.int32()))})


def repeated_places(docs: DataFrame, named: Named, buckets: int, name_type: type = np.uint64) -> DataFrame:
    """(doc_id, runs): the places in each document of ``docs`` (doc_id, text) whose name occurs more than once.

    Names are 64-bit hashes. Their upper half chooses one of ``buckets``. With
    ``np.uint32`` as ``name_type`` only the lower half is compared there: a third
    less to shuffle, for filters that may let a few chance matches through.
    """
    answers = docs.mapInArrow(_requests(named, buckets, name_type), REQUEST).groupBy("bucket").applyInArrow(lambda table: _answers(table, name_type), ANSWER)
    found = answers.groupBy("block").applyInArrow(_per_document, "doc_id bigint, runs array<int>")
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))
