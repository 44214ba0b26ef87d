"""Keep each repeated line only in the first document that holds it.

The index of known lines is a set of sorted runs, as in a log-structured merge
tree. Documents are taken in batches of ascending id. Each batch anti-joins its
line keys with the runs, adds the new ones as a run of its own, and runs of one
level are merged into the next when there are enough of them. Because batches
ascend, the document stored with a key is the smallest id that holds it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import documents, saved, shared_folder
from .textblocks import text_blocks

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Keys shorter than this many code points are never dropped.
MIN_KEY_LENGTH = 10
#: Column that brings a document's repeated lines to its text.
REPEATED = "line_dedup_repeated_keys"


def line_key(line: bytes) -> bytes | None:
    """Digest of a line that is stripped and in ASCII lower case; None if it is too short."""
    line = line.strip(WHITE_SPACE)
    if len(line) < MIN_KEY_LENGTH or (len(line) < 4 * MIN_KEY_LENGTH and len(line.decode("utf-8", "replace")) < MIN_KEY_LENGTH):
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _document_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        ids, keys, data = [], [], data.tobytes()
        for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), offsets[:-1], offsets[1:], strict=True):
            found = {line_key(line) for line in data[a:b].split(b"\n")} - {None}
            ids += [doc_id] * len(found)
            keys += found
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "line_key"])


class LineRuns:
    """Sorted runs of (line_key, owner) on shared storage; no key is in two runs."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.folder = f"{shared_folder(spark)}/line-runs-{uuid.uuid4().hex}"
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, keys: DataFrame) -> str:
        path = f"{self.folder}/{self.written:05d}"
        self.written += 1
        keys.sortWithinPartitions("line_key").write.parquet(path)
        return path

    def read(self) -> DataFrame:
        paths = [path for level in self.levels for path in level]
        if not paths:
            return self.spark.createDataFrame([], "line_key binary, owner bigint")
        return self.spark.read.schema("line_key binary, owner bigint").parquet(*paths)

    def add(self, keys: DataFrame) -> None:
        """Store the keys of (doc_id, line_key) rows that no run holds yet."""
        owners = keys.groupBy("line_key").agg(F.min("doc_id").alias("owner"))
        self.levels[0].append(self._write(owners.join(self.read(), "line_key", "left_anti")))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self.spark.read.schema("line_key binary, owner bigint").parquet(*self.levels[level])
            path = self._write(merged.repartition("line_key"))
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(path)


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        texts, lines, dropped, data = [], [], [], data.tobytes()
        known = rows.column(REPEATED).to_pylist()
        for repeated, whole, a, b in zip(known, rows.column("text"), offsets[:-1], offsets[1:], strict=True):
            parts = data[a:b].split(b"\n")
            kept = parts
            if repeated:
                repeated = set(repeated)
                kept = [line for line in parts if line_key(line) not in repeated]
            texts.append(b"\n".join(kept).decode() if len(kept) < len(parts) else whole.as_py())
            lines.append(len(parts))
            dropped.append(len(parts) - len(kept))
        rows = rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        columns = [rows.column(i) for i, name in enumerate(rows.schema.names) if name != REPEATED]
        names = [name for name in rows.schema.names if name != REPEATED]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], [*names, "n_lines", "n_dropped"])


def dedup_lines(docs: DataFrame, batches: int = 3, fanout: int = 3) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines that a smaller doc_id holds too.

    Lines are equal when they match after stripping ASCII white space and lowering
    A-Z; those under ten code points always stay. Adds ``n_lines`` (before) and
    ``n_dropped``, replacing columns of these names. A null or empty text is one
    empty line and stays as it is, as do documents without an id. Rows that repeat
    an id count as one document. A text that loses all its lines becomes empty.
    """
    docs = docs.drop("n_lines", "n_dropped")
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = F.lit(0)
    for cut in cuts:
        batch = batch + (F.col("doc_id") > F.lit(int(cut))).cast("int")
    keys = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_document_keys, "doc_id bigint, line_key binary")
    keys = saved(keys.withColumn("batch", batch), "line-keys", partition_by="batch")
    runs = LineRuns(docs.sparkSession, fanout)
    for number in range(len(cuts) + 1):
        runs.add(keys.where(F.col("batch") == number))
    repeated = keys.join(runs.read(), "line_key").where("owner < doc_id")
    repeated = repeated.groupBy(F.col("doc_id").alias("line_owner")).agg(F.collect_set("line_key").alias(REPEATED))
    joined = docs.join(repeated, docs["doc_id"] == repeated["line_owner"], "left").drop(repeated["line_owner"])
    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(_rewrite, schema)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and the digest of what is left."""
    kept = dedup_lines(documents(spark, sf_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
