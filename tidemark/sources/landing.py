"""Readers over a landing zone: a directory with one folder per dataset into
which source systems drop files.

Every reader exists in a streaming and a batch form that share their options,
so a streaming ingest and a one-off scan of the same folder see the same rows.
All readers descend into subfolders (resends often arrive in dated
subfolders) and attach the file's metadata as ``fileMetadata``.

Four ways of turning files into rows are offered:

``lines``
    One row per physical line, header and empty lines included. Splittable.
``csv_data_lines``
    One row per data line: each file's preamble, header and empty lines are
    dropped and the line text is kept exactly. Splittable, no shuffle.
``csv_records``
    One row per record, which may span lines. Reads each file whole.
``numbered_lines``
    Reads each file whole and numbers its lines, which is exact however the
    file would otherwise be split; needed to report line numbers. A file is then one unit of work, so it suits files up to a
    few hundred megabytes, which is what landing exports are.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.paths import decoded, display_path
from tidemark.spec import CsvDialect

# Executors get the code of this module with the task, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's file stream forgets files older than maxFileAge relative to the
# newest file it has seen and then silently skips late arrivals with older
# modification times. Landing files are read once, whatever their age.
KEEP_FILES_FOREVER = "36500d"

METADATA_FIELDS = (
    "file_path",
    "file_name",
    "file_size",
    "file_block_start",
    "file_block_length",
    "file_modification_time",
)

_SIZE = re.compile(r"^\s*(\d+(?:\.\d+)?)\s*([kmgtp]?)b?\s*$", re.IGNORECASE)


def parse_size(size: str | int) -> int:
    """``"10g"`` -> bytes. Integers pass through."""
    if isinstance(size, int):
        return size
    m = _SIZE.match(size)
    if not m:
        raise ValueError(f"not a size: {size!r}")
    power = " kmgtp".index(m.group(2).lower() or " ")
    return int(float(m.group(1)) * 1024**power)


@dataclass(frozen=True)
class LandingZone:
    """A landing directory.

    ``root`` is where the files physically are (any Hadoop-compatible URI).
    ``alias``, when given, is the name reports use for that root, so paths in
    reports stay the same wherever the zone is mounted.
    """

    root: str
    alias: str | None = None

    def folder(self, name: str = "") -> str:
        return self.root.rstrip("/") + ("/" + name.strip("/") if name else "")

    def display(self, path: Column, decode: bool = True) -> Column:
        """A file's path as reports show it; ``decode`` for URL-encoded paths
        (``_metadata``), off for paths a source reports as is."""
        return display_path(path, self.root, self.alias, decode=decode)

    def display_folder(self, name: str = "") -> str:
        base = (self.alias or self.root).rstrip("/")
        return base + ("/" + name.strip("/") if name else "") + "/"


@dataclass(frozen=True)
class TriggerCap:
    """Upper bound on what one micro-batch reads: a file count or a byte size.

    Spark accepts only one of the two per stream, so asking for both is an
    error rather than a silent choice.
    """

    max_files: int | None = 1000
    max_bytes: str | int | None = None

    def options(self) -> dict[str, str]:
        if self.max_files is not None and self.max_bytes is not None:
            raise ValueError("cap a stream by file count or by bytes, not both")
        if self.max_files is not None:
            return {"maxFilesPerTrigger": str(int(self.max_files))}
        if self.max_bytes is not None:
            return {"maxBytesPerTrigger": str(parse_size(self.max_bytes))}
        return {}


#: What a micro-batch reads unless told otherwise. Spark's log of the files seen grows with every
#: batch and is rewritten every few batches, so a backlog of small files needs few batches, too.
DEFAULT_CAP = TriggerCap(max_files=None, max_bytes="2g")


def _file_options(options: dict[str, str] | None) -> dict[str, str]:
    base = {"recursiveFileLookup": "true"}
    base.update(options or {})
    return base


def _reader(spark: SparkSession, streaming: bool, cap: TriggerCap | None, options: dict[str, str] | None):
    if streaming:
        opts = {"maxFileAge": KEEP_FILES_FOREVER}
        opts.update((cap or DEFAULT_CAP).options())
        opts.update(_file_options(options))
        return spark.readStream.options(**opts)
    return spark.read.options(**_file_options(options))


def file_metadata(meta: str = "_metadata") -> Column:
    """The file's metadata as a struct with decoded path and name."""
    m = F.col(meta)
    return F.struct(
        decoded(m["file_path"]).alias("file_path"),
        decoded(m["file_name"]).alias("file_name"),
        m["file_size"].alias("file_size"),
        m["file_block_start"].alias("file_block_start"),
        m["file_block_length"].alias("file_block_length"),
        m["file_modification_time"].alias("file_modification_time"),
    )


def lines(
    spark: SparkSession,
    path: str,
    *,
    streaming: bool = False,
    cap: TriggerCap | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """One row per line of every file below ``path``: ``value``, ``fileMetadata``."""
    df = _reader(spark, streaming, cap, options).format("text").load(path)
    return df.select("value", file_metadata().alias("fileMetadata"))


def whole_files(
    spark: SparkSession,
    path: str,
    *,
    streaming: bool = False,
    cap: TriggerCap | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """One row per non-empty file holding its whole text."""
    opts = dict(options or {})
    opts["wholetext"] = "true"
    df = _reader(spark, streaming, cap, opts).format("text").load(path)
    return df.select("value", file_metadata().alias("fileMetadata"))


def _after_first_lines(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Drop the first ``count`` lines of each file.

    A split's lines arrive in order, and a file's first lines are in the split
    that starts at byte 0, so no file has to be read whole.
    """
    current, seen = None, 0
    for batch in batches:
        meta = batch.column(batch.schema.get_field_index("fileMetadata"))
        paths, starts = meta.field("file_path").dictionary_encode(), meta.field("file_block_start").to_numpy()
        codes = paths.indices.to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], (codes[1:] != codes[:-1]) | (starts[1:] != starts[:-1]), [True])))
        keep = np.ones(len(batch), bool)
        for first, last in zip(cuts[:-1], cuts[1:], strict=True) if len(batch) else ():
            split = (paths.dictionary[int(codes[first])].as_py(), int(starts[first]))
            if split != current:
                current, seen = split, 0
            if starts[first] == 0:
                keep[first:min(last, first + max(0, count - seen))] = False
            seen += last - first
        yield batch.filter(pa.array(keep))


def csv_data_lines(
    spark: SparkSession,
    path: str,
    *,
    streaming: bool = False,
    cap: TriggerCap | None = None,
    header: bool = True,
    skip_rows: int = 0,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Data lines of CSV files, unparsed: preamble, header and empty lines dropped.

    The header is the line after ``skip_rows`` preamble lines, whatever it
    holds. Lines of spaces are data. The preamble must lie in a file's first split.
    """
    rows = lines(spark, path, streaming=streaming, cap=cap, options=options)
    first = skip_rows + (1 if header else 0)
    if first:
        rows = rows.mapInArrow(lambda batches: _after_first_lines(batches, first), rows.schema)
    return rows.where(F.col("value") != F.lit(""))


#: Stands, with a digit, for characters that are set aside while a text is split.
_GUARD = "\x01"
_LINE_END = "\r\n|\r|\n"
#: Bytes of a file that are split into records at once.
PIECE_BYTES = 4 << 20


def split_records(text: Column, dialect: CsvDialect) -> Column:
    """Array of the records of a CSV text: cut at line ends outside quotes, each kept exactly.

    The text is split at its quotes; every other part is outside, and only there
    do line ends count.
    """
    quote, escape = dialect.quote, dialect.escape
    aside = [(_GUARD, _GUARD + "0")]
    if escape != quote:
        aside += [(escape + escape, _GUARD + "1"), (escape + quote, _GUARD + "2")]
    for plain, mark in aside:
        text = F.replace(text, F.lit(plain), F.lit(mark))
    cut = F.transform(F.split(text, re.escape(quote), -1),
                      lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, _LINE_END, _GUARD + "3")).otherwise(part))

    def restored(record: Column) -> Column:
        for plain, mark in reversed(aside):
            record = F.replace(record, F.lit(mark), F.lit(plain))
        return record

    return F.transform(F.split(F.array_join(cut, quote), _GUARD + "3", -1), restored)


def _records(text: np.ndarray, quote: int, escape: int, skip_rows: int, header: bool) -> Iterator[pa.StringArray]:
    """The non-empty records of a file's UTF-8 bytes, in arrays of about ``PIECE_BYTES``."""
    first = 0
    if skip_rows:
        ends = [m.end() for m in islice(re.finditer(_LINE_END.encode(), memoryview(text)), skip_rows)]
        first = ends[-1] if len(ends) == skip_rows else len(text)
    size = PIECE_BYTES
    while first < len(text):
        piece, last = text[first:first + size], first + size >= len(text)
        quotes = piece == quote
        if escape != quote:
            at = np.arange(len(piece))
            plain = np.maximum.accumulate(np.where(piece != escape, at, -1))
            quotes[1:] &= (at[:-1] - plain[:-1]) % 2 == 0
        breaks = ((piece == 10) | (piece == 13)) & ~np.logical_xor.accumulate(quotes)
        if not last:
            breaks[-1] = False  # a line feed may follow
        starts_pair = breaks[:-1] & (piece[:-1] == 13) & (piece[1:] == 10)
        ends = np.flatnonzero(breaks & ~np.concatenate(([False], starts_pair)))
        after = ends + 1 + np.append(starts_pair, False)[ends]
        if last:
            ends, after = np.append(ends, len(piece)), np.append(after, len(piece))
        elif not len(ends):
            size *= 2
            continue
        lengths = ends - np.concatenate(([0], after[:-1]))
        kept = ~breaks[:after[-1]]
        if header:
            header, kept[:ends[0]], lengths[0] = False, False, 0
        lengths = lengths[lengths > 0]
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        yield pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(piece[:after[-1]][kept]))
        first, size = first + int(after[-1]), PIECE_BYTES


def _file_records(batches: Iterator[pa.RecordBatch], *how) -> Iterator[pa.RecordBatch]:
    """Turn rows of whole files into rows of records, a piece of a file at a time."""
    for batch in batches:
        texts, files = batch.column(0).cast(pa.large_string()), batch.column(1)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        for k in range(len(batch)):
            for records in _records(data[offsets[k]:offsets[k + 1]], *how):
                own = files.take(pa.array(np.full(len(records), k)))
                yield pa.RecordBatch.from_arrays([records.cast(batch.schema.types[0]), own], schema=batch.schema)


def csv_records(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect,
    *,
    streaming: bool = False,
    cap: TriggerCap | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of CSV files, unparsed: ``value`` holds the whole record with its line breaks.

    Preamble lines, header and empty lines are dropped, as by ``csv_data_lines``.
    Where a record begins depends on all quotes before it, so a file is one unit
    of work; a text may have up to two gigabytes. Its records are handed on in
    pieces, so a task holds the text of one file but no copy of it per step.
    """
    files = whole_files(spark, path, streaming=streaming, cap=cap, options=options)
    if all(len(mark) == 1 and mark.isascii() for mark in (dialect.quote, dialect.escape)):
        how = (ord(dialect.quote), ord(dialect.escape), dialect.skip_rows, dialect.header)
        return files.mapInArrow(lambda batches: _file_records(batches, *how), files.schema)
    text = F.col("value")
    if dialect.skip_rows:
        text = F.regexp_replace(text, rf"\A(?:[^\r\n]*+(?:{_LINE_END}|\z)){{{dialect.skip_rows}}}", "")
    records = split_records(text, dialect)
    if dialect.header:
        records = F.slice(records, F.lit(2), F.size(records))
    return files.select(F.explode(records).alias("value"), "fileMetadata").where(F.col("value") != F.lit(""))


def split_lines(text: Column) -> Column:
    """Array of the lines of a text; a final line end adds no empty line.

    Line ends are ``\n``, ``\r\n`` and ``\r``, as for Spark's line reader.
    """
    parts = F.split(text, "\r\n|\r|\n", -1)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def number_lines(files: DataFrame) -> DataFrame:
    """Explode whole-file rows into ``(fileMetadata, line_no, value)`` rows.

    Line numbers are 1-based and exact, because each file is one row.
    """
    return files.select("fileMetadata", F.posexplode(split_lines(F.col("value"))).alias("pos", "value")).select(
        "fileMetadata", (F.col("pos") + 1).cast("int").alias("line_no"), "value"
    )


def numbered_lines(
    spark: SparkSession,
    path: str,
    *,
    streaming: bool = False,
    cap: TriggerCap | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Every line of every file with its 1-based line number."""
    return number_lines(whole_files(spark, path, streaming=streaming, cap=cap, options=options))


def data_lines(numbered: DataFrame, *, skip_rows: int = 0, header: bool = True) -> DataFrame:
    """Keep the data lines of numbered lines: after the preamble and header,
    empty lines excluded."""
    first_data = skip_rows + (1 if header else 0)
    return numbered.where((F.col("line_no") > F.lit(first_data)) & (F.col("value") != F.lit("")))


def header_lines(numbered: DataFrame, *, skip_rows: int = 0) -> DataFrame:
    """The header line of each file (the line after the preamble)."""
    return numbered.where(F.col("line_no") == F.lit(skip_rows + 1))


def read_data_lines(
    spark: SparkSession,
    path: str,
    *,
    skip_rows: int = 0,
    header: bool = True,
    with_line_numbers: bool = False,
    streaming: bool = False,
    cap: TriggerCap | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Data lines of the CSV files below ``path``, choosing the cheapest exact reader.

    Without line numbers files are read in splits; otherwise they are numbered whole. The result has ``value`` and
    ``fileMetadata``, plus ``line_no`` when asked for.
    """
    if not with_line_numbers:
        return csv_data_lines(spark, path, streaming=streaming, cap=cap, header=header, skip_rows=skip_rows,
                              options=options)
    numbered = numbered_lines(spark, path, streaming=streaming, cap=cap, options=options)
    kept = data_lines(numbered, skip_rows=skip_rows, header=header)
    return kept.select("value", "fileMetadata", "line_no")
