"""Audits of what landed and what was loaded.

These jobs answer questions a pipeline otherwise hides: which deliveries are
byte-for-byte copies, which files have a header that does not match the
schema (fields are mapped by position, so a reordered export would load
silently wrong), which keys a single file contradicts itself on, and whether
every data line of every file reached bronze exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.csv import field_count, split_fields
from tidemark.spec import DatasetSpec

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def files_of_equal_size(inventory: DataFrame) -> DataFrame:
    """Non-empty files that share their size with another: only these can be copies."""
    sizes = inventory.where("file_size > 0").groupBy("file_size").count().where("count > 1")
    return inventory.join(sizes.select("file_size"), "file_size", "left_semi").select(inventory.columns)


def file_digests(contents: DataFrame, inventory: DataFrame) -> DataFrame:
    """``file_path, file_size, digest`` for every file of the inventory.

    ``contents`` holds ``file_path`` and ``digest`` (SHA-256 of the bytes) for
    the non-empty files that were read; empty files get the digest of no bytes.
    """
    return inventory.join(contents, "file_path", "left").select(
        "file_path",
        "file_size",
        F.coalesce(F.col("digest"), F.when(F.col("file_size") == 0, F.lit(EMPTY_SHA256))).alias("digest"),
    )


def duplicate_files(digests: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's: ``file_path, first_path``.

    ``first_path`` is the smallest path among the equal files. Groups are
    found with a partial aggregate on ``(size, digest)``; joining back is an
    equi-join on the same key, which adaptive execution splits if one group
    (say, many empty files) is very large.
    """
    groups = (
        digests.groupBy("file_size", "digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("file_path").alias("first_path"))
        .where(F.col("copies") > 1)
    )
    return digests.join(groups, ["file_size", "digest"]).select("file_path", "first_path")


def header_problems(
    headers: DataFrame,
    files: DataFrame,
    spec: DatasetSpec,
) -> DataFrame:
    """Files of one dataset whose header does not match its schema.

    ``headers`` has ``file_path`` and ``value`` (the header line) for files
    that have one; ``files`` lists every file of the dataset. Problems, in
    the order checked: ``missing`` (no header line), ``count`` (another number
    of fields), ``names`` (a name differs from the schema's at its position,
    ignoring case and surrounding spaces).
    """
    names = spec.columns
    fields = split_fields(F.col("value"), spec.schema, spec.dialect)
    mismatch = F.lit(False)
    for n in names:
        got = F.lower(F.trim(F.coalesce(fields[n], F.lit(""))))
        mismatch = mismatch | (got != F.lit(n.lower()))
    checked = headers.select(
        "file_path",
        F.when(field_count(F.col("value"), spec.dialect) != len(names), F.lit("count"))
        .when(mismatch, F.lit("names"))
        .alias("problem"),
    )
    missing = files.select("file_path").join(headers.select("file_path"), "file_path", "left_anti")
    reported = checked.where(F.col("problem").isNotNull()).unionByName(
        missing.select("file_path", F.lit("missing").alias("problem"))
    )
    return reported.select("file_path", F.lit(spec.name).alias("dataset"), "problem")


def key_conflicts(staged: DataFrame, keys: Sequence[str], columns: Sequence[str], file_col: str = "file_path") -> DataFrame:
    """Keys that one file gives more than one distinct record for.

    Exact repeats count once. Two aggregations: the first drops repeats
    map-side and spreads rows by their whole content, the second counts
    versions per file and key. Neither groups by file alone, so one very
    large delivery, or one very hot key, is still spread over many tasks.
    """
    distinct_rows = staged.select(file_col, *keys, *[c for c in columns if c not in keys]).distinct()
    return (
        distinct_rows.groupBy(file_col, *keys)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def expected_data_lines(numbered: DataFrame, skip_by_folder: Mapping[str, int], folder_col: str = "folder") -> DataFrame:
    """Data lines per file from numbered lines: after preamble and header, non-empty.

    ``numbered`` has ``file_path``, ``folder``, ``line_no`` and ``value``.
    """
    skips = F.create_map(*[x for k, v in skip_by_folder.items() for x in (F.lit(k), F.lit(v))]) if skip_by_folder \
        else F.create_map().cast("map<string,int>")
    skip = F.coalesce(F.element_at(skips, F.col(folder_col)), F.lit(0))
    return (
        numbered.where((F.col("line_no") > skip + 1) & (F.col("value") != ""))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("expected"))
    )


def reconcile(inventory: DataFrame, expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """``file_path, expected, loaded`` for every file; zero where nothing is counted."""
    return (
        inventory.select("file_path")
        .join(expected, "file_path", "left")
        .join(loaded, "file_path", "left")
        .select(
            "file_path",
            F.coalesce(F.col("expected"), F.lit(0)).cast("bigint").alias("expected"),
            F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint").alias("loaded"),
        )
    )


class ReconciliationError(AssertionError):
    pass


def assert_reconciled(report: DataFrame) -> None:
    """Raise when any file's loaded count differs from its expected count."""
    bad = report.where(F.col("expected") != F.col("loaded"))
    n = bad.count()
    if n:
        sample = [r["file_path"] for r in bad.limit(5).collect()]
        raise ReconciliationError(f"{n} file(s) not loaded exactly once, e.g. {sample}")


def distinct_landed_files(bronze: DataFrame) -> DataFrame:
    """The distinct file names loaded into a bronze table."""
    return bronze.select("inputFileName").distinct()
