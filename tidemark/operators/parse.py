"""From bronze lines to typed change rows.

``parse_records`` adds the parsed record as one struct column. It is produced
by a generator (``inline`` over a one-element array), which Catalyst does not
push filters through; without it every later predicate on a record field
would carry its own copy of the CSV parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.csv import any_misfit, field_count, misfit_fields, split_fields, typed_record
from tidemark.spec import CsvDialect, DatasetSpec

STAGE_BOOKKEEPING = ("inputFileName", "sequence_by", "fileMetadata")


def _parsed_once(df: DataFrame, value_col: str, schema: StructType, dialect: CsvDialect, name: str) -> DataFrame:
    """Add ``name``: the struct of text fields of ``value_col``, computed once."""
    fields = split_fields(F.col(value_col), schema, dialect)
    keep = [F.col(c) for c in df.columns]
    wrapped = F.array(F.struct(*keep, fields.alias(name)))
    return df.select(F.inline(wrapped))


def parse_records(
    df: DataFrame,
    schema: StructType,
    dialect: CsvDialect | None = None,
    *,
    value_col: str = "value",
    record: str = "record",
    rescued: str | None = None,
) -> DataFrame:
    """Parse ``value_col`` by position into a typed struct column ``record``.

    Empty fields and invalid literals become null; missing trailing fields
    are null and extra fields are ignored. With ``rescued`` set, a JSON object
    of the misfit fields' text is added under that name (null when all fit).
    """
    dialect = dialect or CsvDialect()
    text = f"__{record}_text"
    df = _parsed_once(df, value_col, schema, dialect, text)
    out = [F.col(c) for c in df.columns if c != text]
    out.append(typed_record(F.col(text), schema, dialect).alias(record))
    if rescued:
        misfits = misfit_fields(F.col(text), schema, dialect)
        out.append(F.when(F.size(misfits) > 0, F.to_json(misfits)).alias(rescued))
    return df.select(*out)


def stage_records(bronze: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Bronze rows of one dataset as typed change rows.

    Columns: ``inputFileName``, ``sequence_by`` (the file's modification
    time), ``fileMetadata``, then the dataset's own columns. Provenance and
    payload stay apart until this last projection, so a dataset column named
    like a bronze column (``value``) keeps its parsed value.
    """
    clash = set(spec.columns) & set(STAGE_BOOKKEEPING)
    if clash:
        raise ValueError(f"{spec.name}: columns {sorted(clash)} collide with bookkeeping columns")
    parsed = parse_records(bronze.select("inputFileName", "fileMetadata", "value"), spec.schema, spec.dialect)
    return parsed.select(
        "inputFileName",
        F.col("fileMetadata.file_modification_time").alias("sequence_by"),
        "fileMetadata",
        *[F.col("record")[c].alias(c) for c in spec.columns],
    )


def exclude_columns(staged: DataFrame, names: tuple[str, ...] = STAGE_BOOKKEEPING) -> DataFrame:
    """Drop bookkeeping columns, leaving the dataset's own columns."""
    return staged.drop(*names)


def quarantine_lines(lines: DataFrame, spec: DatasetSpec, *, value_col: str = "value") -> DataFrame:
    """Lines that do not fit the dataset's schema, with the reason.

    ``field_count``: the line has more or fewer fields than the schema.
    ``bad_value``: a non-empty field is not a valid literal of its type.
    Good lines are not returned; they go on to be parsed as usual.
    """
    width = len(spec.columns)
    text = "__fields"
    df = _parsed_once(lines, value_col, spec.schema, spec.dialect, text)
    reason = (
        F.when(field_count(F.col(value_col), spec.dialect) != F.lit(width), F.lit("field_count"))
        .when(any_misfit(F.col(text), spec.schema, spec.dialect), F.lit("bad_value"))
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop(text)
