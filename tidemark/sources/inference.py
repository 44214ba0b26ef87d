"""Schema discovery for CSV folders.

Two ways are offered:

``scan_inferred`` / ``scan_hinted`` / ``describe_files``
    Spark's CSV inference, as an analyst exploring a folder would use it.
    Hints must be applied by reading again: a cast after inference is too
    late, because ``02134`` has already become ``2134``.
``infer_folder_schema``
    A single aggregate over the data lines that finds, per column, the
    narrowest type every non-empty value is a valid literal of, using the
    same literal rules as the parser. It honours preamble lines, reports
    schema strings in registry form and can run on a sample of lines to
    bound the cost of the extra scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark.functions.csv import split_fields, typed_field
from tidemark.spec import CsvDialect

# A number written with a leading zero: a code such as a ZIP, kept as text.
LEADING_ZERO = r"^[+-]?0[0-9]"

# Candidate types from narrowest to widest; string always fits.
CANDIDATES: tuple[DataType, ...] = (IntegerType(), LongType(), DoubleType(), DateType(), TimestampType())


def _csv_options(dialect: CsvDialect) -> dict[str, str]:
    return {"header": "true", "recursiveFileLookup": "true", **dialect.parse_options()}


def scan_csv(spark: SparkSession, path: str, dialect: CsvDialect | None = None) -> DataFrame:
    """Header names, every column as text."""
    return spark.read.options(**_csv_options(dialect or CsvDialect())).csv(path)


def scan_inferred(spark: SparkSession, path: str, dialect: CsvDialect | None = None,
                  sampling_ratio: float = 1.0) -> DataFrame:
    """Header names with types inferred by Spark from the values."""
    opts = _csv_options(dialect or CsvDialect())
    return spark.read.options(**opts, inferSchema="true", samplingRatio=str(sampling_ratio)).csv(path)


def scan_hinted(spark: SparkSession, path: str, hints: Mapping[str, str], dialect: CsvDialect | None = None,
                sampling_ratio: float = 1.0) -> DataFrame:
    """Inferred types, except the hinted columns, which get the hinted type.

    The inferred schema is patched and the folder read again with it.
    """
    inferred = scan_inferred(spark, path, dialect, sampling_ratio).schema
    lowered = {k.lower(): v for k, v in hints.items()}
    fields = [
        StructField(f.name, DataType.fromDDL(lowered[f.name.lower()]) if f.name.lower() in lowered else f.dataType)
        for f in inferred.fields
    ]
    return spark.read.options(**_csv_options(dialect or CsvDialect())).schema(StructType(fields)).csv(path)


def describe(df: DataFrame) -> DataFrame:
    """Column names and types of a DataFrame as rows ``col_name, data_type``."""
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "col_name string, data_type string")


def infer_folder_schema(
    data_lines: DataFrame,
    header_names: list[str],
    dialect: CsvDialect | None = None,
    *,
    sample_fraction: float | None = None,
    seed: int = 17,
    tolerance: float = 0.0,
) -> StructType:
    """Narrowest type per column that its non-empty values fit.

    ``data_lines`` has a ``value`` column of data lines. One aggregate pass
    (partial per task, then one small merge); with ``sample_fraction`` only a
    Bernoulli sample of lines is looked at. A type is chosen when at most
    ``tolerance`` of the column's values do not fit it (those would parse as
    null and be quarantined). Numbers written with a leading zero (``02134``)
    are codes, not quantities, and keep the column text.
    """
    dialect = dialect or CsvDialect()
    names = [n.strip().lower() for n in header_names]
    text_schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
    lines = data_lines if sample_fraction is None else data_lines.sample(fraction=sample_fraction, seed=seed)
    fields = lines.select(split_fields(F.col("value"), text_schema, dialect).alias("f"))
    # A row per field: the same few checks serve every column, however many there are.
    texts = fields.select(F.posexplode(F.array(*[F.col(f"f.c{i}") for i in range(len(names))])).alias("i", "text"))
    text, coded = F.col("text"), F.col("text").rlike(LEADING_ZERO)
    aggs = [F.count(text).alias("n"), F.count_if(coded).alias("z")]
    for j, t in enumerate(CANDIDATES):
        misfit = typed_field(text, t, dialect).isNull()
        if isinstance(t, (IntegerType, LongType, DoubleType)):
            misfit = misfit | coded
        aggs.append(F.count_if(misfit).alias(f"m{j}"))
    found = {row["i"]: row for row in texts.where(text.isNotNull()).groupBy("i").agg(*aggs).collect()}
    out = []
    for i, name in enumerate(names):
        chosen: DataType = StringType()
        row = found.get(i)
        if row and not row["z"]:
            for j, t in enumerate(CANDIDATES):
                if row[f"m{j}"] <= tolerance * row["n"]:
                    chosen = t
                    break
        out.append(StructField(name, chosen))
    return StructType(out)


def registry_ddl(schema: StructType) -> str:
    """Schema in registry form, ``struct<name:type,...>``."""
    return schema.simpleString()


def infer_registry(
    spark: SparkSession,
    zone,
    folders: list[str],
    skip_rows: Mapping[str, int] | None = None,
    *,
    sample_fraction: float | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """One inferred ``table_name, ddl`` row per dataset folder.

    Column names come from the header of the folder's first file (by path);
    types from :func:`infer_folder_schema`. One aggregate job per folder.
    """
    import csv

    from tidemark.sources import landing

    rows = []
    for folder in folders:
        skip = (skip_rows or {}).get(folder, 0)
        files = landing.whole_files(spark, zone.folder(folder))
        numbered = landing.number_lines(files)
        # Only the top of each file is split into lines to find its header.
        tops = files.withColumn("value", F.substring_index("value", "\n", skip + 2))
        header = landing.header_lines(landing.number_lines(tops), skip_rows=skip).orderBy(F.col("fileMetadata.file_path")).first()
        if header is None:
            continue
        names = next(csv.reader([header["value"]]))
        schema = infer_folder_schema(landing.data_lines(numbered, skip_rows=skip), names,
                                     sample_fraction=sample_fraction, tolerance=tolerance)
        rows.append((folder, registry_ddl(schema)))
    return spark.createDataFrame(rows, "table_name string, ddl string")
