"""Bronze rows: raw lines with the provenance of the file they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BRONZE_COLUMNS = (
    "fullFilePath",
    "datasource",
    "inputFileName",
    "ingestTime",
    "ingestDate",
    "value",
    "fileMetadata",
)


def with_provenance(lines: DataFrame, datasource: str, *, payload: tuple[str, ...] = ("value",), extra: tuple[str, ...] = (), date_of_file: bool = False) -> DataFrame:
    """Turn ``(value, fileMetadata)`` rows into the seven bronze columns.

    ``datasource`` names the folder the rows were loaded from (with a trailing
    slash); ``payload`` names the columns that stand in the place of the raw line,
    such as the fields of a declared schema; ``ingestTime`` is the processing time of the micro-batch. Columns
    named in ``extra`` (for example ``line_no``) are kept after the seven. With
    ``date_of_file``, ``ingestDate`` is the UTC date of the file's modification time
    instead of the processing date, so a late run files each delivery under its own day.
    """
    now = F.current_timestamp()
    delivered = F.to_utc_timestamp("fileMetadata.file_modification_time", F.current_timezone())
    return lines.select(
        F.col("fileMetadata.file_path").alias("fullFilePath"),
        F.lit(datasource).alias("datasource"),
        F.col("fileMetadata.file_name").alias("inputFileName"),
        now.alias("ingestTime"),
        F.to_date(delivered if date_of_file else now).alias("ingestDate"),
        *[F.col(f"`{c}`") for c in payload],
        F.col("fileMetadata"),
        *[F.col(c) for c in extra],
    )


def sequence_from_file(df: DataFrame, name: str = "sequence_by") -> DataFrame:
    """Stamp each row with its file's modification time as the change sequence."""
    return df.withColumn(name, F.col("fileMetadata.file_modification_time"))
