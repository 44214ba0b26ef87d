"""Landing folders to bronze tables: raw lines plus provenance, append-only.

Each folder is its own incremental stream with its own checkpoint, so a
folder that fails or lags never holds back the others, and each file is read
exactly once across runs and restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.parse import parse_records, stage_records
from tidemark.operators.provenance import BRONZE_COLUMNS, with_provenance
from tidemark.sinks.warehouse import MISSING, Warehouse
from tidemark.sources import landing as src
from tidemark.sources.landing import DEFAULT_CAP, LandingZone, TriggerCap
from tidemark.spec import CsvDialect, DatasetSpec, parse_schema
from tidemark.streaming.runner import RunReport, run_to_path

DEFAULT_PROPERTIES = {"quality": "bronze", "phi": "true", "pii": "true", "pci": "false"}


@dataclass(frozen=True)
class BronzeSpec:
    """How one landing folder is loaded into one bronze table.

    ``file_type`` is ``csv`` (data lines: header dropped) or ``text`` (every
    line, or every file when ``whole_text``). ``skip_rows`` preamble lines are
    dropped before the header in both cases. ``partition_by`` (for example
    ``("ingestDate",)``) lays the table out in directories per value, so a
    reader filtering on it reads only those directories. ``date_of_file`` takes
    ``ingestDate`` from the file's modification time instead of the clock.

    ``dialect`` says how CSV files are written, in place of ``skip_rows`` and
    ``header``. With a declared schema (``ddl``), the table holds its typed fields
    by position instead of the raw ``value``; a field that is empty or no valid
    literal of its type is null.
    """

    folder: str
    table: str | None = None
    file_type: str = "csv"
    skip_rows: int = 0
    header: bool = True
    whole_text: bool = False
    with_line_numbers: bool = False
    cap: TriggerCap = DEFAULT_CAP
    comment: str | None = None
    properties: Mapping[str, str] = field(default_factory=lambda: dict(DEFAULT_PROPERTIES))
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    date_of_file: bool = False
    dialect: CsvDialect | None = None
    ddl: str | None = None

    @property
    def csv(self) -> CsvDialect:
        return self.dialect or CsvDialect(skip_rows=self.skip_rows, header=self.header)

    @property
    def table_name(self) -> str:
        return self.table or f"{self.folder.strip('/').replace('/', '_')}_bronze"


def bronze_stream(spark: SparkSession, zone: LandingZone, spec: BronzeSpec, *, streaming: bool = True) -> DataFrame:
    """The bronze rows of one folder, as a stream (or a batch for checks)."""
    path = zone.folder(spec.folder)
    opts = dict(spec.options)
    extra: tuple[str, ...] = ()
    if spec.ddl and (spec.file_type != "csv" or spec.with_line_numbers):
        raise ValueError(f"{spec.table_name}: a declared schema needs CSV files without line numbers")
    if spec.file_type == "csv" and spec.csv.multi_line:
        if spec.with_line_numbers:
            raise ValueError(f"{spec.table_name}: records that span lines have no line numbers")
        rows = src.csv_records(spark, path, spec.csv, streaming=streaming, cap=spec.cap, options=opts)
    elif spec.file_type == "csv":
        rows = src.read_data_lines(
            spark, path, skip_rows=spec.csv.skip_rows, header=spec.csv.header,
            with_line_numbers=spec.with_line_numbers, streaming=streaming, cap=spec.cap, options=opts,
        )
    elif spec.whole_text:
        rows = src.whole_files(spark, path, streaming=streaming, cap=spec.cap, options=opts)
    elif spec.skip_rows or spec.with_line_numbers:
        rows = src.numbered_lines(spark, path, streaming=streaming, cap=spec.cap, options=opts)
        rows = rows.where(rows["line_no"] > spec.skip_rows)
    else:
        rows = src.lines(spark, path, streaming=streaming, cap=spec.cap, options=opts)
    if spec.with_line_numbers and "line_no" in rows.columns:
        extra = ("line_no",)
    if spec.ddl:
        schema = parse_schema(spec.ddl)
        clash = {c.lower() for c in schema.names} & {c.lower() for c in BRONZE_COLUMNS if c != "value"}
        if clash:
            raise ValueError(f"{spec.table_name}: declared columns {sorted(clash)} are provenance columns")
        fields = parse_records(rows, schema, spec.csv).select("record.*", "fileMetadata")
        return with_provenance(fields, zone.folder(spec.folder) + "/", payload=tuple(schema.names), date_of_file=spec.date_of_file)
    return with_provenance(rows, zone.folder(spec.folder) + "/", extra=extra, date_of_file=spec.date_of_file)


def _declare(warehouse: Warehouse, spec: BronzeSpec, rows: DataFrame) -> str:
    name = spec.table_name
    ordered = rows.select(*[c for c in rows.columns if c not in spec.partition_by], *spec.partition_by)
    warehouse.declare(name, ordered.schema, comment=spec.comment or f"Raw lines of {spec.folder} with file provenance",
                      properties=spec.properties, partition_by=spec.partition_by)
    return name


def ingest_bronze(spark: SparkSession, zone: LandingZone, spec: BronzeSpec, warehouse: Warehouse) -> RunReport:
    """Load the files of one folder that arrived since the last run.

    A folder that does not exist yet gives an empty table.
    """
    try:
        rows = bronze_stream(spark, zone, spec)
    except AnalysisException as error:
        if error.getCondition() not in MISSING:
            raise
        # Every folder gives the same columns, so the landing zone's own serve to declare the table.
        _declare(warehouse, spec, bronze_stream(spark, zone, replace(spec, folder="", table=spec.table_name)))
        return RunReport(spec.table_name)
    name = _declare(warehouse, spec, rows)
    return run_to_path(rows, path=warehouse.path(name), checkpoint=warehouse.checkpoint(name), name=name,
                       partition_by=spec.partition_by)


def ingest_many(
    spark: SparkSession,
    zone: LandingZone,
    specs: list[BronzeSpec],
    warehouse: Warehouse,
    *,
    max_concurrent: int = 8,
) -> dict[str, RunReport]:
    """Ingest several folders, one independent incremental stream each.

    Up to ``max_concurrent`` streams run at once, and the next folder starts
    as soon as one is done. A failing folder raises after all others have
    finished, so their progress is kept and no stream is left running.
    """
    with ThreadPoolExecutor(max_workers=max(1, max_concurrent)) as pool:
        runs = {spec.table_name: pool.submit(ingest_bronze, spark, zone, spec, warehouse) for spec in specs}
    return {name: run.result() for name, run in runs.items()}


def stream_bronze(spark: SparkSession, warehouse: Warehouse, table: str, schema,
                  cap: TriggerCap | None = None) -> DataFrame:
    """A bronze table's appended rows as a stream (committed files only),
    optionally with a cap on what one micro-batch reads."""
    reader = spark.readStream.schema(schema).option("maxFileAge", src.KEEP_FILES_FOREVER)
    if cap:
        reader = reader.options(**cap.options())
    return reader.format("parquet").load(warehouse.path(table))


def restage_day(warehouse: Warehouse, table: str, spec: DatasetSpec, day: dt.date) -> DataFrame:
    """The typed change rows of one ingest date, to process that day again.

    From a table that is partitioned by ``ingestDate``, only that day's files are
    read. The table itself stays as it is, and a day without rows gives none.
    Returns ``ingestDate`` and then the columns of :func:`stage_records`.
    """
    rows = warehouse.read(table).where(F.col("ingestDate") == F.lit(day))
    return stage_records(rows, spec).select(F.lit(day).alias("ingestDate"), "*")
