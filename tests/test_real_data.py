"""The parser and the upsert on real landed lines, checked against a plain
Python reading of the same lines (the csv module and the literal rules)."""

import csv
import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators.parse import parse_records
from tidemark.operators.upsert import upsert_ignore_nulls
from tidemark.spec import CsvDialect, parse_schema


def python_value(text, dtype):
    if text is None or text == "":
        return None
    if dtype == "string":
        return text
    if dtype in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        v = int(text)
        limit = 2**31 if dtype == "int" else 2**63
        return v if -limit <= v < limit else None
    if dtype == "double":
        return float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) else None
    if dtype == "date":
        try:
            return dt.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else None
        except ValueError:
            return None
    if dtype == "timestamp":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", text):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            return None
    raise ValueError(dtype)


def python_parse(line, schema):
    fields = next(csv.reader([line])) if line else []
    out = []
    for i, f in enumerate(schema.fields):
        text = fields[i] if i < len(fields) else None
        out.append(python_value(text, f.dataType.simpleString()))
    return tuple(out)


def norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    files = spark.read.parquet(f"{base}/landed_files.parquet")
    lines = spark.read.parquet(f"{base}/landed_lines.parquet").dropDuplicates(["file_id", "line_no"])
    ddl = {r.file_name: r.ddl for r in spark.read.parquet(f"{base}/ddl_files.parquet").collect()}
    return files, lines, ddl


def encounter_lines(tables):
    files, lines, _ = tables
    return (
        lines.join(files.where(F.col("folder") == "encounters"), "file_id")
        .where((F.col("line_no") > 1) & (F.col("value") != ""))
        .select("file_id", "line_no", "value", F.col("modification_time").alias("seq"))
    )


def test_parser_agrees_with_python_csv_on_landed_lines(spark, tables):
    schema = parse_schema(tables[2]["encounters.ddl"])
    rows = encounter_lines(tables)
    parsed = parse_records(rows, schema, CsvDialect()).select("value", "record.*").collect()
    assert parsed
    for r in parsed:
        assert norm(tuple(r)[1:]) == norm(python_parse(r.value, schema)), r.value


def test_upsert_agrees_with_python_reduction(spark, tables):
    schema = parse_schema(tables[2]["encounters.ddl"])
    rows = encounter_lines(tables)
    parsed = parse_records(rows, schema, CsvDialect()).select("seq", "record.*")
    got = {r.encounter_id: tuple(r)[1:] for r in
           upsert_ignore_nulls(parsed, ["encounter_id"], "seq", order=[f.name for f in schema.fields]).collect()}
    latest = {}
    for r in rows.collect():
        rec = python_parse(r.value, schema)
        key = rec[0]
        state = latest.setdefault(key, [None] * (len(rec) - 1))
        for i, v in enumerate(rec[1:]):
            if v is not None and (state[i] is None or (r.seq, v) > state[i]):
                state[i] = (r.seq, v)
    want = {k: tuple(None if s is None else s[1] for s in v) for k, v in latest.items()}
    assert set(got) == set(want)
    for k in want:
        assert norm(got[k]) == norm(want[k]), k
