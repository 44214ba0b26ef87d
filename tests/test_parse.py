import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.csv import field_count, split_fields
from tidemark.operators.parse import parse_records, quarantine_lines
from tidemark.spec import CsvDialect, DatasetSpec, parse_schema

SCHEMA = "a int, b string, c date"


def parse(spark, lines, schema=SCHEMA, rescued=None):
    schema = parse_schema(schema) if isinstance(schema, str) else schema
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    out = parse_records(df, schema, CsvDialect(), rescued=rescued).orderBy("i")
    cols = ["record.*"] + ([rescued] if rescued else [])
    return [tuple(r) for r in out.select(*cols).collect()]


def test_positional_parsing_edge_cases(spark):
    lines = [
        "1,x,2024-01-02",
        "oops,x,2024-01-02",
        "1,x",
        "1,x,2024-01-02,extra",
        '1,"",',
        "1,a~b,",
        '1,"he ""q"", z",',
        "1,02134,",
    ]
    got = parse(spark, lines)
    d = dt.date(2024, 1, 2)
    assert got == [
        (1, "x", d),
        (None, "x", d),
        (1, "x", None),
        (1, "x", d),
        (1, None, None),
        (1, "a~b", None),
        (1, 'he "q", z', None),
        (1, "02134", None),
    ]


def test_invalid_literals_become_null(spark):
    schema = parse_schema("i int, d double, day date, t timestamp, big bigint")
    lines = [
        "12..5,12..5,2026-02-30,2026-02-30T00:00:00Z,99999999999",
        'N/A,"1,204.50",2026-13-01,2026-01-01 00:00:00,?',
        "+5,-.5,2024-02-29,2026-03-14T06:41:09Z,-7",
        "99999999999,1e3,02024-01-01,2026-03-14T06:41:09,007",
        " 5,NaN,,,",
    ]
    got = parse(spark, lines, schema)
    assert got[0] == (None, None, None, None, 99999999999)
    assert got[1] == (None, None, None, None, None)
    assert got[2] == (5, -0.5, dt.date(2024, 2, 29), dt.datetime(2026, 3, 14, 6, 41, 9), -7)
    assert got[3] == (None, 1000.0, None, None, 7)
    assert got[4] == (None, None, None, None, None)


def test_rescued_data_names_misfit_fields(spark):
    got = parse(spark, ["1,x,2024-01-02", "oops,x,2024-02-30", "1,,", "1,x,2024-01-02,zzz"], rescued="_rescued")
    assert got[0][3] is None
    assert json.loads(got[1][3]) == {"a": "oops", "c": "2024-02-30"}
    assert got[2][3] is None
    assert got[3][3] is None  # extra fields are ignored, not rescued


def test_field_count_ignores_commas_inside_quotes(spark):
    rows = ['a,b,c', '"a,b",c', '', 'a,"x ""y"", z",', ',,']
    df = spark.createDataFrame([(r,) for r in rows], "value string")
    got = [r[0] for r in df.select(field_count(F.col("value"), CsvDialect())).collect()]
    assert got == [3, 2, 1, 3, 3]


def test_parse_matches_python_csv_on_random_lines(spark):
    hypothesis = pytest.importorskip("hypothesis")
    from hypothesis import strategies as st

    alphabet = st.characters(codec="utf-8", exclude_characters='\n\r\x00', exclude_categories=("Cs",))
    field = st.text(alphabet=alphabet, max_size=8)
    rows = st.lists(st.lists(field, min_size=3, max_size=3), min_size=1, max_size=40)

    @hypothesis.settings(max_examples=15, deadline=None)
    @hypothesis.given(rows)
    def check(values):
        lines = []
        for v in values:
            buf = []
            w = csv.writer(buf_writer := _Buf(buf), quoting=csv.QUOTE_ALL, lineterminator="")
            w.writerow(v)
            lines.append(buf_writer.text())
        schema = parse_schema("x string, y string, z string")
        got = parse(spark, lines, schema)
        want = [tuple(s if s != "" else None for s in v) for v in values]
        assert got == want

    check()


class _Buf:
    def __init__(self, parts):
        self.parts = parts

    def write(self, s):
        self.parts.append(s)

    def text(self):
        return "".join(self.parts)


def test_quarantine_reasons(spark):
    spec = DatasetSpec(name="t", ddl="a int, b string, c date", keys=("a",))
    rows = [
        ("f", 2, "1,x,2024-01-02"),
        ("f", 3, "1,x"),
        ("f", 4, "1,x,2024-01-02,extra"),
        ("f", 5, "one,x,2024-01-02"),
        ("f", 6, '1,"a,b",2024-01-02'),
        ("f", 7, "1,x,2024-02-30"),
        ("f", 8, "1,,"),
    ]
    df = spark.createDataFrame(rows, "file string, line_no int, value string")
    got = sorted((r.line_no, r.reason) for r in quarantine_lines(df, spec).collect())
    assert got == [(3, "field_count"), (4, "field_count"), (5, "bad_value"), (7, "bad_value")]


def test_parse_runs_csv_split_once_despite_filters(spark):
    df = spark.createDataFrame([("1,x,2024-01-02",)], "value string")
    parsed = parse_records(df, parse_schema(SCHEMA), CsvDialect()).where("record.a > 0 AND record.b <> 'q'")
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1


def test_folder_schema_inference(spark):
    from tidemark.sources.inference import infer_folder_schema

    lines = ["1,02134,2024-01-02,1.5,2026-01-02T03:04:05Z,x", "2,10001,2024-02-30,N/A,,y", "3,,2024-03-01,2,,"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    names = ["ID", "Zip", "Day", "Amount", "At", "Note"]
    strict = infer_folder_schema(df, names)
    assert [f.dataType.simpleString() for f in strict.fields] == ["int", "string", "string", "string", "timestamp",
                                                                   "string"]
    loose = infer_folder_schema(df, names, tolerance=0.5)
    assert [f.name for f in loose.fields] == ["id", "zip", "day", "amount", "at", "note"]
    assert [f.dataType.simpleString() for f in loose.fields] == ["int", "string", "date", "double", "timestamp",
                                                                  "string"]


def test_inferring_a_schema_takes_the_same_checks_for_any_number_of_columns(spark, monkeypatch):
    from tidemark.sources import inference

    built, typed_field = [], inference.typed_field
    monkeypatch.setattr(inference, "typed_field", lambda *a: built.append(a) or typed_field(*a))
    for width in (1, 40):
        df = spark.createDataFrame([(",".join(["7"] * width),), ("8",)], "value string")
        schema = inference.infer_folder_schema(df, [f"c{i}" for i in range(width)])
        assert [f.dataType.simpleString() for f in schema.fields] == ["int"] * width
    assert len(built) == 2 * len(inference.CANDIDATES)


def test_headers_are_found_in_the_first_file_that_has_one(spark, tmp_path):
    """Made-up files: the first ends before its header, the second has an empty line above it."""
    from tidemark.sources.inference import infer_registry
    from tidemark.sources.landing import LandingZone

    (tmp_path / "stock").mkdir()
    (tmp_path / "stock" / "a.csv").write_text("preamble\n")
    (tmp_path / "stock" / "b.csv").write_bytes(b"\r\nID,Name\r\n1,x\r\n2,y\r\n")
    found = infer_registry(spark, LandingZone(root=f"file:{tmp_path}"), ["stock"], {"stock": 1}).collect()
    assert [tuple(row) for row in found] == [("stock", "struct<id:int,name:string>")]


def test_quotes_inside_a_field_are_text_for_parser_and_count(spark):
    """Made-up lines; the parser fills as many of eight columns as the count says."""
    lines = ['1,5" pipe, 6" pipe,3', '"a,""b"",c",2', '"a,b",5" x,"c,""",4', 'a"b,c"d,"e,f"', '"x","y,z"', 'plain', '1,2" ,"3,4",5']
    schema = parse_schema("struct<" + ",".join(f"c{i}:string" for i in range(8)) + ">")
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    rows = df.select("value", field_count(F.col("value"), CsvDialect()).alias("n"), split_fields(F.col("value"), schema, CsvDialect()).alias("f")).collect()
    assert {r.value: r.n for r in rows} == {r.value: sum(x is not None for x in r.f) for r in rows}
    assert {r.value: r.n for r in rows} == dict(zip(lines, [4, 2, 4, 3, 2, 1, 4], strict=True))
