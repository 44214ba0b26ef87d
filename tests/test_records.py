"""Records that span lines, declared schemas and formats of a caller's own datasets.

The files are made up for the tests.
"""

import os
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import write_files
from tests.test_jobs import land, wh_for
from tidemark.plans.bronze import BronzeSpec, bronze_stream, ingest_bronze
from tidemark.sources import landing
from tidemark.sources.landing import LandingZone, csv_records, split_records
from tidemark.spec import CsvDialect


def test_records_end_outside_quotes_only(spark):
    text = 'a,"x\r\ny"\r\n"say ""hi""\n",2\n\x01' + '3,\x01\rlast'
    plain = [text, "", "\n", '"\n"', "one"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(plain)], "id int, value string")
    found = {r.id: r.records for r in df.select("id", split_records(F.col("value"), CsvDialect()).alias("records")).collect()}
    assert found[0] == ['a,"x\r\ny"', '"say ""hi""\n",2', '\x01' + '3,\x01', "last"]
    assert [found[k] for k in range(1, 5)] == [[""], ["", ""], ['"\n"'], ["one"]]
    slashes = spark.createDataFrame([('"a\\"\nb\\\\"\n"c"',)], "value string").select(split_records(F.col("value"), CsvDialect(escape="\\")))
    assert slashes.first()[0] == ['"a\\"\nb\\\\"', '"c"']


def test_preamble_header_and_long_records(spark, root):
    long = "word, \"quoted\"\n" * 20_000
    body = '1,"' + long.replace('"', '""') + '"\n\n2,plain\n'
    write_files(root, {"in/a.csv": '# an unmatched " quote\n\n"ID",TEXT\n' + body, "in/short.csv": "# only one line", "in/empty.csv": ""})
    rows = csv_records(spark, f"file:{root}/in", CsvDialect(skip_rows=2, multi_line=True)).select("value").collect()
    assert sorted(len(r.value) for r in rows) == [7, len(body) - len("\n\n2,plain\n")]


def test_bronze_under_a_declared_schema(spark, root):
    zone, wh = LandingZone(f"file:{root}/landing"), wh_for(spark, root)
    spec = BronzeSpec(folder="notes", dialect=CsvDialect(multi_line=True), ddl="id bigint, note string, value double")
    land(root, {"notes/a.csv": 'ID,NOTE,VALUE\n1," two\r\nlines ",1.5\n2,,x\n3,""\n'}, day=1)
    assert ingest_bronze(spark, zone, spec, wh).input_rows == 3
    assert ingest_bronze(spark, zone, spec, wh).input_rows == 0
    table = wh.read(spec.table_name)
    assert table.columns == ["fullFilePath", "datasource", "inputFileName", "ingestTime", "ingestDate", "id", "note", "value", "fileMetadata"]
    assert sorted(map(tuple, table.select("id", "note", "value").collect())) == [(1, " two\r\nlines ", 1.5), (2, None, None), (3, None, None)]
    with pytest.raises(ValueError, match="provenance"):
        bronze_stream(spark, zone, BronzeSpec(folder="notes", ddl="Datasource string"), streaming=False)


def test_executors_need_no_copy_of_the_package():
    script = "import pickle, sys; sys.path.insert(0, sys.argv[1]); from pyspark import cloudpickle; from tidemark.sources import landing; sys.stdout.buffer.write(cloudpickle.dumps(landing._after_first_lines))"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = subprocess.run([sys.executable, "-c", script, root], capture_output=True, check=True, cwd="/").stdout
    read = "import pickle, sys; sys.modules['tidemark'] = None; print(list(pickle.loads(sys.stdin.buffer.read())([], 1)))"
    assert subprocess.run([sys.executable, "-c", read], input=code, capture_output=True, check=True, cwd="/").stdout.strip() == b"[]"


def test_a_large_file_is_split_piece_by_piece(spark, monkeypatch):
    monkeypatch.setattr(landing, "PIECE_BYTES", 1 << 16)
    # Made-up records; breaks fall on both sides of the pieces' ends.
    text = "ID,TEXT\r\n" + "".join(f'{k},"a ""{k}""\r\nb"\r\n' if k % 3 else f"{k},\n\n" for k in range(60_000)) + '7,"' + "x\n" * 300_000 + '"'
    slashes = 'h\n"a\\"\nb\\\\"\n\n"c\n' + 'd"\r"\\\\\\"\n"\r\n'
    for dialect, whole in ((CsvDialect(), text), (CsvDialect(escape="\\"), slashes * 20_000)):
        expected = [r for r in spark.createDataFrame([(whole,)], "value string").select(split_records(F.col("value"), dialect)).first()[0][1:] if r]
        files = pa.RecordBatch.from_pylist([{"value": whole, "file": "a"}, {"value": "", "file": "b"}, {"value": "h\nlast", "file": "c"}])
        found = list(landing._file_records([files], ord(dialect.quote), ord(dialect.escape), 0, True))
        assert [r for b in found for r in b.column(0).to_pylist()] == [*expected, "last"]
        assert found[-1].column(1).to_pylist() == ["c"]
        assert len(found) > 2 and max(b.nbytes for b in found) < len(whole)
