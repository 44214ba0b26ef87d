import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from tests.conftest import write_files
from tidemark.sources import landing
from tidemark.sources.landing import LandingZone, TriggerCap, parse_size

T0 = 1767225600  # 2026-01-01T00:00:00Z

FILES = {
    "enc/a.csv": "ID,NAME\n1,x\n1,x\n2,\"a,b\"\n\n",
    "enc/b copy+1.csv": "ID,NAME\n3, lead~tilde\n",
    "enc/header_only.csv": "ID,NAME\n",
    "enc/empty.csv": "",
    "enc/resend_2026-01-05/a.csv": "ID,NAME\n1,x\n1,x\n2,\"a,b\"\n\n",
    "pt/p.csv": "# preamble one\n# preamble two\nID,NAME\n9,z\n\n8,y\n",
}


def make_zone(root):
    write_files(os.path.join(root, "landing"), FILES, {k: T0 + i for i, k in enumerate(FILES)})
    return LandingZone(root=f"file:{root}/landing", alias="/landing")


def test_csv_data_lines_drop_header_and_blank_lines(spark, root):
    z = make_zone(root)
    rows = landing.csv_data_lines(spark, z.folder("enc"))
    got = sorted((r.fileMetadata.file_name, r.value) for r in rows.collect())
    assert got == sorted([
        ("a.csv", "1,x"), ("a.csv", "1,x"), ("a.csv", '2,"a,b"'),
        ("a.csv", "1,x"), ("a.csv", "1,x"), ("a.csv", '2,"a,b"'),
        ("b copy+1.csv", "3, lead~tilde"),
    ])


def test_numbered_lines_skip_preamble_exactly(spark, root):
    z = make_zone(root)
    rows = landing.read_data_lines(spark, z.folder("pt"), skip_rows=2, with_line_numbers=True)
    assert sorted((r.line_no, r.value) for r in rows.collect()) == [(4, "9,z"), (6, "8,y")]
    # reading tiny splits does not change which lines go
    tiny = landing.read_data_lines(spark, z.folder("pt"), skip_rows=2,
                                   options={"maxPartitionBytes": "8"})
    assert sorted(r.value for r in tiny.collect()) == ["8,y", "9,z"]


def test_lines_and_whole_files(spark, root):
    z = make_zone(root)
    lines = landing.lines(spark, z.folder("enc") + "/a.csv")
    assert [r.value for r in lines.collect()] == ["ID,NAME", "1,x", "1,x", '2,"a,b"', ""]
    whole = landing.whole_files(spark, z.folder("enc") + "/a.csv").first()
    assert whole.value == FILES["enc/a.csv"]


def test_file_names_are_decoded_without_turning_plus_into_space(spark, root):
    z = make_zone(root)
    rows = landing.csv_data_lines(spark, z.folder("enc"))
    names = {r.fileMetadata.file_name for r in rows.collect()}
    assert "b copy+1.csv" in names
    shown = rows.select(z.display(F.col("fileMetadata.file_path")).alias("p")).distinct().collect()
    assert "/landing/enc/b copy+1.csv" in {r.p for r in shown}


def test_trigger_cap_and_sizes():
    assert TriggerCap(max_files=25).options() == {"maxFilesPerTrigger": "25"}
    assert TriggerCap(max_files=None, max_bytes="10g").options() == {"maxBytesPerTrigger": str(10 * 1024**3)}
    assert parse_size("1.5k") == 1536
    try:
        TriggerCap(max_files=1, max_bytes="1m").options()
    except ValueError:
        pass
    else:
        raise AssertionError("both caps must be refused")


def test_bronze_plan_has_no_shuffle_and_no_python(spark, root):
    from tidemark.plans.bronze import BronzeSpec, bronze_stream

    z = make_zone(root)
    plan = bronze_stream(spark, z, BronzeSpec(folder="enc"), streaming=False)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "Exchange" not in text
    assert "EvalPython" not in text
    assert "WholeStageCodegen" in text or "*(" in text


def test_whole_file_lines_accept_windows_line_ends(spark):
    from tidemark.sources.landing import split_lines

    df = spark.createDataFrame([("H\r\na\r\n\r\nb\n",)], "value string")
    assert df.select(split_lines(F.col("value"))).first()[0] == ["H", "a", "", "b"]
