"""No line, file, batch or key gets lost in unusual but valid input.

All files and records are made up for the tests.
"""

import uuid

from pyspark.sql import functions as F

from tests.conftest import write_files
from tidemark.functions.csv import field_count
from tidemark.functions.latest import key_encoding
from tidemark.operators.upsert import apply_deletes, reduce_changes
from tidemark.plans.bronze import BronzeSpec, ingest_bronze
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.landing import LandingZone, TriggerCap, read_data_lines
from tidemark.spec import CsvDialect


def wh_for(spark, root):
    return Warehouse(spark, f"file:{root}/wh", database=f"t_{uuid.uuid4().hex[:8]}")


def test_readers_agree_on_data_lines(spark, root):
    write_files(f"{root}/in", {"a.csv": "\nID\n  \n1,x\n\n 2\n", "b.csv": "# note\nID\n3\n", "c.csv": "only\n"})
    for skip in (0, 1):
        plain = read_data_lines(spark, f"file:{root}/in", skip_rows=skip)
        numbered = read_data_lines(spark, f"file:{root}/in", skip_rows=skip, with_line_numbers=True)
        assert sorted(r.value for r in plain.collect()) == sorted(r.value for r in numbered.collect())
    assert {r.value for r in plain.collect()} == {"  ", "1,x", " 2", "3"}


def test_only_the_first_line_of_a_split_file_is_its_header(spark, root):
    write_files(f"{root}/in", {f"f{i}.csv": "HEAD\n" + "".join(f"{i}-{n}\n" for n in range(3000)) for i in range(3)})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_data_lines(spark, f"file:{root}/in")
        assert rows.rdd.getNumPartitions() > 6
        assert (rows.count(), rows.distinct().count(), rows.where("value = 'HEAD'").count()) == (9000, 9000, 0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_report_counts_more_than_a_hundred_batches(spark, root):
    write_files(f"{root}/landing", {f"many/{i}.csv": f"H\n{i}\n" for i in range(104)})
    spec = BronzeSpec(folder="many", cap=TriggerCap(max_files=1))
    run = ingest_bronze(spark, LandingZone(f"file:{root}/landing"), spec, wh_for(spark, root))
    assert len(run.batch_ids) == 104


def test_fields_with_many_quotes_are_counted(spark):
    text = '1,"' + '""' * 10_000 + ',",3'
    assert spark.createDataFrame([(text,)], "v string").select(field_count(F.col("v"), CsvDialect())).first()[0] == 3


def test_keys_a_microsecond_apart_stay_apart(spark):
    keys = spark.sql("SELECT timestamp'2026-01-01 00:00:00.000001' AS k UNION ALL SELECT timestamp'2026-01-01 00:00:00.000002'")
    assert keys.select(key_encoding(["k"])).distinct().count() == 2


def test_deletes_leave_other_keys_alone(spark):
    changes = spark.createDataFrame([("a", None, 1), ("b", "x", 1)], "k string, v string, s int")
    state = reduce_changes(changes, ["k"], ["v"], "s")
    deletes = spark.createDataFrame([("b", 2)], "k string, at int")
    assert [r.k for r in apply_deletes(state, deletes, ["k"], ["v"], "at").collect()] == ["a"]
