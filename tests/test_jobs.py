"""End-to-end jobs on small landing folders written by the tests.

The records are made up for the tests: short ids, a few columns, and the odd
rows the jobs must cope with (empty files, repeats, late files, bad values).
"""

import datetime as dt
import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import write_files
from tidemark.operators.quality import ExpectationFailed
from tidemark.plans.bronze import BronzeSpec, ingest_bronze, ingest_many, restage_day
from tidemark.plans.silver import SilverTable, build_silver
from tidemark.sinks.warehouse import Warehouse, materialize_table
from tidemark.sources.landing import LandingZone, TriggerCap
from tidemark.spec import DatasetSpec, Rule
from tidemark.streaming.flows import FlowTable

DAY = 86400
T0 = 1767225600  # 2026-01-01T00:00:00Z

SPEC = DatasetSpec(
    name="visits",
    ddl="struct<visit_id:string,patient_id:string,cost:double,note:string>",
    keys=("visit_id",),
    rules=(Rule("valid patient_id", "patient_id IS NOT NULL", "drop"), Rule("positive cost", "cost >= 0", "warn")),
)


def wh_for(spark, root):
    return Warehouse(spark, f"file:{root}/wh", database=f"t_{uuid.uuid4().hex[:8]}")


def land(root, files, day):
    write_files(os.path.join(root, "landing"), files, {k: T0 + day * DAY for k in files})


def silver_rows(spark, wh, spec=SPEC):
    return sorted((tuple(r) for r in SilverTable(wh, spec).read().collect()), key=repr)


def test_incremental_bronze_and_silver(spark, root):
    z = LandingZone(root=f"file:{root}/landing", alias="/landing")
    wh = wh_for(spark, root)
    bronze = BronzeSpec(folder="visits", cap=TriggerCap(max_files=1))
    land(root, {"visits/d10.csv": "ID,P,COST,NOTE\nv1,p1,10,first\nv2,,5,no patient\nv3,p3,-1,\n"}, day=10)
    land(root, {"visits/empty.csv": "", "visits/hdr.csv": "ID,P,COST,NOTE\n"}, day=11)
    r1 = ingest_bronze(spark, z, bronze, wh)
    assert r1.input_rows == 3
    assert all(int(b["numInputRows"]) <= 3 for b in r1.batches)
    build_silver(spark, wh, SPEC, bronze.table_name)
    assert silver_rows(spark, wh) == [("v1", "p1", 10.0, "first"), ("v3", "p3", -1.0, None)]

    # a newer delivery blanks a note, a late one (older time) tries to override
    land(root, {"visits/d20.csv": "ID,P,COST,NOTE\nv1,p1,12,\n"}, day=20)
    land(root, {"visits/late/d05.csv": "ID,P,COST,NOTE\nv1,p9,1,stale\nv3,p3,,old note\n"}, day=5)
    r2 = ingest_bronze(spark, z, bronze, wh)
    assert r2.input_rows == 3
    build_silver(spark, wh, SPEC, bronze.table_name)
    assert silver_rows(spark, wh) == [("v1", "p1", 12.0, "first"), ("v3", "p3", -1.0, "old note")]

    # a rerun with nothing new adds nothing and changes nothing
    assert ingest_bronze(spark, z, bronze, wh).input_rows == 0
    build_silver(spark, wh, SPEC, bronze.table_name)
    assert silver_rows(spark, wh) == [("v1", "p1", 12.0, "first"), ("v3", "p3", -1.0, "old note")]
    assert wh.read(bronze.table_name).count() == 6

    totals = {r.rule: (r.violations, r.unknown) for r in SilverTable(wh, SPEC).rule_totals().collect()}
    assert totals == {"valid patient_id": (1, 0), "positive cost": (1, 1)}


def test_fail_rule_leaves_published_table_untouched(spark, root):
    z = LandingZone(root=f"file:{root}/landing")
    wh = wh_for(spark, root)
    bronze = BronzeSpec(folder="visits")
    land(root, {"visits/a.csv": "ID,P,COST,NOTE\nv1,p1,10,x\n"}, day=1)
    ingest_bronze(spark, z, bronze, wh)
    build_silver(spark, wh, SPEC, bronze.table_name)
    before = silver_rows(spark, wh)
    strict = DatasetSpec(name="visits", ddl=SPEC.ddl, keys=SPEC.keys, rules=(Rule("positive cost", "cost >= 0", "fail"),))
    land(root, {"visits/b.csv": "ID,P,COST,NOTE\nv1,p1,-3,y\n"}, day=2)
    ingest_bronze(spark, z, bronze, wh)
    with pytest.raises(Exception, match="positive cost"):
        build_silver(spark, wh, strict, bronze.table_name)
    assert silver_rows(spark, wh) == before
    with pytest.raises(Exception, match="positive cost"):
        build_silver(spark, wh, strict, bronze.table_name)  # the bad batch is retried, not skipped


def test_full_refresh_rebuilds_from_landing(spark, root):
    z = LandingZone(root=f"file:{root}/landing")
    wh = wh_for(spark, root)
    bronze = BronzeSpec(folder="visits")
    land(root, {"visits/a.csv": "ID,P,COST,NOTE\nv1,p1,10,x\nv2,p2,3,y\n"}, day=1)
    ingest_bronze(spark, z, bronze, wh)
    build_silver(spark, wh, SPEC, bronze.table_name)
    wh.reset(bronze.table_name)
    wh.reset(SPEC.name)
    ingest_bronze(spark, z, bronze, wh)
    build_silver(spark, wh, SPEC, bronze.table_name)
    assert wh.read(bronze.table_name).count() == 2
    assert silver_rows(spark, wh) == [("v1", "p1", 10.0, "x"), ("v2", "p2", 3.0, "y")]


def test_flows_append_to_one_table(spark, root):
    wh = wh_for(spark, root)
    land(root, {"a/1.csv": "H\nx\n", "b/1.csv": "H\ny\nz\n"}, day=1)
    from tidemark.sources import landing

    target = FlowTable(wh, "all_rows")
    first = landing.csv_data_lines(spark, f"file:{root}/landing/a", streaming=True).select("value")
    second = landing.csv_data_lines(spark, f"file:{root}/landing/b", streaming=True).select("value")
    target.declare(first.schema, comment="union of two flows")
    target.append_flow(first, "from_a")
    target.append_flow(second, "from_b")
    target.append_flow(second, "from_b")  # restart: nothing new, nothing doubled
    assert sorted(r.value for r in target.read().collect()) == ["x", "y", "z"]


def test_bronze_table_properties_and_many_folders(spark, root):
    z = LandingZone(root=f"file:{root}/landing")
    wh = wh_for(spark, root)
    land(root, {"a/1.csv": "H\nx\n", "b/1.csv": "# pre\n# pre\nH\ny\n", "c/empty.csv": ""}, day=1)
    specs = [BronzeSpec(folder="a", comment="rows of a", properties={"quality": "bronze", "phi": "false",
                                                                      "pii": "false", "pci": "false"}),
             BronzeSpec(folder="b", skip_rows=2), BronzeSpec(folder="c")]
    ingest_many(spark, z, specs, wh)
    assert [r.value for r in wh.read("a_bronze").collect()] == ["x"]
    assert [r.value for r in wh.read("b_bronze").collect()] == ["y"]
    assert wh.read("c_bronze").count() == 0
    assert wh.properties("a_bronze")["quality"] == "bronze"
    assert wh.comment("a_bronze") == "rows of a"


def test_expectation_failed_is_raised_by_plain_check(spark):
    from tidemark.operators.quality import check_fail

    df = spark.createDataFrame([(-1.0,)], "cost double")
    with pytest.raises(ExpectationFailed):
        check_fail(df, "visits", [Rule("positive cost", "cost >= 0", "fail")])
    assert df.where(F.col("cost") < 0).count() == 1


def test_merge_shuffles_only_the_changes(spark, root):
    z = LandingZone(root=f"file:{root}/landing")
    wh = wh_for(spark, root)
    bronze = BronzeSpec(folder="visits")
    for day in (1, 2, 3):
        land(root, {f"visits/{day}.csv": f"ID,P,COST,NOTE\nv{day},p1,{day},x\nv1,p1,,n{day}\n"}, day=day)
        ingest_bronze(spark, z, bronze, wh)
        build_silver(spark, wh, SPEC, bronze.table_name)
    table = SilverTable(wh, SPEC)
    assert silver_rows(spark, wh) == [("v1", "p1", 1.0, "n3"), ("v2", "p1", 2.0, "x"), ("v3", "p1", 3.0, "x")]
    from tidemark.functions.latest import KEY
    from tidemark.operators.upsert import merge_keyed, merge_states

    changes = table._changes_after(None).drop("batch_id")
    cols = [c for c in changes.columns if c not in (KEY, "visit_id")]
    incoming = merge_states(changes.repartition(4, KEY), [KEY, "visit_id"])
    plan = merge_keyed(table.state(), incoming, ["visit_id"], cols)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_bronze_stopped_mid_run_resumes_without_loss_or_repeats(spark, root):
    import time

    from tidemark.plans.bronze import bronze_stream
    from tidemark.streaming.runner import start_to_path

    z = LandingZone(root=f"file:{root}/landing")
    wh = wh_for(spark, root)
    files = {f"visits/{i}.csv": f"ID,P,COST,NOTE\nv{i},p{i},{i},x\nv{i},p{i},{i},x\n" for i in range(6)}
    land(root, files, day=1)
    bronze = BronzeSpec(folder="visits", cap=TriggerCap(max_files=1))
    name = bronze.table_name
    rows = bronze_stream(spark, z, bronze)
    wh.declare(name, rows.schema)
    query = start_to_path(rows, path=wh.path(name), checkpoint=wh.checkpoint(name), name="visits_interrupted")
    deadline = time.time() + 60
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.05)
    query.stop()  # stopped after its first micro-batch, possibly inside the next one
    ingest_bronze(spark, z, bronze, wh)
    got = sorted(r.inputFileName for r in wh.read(name).collect())
    assert got == sorted([f"{i}.csv" for i in range(6)] * 2)


def test_silver_batch_failing_after_its_write_is_replayed_cleanly(spark, root, monkeypatch):
    z = LandingZone(root=f"file:{root}/landing")
    wh = wh_for(spark, root)
    bronze = BronzeSpec(folder="visits")
    land(root, {"visits/a.csv": "ID,P,COST,NOTE\nv1,p1,10,x\nv2,p2,3,y\n"}, day=1)
    ingest_bronze(spark, z, bronze, wh)
    original = SilverTable.apply_batch
    calls = {"n": 0}

    def crash_once(self, staged, batch_id):
        out = original(self, staged, batch_id)
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("lost after writing its changes")  # simulated failure
        return out

    monkeypatch.setattr(SilverTable, "apply_batch", crash_once)
    with pytest.raises(Exception, match="lost after writing"):
        build_silver(spark, wh, SPEC, bronze.table_name)
    build_silver(spark, wh, SPEC, bronze.table_name)
    assert silver_rows(spark, wh) == [("v1", "p1", 10.0, "x"), ("v2", "p2", 3.0, "y")]
    totals = {r.rule: (r.violations, r.unknown) for r in SilverTable(wh, SPEC).rule_totals().collect()}
    assert totals == {"valid patient_id": (0, 0), "positive cost": (0, 0)}


def test_bronze_partitioned_by_ingest_date_prunes_and_feeds_silver(spark, root):
    z = LandingZone(root=f"file:{root}/landing")
    wh = wh_for(spark, root)
    bronze = BronzeSpec(folder="visits", partition_by=("ingestDate",))
    land(root, {"visits/a.csv": "ID,P,COST,NOTE\nv1,p1,10,x\nv2,p2,3,y\n"}, day=1)
    ingest_bronze(spark, z, bronze, wh)
    table = wh.read(bronze.table_name)
    assert table.columns[-1] == "ingestDate"
    today = table.select(F.max("ingestDate")).first()[0]
    pruned = table.where(F.col("ingestDate") == F.lit(today))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingestDate" in plan
    assert pruned.count() == 2
    build_silver(spark, wh, SPEC, bronze.table_name)
    assert silver_rows(spark, wh) == [("v1", "p1", 10.0, "x"), ("v2", "p2", 3.0, "y")]


def test_one_day_is_staged_again_from_its_own_partition(spark, root):
    z = LandingZone(root=f"file:{root}/landing")
    wh = wh_for(spark, root)
    bronze = BronzeSpec(folder="visits", partition_by=("ingestDate",), date_of_file=True)
    land(root, {"visits/a.csv": "ID,P,COST,NOTE\nv1,p1,10,x\nv1,p1,10,x\n", "visits/resend/a.csv": "ID,P,COST,NOTE\nv1,p1,10,x\n"}, day=1)
    land(root, {"visits/b.csv": "ID,P,COST,NOTE\nv2,p2,oops\n"}, day=1.999)
    land(root, {"visits/c.csv": "ID,P,COST,NOTE\nv3,p3,3,y\n"}, day=2)
    ingest_bronze(spark, z, bronze, wh)
    found = restage_day(wh, bronze.table_name, SPEC, dt.date(2026, 1, 2))
    assert found.columns == ["ingestDate", "inputFileName", "sequence_by", "fileMetadata", *SPEC.columns]
    rows = sorted(tuple(r) for r in found.drop("sequence_by", "fileMetadata").collect())
    day = dt.date(2026, 1, 2)
    assert rows == [(day, "a.csv", "v1", "p1", 10.0, "x")] * 3 + [(day, "b.csv", "v2", "p2", None, None)]
    scan = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(ingestDate" in scan
    assert restage_day(wh, bronze.table_name, SPEC, dt.date(2026, 1, 9)).count() == 0
    assert wh.read(bronze.table_name).count() == 5


def test_replaced_table_reads_latest_version_in_a_new_session(spark, root):
    wh = wh_for(spark, root)
    for n in (1, 2):
        materialize_table(spark.range(n).withColumnRenamed("id", "x"), wh, "counts")
    assert wh.read("counts").count() == 2
    spark.sql(f"DROP TABLE {wh.qualified('counts')}")  # as if the catalog were new
    fresh = Warehouse(spark, wh.root, database=wh.database)
    assert sorted(r.x for r in fresh.read("counts").collect()) == [0, 1]
    by_year = spark.createDataFrame([(1, 2020), (2, 2021), (3, None)], "id int, year int")
    part = materialize_table(by_year, wh, "by_year", partition_by=("year",))
    plan = part.where("year = 2021")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and part.where("year = 2021").count() == 1


def test_a_folder_without_deliveries_gives_empty_tables(spark, root):
    zone, wh = LandingZone(f"file:{root}/landing"), wh_for(spark, root)
    spec = DatasetSpec("late", "id int, name string", ("id",))
    land(root, {"other/a.csv": "ID,NAME\n1,x\n"}, day=1)
    for text, expected in (("", []), ("ID,NAME\n1,x\n", [(1, "x")])):
        if text:
            land(root, {"late/a.csv": text}, day=2)
        ingest_bronze(spark, zone, BronzeSpec(folder="late"), wh)
        build_silver(spark, wh, spec, "late_bronze")
        assert [tuple(r) for r in SilverTable(wh, spec).read().collect()] == expected


def test_a_backlog_of_small_files_is_one_micro_batch_in_compressed_tables(spark, root):
    z = LandingZone(root=f"file:{root}/landing", alias="/landing")
    wh = wh_for(spark, root)
    land(root, {f"visits/{k}.csv": f"ID,P,COST,NOTE\nv{k},p1,{k},\n" for k in range(1_100)}, day=1)
    bronze = BronzeSpec(folder="visits")
    loaded = ingest_bronze(spark, z, bronze, wh)
    assert (loaded.input_rows, len(loaded.batch_ids)) == (1_100, 1)
    build_silver(spark, wh, SPEC, bronze.table_name)
    assert SilverTable(wh, SPEC).read().count() == 1_100
    for table in (bronze.table_name, SPEC.name):
        file = max(Path(wh.path(table).removeprefix("file:")).rglob("part-*.parquet"), key=os.path.getsize)
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


def test_a_first_run_of_several_batches_is_bucketed_by_the_next_run(spark, root):
    z, wh, bronze = LandingZone(root=f"file:{root}/landing"), wh_for(spark, root), BronzeSpec(folder="visits", cap=TriggerCap(max_files=1))
    land(root, {"visits/a.csv": "ID,P,COST,NOTE\nv1,p1,10,x\n", "visits/b.csv": "ID,P,COST,NOTE\nv2,p2,3,y\n"}, day=1)
    ingest_bronze(spark, z, bronze, wh)
    assert len(build_silver(spark, wh, SPEC, bronze.table_name, max_files_per_batch=1).stream.batch_ids) > 1
    assert SilverTable(wh, SPEC)._published()[2] == 0
    assert silver_rows(spark, wh) == [("v1", "p1", 10.0, "x"), ("v2", "p2", 3.0, "y")]
    land(root, {"visits/c.csv": "ID,P,COST,NOTE\nv1,p1,11,\n"}, day=2)
    ingest_bronze(spark, z, bronze, wh)
    build_silver(spark, wh, SPEC, bronze.table_name)
    assert SilverTable(wh, SPEC)._published()[2] > 0
    assert silver_rows(spark, wh) == [("v1", "p1", 11.0, "x"), ("v2", "p2", 3.0, "y")]


def test_streams_deal_shuffled_rows_in_small_tasks_unless_the_session_sets_their_size(spark, root):
    from tidemark.streaming.runner import TASK_BYTES

    z, wh = LandingZone(root=f"file:{root}/landing"), wh_for(spark, root)
    land(root, {"visits/a.csv": "ID,P,COST,NOTE\nv1,p1,10,x\n"}, day=1)
    before = spark.conf.get(TASK_BYTES)
    try:
        for given, used in ((None, "16MB"), ("48MB", "48MB")):
            spark.conf.set(TASK_BYTES, given) if given else spark.conf.unset(TASK_BYTES)
            ingest_bronze(spark, z, BronzeSpec(folder="visits"), wh)
            assert spark.conf.get(TASK_BYTES) == used
    finally:
        spark.conf.set(TASK_BYTES, before)
