"""Records that their sources removed stay out of silver, whatever arrives later.

Notices and files are made up for the tests.
"""

import datetime as dt

from tests.test_jobs import DAY, SPEC, T0, land, silver_rows, wh_for
from tidemark.operators.upsert import LATEST_ROW
from tidemark.plans.bronze import BronzeSpec, ingest_bronze
from tidemark.plans.silver import SilverTable, build_silver, record_removals
from tidemark.sources.landing import LandingZone

HEADER = "ID,P,COST,NOTE\n"


def notices(spark, *rows):
    data = [("visits", op, key, dt.datetime.fromtimestamp(T0 + day * DAY, dt.timezone.utc)) for op, key, day in rows]
    return spark.createDataFrame(data, "dataset string, operation string, record_key string, removed_at timestamp")


def test_removed_records_do_not_come_back(spark, root):
    zone, wh, bronze = LandingZone(f"file:{root}/landing"), wh_for(spark, root), BronzeSpec(folder="visits")

    def run():
        ingest_bronze(spark, zone, bronze, wh)
        build_silver(spark, wh, SPEC, bronze.table_name)
        rows = silver_rows(spark, wh)
        assert sorted(map(tuple, spark.table(wh.qualified("visits")).collect()), key=repr) == rows
        return rows

    # A notice may be older than the first file of its table.
    record_removals(wh, [SPEC], notices(spark, ("DELETE", "v1", 15), ("DELETE", None, 90)))
    land(root, {"visits/d10.csv": HEADER + "v1,p1,10,old\nv2,p2,20,kept\n"}, day=10)
    assert run() == [("v2", "p2", 20.0, "kept")]

    land(root, {"visits/d20.csv": HEADER + "v1,p1,11,\n"}, day=20)
    assert run() == [("v1", "p1", 11.0, None), ("v2", "p2", 20.0, "kept")]

    # A late file from before the notice revives nothing; replayed notices change nothing.
    land(root, {"visits/late.csv": HEADER + "v1,p1,12,late\n"}, day=14)
    record_removals(wh, [SPEC], notices(spark, ("DELETE", "v1", 15), ("DELETE", "v1", 5)))
    assert run() == [("v1", "p1", 11.0, None), ("v2", "p2", 20.0, "kept")]

    record_removals(wh, [SPEC], notices(spark, ("TRUNCATE", None, 12)))
    assert silver_rows(spark, wh) == [("v1", "p1", 11.0, None)]
    wh.reset("visits")
    assert run() == [("v1", "p1", 11.0, None)]


def test_a_row_of_nulls_after_the_removal_stays(spark, root):
    zone, wh, bronze = LandingZone(f"file:{root}/landing"), wh_for(spark, root), BronzeSpec(folder="visits")
    spec = type(SPEC)(SPEC.name, SPEC.ddl, SPEC.keys)
    land(root, {"visits/a.csv": HEADER + "v1,p1,1,x\nv2,p2,2,y\n"}, day=1)
    land(root, {"visits/b.csv": HEADER + "v1,,,\n"}, day=5)
    ingest_bronze(spark, zone, bronze, wh)
    build_silver(spark, wh, spec, bronze.table_name)
    build_silver(spark, wh, spec, bronze.table_name, name="whole", mode=LATEST_ROW)
    record_removals(wh, [spec], notices(spark, ("TRUNCATE", None, 3)))
    assert silver_rows(spark, wh, spec) == [("v1", None, None, None)]
    whole = SilverTable(wh, spec, name="whole", mode=LATEST_ROW)
    whole.remove(notices(spark, ("DELETE", "v2", 1)).withColumnRenamed("record_key", "visit_id"))
    assert [tuple(r) for r in whole.read().collect()] == [("v1", None, None, None)]
