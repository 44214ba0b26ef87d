import pytest
from pyspark.sql import functions as F

from tidemark.config import dataset_specs
from tidemark.sources.registry import ddl_column_names
from tidemark.spec import DatasetSpec, Rule


def test_rule_actions_are_checked():
    with pytest.raises(ValueError):
        Rule("r", "x > 0", "ignore")
    assert Rule("r", "x > 0").action == "warn"


def test_spec_validation_reports_missing_keys(spark):
    spec = DatasetSpec(name="t", ddl="struct<a:int,b:string>", keys=("a", "c"))
    assert spec.columns == ["a", "b"]
    assert spec.validate() == ["t: key column 'c' not in schema"]
    assert DatasetSpec(name="u", ddl="a int").validate() == ["u: no key columns"]


def test_config_builds_specs_with_keys_rules_and_dialects(spark):
    specs = dataset_specs({"encounters": "struct<encounter_id:string,patient_id:string,payer_coverage:double>\n",
                           "payer_transitions": "struct<patient_id:string>", "unknown": "struct<x:int>"})
    assert specs["encounters"].keys == ("encounter_id",)
    assert [r.action for r in specs["encounters"].rules] == ["drop", "warn"]
    assert specs["payer_transitions"].dialect.skip_rows == 2
    assert specs["unknown"].keys is None


def test_ddl_column_names_from_registry_strings(spark):
    df = spark.createDataFrame(
        [("struct<a:int,`b c`:string,d:decimal(10,2)>\n",), ("x int, y string",)], "ddl string"
    )
    got = [r[0] for r in df.select(ddl_column_names(F.col("ddl"))).collect()]
    assert got[0][0] == "a" and got[0][-1] == "d"
    assert got[1] == ["x", "y"]
