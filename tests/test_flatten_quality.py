import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators.flatten import explode_arrays, flatten_nested, flatten_recursive, flatten_structs
from tidemark.operators.quality import (
    ExpectationFailed,
    apply_drop,
    assert_rules,
    check_fail,
    expectation_report,
    expectation_report_by,
    fail_report,
)
from tidemark.spec import Rule


def test_null_and_empty_arrays_give_one_null_row(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, [7, 8])], "id int, xs array<int>")
    got = sorted(tuple(r) for r in explode_arrays(df).collect())
    assert got == [(1, None), (2, None), (3, 7), (3, 8)]


def test_two_arrays_multiply(spark):
    df = spark.createDataFrame([(1, [1, 2], ["a", "b", "c"])], "id int, xs array<int>, ys array<string>")
    assert explode_arrays(df).count() == 6


def test_struct_fields_appended_and_collisions(spark):
    df = spark.createDataFrame([(1, (2, 3), 4)], "id int, s struct<x:int,id:int>, z int")
    with pytest.raises(ValueError):
        flatten_structs(df)
    assert flatten_structs(df, on_collision="prefix").columns == ["id", "z", "x", "s_id"]
    over = flatten_structs(df, on_collision="overwrite")
    assert over.columns == ["z", "x", "id"]
    assert tuple(over.first()) == (4, 2, 3)


def test_one_level_keeps_array_of_structs_as_struct(spark):
    df = spark.createDataFrame([(1, [(1, "a"), (2, "b")])], "id int, xs array<struct<n:int,s:string>>")
    one = flatten_nested(df)
    assert one.columns == ["id", "xs"]
    flat = flatten_recursive(df)
    assert flat.columns == ["id", "n", "s"]
    assert sorted(tuple(r) for r in flat.collect()) == [(1, 1, "a"), (1, 2, "b")]


def test_recursive_keeps_depth_first_leaf_order(spark):
    df = spark.createDataFrame(
        [(("f", ("t",)), (("i", "c"), [1, 2]))],
        "file struct<name:string,meta:struct<time:string>>, rec struct<ids:struct<a:string,b:string>,d:array<int>>",
    )
    out = flatten_recursive(df)
    assert out.columns == ["name", "time", "a", "b", "d"]
    assert out.count() == 2


RULE = Rule("positive payer_coverage", "payer_coverage >= 0", "warn")


def test_warn_counts_false_and_unknown_separately(spark):
    df = spark.createDataFrame([(5.0,), (0.0,), (-1.0,), (None,), (math.nan,)], "payer_coverage double")
    row = expectation_report(df, "encounters", [RULE]).first()
    assert (row.violations, row.unknown) == (1, 1)  # NaN >= 0 is true in Spark


def test_report_by_file(spark):
    df = spark.createDataFrame([("a", -1.0), ("a", 1.0), ("b", None)], "file_path string, payer_coverage double")
    got = sorted(tuple(r) for r in expectation_report_by(df, "e", [RULE], ["file_path"]).collect())
    assert got == [("e", RULE.name, "a", 2, 1, 0), ("e", RULE.name, "b", 1, 0, 1)]


def test_drop_rule_removes_null_and_false(spark):
    df = spark.createDataFrame([("p",), (None,)], "patient_id string")
    kept = apply_drop(df, [Rule("valid patient_id", "patient_id IS NOT NULL", "drop")])
    assert [r[0] for r in kept.collect()] == ["p"]


def test_fail_rule_raises_naming_the_rule(spark):
    rule = Rule("postive total_cost", "total_cost >= 0", "fail")
    df = spark.createDataFrame([(1.0,), (-2.0,), (None,)], "total_cost double")
    with pytest.raises(ExpectationFailed, match="postive total_cost"):
        check_fail(df, "medications", [rule])
    assert [tuple(r) for r in fail_report(df, [rule]).collect()] == [("postive total_cost", 1)]
    with pytest.raises(Exception, match="postive total_cost"):
        assert_rules(df.select(F.lit(1).alias("x"), "total_cost"), [rule]).select("x").collect()
