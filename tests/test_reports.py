"""Reports across silver tables, on rows made up for the tests."""

import datetime as dt

import pytest

from tidemark.plans.reports import orphan_references, payer_costs_by_year


def test_references_to_missing_records(spark):
    tables = {
        "patients": spark.createDataFrame([("p1", "o9"), ("p2", None)], "patient_id string, organization_id string"),
        "organizations": spark.createDataFrame([("o1",)], "organization_id string"),
        "visits": spark.createDataFrame([("v1", "p1", "o1"), ("v2", "p3", "o1"), ("v3", "p3", "O1"), ("v4", None, None)], "visit_id string, patient_id string, organization_id string"),
    }
    owners = {"patient_id": "patients", "organization_id": "organizations"}
    found = {tuple(r) for r in orphan_references(tables, owners).collect()}
    assert found == {("patients", "organization_id", "o9", 1), ("visits", "patient_id", "p3", 2), ("visits", "organization_id", "O1", 1)}
    with pytest.raises(ValueError, match="payers"):
        orphan_references(tables, {**owners, "payer_id": "payers"})


def test_costs_are_not_multiplied(spark):
    y24, y25 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    encounters = spark.createDataFrame(
        [("a", y24, "p1", 10.0, 4.0), ("a", y24, "p1", 5.0, None), ("a", y25, "p2", None, None), (None, None, None, -1.0, 0.0)],
        "payer_id string, start timestamp, patient_id string, total_claim_cost double, payer_coverage double")
    medications = spark.createDataFrame([("a", y24, "p1", 1.0), ("a", y24, "p3", 2.0), ("b", y24, "p3", 8.0)],
                                        "payer_id string, start timestamp, patient_id string, total_cost double")
    payers = spark.createDataFrame([("a", "Aye")], "payer_id string, name string")
    assert {tuple(r) for r in payer_costs_by_year(encounters, medications, payers).collect()} == {
        ("a", 2024, "Aye", 2, 2, 15.0, 4.0, 3.0),
        ("a", 2025, "Aye", 1, 1, 0.0, 0.0, 0.0),
        ("b", 2024, None, 0, 1, 0.0, 0.0, 8.0),
        (None, None, None, 1, 0, -1.0, 0.0, 0.0),
    }
