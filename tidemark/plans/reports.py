"""Questions across silver tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_references(tables: Mapping[str, DataFrame], owners: Mapping[str, str]) -> DataFrame:
    """Ids in silver ``tables`` that refer to records missing from the table they belong to.

    ``owners`` names the id column of each dataset that others refer to, as
    ``{"patient_id": "patients"}``; a column of that name in any other table is a
    reference. Returns ``table_name, column_name, missing_id`` and ``silver_rows``,
    how many rows hold the id. Null refers to nothing.

    Each table is read once and its ids are counted before they are compared, so
    an id in very many rows is one row in the join.
    """
    counts, known = [], []
    for name, table in tables.items():
        columns = [c for c in table.columns if c in owners]
        ids = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("missing_id")) for c in columns if owners[c] != name])
        if any(owners[c] != name for c in columns):
            held = table.select(F.inline(ids)).where(F.col("missing_id").isNotNull())
            counts.append(held.groupBy("column_name", "missing_id").agg(F.count("*").alias("silver_rows")).withColumn("table_name", F.lit(name)))
        known += [table.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("missing_id")) for c in columns if owners[c] == name]
    absent = {owner for owner in owners.values() if owner not in tables}
    if absent or not counts:
        raise ValueError(f"no silver table for {sorted(absent)}" if absent else "no table refers to another")
    references, records = (reduce(DataFrame.unionByName, parts) for parts in (counts, known))
    return references.join(records, ["column_name", "missing_id"], "left_anti").select("table_name", "column_name", "missing_id", "silver_rows")


def payer_costs_by_year(encounters: DataFrame, medications: DataFrame, payers: DataFrame) -> DataFrame:
    """What care and medication cost per payer and year of start, and how much the payer covered.

    Both fact tables are brought to the same columns and summed together, so no
    join can multiply an amount. A null payer and a null year are groups like any
    other; null amounts add nothing.
    """
    none = F.lit(None).cast("double")
    facts = encounters.select("payer_id", "start", "patient_id", F.lit(1).alias("encounter"), F.col("total_claim_cost").alias("claim_cost"),
                              F.col("payer_coverage").alias("covered"), none.alias("medication_cost"))
    facts = facts.unionByName(medications.select("payer_id", "start", "patient_id", F.lit(0).alias("encounter"), none.alias("claim_cost"),
                                                 none.alias("covered"), F.col("total_cost").alias("medication_cost")))
    amounts = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("claim_cost", "covered", "medication_cost")]
    totals = facts.groupBy("payer_id", F.year("start").alias("year")).agg(
        F.sum("encounter").alias("encounters"), F.count_distinct("patient_id").alias("patients"), *amounts)
    names = payers.select("payer_id", F.col("name").alias("payer_name"))
    return totals.join(names, "payer_id", "left").select(
        "payer_id", "year", "payer_name", "encounters", "patients", "claim_cost", "covered", "medication_cost")
