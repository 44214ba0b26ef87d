"""The schema registry: one row per dataset, ``table_name`` and ``ddl``.

Schemas are delivered as a folder of ``<dataset>.ddl`` files, each holding a
``struct<name:type,...>`` whose fields apply to CSV fields by position. Files
with other names (a README, say) are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.paths import decoded

SCHEMA_SUFFIX = ".ddl"


def load_schema_registry(spark: SparkSession, folder: str, suffix: str = SCHEMA_SUFFIX) -> DataFrame:
    """``table_name, ddl`` for every schema file in ``folder``; text kept exactly."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=f"*{suffix}")
    name = decoded(F.col("_metadata.file_name"))
    return files.select(
        F.regexp_replace(name, F.lit(f"\\{suffix}$" if suffix.startswith(".") else f"{suffix}$"), "").alias("table_name"),
        F.col("value").alias("ddl"),
    ).where(name.endswith(suffix))


def registry_dict(registry: DataFrame) -> dict[str, str]:
    """The registry on the driver: one short schema string per dataset."""
    return {r["table_name"]: r["ddl"] for r in registry.collect()}


def keys_frame(spark: SparkSession, keys: Mapping[str, tuple[str, ...]]) -> DataFrame:
    return spark.createDataFrame([(k, list(v)) for k, v in keys.items()], "table_name string, keys array<string>")


def registry_lookup(registry: DataFrame, keys: DataFrame) -> DataFrame:
    """Each registered dataset with its schema and key columns (null when unknown).

    The key list is configuration with one row per known dataset, so it is
    broadcast; its size does not grow with the data.
    """
    return registry.join(F.broadcast(keys), "table_name", "left").select("table_name", "ddl", "keys")


def ddl_column_names(ddl):
    """Column names of a ``struct<...>`` or ``a int, ...`` schema string, in order."""
    body = F.regexp_replace(F.regexp_replace(ddl, r"^\s+|\s+$", ""), r"^struct<(.*)>$", "$1")
    return F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(r",\s*`?([A-Za-z_][A-Za-z0-9_]*)`?\s*[: ]"), 1)
