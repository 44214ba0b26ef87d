"""Where tables live: Parquet directories below one root, registered in the
session catalog with their comment and properties.

Plain Parquet has no transactions, so every write here is either

* a streaming file sink (its ``_spark_metadata`` log makes appends
  exactly-once, and readers only see committed files), or
* a new directory per published version, switched by recording the version
  (and pointing the catalog at it) only after the directory is complete.

Table names map to paths, so a fresh session can reopen everything written
by an earlier one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Errors of a read that mean nothing has been written yet.
MISSING = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
#: Codec of stored tables: lines, ids and provenance take about half the room that Spark's default gives them.
COMPRESSION = "zstd"


def catalog_name(name: str) -> str:
    """``name`` as the catalog takes it: other characters than letters, digits and ``_`` by their code."""
    return re.sub(r"[^A-Za-z0-9_]", lambda m: f"_x{ord(m[0]):x}_", name)


def _ident(name: str) -> str:
    return f"`{catalog_name(name)}`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Tables under ``root``; catalog names go to ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "default"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._generations: dict[str, int] = {}
        if database != "default":
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")

    # A full refresh starts a table over in a new generation: new data and
    # checkpoint directories, while the old ones stay untouched for the
    # operator to archive or remove.
    def _generation_log(self, name: str) -> str:
        return f"{self.root}/_generations/{name}"

    def generation(self, name: str) -> int:
        if name not in self._generations:
            try:
                row = self.spark.read.parquet(self._generation_log(name)).agg({"generation": "max"}).first()
                self._generations[name] = int(row[0]) if row and row[0] is not None else 0
            except AnalysisException as error:
                if error.getCondition() not in MISSING:
                    raise
                self._generations[name] = 0
        return self._generations[name]

    def reset(self, name: str) -> int:
        """Start ``name`` over: forget its progress and content (full refresh)."""
        nxt = self.generation(name) + 1
        self.spark.createDataFrame([(nxt,)], "generation int").write.mode("append").parquet(self._generation_log(name))
        self._generations[name] = nxt
        if self.exists(name):
            kind = self.spark.catalog.getTable(f"{self.database}.{catalog_name(name)}").tableType
            self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {self.qualified(name)}")
        return nxt

    def path(self, name: str) -> str:
        return f"{self.root}/tables/{name}/g{self.generation(name)}"

    def checkpoint(self, name: str, flow: str = "main") -> str:
        return f"{self.root}/_checkpoints/{name}/g{self.generation(name)}/{flow}"

    def qualified(self, name: str) -> str:
        return f"{_ident(self.database)}.{_ident(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{catalog_name(name)}")

    def declare(
        self,
        name: str,
        schema: StructType,
        *,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
        location: str | None = None,
        partition_by: tuple[str, ...] = (),
        bucket_by: tuple[str, int] | None = None,
    ) -> str:
        """Register a Parquet table at its path unless it is registered already.

        ``bucket_by=(column, n)`` declares files written bucketed (and sorted)
        on that column, so joins and aggregations on it read without a shuffle.
        """
        loc = location or self.path(name)
        parts = [f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema_ddl(schema)}) USING parquet"]
        if partition_by:
            parts.append("PARTITIONED BY (" + ", ".join(_ident(c) for c in partition_by) + ")")
        if bucket_by:
            col, n = bucket_by
            parts.append(f"CLUSTERED BY ({_ident(col)}) SORTED BY ({_ident(col)}) INTO {int(n)} BUCKETS")
        parts.append(f"LOCATION {_sql_string(loc)}")
        if comment:
            parts.append(f"COMMENT {_sql_string(comment)}")
        if properties:
            props = ", ".join(f"{_sql_string(k)} = {_sql_string(str(v))}" for k, v in properties.items())
            parts.append(f"TBLPROPERTIES ({props})")
        self.spark.sql(" ".join(parts))
        return loc

    def properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def comment(self, name: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r["col_name"] == "Comment":
                return r["data_type"]
        return None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table by name, falling back to its path in a new session.

        The table is refreshed first: streams append files behind the
        catalog's back, and a cached listing would hide them. A table that is
        replaced on every run is read at its latest complete version.
        """
        if self.exists(name):
            self.spark.catalog.refreshTable(f"{self.database}.{catalog_name(name)}")
            return self.spark.table(self.qualified(name))
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.current_location(name) or self.path(name))

    def _version_log(self, name: str) -> str:
        return f"{self.path(name)}/_versions"

    def current_location(self, name: str) -> str | None:
        """Directory of the latest complete version of a replaced table, if any."""
        try:
            log = self.spark.read.parquet(self._version_log(name))
        except AnalysisException as error:
            if error.getCondition() not in MISSING:
                raise
            return None
        row = log.orderBy(log["written_at"].desc()).select("location").first()
        return None if row is None else row["location"]

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> str:
        """Replace a table's content without a moment where it is missing.

        The new content is written to a fresh directory; only once that write
        has committed is it recorded and the catalog table pointed at it. A
        job that fails half-way leaves the previous version in place. Earlier
        versions stay on disk for the operator's retention policy.
        """
        location = f"{self.path(name)}/_v{uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.option("compression", COMPRESSION).parquet(location)
        self.spark.createDataFrame(
            [(location,)], "location string"
        ).selectExpr("location", "current_timestamp() AS written_at").write.mode("append").parquet(
            self._version_log(name)
        )
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION {_sql_string(location)}")
            self.spark.catalog.refreshTable(f"{self.database}.{catalog_name(name)}")
        else:
            ordered = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
            self.declare(name, ordered.schema, comment=comment, properties=properties, location=location,
                         partition_by=partition_by)
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)}")
        return location

    def point_view(self, name: str, select_sql: str) -> None:
        """(Re)define a view in the catalog, e.g. over a published version."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {select_sql}")


def materialize_table(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    *,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    temporary: bool = False,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Store a batch result that is recomputed and replaced on every run.

    A temporary result becomes a session view; a published one replaces the
    table's content as a new version (see :meth:`Warehouse.replace`), so a
    rerun never appends a second copy and a failed run never leaves the table
    half-written.
    """
    if temporary:
        df.createOrReplaceTempView(name)
        return warehouse.spark.table(name)
    warehouse.replace(name, df, comment=comment, properties=properties, partition_by=partition_by)
    return warehouse.read(name)
