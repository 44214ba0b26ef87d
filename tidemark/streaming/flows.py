"""Several named streams appending to one declared table.

Two file-sink streams must not share a directory (each keeps its own commit
log, and the second one's rows would never become visible), so a flow table
is partitioned by flow and micro-batch: each flow overwrites only its own
``(flow, batch)`` partition. A replayed batch replaces itself, each flow has
its own checkpoint and restarts on its own, and readers see the union.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.sinks.warehouse import COMPRESSION, MISSING, Warehouse
from tidemark.streaming.runner import RunReport, run_each_batch

FLOW_COLUMNS = ("_flow", "_batch_id")


class FlowTable:
    """A table fed by one or more named append flows."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self.path = warehouse.path(name)
        self._schema: StructType | None = None

    def declare(self, schema: StructType, *, comment: str | None = None,
                properties: Mapping[str, str] | None = None) -> FlowTable:
        """Declare the table once, before any flow writes to it."""
        full = StructType([*schema.fields, StructField("_flow", StringType()), StructField("_batch_id", LongType())])
        self.warehouse.declare(self.name, full, comment=comment, properties=properties, partition_by=FLOW_COLUMNS)
        self._schema = schema
        return self

    def append_flow(self, stream: DataFrame, flow: str) -> RunReport:
        """Run the named flow until it has caught up with its source."""
        if self._schema is None:
            self.declare(stream.schema)
        if set(FLOW_COLUMNS) & set(stream.columns):
            raise ValueError(f"stream columns may not be named {FLOW_COLUMNS}")
        path = self.path

        def write(batch: DataFrame, batch_id: int) -> None:
            (
                batch.withColumn("_flow", F.lit(flow))
                .withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("compression", COMPRESSION)
                .partitionBy(*FLOW_COLUMNS)
                .parquet(path)
            )

        return run_each_batch(stream, write, checkpoint=self.warehouse.checkpoint(self.name, flow),
                              name=f"{self.name}_{flow}")

    def read(self, with_flow: bool = False) -> DataFrame:
        spark = self.warehouse.spark
        try:
            df = spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() not in MISSING:
                raise
            schema = self._schema or StructType()
            return spark.createDataFrame([], schema)
        return df if with_flow else df.drop(*FLOW_COLUMNS)
