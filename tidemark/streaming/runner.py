"""Running streams as incremental batch jobs.

A landing pipeline runs on a schedule, not forever: each run starts the
stream with ``trigger(availableNow=True)``, which reads everything that
arrived since the last run (in capped micro-batches), commits, and stops.
The checkpoint records which files were read, so a rerun with no new files
adds nothing and a run killed mid-way resumes without loss or repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.sinks.warehouse import COMPRESSION


@dataclass
class RunReport:
    """What one availableNow run did."""

    name: str
    batches: list[dict] = field(default_factory=list)

    @property
    def input_rows(self) -> int:
        return sum(int(b.get("numInputRows", 0)) for b in self.batches)

    @property
    def batch_ids(self) -> list[int]:
        return [int(b["batchId"]) for b in self.batches if int(b.get("numInputRows", 0)) > 0]


def _await(query: StreamingQuery, name: str) -> RunReport:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    batches = [dict(p) for p in query.recentProgress if p is not None]
    for batch in batches:
        # Spark counts lines as read; headers and the like are no input.
        if WRITTEN in (batch.get("observedMetrics") or {}):
            batch["numInputRows"] = int(batch["observedMetrics"][WRITTEN]["rows"])
    return RunReport(name=name, batches=batches)


WRITTEN = "written"
PROGRESS_KEPT = "spark.sql.streaming.numRecentProgressUpdates"
#: Into how many tasks Spark divides the files of a micro-batch to look up their sizes; by default each file is a task.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SPARK_LISTING_TASKS = "10000"
#: Up to how many bytes of shuffled rows Spark joins into one task. Typed rows are sorted per key and take many times the
#: room that they have in a shuffle, so that tasks of Spark's default size spill.
TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPARK_TASK_BYTES = ("64MB", "67108864b")


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query that keeps the progress of all its batches, not just the last hundred.

    Looking up the files of a micro-batch takes few tasks, and shuffled rows are dealt in small
    ones, unless the session sets their number or size.
    Spark reads these settings while the query runs, so they stay in the session.
    """
    spark.conf.set(PROGRESS_KEPT, str(2**31 - 1))
    if spark.conf.get(LISTING_TASKS, SPARK_LISTING_TASKS) == SPARK_LISTING_TASKS:
        spark.conf.set(LISTING_TASKS, "32")
    if spark.conf.get(TASK_BYTES, SPARK_TASK_BYTES[0]) in SPARK_TASK_BYTES:
        spark.conf.set(TASK_BYTES, "16MB")
    return writer.start()


def start_to_path(
    df: DataFrame,
    *,
    path: str,
    checkpoint: str,
    name: str,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Start appending a stream to a Parquet directory (exactly-once file sink)."""
    writer = (
        df.observe(WRITTEN, F.count(F.lit(1)).alias("rows"))
        .writeStream.format("parquet")
        .queryName(name)
        .option("path", path)
        .option("compression", COMPRESSION)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, df.sparkSession)


def wait(query: StreamingQuery, name: str) -> RunReport:
    """Wait for an availableNow query and report its batches; re-raise its error."""
    return _await(query, name)


def run_to_path(
    df: DataFrame,
    *,
    path: str,
    checkpoint: str,
    name: str,
    partition_by: tuple[str, ...] = (),
) -> RunReport:
    """Append a stream to a Parquet directory and wait until it has caught up."""
    return _await(start_to_path(df, path=path, checkpoint=checkpoint, name=name, partition_by=partition_by), name)


def run_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    *,
    checkpoint: str,
    name: str,
) -> RunReport:
    """Run a stream whose batches are handled by ``handler(batch, batch_id)``.

    The handler must be idempotent per batch id: after a failure the same
    batch is handed over again.
    """
    writer = (
        df.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    return _await(_start(writer, df.sparkSession), name)
