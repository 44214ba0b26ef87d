"""Bronze to silver: quality rules and a keyed, incremental upsert.

Parquet has no MERGE, so a silver table is stored as

``_changes/batch_id=<n>``
    each micro-batch's changes, already reduced to one state row per key.
    A replayed batch overwrites its own partition, so replays add nothing.
``_snapshots/v=<n>``
    the merged state after batch ``n``, bucketed by an exact encoding of the
    key. A merge is a full outer join of the previous snapshot with the
    newer batches (reduced once more), so only the changes are shuffled: the
    state keeps its bucket layout from one version to the next. Written to a
    new directory, then recorded in ``_versions``; a crash before the record
    leaves the old version published and the next run redoes the merge.
    When a table's first run brings a single batch, that batch already is
    the state and is recorded without being rewritten. The state of a first
    run with several batches is bucketed by the next run, unless the number
    of buckets is given.
``_removals`` (beside the tables, so that a refresh keeps them)
    notices of removed records; every read and the view hide what they remove.
``_rule_metrics/batch_id=<n>``
    rule counts of each batch, replaced when a batch is replayed.

The catalog view ``<name>`` shows the latest recorded snapshot with plain
columns. Each micro-batch costs its own size; each run that brought changes
rewrites the snapshot once, which suits a daily schedule.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.functions.latest import KEY, key_encoding, sequence
from tidemark.operators.parse import stage_records
from tidemark.operators.quality import apply_drop, check_fail, observe_rules, observed_report
from tidemark.operators.upsert import (
    IGNORE_NULLS,
    LATEST_ROW,
    ROW_STATE,
    current_rows,
    merge_keyed,
    merge_states,
    reduce_changes,
)
from tidemark.plans.bronze import stream_bronze
from tidemark.sinks.warehouse import COMPRESSION, MISSING, Warehouse
from tidemark.sources.landing import TriggerCap
from tidemark.spec import DatasetSpec
from tidemark.streaming.runner import RunReport, run_each_batch

SEQUENCE = "sequence_by"
#: State column with the time of a record's latest row, whatever that row holds.
SEEN = "__seen"
#: Bronze bytes in a micro-batch. Every further batch of a run is shuffled and written again when the snapshot is merged.
BATCH_BYTES = 16 << 30
#: Until when a record was removed.
REMOVED = "__removed_at"
METRICS_SCHEMA = "dataset string, rule string, action string, violations bigint, unknown bigint, batch_id bigint"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet directory, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in MISSING:
            raise
        return None


@dataclass
class SilverRun:
    """Outcome of one silver run."""

    table: str
    version: int | None
    stream: RunReport | None = None
    metrics: list[dict] = field(default_factory=list)


class SilverTable:
    """The stored state and published view of one keyed silver table."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: DatasetSpec,
        *,
        name: str | None = None,
        mode: str = IGNORE_NULLS,
        sequence: str | Sequence[str] = SEQUENCE,
        columns: Sequence[str] | None = None,
        null_updates: Sequence[str] = (),
        buckets: int | None = None,
    ):
        """``buckets`` sets how many buckets a snapshot is written in (default:
        the session's shuffle partitions); size it so a bucket holds a few
        hundred megabytes of state."""
        if not spec.keys:
            raise ValueError(f"{spec.name}: a silver table needs key columns")
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.name = name or spec.name
        self.mode = mode
        self.sequence = (sequence,) if isinstance(sequence, str) else tuple(sequence)
        self.null_updates = tuple(null_updates)
        self.keys = list(spec.keys)
        self.columns = [c for c in spec.columns if c not in set(self.keys)]
        self.published_columns = list(columns) if columns is not None else list(spec.columns)
        root = warehouse.path(self.name)
        self.changes_path = f"{root}/_changes"
        self.snapshots_path = f"{root}/_snapshots"
        self.versions_path = f"{root}/_versions"
        self.metrics_path = f"{root}/_rule_metrics"
        self.removals_path = f"{warehouse.root}/_removals/{self.name}"
        self.buckets = buckets

    # -- per micro-batch -------------------------------------------------
    def apply_batch(self, staged: DataFrame, batch_id: int) -> list[dict]:
        """Check rules on one batch of staged rows and store its reduced changes.

        Fail rules are checked first and raise before anything is written.
        Warn and drop rules are counted while the changes are written.
        """
        spec = self.spec
        check_fail(staged, spec.name, spec.rules_for("fail"))
        counted = [r for r in spec.rules if r.action in ("warn", "drop")]
        observed, obs = observe_rules(staged, counted, f"{self.name}_rules_{batch_id}")
        kept = apply_drop(observed, spec.rules_for("drop"))
        columns = self.columns
        if self.mode == IGNORE_NULLS:
            kept, columns = kept.withColumn(SEEN, F.lit(True)), [*columns, SEEN]
        reduced = reduce_changes(kept, self.keys, columns, sequence(*self.sequence), self.mode, self.null_updates)
        # The batch's number stands in the path alone: as a column it would make Spark compile new code for every batch.
        (
            reduced.withColumn(KEY, key_encoding(self.keys))
            .write.mode("overwrite")
            .option("compression", COMPRESSION)
            .parquet(f"{self.changes_path}/batch_id={batch_id}")
        )
        rows = observed_report(obs.get if counted else {}, spec.name, counted)
        actions = {r.name: r.action for r in counted}
        metrics = [dict(r, action=actions[r["rule"]], batch_id=batch_id) for r in rows]
        if metrics:
            (
                self.spark.createDataFrame(metrics, METRICS_SCHEMA)
                .drop("batch_id")
                .coalesce(1)
                .write.mode("overwrite")
                .parquet(f"{self.metrics_path}/batch_id={batch_id}")
            )
        return metrics

    # -- versions ----------------------------------------------------------
    def _published(self) -> tuple[int, str, int] | None:
        """``(version, path, buckets)`` of the published state; buckets 0 when unbucketed."""
        versions = _read_or_none(self.spark, self.versions_path)
        if versions is None:
            return None
        row = versions.orderBy(F.col("version").desc()).select("version", "path", "buckets").first()
        return None if row is None else (int(row["version"]), row["path"], int(row["buckets"]))

    def published_version(self) -> int | None:
        published = self._published()
        return None if published is None else published[0]

    def _changes_after(self, version: int | None) -> DataFrame | None:
        changes = _read_or_none(self.spark, self.changes_path)
        if changes is None:
            return None
        if version is not None:
            changes = changes.where(F.col("batch_id") > F.lit(version))
        return changes

    def _snapshot_table(self, version: int) -> str:
        return f"{self.name}__state_v{version}"

    def _read_snapshot(self, published: tuple[int, str, int]) -> DataFrame:
        version, path, buckets = published
        if not buckets:
            return self.spark.read.parquet(path)
        table = self._snapshot_table(version)
        if not self.warehouse.exists(table):
            schema = self.spark.read.parquet(path).schema
            self.warehouse.declare(table, schema, location=path, bucket_by=(KEY, buckets))
        return self.spark.table(self.warehouse.qualified(table))

    def state(self) -> DataFrame | None:
        """The published state (column versions per key), or None before the first run."""
        published = self._published()
        return None if published is None else self._read_snapshot(published)

    def publish(self) -> int | None:
        """Merge batches newer than the published snapshot into a new snapshot."""
        published = self._published()
        current = None if published is None else published[0]
        changes = self._changes_after(current)
        if changes is None:
            return current
        new_batches = sorted(r["batch_id"] for r in changes.select("batch_id").distinct().collect())
        if not new_batches:
            self._point_view(published)
            return current
        latest = int(new_batches[-1])
        if published is None and len(new_batches) == 1:
            record = (latest, f"{self.changes_path}/batch_id={latest}", 0)
        elif published is None and not self.buckets:
            record = (latest, f"{self.snapshots_path}/v={latest}", 0)
            merged = merge_states(changes.drop("batch_id"), [KEY, *self.keys])
            merged.write.mode("overwrite").option("compression", COMPRESSION).parquet(record[1])
        else:
            n = (published[2] if published and published[2] else None) or self.buckets or int(
                self.spark.conf.get("spark.sql.shuffle.partitions"))
            state_cols = [c for c in changes.columns if c not in (KEY, "batch_id", *self.keys)]
            incoming = merge_states(changes.drop("batch_id").repartition(n, KEY), [KEY, *self.keys])
            if published is not None:
                merged = merge_keyed(self._read_snapshot(published), incoming, self.keys, state_cols)
            else:
                merged = incoming
            record = (latest, f"{self.snapshots_path}/v={latest}", n)
            (
                merged.write.mode("overwrite")
                .bucketBy(n, KEY)
                .sortBy(KEY)
                .option("compression", COMPRESSION)
                .option("path", record[1])
                .saveAsTable(self.warehouse.qualified(self._snapshot_table(latest)))
            )
        self.spark.createDataFrame([record], "version bigint, path string, buckets int").write.mode("append").parquet(
            self.versions_path
        )
        self._point_view(record)
        return latest

    def _point_view(self, published: tuple[int, str, int] | None) -> None:
        if published is not None:
            self.warehouse.point_view(self.name, self._current_sql(published[1]))

    def _current_sql(self, path: str) -> str:
        """SQL of the current rows of the state at ``path``, without what was removed."""
        whole_rows = self.mode == LATEST_ROW
        removed = _read_or_none(self.spark, self.removals_path) is not None
        order = ".s" if len(self.sequence) == 1 else ".s._0"

        def stays(version: str) -> str:
            return f"(`{REMOVED}` IS NULL OR `{version}`{order} > `{REMOVED}`)"

        columns = []
        for c in self.published_columns:
            value = f"`{c}`" if c in self.keys else f"`{ROW_STATE}`.v.`{c}`" if whole_rows else f"`{c}`.v"
            if removed and c not in self.keys and not whole_rows:
                value = f"IF({stays(c)}, {value}, NULL)"
            columns.append(f"{value} AS `{c}`")
        if not removed:
            return f"SELECT {', '.join(columns)} FROM parquet.`{path}`"
        return f"""
            WITH removals AS (SELECT * FROM parquet.`{self.removals_path}`),
            records AS (SELECT `{KEY}`, max(removed_at) AS removed_at FROM removals WHERE `{KEY}` IS NOT NULL GROUP BY `{KEY}`),
            state AS (SELECT s.*, greatest(r.removed_at, (SELECT max(removed_at) FROM removals WHERE `{KEY}` IS NULL)) AS `{REMOVED}`
                      FROM parquet.`{path}` s LEFT JOIN records r ON s.`{KEY}` = r.`{KEY}`)
            SELECT {', '.join(columns)} FROM state WHERE {stays(ROW_STATE if whole_rows else SEEN)}"""

    # -- removals ------------------------------------------------------------
    def remove(self, notices: DataFrame) -> None:
        """Keep records out that their source removed, in this and all later runs.

        ``notices`` has the key columns, ``operation`` and ``removed_at``. ``DELETE``
        removes what files up to that time said of one record, ``TRUNCATE`` of all;
        later files count. A notice with a null in its key deletes nothing. Notices
        may come in any order, before or after the files they speak of, and more
        than once. A full refresh of the table keeps them.
        """
        types = {f.name: f.dataType for f in self.spec.schema.fields}
        exact = notices.withColumns({k: F.col(k).cast(types[k]) for k in self.keys})
        every = F.col("operation") == F.lit("TRUNCATE")
        one = F.col("operation") == F.lit("DELETE")
        for k in self.keys:
            one = one & F.col(k).isNotNull()
        # File times, with which these are compared, are whole milliseconds.
        rows = exact.where((every | one) & F.col("removed_at").isNotNull()).select(
            F.when(~every, key_encoding(self.keys)).alias(KEY), F.date_trunc("millisecond", "removed_at").alias("removed_at"))
        rows = rows.groupBy(KEY).agg(F.max("removed_at").alias("removed_at"))
        known = _read_or_none(self.spark, self.removals_path)
        if known is not None:
            rows = rows.exceptAll(known)
        rows.write.mode("append").parquet(self.removals_path)
        self._point_view(self._published())

    # -- reading ------------------------------------------------------------
    def read(self) -> DataFrame:
        """Current row per key, in the published column order."""
        published = self._published()
        if published is None:
            return self.spark.createDataFrame([], self.spec.schema).select(*self.published_columns)
        return self.spark.sql(self._current_sql(published[1]))

    def rule_metrics(self) -> DataFrame:
        """Rule counts per batch."""
        metrics = _read_or_none(self.spark, self.metrics_path)
        if metrics is None:
            return self.spark.createDataFrame([], METRICS_SCHEMA)
        return metrics

    def rule_totals(self) -> DataFrame:
        """Rule counts summed over every batch the table has taken in."""
        return (
            self.rule_metrics()
            .groupBy("dataset", "rule", "action")
            .agg(F.sum("violations").cast("bigint").alias("violations"), F.sum("unknown").cast("bigint").alias("unknown"))
        )


def build_silver(
    spark: SparkSession,
    warehouse: Warehouse,
    spec: DatasetSpec,
    bronze_table: str,
    *,
    name: str | None = None,
    mode: str = IGNORE_NULLS,
    columns: Sequence[str] | None = None,
    max_files_per_batch: int | None = None,
    sequence_columns: str | Sequence[str] = SEQUENCE,
    null_updates: Sequence[str] = (),
) -> SilverRun:
    """Take the bronze rows that arrived since the last run into the silver table.

    Rules are applied to each micro-batch of staged rows, the surviving rows
    are reduced per key and stored, and the snapshot is merged once at the
    end of the run. Micro-batches read at most ``max_files_per_batch`` bronze
    files, or else ``BATCH_BYTES``, so a large backlog is taken in bounded steps.
    """
    silver = SilverTable(warehouse, spec, name=name, mode=mode, columns=columns, sequence=sequence_columns,
                         null_updates=null_updates)
    bronze_schema = warehouse.read(bronze_table).schema
    cap = TriggerCap(max_files=max_files_per_batch, max_bytes=None if max_files_per_batch else BATCH_BYTES)
    try:
        stream = stream_bronze(spark, warehouse, bronze_table, bronze_schema, cap)
    except AnalysisException as error:
        if error.getCondition() not in MISSING:
            raise
        return SilverRun(table=silver.name, version=silver.published_version())
    metrics: list[dict] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        metrics.extend(silver.apply_batch(stage_records(batch, spec), batch_id))

    report = run_each_batch(stream, handle, checkpoint=warehouse.checkpoint(silver.name, "silver"),
                            name=f"{silver.name}_silver")
    version = silver.publish()
    return SilverRun(table=silver.name, version=version, stream=report, metrics=metrics)


def record_removals(warehouse: Warehouse, specs: Iterable[DatasetSpec], notices: DataFrame) -> None:
    """Hand removal notices to the silver tables of their datasets.

    ``notices`` has ``dataset``, ``operation``, ``record_key`` and ``removed_at``.
    A record is named by a single key column; notices for other datasets than
    ``specs`` are left alone.
    """
    for spec in specs:
        table = SilverTable(warehouse, spec)
        own = notices.where(F.col("dataset") == F.lit(spec.name))
        if len(table.keys) > 1 and not own.where("operation = 'DELETE'").isEmpty():
            raise ValueError(f"{spec.name}: one record_key cannot name a record with {len(table.keys)} key columns")
        table.remove(own.select("operation", "removed_at", *(F.col("record_key").alias(k) for k in table.keys)))


def silver_from_changes(staged: DataFrame, spec: DatasetSpec, *, mode: str = IGNORE_NULLS,
                        columns: Sequence[str] | None = None,
                        sequence_columns: str | Sequence[str] = SEQUENCE) -> DataFrame:
    """One-shot silver rows from staged rows (rules applied), without storing."""
    check_fail(staged, spec.name, spec.rules_for("fail"))
    kept = apply_drop(staged, spec.rules_for("drop"))
    keys = list(spec.keys or ())
    cols = [c for c in spec.columns if c not in set(keys)]
    seq_cols = (sequence_columns,) if isinstance(sequence_columns, str) else tuple(sequence_columns)
    state = reduce_changes(kept, keys, cols, sequence(*seq_cols), mode)
    out = current_rows(state, keys, cols, mode)
    return out.select(*(columns or spec.columns))


__all__ = ["SilverRun", "SilverTable", "build_silver", "record_removals", "silver_from_changes"]
