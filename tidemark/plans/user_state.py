"""Each user's latest known state from daily CSV drops of events.

Files of events land in one folder (one per day). They are ingested to
bronze, parsed, error events are dropped (an event without a type is kept)
and the rest are upserted by ``user_id`` in ``(ts, event_id)`` order: the
event's identity, time, type and properties come from the user's last event,
while ``value``, which sources sometimes leave blank, keeps its last non-null
reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.bronze import BronzeSpec, ingest_bronze
from tidemark.plans.silver import SilverTable, build_silver
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.landing import LandingZone
from tidemark.spec import CsvDialect, DatasetSpec, Rule

EVENTS_DIALECT = CsvDialect(
    timestamp_literal=r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?$",
    timestamp_format="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
)

EVENTS = DatasetSpec(
    name="user_state",
    ddl="event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    keys=("user_id",),
    rules=(Rule("not an error event", "event_type IS NULL OR event_type <> 'error'", "drop"),),
    dialect=EVENTS_DIALECT,
    folder="events",
)

ORDER = ("ts", "event_id")
FROM_LAST_EVENT = ("event_id", "ts", "event_type", "props")
OUTPUT = ("user_id", "event_id", "ts", "event_type", "value", "props")


def latest_user_state(
    spark: SparkSession, zone: LandingZone, warehouse: Warehouse, *, spec: DatasetSpec = EVENTS
) -> DataFrame:
    """Ingest new event files and return the current state per user."""
    bronze = BronzeSpec(folder=spec.source_folder, table=f"{spec.name}_bronze")
    ingest_bronze(spark, zone, bronze, warehouse)
    build_silver(spark, warehouse, spec, bronze.table_name, sequence_columns=ORDER, null_updates=FROM_LAST_EVENT)
    table = SilverTable(warehouse, spec, sequence=ORDER, null_updates=FROM_LAST_EVENT)
    return table.read().select(*OUTPUT)
