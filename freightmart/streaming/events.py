"""Streaming queries over delivery events. Duplicates are dropped however late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightmart.model.business import EVENT_TYPES
from freightmart.model.operational import DELIVERY_EVENTS
from freightmart.operators.joins import (
    add_exists_flag,
    join_skewed,
    semi_join_batch,
    build_id_range_filter,
)
from freightmart.sources.parquet import write_parts
from freightmart.sources.store import TableStore
from freightmart.sources.tables import Tables
from freightmart.streaming.sinks import (
    MergeOnReadTable,
    deduplicate_batch,
    append_new_rows,
    start,
)

EVENT_QUARANTINE = "event_quarantine"


def start_ingest(
    events: DataFrame,
    static_tables: Tables,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid events to `delivery_events` and invalid ones to `event_quarantine`."""
    table = DELIVERY_EVENTS
    store.create(table.name, table.schema)
    store.create(EVENT_QUARANTINE, f"{table.schema}, outcome string")

    def write_batch(batch_store: TableStore, batch_df: DataFrame) -> None:
        new_events = deduplicate_batch(
            batch_df, batch_store, table.name, EVENT_QUARANTINE
        )
        for fk in table.links:
            parent_keys = (
                static_tables[fk.parent]
                .select(fk.name)
                .filter(build_id_range_filter(batch_df, fk.name))
            )
            referenced_keys = semi_join_batch(batch_df, parent_keys, fk.name)
            new_events = add_exists_flag(
                new_events, fk.name, referenced_keys, f"{fk.name}_known"
            )
        outcome = (
            F.when(~F.col("event_type").isin(*EVENT_TYPES), "bad_type")
            .when(F.isnull("shipment_id_known"), "unknown_shipment")
            .when(
                F.isnotnull("employee_id") & F.isnull("employee_id_known"),
                "unknown_employee",
            )
        )
        parts = write_parts(
            new_events.select(*table.columns, outcome.alias("outcome")),
            batch_store.new_path(table.name),
            F.expr("IF(outcome IS NULL, 'loaded', 'aside')"),
            ("loaded", "aside"),
            table.id_column,
        )
        batch_store.add_parts(table.name, parts["loaded"])
        batch_store.add_parts(EVENT_QUARANTINE, parts["aside"])

    return start("event_ingest", events, store, write_batch, trigger_interval)


def read_ingested_events(store: TableStore) -> DataFrame:
    """Return all ingested events with their `outcome`: `loaded` or the quarantine reason."""
    loaded_df = store[DELIVERY_EVENTS.name].withColumn("outcome", F.lit("loaded"))
    return loaded_df.unionByName(store[EVENT_QUARANTINE])


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("shipment_id").agg(
        F.max("last_event").alias("last_event"),
        F.max("last_sighting").alias("last_sighting"),
        F.min("first_event_at").alias("first_event_at"),
        F.sum("events").alias("events"),
        F.sum("failed_attempts").alias("failed_attempts"),
    )


_TRACKING_TABLE = MergeOnReadTable("shipment_tracking", _merge_states)


def start_tracking(
    events: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the per-shipment state returned by `read_shipment_states`.

    The last event and location are stored with event times, so late older events never override them.
    """

    def build_states(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "shipment_id",
            "struct(occurred_at, event_id, event_type) AS last_event",
            "IF(location IS NULL, NULL, struct(occurred_at, event_id, location)) AS last_sighting",
            "occurred_at AS first_event_at",
            "1L AS events",
            "bigint(event_type = 'failed_attempt') AS failed_attempts",
        )

    def write_batch(batch_store: TableStore, batch_df: DataFrame) -> None:
        _TRACKING_TABLE.add(
            batch_store,
            _merge_states(
                build_states(append_new_rows(batch_df, batch_store, "tracked_events"))
            ),
        )

    store.create_like(_TRACKING_TABLE.name, build_states(events))
    return start(
        _TRACKING_TABLE.name,
        events.drop("employee_id", "notes"),
        store,
        write_batch,
        trigger_interval,
    )


def read_shipment_states(store: TableStore) -> DataFrame:
    """Return each shipment's last event, last known location and counts, as of the last batch."""
    return _TRACKING_TABLE.read(store).selectExpr(
        "shipment_id",
        "last_event.event_type AS last_event_type",
        "last_event.occurred_at AS last_event_at",
        "last_sighting.location AS last_location",
        "first_event_at",
        "events",
        "failed_attempts",
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    measures = ("total_events", "deliveries_completed", "failed_attempts")
    return counts.groupBy("event_date", "role").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


# The table has only a few rows per day, so each batch rewrites it in full.
_WORKLOAD_TABLE = MergeOnReadTable("daily_workload", _merge_counts, max_parts=1)


def start_workload(
    events: DataFrame,
    employees: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the event counts returned by `daily_workload`."""
    roles = employees.select("employee_id", "role")

    def build_counts(df: DataFrame) -> DataFrame:
        return join_skewed(df, roles, "employee_id", "inner").selectExpr(
            "date(occurred_at) AS event_date",
            "role",
            "1L AS total_events",
            "bigint(event_type = 'delivered') AS deliveries_completed",
            "bigint(event_type = 'failed_attempt') AS failed_attempts",
        )

    def write_batch(batch_store: TableStore, batch_df: DataFrame) -> None:
        _WORKLOAD_TABLE.add(
            batch_store,
            _merge_counts(
                build_counts(append_new_rows(batch_df, batch_store, "counted_events"))
            ),
        )

    store.create_like(_WORKLOAD_TABLE.name, build_counts(events))
    projected_df = events.select("event_id", "employee_id", "event_type", "occurred_at")
    return start(
        _WORKLOAD_TABLE.name,
        projected_df.filter("employee_id IS NOT NULL"),
        store,
        write_batch,
        trigger_interval,
    )


def daily_workload(store: TableStore) -> DataFrame:
    """Return event counts for known employees by day and role, as of the last batch."""
    return _WORKLOAD_TABLE.read(store)
