"""Streaming jobs that process all available data at `source` and return their output table.

Results and checkpoints are kept in the store at `target`, so a later run resumes from them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightmart.model.business import DEFAULT_AS_OF
from freightmart.model.dimensional import FACT_SHIPMENTS
from freightmart.model.operational import (
    CHANGE_FEED,
    DELIVERY_EVENTS,
    INVOICES,
    SHIPMENTS,
)
from freightmart.plans.audit import get_unresolved_rejects
from freightmart.plans.build import load_missing_rows
from freightmart.sources.tables import open_tables, open_target
from freightmart.streaming import events, journeys, warehouse
from freightmart.streaming.feeds import read_table_stream
from freightmart.warehouse.history import get_client_versions
from freightmart.warehouse.virtual import VirtualStarSchema


def stream_event_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest the event feed, dropping duplicates and quarantining invalid events."""
    tables = open_tables(spark, source)
    store = open_target(spark, target)
    events.start_ingest(
        read_table_stream(tables, DELIVERY_EVENTS, store), tables, store
    ).awaitTermination()
    return events.read_ingested_events(store.reopen()).drop("location", "notes")


def stream_shipment_tracking(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain each shipment's current state and last known location as events arrive."""
    tables = open_tables(spark, source)
    store = open_target(spark, target)
    events.start_tracking(
        read_table_stream(tables, DELIVERY_EVENTS, store), store
    ).awaitTermination()
    return events.read_shipment_states(store.reopen())


def stream_daily_workload(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain daily counts of events, deliveries and failed attempts per role as events arrive."""
    tables = open_tables(spark, source)
    store = open_target(spark, target)
    stream_df = read_table_stream(tables, DELIVERY_EVENTS, store)
    events.start_workload(stream_df, tables["employees"], store).awaitTermination()
    return events.daily_workload(store.reopen())


def stream_pickup_to_delivery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Match deliveries with their pickups as events arrive, to measure transit time."""
    tables = open_tables(spark, source)
    store = open_target(spark, target)
    journeys.start_journeys(
        read_table_stream(tables, DELIVERY_EVENTS, store), store
    ).awaitTermination()
    return store.reopen()[journeys.JOURNEYS_TABLE]


def stream_monthly_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain revenue and overdue amounts per month and currency as invoices arrive."""
    tables = open_tables(spark, source)
    store = open_target(spark, target)
    warehouse.start_revenue(
        read_table_stream(tables, INVOICES, store), store
    ).awaitTermination()
    return store.reopen()[warehouse.REVENUE_TABLE]


def stream_client_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 client history from the change feed, handling late-arriving changes."""
    tables = open_tables(spark, source)
    store = open_target(spark, target)
    initial_versions = get_client_versions(VirtualStarSchema(tables, DEFAULT_AS_OF))
    stream_df = read_table_stream(tables, CHANGE_FEED, store)
    warehouse.start_client_history(
        stream_df, initial_versions, store
    ).awaitTermination()
    return warehouse.live_client_history(store.reopen())


def stream_fact_shipments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load incoming shipments into the fact table; return each with its measures or reject code."""
    tables = open_tables(spark, source)
    store = open_target(spark, target)
    load_missing_rows(tables, store, as_of, {fk.parent for fk in FACT_SHIPMENTS.links})
    stream_df = read_table_stream(tables, SHIPMENTS, store)
    warehouse.start_shipment_facts(
        stream_df, tables["shipment_items"], store
    ).awaitTermination()

    store = store.reopen()
    loaded_df = store[FACT_SHIPMENTS.name].select(
        "shipment_id",
        "shipment_fact_id",
        "status_key",
        "scheduled_date_key",
        "item_count",
        "declared_value_total",
        "days_in_transit",
    )
    rejected_df = get_unresolved_rejects(store, FACT_SHIPMENTS).selectExpr(
        "try_cast(source_id AS bigint) AS shipment_id", "error_code"
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)
