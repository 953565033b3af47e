"""Streaming queries that maintain the warehouse's facts, revenue totals and client history."""

from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightmart.functions.arithmetic import total
from freightmart.model.business import CLIENT_DETAIL_COLUMNS
from freightmart.model.dimensional import FACT_SHIPMENTS, MIGRATION_ERRORS
from freightmart.operators.joins import semi_join_batch, build_id_range_filter
from freightmart.session import overridden
from freightmart.sources.store import TableStore
from freightmart.streaming.sinks import MergeOnReadTable, start
from freightmart.warehouse import facts, history, writer
from freightmart.warehouse.lookups import Lookups
from freightmart.warehouse.rejects import Candidates
from freightmart.warehouse.star import StoredStarSchema

REVENUE_TABLE = "monthly_revenue"
_REVENUE_STATE_PARTITIONS = 4
_CLIENT_UPDATES_TABLE = "client_updates"


def start_shipment_facts(
    shipments: DataFrame,
    items: DataFrame,
    warehouse: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load incoming shipments into the fact table. The dimensions must already be loaded.

    Validation rules and measures match the batch build. Shipments already in the fact table are
    skipped. Rejects from all batches are logged under one run id until the query stops.
    """
    for table in (FACT_SHIPMENTS, MIGRATION_ERRORS):
        warehouse.create(table.name, table.schema)
    lookups = Lookups.stored(warehouse)
    run_id = str(uuid4())

    def write_batch(batch_store: TableStore, batch_df: DataFrame) -> None:
        writer.insert(
            batch_store,
            FACT_SHIPMENTS,
            build_new_shipment_facts(batch_df, items, batch_store, lookups),
        )
        writer.log_rejects(batch_store, run_id)

    return start(
        FACT_SHIPMENTS.name, shipments, warehouse, write_batch, trigger_interval
    )


def build_new_shipment_facts(
    batch_df: DataFrame, items: DataFrame, warehouse: TableStore, lookups: Lookups
) -> Candidates:
    """Build candidates for shipments not yet loaded, reading only the batch's items and facts."""
    id_range_filter = build_id_range_filter(batch_df, "shipment_id")

    def filter_to_batch(df: DataFrame) -> DataFrame:
        return semi_join_batch(batch_df, df.filter(id_range_filter), "shipment_id")

    dimensions = {
        name: warehouse[name] for name in ("dim_vehicle", "dim_route", "dim_warehouse")
    }
    dimensions["dim_client"] = semi_join_batch(
        batch_df, warehouse["dim_client"], "client_id"
    )
    item_totals = facts.compute_item_totals(filter_to_batch(items))
    candidates = facts.build_shipment_facts(
        batch_df, item_totals, StoredStarSchema(dimensions, lookups)
    )
    return candidates.without(
        filter_to_batch(warehouse[FACT_SHIPMENTS.name].select("shipment_id"))
    )


def start_revenue(
    invoices: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain invoiced and overdue amounts by issue month and currency in `monthly_revenue`."""
    is_overdue = F.col("status") == "overdue"
    totals = invoices.groupBy(
        F.trunc("issued_at", "month").alias("month_start"), "currency"
    ).agg(
        F.count("*").alias("invoices_issued"),
        total("amount").alias("total_amount"),
        F.count_if(F.col("status") == "paid").alias("paid_count"),
        F.count_if(is_overdue).alias("overdue_count"),
        total("amount", where=is_overdue).alias("overdue_amount"),
    )

    def write_batch(batch_store: TableStore, all_totals: DataFrame) -> None:
        batch_store.replace(REVENUE_TABLE, all_totals)

    store.create_like(REVENUE_TABLE, totals)
    # A query captures its config at startup. Its state is only one row per month and currency,
    # which does not justify a state store for each of the cluster's shuffle partitions.
    with overridden(
        store.spark, {"spark.sql.shuffle.partitions": str(_REVENUE_STATE_PARTITIONS)}
    ):
        return start(
            REVENUE_TABLE,
            totals,
            store,
            write_batch,
            trigger_interval,
            output_mode="complete",
        )


def _get_latest_revisions(versions: DataFrame) -> DataFrame:
    latest_revision = F.max("revision").over(Window.partitionBy("client_id"))
    return (
        versions.withColumn("newest", latest_revision)
        .filter("revision = newest")
        .drop("newest")
    )


_HISTORY_TABLE = MergeOnReadTable("live_client_history", _get_latest_revisions)


def start_client_history(
    change_feed: DataFrame,
    initial_versions: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain SCD Type 2 history of the clients in `initial_versions` for `live_client_history`.

    A late update can split, drop or renumber versions, or turn a former no-op update into a real
    change. All updates are therefore retained, and each batch replays the affected clients and
    stores their versions as a new revision. Files are sorted by client id for data skipping.
    Clients added since the last start are backfilled from their stored updates.
    """

    def write_revision(target_store: TableStore, versions: DataFrame) -> None:
        revision_df = versions.withColumn("revision", F.lit(target_store.version))
        _HISTORY_TABLE.add(target_store, revision_df.sortWithinPartitions("client_id"))

    def write_batch(batch_store: TableStore, batch_df: DataFrame) -> None:
        new_updates = batch_store.append(
            _CLIENT_UPDATES_TABLE, batch_df.sortWithinPartitions("client_id")
        ).read()
        id_range_filter = build_id_range_filter(new_updates, "client_id")
        affected_history = semi_join_batch(
            new_updates,
            batch_store[_HISTORY_TABLE.name].filter(id_range_filter),
            "client_id",
        )
        base_versions = affected_history.filter("scd_version = 1").select(
            "client_id", "valid_from", *CLIENT_DETAIL_COLUMNS
        )
        updates = semi_join_batch(
            new_updates,
            batch_store[_CLIENT_UPDATES_TABLE].filter(id_range_filter),
            "client_id",
        )
        write_revision(
            batch_store, history.replay_history(base_versions.distinct(), updates)
        )

    update_stream = history.client_updates(change_feed)
    store.create_like(_CLIENT_UPDATES_TABLE, update_stream)
    if _HISTORY_TABLE.name not in store:
        write_revision(store, initial_versions)
    else:
        new_clients = initial_versions.join(
            store[_HISTORY_TABLE.name], "client_id", "left_anti"
        )
        pending_updates = semi_join_batch(
            new_clients, store[_CLIENT_UPDATES_TABLE], "client_id"
        )
        write_revision(store, history.replay_history(new_clients, pending_updates))
    return start(
        _HISTORY_TABLE.name, update_stream, store, write_batch, trigger_interval
    )


def live_client_history(store: TableStore) -> DataFrame:
    """Return all versions of every client, as of the last batch."""
    return _HISTORY_TABLE.read(store).drop("revision")
