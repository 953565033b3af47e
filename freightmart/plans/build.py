"""Load the warehouse from the operational tables."""

import logging
from collections.abc import Callable, Collection, Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.concurrency import map_concurrently
from freightmart.model.dimensional import (
    DERIVED_TABLES,
    DIM_GEOGRAPHY,
    LOOKUP_TABLES,
    MIGRATION_ERRORS,
    with_dependencies,
)
from freightmart.operators.id_sets import build_id_bitmap, exclude_ids
from freightmart.operators.joins import anti_join
from freightmart.sources.store import TableStore
from freightmart.sources.tables import Tables
from freightmart.warehouse import dimensions, facts, writer
from freightmart.warehouse.lookups import seed_missing_lookups
from freightmart.warehouse.rejects import Candidates
from freightmart.warehouse.star import StoredStarSchema
from freightmart.warehouse.writer import LoadCounts

# Tables within a stage depend only on earlier stages, so they are loaded concurrently.
_LOAD_STAGES = (
    ("dim_geography", "dim_vehicle", "dim_employee"),
    ("dim_client", "dim_warehouse", "dim_route"),
    ("fact_shipments",),
    ("fact_invoices", "bridge_shipment_employees"),
)
_LAST_BUILD = "last_build"


class EmptyLookupError(RuntimeError):
    """Raised when a warehouse load starts before the required static lookups are seeded."""


def log_progress(name: str, counts: LoadCounts) -> None:
    logging.getLogger(__name__).info("%s: %d rows inserted, %d rejected", name, *counts)


def load_warehouse(
    source: Tables,
    warehouse: TableStore,
    as_of: date,
    *,
    full_reload: bool = True,
    tables: Iterable[str] = tuple(DERIVED_TABLES),
    version_clients: bool = True,
    run_id: str | None = None,
    on_written: Callable[[str, LoadCounts], None] = log_progress,
) -> dict[str, LoadCounts]:
    """Load the derived tables, log rejected rows and publish the result atomically.

    A full reload overwrites the tables and regenerates their surrogate keys. An incremental load
    inserts rows with a new natural key, plus an SCD Type 2 version effective `as_of` for each
    changed client. It can be limited to `tables` and their dependencies. If `version_clients` is
    False, only new clients are inserted and existing client history is left unchanged.

    Progress is checkpointed after each stage. Calling again with an interrupted run's `run_id`
    and the same input resumes it, skipping tables already written. `on_written` is called for
    each newly written table. Rerunning the last completed run is a no-op.
    """
    required_tables = with_dependencies(*tables)
    if full_reload and not required_tables >= set(DERIVED_TABLES):
        raise ValueError(
            "A full reload renumbers all keys, so it cannot be limited to some tables."
        )
    star = StoredStarSchema(warehouse)
    if (
        empty_lookups := required_tables.intersection(LOOKUP_TABLES)
        - star.lookups.filled_tables()
    ):
        raise EmptyLookupError(
            f"Seed the static lookups first; empty: {', '.join(sorted(empty_lookups))}"
        )

    run_id = run_id or str(uuid4())
    warehouse.resume_draft(run_id)
    if warehouse.properties.get(_LAST_BUILD, {}).get("run_id") != run_id:
        init_table = warehouse.reset if full_reload else warehouse.create
        for name in required_tables.intersection(DERIVED_TABLES):
            init_table(name, DERIVED_TABLES[name].schema)
        warehouse.properties[_LAST_BUILD] = {
            "run_id": run_id,
            "as_of": str(as_of),
            "counts": {},
        }
    counts = warehouse.properties[_LAST_BUILD]["counts"]

    def load_table(name: str) -> None:
        unloaded_sources = (
            _get_unloaded_sources(name, source, star) if warehouse.paths(name) else None
        )
        candidates = build_candidates(name, unloaded_sources or source, star, as_of)
        if unloaded_sources:
            counts[name] = writer.insert(warehouse, DERIVED_TABLES[name], candidates)
        elif name == "dim_client" and version_clients:
            counts[name] = writer.merge_clients(warehouse, candidates, as_of)
        else:
            counts[name] = writer.insert_missing(
                warehouse, DERIVED_TABLES[name], candidates
            )

    with warehouse.publishing():
        for stage in _LOAD_STAGES:
            if pending_tables := [
                name for name in stage if name in required_tables and name not in counts
            ]:
                map_concurrently(warehouse.spark, load_table, pending_tables)
                warehouse.save_draft(run_id)
            for name in pending_tables:
                on_written(name, counts[name])
        writer.log_rejects(warehouse, run_id)
    return {
        name: LoadCounts(*counts[name]) for name in DERIVED_TABLES if name in counts
    }


def load_missing_rows(
    source: Tables, warehouse: TableStore, as_of: date, tables: Collection[str]
) -> None:
    """Insert missing rows into `tables` and their dependencies without updating existing rows."""
    seed_missing_lookups(
        warehouse, with_dependencies(*tables).intersection(LOOKUP_TABLES)
    )
    load_warehouse(
        source,
        warehouse,
        as_of,
        full_reload=False,
        tables=tables,
        version_clients=False,
    )


def get_last_build_rejects(warehouse: TableStore) -> DataFrame:
    """Return the reject log entries from the most recent full or incremental load."""
    run_id = warehouse.properties[_LAST_BUILD]["run_id"]
    return warehouse[MIGRATION_ERRORS.name].filter(F.col("run_id") == run_id)


def merge_client_snapshot(
    warehouse: TableStore, snapshot_df: DataFrame, effective_date: date
) -> LoadCounts:
    """Merge a snapshot with one row per client into the client dimension (SCD Type 2).

    New locations are inserted into the geography dimension first. Clients missing from the
    snapshot are left unchanged.
    """
    with warehouse.publishing():
        locations = Candidates(dimensions.get_distinct_locations(snapshot_df))
        writer.insert_missing(warehouse, DIM_GEOGRAPHY, locations)
        geography_df = warehouse[DIM_GEOGRAPHY.name]
        versions = dimensions.build_initial_client_versions(
            snapshot_df, geography_df, since=F.lit(effective_date)
        )
        counts = writer.merge_clients(warehouse, versions, effective_date)
        writer.log_rejects(warehouse, str(uuid4()))
    return counts


def build_candidates(
    name: str, source: Tables, star: StoredStarSchema, as_of: date
) -> Candidates:
    """Build the candidate rows for the derived table `name` from `source`."""
    match name:
        case "dim_geography":
            return Candidates(dimensions.places(source))
        case "dim_client":
            clients_df = source["client_accounts"]
            valid_from = F.to_date("created_at")
            return dimensions.build_initial_client_versions(
                clients_df, star["dim_geography"], valid_from
            )
        case "dim_warehouse":
            return dimensions.build_warehouse_rows(
                source["warehouses"], star["dim_geography"]
            )
        case "dim_vehicle":
            return dimensions.build_vehicle_rows(source["vehicles"], star.lookups)
        case "dim_employee":
            return dimensions.build_employee_rows(source["employees"], star.lookups)
        case "dim_route":
            return dimensions.build_route_rows(source["routes"], star["dim_geography"])
        case "fact_shipments":
            item_totals_df = facts.compute_item_totals(source["shipment_items"])
            return facts.build_shipment_facts(source["shipments"], item_totals_df, star)
        case "fact_invoices":
            return facts.build_invoice_facts(source["invoices"], star, as_of)
        case "bridge_shipment_employees":
            return facts.build_bridge_rows(
                source["delivery_events"], source["employees"], star
            )
    raise KeyError(name)


def _get_unloaded_sources(
    name: str, source: Tables, star: StoredStarSchema
) -> Tables | None:
    """Return the source rows not yet loaded into a fact or bridge table, or None for a dimension.

    Loaded rows are filtered out before any aggregation or join. Previously rejected rows are kept
    and retried.
    """
    match name:
        case "fact_shipments":
            loaded_ids_df = build_id_bitmap(star[name], "shipment_id")
            return {
                table: exclude_ids(source[table], "shipment_id", loaded_ids_df)
                for table in ("shipments", "shipment_items")
            }
        case "fact_invoices":
            loaded_ids_df = build_id_bitmap(star[name], "invoice_id")
            return {
                "invoices": exclude_ids(source["invoices"], "invoice_id", loaded_ids_df)
            }
        case "bridge_shipment_employees":
            events_df = anti_join(
                source["delivery_events"], facts.get_bridge_pairs(star)
            )
            return {"delivery_events": events_df, "employees": source["employees"]}
    return None
