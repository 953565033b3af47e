"""Jobs that write a warehouse to `target` from the operational tables at `source`.

A job named after a table loads that table and the tables it references. If the warehouse already
exists, it only inserts missing rows. It returns the stored table in a human-readable form.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightmart.model.business import DEFAULT_AS_OF
from freightmart.model.dimensional import DERIVED_TABLES, qualified_name
from freightmart.model.operational import OPERATIONAL_TABLES
from freightmart.operators.joins import join_skewed
from freightmart.plans import audit
from freightmart.plans.bootstrap import bootstrap_from_records
from freightmart.plans.build import (
    load_missing_rows,
    get_last_build_rejects,
    load_warehouse,
    merge_client_snapshot,
)
from freightmart.plans.daily import run_daily_pipeline
from freightmart.plans.export import export_tables
from freightmart.plans.merge import diff_facts, merge_facts
from freightmart.plans.reconcile import (
    reconcile_by_month,
    validate_completeness,
    validate_referential_integrity,
)
from freightmart.sources.csv_files import read_records
from freightmart.sources.leftovers import find_unused_files
from freightmart.sources.literals import create_literal_df
from freightmart.sources.scratch import materialize
from freightmart.sources.store import TableStore
from freightmart.sources.tables import (
    open_tables,
    open_target,
    open_operational_store,
    resolve_target_path,
)
from freightmart.warehouse import dimensions, history, lookups
from freightmart.warehouse.star import StoredStarSchema, open_stored_warehouse


def seed_static_lookups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Seed the static lookup tables and report how many source rows each entry covers."""
    warehouse = open_target(spark, target)
    lookups.seed_lookups(warehouse)
    # The second pass reads back the published tables and only writes if an entry is missing.
    warehouse = warehouse.reopen()
    lookups.seed_lookups(warehouse)
    return lookups.compute_lookup_coverage(warehouse, open_tables(spark, source))


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    full_reload: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild or refresh the warehouse and report inserted and rejected row counts per table."""
    warehouse = open_target(spark, target)
    lookups.seed_missing_lookups(warehouse)
    tables = open_tables(spark, source)
    load_counts = load_warehouse(
        tables, warehouse, as_of, full_reload=full_reload, run_id=run_id
    )
    summary = [
        (step, qualified_name(name), *load_counts[name])
        for step, name in enumerate(load_counts, start=1)
    ]
    schema = "step int, target_table string, rows_inserted bigint, errors_logged bigint"
    return create_literal_df(spark, summary, schema)


def migration_errors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """List the rows rejected by the last build or refresh, with the details needed to fix them.

    Builds the warehouse first only if none exists at `target` (or `source`, if no target is given).
    """
    warehouse = open_stored_warehouse(spark, target or source) or _rebuild_warehouse(
        spark, source, target, as_of
    )
    return get_last_build_rejects(warehouse).drop("error_id", "run_id", "migrated_at")


def reconcile_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Reconcile source shipments and invoices against loaded and rejected rows, by month.

    Builds the warehouse first only if none exists at `target` (or `source`, if no target is given).
    """
    warehouse = open_stored_warehouse(spark, target or source) or _rebuild_warehouse(
        spark, source, target, as_of
    )
    validate_referential_integrity(warehouse)
    return reconcile_by_month(open_tables(spark, source), warehouse)


def audit_warehouse(
    spark: SparkSession, warehouse: str, tables: str | None = None
) -> DataFrame:
    """Summarize rejected rows by run and table, including how many are still unresolved.

    If the operational `tables` are given, fail when a shipment or invoice is neither loaded nor
    in the reject log.
    """
    store = TableStore(spark, warehouse)
    if tables:
        validate_completeness(open_tables(spark, tables), store)
    return audit.summarize_rejects_by_run(store)


def list_rejects(
    spark: SparkSession,
    warehouse: str,
    run: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """List a warehouse's reject log, optionally filtered by run ID or table."""
    return audit.read_reject_log(TableStore(spark, warehouse), run, table)


def list_unused_files(spark: SparkSession, store: str) -> DataFrame:
    """List the files in a store that are no longer referenced by any table, with their sizes."""
    return find_unused_files(TableStore(spark, store))


def merge_fact_changes(
    spark: SparkSession, source: str, warehouse: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Merge updates, payments, deletes and ageing into the fact tables and return the diff."""
    before = TableStore(spark, warehouse)
    after = TableStore(spark, warehouse)
    merge_facts(open_tables(spark, source), after, as_of)
    return diff_facts(before, after)


def daily_warehouse_run(
    spark: SparkSession,
    source: str,
    tables: str,
    warehouse: str,
    export: str,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Append the day's CSV files to the stored tables, refresh the warehouse and export it."""
    records = read_records(spark, source, OPERATIONAL_TABLES)
    return run_daily_pipeline(
        records, source, open_operational_store(spark, tables), warehouse, export, as_of
    )


def export_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the thirteen warehouse tables for reporting tools and return their row counts.

    If `source` has no warehouse, one is first built from its tables in the scratch directory.
    """
    warehouse = open_stored_warehouse(spark, source) or _rebuild_warehouse(
        spark, source, None, as_of
    )
    row_counts = export_tables(
        warehouse, resolve_target_path(spark, target), file_format
    )
    manifest = [
        (position, name, row_counts[name])
        for position, name in enumerate(row_counts, start=1)
    ]
    return create_literal_df(
        spark, manifest, "position int, table_name string, row_count bigint"
    )


def bootstrap_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    folder: str = "branch_north",
) -> DataFrame:
    """Build the operational tables and the warehouse from one folder of `csv_lines`."""
    records = open_tables(spark, source)["csv_lines"]
    return bootstrap_from_records(records, folder, open_target(spark, target), as_of)


def bootstrap_from_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the operational tables and the warehouse from the CSV files in `source`."""
    records = read_records(spark, source, OPERATIONAL_TABLES)
    return bootstrap_from_records(records, source, open_target(spark, target), as_of)


def scd2_merge_clients(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge each client's latest update into the dimension, keeping history (SCD Type 2)."""
    warehouse = open_target(spark, target)
    if "dim_client" not in warehouse:
        warehouse = _load_missing(spark, source, warehouse.root, as_of, "dim_client")
    updates = history.client_updates(open_tables(spark, source)["change_feed"])
    merge_client_snapshot(
        warehouse, materialize(history.get_latest_snapshot(updates)), as_of
    )
    return history.get_client_versions(StoredStarSchema(warehouse))


def dim_date(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the date dimension and report the shipment count for each date."""
    warehouse = open_target(spark, target)
    lookups.seed_lookups(warehouse, ["dim_date"])
    return lookups.compute_calendar_coverage(
        warehouse, open_tables(spark, source)["shipments"]
    )


def dim_geography(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the geography dimension from clients, warehouses and route origins and destinations."""
    return _load_missing(spark, source, target, as_of, "dim_geography")["dim_geography"]


def uppercase_cities(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the geography dimension with city names in uppercase.

    Reads the warehouse at `source`, or builds a temporary one if none exists.
    """
    table_name = "dim_geography"
    warehouse = open_stored_warehouse(spark, source) or _load_missing(
        spark, source, None, as_of, table_name
    )
    return dimensions.with_uppercase_cities(warehouse[table_name])


def dim_client(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the client dimension, rejecting clients with an unknown location."""
    star = StoredStarSchema(_load_missing(spark, source, target, as_of, "dim_client"))
    columns = _insert_columns_after(
        "dim_client", after="geography_key", extra=["city", "country"]
    )
    return star.with_place(star["dim_client"]).select(*columns)


def dim_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the warehouse (storage site) dimension, resolving each site's geography key."""
    star = StoredStarSchema(
        _load_missing(spark, source, target, as_of, "dim_warehouse")
    )
    columns = _insert_columns_after(
        "dim_warehouse", after="geography_key", extra=["city", "country"]
    )
    return star.with_place(star["dim_warehouse"]).select(*columns)


def dim_vehicle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the vehicle dimension, rejecting vehicles of unknown type."""
    return _load_missing(spark, source, target, as_of, "dim_vehicle")["dim_vehicle"]


def dim_employee(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the employee dimension, rejecting unknown roles and names that are too long."""
    return _load_missing(spark, source, target, as_of, "dim_employee")["dim_employee"]


def dim_route(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the route dimension, resolving the origin and destination geography keys."""
    star = StoredStarSchema(_load_missing(spark, source, target, as_of, "dim_route"))
    columns = _insert_columns_after(
        "dim_route", after="dest_geography_key", extra=["origin_city", "dest_city"]
    )
    return star.with_place(
        star.with_place(star["dim_route"], "origin_"), "dest_"
    ).select(*columns)


def fact_shipments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the shipment fact table, rejecting shipments with unresolved foreign keys."""
    star = StoredStarSchema(
        _load_missing(spark, source, target, as_of, "fact_shipments")
    )
    columns = _insert_columns_after(
        "fact_shipments", after="client_key", extra=["client_id"]
    )
    return star.with_client_id(star["fact_shipments"]).select(*columns)


def fact_invoices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the invoice fact table, rejecting invoices with unresolved foreign keys."""
    star = StoredStarSchema(
        _load_missing(spark, source, target, as_of, "fact_invoices")
    )
    columns = _insert_columns_after(
        "fact_invoices", after="client_key", extra=["client_id"]
    )
    return star.with_client_id(star["fact_invoices"]).select(*columns)


def bridge_shipment_employees(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the shipment-employee bridge table, with the events logged by each employee."""
    table_name = "bridge_shipment_employees"
    warehouse = _load_missing(spark, source, target, as_of, table_name)
    shipments = warehouse["fact_shipments"].select("shipment_fact_id", "shipment_id")
    columns = _insert_columns_after(
        table_name, after="shipment_fact_id", extra=["shipment_id"]
    )
    return join_skewed(warehouse[table_name], shipments, "shipment_fact_id").select(
        *columns
    )


def _rebuild_warehouse(
    spark: SparkSession, source: str, target: str | None, as_of: date
) -> TableStore:
    """Run a full reload and return the warehouse at `target`."""
    target = resolve_target_path(spark, target)
    build_warehouse(spark, source, target, as_of)
    return TableStore(spark, target)


def _load_missing(
    spark: SparkSession, source: str, target: str | None, as_of: date, *table_names: str
) -> TableStore:
    """Load missing rows into the given tables and their dependencies, and return the warehouse."""
    warehouse = open_target(spark, target)
    load_missing_rows(open_tables(spark, source), warehouse, as_of, table_names)
    return warehouse


def _insert_columns_after(table: str, after: str, extra: list[str]) -> list[str]:
    columns = DERIVED_TABLES[table].columns
    insert_index = columns.index(after) + 1
    return columns[:insert_index] + extra + columns[insert_index:]
