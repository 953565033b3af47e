"""Jobs that apply the change feeds at `source` to a copy of its tables in the `target` store.

Later runs on the same target are incremental: they start from its tables and apply only new
changes. Rejected changes are appended, with a reason, to its `refused_changes` table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.changes import deletes, updates
from freightmart.changes.feed import requested, register_new_changes
from freightmart.changes.inserts import insert_rows
from freightmart.concurrency import map_concurrently
from freightmart.model.business import CLIENT_DETAIL_COLUMNS, DEFAULT_CLOCK
from freightmart.model.operational import (
    CHANGE_FEED,
    CLIENT_ACCOUNTS,
    EDIT_FEED,
    EDIT_TARGETS,
    INVOICES,
    SHIPMENTS,
)
from freightmart.operations.billing import derive_invoices
from freightmart.operators.joins import union_all
from freightmart.sources.tables import open_tables, open_working_copy


def insert_new_clients(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Insert new client signups with sequential ids and the declared defaults."""
    tables = open_tables(spark, source)
    store = open_working_copy(tables, target)
    signups = register_new_changes(
        store, requested(tables, "client_signup", *CLIENT_DETAIL_COLUMNS)
    )
    return insert_rows(store, CLIENT_ACCOUNTS, signups, clock)


def insert_derived_invoices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Create an invoice for every unbilled shipment, and insert the invoices with sequential ids.

    A rejected invoice is recorded under the `billing` feed, with its shipment id as `change_id`.
    """
    store = open_working_copy(open_tables(spark, source), target)
    billed = store[INVOICES.name].select("shipment_id").distinct()
    unbilled = store[SHIPMENTS.name].join(billed, "shipment_id", "left_anti")
    candidates = derive_invoices(
        unbilled, store["shipment_items"], clock.date()
    ).selectExpr("*", "shipment_id AS change_id", "'billing' AS feed")
    return insert_rows(store, INVOICES, candidates, clock).drop("change_id")


def apply_client_updates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply client updates from both feeds, rejecting any that use another client's email."""
    tables = open_tables(spark, source)
    store = open_working_copy(tables, target)
    changes = union_all(
        requested(
            tables, "client_update", "client_id", *CLIENT_DETAIL_COLUMNS, feed=feed.name
        )
        for feed in (CHANGE_FEED, EDIT_FEED)
    )
    results = updates.update_rows(
        store,
        CLIENT_ACCOUNTS,
        register_new_changes(store, changes),
        CLIENT_DETAIL_COLUMNS,
    )
    output_columns = ("client_id", *CLIENT_DETAIL_COLUMNS, "updated_at", "version")
    return updates.with_change_counts(
        store[CLIENT_ACCOUNTS.name].select(*output_columns), "client_id", results
    )


def apply_table_updates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply back-office edits to warehouses, employees, vehicles, routes, shipments and stock."""
    tables = open_tables(spark, source)
    store = open_working_copy(tables, target)

    def apply_edits(kind: str) -> DataFrame:
        table, columns = EDIT_TARGETS[kind]
        key = table.id_column
        edits = register_new_changes(
            store, requested(tables, kind, key, *columns, feed=EDIT_FEED.name)
        )
        results = updates.update_rows(store, table, edits, columns)
        rows = store[table.name].select(key, *columns, "updated_at", "version")
        rows_with_counts = updates.with_change_counts(
            rows, key, results
        ).withColumnRenamed(key, "row_id")
        return rows_with_counts.withColumn("table_name", F.lit(table.name))

    with store.publishing():
        updated_tables = map_concurrently(spark, apply_edits, EDIT_TARGETS)
    value_columns = dict.fromkeys(
        column for _, columns in EDIT_TARGETS.values() for column in columns
    )
    return union_all(updated_tables, fill_missing=True).select(
        "table_name",
        "row_id",
        *value_columns,
        "updated_at",
        "version",
        "applied",
        "refused"
    )


def apply_shipment_updates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply shipment status updates, incrementing the row's version with each update."""
    tables = open_tables(spark, source)
    store = open_working_copy(tables, target)
    columns = ("status", "delivered_at")
    changes = register_new_changes(
        store, requested(tables, "shipment_update", "shipment_id", *columns)
    )
    updates.update_rows(store, SHIPMENTS, changes, columns)
    return store[SHIPMENTS.name].select(
        "shipment_id", *columns, "updated_at", "version"
    )


def apply_invoice_updates_locked(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply concurrent invoice edits with optimistic locking, rejecting stale edits."""
    tables = open_tables(spark, source)
    store = open_working_copy(tables, target)
    columns = ("status", "paid_at")
    edits = requested(tables, "invoice_update", "invoice_id", "base_version", *columns)
    results = updates.update_rows(
        store, INVOICES, register_new_changes(store, edits), columns, locked=True
    )
    invoices = store[INVOICES.name].select(
        "invoice_id", *columns, "updated_at", "version"
    )
    return updates.with_change_counts(invoices, "invoice_id", results)


def mark_overdue_invoices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Mark unpaid invoices as overdue if they were due before the date of `clock`."""
    store = open_working_copy(open_tables(spark, source), target)
    past_due = (F.col("status") == "unpaid") & (F.col("due_at") < clock.date())
    invoices = updates.update_where(
        store, INVOICES, past_due, {"status": F.lit("overdue")}, clock
    )
    return invoices.select("invoice_id", "status", "updated_at", "version", "changed")


def delete_restrict(spark: SparkSession, source: str) -> DataFrame:
    """Report which client and shipment deletes are allowed, with counts of blocking references."""
    tables = open_tables(spark, source)
    table_names = ["client_accounts", "shipments"]
    requests = deletes.get_delete_requests(tables, table_names)
    return deletes.find_blocking_references(
        tables, deletes.group_ids_by_table(requests, table_names)
    )


def delete_cascade(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Cascade-delete the requested shipments, items and warehouses; return the deleted rows."""
    table_names = ["shipments", "shipment_items", "warehouses"]
    return _run_deletes(spark, source, target, clock, table_names).removed


def delete_set_null(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Delete employees, vehicles, routes and warehouses; return the foreign keys set to null.

    Deleting a warehouse cascades to its stock.
    """
    table_names = ["employees", "vehicles", "routes", "warehouses"]
    return _run_deletes(spark, source, target, clock, table_names).cleared


def apply_deletes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Apply all delete requests in one batch, enforcing foreign keys; return the deleted rows."""
    return _run_deletes(
        spark, source, target, clock, list(deletes.DELETABLE_TABLES)
    ).removed


def _run_deletes(
    spark: SparkSession,
    source: str,
    target: str | None,
    clock: datetime,
    table_names: list[str],
) -> deletes.DeleteResult:
    tables = open_tables(spark, source)
    store = open_working_copy(tables, target)
    requests = register_new_changes(
        store, deletes.get_delete_requests(tables, table_names)
    )
    return deletes.apply_delete_requests(store, requests, table_names, clock)
