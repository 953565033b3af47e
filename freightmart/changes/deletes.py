"""Bulk deletes that enforce each foreign key's ON DELETE action: RESTRICT, CASCADE or SET NULL."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.changes.feed import record_rejections, requested
from freightmart.concurrency import map_concurrently
from freightmart.functions.dates import timestamp_literal
from freightmart.model.operational import OPERATIONAL_TABLES
from freightmart.model.table import Field, OnDelete, Table, group_by_dependency_level
from freightmart.operators.joins import add_exists_flag, join_skewed, union_all
from freightmart.sources.parquet import Part
from freightmart.sources.scratch import materialize, write_scratch
from freightmart.sources.store import FILE_COLUMN, TableStore
from freightmart.sources.tables import Tables

# Maps each table name to a single-column DataFrame of the distinct ids to delete.
DeleteIdsByTable = Mapping[str, DataFrame]

# Tables that accept delete requests from the change feed. Invoices are retained for accounting.
DELETABLE_TABLES = (
    "client_accounts",
    "warehouses",
    "employees",
    "vehicles",
    "routes",
    "shipments",
    "shipment_items",
)

_RESTRICT_FOREIGN_KEYS = [
    (table, fk)
    for table in OPERATIONAL_TABLES.values()
    for fk in table.links
    if fk.on_delete is OnDelete.RESTRICT
]
_BLOCKING_TABLES = list(
    dict.fromkeys(table.name for table, _ in _RESTRICT_FOREIGN_KEYS)
)
_NULLIFIED_REFS_TYPE = "array<struct<column_name string, old_id bigint>>"


class DeleteResult(NamedTuple):
    """The rows that a delete removed and the foreign keys that it set to null."""

    removed: DataFrame
    cleared: DataFrame


def get_delete_requests(tables: Tables, table_names: Iterable[str]) -> DataFrame:
    """Return the feed's delete requests for the given tables, with `table_name` and `row_id`.

    A change that targets several tables yields one request per table, each with its own
    `change_kind`.
    """
    id_columns = {name: OPERATIONAL_TABLES[name].id_column for name in table_names}
    stack_args = ", ".join(f"'{name}', {column}" for name, column in id_columns.items())
    return (
        requested(tables, "delete", *id_columns.values())
        .selectExpr(
            "change_id",
            "feed",
            f"stack({len(id_columns)}, {stack_args}) AS (table_name, row_id)",
        )
        .filter("row_id IS NOT NULL")
        .withColumn("change_kind", F.expr("'delete from ' || table_name"))
    )


def group_ids_by_table(
    requests: DataFrame, table_names: Iterable[str]
) -> DeleteIdsByTable:
    return {
        name: requests.filter(F.col("table_name") == name).select("row_id").distinct()
        for name in table_names
    }


def find_blocking_references(tables: Tables, requests: DeleteIdsByTable) -> DataFrame:
    """For each requested row that exists, count the rows that block its deletion, by table.

    Each request is evaluated independently against the current state of the tables.
    """

    def find_matches(name: str, scanned_table: str, column: str) -> DataFrame:
        """Match `scanned_table` to the requested ids of `name`, finding target or blocking rows."""
        ids = tables[scanned_table].select(F.col(column).alias("row_id"))
        return join_skewed(
            ids, requests[name].toDF("row_id"), "row_id", "left_semi"
        ).selectExpr(
            f"'{name}' AS table_name",
            "row_id",
            f"nullif('{scanned_table}', '{name}') AS blocker",
        )

    matches = [
        find_matches(name, name, OPERATIONAL_TABLES[name].id_column)
        for name in requests
    ]
    matches += [
        find_matches(fk.parent, table.name, fk.name)
        for table, fk in _RESTRICT_FOREIGN_KEYS
        if fk.parent in requests
    ]
    return (
        union_all(matches)
        .groupBy("table_name", "row_id")
        .agg(
            *(
                F.expr(f"count_if(blocker = '{t}') AS blocking_{t}")
                for t in _BLOCKING_TABLES
            ),
            F.expr("count(blocker) = 0 AS allowed"),
            F.expr("bool_or(blocker IS NULL) AS is_stored"),
        )
        .filter("is_stored")
        .drop("is_stored")
    )


def apply_delete_requests(
    store: TableStore, requests: DataFrame, table_names: Sequence[str], clock: datetime
) -> DeleteResult:
    """Apply the output of `get_delete_requests` with the same semantics as `delete_rows`.

    Requests for blocked or unknown rows are recorded in `refused_changes`.
    """
    validated = materialize(
        find_blocking_references(store, group_ids_by_table(requests, table_names))
    )
    reason_clauses = " ".join(
        f"WHEN blocking_{t} > 0 THEN 'blocked: {t}'" for t in _BLOCKING_TABLES
    )
    rejected = (
        join_skewed(requests, validated, ["table_name", "row_id"])
        .filter("allowed IS NOT TRUE")
        .withColumn("refusal", F.expr(f"CASE {reason_clauses} ELSE 'unknown: row' END"))
    )
    with store.publishing():
        record_rejections(store, rejected)
        return _execute_deletes(
            store, group_ids_by_table(validated.filter("allowed"), table_names), clock
        )


def delete_rows(
    store: TableStore, requests: DeleteIdsByTable, clock: datetime
) -> DeleteResult:
    """Delete the requested rows that are not blocked, and publish all changed tables together.

    Unknown ids are ignored, even if orphaned rows reference them. Setting a foreign key to null
    counts as an update: it increments the row's version and sets `updated_at` to `clock`.
    """
    allowed = materialize(find_blocking_references(store, requests).filter("allowed"))
    with store.publishing():
        return _execute_deletes(store, group_ids_by_table(allowed, requests), clock)


def _execute_deletes(
    store: TableStore, allowed_ids: DeleteIdsByTable, clock: datetime
) -> DeleteResult:
    """Scan each table's keys for affected rows, parents first, and rewrite only their files."""
    affected_parts: dict[str, Part] = {}

    def rewrite_table(table: Table) -> None:
        deleted_parent_ids = {
            fk: affected_parts[fk.parent].read().filter("removed").select("row_id")
            for fk in table.links
            if fk.on_delete is not OnDelete.RESTRICT and fk.parent in affected_parts
        }
        if not deleted_parent_ids and table.name not in allowed_ids:
            return

        def add_delete_flags(df: DataFrame) -> DataFrame:
            return _with_delete_flags(
                df, table, allowed_ids.get(table.name), deleted_parent_ids, clock
            )

        def drop_deleted_rows(df: DataFrame) -> DataFrame:
            return add_delete_flags(df).filter("NOT removed").select(*table.columns)

        affected = add_delete_flags(store.located(table.name)).filter(
            "removed OR size(cleared) > 0"
        )
        version_expr = "version" if table.is_versioned else "int(NULL)"
        outcome_columns = (
            f"{version_expr} AS new_version",
            "requested",
            "removed",
            "cleared",
            FILE_COLUMN,
        )
        affected_parts[table.name] = write_scratch(
            affected.selectExpr(f"{table.id_column} AS row_id", *outcome_columns)
        )
        if affected_parts[table.name].rows:
            # Record the id high-water mark before deleting, so that deleted ids are never reused.
            store.last_id(table.name)
            store.rewrite(
                table.name,
                affected_parts[table.name].read(),
                drop_deleted_rows,
                table.id_column,
            )

    for level in group_by_dependency_level(OPERATIONAL_TABLES.values()):
        map_concurrently(store.spark, rewrite_table, level)
    outcomes = union_all(
        _summarize_affected_rows(OPERATIONAL_TABLES[name], part)
        for name, part in affected_parts.items()
    )
    return DeleteResult(
        removed=outcomes.filter("removed").select("table_name", "row_id", "requested"),
        cleared=outcomes.filter("NOT removed").selectExpr(
            "table_name", "row_id", "inline(cleared)", "new_version"
        ),
    )


def _with_delete_flags(
    df: DataFrame,
    table: Table,
    requested_ids: DataFrame | None,
    deleted_parent_ids: Mapping[Field, DataFrame],
    clock: datetime,
) -> DataFrame:
    """Add `requested` and `removed` flags, and apply SET NULL, listing those keys in `cleared`."""
    columns = df.columns
    if requested_ids is None:
        df = df.withColumn("requested", F.lit(False))
    else:
        df = add_exists_flag(df, table.id_column, requested_ids, "requested")
    for fk, parent_ids in deleted_parent_ids.items():
        df = add_exists_flag(df, fk.name, parent_ids, f"{fk.name}_gone")

    cascade_flags = [
        f"{fk.name}_gone"
        for fk in deleted_parent_ids
        if fk.on_delete is OnDelete.CASCADE
    ]
    set_null_columns = [
        fk.name for fk in deleted_parent_ids if fk.on_delete is OnDelete.SET_NULL
    ]
    nullified_refs_sql = ", ".join(
        f"IF({name}_gone, struct('{name}' AS column_name, {name} AS old_id), NULL)"
        for name in set_null_columns
    )
    df = df.selectExpr(
        *(
            (
                f"IF({name}_gone, NULL, {name}) AS {name}"
                if name in set_null_columns
                else name
            )
            for name in columns
        ),
        "requested IS TRUE AS requested",
        f"({' OR '.join(['requested', *cascade_flags])}) IS TRUE AS removed",
        f"CAST(array_compact(array({nullified_refs_sql})) AS {_NULLIFIED_REFS_TYPE}) AS cleared",
    )
    if not table.is_versioned:
        return df
    update_count = F.size("cleared")
    updated_at = F.when(update_count > 0, timestamp_literal(clock)).otherwise(
        F.col("updated_at")
    )
    return df.withColumns(
        {"updated_at": updated_at, "version": F.col("version") + update_count}
    )


def _summarize_affected_rows(table: Table, affected_part: Part) -> DataFrame:
    df = (
        affected_part.read()
        .drop(FILE_COLUMN)
        .withColumn("table_name", F.lit(table.name))
    )
    return df.distinct() if table.has_copies else df
