"""Load CSV records into the operational tables, atomically per table."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.concurrency import map_concurrently, run_concurrently
from freightmart.ingest.staging import Staging
from freightmart.model.operational import OPERATIONAL_TABLES
from freightmart.model.table import Table, group_by_dependency_level
from freightmart.operators.joins import union_all
from freightmart.sources.parquet import Part
from freightmart.sources.store import TableStore

OK = "OK"
_ERROR_MESSAGES = {
    "format": "a line is malformed or a value does not fit its type",
    "missing": "a required value is missing",
    "domain": "a value is not allowed",
    "duplicate": "a key is not unique",
    "reference": "a reference has no parent row",
}


class TableLoadResult(NamedTuple):
    """Result of loading one table. `rows_loaded` includes existing rows, but is 0 on failure."""

    folder: str
    table_name: str
    loaded: bool
    rows_loaded: int
    rows_added: int
    max_id: int | None
    status: str


TABLE_LOAD_SCHEMA = (
    "folder string, table_name string, loaded boolean, rows_loaded bigint, rows_added bigint, "
    "max_id bigint, status string"
)


def load_tables_atomically(
    records: DataFrame,
    stores: Mapping[str, TableStore],
    path: str,
    stored: TableStore | None,
) -> list[TableLoadResult]:
    """Load each folder in `stores` into its store, parent tables first, and publish the store.

    To append, pass the existing tables shared by all the stores as `stored`. If it is None, all ten
    tables are truncated first. A table fails if its file is missing or any line violates a rule.
    A failed table receives no rows, which can cascade to its child tables, but the remaining
    tables are still attempted.

    Rows are written only once, under `path`, and are added to a table after it passes validation.
    """
    if not stores:
        return []
    spark = records.sparkSession
    staging, received_tables, table_stats = run_concurrently(
        spark,
        lambda: Staging(records, list(stores), stored, path),
        lambda: _find_received_tables(records, list(stores)),
        lambda: {} if stored is None else _get_table_stats(stored),
    )
    accepted_parts: dict[str, dict[str, Part]] = {}
    errors_by_table: dict[str, dict[str, str]] = {}

    def validate(table: Table) -> None:
        parts = staging.parts[table.name]
        errors = {
            folder: "no file was sent"
            for folder in stores
            if (folder, table.name) not in received_tables
        }
        if non_empty_folders := [folder for folder, part in parts.items() if part.rows]:
            errors |= _build_error_messages(
                staging.problems(table, non_empty_folders, accepted_parts)
            )
        errors_by_table[table.name] = errors
        accepted_parts[table.name] = {
            folder: part for folder, part in parts.items() if folder not in errors
        }

    for level in group_by_dependency_level(OPERATIONAL_TABLES.values()):
        map_concurrently(spark, validate, level)

    results = []
    for folder, store in stores.items():
        for name, table in OPERATIONAL_TABLES.items():
            if stored is None:
                store.reset(name, table.schema)
            rows_before, max_id = table_stats.get(name, (0, None))
            store.record_last_id(name, max_id)
            if part := accepted_parts[name].get(folder):
                store.add_parts(name, part)
                result_fields = (
                    True,
                    rows_before + part.rows,
                    part.rows,
                    store.last_id(name),
                    OK,
                )
            else:
                result_fields = (False, 0, 0, None, errors_by_table[name][folder])
            store.record_size(name, rows_before + (part.rows if part else 0))
            results.append(TableLoadResult(folder, name, *result_fields))
        store.publish()
    return results


def _find_received_tables(
    records: DataFrame, folders: list[str]
) -> set[tuple[str, str]]:
    """Return the (folder, table) pairs with at least one line, including header-only files."""
    in_scope = F.col("folder").isin(folders) & F.col("table_name").isin(
        *OPERATIONAL_TABLES
    )
    pairs = records.filter(in_scope).select("folder", "table_name").distinct()
    return {tuple(pair) for pair in pairs.collect()}


def _get_table_stats(stored: TableStore) -> dict[str, tuple[int, int | None]]:
    """Return the row count and maximum ID of each table. Empty tables may be omitted.

    Each load records both values, so a table is scanned only if another writer has since changed it.
    """
    cached_stats = {
        name: (stored.size(name), stored.last_id(name))
        for name in OPERATIONAL_TABLES
        if stored.size(name) is not None
    }
    if len(cached_stats) == len(OPERATIONAL_TABLES):
        return cached_stats

    def select_ids(table: Table) -> DataFrame:
        ids_df = stored[table.name].selectExpr(
            f"'{table.name}' AS name", f"{table.id_column} AS id"
        )
        return ids_df.distinct() if table.has_copies else ids_df

    stats_df = (
        union_all(
            select_ids(table)
            for name, table in OPERATIONAL_TABLES.items()
            if name not in cached_stats
        )
        .groupBy("name")
        .agg(F.count("*"), F.max("id"))
    )
    return cached_stats | {
        name: (row_count, max_id) for name, row_count, max_id in stats_df.collect()
    }


def _build_error_messages(errors_df: DataFrame) -> dict[str, str]:
    """Return a message for each folder with errors, describing its highest-priority error."""
    error_counts = errors_df.groupBy("folder", "problem").count().collect()
    return {
        folder: f"{_ERROR_MESSAGES[error.outcome]} (column {error.column_name}, {line_count} line(s))"
        for folder, error, line_count in sorted(error_counts, reverse=True)
    }
