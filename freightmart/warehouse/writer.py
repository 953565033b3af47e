"""Write valid candidate rows to a stored warehouse and invalid ones to its reject log."""

from datetime import date, datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.dates import timestamp_literal
from freightmart.model.dimensional import DIM_CLIENT, MIGRATION_ERRORS, qualified_name
from freightmart.model.table import Table
from freightmart.operators.joins import semi_join_batch
from freightmart.operators.keys import with_surrogate_key
from freightmart.sources.filesystem import FileSystem
from freightmart.sources.parquet import (
    Part,
    write_partitioned_by_year,
    write_part,
    write_parts,
)
from freightmart.sources.store import TableStore
from freightmart.warehouse import dimensions
from freightmart.warehouse.rejects import REJECTION_SCHEMA, Candidates

# Unpublished staging table that holds rejects until `log_rejects` assigns their IDs in one batch.
_PENDING_REJECTS_TABLE = "pending_rejects"
_RUNS_TABLE = "runs"


class LoadCounts(NamedTuple):
    rows_inserted: int
    errors_logged: int


def insert_missing(
    store: TableStore, table: Table, candidates: Candidates
) -> LoadCounts:
    """Insert the candidates whose natural key does not exist yet, leaving existing rows unchanged."""
    if store.paths(table.name):
        candidates = candidates.without(store[table.name].select(*table.natural_key))
    return insert(store, table, candidates)


def insert(store: TableStore, table: Table, candidates: Candidates) -> LoadCounts:
    """Insert the valid candidates. Generated surrogate keys continue from the last stored key."""
    loaded_part, rejected_count = _write(store, table, candidates)
    store.add_parts(table.name, loaded_part)
    return LoadCounts(loaded_part.rows, rejected_count)


def merge_clients(
    store: TableStore, initial_versions: Candidates, effective_date: date
) -> LoadCounts:
    """Run an SCD Type 2 merge: insert new clients and version changed ones from `effective_date`."""
    table_name = DIM_CLIENT.name
    if not store.paths(table_name):
        return insert(store, DIM_CLIENT, initial_versions)
    changes = dimensions.build_changed_client_versions(
        initial_versions, store[table_name], effective_date
    )
    added_part, rejected_count = _write(store, DIM_CLIENT, changes)
    if added_part.rows:
        superseded_df = semi_join_batch(
            added_part.read(),
            store.located(table_name).filter("is_current"),
            "client_id",
        )
        close_versions = partial(
            dimensions.close_client_versions, added=added_part.read()
        )
        store.rewrite(table_name, superseded_df, close_versions, DIM_CLIENT.id_column)
        store.add_parts(table_name, added_part)
    return LoadCounts(added_part.rows, rejected_count)


def log_rejects(store: TableStore, run_id: str) -> None:
    """Append all rows rejected since the last call to the log, with `run_id` and a timestamp."""
    log_table = MIGRATION_ERRORS
    store.create(log_table.name, log_table.schema)
    if run_id not in list_run_ids(store):
        store.properties[_RUNS_TABLE] = [*list_run_ids(store), run_id]
    if _PENDING_REJECTS_TABLE not in store:
        return
    rejects_df = store[_PENDING_REJECTS_TABLE].select(
        F.lit(run_id).alias("run_id"),
        timestamp_literal(datetime.now(timezone.utc)).alias("migrated_at"),
        "rejection.*",
    )
    keyed_df = with_surrogate_key(
        rejects_df, log_table.id_column, store.last_id(log_table.name)
    )
    store.append(log_table.name, keyed_df, log_table.id_column)
    store.drop(_PENDING_REJECTS_TABLE)


def list_run_ids(store: TableStore) -> list[str]:
    """Return the IDs of all load runs, oldest first, including runs without rejects."""
    return store.properties.get(_RUNS_TABLE, [])


def _write(store: TableStore, table: Table, candidates: Candidates) -> tuple[Part, int]:
    """Validate the candidates in one pass; return the written valid rows and the reject count."""
    columns = [name for name in table.columns if name in candidates.rows.columns]
    if candidates.rules:
        columns.append(
            candidates.rules.rejection(qualified_name(table.name)).alias("rejection")
        )
    df = candidates.rows.select(*columns)
    if table.id_column not in df.columns:
        df = with_surrogate_key(df, table.id_column, store.last_id(table.name))
    if not candidates.rules:
        return _write_with_schema(store, table, df), 0

    parts = write_parts(
        df.selectExpr(*table.columns, "rejection"),
        store.new_path(_PENDING_REJECTS_TABLE),
        F.expr("IF(rejection IS NULL, 'loaded', 'rejected')"),
        ("loaded", "rejected"),
    )
    if parts["rejected"].rows:
        store.create(_PENDING_REJECTS_TABLE, REJECTION_SCHEMA)
        store.add_parts(_PENDING_REJECTS_TABLE, parts["rejected"])
    loaded_part = staged_part = parts["loaded"]
    if staged_part.rows:
        loaded_part = _write_with_schema(store, table, staged_part.read())
        FileSystem(store.spark, staged_part.path).remove(staged_part.path)
    return loaded_part, parts["rejected"].rows


def _write_with_schema(store: TableStore, table: Table, df: DataFrame) -> Part:
    """Write exactly the table's columns, partitioned by year if it declares `dated_by`."""
    df = df.selectExpr(*table.columns)
    path = store.new_path(table.name)
    if table.dated_by:
        return write_partitioned_by_year(df, path, table.id_column, table.dated_by)
    return write_part(df, path, table.id_column)
