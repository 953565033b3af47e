"""Versioned updates. Each increments `version` and sets `updated_at`, even if no value changes."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.changes.feed import ChangeResults, record_change_results
from freightmart.changes.locking import find_successful_edits
from freightmart.changes.validation import (
    reject_by_rules,
    reject_invalid,
    cast_or_reject,
    get_change_order_columns,
    cast_to_declared_types,
)
from freightmart.functions.dates import timestamp_literal
from freightmart.functions.rules import RowRule, first_violation, row_rules
from freightmart.model.table import Table
from freightmart.operators.joins import add_exists_flag, join_skewed, semi_join_batch
from freightmart.operators.selection import get_latest_per_key
from freightmart.sources.scratch import materialize
from freightmart.sources.store import FILE_COLUMN, TableStore


def update_rows(
    store: TableStore,
    table: Table,
    updates: DataFrame,
    columns: Sequence[str],
    locked: bool = False,
) -> ChangeResults:
    """Apply a batch of updates in order of `changed_at`, then `change_id`, and publish the table.

    Each update has the row's id and new values, including nulls, for all `columns`. It is rejected
    if the row does not exist or a value violates a constraint. If `locked`, optimistic locking
    also rejects it unless its `base_version` matches the row's version at that point in the batch.
    Only files that contain an updated row are rewritten.
    """
    _require_updatable(table, columns, fixed={table.id_column})
    key = table.id_column
    stored_versions = store.located(table.name).selectExpr(
        key, "version AS stored_version", FILE_COLUMN
    )
    validated = join_skewed(
        updates, semi_join_batch(updates, stored_versions, key), key
    )
    validated = reject_by_rules(
        validated, RowRule("unknown", key, "stored_version IS NULL")
    )
    validated = reject_invalid(cast_or_reject(validated, table), table, columns, store)
    with store.publishing():
        if locked:
            validated = _reject_stale_updates(materialize(validated), key)
        validated = validated.select(*updates.columns, FILE_COLUMN, "refusal")
        results = record_change_results(store, table.name, validated)
        apply_updates = partial(
            with_updates, table=table, updates=results.accepted, columns=columns
        )
        store.rewrite(table.name, results.accepted, apply_updates, key)
    return results


def update_where(
    store: TableStore,
    table: Table,
    condition: Column,
    assignments: Mapping[str, Column],
    clock: datetime,
) -> DataFrame:
    """Apply `assignments` to the rows that match `condition`, and publish the table.

    If a new value violates a constraint, the job fails and nothing changes. Unique and foreign
    keys can only be set by `update_rows`. Returns all rows, with a `changed` flag marking the
    updated ones.
    """
    key_columns = {column for key in table.unique_keys for column in key}
    _require_updatable(
        table, list(assignments), fixed=key_columns | {fk.name for fk in table.links}
    )
    violation_sql = first_violation(
        [rule for rule in row_rules(table) if rule.column in assignments]
    )
    assignments = {
        **assignments,
        "updated_at": timestamp_literal(clock),
        "version": F.col("version") + 1,
    }

    def apply_assignments(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("changed", condition.eqNullSafe(True)).withColumns(
            {
                name: F.when(F.col("changed"), value).otherwise(F.col(name))
                for name, value in assignments.items()
            }
        )
        validated = rows.filter(
            f"assert_true(NOT changed OR {violation_sql} IS NULL, {violation_sql}) IS NULL"
        )
        return cast_to_declared_types(validated, table)

    original_rows = store[table.name]
    matched_rows = store.located(table.name).filter(condition)
    with store.publishing():
        store.rewrite(
            table.name,
            matched_rows,
            lambda rows: apply_assignments(rows).drop("changed"),
            table.id_column,
        )
    return apply_assignments(original_rows)


def with_updates(
    rows: DataFrame, table: Table, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply each row's latest update, and increment its version by its number of updates."""
    key = table.id_column
    latest_updates = get_latest_per_key(
        updates,
        [key],
        get_change_order_columns(updates),
        [*columns, "changed_at"],
        F.count("*").alias("updates"),
    )
    joined = rows.join(
        latest_updates.select(key, F.struct("*").alias("last")), key, "left"
    )
    source_columns = {column: column for column in columns} | {
        "updated_at": "changed_at"
    }
    column_exprs = {
        name: f"IF(last IS NULL, {name}, last.{source})"
        for name, source in source_columns.items()
    }
    column_exprs["version"] = "int(version + zeroifnull(last.updates))"
    return joined.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in table.columns)
    )


def with_change_counts(rows: DataFrame, key: str, results: ChangeResults) -> DataFrame:
    """Add each row's counts of `applied` and `refused` changes."""
    all_changes = results.accepted.unionByName(results.refused)
    counts = all_changes.groupBy(key).agg(
        F.count("*").alias("tried"), F.count("refusal").alias("failed")
    )
    return rows.join(counts, key, "left").selectExpr(
        *rows.columns,
        "zeroifnull(tried - failed) AS applied",
        "zeroifnull(failed) AS refused",
    )


def _reject_stale_updates(updates: DataFrame, key: str) -> DataFrame:
    successful_ids = find_successful_edits(updates.filter("refusal IS NULL"), key)
    stale_rule = RowRule("outdated", "base_version", "in_turn IS NULL")
    return reject_by_rules(
        add_exists_flag(updates, "change_id", successful_ids, "in_turn"), stale_rule
    )


def _require_updatable(table: Table, columns: Sequence[str], fixed: set[str]) -> None:
    if not table.is_versioned:
        raise ValueError(f"Rows of {table.name} are never updated.")
    if disallowed_columns := (fixed | {"updated_at", "version"}).intersection(columns):
        raise ValueError(
            f"This update cannot set {', '.join(sorted(disallowed_columns))}."
        )
