"""Validate inserts and updates against the declared constraints of the columns they set."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.changes.claims import find_rejected_claims
from freightmart.functions.rules import RowRule, first_violation, row_rules
from freightmart.model.business import CHANGE_ORDER
from freightmart.model.operational import OPERATIONAL_TABLES
from freightmart.model.table import Field, Table
from freightmart.operators.joins import add_exists_flag, join_skewed
from freightmart.sources.scratch import materialize
from freightmart.sources.tables import Tables


def cast_to_declared_types(rows: DataFrame, table: Table) -> DataFrame:
    """Cast the columns of `rows` whose types differ from the table schema."""
    return rows.withColumns(
        {f.name: F.col(f.name).cast(f.type) for f in _find_mistyped_fields(rows, table)}
    )


def cast_or_reject(changes: DataFrame, table: Table) -> DataFrame:
    """Like `cast_to_declared_types`, but a failed cast rejects only the affected change."""
    casts = {
        f.name: f"try_cast({f.name} AS {f.type})"
        for f in _find_mistyped_fields(changes, table)
    }
    rules = (
        RowRule("type", c, f"{c} IS NOT NULL AND {cast} IS NULL")
        for c, cast in casts.items()
    )
    return reject_by_rules(changes, *rules).withColumns(
        {c: F.expr(cast) for c, cast in casts.items()}
    )


def reject_by_rules(changes: DataFrame, *rules: RowRule) -> DataFrame:
    """Set `refusal` to the first violated rule, unless the change is already rejected."""
    existing_reason = "refusal" if "refusal" in changes.columns else "NULL"
    return changes.withColumn(
        "refusal", F.expr(f"coalesce({existing_reason}, {first_violation(rules)})")
    )


def reject_invalid(
    changes: DataFrame, table: Table, columns: Collection[str], stored_tables: Tables
) -> DataFrame:
    """Reject changes whose `columns` violate a row rule, foreign key or unique constraint.

    An update cannot use a unique value that another row holds at that point in the batch. An
    insert cannot use one that is already stored, or that is requested by a valid insert with a
    lower `change_id`.
    """
    changes = reject_by_rules(
        changes, *(rule for rule in row_rules(table) if rule.column in columns)
    )
    for fk in table.links:
        if fk.name in columns:
            parent_ids = stored_tables[fk.parent].select(
                OPERATIONAL_TABLES[fk.parent].id_column
            )
            fk_rule = RowRule(
                "reference", fk.name, f"{fk.name} IS NOT NULL AND known IS NULL"
            )
            flagged = add_exists_flag(changes, fk.name, parent_ids, "known")
            changes = reject_by_rules(flagged, fk_rule).drop("known")
    reject_duplicates = (
        _reject_duplicate_updates
        if table.id_column in changes.columns
        else _reject_duplicate_inserts
    )
    for key in table.unique:
        if any(column in columns for column in key):
            changes = reject_duplicates(changes, table, key, stored_tables[table.name])
    return changes


def get_change_order_columns(changes: DataFrame) -> list[str]:
    """Return the sort columns that define the order of changes. Ties are broken by feed name."""
    return [column for column in (*CHANGE_ORDER, "feed") if column in changes.columns]


def _reject_duplicate_inserts(
    inserts: DataFrame, table: Table, key: tuple[str, ...], rows: DataFrame
) -> DataFrame:
    # Stored rows get a null change_id, so they sort before every insert.
    claims = inserts.filter("refusal IS NULL").select(*key, "change_id")
    claims = claims.union(rows.selectExpr(*key, "NULL"))
    first_claims = claims.groupBy(*key).agg(F.min(F.struct("change_id")).alias("first"))
    is_duplicate = "first IS NOT NULL AND first.change_id IS DISTINCT FROM change_id"
    duplicate_rule = RowRule("duplicate", ",".join(key), is_duplicate)
    return reject_by_rules(
        join_skewed(inserts, first_claims, key), duplicate_rule
    ).drop("first")


def _reject_duplicate_updates(
    updates: DataFrame, table: Table, key: tuple[str, ...], rows: DataFrame
) -> DataFrame:
    updates = materialize(
        updates.withColumn("turn", F.struct(*get_change_order_columns(updates)))
    )
    claim_columns = (
        F.col(table.id_column).alias("owner"),
        F.struct(*key).alias("value"),
    )
    claims = updates.filter("refusal IS NULL").select("turn", *claim_columns)
    flagged = add_exists_flag(
        updates,
        "turn",
        find_rejected_claims(claims, rows.select(*claim_columns)),
        "taken",
    )
    return reject_by_rules(flagged, RowRule("duplicate", ",".join(key), "taken")).drop(
        "turn", "taken"
    )


def _find_mistyped_fields(rows: DataFrame, table: Table) -> list[Field]:
    actual_types = dict(rows.dtypes)
    return [
        field
        for field in table.fields
        if actual_types.get(field.name, field.type) != field.type
    ]
