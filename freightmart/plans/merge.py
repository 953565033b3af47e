"""Merge changes from the operational tables into the fact tables without a full reload."""

from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.concurrency import map_concurrently
from freightmart.model.dimensional import (
    BRIDGE_SHIPMENT_EMPLOYEES,
    FACT_INVOICES,
    FACT_SHIPMENTS,
)
from freightmart.model.table import Table
from freightmart.operators.joins import semi_join_batch, union_all
from freightmart.plans.build import build_candidates
from freightmart.sources.scratch import materialize
from freightmart.sources.store import FILE_COLUMN, TableStore
from freightmart.sources.tables import Tables
from freightmart.warehouse import facts, writer
from freightmart.warehouse.rejects import Candidates
from freightmart.warehouse.star import StoredStarSchema

# Source expressions for `end_date_key`, `days_taken` and `days_overdue` in each fact table.
_OUTCOME_COLUMNS = {
    FACT_SHIPMENTS: ("delivered_date_key", "days_in_transit", "int(NULL)"),
    FACT_INVOICES: ("paid_date_key", "days_to_pay", "days_overdue"),
}


def merge_facts(source: Tables, warehouse: TableStore, as_of: date) -> None:
    """Sync both fact tables to match a fresh load from `source`, and publish them together.

    Existing facts keep their surrogate key, and their client version unless the client ID changes.
    Facts whose source row is missing or now rejected are deleted along with their bridge rows, and
    bridge rows are inserted for new facts. Dimensions are not modified, and only files containing
    a changed fact are rewritten.
    """
    star = StoredStarSchema(warehouse)

    def merge_fact_table(table: Table) -> None:
        candidates = build_candidates(table.name, source, star, as_of)
        changes = _merge_table(warehouse, star, table, candidates)
        if table is FACT_SHIPMENTS:
            _merge_bridge(source, warehouse, star, changes)

    with warehouse.publishing():
        map_concurrently(warehouse.spark, merge_fact_table, _OUTCOME_COLUMNS)
        writer.log_rejects(warehouse, str(uuid4()))


def diff_facts(before: Tables, after: Tables) -> DataFrame:
    """Compare two warehouse snapshots, returning each fact's merge action and latest outcome."""

    def diff_table(table: Table) -> DataFrame:
        (natural_key,) = table.natural_key
        row_struct = F.struct(*table.columns)
        before_df = before[table.name].select(natural_key, row_struct.alias("old"))
        end_date_key, days_taken, days_overdue = _OUTCOME_COLUMNS[table]
        return (
            after[table.name]
            .withColumn("new", row_struct)
            .join(before_df, natural_key, "full")
            .withColumn("action", _merge_action())
            .selectExpr(
                f"'{table.name}' AS fact_table",
                f"{natural_key} AS source_id",
                "action",
                f"old.{table.id_column} AS fact_id_before",
                f"{table.id_column} AS fact_id",
                "status_key",
                f"{end_date_key} AS end_date_key",
                f"{days_taken} AS days_taken",
                f"{days_overdue} AS days_overdue",
            )
        )

    return union_all(map(diff_table, _OUTCOME_COLUMNS))


def _merge_table(
    warehouse: TableStore, star: StoredStarSchema, table: Table, candidates: Candidates
) -> DataFrame:
    """Apply inserts, updates and deletes, and return the changes with `action` and `stored_id`."""
    (natural_key,) = table.natural_key
    row_struct = F.struct(*table.columns[1:])
    stored_df = star.with_client_id(warehouse.located(table.name)).select(
        natural_key,
        row_struct.alias("old"),
        F.col(table.id_column).alias("stored_id"),
        F.col("client_id").alias("stored_client"),
        FILE_COLUMN,
    )
    client_key = F.expr(
        "IF(passes AND client_id = stored_client, old.client_key, client_key)"
    )
    changes = materialize(
        candidates.rows.withColumn("passes", F.expr(candidates.rules.passes()))
        .join(stored_df, natural_key, "full")
        .withColumn("client_key", client_key)
        .withColumn("new", F.when(F.col("passes"), row_struct))
        .withColumn("action", _merge_action())
        .filter("action != 'unchanged' OR NOT passes")
        .drop("old", "new")
    )
    matched_df = changes.filter("stored_id IS NOT NULL")
    updated_df = matched_df.filter("passes").withColumnRenamed(
        "stored_id", table.id_column
    )

    def apply_changes(df: DataFrame) -> DataFrame:
        return updated_df.select(*table.columns).unionByName(
            df.join(matched_df, natural_key, "left_anti")
        )

    warehouse.rewrite(
        table.name, matched_df, apply_changes, table.id_column, table.dated_by
    )
    new_or_rejected_df = changes.filter("action = 'inserted' OR NOT passes")
    writer.insert(warehouse, table, Candidates(new_or_rejected_df, candidates.rules))
    return changes


def _merge_bridge(
    source: Tables, warehouse: TableStore, star: StoredStarSchema, changes: DataFrame
) -> None:
    bridge = BRIDGE_SHIPMENT_EMPLOYEES
    join_key = FACT_SHIPMENTS.id_column
    deleted_ids = changes.filter("action = 'deleted'").select(
        F.col("stored_id").alias(join_key)
    )
    orphaned_df = semi_join_batch(deleted_ids, warehouse.located(bridge.name), join_key)
    warehouse.rewrite(
        bridge.name,
        orphaned_df,
        lambda df: df.join(deleted_ids, join_key, "left_anti"),
        join_key,
    )
    inserted_df = changes.filter("action = 'inserted'")
    events = semi_join_batch(inserted_df, source["delivery_events"], "shipment_id")
    writer.insert(
        warehouse, bridge, facts.build_bridge_rows(events, source["employees"], star)
    )


def _merge_action() -> Column:
    return F.expr("""
        CASE WHEN old <=> new THEN 'unchanged' WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL THEN 'deleted' ELSE 'updated' END""")
