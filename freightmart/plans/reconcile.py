"""Reconciliation checks that every source row is either loaded or logged as a reject."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.functions.arithmetic import total
from freightmart.functions.dates import date_from_key
from freightmart.model.dimensional import WAREHOUSE_TABLES
from freightmart.operators.id_sets import build_id_bitmap, exclude_ids
from freightmart.operators.joins import union_all
from freightmart.plans.audit import get_unresolved_rejects
from freightmart.quality.stored import find_orphaned_references
from freightmart.sources.store import TableStore
from freightmart.sources.tables import Tables


class WarehouseIntegrityError(RuntimeError):
    """Raised for orphaned foreign keys, or source rows that were neither loaded nor logged."""


class _ReconciliationSpec(NamedTuple):
    source_table: str
    fact_table: str
    id_column: str
    day: str
    day_key: str
    measure: str


_RECONCILIATION_SPECS = (
    _ReconciliationSpec(
        source_table="shipments",
        fact_table="fact_shipments",
        id_column="shipment_id",
        day="scheduled_date",
        day_key="scheduled_date_key",
        measure="total_weight_kg",
    ),
    _ReconciliationSpec(
        source_table="invoices",
        fact_table="fact_invoices",
        id_column="invoice_id",
        day="issued_at",
        day_key="issued_date_key",
        measure="amount",
    ),
)
_SIDES = ("source", "loaded", "rejected")


def validate_referential_integrity(warehouse: TableStore) -> None:
    """Raise an error if any non-null foreign key in the warehouse has no parent row."""
    orphaned_df = find_orphaned_references(warehouse, WAREHOUSE_TABLES)
    orphan_counts = orphaned_df.groupBy("table_name", "column_name").count().collect()
    if orphan_counts:
        details = ", ".join(
            f"{table}.{column} ({count})"
            for table, column, count in sorted(orphan_counts)
        )
        raise WarehouseIntegrityError(f"References without a parent: {details}")


def validate_completeness(source: Tables, warehouse: TableStore) -> None:
    """Raise an error if any shipment or invoice is in neither its fact table nor the reject log."""

    def find_missing_rows(spec: _ReconciliationSpec) -> DataFrame:
        loaded_ids = warehouse[spec.fact_table].select(spec.id_column)
        known_ids = build_id_bitmap(
            loaded_ids.union(_get_rejected_ids(spec, warehouse)), spec.id_column
        )
        missing_df = exclude_ids(source[spec.source_table], spec.id_column, known_ids)
        return missing_df.select(F.lit(spec.source_table).alias("name"))

    if (
        missing_counts := union_all(map(find_missing_rows, _RECONCILIATION_SPECS))
        .groupBy("name")
        .count()
        .collect()
    ):
        details = ", ".join(
            f"{name} ({count})" for name, count in sorted(missing_counts)
        )
        raise WarehouseIntegrityError(
            f"Rows that are neither loaded nor logged: {details}"
        )


def reconcile_by_month(source: Tables, warehouse: TableStore) -> DataFrame:
    """Return monthly row counts and totals for the source, loaded facts and unresolved rejects."""
    combined_df = union_all(
        _build_reconciliation_rows(spec, source, warehouse)
        for spec in _RECONCILIATION_SPECS
    )
    side_filters = {side: F.col("side") == side for side in _SIDES}
    return combined_df.groupBy("source_table", "month_start").agg(
        *(F.count_if(side_filters[side]).alias(f"{side}_rows") for side in _SIDES),
        *(
            F.zeroifnull(total("measure", side_filters[side])).alias(f"{side}_total")
            for side in _SIDES
        ),
    )


def _build_reconciliation_rows(
    spec: _ReconciliationSpec, source: Tables, warehouse: TableStore
) -> DataFrame:
    def tag_rows(side: str, df: DataFrame, date_column: Column | str) -> DataFrame:
        return df.withColumn("month_start", F.trunc(date_column, "month")).selectExpr(
            f"'{spec.source_table}' AS source_table",
            "month_start",
            f"'{side}' AS side",
            f"{spec.measure} AS measure",
        )

    source_df = source[spec.source_table]
    rejected_ids = _get_rejected_ids(spec, warehouse)
    return union_all(
        [
            tag_rows("source", source_df, spec.day),
            tag_rows("loaded", warehouse[spec.fact_table], date_from_key(spec.day_key)),
            tag_rows(
                "rejected",
                source_df.join(rejected_ids, spec.id_column, "left_semi"),
                spec.day,
            ),
        ]
    )


def _get_rejected_ids(spec: _ReconciliationSpec, warehouse: TableStore) -> DataFrame:
    rejects = get_unresolved_rejects(warehouse, WAREHOUSE_TABLES[spec.fact_table])
    return rejects.selectExpr(f"try_cast(source_id AS bigint) AS {spec.id_column}")
