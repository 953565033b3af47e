"""Read-only queries on a persisted warehouse's reject log, regardless of how it was loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.model.dimensional import (
    BRIDGE_SHIPMENT_EMPLOYEES,
    DERIVED_TABLES,
    FACT_SHIPMENTS,
    MIGRATION_ERRORS,
    qualified_name,
)
from freightmart.model.table import Table
from freightmart.operators.counting import count_rows
from freightmart.operators.id_sets import build_id_bitmap, filter_by_ids
from freightmart.operators.joins import join_skewed, semi_join_batch, union_all
from freightmart.operators.selection import get_latest_per_key
from freightmart.sources.literals import create_literal_df
from freightmart.sources.scratch import materialize
from freightmart.sources.store import TableStore
from freightmart.warehouse.facts import BRIDGE_RULES
from freightmart.warehouse.writer import list_run_ids

_REJECT_KEY = ["target_table", "source_id"]


def read_reject_log(
    warehouse: TableStore, run_id: str | None = None, table: str | None = None
) -> DataFrame:
    """Read the reject log, optionally filtered by run and by qualified or bare table name."""
    log_df = warehouse[MIGRATION_ERRORS.name]
    if run_id:
        log_df = log_df.filter(F.col("run_id") == run_id)
    return (
        log_df.filter(F.col("target_table").isin(table, qualified_name(table)))
        if table
        else log_df
    )


def get_unresolved_rejects(warehouse: TableStore, table: Table) -> DataFrame:
    """Return the latest log entry for each rejected row that is still missing from `table`."""
    log_df = read_reject_log(warehouse, table=table.name)
    detail_columns = [column for column in log_df.columns if column not in _REJECT_KEY]
    loaded_df = semi_join_batch(
        log_df,
        _get_loaded_rows(warehouse, table, _build_logged_id_bitmap(log_df)),
        *_REJECT_KEY
    )
    return get_latest_per_key(log_df, _REJECT_KEY, ["error_id"], detail_columns).join(
        loaded_df, _REJECT_KEY, "left_anti"
    )


def summarize_rejects_by_run(warehouse: TableStore) -> DataFrame:
    """Count the total, repeated and unresolved rejects per run and table."""
    spark = warehouse.spark
    log_df = read_reject_log(warehouse)
    tables = [table for name, table in DERIVED_TABLES.items() if name in warehouse]
    runs = list(enumerate(list_run_ids(warehouse), start=1))
    numbered_log_df = log_df.join(
        create_literal_df(spark, runs, "run_no int, run_id string"), "run_id"
    )
    bitmap_df = _build_logged_id_bitmap(log_df)
    stored_df = materialize(
        union_all(_get_loaded_rows(warehouse, table, bitmap_df) for table in tables)
    )
    loaded_df = (
        semi_join_batch(log_df, stored_df, *_REJECT_KEY)
        .distinct()
        .withColumn("is_loaded", F.lit(True))
    )
    first_runs_df = numbered_log_df.groupBy(*_REJECT_KEY).agg(
        F.min("run_no").alias("first_run")
    )
    metrics_df = (
        numbered_log_df.join(first_runs_df, _REJECT_KEY)
        .join(loaded_df, _REJECT_KEY, "left")
        .groupBy("run_no", "target_table")
        .agg(
            F.expr("count(*) AS errors_logged"),
            F.expr("count_if(run_no > first_run) AS repeated"),
            F.expr("count_if(is_loaded IS NULL) AS still_missing"),
        )
    )
    row_counts = count_rows({table.name: warehouse[table.name] for table in tables})
    run_tables_df = create_literal_df(
        spark,
        [
            (*run, qualified_name(name), row_counts.get(name, 0))
            for run in runs
            for name in DERIVED_TABLES
        ],
        "run_no int, run_id string, target_table string, rows_stored bigint",
    )
    summary_df = run_tables_df.join(
        metrics_df, ["run_no", "target_table"], "left"
    ).fillna(0)
    return summary_df.select(*metrics_df.columns, "rows_stored", "run_id")


def _build_logged_id_bitmap(log_df: DataFrame) -> DataFrame:
    """Build per-table bitmaps of the first ID in each `source_id` (the shipment for the bridge)."""
    first_id_expr = "try_cast(regexp_substr(source_id, '-?[0-9]+') AS bigint) AS id"
    return build_id_bitmap(
        log_df.selectExpr("target_table", first_id_expr), "id", "target_table"
    )


def _get_loaded_rows(
    warehouse: TableStore, table: Table, bitmap_df: DataFrame
) -> DataFrame:
    """Return the keys of stored rows that may match the logged IDs, in the reject log's format."""
    table_bitmap_df = bitmap_df.filter(
        F.col("target_table") == qualified_name(table.name)
    )
    df = warehouse[table.name]
    source_id = F.col(table.natural_key[0]).cast("string")
    if table is BRIDGE_SHIPMENT_EMPLOYEES:
        shipments_df = warehouse[FACT_SHIPMENTS.name].select(
            "shipment_fact_id", "shipment_id"
        )
        shipments_df = materialize(
            filter_by_ids(shipments_df, "shipment_id", table_bitmap_df)
        )
        df = join_skewed(df, shipments_df, "shipment_fact_id", "inner")
        df = df.withColumnRenamed("employee_key", "employee_id")
        source_id = BRIDGE_RULES.row_id()
    elif (table.natural_key[0], "bigint") in df.dtypes:
        df = filter_by_ids(df, table.natural_key[0], table_bitmap_df)
    return df.select(F.lit(qualified_name(table.name)), source_id).toDF(*_REJECT_KEY)
