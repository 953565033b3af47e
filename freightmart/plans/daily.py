"""Daily pipeline: append the day's files, refresh the warehouse and overwrite the export."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.ingest.quarantine import load_valid_lines
from freightmart.plans.build import load_warehouse
from freightmart.plans.export import export_tables
from freightmart.sources.literals import create_literal_df
from freightmart.sources.store import TableStore
from freightmart.warehouse.lookups import seed_missing_lookups


def run_daily_pipeline(
    records_df: DataFrame,
    folder: str,
    source_store: TableStore,
    warehouse_path: str,
    export_path: str,
    as_of: date,
) -> DataFrame:
    """Ingest one folder's records into `source_store`, then refresh and export the warehouse.

    Invalid lines are quarantined and rejected rows go to the reject log. Each of the three steps
    publishes independently and is idempotent, so an interrupted run can safely be rerun. Returns
    row and error counts per stage and table.
    """
    outcomes_df = load_valid_lines(
        records_df,
        {folder: source_store},
        source_store.new_path("incoming"),
        source_store,
    )
    warehouse = TableStore(source_store.spark, warehouse_path)
    seed_missing_lookups(warehouse)
    refresh_counts = load_warehouse(source_store, warehouse, as_of, full_reload=False)
    summary = [
        *(("refresh", name, *counts) for name, counts in refresh_counts.items()),
        *(
            ("export", name, row_count, 0)
            for name, row_count in export_tables(warehouse, export_path).items()
        ),
    ]
    append_counts_df = outcomes_df.groupBy(F.lit("append"), "table_name").agg(
        F.expr("count_if(outcome = 'loaded')"), F.expr("count_if(outcome != 'loaded')")
    )
    schema = "stage string, table_name string, row_count bigint, errors bigint"
    return create_literal_df(source_store.spark, summary, schema).union(
        append_counts_df
    )
