"""Bootstrap a complete warehouse from CSV files."""

from datetime import date

from pyspark.sql import DataFrame

from freightmart.ingest.load import load_tables_atomically
from freightmart.model.dimensional import LOOKUP_TABLES
from freightmart.operators.counting import count_rows
from freightmart.plans.build import load_warehouse
from freightmart.sources.literals import create_literal_df
from freightmart.sources.store import TableStore
from freightmart.warehouse.lookups import seed_lookups


def bootstrap_from_records(
    records_df: DataFrame, folder: str, store: TableStore, as_of: date
) -> DataFrame:
    """Load one folder's operational tables into `store`, seed the lookups and build the warehouse.

    A table that fails to load is left empty and the job continues. Everything in the store except
    the reject log is overwritten. Returns row and error counts per stage and table.
    """
    load_results = load_tables_atomically(
        records_df, {folder: store}, store.new_path("incoming"), stored=None
    )
    seed_lookups(store)
    lookup_counts = count_rows({name: store[name] for name in LOOKUP_TABLES})
    build_counts = load_warehouse(store, store, as_of)
    summary = [
        *(
            ("load", result.table_name, result.rows_loaded, int(not result.loaded))
            for result in load_results
        ),
        *(("lookup", name, row_count, 0) for name, row_count in lookup_counts.items()),
        *(("build", name, *counts) for name, counts in build_counts.items()),
    ]
    schema = "stage string, table_name string, row_count bigint, errors bigint"
    return create_literal_df(store.spark, summary, schema)
