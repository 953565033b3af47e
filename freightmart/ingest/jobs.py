"""Jobs that validate, load and export CSV data.

Most jobs read from the `csv_lines` table at `source` and load each of its folders independently
into the store `<target>/folder=<name>`. `load_csv_files` reads CSV files directly instead.
Subsequent appends to a store build on the tables it already contains.
"""

from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.ingest import checks
from freightmart.ingest.dump import dump_tables, compute_row_metrics
from freightmart.ingest.load import TABLE_LOAD_SCHEMA, load_tables_atomically
from freightmart.ingest.quarantine import OUTCOME_SCHEMA, load_valid_lines
from freightmart.ingest.records import parse_records
from freightmart.ingest.resend import insert_absent_lines
from freightmart.model.operational import INVOICES, OPERATIONAL_TABLES, SHIPMENTS
from freightmart.operators.joins import union_all
from freightmart.sources.csv_files import read_records, read_records_from_chunks
from freightmart.sources.literals import create_literal_df
from freightmart.sources.store import TableStore
from freightmart.sources.tables import (
    ParquetFolder,
    open_tables,
    open_target,
    open_operational_store,
    resolve_target_path,
    open_working_copy,
)


def load_csv_files(
    spark: SparkSession, source: str, target: str | None = None, append: bool = False
) -> DataFrame:
    """Load a folder of CSV files in overwrite or append mode, atomically per table."""
    store = open_operational_store(spark, target)
    records = read_records(spark, source, OPERATIONAL_TABLES)
    results = load_tables_atomically(
        records, {source: store}, store.new_path("incoming"), store if append else None
    )
    return create_literal_df(spark, results, TABLE_LOAD_SCHEMA).drop("folder")


def load_csv_files_with_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the valid lines from a folder of CSV files, and count lines by table and outcome."""
    store = open_operational_store(spark, target)
    records = read_records(spark, source, OPERATIONAL_TABLES)
    outcomes = load_valid_lines(
        records, {source: store}, store.new_path("incoming"), store
    )
    return (
        outcomes.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def load_csv_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Truncate and load a separate set of ten tables per incoming folder, atomically per table."""
    records = open_tables(spark, source)["csv_lines"]
    root = open_target(spark, target)
    stores = _get_folder_stores(records, root)
    results = load_tables_atomically(
        records, stores, root.new_path("incoming"), stored=None
    )
    return create_literal_df(spark, results, TABLE_LOAD_SCHEMA).drop("rows_added")


def load_uncut_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Truncate and load a separate set of ten tables per `csv_files` folder, and profile them."""
    chunks = open_tables(spark, source)["csv_files"]
    root = open_target(spark, target)
    stores = _get_folder_stores(chunks, root)
    results = load_tables_atomically(
        read_records_from_chunks(chunks), stores, root.new_path("incoming"), None
    )
    keys = ["folder", "table_name"]
    metric_columns = ["null_fields", "text_chars"]
    results_df = create_literal_df(spark, results, TABLE_LOAD_SCHEMA)
    metric_dfs = [
        results_df.select(*keys, *(F.lit(0).alias(name) for name in metric_columns))
    ] + [
        compute_row_metrics(stores[folder][name], OPERATIONAL_TABLES[name])
        .withColumn("folder", F.lit(folder))
        .select(*keys, *metric_columns)
        for folder, name, _, rows_loaded, *_ in results
        if rows_loaded
    ]
    profiles = (
        union_all(metric_dfs)
        .groupBy(*keys)
        .agg(*(F.sum(m).alias(m) for m in metric_columns))
    )
    output_columns = ("loaded", "rows_loaded", "max_id", *metric_columns, "status")
    return results_df.join(profiles, keys).select(*keys, *output_columns)


def append_csv_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append each incoming folder to its own copy of the stored tables, atomically per table."""
    tables = open_tables(spark, source)
    results = [
        result
        for group in _iter_append_groups(tables, target)
        for result in load_tables_atomically(tables["csv_lines"], *group)
    ]
    return create_literal_df(spark, results, TABLE_LOAD_SCHEMA).drop("max_id")


def load_with_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append each incoming folder's valid lines, and quarantine invalid ones with a reason."""
    tables = open_tables(spark, source)
    records = tables["csv_lines"]
    outcomes = [
        load_valid_lines(records, *group)
        for group in _iter_append_groups(tables, target)
    ]
    return (
        union_all(outcomes)
        if outcomes
        else create_literal_df(spark, [], OUTCOME_SCHEMA)
    )


def insert_absent_invoices(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert incoming invoices whose ID does not exist yet, and return the resulting table."""
    tables = open_tables(spark, source)
    store = open_working_copy(tables, target)
    existing_df = store[INVOICES.name]
    inserted_df = insert_absent_lines(tables["csv_lines"], store, INVOICES)
    return existing_df.unionByName(inserted_df, allowMissingColumns=True)


def write_csv_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the ten operational tables as CSV files, then read them back and profile them."""
    return dump_tables(
        spark, open_tables(spark, source), resolve_target_path(spark, target)
    )


def read_csv_shipments(spark: SparkSession, source: str) -> DataFrame:
    """Parse incoming shipment records into typed rows, dropping those that fail to parse."""
    parsed_df = parse_records(open_tables(spark, source)["csv_lines"], SHIPMENTS)
    return parsed_df.filter("fault IS NULL").select(
        "line_id", "folder", *SHIPMENTS.columns
    )


def check_types(spark: SparkSession, source: str) -> DataFrame:
    """Find incoming records and fields that do not conform to their table's declared types."""
    return checks.find_format_errors(open_tables(spark, source)["csv_lines"])


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Find missing required values in the incoming records."""
    return checks.find_missing_values(open_tables(spark, source)["csv_lines"])


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Find incoming records whose unique keys conflict with each other or with stored rows."""
    tables = open_tables(spark, source)
    return checks.find_key_conflicts(tables["csv_lines"], stored=tables)


def _get_folder_stores(records: DataFrame, root: TableStore) -> dict[str, TableStore]:
    """Map each incoming folder to its store under `root`."""
    return {
        folder: TableStore(root.spark, f"{root.root}/folder={quote(folder, safe='')}")
        for (folder,) in sorted(records.select("folder").distinct().collect())
    }


def _iter_append_groups(
    tables: ParquetFolder | TableStore, target: str | None
) -> Iterator[tuple[dict[str, TableStore], str, TableStore]]:
    """Yield (stores by folder, output path, stored tables) per group of identical stores.

    Every store starts as a copy of `tables`, so all new stores are validated as one group.
    """
    root = open_target(tables.spark, target)
    stores_by_paths = defaultdict(dict)
    for folder, folder_store in _get_folder_stores(tables["csv_lines"], root).items():
        store = open_working_copy(tables, folder_store.root)
        stores_by_paths[tuple(tuple(store.paths(name)) for name in OPERATIONAL_TABLES)][
            folder
        ] = store
    for stores in stores_by_paths.values():
        yield stores, root.new_path("incoming"), next(iter(stores.values()))
