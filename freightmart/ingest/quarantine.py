"""Load the valid lines of CSV files, and quarantine invalid lines with a rejection reason."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.concurrency import map_concurrently
from freightmart.ingest.records import filter_data_lines
from freightmart.ingest.staging import Staging
from freightmart.model.operational import OPERATIONAL_TABLES
from freightmart.model.table import Table, group_by_dependency_level
from freightmart.operators.joins import semi_join_batch, union_all
from freightmart.sources.parquet import Part, read_parts, read_paths
from freightmart.sources.scratch import new_scratch_path
from freightmart.sources.store import TableStore
from freightmart.sources.tables import Tables

QUARANTINE_TABLE = "quarantine"
QUARANTINE_SCHEMA = (
    "line_id bigint, folder string, table_name string, file_id string, line_no bigint, "
    "line_text string, outcome string, column_name string"
)
OUTCOME_SCHEMA = "line_id bigint, folder string, table_name string, outcome string"
_LINE_DEDUP_KEY = ["folder", "table_name", "file_id", "line_no", "line_text"]


def load_valid_lines(
    records: DataFrame, stores: Mapping[str, TableStore], path: str, stored: Tables
) -> DataFrame:
    """Append the valid lines of each folder in `stores` to its store, which contains `stored`.

    Returns every data line with its `outcome`: `loaded`, or the first applicable of `format`,
    `missing`, `domain`, `duplicate` and `reference`. All lines that share a key are rejected, so
    the result is independent of line order, and a rejection cascades to the line's child rows.
    Rejected lines are written with their raw text to the store's `quarantine` table, unless an
    earlier run already quarantined the same line of the same file. Rows are written to `path`.
    """
    spark = records.sparkSession
    staging = Staging(records, list(stores), stored, new_scratch_path(spark, "staging"))
    accepted_parts: dict[str, dict[str, Part]] = {}
    rejected_parts: list[Part] = []

    def validate_and_split(table: Table) -> None:
        errors_df = staging.problems(table, list(stores), accepted_parts)
        reasons_df = errors_df.groupBy("line_id").agg(F.min("problem").alias("problem"))
        staged_df = read_parts(list(staging.parts[table.name].values()))
        validated_df = staged_df.join(reasons_df, "line_id", "left").select(
            *table.columns,
            "folder",
            "line_id",
            "problem.outcome",
            "problem.column_name",
        )
        is_rejected = F.col("outcome").isNotNull()
        accepted_parts[table.name], rejected_part = staging.write_by_folder(
            validated_df, f"{path}/{table.name}", is_rejected
        )
        rejected_parts.append(rejected_part)

    for level in group_by_dependency_level(OPERATIONAL_TABLES.values()):
        map_concurrently(spark, validate_and_split, level)

    rejected_paths = [part.path for part in rejected_parts if part.rows]
    reasons_df = read_paths(
        spark, rejected_paths, "line_id bigint, outcome string, column_name string"
    )
    rejected_df = staging.records.join(reasons_df, "line_id").withColumns(
        {
            "file_id": F.col("file_id").cast("string"),
            "line_no": F.col("line_no").cast("bigint"),
        }
    )
    if quarantine_dfs := [
        store[QUARANTINE_TABLE]
        for store in stores.values()
        if QUARANTINE_TABLE in store
    ]:
        duplicates_df = semi_join_batch(
            rejected_df,
            union_all(quarantine_dfs).select(*_LINE_DEDUP_KEY),
            *_LINE_DEDUP_KEY,
        )
        rejected_df = rejected_df.join(
            duplicates_df, _LINE_DEDUP_KEY, "left_anti"
        ).select(*rejected_df.columns)
    quarantine_parts, _ = staging.write_by_folder(
        rejected_df, f"{path}/{QUARANTINE_TABLE}"
    )

    for folder, store in stores.items():
        store.create(QUARANTINE_TABLE, QUARANTINE_SCHEMA)
        for name, parts in (
            accepted_parts | {QUARANTINE_TABLE: quarantine_parts}
        ).items():
            store.add_parts(name, parts[folder])
        store.publish()

    lines = filter_data_lines(staging.records, list(OPERATIONAL_TABLES))
    return lines.join(reasons_df, "line_id", "left").selectExpr(
        "line_id", "folder", "table_name", "coalesce(outcome, 'loaded') AS outcome"
    )
