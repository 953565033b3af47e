"""Idempotent loading of files that may be resent: insert new IDs and skip existing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.rules import length_rules, required_rules
from freightmart.ingest.records import parse_records
from freightmart.model.table import Table
from freightmart.sources.store import TableStore


def insert_absent_lines(
    records: DataFrame, store: TableStore, table: Table
) -> DataFrame:
    """Insert well-formed, complete lines whose ID does not exist yet, and return the new rows.

    Lines are deduplicated by ID, keeping the lowest `line_id`, returned as `source_line_id`.
    Allowed values and foreign keys are not validated. Existing rows are never updated.
    """
    parsed_df = parse_records(
        records, table, length_rules(table) + required_rules(table)
    )
    row_struct = F.struct(*table.columns[1:], F.col("line_id").alias("source_line_id"))
    deduplicated_df = (
        parsed_df.filter("fault IS NULL")
        .groupBy(table.id_column)
        .agg(F.min_by(row_struct, "line_id").alias("row"))
    )
    new_df = deduplicated_df.join(store[table.name], table.id_column, "left_anti")
    inserted_part = store.append(
        table.name, new_df.select(table.id_column, "row.*"), table.id_column
    )
    store.publish()
    return inserted_part.read()
