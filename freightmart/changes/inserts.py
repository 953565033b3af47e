"""Insert new rows in bulk, with generated ids and the declared defaults."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.changes.feed import record_change_results
from freightmart.changes.validation import reject_invalid, cast_or_reject
from freightmart.functions.dates import timestamp_literal
from freightmart.model.table import ComputedDefault, Field, Table
from freightmart.operators.keys import add_row_numbers
from freightmart.sources.store import TableStore


def insert_rows(
    store: TableStore, table: Table, candidates: DataFrame, clock: datetime
) -> DataFrame:
    """Append the candidates that satisfy the table's constraints, and record the rest as rejected.

    Each candidate has a unique `change_id` and any of the table's columns except the id. Ids are
    assigned consecutively in `change_id` order, continuing from the largest id ever stored.
    Returns the inserted rows.
    """
    prepared = cast_or_reject(with_defaults(candidates, table, clock), table)
    validated = reject_invalid(prepared, table, table.columns[1:], store)
    with store.publishing():
        accepted = record_change_results(store, table.name, validated).accepted
        last_id = store.last_id(table.name) or 0
        new_rows = add_row_numbers(
            accepted, table.id_column, "change_id", after=last_id
        )
        store.append(table.name, new_rows.select(*table.columns), table.id_column)
    return new_rows.select("change_id", *table.columns)


def with_defaults(df: DataFrame, table: Table, clock: datetime) -> DataFrame:
    """Add missing non-id columns with their defaults. Nulls in existing columns are preserved."""

    def get_default(field: Field) -> Column:
        is_clock = field.default is ComputedDefault.CLOCK
        return (timestamp_literal(clock) if is_clock else F.lit(field.default)).cast(
            field.type
        )

    missing_fields = [
        field for field in table.fields[1:] if field.name not in df.columns
    ]
    return df.withColumns({field.name: get_default(field) for field in missing_fields})
