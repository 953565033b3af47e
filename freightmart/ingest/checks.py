"""Pre-load data quality checks for CSV records. Each check scans the records once."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.csv_fields import parse_field
from freightmart.ingest.records import field_value_sql, split_records
from freightmart.model.operational import OPERATIONAL_TABLES
from freightmart.operators.id_sets import build_id_bitmap, filter_by_ids
from freightmart.operators.joins import join_skewed, semi_join_batch, union_all
from freightmart.sources.literals import create_literal_df
from freightmart.sources.scratch import materialize
from freightmart.sources.tables import Tables

_LINE_COLUMNS = ("line_id", "folder", "table_name")

# All unique keys. Shuffled rows carry a key's index in this list instead of its column names.
_UNIQUE_KEYS = [
    (table, key) for table in OPERATIONAL_TABLES.values() for key in table.unique_keys
]


def find_format_errors(records: DataFrame) -> DataFrame:
    """Return one row per `malformed` line and per field with a `type` or `length` violation."""
    types = {
        field.type for table in OPERATIONAL_TABLES.values() for field in table.fields
    }
    type_error_cases = " ".join(
        f"WHEN '{t}' THEN ({parse_field('raw', t)}) IS NULL" for t in sorted(types)
    )
    rule_expr = f"""
        CASE WHEN position IS NULL THEN 'malformed'
             WHEN raw IS NULL THEN NULL
             WHEN max_length < length(raw) THEN 'length'
             WHEN CASE type {type_error_cases} END THEN 'type'
        END"""
    checked_df = _explode_declared_fields(records).selectExpr(
        *_LINE_COLUMNS,
        "coalesce(column_name, '*') AS column_name",
        f"{rule_expr} AS rule",
    )
    return checked_df.filter("rule IS NOT NULL")


def find_missing_values(records: DataFrame) -> DataFrame:
    """Return one row per required field that is null (empty, unquoted). Skips malformed lines."""
    return (
        _explode_declared_fields(records)
        .filter("raw IS NULL AND NOT nullable")
        .select(*_LINE_COLUMNS, "column_name")
    )


def find_key_conflicts(records: DataFrame, stored: Tables | None) -> DataFrame:
    """Return one row per line and unique key that is duplicated in its folder or in `stored`.

    IDs are compared numerically and strings exactly. A key with a null or unparseable field never
    conflicts.
    """
    key_columns = ["key_no", "value"]
    line_keys = materialize(_extract_line_keys(records))
    key_counts = line_keys.groupBy("folder", *key_columns).agg(
        F.count("*").alias("lines_sharing")
    )
    if stored is None:
        key_counts = key_counts.withColumn("stored", F.lit(False))
    else:
        existing_keys = _find_matching_stored_keys(stored, line_keys).distinct()
        flagged_df = key_counts.join(
            existing_keys.withColumn("stored", F.lit(True)), key_columns, "left"
        )
        key_counts = flagged_df.fillna(False, "stored")
    conflicts = key_counts.filter("lines_sharing > 1 OR stored")
    key_names = F.lit([",".join(columns) for _, columns in _UNIQUE_KEYS])
    return join_skewed(line_keys, conflicts, ["folder", *key_columns], "inner").select(
        *_LINE_COLUMNS,
        F.get(key_names, "key_no").alias("key_name"),
        "lines_sharing",
        "stored",
    )


def _explode_declared_fields(records: DataFrame) -> DataFrame:
    """Return one row per field with its `raw` text and schema metadata.

    A malformed line yields a single row in which these columns are null.
    """
    field_metadata = create_literal_df(
        records.sparkSession,
        (
            (
                table.name,
                position,
                field.name,
                field.type,
                field.max_length,
                field.nullable,
            )
            for table in OPERATIONAL_TABLES.values()
            for position, field in enumerate(table.fields)
        ),
        "table_name string, position int, column_name string, type string, max_length int, "
        "nullable boolean",
    )
    fields_df = split_records(records).select(
        *_LINE_COLUMNS, F.posexplode_outer("fields").alias("position", "raw")
    )
    return fields_df.join(
        F.broadcast(field_metadata), ["table_name", "position"], "left"
    )


def _extract_line_keys(records: DataFrame) -> DataFrame:
    def key_struct_sql(key_index: int) -> str:
        table, columns = _UNIQUE_KEYS[key_index]
        value_expr = _concat_key_sql(
            field_value_sql(table, column) for column in columns
        )
        return f"struct({key_index} AS key_no, {value_expr} AS value)"

    def table_keys_sql(name: str) -> str:
        return ", ".join(
            key_struct_sql(i)
            for i, (table, _) in enumerate(_UNIQUE_KEYS)
            if table.name == name
        )

    table_cases = " ".join(
        f"WHEN '{name}' THEN array({table_keys_sql(name)})"
        for name in OPERATIONAL_TABLES
    )
    keys_df = split_records(records).selectExpr(
        *_LINE_COLUMNS, f"inline(CASE table_name {table_cases} END)"
    )
    return keys_df.filter("value IS NOT NULL")


def _find_matching_stored_keys(stored: Tables, line_keys: DataFrame) -> DataFrame:
    """Return the stored keys that also appear in `line_keys`.

    Rows are filtered by numeric ID before any key strings are built.
    """
    trailing_id_expr = "try_cast(substring_index(value, ',', -1) AS bigint) AS id"
    id_bitmap = build_id_bitmap(
        line_keys.selectExpr("key_no", trailing_id_expr), "id", "key_no"
    )

    def find_matches(key_index: int) -> DataFrame:
        table, columns = _UNIQUE_KEYS[key_index]
        stored_df = stored[table.name]
        key_filter = F.col("key_no") == key_index
        ends_with_id = (columns[-1], "bigint") in stored_df.dtypes
        if ends_with_id:
            stored_df = filter_by_ids(
                stored_df, columns[-1], id_bitmap.filter(key_filter)
            )
        key_values = stored_df.selectExpr(f"{_concat_key_sql(columns)} AS value")
        if len(columns) > 1 or not ends_with_id:
            key_values = semi_join_batch(
                line_keys.filter(key_filter), key_values, "value"
            )
        return key_values.selectExpr(f"{key_index} AS key_no", "value")

    return union_all(map(find_matches, range(len(_UNIQUE_KEYS))))


def _concat_key_sql(exprs: Iterable[str]) -> str:
    """Return SQL that concatenates a key's values with commas; null if any value is null."""
    return " || ',' || ".join(f"string({expr})" for expr in exprs)
