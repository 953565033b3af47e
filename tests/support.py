"""Helpers to build test tables and compare results. Names, addresses and numbers are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from freightmart.model.operational import OPERATIONAL_TABLES, SOURCE_TABLES
from freightmart.model.table import ComputedDefault, Field
from freightmart.sources.tables import ParquetFolder

# Makes Spark treat a few thousand rows as it would treat large, skewed tables.
SMALL_DATA_SKEW_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a source table, generating IDs from 1 and valid values for omitted required columns.

    Dates, timestamps and decimals may be passed as strings.
    """
    columns = {}
    for position, field in enumerate(SOURCE_TABLES[name].fields):
        values = [
            row.get(
                field.name,
                _get_default_value(field, row_number) if position else row_number,
            )
            for row_number, row in enumerate(rows, start=1)
        ]
        columns[field.name] = pa.array(
            [_parse_value(field, v) for v in values], _get_arrow_type(field)
        )
    assert all(column in columns for row in rows for column in row)
    return pa.table(columns)


def write_source(
    spark: SparkSession, folder: Path, **tables: list[dict]
) -> ParquetFolder:
    """Write all source tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return ParquetFolder(spark, str(folder))


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple of values per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def csv_lines(
    folder: str = "inbox", missing: tuple[str, ...] = (), **tables: list[str]
) -> list[dict]:
    """Build `csv_lines` rows: a header followed by data lines for each table not in `missing`."""
    return [
        {
            "folder": folder,
            "table_name": name,
            "line_no": line_number,
            "line_text": text,
        }
        for name in OPERATIONAL_TABLES
        if name not in missing
        for line_number, text in enumerate(["header", *tables.get(name, [])], start=1)
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_formatted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Like `collect_sorted_rows`, but format dates, timestamps and decimals as strings."""
    return [
        tuple(
            str(value) if isinstance(value, (date, Decimal)) else value for value in row
        )
        for row in collect_sorted_rows(df, *columns)
    ]


def run_sql(folder: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in `folder`."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    df: DataFrame, expected: pa.Table, ignored_columns: tuple[str, ...] = ()
) -> None:
    """Assert that column names, types and values match, excluding `ignored_columns`."""
    actual = df.drop(*ignored_columns).toArrow()
    expected = expected.select(actual.column_names) if ignored_columns else expected
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    expected_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in collect_sorted_rows(expected)
    ]
    assert actual.num_rows == len(expected_rows)
    assert [
        pair
        for pair in zip(collect_sorted_rows(actual), expected_rows)
        if pair[0] != pair[1]
    ][:3] == []


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_default_value(field: Field, row_number: int):
    if field.nullable:
        return None
    if field.type in ("date", "timestamp_ntz"):
        return "2024-01-01"
    if field.default not in (None, ComputedDefault.CLOCK):
        return field.default
    if field.type == "string":
        return field.allowed[0] if field.allowed else f"{field.name[:5]}{row_number}"
    return 1


def _parse_value(field: Field, value):
    if value is None:
        return None
    if field.type.startswith("decimal"):
        return Decimal(str(value))
    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
    return (
        parsers[field.type](value)
        if field.type in parsers and isinstance(value, str)
        else value
    )


def _get_arrow_type(field: Field) -> pa.DataType:
    if field.type in _ARROW_TYPES:
        return _ARROW_TYPES[field.type]
    precision, scale = field.type.removeprefix("decimal(").removesuffix(")").split(",")
    return pa.decimal128(int(precision), int(scale))
