"""Parse raw CSV records against the declared schemas. Invalid records never fail the read.

`records` always has the `csv_lines` schema. It is either that table or the result of calling
`sources.csv_files.read_records` on a folder of files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.csv_fields import parse_field, split_fields
from freightmart.functions.rules import RowRule, first_violation
from freightmart.model.operational import OPERATIONAL_TABLES
from freightmart.model.table import Table


def filter_data_lines(records: DataFrame, table_names: list[str]) -> DataFrame:
    """Return the records for the given tables, excluding header lines."""
    return records.filter(F.col("table_name").isin(table_names)).filter("line_no != 1")


def parse_records(
    records: DataFrame, table: Table, rules: Sequence[RowRule] = ()
) -> DataFrame:
    """Parse the table's data lines into typed columns by position, and add a `fault` column.

    `fault` is null for a valid row. Otherwise it names the first error and its column, checked in
    this order: a `malformed` line, a failed `type` conversion, or a violation of one of `rules`.
    """
    column_exprs = ", ".join(
        f"{field_value_sql(table, field.name)} AS {field.name}"
        for field in table.fields
    )
    format_rules = [
        RowRule(
            "malformed", "*", f"array_size(fields) IS DISTINCT FROM {len(table.fields)}"
        ),
        *(
            RowRule(
                "type",
                field.name,
                f"{field.name} IS NULL AND get(fields, {position}) IS NOT NULL",
            )
            for position, field in enumerate(table.fields)
            if field.type != "string"
        ),
    ]
    return (
        _with_fields(records, [table.name])
        .selectExpr("*", f"inline(array(struct({column_exprs})))")
        .withColumn("fault", F.expr(first_violation([*format_rules, *rules])))
        .drop("fields")
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split the data lines of all ten tables into a `fields` string array; null if malformed."""
    field_count_cases = " ".join(
        f"WHEN '{name}' THEN {len(t.fields)}" for name, t in OPERATIONAL_TABLES.items()
    )
    valid_fields = F.expr(
        f"IF(array_size(fields) = CASE table_name {field_count_cases} END, fields, NULL)"
    )
    return _with_fields(records, list(OPERATIONAL_TABLES)).withColumn(
        "fields", valid_fields
    )


def field_value_sql(table: Table, column: str) -> str:
    """Return SQL that parses a column's value from `fields`; null if it is null or invalid."""
    position = table.columns.index(column)
    return parse_field(f"get(fields, {position})", table.fields[position].type)


def _with_fields(records: DataFrame, table_names: list[str]) -> DataFrame:
    # Wrap the split in a generator so it runs once per line. As a plain column, the optimizer
    # would inline it into every pushed-down predicate that references it.
    lines = filter_data_lines(records, table_names)
    return lines.selectExpr(
        "*", f"explode(array({split_fields('line_text')})) AS fields"
    )
