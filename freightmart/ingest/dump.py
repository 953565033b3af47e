"""Export the operational tables as CSV files that round-trip losslessly through the loader."""

from pyspark.sql import DataFrame, SparkSession

from freightmart.model.operational import OPERATIONAL_TABLES
from freightmart.model.table import Table
from freightmart.operators.joins import union_all
from freightmart.sources.exports import Export
from freightmart.sources.literals import create_literal_df
from freightmart.sources.tables import Tables


def dump_tables(spark: SparkSession, source: Tables, target: str) -> DataFrame:
    """Overwrite the CSV export at `target`, then read it back and profile each table.

    The data is not validated. The profile counts rows, null values and string code points.
    """
    export = Export(spark, target, "csv")
    export.write(
        {
            name: source[name].distinct() if table.has_copies else source[name]
            for name, table in OPERATIONAL_TABLES.items()
        }
    )
    metrics_df = union_all(
        compute_row_metrics(export.read(name, t.schema), t)
        for name, t in OPERATIONAL_TABLES.items()
    )
    profiles = dict.fromkeys(OPERATIONAL_TABLES, (0, 0, 0))
    profiles |= {
        name: totals
        for name, *totals in metrics_df.groupBy("table_name").sum().collect()
    }
    export.publish({name: row_count for name, (row_count, _, _) in profiles.items()})
    schema = (
        "table_name string, row_count bigint, null_fields bigint, text_chars bigint"
    )
    return create_literal_df(
        spark, [(name, *totals) for name, totals in profiles.items()], schema
    )


def compute_row_metrics(df: DataFrame, table: Table) -> DataFrame:
    """Return the per-row metrics that are summed into the table's profile."""
    string_columns = [field.name for field in table.fields if field.type == "string"]
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        "1 AS row_count",
        " + ".join(f"int({column} IS NULL)" for column in table.columns)
        + " AS null_fields",
        " + ".join(f"zeroifnull(length({column}))" for column in string_columns)
        + " AS text_chars",
    )
