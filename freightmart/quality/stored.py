"""Find constraint violations in stored tables. Exact duplicate rows are reported once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.rules import RowRule
from freightmart.model.table import Field, Table
from freightmart.operators.joins import join_skewed, union_all
from freightmart.sources.tables import Tables

TableDefinitions = Mapping[str, Table]


def find_rule_violations(
    tables: Tables,
    definitions: TableDefinitions,
    get_rules: Callable[[Table], list[RowRule]],
) -> DataFrame:
    """Return one row per rule violation, scanning each table once."""

    def find_table_violations(table: Table) -> DataFrame:
        rules = get_rules(table)
        check_structs = ", ".join(
            f"struct('{rule}' AS rule, '{column}' AS column_name, "
            f"string({column}) AS bad_value, {violation_expr} AS broken)"
            for rule, column, violation_expr in rules
        )
        invalid_df = tables[table.name].filter(
            " OR ".join(rule.broken for rule in rules)
        )
        results_df = invalid_df.selectExpr(
            *_row_identifier_exprs(table), f"inline(array({check_structs}))"
        )
        return _deduplicate_findings(results_df.filter("broken").drop("broken"), table)

    return union_all(
        find_table_violations(table)
        for table in definitions.values()
        if get_rules(table)
    )


def find_orphaned_references(
    tables: Tables, definitions: TableDefinitions
) -> DataFrame:
    """Return one row per non-null foreign key with no parent row, with the key as `missing_id`."""

    def find_orphans(table: Table, fk: Field) -> DataFrame:
        child_df = (
            tables[table.name]
            .filter(f"{fk.name} IS NOT NULL")
            .selectExpr(
                *_row_identifier_exprs(table),
                f"'{fk.name}' AS column_name",
                f"{fk.name} AS missing_id",
            )
        )
        parent_ids = tables[fk.parent].selectExpr(
            f"{definitions[fk.parent].id_column} AS missing_id"
        )
        return _deduplicate_findings(
            join_skewed(child_df, parent_ids, "missing_id", "left_anti").select(
                *child_df.columns
            ),
            table,
        )

    return union_all(
        find_orphans(table, fk) for table in definitions.values() for fk in table.links
    )


def find_duplicate_keys(tables: Tables, definitions: TableDefinitions) -> DataFrame:
    """Return one row per record and violated unique key, with the key's count in `rows_sharing`."""

    def count_duplicates(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
        return (
            df.groupBy(*key)
            .agg(F.count("*").alias("rows_sharing"))
            .filter("rows_sharing > 1")
        )

    def find_key_violations(table: Table, key: tuple[str, ...]) -> DataFrame:
        df = tables[table.name]
        if table.has_copies:
            # Exact duplicates are not key conflicts. Only rows with a repeated key need the
            # full-row comparison that removes them.
            df = join_skewed(df, count_duplicates(df, key), key, "left_semi").distinct()
        df = df.selectExpr(*_row_identifier_exprs(table), *key)
        return join_skewed(df, count_duplicates(df, key), key, "inner").selectExpr(
            "table_name", "row_id", f"'{','.join(key)}' AS key_name", "rows_sharing"
        )

    return union_all(
        find_key_violations(table, key)
        for table in definitions.values()
        for key in table.unique_keys
    )


def _row_identifier_exprs(table: Table) -> tuple[str, str]:
    return f"'{table.name}' AS table_name", f"{table.id_column} AS row_id"


def _deduplicate_findings(findings: DataFrame, table: Table) -> DataFrame:
    return findings.distinct() if table.has_copies else findings
