"""Staging step shared by CSV loads: parse the records once, then find the invalid lines."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.concurrency import run_concurrently
from freightmart.functions.rules import row_rules
from freightmart.ingest.checks import find_key_conflicts
from freightmart.ingest.records import parse_records
from freightmart.model.operational import OPERATIONAL_TABLES
from freightmart.model.table import Field, Table
from freightmart.operators.joins import join_skewed, semi_join_batch, union_all
from freightmart.sources.parquet import Part, read_parts, write_parts
from freightmart.sources.scratch import write_scratch
from freightmart.sources.tables import Tables

# Written parts, keyed by table name and then by folder.
PartsByTable = Mapping[str, Mapping[str, Part]]


class Staging:
    """Parsed records for a set of folders, staged under `path` and not yet visible to readers.

    Each folder is an independent load on top of the same `stored` tables, if any. Folders are
    staged and validated together to avoid rereading the records and those tables for each one.
    """

    def __init__(
        self,
        records: DataFrame,
        folders: Sequence[str],
        stored: Tables | None,
        path: str,
    ):
        self._labels = {
            folder: f"folder{index}" for index, folder in enumerate(folders)
        }
        self._stored = stored
        self.records = records.filter(F.col("folder").isin(*folders))

        def stage_table(table: Table) -> dict[str, Part]:
            parsed_df = parse_records(self.records, table, row_rules(table))
            staged_df = parsed_df.select(*table.columns, "folder", "line_id", "fault")
            return self.write_by_folder(staged_df, f"{path}/{table.name}")[0]

        def write_key_conflicts() -> Part:
            return write_scratch(find_key_conflicts(self.records, stored))

        staging_tasks = [
            partial(stage_table, table) for table in OPERATIONAL_TABLES.values()
        ]
        self._clashes, *staged_parts = run_concurrently(
            records.sparkSession, write_key_conflicts, *staging_tasks
        )
        self.parts: PartsByTable = dict(zip(OPERATIONAL_TABLES, staged_parts))

    def write_by_folder(
        self, df: DataFrame, path: str, is_rejected: Column | None = None
    ) -> tuple[dict[str, Part], Part]:
        """Write one part per folder, plus a separate part for rows matching `is_rejected`."""
        label_map = F.map_from_arrays(
            F.lit(list(self._labels)), F.lit(list(self._labels.values()))
        )
        label = label_map[F.col("folder")]
        if is_rejected is not None:
            label = F.when(is_rejected, "aside").otherwise(label)
        parts = write_parts(
            df, path, label, [*self._labels.values(), "aside"], df.columns[0]
        )
        return {folder: parts[name] for folder, name in self._labels.items()}, parts[
            "aside"
        ]

    def problems(
        self, table: Table, folders: Sequence[str], accepted_parts: PartsByTable
    ) -> DataFrame:
        """Return the table's validation errors in `folders` as `folder`, `line_id`, `problem`.

        If a line has several errors, the minimum `problem` is the one to report. A foreign key may
        match either a stored row or a row from the same folder in `accepted_parts`.
        """
        staged_df = read_parts([self.parts[table.name][folder] for folder in folders])
        rule_expr = "split_part(fault, ': ', 1)"
        column_expr = "split_part(fault, ': ', 2)"
        outcome_expr = (
            f"IF({rule_expr} IN ('missing', 'domain'), {rule_expr}, 'format')"
        )
        error_dfs = [
            _to_error_rows(
                staged_df.filter("fault IS NOT NULL"), 1, outcome_expr, column_expr
            )
        ]
        if self._clashes.rows:
            in_scope = (F.col("table_name") == table.name) & F.col("folder").isin(
                *folders
            )
            error_dfs.append(
                _to_error_rows(
                    self._clashes.read().filter(in_scope), 2, "'duplicate'", "key_name"
                )
            )
        for foreign_key in table.links:
            orphans_df = self._dangling(
                staged_df,
                foreign_key,
                list(accepted_parts[foreign_key.parent].values()),
            )
            error_dfs.append(
                _to_error_rows(orphans_df, 3, "'reference'", f"'{foreign_key.name}'")
            )
        return union_all(error_dfs)

    def _dangling(
        self, df: DataFrame, foreign_key: Field, new_parent_parts: list[Part]
    ) -> DataFrame:
        parent_id_expr = (
            f"{OPERATIONAL_TABLES[foreign_key.parent].id_column} AS {foreign_key.name}"
        )
        df = df.filter(f"{foreign_key.name} IS NOT NULL")
        if new_parent_parts:
            new_ids = read_parts(new_parent_parts).selectExpr("folder", parent_id_expr)
            df = join_skewed(df, new_ids, ["folder", foreign_key.name], "left_anti")
        if self._stored is not None:
            stored_ids = self._stored[foreign_key.parent].selectExpr(parent_id_expr)
            referenced_ids = semi_join_batch(df, stored_ids, foreign_key.name)
            df = join_skewed(df, referenced_ids, foreign_key.name, "left_anti")
        return df


def _to_error_rows(
    lines: DataFrame, rank: int, outcome_expr: str, column_expr: str
) -> DataFrame:
    error_expr = f"struct({rank} AS rank, {outcome_expr} AS outcome, {column_expr} AS column_name) AS problem"
    return lines.selectExpr("folder", "line_id", error_expr)
