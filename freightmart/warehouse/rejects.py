"""Row-level validation that rejects invalid rows with a reason instead of failing the load."""

from dataclasses import dataclass, replace
from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SQLSTATE codes recorded for rejected rows.
RULE_FAILED = "P0001"
NO_MATCH = "P0002"
MULTIPLE_MATCHES = "P0003"
TEXT_TOO_LONG = "22001"
NUMERIC_OVERFLOW = "22003"
FOREIGN_KEY_VIOLATION = "23503"

REJECTION_SCHEMA = (
    "rejection struct<source_table string, source_id string, target_table string, "
    "error_code string, error_msg string, error_detail string>"
)


class Check(NamedTuple):
    """A validation check that rejects rows where the SQL condition `failed` is true.

    `message` may contain `{column}` placeholders.
    """

    failed: str
    code: str
    message: str


@dataclass(frozen=True)
class RejectRules:
    """The ordered validation checks for a load, and the fields to log for rejected rows."""

    source_table: str
    source_id: str
    detail: tuple[str, ...]
    checks: tuple[Check, ...]

    def passes(self) -> str:
        return " AND ".join(f"({check.failed}) IS NOT TRUE" for check in self.checks)

    def row_id(self) -> Column:
        """Return the `source_id` that identifies a row in the reject log."""
        return F.expr(_template_to_sql(self.source_id))

    def rejection(self, target_table: str) -> Column:
        """Return the reject log entry for a row's first failed check, or null if all pass."""
        code_cases = " ".join(
            f"WHEN {check.failed} THEN '{check.code}'" for check in self.checks
        )
        message_cases = " ".join(
            f"WHEN {check.failed} THEN {_template_to_sql(check.message)}"
            for check in self.checks
        )
        detail_expr = f"to_json(struct({', '.join(self.detail)}), map('ignoreNullFields', 'false'))"
        return F.expr(f"""
            IF({self.passes()}, NULL, struct(
                '{self.source_table}' AS source_table,
                {_template_to_sql(self.source_id)} AS source_id,
                '{target_table}' AS target_table,
                CASE {code_cases} END AS error_code,
                CASE {message_cases} END AS error_msg,
                {detail_expr} AS error_detail))""")


@dataclass(frozen=True)
class Candidates:
    """Unvalidated rows for a warehouse table, including any extra columns that `rules` need."""

    rows: DataFrame
    rules: RejectRules | None = None

    def accepted(self) -> DataFrame:
        return self.rows.filter(self.rules.passes()) if self.rules else self.rows

    def without(self, existing_keys: DataFrame) -> "Candidates":
        """Return only the candidates whose key is not in `existing_keys`."""
        return replace(
            self, rows=self.rows.join(existing_keys, existing_keys.columns, "left_anti")
        )


def _template_to_sql(template: str) -> str:
    """Convert a template to a SQL expression that replaces each `{column}` with its value."""
    concat_args = []
    for literal_text, column, _, _ in Formatter().parse(template):
        concat_args.append("'{}'".format(literal_text.replace("'", r"\'")))
        if column:
            concat_args.append(f"coalesce(string({column}), '<NULL>')")
    return f"concat({', '.join(concat_args)})"
