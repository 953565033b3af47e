"""Row-level validation rules, expressed as SQL conditions that are true on a violation."""

from collections.abc import Sequence
from typing import NamedTuple

from freightmart.model.table import Table


class RowRule(NamedTuple):
    """A validation rule. `broken` is a SQL condition that is true when `column` violates `rule`."""

    rule: str
    column: str
    broken: str


def length_rules(table: Table) -> list[RowRule]:
    """Return the maximum-length rules for string columns, measured in code points."""
    return [
        RowRule("length", field.name, f"length({field.name}) > {field.max_length}")
        for field in table.fields
        if field.max_length
    ]


def required_rules(table: Table) -> list[RowRule]:
    """Return the not-null rules for required columns."""
    return [
        RowRule("missing", field.name, f"{field.name} IS NULL")
        for field in table.fields
        if not field.nullable
    ]


def domain_rules(table: Table) -> list[RowRule]:
    """Return the table's allowed-value and positive-value rules. Nulls pass both."""
    rules = []
    for field in table.fields:
        if field.allowed:
            allowed_values = ", ".join(f"'{value}'" for value in field.allowed)
            rules.append(
                RowRule("domain", field.name, f"{field.name} NOT IN ({allowed_values})")
            )
        if field.positive:
            rules.append(RowRule("domain", field.name, f"{field.name} <= 0"))
    return rules


def row_rules(table: Table) -> list[RowRule]:
    """Return all row-level rules for a parsed row, in priority order."""
    return length_rules(table) + required_rules(table) + domain_rules(table)


def first_violation(rules: Sequence[RowRule]) -> str:
    """Return SQL that names the first violated rule, e.g. `length: phone`; null if all pass."""
    cases = " ".join(
        f"WHEN {condition} THEN '{rule}: {column}'" for rule, column, condition in rules
    )
    return f"CASE {cases} END" if rules else "string(NULL)"
