"""Declarative table definitions that drive schemas, validation, defaults and delete rules."""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto


class OnDelete(Enum):
    """Referential action applied to a child row when its parent row is deleted."""

    RESTRICT = auto()
    CASCADE = auto()
    SET_NULL = auto()


class ComputedDefault(Enum):
    """Default values that are resolved at run time."""

    CLOCK = auto()


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark SQL type and constraints."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    positive: bool = False
    default: object = None
    parent: str | None = None
    on_delete: OnDelete = OnDelete.RESTRICT


def text(name: str, max_length: int | None = None, **constraints) -> Field:
    """Define a string column of at most `max_length` code points."""
    return Field(name, "string", max_length=max_length, **constraints)


def foreign_key(
    name: str, parent: str, on_delete: OnDelete = OnDelete.RESTRICT
) -> Field:
    """Define a foreign key to `parent`, nullable only if `on_delete` is `SET_NULL`."""
    nullable = on_delete is OnDelete.SET_NULL
    return Field(name, "bigint", nullable=nullable, parent=parent, on_delete=on_delete)


@dataclass(frozen=True)
class Table:
    """A table definition whose first `key_width` columns form the primary key.

    `has_copies` marks a feed with at-least-once delivery; duplicate rows count only once.
    Rows are partitioned by the year of the date key `dated_by` to enable partition pruning.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    key_width: int = 1
    has_copies: bool = False
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [tuple(self.columns[: self.key_width]), *self.unique]

    @property
    def natural_key(self) -> tuple[str, ...]:
        """The business key: the last unique constraint, or the primary key if there is none."""
        return self.unique_keys[-1]

    @property
    def links(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def is_versioned(self) -> bool:
        return "version" in self.columns

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables, given in load order, into levels that only reference earlier levels."""
    tables_by_level: dict[int, list[Table]] = {}
    level_by_name: dict[str, int] = {}
    for table in tables:
        parent_levels = [
            level_by_name[field.parent]
            for field in table.links
            if field.parent in level_by_name
        ]
        level_by_name[table.name] = 1 + max(parent_levels, default=0)
        tables_by_level.setdefault(level_by_name[table.name], []).append(table)
    return list(tables_by_level.values())
