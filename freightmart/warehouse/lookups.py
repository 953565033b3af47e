"""Static lookup tables: vehicle types, employee roles, statuses and the date dimension."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.concurrency import map_concurrently
from freightmart.functions import dates
from freightmart.model import business
from freightmart.model.dimensional import DIM_DATE, LOOKUP_TABLES
from freightmart.operators.joins import union_all
from freightmart.sources.literals import create_literal_df
from freightmart.sources.store import TableStore
from freightmart.sources.tables import Tables


class LookupSpec(NamedTuple):
    """A set of allowed labels, their lookup table, and the source column that references them."""

    table: str
    domain: str | None
    labels: tuple[str, ...]
    source_table: str
    source_column: str


VEHICLE_TYPE = LookupSpec(
    "dim_vehicle_type", None, business.VEHICLE_TYPES, "vehicles", "type"
)
EMPLOYEE_ROLE = LookupSpec(
    "dim_employee_role", None, business.EMPLOYEE_ROLES, "employees", "role"
)
SHIPMENT_STATUS = LookupSpec(
    "dim_status", "shipment", business.SHIPMENT_STATUSES, "shipments", "status"
)
INVOICE_STATUS = LookupSpec(
    "dim_status", "invoice", business.INVOICE_STATUSES, "invoices", "status"
)
LOOKUP_SPECS = (VEHICLE_TYPE, EMPLOYEE_ROLE, SHIPMENT_STATUS, INVOICE_STATUS)


class LookupEntry(NamedTuple):
    """A row of the vehicle type, employee role or status lookup table."""

    table: str
    key: int
    domain: str | None
    label: str

    def as_row(self) -> tuple:
        return (
            (self.key, self.domain, self.label)
            if self.domain
            else (self.key, self.label)
        )


@dataclass(frozen=True)
class Lookups:
    """In-memory lookup contents, exposed as column expressions.

    The lookups hold a few labels and a contiguous date range regardless of data volume, so facts
    can resolve these keys without a join.
    """

    entries: tuple[LookupEntry, ...] = ()
    calendar: tuple[date, date] | None = None

    @classmethod
    def declared(cls) -> "Lookups":
        """Return the lookups that seeding an empty warehouse would produce."""
        return cls().completed(business.CALENDAR_RANGE)

    @classmethod
    def stored(cls, store: TableStore) -> "Lookups":
        """Load the lookups from the store's lookup tables."""
        populated_tables = [
            name for name in LOOKUP_TABLES if name in store and store.paths(name)
        ]

        def read_lookup(name: str) -> Sequence:
            if name == DIM_DATE.name:
                return tuple(
                    store[name].agg(F.min("full_date"), F.max("full_date")).first()
                )
            return [
                LookupEntry(*row) for row in _read_lookup_entries(store, name).collect()
            ]

        contents = dict(
            zip(
                populated_tables,
                map_concurrently(store.spark, read_lookup, populated_tables),
            )
        )
        calendar = contents.pop(DIM_DATE.name, None)
        return cls(
            tuple(entry for rows in contents.values() for entry in rows), calendar
        )

    def completed(self, calendar: tuple[date, date]) -> "Lookups":
        """Return a copy extended to cover `calendar`, with missing labels given the next keys."""
        entries = list(self.entries)
        for spec in LOOKUP_SPECS:
            for label in spec.labels:
                if label not in self.keys(spec):
                    max_key = max(
                        (e.key for e in entries if e.table == spec.table), default=0
                    )
                    entries.append(
                        LookupEntry(spec.table, max_key + 1, spec.domain, label)
                    )
        date_bounds = (*calendar, *(self.calendar or ()))
        return Lookups(tuple(entries), (min(date_bounds), max(date_bounds)))

    def filled_tables(self) -> set[str]:
        tables = {entry.table for entry in self.entries}
        return tables | {DIM_DATE.name} if self.calendar else tables

    def keys(self, spec: LookupSpec) -> dict[str, int]:
        table_and_domain = (spec.table, spec.domain)
        return {
            e.label: e.key
            for e in self.entries
            if (e.table, e.domain) == table_and_domain
        }

    def key_of(self, spec: LookupSpec) -> Column:
        """Map the label in the spec's source column to its key, or null if it is unknown."""
        return _map_values(spec.source_column, self.keys(spec)).cast("bigint")

    def label_of(self, spec: LookupSpec) -> Column:
        """Map a key to its label, reading the column named after the lookup table's ID column."""
        labels_by_key = {key: label for label, key in self.keys(spec).items()}
        return _map_values(LOOKUP_TABLES[spec.table].id_column, labels_by_key)

    def has_status(self, spec: LookupSpec, *labels: str) -> Column:
        """Return whether a fact's `status_key` matches one of `labels`."""
        return F.col("status_key").isin(*(self.keys(spec)[label] for label in labels))

    def date_key(self, date_expr: str) -> Column:
        """Return the date key for `date_expr`, or null if it is outside the calendar range."""
        start_date, end_date = self.calendar
        return F.when(
            F.expr(f"{date_expr} BETWEEN DATE'{start_date}' AND DATE'{end_date}'"),
            dates.date_key(date_expr),
        )


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build `dim_date` rows for an inclusive date range. Weeks are ISO weeks; Sunday is day 0."""
    dates_df = spark.sql(
        f"SELECT explode(sequence(DATE'{start_date}', DATE'{end_date}')) AS full_date"
    )
    return dates_df.withColumn("date_key", dates.date_key("full_date")).selectExpr(
        "date_key",
        "full_date",
        "smallint(dayofweek(full_date) - 1) AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "smallint(day(full_date)) AS day_of_month",
        "smallint(dayofyear(full_date)) AS day_of_year",
        "smallint(weekofyear(full_date)) AS week_of_year",
        "smallint(month(full_date)) AS month_num",
        "date_format(full_date, 'MMMM') AS month_name",
        "smallint(quarter(full_date)) AS quarter",
        "smallint(year(full_date)) AS year",
        "weekday(full_date) >= 5 AS is_weekend",
        "false AS is_holiday",
    )


def seed_lookups(
    store: TableStore,
    tables: Iterable[str] = tuple(LOOKUP_TABLES),
    calendar: tuple[date, date] = business.CALENDAR_RANGE,
) -> None:
    """Insert missing entries and dates into the lookup tables, preserving existing keys.

    A wider `calendar` extends the stored date range. Nothing is written if nothing is missing.
    """
    existing = Lookups.stored(store)
    expected = existing.completed(calendar)
    missing_entries = [
        entry for entry in expected.entries if entry not in existing.entries
    ]
    incomplete_tables = {entry.table for entry in missing_entries}
    if expected.calendar != existing.calendar:
        incomplete_tables.add(DIM_DATE.name)

    def seed_table(name: str) -> None:
        table = LOOKUP_TABLES[name]
        store.create(name, table.schema)
        if table is DIM_DATE:
            df = build_date_dimension(store.spark, *expected.calendar)
            if existing.calendar:
                df = df.filter(existing.date_key("full_date").isNull())
        else:
            rows = [entry.as_row() for entry in missing_entries if entry.table == name]
            df = create_literal_df(store.spark, rows, table.schema)
        store.append(name, df, table.id_column)

    if map_concurrently(
        store.spark, seed_table, incomplete_tables.intersection(tables)
    ):
        store.publish()


def seed_missing_lookups(
    store: TableStore, tables: Iterable[str] = tuple(LOOKUP_TABLES)
) -> None:
    """Seed lookup tables that do not exist yet. A truncated table stays empty so the load fails."""
    if missing_tables := [name for name in tables if name not in store]:
        seed_lookups(store, missing_tables)


def compute_lookup_coverage(store: TableStore, source: Tables) -> DataFrame:
    """Return every vehicle type, role and status entry with its number of referencing source rows."""
    entries = union_all(
        _read_lookup_entries(store, name)
        for name in LOOKUP_TABLES
        if name != DIM_DATE.name
    )
    references = union_all(
        source[spec.source_table].select(
            F.lit(spec.table).alias("used_table"),
            F.lit(spec.domain).cast("string").alias("used_domain"),
            F.col(spec.source_column).alias("used_label"),
        )
        for spec in LOOKUP_SPECS
    )
    join_condition = F.expr(
        "table_name = used_table AND domain <=> used_domain AND label = used_label"
    )
    coverage_df = entries.join(
        references.groupBy(*references.columns).count(), join_condition, "left"
    )
    return coverage_df.select(
        *entries.columns, F.zeroifnull("count").alias("source_rows")
    )


def compute_calendar_coverage(store: TableStore, shipments: DataFrame) -> DataFrame:
    """Return every stored `dim_date` row with the number of shipments scheduled on that date."""
    daily_counts = shipments.groupBy(F.col("scheduled_date").alias("full_date")).count()
    coverage_df = store[DIM_DATE.name].join(daily_counts, "full_date", "left")
    return coverage_df.select(
        *DIM_DATE.columns, F.zeroifnull("count").alias("shipments_scheduled")
    )


def _read_lookup_entries(store: TableStore, name: str) -> DataFrame:
    columns = LOOKUP_TABLES[name].columns
    return store[name].selectExpr(
        f"'{name}' AS table_name",
        f"{columns[0]} AS lookup_key",
        "domain" if "domain" in columns else "string(NULL) AS domain",
        f"{columns[-1]} AS label",
    )


def _map_values(column: str, mapping: dict) -> Column:
    map_col = F.create_map(
        *(F.lit(value) for pair in mapping.items() for value in pair)
    )
    return F.try_element_at(map_col, column)
