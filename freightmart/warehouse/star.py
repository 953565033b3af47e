"""The star schema interface used by loads and reports, and its materialized implementation."""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.model.dimensional import WAREHOUSE_TABLES
from freightmart.operators.joins import join_counted, join_skewed
from freightmart.sources.store import TableStore
from freightmart.sources.tables import Tables
from freightmart.warehouse.lookups import Lookups


class StarSchema(ABC):
    """Access to dimension, fact and bridge tables by name, with surrogate key resolution."""

    lookups: Lookups

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return one of the nine tables derived from the operational source tables."""

    @abstractmethod
    def invoices_since(self, start_date: date) -> DataFrame:
        """Return invoice facts issued on or after `start_date`, pushing the filter to the scan."""

    @abstractmethod
    def current_clients(self) -> DataFrame:
        """Return one row per `client_id` with its current `client_key` and `current_versions` count."""

    @abstractmethod
    def with_client_id(self, df: DataFrame) -> DataFrame:
        """Add the `client_id` that corresponds to `client_key`."""

    @abstractmethod
    def with_place(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add the `city` and `country` for `geography_key`. `prefix` applies to all three names."""

    def join_keys(
        self, df: DataFrame, dim_keys: DataFrame, on: str, how: str = "left"
    ) -> DataFrame:
        """Join `df` to `dim_keys`, a narrow projection of a dimension."""
        return join_skewed(df, dim_keys, on, how)


class StoredStarSchema(StarSchema):
    """A materialized star schema. If `lookups` is given, `store` can be any `Tables` instance."""

    def __init__(self, store: TableStore | Tables, lookups: Lookups | None = None):
        self._store = store
        self._lookups = lookups

    @cached_property
    def lookups(self) -> Lookups:
        return self._lookups or Lookups.stored(self._store)

    def __getitem__(self, name: str) -> DataFrame:
        return self._store[name]

    def invoices_since(self, start_date: date) -> DataFrame:
        recent_invoices = self._store.from_year("fact_invoices", start_date.year)
        return recent_invoices.filter(f"issued_date_key >= {start_date:%Y%m%d}")

    def current_clients(self) -> DataFrame:
        # Aggregate to one row per client, so that duplicate current versions cause facts to be
        # rejected instead of fanning out in the join.
        current_by_client = self["dim_client"].filter("is_current").groupBy("client_id")
        return current_by_client.agg(
            F.expr("min(client_key) AS client_key"),
            F.expr("count(*) AS current_versions"),
        )

    def with_client_id(self, df: DataFrame) -> DataFrame:
        return join_skewed(
            df, self["dim_client"].select("client_key", "client_id"), "client_key"
        )

    def with_place(self, df: DataFrame, prefix: str = "") -> DataFrame:
        geography = self["dim_geography"]
        prefixed_df = geography.toDF(*(prefix + column for column in geography.columns))
        return join_skewed(df, prefixed_df, f"{prefix}geography_key")

    def join_keys(
        self, df: DataFrame, dim_keys: DataFrame, on: str, how: str = "left"
    ) -> DataFrame:
        # Only materialized tables are cheap to count.
        join_fn = join_counted if isinstance(self._store, TableStore) else join_skewed
        return join_fn(df, dim_keys, on, how)


def open_stored_warehouse(spark: SparkSession, location: str) -> TableStore | None:
    """Return the store at `location`, or None if any warehouse table is missing."""
    store = TableStore(spark, location)
    return store if all(name in store for name in WAREHOUSE_TABLES) else None
