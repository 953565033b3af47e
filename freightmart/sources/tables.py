"""Open a job's source and target locations."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from freightmart.model.operational import OPERATIONAL_TABLES, SOURCE_TABLES
from freightmart.sources.filesystem import FileSystem
from freightmart.sources.parquet import read_paths
from freightmart.sources.scratch import new_scratch_path
from freightmart.sources.store import TableStore


class Tables(Protocol):
    """Table lookup by name: a `ParquetFolder`, a `TableStore` or a plain dict of DataFrames."""

    def __getitem__(self, name: str) -> DataFrame: ...


class ParquetFolder:
    """A directory with one `<table>.parquet` file or subdirectory per source table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            schema = SOURCE_TABLES[name].schema
            self._opened[name] = read_paths(self.spark, self.paths(name), schema)
        return self._opened[name]

    def names(self) -> list[str]:
        entry_names = FileSystem(self.spark, self.root).names(self.root)
        return [name for name in SOURCE_TABLES if f"{name}.parquet" in entry_names]

    def paths(self, name: str) -> list[str]:
        return [f"{self.root}/{name}.parquet"]

    def is_folder(self, name: str) -> bool:
        return FileSystem(self.spark, self.root).is_folder(*self.paths(name))


def open_tables(spark: SparkSession, source: str) -> ParquetFolder | TableStore:
    """Open the tables at `source`, either a Parquet directory or an earlier job's target store."""
    store = TableStore(spark, source)
    return store if store.version else ParquetFolder(spark, store.root)


def resolve_target_path(spark: SparkSession, target: str | None) -> str:
    """Return `target`, or a new path in the shared scratch directory for a trial run if unset."""
    return target or new_scratch_path(spark, "trial")


def open_target(spark: SparkSession, target: str | None) -> TableStore:
    """Open the store that a job writes to."""
    return TableStore(spark, resolve_target_path(spark, target))


def open_operational_store(spark: SparkSession, target: str | None) -> TableStore:
    """Open the store at `target`, creating any missing operational tables as empty tables."""
    store = open_target(spark, target)
    for table in OPERATIONAL_TABLES.values():
        store.create(table.name, table.schema)
    return store


def open_working_copy(
    source: ParquetFolder | TableStore, target: str | None
) -> TableStore:
    """Open the store at `target`, shallow-cloning any missing operational tables from `source`.

    Clones reference the source's files, so no data is copied and the source is never modified.
    Tables that already exist in the target are kept, so a rerun sees the earlier run's changes.
    """
    store = open_target(source.spark, target)
    for name, table in OPERATIONAL_TABLES.items():
        if name not in store:
            store.borrow(name, table.schema, source.paths(name))
    return store
