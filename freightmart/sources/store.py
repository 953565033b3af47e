"""A versioned store of Parquet tables with atomic multi-table commits."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightmart.sources.filesystem import FileSystem
from freightmart.sources.manifests import ManifestLog
from freightmart.sources.parquet import (
    Part,
    read_paths,
    write_partitioned_by_year,
    write_part,
    parse_partition_year,
)

# Column added by `TableStore.located` that holds each row's file path.
FILE_COLUMN = "_file"


@dataclass
class _ManifestEntry:
    schema: str
    # Maps each directory or file to its max id, or None if that was not computed.
    paths: dict[str, int | None] = field(default_factory=dict)
    last_id: int | None = None
    last_id_known: bool = True
    # Deduplicated row count, or None if it has not been recorded since the last change.
    size: int | None = None


class TableStore:
    """A snapshot of the tables at `root`, as published when this instance was created.

    A table is a list of immutable Parquet directories or files. Changes are visible only to this
    instance until `publish` commits them atomically for new readers. A job that stops before then
    leaves the last published version intact. `properties` are committed along with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)
        self._published = ManifestLog(self._files, f"{self.root}/_manifests")
        self._is_publishing = False
        self._restore(self._published.read())

    @property
    def version(self) -> int:
        """The number of times the store has been published."""
        return self._published.version

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return read_paths(self.spark, self.paths(name), self._tables[name].schema)

    def names(self) -> list[str]:
        return list(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return the table's data paths, or an empty list if the table is empty."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return [self._absolute(path) for path in list(self._tables[name].paths)]

    def from_id(self, name: str, min_id: int) -> DataFrame:
        """Read rows whose first column is at least `min_id`, pruning older paths before listing."""
        entry = self._tables[name]
        recent_paths = [
            path
            for path, max_id in entry.paths.items()
            if max_id is None or max_id >= min_id
        ]
        df = read_paths(
            self.spark, [self._absolute(path) for path in recent_paths], entry.schema
        )
        return df.filter(df[0] >= min_id)

    def from_year(self, name: str, min_year: int) -> DataFrame:
        """Read the table, pruning year partitions earlier than `min_year` before listing files."""
        recent_paths = [
            path
            for path in self.paths(name)
            if (parse_partition_year(path) or min_year) >= min_year
        ]
        return read_paths(self.spark, recent_paths, self._tables[name].schema)

    def located(self, name: str) -> DataFrame:
        """Read the table with each row's file path, which `rewrite` uses to find affected files."""
        return self[name].select("*", F.col("_metadata.file_path").alias(FILE_COLUMN))

    def size(self, name: str) -> int | None:
        """Return the row count saved by `record_size`, or None if the table has changed since."""
        return self._tables[name].size

    def record_size(self, name: str, size: int) -> None:
        self._tables[name].size = size

    def last_id(self, name: str) -> int | None:
        """Return the high-water mark of the table's first column since the table was last reset."""
        entry = self._tables[name]
        if not entry.last_id_known:
            df = self[name]
            self.record_last_id(name, df.agg({df.columns[0]: "max"}).first()[0])
        return entry.last_id

    def record_last_id(self, name: str, last_id: int | None) -> None:
        """Record the max id of all current rows. Ids of deleted rows remain reserved."""
        entry = self._tables[name]
        entry.last_id, entry.last_id_known = _max_id(entry.last_id, last_id), True

    def create(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(name, _ManifestEntry(schema))

    def create_like(self, name: str, rows: DataFrame) -> None:
        """Create an empty table with the schema of `rows` if it does not exist."""
        self.create(
            name, ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)
        )

    def reset(self, name: str, schema: str) -> None:
        """Truncate the table and reset its id high-water mark."""
        self._tables[name] = _ManifestEntry(schema)

    def drop(self, name: str) -> None:
        """Drop a table but keep its files, since readers of earlier versions may still use them."""
        del self._tables[name]

    def borrow(self, name: str, schema: str, paths: list[str]) -> None:
        """Create a table as a shallow clone of existing files, never copying or modifying them."""
        paths_without_stats = dict.fromkeys(
            self._relative(self._qualified(path)) for path in paths
        )
        self._tables[name] = _ManifestEntry(
            schema, paths_without_stats, last_id_known=False
        )

    def new_path(self, name: str) -> str:
        """Return a unique path for staging new data for the table."""
        return f"{self.root}/{name}/{uuid4().hex}"

    def add_parts(self, name: str, *parts: Part) -> None:
        """Add already written parts to a table. Columns outside its schema are ignored on read."""
        self._add(name, self._tables[name], parts)

    def set_parts(self, name: str, *parts: Part) -> None:
        """Replace the table's contents with already written parts."""
        self._tables[name].paths = {}
        self.add_parts(name, *parts)

    def append(
        self,
        name: str,
        rows: DataFrame,
        id_column: str | None = None,
        date_column: str | None = None,
    ) -> Part:
        """Append `rows` to the table, creating it if it does not exist.

        Pass the first column as `id_column` to save `last_id` a scan and let `from_id` prune paths.
        Pass a date key as `date_column` to partition by year, so `from_year` can prune old years.
        """
        part = self._write(name, rows, id_column, date_column)
        self.add_parts(name, part)
        return part

    def replace(self, name: str, rows: DataFrame, id_column: str | None = None) -> Part:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        part = self._write(name, rows, id_column)
        self.set_parts(name, part)
        return part

    def rewrite(
        self,
        name: str,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        id_column: str | None = None,
        date_column: str | None = None,
    ) -> None:
        """Rewrite the files containing `affected_df` rows, applying `transform` to all their rows.

        `affected_df` is any selection from `located`. This is copy-on-write: other files stay in
        the manifest unchanged, so cost scales with the affected files. With none, it is a no-op.
        """
        uris = affected_df.select(FILE_COLUMN).dropna().distinct().collect()
        files = {self._qualified(unquote(uri)) for (uri,) in uris}
        if not files:
            return
        entry = self._tables[name]
        parent_dirs = {file.rpartition("/")[0] for file in files}
        rewritten_df = transform(read_paths(self.spark, sorted(files), entry.schema))
        table_paths = {
            self._absolute(path): last_id for path, last_id in entry.paths.items()
        }
        retained_paths = {
            self._relative(path): last_id
            for table_path, last_id in table_paths.items()
            for path in (
                self._data_files(table_path)
                if table_path in parent_dirs
                else [table_path]
            )
            if path not in files
        }
        if unknown_files := {
            f
            for f in files
            if f not in table_paths and f.rpartition("/")[0] not in table_paths
        }:
            raise ValueError(f"{min(unknown_files)} is not a file of {name}")
        self._swap(
            name,
            retained_paths,
            self._write(name, rewritten_df, id_column, date_column),
        )

    def merge_small_parts(self, name: str, date_column: str | None = None) -> None:
        """Compact the smaller half of a table's paths into one part, sorted by its first column."""
        entry = self._tables[name]
        paths_by_size = sorted(
            entry.paths, key=lambda path: self._bytes_at(self._absolute(path))
        )
        small_paths = paths_by_size[: len(paths_by_size) // 2 + 1]
        df = read_paths(
            self.spark, [self._absolute(path) for path in small_paths], entry.schema
        )
        has_id_stats = all(entry.paths[path] is not None for path in small_paths)
        sorted_df = df.hint("rebalance").sortWithinPartitions(df.columns[0])
        compacted_part = self._write(
            name, sorted_df, df.columns[0] if has_id_stats else None, date_column
        )
        self._swap(
            name,
            {p: max_id for p, max_id in entry.paths.items() if p not in small_paths},
            compacted_part,
        )

    def save_draft(self, name: str) -> None:
        """Save pending changes for `resume_draft` without making them visible to readers."""
        self._drafts(name).write(self._manifest())

    def resume_draft(self, name: str) -> bool:
        """Restore a draft saved since the last publish, and return whether one was found."""
        manifest = self._drafts(name).read()
        if manifest:
            self._restore(manifest)
        return manifest is not None

    def publish(self) -> None:
        """Commit all changes for new readers. Fails if another job has published concurrently."""
        self._published.write(self._manifest())

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Publish when the block succeeds, or roll back all unpublished changes if it fails.

        Nested blocks defer both commit and rollback to the outermost block.
        """
        if self._is_publishing:
            yield
            return
        self._is_publishing = True
        try:
            yield
            self.publish()
        except BaseException:
            self._restore(self._published.read())
            raise
        finally:
            self._is_publishing = False

    def reopen(self) -> "TableStore":
        """Return a new instance at the latest published version."""
        return TableStore(self.spark, self.root)

    def _drafts(self, name: str) -> ManifestLog:
        return ManifestLog(
            self._files, f"{self.root}/_drafts/{self.version}-{quote(name, safe='')}"
        )

    def _restore(self, manifest: dict | None) -> None:
        manifest = manifest or {"tables": {}, "properties": {}}
        self._tables = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        self.properties: dict = manifest["properties"]

    def _write(
        self,
        name: str,
        rows: DataFrame,
        id_column: str | None,
        date_column: str | None = None,
    ) -> Part:
        self.create_like(name, rows)
        if date_column:
            return write_partitioned_by_year(
                rows, self.new_path(name), id_column, date_column
            )
        return write_part(rows, self.new_path(name), id_column)

    def _swap(
        self, name: str, retained_paths: dict[str, int | None], part: Part
    ) -> None:
        # Swap in a single assignment so that concurrent reader threads see every row exactly once.
        entry = replace(self._tables[name], paths=retained_paths)
        self._add(name, entry, [part])
        self._tables[name] = entry

    def _add(self, name: str, entry: _ManifestEntry, parts: Sequence[Part]) -> None:
        for part in parts:
            if missing_columns := _column_signatures(
                StructType.fromDDL(entry.schema)
            ) - _column_signatures(part.schema):
                raise TypeError(
                    f"Rows for {name} lack the columns {', '.join(sorted(missing_columns))}"
                )
        entry.paths.update(
            {self._relative(p): part.last_id for part in parts for p in part.paths}
        )
        entry.size = None
        entry.last_id = _max_id(entry.last_id, *(part.last_id for part in parts))
        entry.last_id_known &= all(
            part.last_id is not None for part in parts if part.rows
        )

    # Paths added by `borrow` may be on a different file system than the store.
    def _qualified(self, path: str) -> str:
        return FileSystem(self.spark, path).qualify(path)

    def _data_files(self, path: str) -> dict[str, str]:
        return FileSystem(self.spark, path).data_files(path)

    def _bytes_at(self, path: str) -> int:
        return FileSystem(self.spark, path).bytes_at(path)

    def _relative(self, path: str) -> str:
        return (
            "." + path.removeprefix(self.root)
            if path.startswith(f"{self.root}/")
            else path
        )

    def _absolute(self, path: str) -> str:
        return self.root + path[1:] if path.startswith("./") else path

    def _manifest(self) -> dict:
        tables = {name: asdict(entry) for name, entry in self._tables.items()}
        return {"tables": tables, "properties": self.properties}


def _column_signatures(schema: StructType) -> set[str]:
    return {column.simpleString() for column in schema}


def _max_id(*ids: int | None) -> int | None:
    return max((value for value in ids if value is not None), default=None)
