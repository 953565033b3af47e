"""Read an operational table as a stream."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from freightmart.model.table import Table
from freightmart.sources.filesystem import FileSystem
from freightmart.sources.manifests import ManifestLog
from freightmart.sources.parquet import read_paths
from freightmart.sources.store import TableStore
from freightmart.sources.tables import ParquetFolder

# Split a backlog into about this many micro-batches, so an interruption loses only part of the work.
BACKLOG_BATCHES = 3


class SourceChangedError(RuntimeError):
    """Raised when rows a stream has already consumed were updated or deleted at the source."""


def read_feed(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under `path`, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_table_stream(
    source: ParquetFolder | TableStore, table: Table, target: TableStore
) -> DataFrame:
    """Read a table from `source` as a stream.

    A table stored as a plain directory is streamed in place, and later runs pick up its new files.
    Any other table is replayed from a directory in `target`, to which each run appends new rows.
    """
    spark, name = source.spark, table.name
    if isinstance(source, ParquetFolder) and source.is_folder(name):
        stream_source = source
    else:
        stream_source = target
        name = f"replayed_{table.name}"
        if name not in target:
            target.borrow(name, table.schema, [target.new_path(name)])
        _replay_new_rows(source, table, *target.paths(name))
    files_per_batch = ceil(len(stream_source[name].inputFiles()) / BACKLOG_BATCHES)
    return read_feed(spark, stream_source.paths(name)[0], table, files_per_batch)


def _replay_new_rows(
    source: ParquetFolder | TableStore, table: Table, replay_dir: str
) -> None:
    """Append the source rows that are not yet in `replay_dir`.

    A manifest there tracks the source files already copied, so normally only new files are read.
    Falls back to a row-level diff if one was replaced or a run stopped before writing its manifest.
    """
    spark = source.spark
    fs = FileSystem(source.spark, replay_dir)
    manifest_log = ManifestLog(fs, f"{replay_dir}/_fed")
    manifest = manifest_log.read() or {"originals": {}, "copies": []}
    source_files = {
        file: fingerprint
        for path in source.paths(table.name)
        for file, fingerprint in FileSystem(spark, path).data_files(path).items()
    }

    def list_replay_files() -> list[str]:
        data_files = fs.data_files(replay_dir) if fs.exists(replay_dir) else ()
        return sorted(file.rpartition("/")[2] for file in data_files)

    if manifest_log.version and manifest == {
        "originals": source_files,
        "copies": list_replay_files(),
    }:
        return
    if (
        manifest["copies"] == list_replay_files()
        and manifest["originals"].items() <= source_files.items()
    ):
        new_df = read_paths(
            spark, sorted(source_files.keys() - manifest["originals"]), table.schema
        )
    else:
        replayed_df = read_paths(spark, [replay_dir], table.schema)
        if not replayed_df.exceptAll(source[table.name]).isEmpty():
            raise SourceChangedError(
                f"Streamed {table.name} have changed; use a new target."
            )
        new_df = source[table.name].exceptAll(replayed_df)
    rows_per_batch = ceil(new_df.count() / BACKLOG_BATCHES)
    new_df.write.option("maxRecordsPerFile", rows_per_batch).mode("append").parquet(
        replay_dir
    )
    manifest_log.write({"originals": source_files, "copies": list_replay_files()})
