"""Export tables for downstream tools, each as a plain CSV or Parquet dataset."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from freightmart.concurrency import map_concurrently
from freightmart.sources.filesystem import FileSystem
from freightmart.sources.manifests import ManifestLog

# By default Spark trims text, escapes with backslashes, and drops microseconds and quoted NULs.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT | {"nullValue": "", "emptyValue": '""'},
}

# Marker file that distinguishes exported folders from anything else under the target.
_EXPORT_MARKER = "_export"


class Export:
    """A set of datasets, each at `<target>/<table>`, that replaces the previous export.

    Tables are staged, then renamed into place once all are complete. Replaced tables are archived
    under `<target>/_replaced`. The latest manifest in `<target>/_exports` lists the tables.
    """

    def __init__(self, spark: SparkSession, target: str, file_format: str):
        if file_format not in _WRITE_OPTIONS:
            raise ValueError(f"file_format must be one of {sorted(_WRITE_OPTIONS)}")
        self._spark = spark
        self._target = target
        self._file_format = file_format
        self._files = FileSystem(spark, target)
        self._manifests = ManifestLog(self._files, f"{target}/_exports")
        self._name = f"{self._manifests.version + 1}-{uuid4().hex[:8]}"
        self._folder = f"{target}/_staged/{self._name}"

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        def write_table(name: str) -> None:
            options = _WRITE_OPTIONS[self._file_format]
            tables[name].write.save(
                f"{self._folder}/{name}", self._file_format, **options
            )
            self._files.create_text(
                f"{self._folder}/{name}/{_EXPORT_MARKER}", self._name
            )

        map_concurrently(self._spark, write_table, tables)

    def read(self, name: str, schema: str) -> DataFrame:
        """Read back a staged table. Each file is one task's output, so it needs no splitting."""
        reader = self._spark.read.format(self._file_format).schema(schema)
        if self._file_format == "csv":
            # Spark reads `""` as null unless another null marker is set, so pass an unused one.
            reader = reader.options(
                **_CSV_DIALECT, multiLine=True, nullValue=uuid4().hex, mode="FAILFAST"
            )
        return reader.load(f"{self._folder}/{name}")

    def publish(self, row_counts: Mapping[str, int]) -> None:
        """Move staged tables into place. Fail rather than replace a path that no export wrote."""
        target_paths = {name: f"{self._target}/{name}" for name in row_counts}
        existing_tables = [
            name for name, path in target_paths.items() if self._files.exists(path)
        ]
        for name in existing_tables:
            if not self._files.exists(f"{target_paths[name]}/{_EXPORT_MARKER}"):
                raise FileExistsError(
                    f"{target_paths[name]} is not part of an earlier export"
                )
        for name, path in target_paths.items():
            if name in existing_tables:
                self._files.rename(
                    path, f"{self._target}/_replaced/by-{self._name}/{name}"
                )
            self._files.rename(f"{self._folder}/{name}", path)
        self._manifests.write({"format": self._file_format, "tables": dict(row_counts)})
