"""Write DataFrames to new Parquet folders, observing metrics on write to avoid a second pass."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightmart.sources.filesystem import FileSystem

_LABEL_COLUMN = "part"
_YEAR_COLUMN = "of_year"


@dataclass(frozen=True)
class Part:
    """A written Parquet folder, with its row count and, if an ID column was given, its max ID."""

    spark: SparkSession
    path: str
    schema: StructType
    rows: int
    last_id: int | None
    subfolders: tuple[str, ...] = ()

    @property
    def paths(self) -> list[str]:
        """The folders that contain rows."""
        return list(self.subfolders or [self.path]) if self.rows else []

    def read(self) -> DataFrame:
        return read_parts([self])


def read_paths(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet files or folders with an explicit schema. No paths yield an empty DataFrame."""
    return spark.read.schema(schema).parquet(*paths)


def read_parts(parts: list[Part]) -> DataFrame:
    """Read one or more parts that share a schema."""
    return read_paths(
        parts[0].spark, [p for part in parts for p in part.paths], parts[0].schema
    )


def write_part(df: DataFrame, path: str, id_column: str | None = None) -> Part:
    """Write `df` to `path`, which must not exist yet."""
    observation = Observation()
    df.observe(
        observation, *_build_part_metrics("all", "true", id_column)
    ).write.parquet(path)
    return _part_from_metrics(df, path, observation.get, "all")


def write_partitioned_by_year(
    df: DataFrame, path: str, id_column: str | None, date_key: str
) -> Part:
    """Write `df` to `path`, partitioned by the year of the yyyyMMdd `date_key` and sorted by date.

    Rows are rebalanced by month. Adaptive query execution splits a skewed month across tasks.
    """
    observation = Observation()
    with_year = (
        df.withColumn("_month", F.expr(f"{date_key} div 100"))
        .hint("rebalance", "_month")
        .select(*df.columns, F.expr(f"{date_key} div 10000 AS {_YEAR_COLUMN}"))
        .observe(observation, *_build_part_metrics("all", "true", id_column))
    )
    with_year.sortWithinPartitions(_YEAR_COLUMN, date_key).write.partitionBy(
        _YEAR_COLUMN
    ).parquet(path)
    year_paths = tuple(sorted(FileSystem(df.sparkSession, path).data_files(path)))
    return replace(
        _part_from_metrics(df, path, observation.get, "all"), subfolders=year_paths
    )


def parse_partition_year(path: str) -> int | None:
    """Return the partition year of a path written by `write_partitioned_by_year`, else None."""
    _, separator, suffix = path.rpartition(f"/{_YEAR_COLUMN}=")
    return int(suffix.partition("/")[0]) if separator else None


def write_parts(
    df: DataFrame,
    path: str,
    label: Column,
    labels: Iterable[str],
    id_column: str | None = None,
) -> dict[str, Part]:
    """Partition `df` by `label` into one subfolder of `path` for each of `labels`, in one pass.

    Used to split valid and invalid rows without recomputing them. Labels must be plain identifiers.
    """
    labels = list(labels)
    metric_exprs = [
        m
        for name in labels
        for m in _build_part_metrics(name, f"{_LABEL_COLUMN} = '{name}'", id_column)
    ]
    observation = Observation()
    labelled = df.withColumn(_LABEL_COLUMN, label).observe(observation, *metric_exprs)
    labelled.write.partitionBy(_LABEL_COLUMN).parquet(path)
    metrics = observation.get
    return {
        name: _part_from_metrics(df, f"{path}/{_LABEL_COLUMN}={name}", metrics, name)
        for name in labels
    }


def _build_part_metrics(
    name: str, condition: str, id_column: str | None
) -> list[Column]:
    # These metrics are observed in the write stage, where Spark counts a retried task only once.
    id_expr = id_column or "CAST(NULL AS bigint)"
    return [
        F.expr(f"count(IF({condition}, 1, NULL)) AS rows_{name}"),
        F.expr(f"max(IF({condition}, {id_expr}, NULL)) AS last_id_{name}"),
    ]


def _part_from_metrics(df: DataFrame, path: str, metrics: dict, name: str) -> Part:
    row_count = metrics[f"rows_{name}"]
    last_id = metrics[f"last_id_{name}"]
    return Part(df.sparkSession, path, df.schema, row_count, last_id)
