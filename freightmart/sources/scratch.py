"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from freightmart.sources.filesystem import FileSystem
from freightmart.sources.parquet import Part, write_part

_lock = Lock()
_application_folders: dict[str, str] = {}
_intermediate_parts: ContextVar[list[Part]] = ContextVar("passing_tables")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage whose contents are deleted on application exit."""
    with _lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _application_folders:
            fs = FileSystem(spark, checkpoint_dir)
            _application_folders[checkpoint_dir] = fs.temporary_folder(
                checkpoint_dir, "freightmart"
            )
    return f"{_application_folders[checkpoint_dir]}/{prefix}-{uuid4().hex}"


def write_scratch(df: DataFrame) -> Part:
    """Write `df` to a scratch table."""
    part = write_part(df, new_scratch_path(df.sparkSession, "rows"))
    _intermediate_parts.get([]).append(part)
    return part


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage, so later joins are planned with its actual size."""
    return write_scratch(df).read()


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate scratch tables it wrote."""
    intermediates: list[Part] = []
    token = _intermediate_parts.set(intermediates)
    try:
        result = write_scratch(compute())
        intermediates.pop()
    finally:
        _intermediate_parts.reset(token)
        for part in intermediates:
            FileSystem(part.spark, part.path).remove(part.path)
    _intermediate_parts.get([]).append(result)
    return result.read()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="freightmart-"))
    return sc.getCheckpointDir()
