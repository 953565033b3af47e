"""Find orphan files that the latest version of a store does not reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.sources.literals import create_literal_df
from freightmart.sources.store import TableStore


def find_unused_files(store: TableStore) -> DataFrame:
    """Return the `path`, `bytes` and `written_at` of every unreferenced data file in the store.

    These are superseded files and the output of failed runs. External files that the store
    references are never included. Nothing is deleted: only the owner knows whether a running job,
    a reader of an earlier version or another store that references these files still needs them.
    """
    if not store.version:
        raise FileNotFoundError(f"{store.root} is not a store")
    paths = [(path,) for name in store.names() for path in store.paths(name)]
    referenced = create_literal_df(store.spark, paths, "listed string")
    all_files = store.spark.read.load(
        store.root, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    parent_folder = F.regexp_replace("path", "/[^/]*$", "")
    return (
        all_files.join(referenced, F.col("path") == F.col("listed"), "left_anti")
        .join(referenced, parent_folder == F.col("listed"), "left_anti")
        .selectExpr("path", "length AS bytes", "modificationTime AS written_at")
    )
