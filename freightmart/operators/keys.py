"""Generate surrogate keys and row numbers without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightmart.sources.scratch import materialize


def with_surrogate_key(df: DataFrame, name: str, after: int | None) -> DataFrame:
    """Prepend a unique surrogate key greater than `after` (or 0), without shuffling the rows.

    The initial load (`after` is None) leaves gaps between partitions to avoid counting rows.
    Appends use consecutive keys, so keys grow with the row count rather than the number of appends.

    Key assignment is non-deterministic if a task is recomputed. Write the result first, and have
    all downstream steps read the keys from the written output.
    """
    if after is None:
        return df.select((F.monotonically_increasing_id() + 1).alias(name), "*")
    return _add_row_numbers_by_partition(df, name, after).select(name, *df.columns)


def add_row_numbers(
    df: DataFrame, name: str, *order_by: Column | str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after` + 1. `order_by` must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return _add_row_numbers_by_partition(sorted_df, name, after)


def _add_row_numbers_by_partition(df: DataFrame, name: str, after: int) -> DataFrame:
    """Number rows within each partition, then add offsets derived from the partition sizes."""
    index_columns = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(df.withColumns(index_columns))
    offsets_df = compute_block_offsets(indexed_df, [], "_range", "_slot")
    return (
        indexed_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(name, F.col("_slot") + F.col("_offset") + after)
        .drop("_range", "_slot", "_offset")
    )


def compute_block_offsets(
    df: DataFrame, keys: list[str], block_column: str, index_column: str
) -> DataFrame:
    """Compute the `_offset` that maps each block's consecutive indexes to 1-based ranks per key."""
    running_window = Window.partitionBy(*keys).orderBy(block_column)
    blocks_df = df.groupBy(*keys, block_column).agg(
        F.count("*").alias("size"), F.max(index_column).alias("last")
    )
    offset = F.sum("size").over(running_window) - F.col("last")
    return blocks_df.select(*keys, block_column, offset.alias("_offset"))
