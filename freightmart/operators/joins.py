"""Join helpers for skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"
_MAX_ID_RANGES = 32
_MAX_BROADCAST_ROWS = 1_000_000


def join_skewed(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step reuses the join's partitioning. Joining to an aggregate on the same key, or grouping by
    that key afterwards, silently disables the optimization. Adding the key's hash to the join
    condition forces dedicated shuffles for the join. A small enough side is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    return (
        rows.withColumn(_KEY_HASH, key_hash)
        .join(other.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how)
        .drop(_KEY_HASH)
    )


def join_counted(
    rows: DataFrame, keys: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Broadcast-join the narrow table `keys` if its row count allows, else use `join_skewed`.

    Spark estimates the size of `keys` from its source files, so it would otherwise shuffle `rows`
    even when `keys` is small enough to broadcast.
    """
    broadcast_enabled = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    if broadcast_enabled and keys.count() <= _MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), on, how)
    return join_skewed(rows, keys, on, how)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, joining on all of its columns.

    Skewed partitions can be split as in `join_skewed`, but no hash column is added to the shuffle.
    """
    key_columns = keys.columns
    aliases = [f"_other_{name}" for name in keys.columns]
    conditions = [
        F.col(name) == F.col(alias) for name, alias in zip(key_columns, aliases)
    ]
    return rows.join(
        keys.toDF(*aliases),
        [*conditions, F.hash(*key_columns) == F.hash(*aliases)],
        "left_anti",
    )


def semi_join_batch(batch_df: DataFrame, table: DataFrame, *on: str) -> DataFrame:
    """Return the rows of `table` whose join key appears in `batch_df`.

    Use this as a pre-filter before an outer or anti join: a small batch can be broadcast, so the
    large table is scanned but not shuffled.
    """
    return join_skewed(table, batch_df.select(*on).distinct(), on, "left_semi")


def build_id_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate from a few ranges that together cover every ID in the batch's `column`.

    Unlike a join, the predicate is pushed down to the scan, which can skip non-matching row groups.
    """
    ids = batch_df.select(column).dropna()
    min_id, max_id = ids.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return F.lit(False)
    bucket_width = (max_id - min_id) // _MAX_ID_RANGES + 1
    ranges_df = ids.groupBy(F.floor(F.col(column) / bucket_width)).agg(
        F.min(column), F.max(column)
    )
    predicates = (
        f"{column} >= {lower} AND {column} <= {upper}"
        for _, lower, upper in ranges_df.collect()
    )
    return F.expr(" OR ".join(sorted(predicates)))


def add_exists_flag(
    rows: DataFrame, column: str, ids: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, which is true if `column` is in `ids` and null otherwise.

    `ids` must have a single column of unique values.
    """
    return join_skewed(
        rows, ids.toDF(column).withColumn(flag_column, F.lit(True)), column
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by name, optionally filling missing columns with nulls."""
    return reduce(lambda acc, other: acc.unionByName(other, fill_missing), dfs)
