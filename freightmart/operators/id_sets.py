"""Exact sets of integer IDs, stored as bitmaps with one row per block of 64 IDs.

Dense IDs, such as sequential ones, produce a bitmap small enough to broadcast, so tables can be
filtered without a shuffle. Sparse IDs take one row each and fall back to a regular shuffle join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.operators.joins import union_all
from freightmart.sources.scratch import materialize


def build_id_bitmap(df: DataFrame, column: str, *group_columns: str) -> DataFrame:
    """Build a bitmap of the IDs in `column`, grouped by `group_columns`.

    The result is materialized so that the planner knows its size when joining.
    """
    return materialize(_build_bitmap_blocks(df, column, *group_columns))


def filter_by_ids(df: DataFrame, column: str, bitmap_df: DataFrame) -> DataFrame:
    """Return the rows whose `column` is in a `build_id_bitmap` result. Nulls never match."""
    return df.join(bitmap_df, _is_member(column), "left_semi")


def exclude_ids(df: DataFrame, column: str, bitmap_df: DataFrame) -> DataFrame:
    """Return the rows whose `column` is null or not in a `build_id_bitmap` result."""
    return df.join(bitmap_df, _is_member(column), "left_anti")


def count_distinct_ids(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the distinct IDs in the first column of each table. Null counts as one value."""
    blocks_df = union_all(
        _build_bitmap_blocks(df, df.columns[0]).select(
            F.lit(name).alias("name"), "_bits"
        )
        for name, df in tables.items()
    )
    counts_df = blocks_df.groupBy("name").agg(
        F.expr("sum(coalesce(bit_count(_bits), 1))")
    )
    return dict.fromkeys(tables, 0) | dict(counts_df.collect())


def _build_bitmap_blocks(df: DataFrame, column: str, *group_columns: str) -> DataFrame:
    return df.groupBy(*group_columns, F.shiftright(column, 6).alias("_block")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS _bits")
    )


def _is_member(column: str) -> Column:
    return F.expr(
        f"shiftright({column}, 6) = _block AND bit_get(_bits, int({column} & 63)) = 1"
    )
