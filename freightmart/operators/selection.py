"""Row selection: deduplication, latest record per key and top N."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_feed(
    feed_df: DataFrame, id_column: str, *columns: str | Column
) -> DataFrame:
    """Select the ID and `columns` and deduplicate. Rows with the same ID must be exact duplicates.

    Only the selected columns are shuffled, and duplicates are dropped map-side first.
    """
    return feed_df.select(id_column, *columns).distinct()


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return `columns` from each key's latest row by `order_by`, plus any extra `aggregates`.

    Unlike a ranking window, this partially aggregates hot keys before the shuffle.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def get_top_n(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the first `limit` rows by `order_by`, with a 1-based `position` as the first column.

    Each task keeps only its local top rows, so the global window sees at most `limit` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")
