"""Row counts and exact order statistics that avoid sorting entire groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightmart.operators.joins import union_all
from freightmart.sources.scratch import materialize


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, computed in a single job."""
    names_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(names_df.groupBy("name").count().collect())


def compute_distribution_stats(
    df: DataFrame, keys: Sequence[str], value_column: str, bucket_width: int
) -> DataFrame:
    """Compute the `count`, `total`, `maximum` and exact lower `median` of integers per key.

    Builds a histogram, then uses cumulative counts over buckets of `bucket_width` to locate the
    median bucket. Only that bucket's distinct values are sorted. The size of both windows is
    bounded by the value range rather than the row count.
    """
    counts_df = df.groupBy(*keys, F.col(value_column).alias("value")).agg(
        F.count("*").alias("n")
    )
    histogram_df = materialize(counts_df).withColumn(
        "bucket", F.expr(f"value div {bucket_width}")
    )
    key_window = Window.partitionBy(*keys)

    buckets_df = histogram_df.groupBy(*keys, "bucket").agg(
        F.sum("n").alias("size"),
        F.expr("sum(CAST(value AS decimal(19,0)) * n) AS subtotal"),
        F.max("value").alias("highest"),
    )
    median_bucket_df = (
        buckets_df.withColumns(
            {
                "count": F.sum("size").over(key_window),
                "total": F.sum("subtotal").over(key_window),
                "maximum": F.max("highest").over(key_window),
                "below": F.sum("size").over(key_window.orderBy("bucket"))
                - F.col("size"),
            }
        )
        .withColumn("rank_in_bucket", F.expr("(count + 1) div 2 - below"))
        .filter("rank_in_bucket BETWEEN 1 AND size")
    )
    return (
        histogram_df.join(median_bucket_df, [*keys, "bucket"])
        .withColumn("reached", F.sum("n").over(key_window.orderBy("value")))
        .filter("rank_in_bucket BETWEEN reached - n + 1 AND reached")
        .select(*keys, "count", "total", "maximum", F.col("value").alias("median"))
    )
