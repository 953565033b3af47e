"""Skew-tolerant window aggregates over the preceding rows of each key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from freightmart.operators.joins import join_skewed
from freightmart.sources.scratch import materialize, write_scratch

MAX_GROUP_ROWS = 50_000
_BLOCK = "_block"


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than `max_rows` rows, or None if there are none."""
    hot_keys_df = (
        rows.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)
    )
    write_result = write_scratch(hot_keys_df)
    return write_result.read() if write_result.rows else None


@dataclass(frozen=True)
class OrderedGroups:
    """Running aggregates over ordered groups, with large groups split into blocks.

    A regular window sorts all rows of a key in one task. Here, large groups are range-partitioned
    into blocks; the window runs within each block and is combined with the aggregate of the
    preceding blocks. Small groups (usually all of them) only need a regular window.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Deduplicate `rows` and group them by `keys`.

        Keys must be non-null, and only exact duplicates may tie in `order`.
        """

        def deduplicate(df: DataFrame) -> DataFrame:
            # Duplicates share a key, so deduplication reuses the shuffle the window already needs.
            return df.repartition(*keys).distinct()

        hot_keys_df = find_hot_keys(rows, keys, MAX_GROUP_ROWS)
        if hot_keys_df is None:
            return cls(deduplicate(rows), keys, order)
        # Range boundaries are resampled on every evaluation, so materialize to keep blocks stable.
        blocks_df = materialize(
            join_skewed(rows, hot_keys_df, keys, "left_semi")
            .distinct()
            .repartitionByRange(*keys, *order)
            .withColumn(_BLOCK, F.spark_partition_id() + 1)
        )
        small_groups_df = deduplicate(
            join_skewed(rows, hot_keys_df, keys, "left_anti")
        ).withColumn(_BLOCK, F.lit(0))
        return cls(small_groups_df.unionByName(blocks_df), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_BLOCK)

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null `value` among the preceding rows in the group."""
        return self._with_running(
            name, value, lambda column: F.last(column, True), F.coalesce
        )

    def with_count_before(self, name: str) -> "OrderedGroups":
        """Add the number of preceding rows in the group."""
        return self.with_sum_before(name, F.lit(1))

    def with_sum_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of `value` over the preceding rows in the group."""
        summed = self._with_running(name, value, F.sum, _add)
        return replace(summed, frame=summed.frame.fillna(0, name))

    def _with_running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        if _BLOCK not in self.frame.columns:
            running_agg = aggregate(value).over(
                _preceding_rows_window(self.keys, self.order)
            )
            return replace(self, frame=self.frame.withColumn(name, running_agg))

        block_keys = [*self.keys, _BLOCK]
        partial_df = self.frame.withColumn(
            name, aggregate(value).over(_preceding_rows_window(block_keys, self.order))
        )
        is_last = (
            F.lead(_BLOCK)
            .over(Window.partitionBy(*block_keys).orderBy(*self.order))
            .isNull()
        )
        block_total = combine(value, F.col(name))
        prefix_agg_df = (
            partial_df.filter(F.col(_BLOCK) > 0)
            .withColumn("_is_last", is_last)
            .filter("_is_last")
            .select(
                *block_keys,
                aggregate(block_total)
                .over(_preceding_rows_window(self.keys, [_BLOCK]))
                .alias("_in"),
            )
        )
        joined_df = partial_df.join(materialize(prefix_agg_df), block_keys, "left")
        combined_df = joined_df.withColumn(
            name, combine(F.col(name), F.col("_in"))
        ).drop("_in")
        return replace(self, frame=combined_df)


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add(later: Column, earlier: Column) -> Column:
    return F.zeroifnull(later) + F.zeroifnull(earlier)
