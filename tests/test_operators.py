"""Tests that compare the skew-safe operators with plain Python reference implementations."""

from collections import defaultdict
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from freightmart.operators import ordered
from freightmart.operators.counting import compute_distribution_stats
from freightmart.operators.joins import join_skewed, build_id_range_filter
from freightmart.operators.keys import add_row_numbers, with_surrogate_key
from freightmart.operators.selection import get_latest_per_key, get_top_n
from freightmart.session import overridden
from freightmart.sources.literals import create_literal_df
from tests.support import SMALL_DATA_SKEW_CONF, get_executed_plan, collect_sorted_rows

NO_PARTITION_COALESCING_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


@pytest.mark.parametrize(
    "max_group_rows", [10_000, 20, 0], ids=["whole", "hot", "all split"]
)
def test_previous_value_and_running_count_are_independent_of_group_splitting(
    spark, monkeypatch, max_group_rows
):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", max_group_rows)
    rng = Random(1)
    # The hot key's values are sparse enough that some blocks contain only nulls.
    rows = [(0, n, n if n in (3, 250) else None) for n in range(400)]
    rows += [(rng.randint(1, 30), n, rng.choice([None, n])) for n in range(200)]
    expected = []
    last_non_null = {}
    row_counts = defaultdict(int)
    for key, position, value in sorted(rows):
        expected.append((key, position, value, last_non_null.get(key), row_counts[key]))
        row_counts[key] += 1
        last_non_null[key] = last_non_null.get(key) if value is None else value

    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    with overridden(spark, NO_PARTITION_COALESCING_CONF):
        df = create_literal_df(spark, rows, "key int, position int, value int")
        groups = ordered.OrderedGroups.of(df, ["key"], ["position"])
        result = groups.with_previous("previous", F.col("value")).with_count_before(
            "before"
        )
        assert collect_sorted_rows(result.rows) == expected


def test_skewed_group_is_split_even_when_all_timestamps_are_equal(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", 100)
    df = spark.range(8_000).selectExpr("0 AS key", "0 AS time", "id")
    with overridden(spark, NO_PARTITION_COALESCING_CONF):
        groups = ordered.OrderedGroups.of(df, ["key"], ["time", "id"])
    assert (
        max(
            size
            for _, size in collect_sorted_rows(groups.frame.groupBy("_block").count())
        )
        < 2_000
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = Random(2).sample(range(-10_000, 10_000), 3_000)
    df = create_literal_df(
        spark, [(value,) for value in values], "value int"
    ).repartition(5)
    with overridden(spark, NO_PARTITION_COALESCING_CONF):
        numbered_df = add_row_numbers(df, "number", F.desc("value"), after=40)
    assert collect_sorted_rows(numbered_df, "number", "value") == list(
        enumerate(sorted(values, reverse=True), 41)
    )


def test_surrogate_keys_are_unique_and_start_after_existing_keys(spark):
    keys = collect_sorted_rows(
        with_surrogate_key(spark.range(100, numPartitions=7), "key", after=41), "key"
    )
    assert keys == [(n,) for n in range(42, 142)]


def test_distribution_stats_include_exact_lower_median(spark):
    rng = Random(3)
    groups = {
        size: [rng.randint(-40, 90) for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 501)
    }
    groups[0] = [7] * 30
    df = create_literal_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key int, x bigint",
    )
    expected = [
        (key, len(values), sum(values), max(values), median_low(values))
        for key, values in sorted(groups.items())
    ]
    assert (
        collect_sorted_rows(
            compute_distribution_stats(df, ["key"], "x", bucket_width=10)
        )
        == expected
    )


def test_latest_per_key_preserves_nulls(spark):
    df = create_literal_df(
        spark,
        [(1, 5, 1, "old"), (1, 5, 2, None), (2, 1, 9, "only")],
        "key int, at int, id int, text string",
    )
    assert collect_sorted_rows(
        get_latest_per_key(df, ["key"], ["at", "id"], ["text"])
    ) == [(1, None), (2, "only")]


def test_top_n_avoids_a_global_sort(spark):
    top_df = get_top_n(
        spark.range(100, numPartitions=4).selectExpr("id % 37 AS x", "id"),
        3,
        F.desc("x"),
        "id",
    )
    assert collect_sorted_rows(top_df) == [(1, 36, 36), (2, 36, 73), (3, 35, 35)]
    assert "Exchange" not in get_executed_plan(top_df)


def test_join_skewed_splits_a_hot_key_that_a_plain_join_does_not(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(30_000).groupBy(F.expr("id % 20000 AS key")).count()
    with overridden(spark, SMALL_DATA_SKEW_CONF):
        plain_join_df, skew_join_df = (
            joined_df.groupBy("key").sum("id", "count")
            for joined_df in (
                skewed_df.join(lookup_df, "key", "left"),
                join_skewed(skewed_df, lookup_df, "key"),
            )
        )
        assert "skew=true" not in get_executed_plan(plain_join_df)
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert collect_sorted_rows(skew_join_df) == collect_sorted_rows(plain_join_df)


def test_id_range_filter_covers_batch_ids_and_skips_large_gaps(spark):
    batch_df = create_literal_df(
        spark, [(-5,), (None,), (10,), (12,), (9_000,)], "id bigint"
    )
    table_df = spark.range(-100, 10_000)
    assert collect_sorted_rows(
        table_df.filter(build_id_range_filter(batch_df, "id"))
    ) == [(-5,), (10,), (11,), (12,), (9_000,)]
    assert table_df.filter(
        build_id_range_filter(batch_df.filter("id IS NULL"), "id")
    ).isEmpty()
