"""Tests that rows already in the store are not shuffled again. All test data is synthetic."""

from collections.abc import Callable
from uuid import uuid4

import pytest

from freightmart.ingest.checks import find_key_conflicts
from freightmart.model.business import DEFAULT_AS_OF
from freightmart.operators import joins
from freightmart.operators.id_sets import (
    count_distinct_ids,
    build_id_bitmap,
    filter_by_ids,
    exclude_ids,
)
from freightmart.plans.build import load_missing_rows
from freightmart.plans.jobs import audit_warehouse
from freightmart.session import overridden
from freightmart.sources.literals import create_literal_df
from freightmart.sources.store import TableStore
from tests.support import (
    SMALL_DATA_SKEW_CONF,
    csv_lines,
    get_executed_plan,
    collect_sorted_rows,
    write_source,
)

NUM_ROWS = 10_000
FACT_TABLES = ("fact_shipments", "fact_invoices")
EDGE_CASE_IDS = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**40, 2**63 - 1]


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    """Count the rows `action` shuffles when a table of `NUM_ROWS` ids is too large to broadcast."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
            action()
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session Spark evicts skipped stages first. They wrote no shuffle data, so omit them.
    stage_ids = [stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)]
    assert stage_ids
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write source tables in which only the last shipment and invoice have an unknown client."""
    rows = [{"client_id": 1}] * (NUM_ROWS - 1) + [{"client_id": 2}]
    return write_source(
        spark,
        tmp_path_factory.mktemp("source"),
        client_accounts=[{"city": "Almaty"}],
        shipments=rows,
        shipment_items=[{"shipment_id": n + 1} for n in range(NUM_ROWS)],
        invoices=rows,
    )


@pytest.fixture(scope="module")
def warehouse(spark, source, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    load_missing_rows(source, store, DEFAULT_AS_OF, FACT_TABLES)
    return store


def test_refresh_does_not_shuffle_stored_facts(spark, source, warehouse):
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: load_missing_rows(source, warehouse, DEFAULT_AS_OF, FACT_TABLES)
    )
    assert shuffled_row_count < NUM_ROWS / 10
    assert [warehouse[name].count() for name in FACT_TABLES] == [NUM_ROWS - 1] * 2
    assert (
        collect_sorted_rows(warehouse["migration_errors"], "source_id")
        == [(str(NUM_ROWS),)] * 4
    )


def test_audit_does_not_shuffle_rows_that_were_never_rejected(spark, source, warehouse):
    def check_audit() -> None:
        audit_df = audit_warehouse(spark, warehouse.root, source.root)
        rejects_df = audit_df.filter("run_no = 1 AND errors_logged > 0").drop(
            "run_no", "run_id"
        )
        assert collect_sorted_rows(rejects_df) == [
            (f"dwh.{name}", 1, 0, 1, NUM_ROWS - 1) for name in sorted(FACT_TABLES)
        ]

    assert count_shuffled_rows(spark, check_audit) < NUM_ROWS / 10


def test_key_conflict_check_does_not_shuffle_stored_ids(spark, tmp_path):
    max_stored_id = 20 * NUM_ROWS
    lines = [
        f"{n},1,,created,,,2026-01-01 00:00:00"
        for n in range(max_stored_id, max_stored_id + 2_000)
    ]
    tables = write_source(spark, tmp_path, csv_lines=csv_lines(delivery_events=lines))
    stored_tables = {name: tables[name] for name in tables.names()}
    stored_tables["delivery_events"] = spark.range(1, max_stored_id + 1).toDF(
        "event_id"
    )

    def check_conflicts() -> None:
        conflicts_df = find_key_conflicts(tables["csv_lines"], stored_tables)
        assert collect_sorted_rows(
            conflicts_df, "key_name", "lines_sharing", "stored"
        ) == [("event_id", 1, True)]

    assert count_shuffled_rows(spark, check_conflicts) < max_stored_id / 10


def test_count_distinct_ids_does_not_shuffle_every_id(spark):
    tables = {
        "serial": spark.range(NUM_ROWS),
        "odd": create_literal_df(
            spark, [(n,) for n in [None, *EDGE_CASE_IDS] * 2], "id bigint"
        ),
        "empty": spark.range(0),
    }

    def check_counts() -> None:
        assert count_distinct_ids(tables) == {
            "serial": NUM_ROWS,
            "odd": len(EDGE_CASE_IDS) + 1,
            "empty": 0,
        }

    assert count_shuffled_rows(spark, check_counts) < NUM_ROWS / 10


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_id_bitmap_filters_are_exact_for_edge_case_ids(spark, threshold):
    df = create_literal_df(
        spark, [(n,) for n in [None, *EDGE_CASE_IDS] * 2], "id bigint"
    )
    members_df = create_literal_df(
        spark, [(n,) for n in [None, *EDGE_CASE_IDS[::2]] * 2], "id bigint"
    )
    id_bitmap = build_id_bitmap(members_df, "id")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        matched = collect_sorted_rows(filter_by_ids(df, "id", id_bitmap))
        unmatched = collect_sorted_rows(exclude_ids(df, "id", id_bitmap))
    assert matched == [(n,) for n in sorted(EDGE_CASE_IDS[::2] * 2)]
    assert unmatched == [(n,) for n in [None, None, *sorted(EDGE_CASE_IDS[1::2] * 2)]]


def test_join_counted_broadcasts_only_within_the_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 5)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        for num_keys in (5, 6):
            joined_df = joins.join_counted(
                spark.range(9), spark.range(num_keys), "id", "inner"
            )
            assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == (
                num_keys == 5
            )
            assert collect_sorted_rows(joined_df) == [(n,) for n in range(num_keys)]


def test_anti_join_splits_a_hot_key_across_tasks(spark):
    skewed_df = spark.range(15_000, numPartitions=8).selectExpr(
        "id", "IF(id < 6000, id, 1) AS key"
    )
    with overridden(spark, SMALL_DATA_SKEW_CONF):
        result_df = (
            joins.anti_join(skewed_df, spark.range(2, 6_000).toDF("key"))
            .groupBy("key")
            .sum("id")
        )
        assert "skew=true" in get_executed_plan(result_df)
        assert collect_sorted_rows(result_df) == [
            (0, 0),
            (1, 1 + sum(range(6_000, 15_000))),
        ]
