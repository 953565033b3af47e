"""Tests for bulk inserts, updates and deletes on stored tables."""

from datetime import datetime
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from freightmart.changes import jobs, locking
from freightmart.changes.claims import find_rejected_claims
from freightmart.changes.deletes import delete_rows
from freightmart.changes.inserts import insert_rows
from freightmart.changes.updates import update_rows, update_where
from freightmart.functions.dates import timestamp_literal
from freightmart.model.operational import (
    OPERATIONAL_TABLES,
    SHIPMENT_ITEMS,
    SHIPMENTS,
    VEHICLES,
)
from freightmart.operators import ordered
from freightmart.quality.jobs import check_stored_keys
from freightmart.quality.stored import find_orphaned_references
from freightmart.session import overridden
from freightmart.sources.leftovers import find_unused_files
from freightmart.sources.literals import create_literal_df
from freightmart.sources.tables import open_working_copy
from tests.support import (
    records,
    collect_sorted_rows,
    collect_formatted_rows,
    write_source,
)

NOON = datetime(2026, 6, 1, 12)


@pytest.mark.parametrize("max_edits", [1_000, 10], ids=["as arrays", "by joins"])
def test_optimistic_locking_matches_sequential_execution(spark, monkeypatch, max_edits):
    monkeypatch.setattr(locking, "MAX_EDITS_PER_ARRAY", max_edits)
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", 30)
    rng = Random(7)
    # Row 0 has a long version chain among many edits with stale or future base versions.
    # No edit of row 1 matches its stored version.
    edits = [
        (0, n // 3, rng.choice([3, n // 8 + rng.randint(1, 4)])) for n in range(400)
    ]
    edits += [(1, n, 4 + n) for n in range(20)]
    edits += [
        (rng.randint(2, 40), rng.randint(0, 3), rng.randint(2, 5)) for _ in range(200)
    ]
    edits = [
        (row_id, ts, change_id, base_version, 3)
        for change_id, (row_id, ts, base_version) in enumerate(edits)
    ]

    expected, versions = [], {}
    for row_id, _, change_id, base_version, stored_version in sorted(edits):
        if base_version == versions.setdefault(row_id, stored_version):
            versions[row_id] += 1
            expected.append((change_id,))
    assert versions[0] > 12

    schema = "row_id int, changed_at int, change_id bigint, base_version int, stored_version int"
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        accepted_df = locking.find_successful_edits(
            create_literal_df(spark, edits, schema), "row_id"
        )
        assert collect_sorted_rows(accepted_df) == sorted(expected)


def test_updates_modify_only_target_columns_and_record_rejections(
    spark, tmp_path, store
):
    feed = records(
        "change_kind shipment_id status changed_at",
        ("shipment_update", 1, "returned", "2025-01-02"),
        ("shipment_update", 1, "pending", "2025-01-01"),
        ("shipment_update", 2, "lost", "2025-01-01"),
        ("shipment_update", 2, None, "2025-01-01"),
        ("shipment_update", 9, "pending", "2025-01-01"),
    )
    shipments = [{"delivered_at": "2024-05-05", "notes": "keep"}, {}]
    source = write_source(
        spark, tmp_path / "source", shipments=shipments, change_feed=feed
    )
    assert collect_formatted_rows(
        jobs.apply_shipment_updates(spark, source.root, store.root)
    ) == [
        (1, "returned", None, "2025-01-02 00:00:00", 3),
        (2, "pending", None, None, 1),
    ]
    snapshot = store.reopen()
    updated_columns = ("status", "delivered_at", "updated_at", "version")
    assert collect_sorted_rows(
        snapshot["shipments"].drop(*updated_columns)
    ) == collect_sorted_rows(source["shipments"].drop(*updated_columns))
    assert collect_sorted_rows(snapshot["refused_changes"]) == [
        (3, "shipments", "domain: status", "change_feed"),
        (4, "shipments", "missing: status", "change_feed"),
        (5, "shipments", "unknown: shipment_id", "change_feed"),
    ]


def test_rerun_applies_only_new_updates(spark, tmp_path, store):
    update = {
        "change_kind": "shipment_update",
        "shipment_id": 1,
        "status": "in_transit",
    }
    for run, num_updates in enumerate((2, 2, 3)):
        source = write_source(
            spark,
            tmp_path / str(run),
            shipments=[{}],
            change_feed=[update] * num_updates,
        )
        shipments_df = jobs.apply_shipment_updates(spark, source.root, store.root)
        assert collect_sorted_rows(shipments_df, "version") == [(1 + num_updates,)]


def test_mark_overdue_invoices_is_idempotent(spark, tmp_path, store):
    invoices = records(
        "due_at status",
        ("2026-05-31", "unpaid"),
        ("2026-06-01", "unpaid"),
        ("2020-01-01", "paid"),
    )
    source = write_source(spark, tmp_path / "source", invoices=invoices)
    for expected_changes in (1, 0):
        result_df = jobs.mark_overdue_invoices(spark, source.root, store.root)
        assert result_df.filter("changed").count() == expected_changes
        assert collect_sorted_rows(
            store.reopen()["invoices"], "invoice_id", "status", "version"
        ) == [
            (1, "overdue", 2),
            (2, "unpaid", 1),
            (3, "paid", 1),
        ]


@pytest.mark.parametrize(
    ("table", "column"), [(SHIPMENT_ITEMS, "quantity"), (SHIPMENTS, "shipment_id")]
)
def test_primary_keys_and_unversioned_tables_cannot_be_updated(store, table, column):
    with pytest.raises(ValueError):
        update_where(store, table, F.lit(True), {column: F.lit(1)}, NOON)


def test_bulk_update_with_invalid_value_fails_without_committing(spark, tmp_path):
    store = open_working_copy(write_source(spark, tmp_path, shipments=[{}, {}]), None)
    with pytest.raises(SparkRuntimeException, match="domain: status"):
        update_where(
            store, SHIPMENTS, F.expr("shipment_id = 2"), {"status": F.lit("lost")}, NOON
        )
    assert store.reopen().version == 0


def test_updates_enforce_unique_and_foreign_key_constraints(spark, tmp_path):
    vehicles = records("plate_number", ("A",), ("B",), ("C",))
    store = open_working_copy(
        write_source(spark, tmp_path, employees=[{}], vehicles=vehicles), None
    )
    updates_df = create_literal_df(
        spark,
        [
            (1, 1, "A", 1),
            (2, 2, "A", None),
            (3, 2, "NEW", 9),
            (4, 3, "NEW", 1),
            (5, 2, "NEW", 1),
        ],
        "change_id bigint, vehicle_id bigint, plate_number string, assigned_driver int",
    ).withColumn("changed_at", timestamp_literal(NOON))
    update_rows(store, VEHICLES, updates_df, ["plate_number", "assigned_driver"])

    snapshot = store.reopen()
    assert collect_sorted_rows(
        snapshot["vehicles"], "plate_number", "assigned_driver", "version"
    ) == [
        ("A", 1, 2),
        ("B", None, 1),
        ("NEW", 1, 2),
    ]
    assert dict(
        collect_sorted_rows(snapshot["refused_changes"], "change_id", "refusal")
    ) == {
        2: "duplicate: plate_number",
        3: "reference: assigned_driver",
        5: "duplicate: plate_number",
    }


def test_inserts_apply_defaults_only_to_omitted_columns(spark, tmp_path):
    source = write_source(
        spark,
        tmp_path,
        employees=[{}],
        vehicles=[{"vehicle_id": 40, "plate_number": "OLD"}],
    )
    candidates_df = create_literal_df(
        spark,
        [
            (1, "A", "bicycle", None),
            (2, "A", "van", 1),
            (3, "A", "van", 1),
            (4, "OLD", "van", None),
            (5, "B", "van", 2),
            (6, "C", None, None),
            (7, "B", "truck", None),
        ],
        "change_id bigint, plate_number string, type string, assigned_driver bigint",
    ).selectExpr(
        "*", "'Van' AS model", "1 AS capacity_kg", "1 AS capacity_m3", "2020 AS year"
    )
    store = open_working_copy(source, None)
    insert_rows(store, VEHICLES, candidates_df, NOON)

    snapshot = store.reopen()
    columns = ("vehicle_id", "plate_number", "is_available", "capacity_kg")
    assert collect_sorted_rows(snapshot["vehicles"], *columns) == [
        (40, "OLD", True, 1),
        (41, "A", True, 1),
        (42, "B", True, 1),
    ]
    assert dict(
        collect_sorted_rows(snapshot["refused_changes"], "change_id", "refusal")
    ) == {
        1: "domain: type",
        3: "duplicate: plate_number",
        4: "duplicate: plate_number",
        5: "reference: assigned_driver",
        6: "missing: type",
    }


def test_deletes_apply_restrict_cascade_and_set_null_in_one_commit(spark, tmp_path):
    source = write_source(
        spark,
        tmp_path,
        client_accounts=[{}, {}],
        warehouses=[{}, {}],
        employees=[{}],
        vehicles=[{"assigned_driver": 1}],
        shipments=records("origin_warehouse dest_warehouse", (2, 2), (1, 2)),
        shipment_items=records("shipment_id", (1,), (2,)),
        delivery_events=records("shipment_id employee_id", (1, 1), (2, 1)),
        invoices=records("shipment_id", (1,)),
        warehouse_inventory=records("warehouse_id item_id", (1, 1), (2, 1), (1, 2)),
    )
    store = open_working_copy(source, None)
    both_ids = spark.range(1, 3)
    second_id = spark.range(2, 3)
    requests = {
        "client_accounts": both_ids,
        "shipments": both_ids,
        "warehouses": second_id,
        "employees": both_ids,
    }
    delete_rows(store, requests, NOON)

    snapshot = store.reopen()
    assert snapshot.version == 1
    assert {
        name: [row[0] for row in collect_sorted_rows(snapshot[name])]
        for name in OPERATIONAL_TABLES
    } == (dict.fromkeys(OPERATIONAL_TABLES, [1]) | {"employees": [], "routes": []})
    audit_columns = ("updated_at", "version")
    assert collect_sorted_rows(
        snapshot["shipments"], "origin_warehouse", "dest_warehouse", *audit_columns
    ) == [(None, None, NOON, 3)]
    assert collect_sorted_rows(
        snapshot["vehicles"], "assigned_driver", *audit_columns
    ) == [(None, NOON, 2)]
    assert find_orphaned_references(snapshot, OPERATIONAL_TABLES).isEmpty()
    assert snapshot["invoices"].inputFiles() == source["invoices"].inputFiles()
    assert snapshot.last_id("shipments") == 2


def test_out_of_order_change_is_applied_exactly_once(spark, tmp_path, store):
    update = {"change_kind": "shipment_update", "shipment_id": 1, "status": "pending"}
    for run, (change_ids, version) in enumerate(
        [([5], 2), ([5, 4], 3), ([4, 5, 4], 3)]
    ):
        feed = [update | {"change_id": n} for n in change_ids]
        source = write_source(
            spark, tmp_path / str(run), shipments=[{}], change_feed=feed
        )
        shipments_df = jobs.apply_shipment_updates(spark, source.root, store.root)
        assert collect_sorted_rows(shipments_df, "version") == [(version,)]


def test_rejected_delete_is_recorded_and_not_retried(spark, tmp_path, store):
    # The company and its email address are fictitious.
    signup = {
        "company_name": "New",
        "email": "desk@firm.example",
        "country": "Kazakhstan",
    }
    feed = records(
        "change_kind client_id shipment_id", ("delete", 2, None), ("delete", 1, 1)
    )
    feed.append({"change_kind": "client_signup", **signup})
    source = write_source(
        spark, tmp_path / "in", client_accounts=[{}], shipments=[{}], change_feed=feed
    )

    assert collect_sorted_rows(jobs.apply_deletes(spark, source.root, store.root)) == [
        ("shipments", 1, True)
    ]
    jobs.insert_new_clients(spark, source.root, store.root)
    assert jobs.apply_deletes(spark, source.root, store.root).isEmpty()
    assert collect_sorted_rows(store.reopen()["client_accounts"], "client_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        store.reopen()["refused_changes"], "change_id", "refusal"
    ) == [
        (1, "unknown: row"),
        (2, "blocked: shipments"),
    ]


def test_delete_set_null_cascades_to_warehouse_inventory(spark, tmp_path, store):
    source = write_source(
        spark,
        tmp_path / "in",
        warehouses=[{}, {}],
        warehouse_inventory=records("warehouse_id", (1,), (2,)),
        change_feed=[{"change_kind": "delete", "warehouse_id": 1}],
    )
    assert jobs.delete_set_null(spark, source.root, store.root).isEmpty()
    assert collect_sorted_rows(
        store.reopen()["warehouse_inventory"], "warehouse_id"
    ) == [(2,)]


def test_changes_rewrite_only_affected_files(spark, tmp_path):
    source = write_source(spark, tmp_path / "source", shipments=[{}] * 40)
    store = open_working_copy(source, str(tmp_path / "a store, 100%"))
    store.replace("shipments", source["shipments"].repartitionByRange(4, "shipment_id"))
    store.publish()

    def count_changed_files(apply_change) -> tuple[int, int]:
        before = set(store["shipments"].inputFiles())
        apply_change()
        after = set(store.reopen()["shipments"].inputFiles())
        return len(before - after), len(after - before)

    def update_notes(shipment_id: int) -> None:
        condition = F.col("shipment_id") == shipment_id
        update_where(store, SHIPMENTS, condition, {"notes": F.lit("x")}, NOON)

    update_df = spark.sql("SELECT 1L change_id, 15L shipment_id, 'y' notes")
    update_df = update_df.withColumn("changed_at", timestamp_literal(NOON))
    assert count_changed_files(lambda: update_notes(99)) == (0, 0)
    assert count_changed_files(lambda: update_notes(5)) == (1, 1)
    assert count_changed_files(
        lambda: update_rows(store, SHIPMENTS, update_df, ["notes"])
    ) == (1, 1)
    delete_requests = {"shipments": spark.range(40, 41)}
    assert count_changed_files(lambda: delete_rows(store, delete_requests, NOON)) == (
        1,
        1,
    )

    expected_notes = {n: None for n in range(1, 40)} | {5: "x", 15: "y"}
    assert collect_sorted_rows(store["shipments"], "shipment_id", "notes") == list(
        expected_notes.items()
    )
    assert store.last_id("shipments") == 40
    on_disk_df = spark.read.option("mergeSchema", True).parquet(
        *store.paths("shipments")
    )
    assert on_disk_df.columns == SHIPMENTS.columns
    assert find_unused_files(store).count() == 3


@pytest.mark.parametrize("max_rows", [50_000, 20], ids=["whole", "in blocks"])
def test_rejected_claims_match_sequential_execution(spark, monkeypatch, max_rows):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", max_rows)
    rng = Random(2)
    value_by_owner = {owner: max(owner, 1) for owner in range(40)}
    claims = [
        (seq, rng.choice([0, rng.randrange(40)]), rng.choice([7, rng.randrange(120)]))
        for seq in range(120)
    ]
    initial_values_df = create_literal_df(
        spark, value_by_owner.items(), "owner int, value int"
    )
    expected = []
    for seq, owner, value in claims:
        if value == value_by_owner[owner] or value not in value_by_owner.values():
            value_by_owner[owner] = value
        else:
            expected.append((seq,))
    claims_df = create_literal_df(spark, claims, "turn int, owner int, value int")
    assert (
        collect_sorted_rows(find_rejected_claims(claims_df, initial_values_df))
        == expected
    )


def test_unique_emails_can_be_reassigned_sequentially_but_not_swapped(
    spark, tmp_path, store
):
    def make_updates(*rows: tuple) -> list[dict]:
        defaults = {
            "change_kind": "client_update",
            "company_name": "Firm",
            "country": "Kazakhstan",
        }
        return [defaults | row for row in records("change_id client_id email", *rows)]

    source = write_source(
        spark,
        tmp_path / "in",
        client_accounts=records(
            "email address", ("a", "kept"), ("b", None), ("c", None)
        ),
        change_feed=make_updates(
            (1, 1, "b"), (2, 2, "a"), (3, 3, "free"), (4, 9, "x"), (5, 1, None)
        ),
        edit_feed=make_updates((3, 2, "c"), (4, 1, "b"), (4, 1, "b"), (6, 3, "c")),
    )
    columns = ("client_id", "email", "version", "applied", "refused")
    first_df, rerun_df = (
        jobs.apply_client_updates(spark, source.root, store.root) for _ in range(2)
    )
    assert collect_sorted_rows(first_df, *columns) == [
        (1, "b", 2, 1, 2),
        (2, "c", 2, 1, 1),
        (3, "free", 2, 1, 1),
    ]
    assert collect_sorted_rows(rerun_df, *columns) == [
        (1, "b", 2, 0, 0),
        (2, "c", 2, 0, 0),
        (3, "free", 2, 0, 0),
    ]
    assert collect_sorted_rows(store.reopen()["client_accounts"], "address")[-1] == (
        "kept",
    )
    assert collect_sorted_rows(
        store.reopen()["refused_changes"], "feed", "change_id", "refusal"
    ) == [
        ("change_feed", 1, "duplicate: email"),
        ("change_feed", 2, "duplicate: email"),
        ("change_feed", 4, "unknown: client_id"),
        ("change_feed", 5, "missing: email"),
        ("edit_feed", 6, "duplicate: email"),
    ]


def test_multi_table_updates_are_atomic_and_applied_once(spark, tmp_path, store):
    edits = records(
        "change_kind shipment_id route_id",
        ("route_update", None, 1),
        ("shipment_assign", 1, 1),
        ("shipment_assign", 1, 2),
    )
    source = write_source(
        spark, tmp_path / "in", routes=[{}], shipments=[{}], edit_feed=edits
    )
    for run in (1, 2):
        updated_df = jobs.apply_table_updates(spark, source.root, store.root)
        assert collect_sorted_rows(updated_df, "table_name", "route_id", "version") == [
            ("routes", None, 2),
            ("shipments", 1, 2),
        ]
        assert store.reopen().version == run
    assert collect_sorted_rows(store.reopen()["refused_changes"], "refusal") == [
        ("reference: route_id",)
    ]


def test_billing_rerun_does_not_duplicate_invoices_or_rejections(
    spark, tmp_path, store
):
    item_values = [(1, 100), (2, 100), (4, 100), *[(3, "9999999999.99")] * 13]
    source = write_source(
        spark,
        tmp_path / "in",
        client_accounts=[{}],
        shipments=records("client_id", (1,), (9,), (1,), (1,)),
        shipment_items=records("shipment_id declared_value", *item_values),
        invoices=[{"invoice_id": 70, "status": "cancelled"}],
    )
    for expected in ([(71, 4, 8, 1)], []):
        inserted_df = jobs.insert_derived_invoices(spark, source.root, store.root)
        assert (
            collect_sorted_rows(
                inserted_df, "invoice_id", "shipment_id", "amount", "version"
            )
            == expected
        )
    assert store.reopen().last_id("invoices") == 71
    assert collect_sorted_rows(
        store.reopen()["refused_changes"], "change_id", "refusal"
    ) == [
        (2, "reference: client_id"),
        (3, "type: amount"),
    ]


def test_duplicate_event_ids_are_reported_unless_rows_are_identical(spark, tmp_path):
    events = records("event_id notes", (1, "a"), (1, "a"), (2, "a"), (2, "a"), (2, "b"))
    violations_df = check_stored_keys(
        spark, write_source(spark, tmp_path, delivery_events=events).root
    )
    assert (
        collect_sorted_rows(violations_df)
        == [("delivery_events", 2, "event_id", 2)] * 2
    )
