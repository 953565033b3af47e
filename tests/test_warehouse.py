"""Tests for building, refreshing and exporting a persisted warehouse."""

import json
import shutil
from copy import deepcopy
from datetime import date
from uuid import UUID

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from freightmart.model.business import DEFAULT_AS_OF
from freightmart.model.dimensional import (
    DERIVED_TABLES,
    DIM_VEHICLE_TYPE,
    WAREHOUSE_TABLES,
)
from freightmart.plans import jobs
from freightmart.plans.build import (
    EmptyLookupError,
    get_last_build_rejects,
    load_warehouse,
)
from freightmart.plans.reconcile import (
    WarehouseIntegrityError,
    validate_referential_integrity,
)
from freightmart.quality.stored import find_duplicate_keys
from freightmart.reports.clients import client_value
from freightmart.reports.jobs import monthly_revenue
from freightmart.sources.literals import create_literal_df
from freightmart.sources.store import TableStore
from freightmart.streaming.jobs import stream_fact_shipments
from freightmart.warehouse import facts
from freightmart.warehouse.history import get_client_versions
from freightmart.warehouse.lookups import seed_lookups
from freightmart.warehouse.star import StoredStarSchema
from tests import worked_example
from tests.support import (
    records,
    collect_sorted_rows,
    collect_formatted_rows,
    write_source,
)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return write_source(
        spark, tmp_path_factory.mktemp("example"), **worked_example.TABLES
    )


@pytest.fixture(scope="module")
def first_build(spark, example, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("first_build")
    return warehouse_dir, jobs.build_warehouse(spark, example.root, str(warehouse_dir))


@pytest.fixture
def warehouse(spark, first_build, tmp_path) -> TableStore:
    """Return a per-test copy of the worked example warehouse that is safe to modify."""
    return TableStore(
        spark, str(shutil.copytree(first_build[0], tmp_path / "warehouse"))
    )


def collect_derived_tables(store: TableStore) -> dict[str, list[tuple]]:
    return {name: collect_sorted_rows(store[name]) for name in DERIVED_TABLES}


def test_rejects_cascade_from_clients_to_facts_and_bridge(first_build):
    counts = [row[2:] for row in collect_sorted_rows(first_build[1])]
    assert counts == [
        (3, 0),
        (3, 1),
        (2, 0),
        (1, 0),
        (3, 0),
        (2, 0),
        (3, 2),
        (3, 1),
        (1, 1),
    ]


def test_fact_tables_have_expected_measures(warehouse):
    measures = ("item_count", "declared_value_total", "distance_km", "days_in_transit")
    assert collect_formatted_rows(
        warehouse["fact_shipments"], "shipment_id", *measures
    ) == [
        (1, 2, "1500.00", "1200.00", 2),
        (2, 1, None, "1200.00", None),
        (3, 0, None, None, None),
    ]
    invoices = collect_sorted_rows(
        warehouse["fact_invoices"], "invoice_id", "days_to_pay", "days_overdue"
    )
    assert invoices == [(1, 40, 0), (2, None, 92), (3, None, 0)]


def test_error_log_records_code_message_and_detail(spark, tmp_path):
    tables = deepcopy(worked_example.TABLES)
    tables["vehicles"].append({"type": "Truck's"})
    tables["employees"] += [
        {"role": "pilot"},
        {"first_name": "a" * 100, "last_name": "b" * 100},
    ]
    tables["delivery_events"] += records("employee_id", (4,), (5,))
    errors_df = jobs.migration_errors(
        spark, write_source(spark, tmp_path, **tables).root
    )
    errors = {
        (row.source_table.removeprefix("public."), row.source_id): row
        for row in errors_df.collect()
    }

    missing_fact_msg = (
        "fact_shipments row missing for shipment_id {}; it likely failed migration"
    )
    assert {
        key: row.error_msg for key, row in errors.items() if row.error_code == "P0001"
    } == {
        ("clients", "4"): "Geography not found: city=<NULL>, country=Uzbekistan",
        ("vehicles", "2"): 'Unknown vehicle type: "Truck\'s"',
        ("employees", "4"): 'Unknown employee role: "pilot"',
        ("invoices", "4"): "due_at date 2031-01-14 not found in dim_date",
        ("delivery_events", "shipment_id=5/employee_id=2"): missing_fact_msg.format(5),
        ("delivery_events", "shipment_id=1/employee_id=4"): missing_fact_msg.format(1),
    }
    assert {
        key: row.error_code for key, row in errors.items() if row.error_code != "P0001"
    } == {
        ("employees", "5"): "22001",
        ("shipments", "4"): "P0002",
        ("shipments", "5"): "P0002",
        ("delivery_events", "shipment_id=1/employee_id=5"): "23503",
    }
    client_detail, shipment_detail = (
        json.loads(errors[key].error_detail)
        for key in [("clients", "4"), ("shipments", "5")]
    )
    assert client_detail == {"client_id": 4, "company_name": "compa4", "city": None}
    assert shipment_detail == {
        "shipment_id": 5,
        "client_id": 2,
        "status": "returned",
        "scheduled_date": "2019-12-31",
    }


def test_full_reload_overwrites_tables_and_appends_to_error_log(example, warehouse):
    before = collect_derived_tables(warehouse)
    load_warehouse(example, warehouse, DEFAULT_AS_OF)
    assert collect_derived_tables(warehouse.reopen()) == before

    errors = warehouse.reopen()["migration_errors"].collect()
    assert len({row.error_id for row in errors}) == len(errors) == 10
    assert len({(UUID(row.run_id), row.migrated_at) for row in errors}) == 2


def test_rerunning_completed_run_does_not_duplicate_errors(example, warehouse):
    run_id = get_last_build_rejects(warehouse).first().run_id
    counts = load_warehouse(example, warehouse, DEFAULT_AS_OF, run_id=run_id)
    assert counts["fact_shipments"] == (3, 2)
    assert warehouse.reopen()["migration_errors"].count() == 5


def test_empty_lookup_fails_build_before_any_write(example, warehouse):
    warehouse.reset(DIM_VEHICLE_TYPE.name, DIM_VEHICLE_TYPE.schema)
    version = warehouse.version
    with pytest.raises(EmptyLookupError, match="dim_vehicle_type"):
        load_warehouse(example, warehouse, DEFAULT_AS_OF)
    assert (
        warehouse.reopen().version == version
        and warehouse["fact_invoices"].count() == 3
    )


def test_seeding_preserves_surrogate_keys_and_loads_use_them(spark, example, store):
    store.append(
        DIM_VEHICLE_TYPE.name,
        create_literal_df(spark, [(7, "van")], DIM_VEHICLE_TYPE.schema),
    )
    seed_lookups(store)
    version = store.version
    seed_lookups(store)
    assert store.reopen().version == version
    assert collect_sorted_rows(store[DIM_VEHICLE_TYPE.name]) == [
        (7, "van"),
        (8, "truck"),
        (9, "motorcycle"),
        (10, "trailer"),
    ]
    assert collect_sorted_rows(
        jobs.dim_vehicle(spark, example.root, store.root), "vehicle_type_key"
    ) == [(8,)]


def test_refresh_loads_rejected_rows_after_extending_dim_date(example, warehouse):
    seed_lookups(warehouse, calendar=(date(2031, 1, 20), date(2031, 1, 31)))
    assert (
        warehouse["dim_date"].count()
        == warehouse["dim_date"].distinct().count()
        == 4018 + 31
    )
    counts = load_warehouse(example, warehouse, DEFAULT_AS_OF, full_reload=False)
    assert counts["fact_invoices"] == (1, 0)


def test_refresh_adds_scd2_client_versions_and_preserves_existing_rows(
    spark, warehouse, tmp_path
):
    before = collect_derived_tables(warehouse)
    tables = deepcopy(worked_example.TABLES)
    tables["client_accounts"][0] |= {"city": "Taraz", "phone": "555"}
    tables["client_accounts"][1] |= {"country": "Nowhere"}
    tables["shipments"][0] |= {"total_weight_kg": 999}
    tables["shipments"].append({"client_id": 1})
    tables["delivery_events"] += records("shipment_id employee_id", (1, 1), (6, 1))
    source = write_source(spark, tmp_path / "later", **tables)

    counts = load_warehouse(source, warehouse, DEFAULT_AS_OF, full_reload=False)
    assert [inserted for inserted, _ in counts.values()] == [1, 1, 0, 0, 0, 0, 1, 0, 1]
    after = collect_derived_tables(warehouse)
    star = StoredStarSchema(warehouse)
    assert all(
        set(before[name]) <= set(after[name]) for name in before if name != "dim_client"
    )
    validity_columns = ("valid_from", "valid_to", "is_current")
    assert collect_formatted_rows(
        get_client_versions(star), "client_id", "city", *validity_columns
    ) == [
        (1, "Almaty", "2024-01-01", "2026-06-01", False),
        (1, "Taraz", "2026-06-01", None, True),
        (2, "Almaty", "2024-01-01", None, True),
        (3, "Astana", "2024-01-01", None, True),
    ]
    for corrected, expected_shipments in ((False, 1), (True, 3)):
        report_df = client_value(star, corrected=corrected)
        assert collect_sorted_rows(report_df, "client_id", "total_shipments")[0] == (
            1,
            expected_shipments,
        )
    assert find_duplicate_keys(warehouse, DERIVED_TABLES).isEmpty()

    load_warehouse(source, warehouse, DEFAULT_AS_OF, full_reload=False)
    assert collect_derived_tables(warehouse) == after


def test_failed_reload_publishes_nothing_and_can_be_resumed(example, warehouse):
    before = collect_derived_tables(warehouse)
    valid_source = {name: example[name] for name in example.names()}
    valid_source["shipments"] = example["shipments"].filter("shipment_id != 2")
    failing_source = valid_source | {
        "invoices": example["invoices"].filter("assert_true(amount < 0) IS NULL")
    }
    with pytest.raises(SparkRuntimeException):
        load_warehouse(
            failing_source, warehouse.reopen(), DEFAULT_AS_OF, run_id="night"
        )
    assert collect_derived_tables(warehouse.reopen()) == before
    assert warehouse.reopen()["migration_errors"].count() == 5

    written_on_resume = {}
    counts = load_warehouse(
        valid_source,
        warehouse.reopen(),
        DEFAULT_AS_OF,
        run_id="night",
        on_written=written_on_resume.setdefault,
    )
    assert list(written_on_resume) == ["fact_invoices", "bridge_shipment_employees"]
    assert (counts["fact_shipments"], counts["fact_invoices"]) == ((2, 2), (3, 1))
    assert warehouse.reopen()["migration_errors"].count() == 10


def test_duplicate_current_client_rejects_facts_without_join_fanout(example, warehouse):
    duplicate_client_df = (
        warehouse["dim_client"]
        .filter("client_id = 1")
        .withColumn("client_key", F.expr("-client_key"))
    )
    warehouse.append("dim_client", duplicate_client_df)
    star = StoredStarSchema(warehouse)
    for candidates in (
        facts.build_shipment_facts(
            example["shipments"],
            facts.compute_item_totals(example["shipment_items"]),
            star,
        ),
        facts.build_invoice_facts(example["invoices"], star, DEFAULT_AS_OF),
    ):
        error_codes_df = candidates.rows.filter("client_id = 1").select(
            candidates.rules.rejection("facts")["error_code"]
        )
        assert collect_sorted_rows(error_codes_df) == [("P0003",), ("P0003",)]


def test_scd2_merge_is_idempotent(spark, warehouse, tmp_path):
    # The company names and email address are fictional.
    updates = records(
        "change_kind client_id company_name email city country",
        ("client_update", 1, "Renamed", "desk@firm.example", "Semey", "Kazakhstan"),
        ("client_update", 3, "Lost", "desk@firm.example", None, "Nowhere"),
        ("client_update", 9, "New", "desk@firm.example", None, "Kazakhstan"),
    )
    source = write_source(spark, tmp_path / "feed", change_feed=updates)
    keys_before = set(
        collect_sorted_rows(
            warehouse["dim_client"], "client_key", "client_id", "scd_version"
        )
    )
    merged_df = jobs.scd2_merge_clients(spark, source.root, warehouse.root)
    assert collect_sorted_rows(
        merged_df.filter("is_current"), "client_id", "scd_version"
    ) == [
        (1, 2),
        (2, 1),
        (3, 1),
        (9, 1),
    ]

    after_first_merge = warehouse.reopen()
    assert keys_before < set(
        collect_sorted_rows(
            after_first_merge["dim_client"], "client_key", "client_id", "scd_version"
        )
    )
    assert after_first_merge["dim_client"].select("client_key").distinct().count() == 5
    assert (
        after_first_merge["migration_errors"]
        .filter("error_msg LIKE '%Nowhere'")
        .count()
        == 1
    )
    jobs.scd2_merge_clients(spark, source.root, warehouse.root)
    assert collect_derived_tables(warehouse.reopen()) == collect_derived_tables(
        after_first_merge
    )


def test_orphaned_foreign_key_fails_referential_integrity_check(warehouse):
    warehouse.replace("dim_route", warehouse["dim_route"].filter("route_key != 1"))
    with pytest.raises(
        WarehouseIntegrityError, match=r"fact_shipments.route_key \(2\)"
    ):
        validate_referential_integrity(warehouse)


def test_export_preserves_values_and_overwrites_previous_export(
    spark, warehouse, tmp_path
):
    export_dir = tmp_path / "export"
    csv_summary_df = jobs.export_warehouse(
        spark, warehouse.root, str(export_dir), file_format="csv"
    )
    statuses_df = spark.read.csv(str(export_dir / "dim_status"), header=True)
    assert collect_sorted_rows(statuses_df, "status_key", "domain", "status_name")[
        -1
    ] == (
        "9",
        "invoice",
        "cancelled",
    )

    parquet_summary_df = jobs.export_warehouse(spark, warehouse.root, str(export_dir))
    assert collect_sorted_rows(parquet_summary_df) == collect_sorted_rows(
        csv_summary_df
    )
    manifest = json.loads(max((export_dir / "_exports").glob("*.json")).read_text())
    assert manifest["tables"] == dict(
        collect_sorted_rows(parquet_summary_df, "table_name", "row_count")
    )
    for name, table in WAREHOUSE_TABLES.items():
        exported_df = spark.read.parquet(str(export_dir / name))
        assert exported_df.columns == table.columns and collect_sorted_rows(
            exported_df
        ) == collect_sorted_rows(warehouse[name])


def test_export_does_not_overwrite_unmanaged_directory(spark, warehouse, tmp_path):
    (tmp_path / "export/dim_date").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="dim_date"):
        jobs.export_warehouse(spark, warehouse.root, str(tmp_path / "export"))
    assert not (tmp_path / "export/dim_status").exists()


def test_build_job_does_not_reseed_truncated_lookup(spark, example, warehouse):
    warehouse.reset("dim_status", WAREHOUSE_TABLES["dim_status"].schema)
    warehouse.publish()
    with pytest.raises(EmptyLookupError, match="dim_status"):
        jobs.build_warehouse(spark, example.root, warehouse.root)
    assert warehouse.reopen().version == warehouse.version


def test_fact_loads_after_scd2_merge_preserve_history_and_reconcile(
    spark, warehouse, tmp_path
):
    # The company name and email address are fictional.
    renamed_client = {
        "client_id": 1,
        "company_name": "Renamed",
        "email": "desk@firm.example",
    }
    change_feed = [
        renamed_client | {"change_kind": "client_update", "country": "Kazakhstan"}
    ]
    source_root = write_source(
        spark, tmp_path / "in", **worked_example.TABLES, change_feed=change_feed
    ).root
    jobs.scd2_merge_clients(spark, source_root, warehouse.root)
    after_merge = collect_derived_tables(warehouse.reopen())

    jobs.fact_invoices(spark, source_root, warehouse.root)
    streamed_df = stream_fact_shipments(spark, source_root, warehouse.root)
    assert collect_sorted_rows(streamed_df, "shipment_id") == [
        (n,) for n in range(1, 6)
    ]
    version = warehouse.reopen().version
    reconciliation_df = jobs.reconcile_warehouse(spark, source_root, warehouse.root)
    assert reconciliation_df.filter(
        "source_rows != loaded_rows + rejected_rows"
    ).isEmpty()
    assert (
        warehouse.reopen().version == version
        and collect_derived_tables(warehouse.reopen()) == after_merge
    )


def test_audit_distinguishes_recurring_and_resolved_rejects(
    spark, example, warehouse, tmp_path
):
    seed_lookups(warehouse, calendar=(date(2031, 1, 1), date(2031, 1, 31)))
    load_warehouse(example, warehouse, DEFAULT_AS_OF, full_reload=False)
    audit_df = jobs.audit_warehouse(spark, warehouse.root, example.root)
    assert collect_sorted_rows(
        audit_df.filter("target_table LIKE 'dwh.fact%'").drop("run_id")
    ) == [
        (1, "dwh.fact_invoices", 1, 0, 0, 4),
        (1, "dwh.fact_shipments", 2, 0, 2, 3),
        (2, "dwh.fact_invoices", 0, 0, 0, 4),
        (2, "dwh.fact_shipments", 2, 2, 2, 3),
    ]
    second_run_id = audit_df.filter("run_no = 2").first().run_id
    rejects_df = jobs.list_rejects(
        spark, warehouse.root, second_run_id, "fact_shipments"
    )
    assert collect_sorted_rows(rejects_df, "source_id") == [("4",), ("5",)]
    reconciliation_df = jobs.reconcile_warehouse(spark, example.root, warehouse.root)
    assert reconciliation_df.filter(
        "source_rows != loaded_rows + rejected_rows"
    ).isEmpty()
    assert warehouse.reopen().version == warehouse.version

    source_with_new_row = write_source(
        spark, tmp_path / "grown", shipments=[{"shipment_id": 77}]
    )
    with pytest.raises(WarehouseIntegrityError, match=r"shipments \(1\)"):
        jobs.audit_warehouse(spark, warehouse.root, source_with_new_row.root)


def test_fact_merge_preserves_surrogate_keys_and_updates_bridge(
    spark, warehouse, tmp_path
):
    tables = deepcopy(worked_example.TABLES)
    tables["shipments"][0] |= {"status": "lost"}
    tables["shipments"][1] |= {"status": "returned"}
    tables["shipments"][4] |= {"scheduled_date": "2020-01-01"}
    tables["invoices"][2] |= {"invoice_id": 30}
    source_root = write_source(spark, tmp_path / "later", **tables).root
    before = collect_derived_tables(warehouse)

    changes_df = jobs.merge_fact_changes(
        spark, source_root, warehouse.root, date(2026, 6, 2)
    )
    assert collect_sorted_rows(
        changes_df, "fact_table", "source_id", "action", "days_overdue"
    ) == [
        ("fact_invoices", 1, "unchanged", 0),
        ("fact_invoices", 2, "updated", 93),
        ("fact_invoices", 3, "deleted", None),
        ("fact_invoices", 30, "inserted", 0),
        ("fact_shipments", 1, "deleted", None),
        ("fact_shipments", 2, "updated", None),
        ("fact_shipments", 3, "unchanged", None),
        ("fact_shipments", 5, "inserted", None),
    ]
    assert changes_df.filter("fact_id != fact_id_before").isEmpty()
    merged_store = warehouse.reopen()
    after = collect_derived_tables(merged_store)
    assert merged_store.version == warehouse.version + 1
    assert all(
        after[name] == before[name] for name in before if name.startswith("dim_")
    )
    bridge_df = merged_store["bridge_shipment_employees"]
    shipment_employees_df = bridge_df.join(
        merged_store["fact_shipments"], "shipment_fact_id", "left"
    )
    assert collect_sorted_rows(
        shipment_employees_df, "shipment_id", "employee_key"
    ) == [(5, 2)]
    assert (
        merged_store["migration_errors"].filter("error_msg LIKE '%lost%'").count() == 1
    )

    jobs.merge_fact_changes(spark, source_root, warehouse.root, date(2026, 6, 2))
    assert all(
        warehouse.reopen().paths(name) == merged_store.paths(name)
        for name in DERIVED_TABLES
    )


def test_facts_are_partitioned_by_year_and_files_have_only_declared_columns(
    spark, warehouse, tmp_path
):
    old_invoice = {"invoice_id": 9, "issued_at": "2021-03-01"}
    source = write_source(spark, tmp_path / "in", invoices=[old_invoice])
    load_warehouse(
        source, warehouse, DEFAULT_AS_OF, full_reload=False, tables=["fact_invoices"]
    )
    assert any("year=2021" in file for file in warehouse["fact_invoices"].inputFiles())
    scanned_files = monthly_revenue(spark, warehouse.root).inputFiles()
    assert any("year=2026" in file for file in scanned_files)
    assert not any("year=2021" in file for file in scanned_files)
    for name, table in DERIVED_TABLES.items():
        assert spark.read.parquet(warehouse.paths(name)[-1]).columns == table.columns
