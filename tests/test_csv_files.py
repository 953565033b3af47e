"""Tests for loading and writing CSV files. All lines, including malformed ones, are synthetic."""

import csv
import gzip
import re
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest

from freightmart.ingest import jobs
from freightmart.ingest.records import parse_records
from freightmart.model.operational import (
    CSV_FILES,
    DELIVERY_EVENTS,
    OPERATIONAL_TABLES,
    ROUTES,
)
from freightmart.operators import ordered
from freightmart.plans.jobs import bootstrap_from_files, daily_warehouse_run
from freightmart.session import overridden
from freightmart.sources.csv_files import read_records, read_records_from_chunks
from freightmart.sources.literals import create_literal_df
from freightmart.sources.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.support import (
    csv_lines,
    collect_sorted_rows,
    collect_formatted_rows,
    write_source,
)

CLIENT_ROW_TEMPLATE = (
    "{0},Firm {0},,desk{0}@firm.example,,,Almaty,Kazakhstan,2024-01-01 10:00:00,,1"
)
SHIPMENT_ROW_TEMPLATE = "{},{},,,,,pending,,,2024-02-01,,,2024-01-31 09:00:00,,1"
ITEM_ROW_TEMPLATE = "{},{},Pallet,1,2.5,,False,True,100"
INVOICE_ROW_TEMPLATE = "{},1,1,{},KZT,2024-02-01,2024-03-02,,unpaid,,1"
ROUTE_ROW_TEMPLATE = "{},North,Almaty,Astana,1200.5,,,1"


def write_csv_files(folder, **tables: list[str]) -> str:
    folder.mkdir()
    for name, lines in tables.items():
        (folder / f"{name}.csv").write_bytes(
            "".join(f"{line}\r\n" for line in ["header", *lines]).encode()
        )
    return str(folder)


def index_by_table_name(summary_df) -> dict:
    return {row.table_name: row for row in summary_df.collect()}


@pytest.mark.parametrize(
    "max_group_rows", [10_000, 10], ids=["ordinary file", "huge file"]
)
def test_multiline_records_are_parsed_across_input_splits(
    spark, tmp_path, monkeypatch, max_group_rows
):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", max_group_rows)
    rng = Random(6)

    def random_text() -> str:
        return "".join(
            rng.choices(['"', ",", "\n", "\r\n", "ж", "1"], k=rng.randint(1, 6))
        )

    rows = [(n, random_text(), random_text(), random_text()) for n in range(400)] + [
        (400, "x\n" * 3_000, "a", "b")
    ]
    with open(tmp_path / "routes.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [ROUTES.columns, *((*row, "", "", "", 1) for row in rows)]
        )

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        records_df = read_records(spark, str(tmp_path), ["routes"])
    parsed_df = parse_records(records_df, ROUTES)
    assert collect_sorted_rows(parsed_df, *ROUTES.columns[:4], "fault") == [
        (*row, None) for row in rows
    ]


def test_unclosed_quote_quarantines_only_its_own_line(spark, tmp_path, store):
    lines = [
        ROUTE_ROW_TEMPLATE.format(1),
        '2,"North,A,B,,,,1',
        ROUTE_ROW_TEMPLATE.format(3),
        '4,"Two\nlines",A,B,,,,1',
        '5,N"o,A,B,,,,1',
    ]
    outcomes_df = jobs.load_csv_files_with_quarantine(
        spark, write_csv_files(tmp_path / "in", routes=lines), store.root
    )

    assert collect_sorted_rows(outcomes_df) == [
        ("routes", "format", 2),
        ("routes", "loaded", 3),
    ]
    stored_tables = store.reopen()
    assert collect_sorted_rows(stored_tables["routes"], "route_id", "name") == [
        (1, "North"),
        (3, "North"),
        (4, "Two\nlines"),
    ]
    assert collect_sorted_rows(stored_tables["quarantine"], "line_no", "line_text") == [
        (3, lines[1]),
        (7, lines[4]),
    ]


def test_quoted_lines_between_two_unbalanced_quotes_are_not_merged(spark, tmp_path):
    lines = ['1,"North,A,B,,,,1', '2,"South",A,B,,,,1', '3,East",A,B,,,,1']
    records_df = read_records(
        spark, write_csv_files(tmp_path / "in", routes=lines), ["routes"]
    )
    assert collect_sorted_rows(records_df, "line_no", "line_text") == list(
        enumerate(["header", *lines], start=1)
    )


def test_load_accepts_multi_file_tables_and_requires_utf8(spark, tmp_path):
    folder = write_csv_files(tmp_path / "in")
    (tmp_path / "in/routes").mkdir()
    (tmp_path / "in/routes/a.csv").write_text(f"header\n{ROUTE_ROW_TEMPLATE.format(1)}")
    (tmp_path / "in/routes/b.csv.gz").write_bytes(
        gzip.compress(f"header\n{ROUTE_ROW_TEMPLATE.format(2)}\n".encode())
    )
    (tmp_path / "in/warehouses.csv").write_bytes(
        "header\n1,Öskemen,a,b,c,1,t,,1\n".encode("latin-1")
    )
    load_results = index_by_table_name(jobs.load_csv_files(spark, folder))
    assert (load_results["routes"].rows_loaded, load_results["routes"].max_id) == (2, 2)
    assert "malformed" in load_results["warehouses"].status


def test_missing_input_folder_raises_without_truncating_tables(spark, tmp_path, store):
    with pytest.raises(FileNotFoundError):
        jobs.load_csv_files(spark, str(tmp_path / "nowhere"), store.root)
    assert store.reopen().version == 0


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    target = str(tmp_path / "csv")
    jobs.write_csv_tables(
        spark, write_source(spark, tmp_path / "earlier", routes=[{}]).root, target
    )
    source = write_source(
        spark, tmp_path / "source", **generate_edge_case_tables(seed=2)
    )
    jobs.write_csv_tables(spark, source.root, target)

    records_df = read_records(spark, target, OPERATIONAL_TABLES)
    headers = set(
        collect_sorted_rows(records_df.filter("line_no = 1"), "table_name", "line_text")
    )
    assert headers == {
        (name, ",".join(table.columns)) for name, table in OPERATIONAL_TABLES.items()
    }
    for name, table in OPERATIONAL_TABLES.items():
        assert collect_sorted_rows(
            parse_records(records_df, table), *table.columns
        ) == collect_sorted_rows(source[name].distinct())


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = '",\n\r\0\\ #\t\ufeff\u2028🚚'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    events = [{"event_type": "", "notes": text} for text in texts]
    source = write_source(spark, tmp_path / "source", delivery_events=events)
    target = tmp_path / "csv"

    profile = index_by_table_name(
        jobs.write_csv_tables(spark, source.root, str(target))
    )["delivery_events"]
    assert tuple(profile)[1:] == (len(texts), 2 * len(texts), sum(map(len, texts)))
    loaded_df = parse_records(
        read_records(spark, str(target), ["delivery_events"]), DELIVERY_EVENTS
    )
    assert collect_sorted_rows(loaded_df, "event_id", "notes") == list(
        enumerate(texts, start=1)
    )


def test_failed_table_is_empty_after_full_load_and_unchanged_after_append(
    spark, tmp_path, store
):
    valid_folder = write_csv_files(
        tmp_path / "sound",
        clients=[CLIENT_ROW_TEMPLATE.format(n) for n in (1, 2, 30)],
        shipments=[SHIPMENT_ROW_TEMPLATE.format(1, 1)],
    )
    load_results = index_by_table_name(
        jobs.load_csv_files(spark, valid_folder, store.root)
    )
    assert (load_results["client_accounts"].status, load_results["routes"].status) == (
        "OK",
        "no file was sent",
    )

    incremental_folder = write_csv_files(
        tmp_path / "more",
        client_accounts=[CLIENT_ROW_TEMPLATE.format(n) for n in (4, 5)],
        shipments=[
            SHIPMENT_ROW_TEMPLATE.format(2, 4),
            SHIPMENT_ROW_TEMPLATE.format("001", 1),
        ],
        shipment_items=[ITEM_ROW_TEMPLATE.format(1, 2)],
        invoices=[INVOICE_ROW_TEMPLATE.format(1, 10)],
    )
    load_results = index_by_table_name(
        jobs.load_csv_files(spark, incremental_folder, store.root, append=True)
    )
    assert (
        load_results["client_accounts"].rows_loaded,
        load_results["client_accounts"].rows_added,
    ) == (5, 2)
    assert "not unique (column shipment_id" in load_results["shipments"].status
    assert "no parent row (column shipment_id" in load_results["shipment_items"].status
    assert load_results["invoices"].loaded
    assert collect_sorted_rows(store.reopen()["shipments"], "shipment_id") == [(1,)]
    assert store.reopen().last_id("client_accounts") == 30

    jobs.load_csv_files(spark, incremental_folder, store.root)
    stored_tables = store.reopen()
    assert collect_sorted_rows(stored_tables["client_accounts"], "client_id") == [
        (4,),
        (5,),
    ]
    assert stored_tables.last_id("client_accounts") == 5
    assert stored_tables["shipments"].isEmpty() and stored_tables["invoices"].isEmpty()


def test_quarantine_cascades_to_child_rows_unless_parent_id_exists(spark, tmp_path):
    lines = csv_lines(
        "north/1",
        client_accounts=[
            CLIENT_ROW_TEMPLATE.format(1),
            CLIENT_ROW_TEMPLATE.format(2).replace("Kazakhstan", ""),
        ],
        shipments=[
            SHIPMENT_ROW_TEMPLATE.format(11, 1),
            SHIPMENT_ROW_TEMPLATE.format(12, 2),
        ],
        shipment_items=[
            ITEM_ROW_TEMPLATE.format(21, 11),
            ITEM_ROW_TEMPLATE.format(22, 12),
        ],
    )
    source = write_source(
        spark, tmp_path / "source", client_accounts=[{}], csv_lines=lines
    )
    jobs.load_with_quarantine(spark, source.root, str(tmp_path / "out"))

    stored_tables = TableStore(spark, str(tmp_path / "out/folder=north%2F1"))
    assert collect_sorted_rows(stored_tables["client_accounts"]) == collect_sorted_rows(
        source["client_accounts"]
    )
    assert collect_formatted_rows(stored_tables["shipment_items"]) == [
        (21, 11, "Pallet", 1, "2.500", None, False, True, "100.00")
    ]
    assert collect_sorted_rows(
        stored_tables["quarantine"], "outcome", "column_name", "line_text"
    ) == [
        ("duplicate", "client_id", CLIENT_ROW_TEMPLATE.format(1)),
        ("missing", "country", CLIENT_ROW_TEMPLATE.format(2).replace("Kazakhstan", "")),
        ("reference", "client_id", SHIPMENT_ROW_TEMPLATE.format(12, 2)),
        ("reference", "shipment_id", ITEM_ROW_TEMPLATE.format(22, 12)),
    ]


def test_insert_absent_invoices_is_idempotent(spark, tmp_path, store):
    lines = csv_lines(
        invoices=[
            INVOICE_ROW_TEMPLATE.format(*row)
            for row in [(1, 5), (2, "x"), ("02", 6), (2, 7)]
        ]
    )
    source = write_source(
        spark, tmp_path / "source", invoices=[{"amount": 4}], csv_lines=lines
    )
    for expected_inserts in (1, 0):
        result_df = jobs.insert_absent_invoices(spark, source.root, store.root)
        assert (
            result_df.filter("source_line_id IS NOT NULL").count() == expected_inserts
        )
        assert collect_formatted_rows(
            store.reopen()["invoices"], "invoice_id", "amount"
        ) == [
            (1, "4.00"),
            (2, "6.00"),
        ]


def test_bootstrap_can_be_rerun_on_an_existing_store(spark, tmp_path, store):
    folder = write_csv_files(
        tmp_path / "in",
        clients=[CLIENT_ROW_TEMPLATE.format(1)],
        shipments=[SHIPMENT_ROW_TEMPLATE.format(1, 1)],
        invoices=[
            INVOICE_ROW_TEMPLATE.format(1, 10),
            INVOICE_ROW_TEMPLATE.format(2, 10).replace("2024-03", "2031-03"),
        ],
    )
    first_run, second_run = (
        collect_sorted_rows(bootstrap_from_files(spark, folder, store.root))
        for _ in range(2)
    )
    assert first_run == second_run
    assert {
        ("load", "routes", 0, 1),
        ("lookup", "dim_date", 4018, 0),
        ("build", "fact_invoices", 1, 1),
    } < set(first_run)
    assert store.reopen()["fact_shipments"].count() == 1


@pytest.mark.parametrize("job", [jobs.append_csv_tables, jobs.load_with_quarantine])
def test_append_preserves_previously_appended_rows(spark, tmp_path, job):
    for route_id in (10, 11):
        lines = csv_lines(
            warehouses=["not a warehouse"], routes=[ROUTE_ROW_TEMPLATE.format(route_id)]
        )
        source = write_source(
            spark, tmp_path / str(route_id), routes=[{}], csv_lines=lines
        )
        result_df = job(spark, source.root, str(tmp_path / "target"))
    stored_tables = TableStore(spark, str(tmp_path / "target/folder=inbox"))
    assert collect_sorted_rows(stored_tables["routes"], "route_id") == [
        (1,),
        (10,),
        (11,),
    ]
    if job is jobs.load_with_quarantine:
        assert collect_sorted_rows(stored_tables["quarantine"], "line_text") == [
            ("not a warehouse",)
        ]
    else:
        assert (
            index_by_table_name(result_df)["routes"].rows_loaded
            == stored_tables.size("routes")
            == 3
        )


def test_records_are_independent_of_chunk_boundaries(spark):
    records = ['"a\nb",c', '1,"x\r\n\n""\n2,y"', "", '"\n","\n"', "3,ж🚚"]
    text = "\ufeff" + "\r\n".join(records)
    chunks = [
        (
            size * 1000 + start,
            str(size),
            "routes",
            (text + "\n" * (size % 2))[start : start + size],
        )
        for size in (1, 2, 3, 7, 100)
        for start in range(0, len(text) + 2, size)
    ]
    records_df = read_records_from_chunks(
        create_literal_df(spark, chunks, CSV_FILES.schema)
    )
    actual = collect_sorted_rows(records_df, "folder", "line_no", "line_text")
    assert [(folder, line_text) for folder, _, line_text in actual] == [
        (folder, record) for folder in ("1", "100", "2", "3", "7") for record in records
    ]


def test_daily_run_appends_refreshes_and_exports(spark, tmp_path, store):
    folder = write_csv_files(
        tmp_path / "day", routes=[ROUTE_ROW_TEMPLATE.format(1), "not a route"]
    )
    summary_df = daily_warehouse_run(
        spark, folder, store.root, store.root, str(tmp_path / "export")
    )
    assert collect_sorted_rows(summary_df.filter("table_name LIKE '%route%'")) == [
        ("append", "routes", 1, 1),
        ("export", "dim_route", 1, 0),
        ("refresh", "dim_route", 1, 0),
    ]
    assert pq.read_table(tmp_path / "export/dim_route")["name"].to_pylist() == ["North"]
