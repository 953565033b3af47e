"""Tests for the command-line interface."""

import pytest

from freightmart import cli
from tests import worked_example
from tests.support import collect_sorted_rows, write_source


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in cli.discover_jobs())


def test_builds_warehouse_then_runs_query_and_report(spark, tmp_path, capsys):
    source = write_source(spark, tmp_path / "source", **worked_example.TABLES).root
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "ageing")
    cli.main(
        ["build_warehouse", source, "--target", warehouse, "--as-of", "2026-03-11"]
    )
    assert "dwh.fact_invoices" in capsys.readouterr().out

    cli.main(
        ["run_sql", warehouse, "SELECT max(days_overdue) AS days FROM fact_invoices"]
    )
    assert "|10  |" in capsys.readouterr().out

    cli.main(["overdue_category", warehouse, "--output", output])
    assert (2, "1-30") in collect_sorted_rows(
        spark.read.parquet(output), "invoice_id", "overdue_category"
    )
