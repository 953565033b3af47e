"""Tests for the physical plan properties that determine whether a job scales."""

import inspect
import re

import pyarrow.parquet as pq
import pytest

from freightmart.cli import discover_jobs
from freightmart.operations import jobs as operations
from freightmart.quality import jobs as quality
from freightmart.reports import jobs as reports
from freightmart.session import overridden
from tests.support import (
    SMALL_DATA_SKEW_CONF,
    make_arrow_table,
    get_executed_plan,
    write_source,
)

READ_ONLY_JOBS = [
    job
    for job in discover_jobs().values()
    if set(inspect.signature(job).parameters) <= {"spark", "source", "as_of"}
    and job.__module__.split(".")[1] not in ("learning", "network")
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def source(spark, sample_data):
    """Yield the sample data path with auto-broadcast disabled to simulate large tables."""
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with overridden(spark, no_broadcast_conf):
        yield str(sample_data / "sf0.001")


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_jobs_avoid_cross_joins_and_python_udfs(spark, source, job):
    plan = get_physical_plan(job(spark, source))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    if (
        job is not reports.overdue_outstanding
        and job is not reports.route_failure_rates
    ):
        assert "Exchange SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    [quality.check_foreign_keys, operations.billing_audit, reports.overdue_clients],
)
def test_hot_shipment_and_client_keys_trigger_skew_join(spark, tmp_path, job):
    ids = range(1, 6_001)
    tables = write_source(
        spark,
        tmp_path,
        client_accounts=[{"city": "Almaty"} for _ in ids],
        shipments=[{"client_id": n} for n in ids],
    )
    # Spark detects skew from compressed partition size, so vary the amounts as real data would.
    invoices = [
        {"shipment_id": n, "client_id": n, "status": "overdue", "amount": index**2}
        for index, n in enumerate([*ids, *[1] * 9_000])
    ]
    events = [{"shipment_id": invoice["shipment_id"]} for invoice in invoices]
    for name, rows in (("invoices", invoices), ("delivery_events", events)):
        pq.write_table(
            make_arrow_table(name, rows),
            tmp_path / f"{name}.parquet",
            row_group_size=1_000,
        )
    with overridden(
        spark, SMALL_DATA_SKEW_CONF | {"spark.sql.files.maxPartitionBytes": "20k"}
    ):
        assert "skew=true" in get_executed_plan(job(spark, tables.root))


def test_reports_prune_free_text_columns(spark, source):
    for report in (
        reports.client_value,
        reports.employee_workload,
        reports.route_efficiency,
    ):
        read_schemas = re.findall(
            "ReadSchema: (.*)", get_physical_plan(report(spark, source))
        )
        assert read_schemas and not re.search(
            "notes|description|address", "".join(read_schemas)
        )


def test_monthly_revenue_pushes_down_start_date_filter(spark, source):
    plan = get_physical_plan(reports.monthly_revenue(spark, source))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(issued_at,2024-01-01", plan)
