"""Tests for model accuracy on held-out months and for leakage of those months into training."""

from datetime import date, timedelta
from math import log
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightmart.learning import demand, jobs, payment, transit
from freightmart.model.business import DEFAULT_AS_OF
from freightmart.sources.tables import open_tables
from tests import worked_example
from tests.awkward import generate_edge_case_tables
from tests.support import records, collect_sorted_rows, run_sql, write_source

CUTOFF = date(2025, 7, 1)


@pytest.fixture(scope="module")
def source(sample_data) -> str:
    return str(sample_data / "sf0.01")


def test_transit_predictions_beat_median_baseline_without_label_leakage(spark, source):
    predictions_df = jobs.predict_transit_days(spark, source)
    _, actual, predicted = np.array(collect_sorted_rows(predictions_df)).T
    baseline_sql = """
        SELECT median(days)
        FROM (SELECT *, delivered_at::DATE - scheduled_date AS days FROM shipments)
        WHERE delivered_at < '2025-07-01' AND days BETWEEN 0 AND 60"""
    [(median,)] = collect_sorted_rows(run_sql(source, baseline_sql))
    assert np.abs(actual - predicted).mean() <= 0.75 * np.abs(actual - median).mean()

    tables = open_tables(spark, source)
    same_day_condition = (
        f"scheduled_date >= DATE'{CUTOFF}' AND date(delivered_at) = scheduled_date"
    )
    delayed_delivery = F.expr(
        f"IF({same_day_condition}, delivered_at + INTERVAL 9 DAYS, delivered_at)"
    )
    modified_tables = {name: tables[name] for name in tables.names()}
    modified_tables["shipments"] = tables["shipments"].withColumn(
        "delivered_at", delayed_delivery
    )
    rerun_df = transit.predict_transit_days(modified_tables, CUTOFF)
    assert collect_sorted_rows(
        rerun_df, "shipment_id", "predicted_days"
    ) == collect_sorted_rows(predictions_df, "shipment_id", "predicted_days")


def test_payment_risk_meets_auc_and_calibration_targets_without_label_leakage(
    spark, source
):
    _, is_late, risk = np.array(
        collect_sorted_rows(jobs.predict_late_payment(spark, source))
    ).T
    auc = (risk[is_late == 1, None] > risk[is_late == 0]).mean()
    assert auc >= 0.65 and abs(risk.mean() - is_late.mean()) <= 0.1

    on_time_paid_at = F.expr(
        f"IF(issued_at >= DATE'{CUTOFF}' AND paid_at IS NOT NULL, issued_at, paid_at)"
    )
    invoices_df = open_tables(spark, source)["invoices"].withColumn(
        "paid_at", on_time_paid_at
    )
    rerun_df = payment.predict_late_payment(invoices_df, CUTOFF, DEFAULT_AS_OF)
    assert np.array(collect_sorted_rows(rerun_df))[:, 2] == pytest.approx(risk)


def test_forecast_beats_seasonal_naive_baseline_without_future_leakage(spark, source):
    forecast = collect_sorted_rows(jobs.forecast_shipment_volume(spark, source))
    baseline_sql = """
        SELECT origin_warehouse, (date_trunc('month', scheduled_date) + INTERVAL 1 YEAR)::DATE,
               count(*)
        FROM shipments GROUP BY ALL"""
    prior_year_counts = {
        (warehouse_id, month): count
        for warehouse_id, month, count in collect_sorted_rows(
            run_sql(source, baseline_sql)
        )
    }
    total_abs_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in forecast
    )
    assert total_abs_error <= 0.95 * sum(
        abs(actual - prior_year_counts.get((warehouse_id, month), 0))
        for warehouse_id, month, actual, _ in forecast
    )
    assert all(
        actual
        == prior_year_counts.get((warehouse_id, month.replace(month.year + 1)), 0)
        for warehouse_id, month, actual, _ in forecast
    )

    tables = open_tables(spark, source)
    history_df = tables["shipments"].filter("scheduled_date < DATE'2025-12-01'")
    rerun_forecast = collect_sorted_rows(
        demand.forecast_shipment_volume(
            history_df, tables["warehouses"], date(2025, 12, 1)
        )
    )
    assert len(rerun_forecast) == 6 * tables["warehouses"].count()
    assert [row[3] for row in rerun_forecast] == pytest.approx(
        [row[3] for row in forecast]
    )


def test_segments_have_low_within_cluster_variance(spark, source):
    clients = np.array(
        collect_sorted_rows(jobs.client_segments(spark, source)), dtype=float
    )
    features, labels = np.log1p(clients[:, 1:4]), clients[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))

    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.35 * (features**2).sum()
    )


def test_transit_model_recovers_synthetic_effects(spark, tmp_path):
    rng, shipments = Random(10), []
    for shipment_id in range(1, 601):
        route_id = rng.randint(1, 4)
        destination = rng.randint(1, 3)
        scheduled_date = date(2024, 1, 1) + timedelta(rng.randrange(700))
        transit_days = route_id + 3 * (destination == 2) + (shipment_id % 5 == 0)
        shipments.append(
            (
                route_id,
                destination,
                scheduled_date,
                str(scheduled_date + timedelta(transit_days)),
            )
        )
    shipments += [(None, None, CUTOFF, "2025-07-04"), (99, 99, CUTOFF, "2025-07-04")]
    shipments += [
        (1, 1, CUTOFF, delivered_at)
        for delivered_at in (None, "2025-06-30", "2035-07-01")
    ]
    tables = write_source(
        spark,
        tmp_path,
        routes=[{"distance_km": 800 * n} for n in range(1, 5)],
        shipments=records(
            "route_id dest_warehouse scheduled_date delivered_at", *shipments
        ),
        shipment_items=[
            {"shipment_id": n, "is_hazardous": True} for n in range(5, 601, 5)
        ],
    )
    *known_route_rows, null_route_row, unknown_route_row = collect_sorted_rows(
        jobs.predict_transit_days(spark, tables.root)
    )
    assert (
        np.mean([abs(actual - predicted) for _, actual, predicted in known_route_rows])
        < 0.2
    )
    assert (null_route_row[0], unknown_route_row[0]) == (
        601,
        602,
    ) and unknown_route_row[2] >= 0


def test_late_payment_history_increases_risk(spark, tmp_path):
    training_rows = [
        (
            client_id,
            "2025-01-01",
            "2025-02-01",
            "2025-02-02" if client_id % 2 else "2025-02-01",
        )
        for client_id in range(20)
    ]
    holdout_rows = [
        (client_id, CUTOFF, "2025-08-01", "2025-08-01") for client_id in (2, 999, 1)
    ]
    invoices = records(
        "client_id issued_at due_at paid_at", *training_rows * 10, *holdout_rows
    )
    predictions = collect_sorted_rows(
        jobs.predict_late_payment(
            spark, write_source(spark, tmp_path, invoices=invoices).root
        )
    )
    on_time_payer_risk, new_client_risk, late_payer_risk = (
        risk for *_, risk in predictions
    )
    assert on_time_payer_risk < 0.2 < new_client_risk < 0.8 < late_payer_risk


def test_forecast_is_exact_for_linear_trend_with_fixed_seasonality(spark, tmp_path):
    shipments = [
        {
            "origin_warehouse": warehouse_id,
            "scheduled_date": date(2022 + year - (month == 12), month, 28),
        }
        for year in range(1, 5)
        for month in range(1, 13)
        for warehouse_id in (1, 1, 2, None)
        for _ in range(year * (1 + month % 3))
    ]
    tables = write_source(spark, tmp_path, warehouses=[{}] * 3, shipments=shipments)
    actual, forecast = zip(
        *(
            row[2:]
            for row in collect_sorted_rows(
                jobs.forecast_shipment_volume(spark, tables.root)
            )
        )
    )
    assert forecast == pytest.approx(actual) and actual[0] == 8 and actual[-1] == 0


def test_seasonality_uses_older_years_and_is_not_biased_by_a_partial_year(
    spark, tmp_path
):
    def run_forecast(name: str, extra_dates: list[date]) -> list[float]:
        months = [date(2019 + n // 12, n % 12 + 1, 1) for n in range(3, 83)]
        shipments = [
            {"origin_warehouse": 1, "scheduled_date": day}
            for day in months * 2 + extra_dates
        ]
        tables = write_source(
            spark, tmp_path / name, warehouses=[{}], shipments=shipments
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                jobs.forecast_shipment_volume(spark, tables.root)
            )
        ]

    assert run_forecast("even", []) == pytest.approx([2] * 6)
    december, january, *_ = run_forecast("peaked", [date(2021, 1, 5)] * 20)
    assert january > 1.5 * december


def test_invoice_z_scores_match_reference_implementation(spark, tmp_path):
    tables = generate_edge_case_tables(seed=6)
    for invoice in tables["invoices"][:200]:
        invoice["client_id"] %= 4
    scored_df = jobs.unusual_invoices(
        spark, write_source(spark, tmp_path, **tables).root
    )
    positive_invoices = [
        invoice for invoice in tables["invoices"] if invoice["amount"] > 0
    ]
    expected = {}
    for invoice in positive_invoices:
        currency_peers = [
            peer
            for peer in positive_invoices
            if peer is not invoice and peer["currency"] == invoice["currency"]
        ]
        currency_log_amounts = np.log(
            [float(peer["amount"]) for peer in currency_peers]
        )
        client_log_amounts = currency_log_amounts[
            [peer["client_id"] == invoice["client_id"] for peer in currency_peers]
        ]
        prior_variance = (
            currency_log_amounts.var() * len(currency_log_amounts) + 1
        ) / (len(currency_log_amounts) + 1)
        # The currency prior adds two pseudo-observations at its mean +/- one standard deviation.
        pooled = np.append(
            client_log_amounts,
            currency_log_amounts.mean() + prior_variance**0.5 * np.array([-1, 1]),
        )
        expected[invoice["invoice_id"]] = (
            log(invoice["amount"]) - pooled.mean()
        ) / pooled.std()
    actual = dict(
        collect_sorted_rows(
            scored_df.filter("client_z IS NOT NULL"), "invoice_id", "client_z"
        )
    )
    assert expected and actual == pytest.approx(expected)


def test_clients_with_identical_features_share_a_segment(spark, tmp_path):
    shipments = [{"client_id": n} for n in range(1, 8)]
    tables = write_source(
        spark,
        tmp_path,
        client_accounts=[{}] * 8,
        shipments=shipments,
        invoices=[{"amount": -5}],
    )
    assert collect_sorted_rows(jobs.client_segments(spark, tables.root)) == [
        (n, 1, 882, 0, 0) for n in range(1, 8)
    ]


def test_only_injected_billing_errors_are_flagged_for_review(spark, tmp_path):
    rng = Random(9)
    ids = range(1, 301)
    declared_values = {n: round(rng.lognormvariate(11, 0.8)) for n in ids}
    amounts = {n: round(declared_values[n] * rng.uniform(0.06, 0.1)) for n in ids}
    amounts |= {10: amounts[10] * 100, 20: amounts[20] // 100, 30: -amounts[30]}
    tables = write_source(
        spark,
        tmp_path,
        shipments=[
            {"route_id": n % 3, "total_weight_kg": declared_values[n] // 500}
            for n in ids
        ],
        shipment_items=[
            {"shipment_id": n, "declared_value": declared_values[n]} for n in ids
        ],
        invoices=[
            {"shipment_id": n, "client_id": n % 4, "amount": amounts[n]} for n in ids
        ]
        + [{"shipment_id": 999, "currency": "EUR"}],
    )
    scored_df = jobs.unusual_invoices(spark, tables.root)
    assert scored_df.count() == 301
    assert collect_sorted_rows(scored_df.filter("needs_review"), "invoice_id") == [
        (10,),
        (20,),
        (30,),
    ]
    assert collect_sorted_rows(
        scored_df.filter("score = 0"), "invoice_id", "reason"
    ) == [
        (30, "not_positive"),
        (301, "no_peers"),
    ]


@pytest.mark.parametrize(
    "tables",
    [{}, worked_example.TABLES, generate_edge_case_tables(seed=5)],
    ids=["empty", "no history", "awkward"],
)
def test_model_outputs_stay_in_range_on_edge_case_data(spark, tmp_path, tables):
    root = write_source(spark, tmp_path, **tables).root
    for job, column, upper_bound in [
        (jobs.predict_transit_days, "predicted_days", 1e9),
        (jobs.predict_late_payment, "risk", 1),
        (jobs.forecast_shipment_volume, "forecast_shipments", 1e9),
        (jobs.client_segments, "segment", 4),
        (jobs.unusual_invoices, "score", 1e9),
    ]:
        assert all(
            0 <= value <= upper_bound
            for (value,) in collect_sorted_rows(job(spark, root), column)
        )
