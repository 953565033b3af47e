"""Job entry points that run the ML models on the operational tables at `source`.

Predictions cover a historical holdout period and are returned alongside the actual values, so
every run also serves as a backtest.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightmart.learning import anomalies, demand, payment, segments, transit
from freightmart.model.business import DEFAULT_AS_OF
from freightmart.sources.tables import open_tables

# Number of full months before `as_of` that are held out from training and used for prediction.
HELD_OUT_MONTHS = 11
FORECAST_MONTHS = 6


def predict_transit_days(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Train on historical deliveries and predict transit days for later shipments."""
    return transit.predict_transit_days(
        open_tables(spark, source), _months_before(as_of, HELD_OUT_MONTHS)
    )


def predict_late_payment(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score recent invoices by the risk that they are not paid by their due date."""
    invoices = open_tables(spark, source)["invoices"]
    return payment.predict_late_payment(
        invoices, _months_before(as_of, HELD_OUT_MONTHS), as_of
    )


def forecast_shipment_volume(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast six months of outbound shipments per warehouse, alongside the actual volumes."""
    tables = open_tables(spark, source)
    first_month = _months_before(as_of, FORECAST_MONTHS)
    return demand.forecast_shipment_volume(
        tables["shipments"], tables["warehouses"], first_month, FORECAST_MONTHS
    )


def client_segments(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster clients into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_clients(open_tables(spark, source), as_of)


def unusual_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Compute an anomaly score for each invoice given its client, route and cargo."""
    return anomalies.score_invoice_anomalies(open_tables(spark, source))


def _months_before(reference_date: date, months: int) -> date:
    """Return the first day of the month that is `months` months before `reference_date`."""
    year, month = divmod(
        reference_date.year * 12 + reference_date.month - 1 - months, 12
    )
    return date(year, month + 1, 1)
