"""Job entry points that run the reports against a source path.

Jobs that take `as_of` are warehouse reports and read the warehouse stored at `source`. If none
exists, they run on the rows that a build from the operational tables would load on that date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightmart.model.business import DEFAULT_AS_OF
from freightmart.reports import (
    clients,
    estimates,
    operational,
    payments,
    revenue,
    shipments,
)
from freightmart.sources.tables import open_tables
from freightmart.warehouse.virtual import open_star_schema


def top_clients(spark: SparkSession, source: str) -> DataFrame:
    """List the top ten clients by shipment count, with the legacy invoice totals."""
    return operational.top_clients(open_tables(spark, source))


def top_clients_corrected(spark: SparkSession, source: str) -> DataFrame:
    """List the top ten clients by shipment count, counting each invoice once."""
    return operational.top_clients(open_tables(spark, source), corrected=True)


def route_performance(spark: SparkSession, source: str) -> DataFrame:
    """Report the delivery rate and mean transit time for every route."""
    return operational.route_performance(open_tables(spark, source))


def employee_workload(spark: SparkSession, source: str) -> DataFrame:
    """List the top twenty employees by number of delivery events logged."""
    return operational.employee_workload(open_tables(spark, source))


def approx_active_clients(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many clients and vehicles were active in each month, quarter and year."""
    return estimates.active_clients(open_tables(spark, source)["shipments"])


def approx_transit_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 transit times for every route."""
    return estimates.transit_percentiles(open_tables(spark, source)["shipments"])


def client_value(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the top twenty clients by invoiced amount, with the legacy totals."""
    return clients.client_value(open_star_schema(spark, source, as_of))


def client_value_corrected(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the top twenty clients by invoiced amount, counting each shipment and invoice once."""
    return clients.client_value(open_star_schema(spark, source, as_of), corrected=True)


def top_clients_by_cargo(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the top ten clients by shipment count and the top ten by declared cargo value."""
    return clients.top_clients_by_cargo(open_star_schema(spark, source, as_of))


def overdue_clients(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the ten clients with the most overdue invoices."""
    return clients.overdue_clients(open_star_schema(spark, source, as_of))


def geography_rollup(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up clients, shipments and revenue by city, country and grand total."""
    return clients.geography_rollup(open_star_schema(spark, source, as_of))


def monthly_revenue(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report monthly revenue and payment metrics for the current and two previous years."""
    return revenue.monthly_revenue(open_star_schema(spark, source, as_of), as_of)


def revenue_by_period(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report revenue by month, quarter and year, with a year-over-year comparison."""
    return revenue.revenue_by_period(open_star_schema(spark, source, as_of))


def calendar_rollup(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up revenue by day, month, quarter, year and grand total."""
    return revenue.calendar_rollup(open_star_schema(spark, source, as_of))


def days_to_pay(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the mean time to payment per client and per invoice status."""
    return payments.days_to_pay(open_star_schema(spark, source, as_of))


def overdue_outstanding(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the total overdue amount that is still outstanding."""
    return payments.overdue_outstanding(open_star_schema(spark, source, as_of), as_of)


def overdue_shipments(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the twenty shipments whose invoices are most often overdue."""
    return payments.overdue_shipments(open_star_schema(spark, source, as_of))


def overdue_category(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Assign each invoice to an ageing bucket based on its days overdue."""
    return payments.overdue_category(open_star_schema(spark, source, as_of))


def receivables_month_end(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconstruct each client's outstanding and past-due balances at every month end."""
    return payments.receivables_month_end(open_star_schema(spark, source, as_of), as_of)


def route_efficiency(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare every route's transit time, cargo and delivery rate with its distance."""
    return shipments.route_efficiency(open_star_schema(spark, source, as_of))


def route_failure_rates(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank routes by how often their shipments are cancelled or returned."""
    return shipments.route_failure_rates(open_star_schema(spark, source, as_of))


def on_time_delivery(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count on-time and late deliveries by month, quarter and year."""
    return shipments.on_time_delivery(open_star_schema(spark, source, as_of))


def shipment_trend(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report shipment count, weight and volume by month, quarter and year."""
    return shipments.shipment_trend(open_star_schema(spark, source, as_of))


def transit_time(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report mean days in transit per route and per vehicle type."""
    return shipments.transit_time(open_star_schema(spark, source, as_of))


def employee_cargo_share(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Allocate shipments and weight to the employees who handled them, without double counting."""
    return shipments.employee_cargo_share(open_star_schema(spark, source, as_of))


def run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run an ad hoc Spark SQL query, with each table at `source` registered as a temp view."""
    tables = open_tables(spark, source)
    for name in tables.names():
        tables[name].createOrReplaceTempView(name)
    return spark.sql(statement)
