"""Job entry points for derivations and audits of the operational tables at `source`."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from freightmart.model.business import CALENDAR_RANGE, DEFAULT_AS_OF
from freightmart.operations import billing, cargo, events, stock
from freightmart.sources.tables import open_tables


def shipment_totals(spark: SparkSession, source: str) -> DataFrame:
    """Derive each shipment's weight, volume and declared value from its line items."""
    return cargo.compute_shipment_totals(open_tables(spark, source)["shipment_items"])


def vehicle_daily_load(spark: SparkSession, source: str) -> DataFrame:
    """Compare each vehicle's daily scheduled cargo with its capacity and flag overloads."""
    tables = open_tables(spark, source)
    return cargo.compute_vehicle_daily_load(tables["shipments"], tables["vehicles"])


def derive_invoices(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run billing: derive one invoice per shipment from the declared value of its items."""
    tables = open_tables(spark, source)
    return billing.derive_invoices(tables["shipments"], tables["shipment_items"], as_of)


def billing_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find shipments that were not billed, billed twice or billed to the wrong client."""
    tables = open_tables(spark, source)
    return billing.audit_billing(tables["shipments"], tables["invoices"])


def expected_events(spark: SparkSession, source: str) -> DataFrame:
    """Expand each shipment's status into its expected sequence of milestones."""
    return events.derive_expected_events(open_tables(spark, source)["shipments"])


def event_chain_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compare each shipment's recorded events with the milestones expected for its status."""
    tables = open_tables(spark, source)
    return events.audit_event_chains(tables["shipments"], tables["delivery_events"])


def stage_durations(spark: SparkSession, source: str) -> DataFrame:
    """Compute shipment stage durations from the intervals between consecutive events."""
    return events.compute_stage_durations(open_tables(spark, source)["delivery_events"])


def derive_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Derive which line items should be in stock, and in which warehouse."""
    return stock.derive_expected_stock(open_tables(spark, source))


def inventory_audit(spark: SparkSession, source: str) -> DataFrame:
    """List discrepancies between recorded inventory and the stock expected from open shipments."""
    return stock.audit_inventory(open_tables(spark, source))


def warehouse_occupancy(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each warehouse's end-of-day occupancy for every day before `as_of`."""
    return stock.compute_warehouse_occupancy(
        open_tables(spark, source), CALENDAR_RANGE[0], as_of - timedelta(days=1)
    )
