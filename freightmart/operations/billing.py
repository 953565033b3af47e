"""Derive invoices from declared cargo value and audit issued invoices."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.arithmetic import to_money, total
from freightmart.model.business import HOME_CURRENCY
from freightmart.operators.joins import join_skewed

BILLING_RATE = Decimal("0.08")
PAYMENT_TERM_DAYS = 30


def derive_invoices(
    shipments: DataFrame,
    items: DataFrame,
    as_of: date,
    rate: Decimal = BILLING_RATE,
    term_days: int = PAYMENT_TERM_DAYS,
) -> DataFrame:
    """Derive one invoice per shipment with a declared value, billed at `rate` times that value.

    Cancelled shipments are included.
    """
    declared_values = (
        items.filter("declared_value IS NOT NULL")
        .groupBy("shipment_id")
        .agg(F.sum("declared_value").alias("value"))
    )
    is_delivered = F.col("status") == "delivered"
    due_at = F.date_add("scheduled_date", term_days)
    status = (
        F.when(is_delivered, "paid").when(due_at < as_of, "overdue").otherwise("unpaid")
    )
    return shipments.join(declared_values, "shipment_id").select(
        "shipment_id",
        "client_id",
        to_money(F.col("value") * rate).alias("amount"),
        F.lit(HOME_CURRENCY).alias("currency"),
        F.col("scheduled_date").alias("issued_at"),
        due_at.alias("due_at"),
        F.when(is_delivered, F.to_date("delivered_at")).alias("paid_at"),
        status.alias("status"),
    )


def audit_billing(shipments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Find shipments that are delivered but `unbilled`, `billed_twice` or billed to a `wrong_client`.

    Cancelled invoices are ignored. The `invoices` and `amount` columns hold the count and total
    of the duplicate or wrong-client invoices.
    """
    active_invoices = invoices.filter("status != 'cancelled'")
    shipment_clients = shipments.select(
        "shipment_id", F.col("client_id").alias("owner")
    )
    invoice_stats = (
        join_skewed(active_invoices, shipment_clients, "shipment_id", "inner")
        .groupBy("shipment_id", "amount", "currency", "issued_at")
        .agg(
            F.expr("count(*) - 1 AS surplus"),
            F.expr("count_if(client_id != owner) AS misdirected"),
        )
        .groupBy("shipment_id")
        .agg(
            F.sum("surplus").alias("surplus"),
            total(F.expr("surplus * amount")).alias("surplus_amount"),
            F.sum("misdirected").alias("misdirected"),
            total(F.expr("misdirected * amount")).alias("misdirected_amount"),
        )
    )
    findings_expr = """
        stack(3,
            'unbilled', status = 'delivered' AND surplus IS NULL, 0L, NULL,
            'billed_twice', surplus > 0, surplus, surplus_amount,
            'wrong_client', misdirected > 0, misdirected, misdirected_amount
        ) AS (finding, applies, invoices, amount)"""
    return (
        shipments.join(invoice_stats, "shipment_id", "left")
        .selectExpr("shipment_id", "client_id", findings_expr)
        .filter("applies")
        .select("shipment_id", "finding", "client_id", "invoices", "amount")
    )
