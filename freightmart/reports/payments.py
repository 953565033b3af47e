"""Warehouse reports on invoice payments and outstanding receivables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.arithmetic import ratio, total
from freightmart.functions.dates import date_from_key
from freightmart.model.business import OPEN_INVOICE_STATUSES
from freightmart.operators.selection import get_top_n
from freightmart.warehouse.lookups import INVOICE_STATUS, SHIPMENT_STATUS
from freightmart.warehouse.star import StarSchema


def days_to_pay(star: StarSchema) -> DataFrame:
    """Return the average days from issue to payment, per client and per invoice status."""
    pre_aggregated = (
        star["fact_invoices"]
        .groupBy("client_key", "status_key")
        .agg(
            F.count("*").alias("invoices"),
            F.count("days_to_pay").alias("measured"),
            F.sum("days_to_pay").alias("days"),
        )
    )
    return (
        star.with_client_id(pre_aggregated)
        .withColumn("status", star.lookups.label_of(INVOICE_STATUS))
        .groupingSets([["client_id"], ["status"]], "client_id", "status")
        .agg(
            F.expr("IF(grouping(status) = 1, 'client', 'status') AS grouped_by"),
            F.sum("invoices").alias("invoices"),
            F.sum("measured").alias("measured"),
            ratio(F.sum("days"), F.sum("measured"), places=1).alias("avg_days_to_pay"),
        )
        .select(
            "grouped_by",
            "client_id",
            "status",
            "invoices",
            "measured",
            "avg_days_to_pay",
        )
    )


def overdue_outstanding(star: StarSchema, as_of: date) -> DataFrame:
    """Return a one-row summary of all open invoices due before `as_of`.

    Filters on the due date, because the stored `days_overdue` is only as fresh as the last reload.
    """
    is_open = star.lookups.has_status(INVOICE_STATUS, *OPEN_INVOICE_STATUSES)
    per_client_version = (
        star["fact_invoices"]
        .filter(is_open & F.expr(f"due_date_key < {as_of:%Y%m%d}"))
        .groupBy("client_key")
        .agg(
            F.count("*").alias("invoices"),
            F.sum("amount").alias("amount"),
            F.min("due_date_key").alias("due"),
        )
    )
    return star.with_client_id(per_client_version).agg(
        F.zeroifnull(F.sum("invoices")).alias("invoices"),
        F.count_distinct("client_id").alias("clients"),
        total("amount").alias("amount"),
        F.min(date_from_key("due")).alias("oldest_due"),
    )


def overdue_shipments(star: StarSchema, limit: int = 20) -> DataFrame:
    """Return the loaded shipments with the most invoices whose stored status is overdue."""
    overdue = (
        star["fact_invoices"]
        .filter(star.lookups.has_status(INVOICE_STATUS, "overdue"))
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("overdue_invoices"),
            total("amount").alias("overdue_amount"),
        )
    )
    order_by = (F.desc("overdue_invoices"), F.desc("overdue_amount"), "shipment_id")
    top_n = get_top_n(
        star["fact_shipments"].join(overdue, "shipment_id"), limit, *order_by
    )
    report = top_n.join(
        star["dim_route"].select("route_key", "name"), "route_key", "left"
    ).select(
        "position",
        "shipment_id",
        F.col("name").alias("route_name"),
        star.lookups.label_of(SHIPMENT_STATUS).alias("status"),
        "overdue_invoices",
        "overdue_amount",
    )
    return report.orderBy("position")


def overdue_category(
    star: StarSchema, bounds: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Assign each invoice an ageing bucket. `bounds` are the inclusive upper bounds in days."""
    days = F.col("days_overdue")
    category = F.when(days == 0, "not_overdue")
    for lower, upper in zip((0, *bounds), bounds):
        category = category.when(days <= upper, f"{lower + 1}-{upper}")
    return star.with_client_id(star["fact_invoices"]).select(
        "invoice_id",
        "client_id",
        "amount",
        "days_overdue",
        category.otherwise(f"{bounds[-1] + 1}+").alias("overdue_category"),
    )


def receivables_month_end(star: StarSchema, as_of: date) -> DataFrame:
    """Return each client's open and past-due balances at every month end before `as_of`.

    Excludes cancelled invoices and paid invoices with an unknown payment date.
    """
    is_paid, is_cancelled = (
        star.lookups.has_status(INVOICE_STATUS, s) for s in ("paid", "cancelled")
    )
    # A payment outside the date dimension has no date key, so derive its date from `days_to_pay`.
    end_date = f"least(date_add(issued_at, days_to_pay), DATE'{as_of}')"
    month_count = (
        f"int(months_between(trunc({end_date}, 'MM'), trunc(issued_at, 'MM')))"
    )
    open_months = (
        star.with_client_id(star["fact_invoices"])
        .filter(~is_cancelled & ~(is_paid & F.isnull("days_to_pay")))
        .withColumns(
            {
                "issued_at": date_from_key("issued_date_key"),
                "due_at": date_from_key("due_date_key"),
            }
        )
        .withColumn("months", F.expr(month_count))
        .filter("months > 0")
        .withColumn("month", F.expr("explode(sequence(0, months - 1))"))
        .withColumn("month_end", F.expr("last_day(add_months(issued_at, month))"))
    )
    return open_months.groupBy("client_id", "month_end").agg(
        F.count("*").alias("open_invoices"),
        total("amount").alias("open_amount"),
        F.zeroifnull(total("amount", where=F.expr("due_at < month_end"))).alias(
            "past_due_amount"
        ),
    )
