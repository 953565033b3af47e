"""Reports that query the operational tables directly, including rows the warehouse rejects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.arithmetic import mean, to_money, percentage, total
from freightmart.functions.dates import SECONDS_PER_DAY, seconds_between
from freightmart.operators.selection import deduplicate_feed
from freightmart.sources.tables import Tables


def top_clients(tables: Tables, limit: int = 10, corrected: bool = False) -> DataFrame:
    """Return the top clients by shipment count, with their shipment weights and invoiced totals.

    The legacy report counts a client's invoices once per shipment (join fan-out). That total is
    reproduced by multiplication unless `corrected` is set.
    """
    shipment_stats = (
        tables["shipments"]
        .groupBy("client_id")
        .agg(
            F.count("*").alias("total_shipments"),
            total("total_weight_kg").alias("total_weight_kg"),
            mean("total_weight_kg", places=2).alias("avg_weight_per_shipment"),
        )
    )
    invoice_totals = (
        tables["invoices"].groupBy("client_id").agg(total("amount").alias("invoiced"))
    )
    shipment_fanout = F.lit(1) if corrected else F.col("total_shipments")
    return (
        tables["client_accounts"]
        .join(shipment_stats, "client_id")
        .join(invoice_totals, "client_id", "left")
        .select(
            "client_id",
            "company_name",
            "city",
            "total_shipments",
            "total_weight_kg",
            to_money(F.col("invoiced") * shipment_fanout).alias("total_invoiced_kzt"),
            "avg_weight_per_shipment",
        )
        .orderBy(F.desc("total_shipments"), "client_id")
        .limit(limit)
    )


def route_performance(tables: Tables) -> DataFrame:
    """Return shipment counts by status, delivery rate and mean transit time for every route.

    Transit time is measured in fractional days from midnight on the scheduled date to delivery.
    """
    final_statuses = ("delivered", "cancelled", "returned")
    route_stats = (
        tables["shipments"]
        .withColumn("seconds", seconds_between("scheduled_date", "delivered_at"))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("total_shipments"),
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in final_statuses
            ),
            mean("seconds", unit=SECONDS_PER_DAY).alias("avg_days_in_transit"),
        )
    )
    return (
        tables["routes"]
        .join(route_stats, "route_id", "left")
        .select(
            "route_id",
            F.col("name").alias("route_name"),
            "origin_city",
            "dest_city",
            "distance_km",
            *(
                F.zeroifnull(column).alias(column)
                for column in ("total_shipments", *final_statuses)
            ),
            percentage(F.col("delivered"), F.col("total_shipments")).alias(
                "delivery_rate_pct"
            ),
            "avg_days_in_transit",
        )
        .orderBy(F.desc("total_shipments"), "route_id")
    )


def employee_workload(tables: Tables, limit: int = 20) -> DataFrame:
    """Return the top employees by event count, with delivery outcomes and active date range."""
    events = deduplicate_feed(
        tables["delivery_events"],
        "event_id",
        "employee_id",
        "shipment_id",
        F.expr("event_type = 'delivered' AS is_delivery"),
        F.expr("event_type = 'failed_attempt' AS is_failure"),
        F.to_date("occurred_at").alias("day"),
    )
    employee_stats = events.groupBy("employee_id").agg(
        F.count("*").alias("total_events"),
        F.count_distinct("shipment_id").alias("distinct_shipments"),
        F.count_if("is_delivery").alias("deliveries_completed"),
        F.count_if("is_failure").alias("failed_attempts"),
        F.min("day").alias("first_event_date"),
        F.max("day").alias("last_event_date"),
    )
    employees = tables["employees"].selectExpr(
        "employee_id", "concat(first_name, ' ', last_name) AS full_name", "role"
    )
    return (
        employees.join(employee_stats, "employee_id")
        .orderBy(F.desc("total_events"), "employee_id")
        .limit(limit)
    )
