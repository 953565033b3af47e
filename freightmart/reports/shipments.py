"""Warehouse reports on shipment, route and employee performance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.functions.arithmetic import mean, percentage, ratio, total
from freightmart.functions.dates import date_from_key, explode_periods
from freightmart.operators.joins import join_skewed
from freightmart.operators.keys import add_row_numbers
from freightmart.sources.scratch import materialize
from freightmart.warehouse.lookups import SHIPMENT_STATUS, VEHICLE_TYPE
from freightmart.warehouse.star import StarSchema


def route_efficiency(star: StarSchema) -> DataFrame:
    """Return each route's average transit days, cargo totals and delivery rate, slowest first."""
    statuses = ("delivered", "cancelled")
    per_route = (
        star["fact_shipments"]
        .groupBy("route_key")
        .agg(
            F.count("*").alias("total_shipments"),
            mean("days_in_transit").alias("avg_days_in_transit"),
            F.sum("total_weight_kg").cast("decimal(38,0)").alias("total_weight_kg"),
            total("declared_value_total").alias("total_declared_value_kzt"),
            *(
                F.count_if(star.lookups.has_status(SHIPMENT_STATUS, s)).alias(s)
                for s in statuses
            ),
        )
    )
    routes = star.with_place(star.with_place(star["dim_route"], "origin_"), "dest_")
    report = routes.join(per_route, "route_key", "left").select(
        "route_key",
        F.col("name").alias("route_name"),
        "origin_city",
        "dest_city",
        "distance_km",
        "estimated_hours",
        F.zeroifnull("total_shipments").alias("total_shipments"),
        "avg_days_in_transit",
        "total_weight_kg",
        "total_declared_value_kzt",
        *(F.zeroifnull(status).alias(status) for status in statuses),
        percentage(F.col("delivered"), F.col("total_shipments")).alias(
            "delivery_rate_pct"
        ),
    )
    return report.orderBy(F.desc_nulls_last("avg_days_in_transit"), "route_key")


def route_failure_rates(star: StarSchema) -> DataFrame:
    """Rank routes that have shipments by the percentage cancelled or returned."""

    def status_rate(*statuses: str) -> Column:
        failed_count = F.count_if(star.lookups.has_status(SHIPMENT_STATUS, *statuses))
        return percentage(failed_count, F.count("*"))

    per_route = (
        star["fact_shipments"]
        .groupBy("route_key")
        .agg(
            F.count("*").alias("shipments"),
            status_rate("cancelled").alias("cancel_rate_pct"),
            status_rate("returned").alias("return_rate_pct"),
            status_rate("cancelled", "returned").alias("failure_rate_pct"),
        )
    )
    routes = star["dim_route"].selectExpr("route_key", "name AS route_name")
    route_rates = routes.join(per_route, "route_key")
    order_by = (F.desc("failure_rate_pct"), F.desc("shipments"), "route_key")
    ranked = add_row_numbers(route_rates, "position", *order_by)
    return ranked.select(F.col("position").cast("int"), *route_rates.columns).orderBy(
        "position"
    )


def on_time_delivery(star: StarSchema, grace_days: int = 0) -> DataFrame:
    """Count on-time and late deliveries by delivery month, quarter and year.

    There is no promised delivery date, so the allowed transit time is the route's estimated hours,
    rounded up to whole days, plus `grace_days`. Shipments without an estimate count as unknown.
    """
    allowed_days = star["dim_route"].selectExpr(
        "route_key", f"int(ceil(estimated_hours / 24)) + {grace_days} AS allowed"
    )
    conditions = {
        "on_time": "days_in_transit <= allowed",
        "late": "days_in_transit > allowed",
        "unknown": "allowed IS NULL",
    }
    delivered = star["fact_shipments"].filter("delivered_date_key IS NOT NULL")
    daily = (
        join_skewed(delivered, allowed_days, "route_key")
        .groupBy("delivered_date_key")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return _roll_up_by_period(daily, "delivered_date_key")


def shipment_trend(star: StarSchema) -> DataFrame:
    """Return shipment count, weight and volume by scheduled month, quarter and year."""
    daily = (
        star["fact_shipments"]
        .groupBy("scheduled_date_key")
        .agg(
            F.count("*").alias("shipments"),
            total("total_weight_kg").alias("total_weight_kg"),
            total("total_volume_m3").alias("total_volume_m3"),
        )
    )
    return _roll_up_by_period(daily, "scheduled_date_key")


def transit_time(star: StarSchema) -> DataFrame:
    """Return average days in transit per route and per vehicle type, including null groups."""
    vehicle_types = star["dim_vehicle"].select("vehicle_key", "vehicle_type_key")
    pre_aggregated = (
        join_skewed(star["fact_shipments"], vehicle_types, "vehicle_key")
        .groupBy("route_key", "vehicle_type_key")
        .agg(
            F.count("*").alias("shipments"),
            F.count("days_in_transit").alias("measured"),
            F.sum("days_in_transit").alias("days"),
        )
    )
    return (
        pre_aggregated.withColumn("vehicle_type", star.lookups.label_of(VEHICLE_TYPE))
        .groupingSets([["route_key"], ["vehicle_type"]], "route_key", "vehicle_type")
        .agg(
            F.expr(
                "IF(grouping(vehicle_type) = 1, 'route', 'vehicle_type') AS grouped_by"
            ),
            F.sum("shipments").alias("shipments"),
            F.sum("measured").alias("measured"),
            ratio(F.sum("days"), F.sum("measured"), places=1).alias(
                "avg_days_in_transit"
            ),
        )
        .select(
            "grouped_by",
            "route_key",
            "vehicle_type",
            "shipments",
            "measured",
            "avg_days_in_transit",
        )
    )


def employee_cargo_share(star: StarSchema) -> DataFrame:
    """Allocate shipments and their weight to employees in proportion to the events each logged."""
    bridge = materialize(star["bridge_shipment_employees"])
    weights = star["fact_shipments"].selectExpr(
        "shipment_fact_id", "double(total_weight_kg) AS weight"
    )
    event_totals = bridge.groupBy("shipment_fact_id").agg(
        F.sum("event_count").alias("events")
    )
    shipments = event_totals.join(weights, "shipment_fact_id")
    share = F.col("event_count") / F.col("events")
    return (
        join_skewed(bridge, shipments, "shipment_fact_id", "inner")
        .groupBy("employee_key", "role_key")
        .agg(
            F.count("*").alias("shipments"),
            F.sum(share).alias("shipment_share"),
            F.sum(share * F.col("weight")).alias("weight_share_kg"),
        )
    )


def _roll_up_by_period(daily: DataFrame, date_key: str) -> DataFrame:
    """Sum daily measures by month, quarter and year."""
    measures = daily.drop(date_key).columns
    return (
        daily.select(explode_periods(date_from_key(date_key)), *measures)
        .groupBy("grain", "period_start")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
