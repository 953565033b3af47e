"""Approximate metrics from fixed-size sketches, which avoid shuffling every shipment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.dates import explode_periods, whole_seconds_between

# 2^14 registers give a standard error of 0.8 percent.
HLL_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def active_clients(shipments: DataFrame) -> DataFrame:
    """Count shipments and estimate distinct clients and vehicles by month, quarter and year.

    HyperLogLog sketches are built once per month, then merged for quarters and years.
    """
    sketch_columns = {"active_clients": "client_id", "active_vehicles": "vehicle_id"}
    monthly_sketches = shipments.groupBy(
        F.trunc("scheduled_date", "month").alias("month")
    ).agg(
        F.count("*").alias("shipments"),
        *(
            F.hll_sketch_agg(column, HLL_LOG_SIZE).alias(name)
            for name, column in sketch_columns.items()
        ),
    )
    return (
        monthly_sketches.select(
            explode_periods(F.col("month")), "shipments", *sketch_columns
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("shipments").alias("shipments"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def transit_percentiles(
    shipments: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate transit time percentiles per route.

    Transit time is measured in seconds from midnight on the scheduled date to delivery.
    """
    transit_seconds = whole_seconds_between("scheduled_date", "delivered_at")
    estimates = F.percentile_approx(
        transit_seconds, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        shipments.filter("route_id IS NOT NULL AND delivered_at IS NOT NULL")
        .groupBy("route_id")
        .agg(
            F.count("*").alias("shipments"),
            *(
                estimates[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
