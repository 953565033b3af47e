"""Shipment cargo totals and vehicle capacity utilization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.arithmetic import percentage, total


def compute_shipment_totals(items: DataFrame) -> DataFrame:
    """Sum weight, volume and value per shipment. Only weight and volume are given per unit."""
    return items.groupBy("shipment_id").agg(
        F.count("*").alias("item_count"),
        total(F.expr("weight_kg * quantity")).alias("total_weight_kg"),
        total(F.expr("volume_m3 * quantity")).alias("total_volume_m3"),
        total("declared_value").alias("total_value"),
    )


def compute_vehicle_daily_load(shipments: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate scheduled cargo by vehicle and day, and compare it with the vehicle's capacity."""
    daily_loads = (
        shipments.filter("status != 'cancelled'")
        .groupBy("vehicle_id", "scheduled_date")
        .agg(
            F.count("*").alias("shipments"),
            total("total_weight_kg").alias("weight_kg"),
            total("total_volume_m3").alias("volume_m3"),
        )
    )
    usable_capacity = F.expr("IF(capacity_kg > 0, capacity_kg, NULL)")
    return daily_loads.join(vehicles, "vehicle_id").select(
        *daily_loads.columns,
        percentage(F.col("weight_kg"), usable_capacity, precision=38).alias("load_pct"),
        F.expr(
            "(weight_kg > capacity_kg OR volume_m3 > capacity_m3) IS TRUE AS overloaded"
        ),
    )
