"""Expected stock, inventory reconciliation and daily warehouse occupancy."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightmart.functions.arithmetic import percentage
from freightmart.model.business import OPEN_SHIPMENT_STATUSES
from freightmart.operators.joins import join_skewed
from freightmart.sources.tables import Tables


def derive_expected_stock(tables: Tables) -> DataFrame:
    """Return the line items of open shipments, assigned to each shipment's origin warehouse."""
    origins_df = (
        tables["shipments"]
        .filter(
            F.col("status").isin(*OPEN_SHIPMENT_STATUSES)
            & F.isnotnull("origin_warehouse")
        )
        .selectExpr("shipment_id", "origin_warehouse AS warehouse_id")
    )
    line_items_df = join_skewed(
        tables["shipment_items"], origins_df, "shipment_id", "inner"
    )
    return line_items_df.select("warehouse_id", "item_id", "shipment_id")


def audit_inventory(tables: Tables) -> DataFrame:
    """Return the (warehouse, item) pairs that are either expected or booked, but not both."""
    join_keys = ["warehouse_id", "item_id"]
    expected_df = derive_expected_stock(tables).select(
        *join_keys, F.lit(True).alias("is_expected")
    )
    booked_df = (
        tables["warehouse_inventory"]
        .filter("removed_at IS NULL")
        .groupBy(*join_keys)
        .agg(F.min("stored_at").alias("stored_at"))
    )
    mismatches_df = expected_df.join(booked_df, join_keys, "full").filter(
        "is_expected IS NULL OR stored_at IS NULL"
    )
    items_df = tables["shipment_items"].select("item_id", "shipment_id")
    return join_skewed(mismatches_df, items_df, "item_id").selectExpr(
        *join_keys,
        """CASE WHEN is_expected THEN 'not_booked'
                WHEN shipment_id IS NULL THEN 'unknown_item'
                ELSE 'not_expected'
           END AS finding""",
        "shipment_id",
        "stored_at",
    )


def compute_warehouse_occupancy(
    tables: Tables, start_date: date, end_date: date
) -> DataFrame:
    """Compute each warehouse's end-of-day line item count and volume over a date range.

    Each storage interval becomes an inbound and an outbound movement instead of being exploded
    into daily rows, so the running total only processes one row per warehouse and day.
    """
    volumes_df = tables["shipment_items"].selectExpr(
        "item_id", "volume_m3 * quantity AS volume"
    )
    intervals_df = tables["warehouse_inventory"].selectExpr(
        "warehouse_id",
        "item_id",
        f"greatest(date(stored_at), DATE'{start_date}') AS day_in",
        "date(removed_at) AS day_out",
    )
    movements_df = (
        join_skewed(
            intervals_df.filter("day_out IS NULL OR day_out > day_in"),
            volumes_df,
            "item_id",
        )
        .selectExpr(
            "warehouse_id",
            "stack(2, day_in, 1, volume, day_out, -1, -volume) AS (stock_date, lines, volume)",
        )
        .groupBy("warehouse_id", "stock_date")
        .agg(F.sum("lines").alias("lines"), F.sum("volume").alias("volume"))
    )
    date_spine_df = tables["warehouses"].selectExpr(
        "warehouse_id",
        "capacity_m3",
        f"explode(sequence(DATE'{start_date}', DATE'{end_date}')) AS stock_date",
    )
    running_window = (
        Window.partitionBy("warehouse_id")
        .orderBy("stock_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    levels_df = date_spine_df.join(
        movements_df, ["warehouse_id", "stock_date"], "left"
    ).select(
        "warehouse_id",
        "stock_date",
        F.zeroifnull(F.sum("lines").over(running_window)).alias("lines_in_stock"),
        F.zeroifnull(F.sum("volume").over(running_window))
        .cast("decimal(38,3)")
        .alias("volume_m3"),
        F.expr("IF(capacity_m3 > 0, capacity_m3, NULL) AS capacity"),
    )
    occupancy = percentage(F.col("volume_m3"), F.col("capacity"), precision=38)
    return levels_df.withColumn("occupancy_pct", occupancy).drop("capacity")
