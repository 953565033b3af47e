"""Predict shipment transit days from the features available at departure."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.learning.linear import fit_linear
from freightmart.model.business import VEHICLE_TYPES
from freightmart.operators.joins import join_skewed
from freightmart.sources.parquet import write_parts
from freightmart.sources.scratch import materialize, new_scratch_path
from freightmart.sources.tables import Tables

# Transit times that are negative or above this limit are treated as date entry errors.
MAX_PLAUSIBLE_DAYS = 60
# Prior strength: at this many deliveries, the destination and global delays have equal weight.
_PRIOR_DELIVERIES = 1

_FEATURES = (
    "distance_km",
    "IF(distance_km IS NULL, estimated_hours, 0)",
    "distance_km IS NULL AND estimated_hours IS NULL",
    "is_hazardous",
    "is_fragile",
    *(f"type = '{vehicle_type}'" for vehicle_type in VEHICLE_TYPES),
    *(f"weekday(scheduled_date) = {day}" for day in range(1, 7)),
    *(f"month(scheduled_date) = {month}" for month in range(2, 13)),
)


def predict_transit_days(tables: Tables, cutoff: date) -> DataFrame:
    """Return predicted and actual transit days for delivered shipments scheduled from `cutoff` on.

    Training uses only deliveries before `cutoff`. A linear regression models distance, cargo,
    vehicle and seasonality, and each destination warehouse's median delay is added to its output.
    The median is used because delays are long-tailed and it minimizes absolute error.
    """
    is_train = F.expr(f"date(delivered_at) < DATE'{cutoff}'")
    features_df = _with_features(tables).filter(
        is_train | (F.col("scheduled_date") >= cutoff)
    )
    period = F.when(is_train, "past").otherwise("later")
    splits = write_parts(
        features_df,
        new_scratch_path(features_df.sparkSession, "transit"),
        period,
        ("past", "later"),
    )
    train_df = splits["past"].read()
    holdout_df = splits["later"].read()
    if not splits["past"].rows:
        fallback_expr = "greatest(double(estimated_hours) / 24, 0D) AS predicted_days"
        return holdout_df.selectExpr("shipment_id", "actual_days", fallback_expr)

    # The first fit treats destination delays as noise, so refit with those delays subtracted.
    initial_prediction = fit_linear(train_df, _FEATURES, "actual_days")
    mean_delays = train_df.groupBy("dest_warehouse").agg(
        F.avg(F.col("actual_days") - initial_prediction).alias("delay")
    )
    refit_df = join_skewed(train_df, materialize(mean_delays), "dest_warehouse")
    base_prediction = fit_linear(refit_df, _FEATURES, "actual_days - zeroifnull(delay)")

    # Round to tenths of a day so the approximate median does not vary with row order.
    median_delay = F.percentile_approx(
        F.round(F.col("actual_days") - base_prediction, 1), 0.5
    )
    global_delay = train_df.agg(median_delay).first()[0]
    dest_weight = F.count("*") / (F.count("*") + _PRIOR_DELIVERIES)
    dest_delays = train_df.groupBy("dest_warehouse").agg(
        (dest_weight * (median_delay - global_delay)).alias("own_delay")
    )

    prediction = F.round(base_prediction + global_delay + F.zeroifnull("own_delay"))
    return join_skewed(holdout_df, dest_delays, "dest_warehouse").select(
        "shipment_id",
        "actual_days",
        F.greatest(prediction, F.lit(0.0)).alias("predicted_days"),
    )


def _with_features(tables: Tables) -> DataFrame:
    shipments = (
        tables["shipments"]
        .select(
            "shipment_id",
            "route_id",
            "vehicle_id",
            "dest_warehouse",
            "scheduled_date",
            "delivered_at",
        )
        .withColumn(
            "actual_days", F.expr("datediff(date(delivered_at), scheduled_date)")
        )
        .filter(f"actual_days BETWEEN 0 AND {MAX_PLAUSIBLE_DAYS}")
    )
    cargo_flags = (
        tables["shipment_items"]
        .filter("is_hazardous OR is_fragile")
        .groupBy("shipment_id")
        .agg(*(F.bool_or(flag).alias(flag) for flag in ("is_hazardous", "is_fragile")))
    )
    joined_df = shipments.join(cargo_flags, "shipment_id", "left")
    joined_df = join_skewed(
        joined_df, tables["vehicles"].select("vehicle_id", "type"), "vehicle_id"
    )
    return join_skewed(
        joined_df,
        tables["routes"].select("route_id", "distance_km", "estimated_hours"),
        "route_id",
    )
