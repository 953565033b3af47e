"""Forecast outbound shipment volume per warehouse."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.sources.literals import create_literal_df
from freightmart.sources.scratch import materialize

# Exponential decay factor per year of history, applied to warehouse and seasonal shares.
_YEARLY_DECAY = 0.7
# Iterations of alternately fitting yearly totals and seasonal shares. Complete years need only one.
_FIT_ITERATIONS = 20


def forecast_shipment_volume(
    shipments: DataFrame, warehouses: DataFrame, first_month: date, months: int = 6
) -> DataFrame:
    """Return forecast and actual departures per warehouse for up to 12 months from `first_month`.

    Individual warehouses are too noisy to estimate seasonality, so the forecast is top-down: the
    network total is allocated by each warehouse's recency-weighted share. Only months before
    `first_month` are used for training.
    """
    if not 1 <= months <= 12:
        raise ValueError("The forecast covers one to twelve months.")
    start_date_sql = f"DATE'{first_month.replace(day=1)}'"
    warehouse_ids = warehouses.select("warehouse_id")
    monthly_counts = materialize(
        shipments.groupBy(
            F.col("origin_warehouse").alias("warehouse_id"),
            F.expr(
                f"int(months_between(trunc(scheduled_date, 'MM'), {start_date_sql})) AS month"
            ),
        )
        .agg(F.count("*").alias("departures"))
        .join(warehouse_ids, "warehouse_id")
    )
    history_df = monthly_counts.filter("month < 0").withColumn(
        "years_back", F.expr("int((-month - 1) div 12)")
    )

    weighted_departures = F.expr(f"sum(departures * pow({_YEARLY_DECAY}, years_back))")
    weights = history_df.groupBy("warehouse_id").agg(
        weighted_departures.alias("weight")
    )
    share = F.try_divide("weight", history_df.agg(weighted_departures).scalar())
    return (
        warehouse_ids.withColumn("month", F.expr(f"explode(sequence(0, {months - 1}))"))
        .join(monthly_counts, ["warehouse_id", "month"], "left")
        .join(weights, "warehouse_id", "left")
        .join(_forecast_network_volume(history_df), "month", "left")
        .select(
            "warehouse_id",
            F.expr(f"add_months({start_date_sql}, month) AS month_start"),
            F.zeroifnull("departures").alias("actual_shipments"),
            F.zeroifnull(share * F.col("network")).alias("forecast_shipments"),
        )
    )


def _forecast_network_volume(history_df: DataFrame) -> DataFrame:
    """Forecast network-wide departures per `month` as its seasonal share of next year's total.

    The total is extrapolated linearly from the last two years, and floored at half of last year's.
    """
    # Collects only one row per year and month with departures.
    monthly_totals = (
        history_df.groupBy("years_back", F.expr("pmod(month, 12)"))
        .sum("departures")
        .collect()
    )
    seasonal_shares, yearly_totals = _fit_seasonality(monthly_totals)
    last_year_total = yearly_totals.get(0, 0)
    next_year_total = max(
        2 * last_year_total - yearly_totals.get(1, last_year_total), last_year_total / 2
    )
    forecasts = [
        (month, share * next_year_total) for month, share in seasonal_shares.items()
    ]
    return create_literal_df(
        history_df.sparkSession, forecasts, "month int, network double"
    )


def _fit_seasonality(monthly_totals: list) -> tuple[dict[int, float], dict[int, float]]:
    """Estimate each month's seasonal share and each year's total from the monthly history.

    A partial year is scaled up by the seasonal shares of its observed months. Its missing months
    are treated as unobserved rather than as zero.
    """

    def estimate_rates(observations) -> dict[int, float]:
        observed = defaultdict(float)
        expected = defaultdict(float)
        for key, departures, exposure in observations:
            observed[key] += departures
            expected[key] += exposure
        return {
            key: observed[key] / expected[key] if expected[key] else 0.0
            for key in observed
        }

    seasonal_shares, yearly_totals = {
        month: 1 / 12 for _, month, _ in monthly_totals
    }, {}
    for _ in range(_FIT_ITERATIONS):
        yearly_totals = estimate_rates(
            (year, count, seasonal_shares[month])
            for year, month, count in monthly_totals
        )
        seasonal_shares = estimate_rates(
            (
                month,
                _YEARLY_DECAY**year * count,
                _YEARLY_DECAY**year * yearly_totals[year],
            )
            for year, month, count in monthly_totals
        )
    return seasonal_shares, yearly_totals
