"""Warehouse reports on invoiced revenue, including invoices of all statuses."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightmart.functions.arithmetic import mean, total
from freightmart.functions.dates import date_from_key, explode_periods
from freightmart.warehouse.lookups import INVOICE_STATUS
from freightmart.warehouse.star import StarSchema


def monthly_revenue(star: StarSchema, as_of: date) -> DataFrame:
    """Return revenue and payment metrics by issue month, from 1 January two years before `as_of`."""
    is_paid, is_overdue = (
        star.lookups.has_status(INVOICE_STATUS, s) for s in ("paid", "overdue")
    )
    monthly = (
        star.invoices_since(date(as_of.year - 2, 1, 1))
        .groupBy(F.trunc(date_from_key("issued_date_key"), "month").alias("month"))
        .agg(
            F.count("*").alias("invoices_issued"),
            total("amount").alias("total_amount_kzt"),
            F.count_if(is_paid).alias("paid_count"),
            F.count_if(is_overdue).alias("overdue_count"),
            total("amount", where=is_overdue).alias("overdue_amount_kzt"),
            mean("days_to_pay").alias("avg_days_to_pay"),
        )
    )
    return monthly.orderBy("month").selectExpr(
        "smallint(year(month)) AS year",
        "smallint(month(month)) AS month_num",
        "date_format(month, 'MMMM') AS month_name",
        *monthly.columns[1:],
    )


def revenue_by_period(star: StarSchema) -> DataFrame:
    """Return revenue by issue month, quarter and year, with a year-over-year comparison."""
    periods = (
        _aggregate_daily_revenue(star)
        .select(explode_periods(F.col("day")), "invoices", "revenue")
        .groupBy("grain", "period_start")
        .agg(F.sum("invoices").alias("invoices"), total("revenue").alias("revenue"))
    )
    prior_year_window = (
        Window.partitionBy("grain", F.month("period_start"))
        .orderBy(F.year("period_start"))
        .rangeBetween(-1, -1)
    )
    return periods.withColumn(
        "revenue_year_before", F.max("revenue").over(prior_year_window)
    )


def calendar_rollup(star: StarSchema) -> DataFrame:
    """Roll up revenue by issue day, month, quarter and year, with a grand total."""
    hierarchy = {
        "year": F.year,
        "quarter": F.quarter,
        "month_num": F.month,
        "day_of_month": F.day,
    }
    level = (
        "elt(bit_count(grouping_id()) + 1, 'day', 'month', 'quarter', 'year', 'total')"
    )
    return (
        _aggregate_daily_revenue(star)
        .withColumns(
            {
                name: extract("day").cast("smallint")
                for name, extract in hierarchy.items()
            }
        )
        .rollup(*hierarchy)
        .agg(
            F.expr(level).alias("level"),
            F.sum("invoices").alias("invoices"),
            total("revenue").alias("revenue"),
        )
        .select("level", *hierarchy, "invoices", "revenue")
    )


def _aggregate_daily_revenue(star: StarSchema) -> DataFrame:
    """Pre-aggregate revenue by day, so rollups do not duplicate invoice rows for each level."""
    daily = (
        star["fact_invoices"]
        .groupBy("issued_date_key")
        .agg(F.count("*").alias("invoices"), F.sum("amount").alias("revenue"))
    )
    return daily.withColumn("day", date_from_key("issued_date_key"))
