"""Date and time helpers. Timestamps are naive, so results never depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("month", "quarter", "year")
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def date_key(date_col: str) -> Column:
    """Convert a date column to a yyyyMMdd integer key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def date_from_key(key_col: str) -> Column:
    """Convert a yyyyMMdd integer key column to a date."""
    return F.expr(
        f"make_date(int({key_col} div 10000), int({key_col} div 100 % 100), {key_col} % 100)"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact number of seconds between two date or timestamp columns."""
    interval = f"CAST({end_col} AS timestamp_ntz) - CAST({start_col} AS timestamp_ntz)"
    return F.expr(f"CAST({interval} AS decimal(19,6))")


def whole_seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of seconds between two date or timestamp columns, rounded down."""
    return F.floor(seconds_between(start_col, end_col)).cast("bigint")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a `timestamp_ntz` literal, dropping any time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def explode_periods(date_col: Column) -> Column:
    """Explode a date into `grain` and `period_start` rows for its month, quarter and year."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc(date_col, grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    return F.inline(F.array(*periods))
