"""Means and rates that are rounded once from their exact value, half away from zero.

Floating-point division is avoided because it rounds 23/80 to 28.7 percent instead of 28.8, and
decimal `avg` is avoided because it rounds twice.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(
    numerator: Column, denominator: Column, places: int, precision: int = 12
) -> Column:
    """Return the quotient as decimal(`precision`, `places`); null if the denominator is 0 or null.

    Subtracting the remainder first truncates the quotient to `places` + 1 decimal places, so only
    the extra digit determines the rounding.
    """
    scale_factor = 10 ** (places + 1)
    scaled = numerator.cast("decimal(38,6)") * scale_factor
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return (truncated / scale_factor).cast(f"decimal({precision},{places})")


def percentage(part: Column, whole: Column, precision: int = 4) -> Column:
    """Return `part` as a percentage of `whole`, rounded to one decimal place."""
    return ratio(part * 100, whole, places=1, precision=precision)


def mean(column: str, places: int = 1, unit: int = 1) -> Column:
    """Aggregate function: return the mean of the non-null values, divided by `unit`."""
    column_sum = F.sum(F.col(column).cast("decimal(28,6)"))
    return ratio(column_sum, F.count(column) * unit, places)


def to_money(amount: Column) -> Column:
    """Cast an amount or other two-decimal total to decimal(38,2), so that sums do not overflow."""
    return amount.cast("decimal(38,2)")


def total(values: Column | str, where: Column | None = None) -> Column:
    """Aggregate function: return the exact sum, rounded once to two decimal places.

    The result is null if there are no non-null values.
    """
    values = F.col(values) if isinstance(values, str) else values
    return to_money(F.sum(values if where is None else F.when(where, values)))
