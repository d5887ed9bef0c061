"""Column functions for prices: casts, usage ranges, yearly and reserved costs.

All money stays decimal until a result is defined in double, and a NULL price
gives a NULL result. Nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(20,10)"
RANGE_TYPE = "decimal(28,10)"

HOURS_PER_YEAR = 8760
# Factors of the Azure reservation estimate: one year is the yearly price over
# 1.666667 (about 40% off); three years is that again over 1.5.
ONE_YEAR_DIVISOR = 1.666667
THREE_YEAR_DIVISOR = 1.5


def strict_decimal(text: Column, decimal_type: str, what: str) -> Column:
    """Text as a decimal; a value that is not a number (or does not fit) fails
    the job with an error naming it, whatever the session's ANSI setting."""
    parsed = text.try_cast(decimal_type)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), text)),
    ).otherwise(parsed)


def price_cast(price: Column) -> Column:
    """Price string as DECIMAL(20,10); a non-numeric price fails the job
    instead of becoming NULL."""
    return strict_decimal(price, PRICE_TYPE, "price")


def range_cast(bound: Column) -> Column:
    """Usage-range bound as DECIMAL(28,10); the open end ``Inf`` is NULL and
    any other non-numeric bound fails the job."""
    return F.when(bound == F.lit("Inf"), F.lit(None).cast(RANGE_TYPE)).otherwise(
        strict_decimal(bound, RANGE_TYPE, "usage range")
    )


def yearly_price(price: Column, periods: int = HOURS_PER_YEAR) -> Column:
    """``price x periods`` exactly, as DECIMAL(38,10)."""
    return (price.cast(PRICE_TYPE) * F.lit(periods).cast("decimal(10,0)")).cast("decimal(38,10)")


def one_year_reservation(yearly: Column, divisor: float = ONE_YEAR_DIVISOR) -> Column:
    """Yearly cost under a one-year reservation, in double."""
    return yearly.cast("double") * F.lit(1.0 / divisor)


def three_year_reservation(one_year: Column, divisor: float = THREE_YEAR_DIVISOR) -> Column:
    """Yearly cost under a three-year reservation, from the one-year estimate."""
    return one_year * F.lit(1.0 / divisor)


def base_rate(meter_rates: Column) -> Column:
    """The meter rate of the first tier (key ``0``); NULL when absent."""
    return F.try_element_at(meter_rates, F.lit("0"))


def iso_timestamp(text: Column) -> Column:
    """An ISO-8601 UTC string such as ``2026-01-12T09:30:00Z`` as a timestamp."""
    return F.to_timestamp(text)
