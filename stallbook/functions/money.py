"""Monetary expressions. Amounts stay decimal and are rounded once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform fee is 10% of customer spend.
PLATFORM_FEE_RATE = Decimal("0.1")

TOTAL_TYPE = "decimal(25,2)"


def sum_amount(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero and cast to `TOTAL_TYPE`."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def unrounded_platform_fee(spend: Column) -> Column:
    """Compute the platform fee without rounding."""
    return (spend * F.lit(PLATFORM_FEE_RATE)).cast("decimal(26,3)")


def platform_fee(spend: Column) -> Column:
    """Compute the platform fee in whole currency units, rounding first because the cast would truncate."""
    return F.round(unrounded_platform_fee(spend)).try_cast("bigint")


def craftsman_net_revenue(spend: Column) -> Column:
    """Compute revenue net of the platform fee, rounded to the cent."""
    return F.round(spend * F.lit(1 - PLATFORM_FEE_RATE), 2).cast(TOTAL_TYPE)


def mean_price(spend: Column, priced_order_count: Column) -> Column:
    """Compute the average spend per priced order, rounded to the cent; null if no order has a price.

    `avg` first rounds to six decimal places, so double rounding can push a value just below half a cent
    up to the next cent. Dividing the sum by the count keeps fifteen places.
    """
    return F.round(F.try_divide(spend, priced_order_count), 2).cast("decimal(15,2)")
