"""Monetary arithmetic: aggregate in integer cents and convert to dollars as the last step.

Floating-point sums depend on evaluation order, so they would be nondeterministic across runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents_to_dollars(cents: Column) -> Column:
    return cents.cast("double") / 100


def dollars_to_cents(usd: Column) -> Column:
    """Convert dollars to cents. Exactly inverts `cents_to_dollars` up to ten trillion dollars."""
    return F.rint(usd * 100).cast("bigint")


def widen_to_decimal(number: Column) -> Column:
    """Cast a bigint to decimal so that an extreme value cannot overflow a sum or product."""
    return number.cast("decimal(19,0)")


def try_narrow_to_bigint(amount: Column) -> Column:
    """Cast a decimal back to bigint, returning null on overflow instead of failing the job."""
    return amount.try_cast("bigint")


def line_cents(
    quantity_col: str = "quantity", unit_cents_col: str = "price_cents"
) -> Column:
    """Return the order line total in cents, as a decimal."""
    return widen_to_decimal(F.col(quantity_col)) * widen_to_decimal(
        F.col(unit_cents_col)
    )


def mean_dollars(total_cents: Column, count: Column) -> Column:
    """Return the mean amount in dollars, or null if `count` is zero."""
    return F.try_divide(total_cents.cast("double"), count) / 100


def sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0))
