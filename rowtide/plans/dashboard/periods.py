"""Dashboard date ranges and their comparison periods."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.structs import named_struct
from rowtide.functions.times import EPOCH, as_utc, timestamp_literal

RANGE_KEYS = ("today", "7d", "30d", "all")
FALLBACK_RANGE = "30d"


class Period(NamedTuple):
    """An open-ended range from `start`, whose previous period is [previous_start, start)."""

    range_key: str
    start: datetime
    previous_start: datetime


def periods_at(as_of: datetime, ranges: Sequence[str] = RANGE_KEYS) -> list[Period]:
    """Return the bounds of one or more ranges at `as_of`. Unknown ranges fall back to 30 days."""
    as_of = as_utc(as_of)
    midnight = datetime.combine(as_of.date(), time.min)
    day = timedelta(days=1)
    bounds = {
        "today": (midnight, midnight - day),
        "7d": (as_of - 7 * day, as_of - 14 * day),
        "30d": (as_of - 30 * day, as_of - 60 * day),
        "all": (EPOCH, EPOCH),
    }
    requested_keys = [ranges] if isinstance(ranges, str) else ranges
    keys = dict.fromkeys(
        key if key in bounds else FALLBACK_RANGE for key in requested_keys
    )
    return [Period(key, *bounds[key]) for key in keys]


def tag_periods(orders: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Explode each order into one row per `range_key` whose current or previous period contains it.

    `is_current` is false for orders in the previous period.
    """
    created_at = F.col("created_at")
    tags = (
        named_struct(
            range_key=F.lit(period.range_key),
            is_current=F.when(
                created_at >= timestamp_literal(period.previous_start),
                created_at >= timestamp_literal(period.start),
            ),
        )
        for period in periods
    )
    return orders.select("*", F.inline(F.array(*tags))).filter(
        F.col("is_current").isNotNull()
    )


def tag_current_periods(orders: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Explode each order into one row per `range_key` whose current period contains it."""
    return tag_periods(orders, periods).filter("is_current").drop("is_current")


def crosses_period_boundary(
    old_periods: Sequence[Period], new_periods: Sequence[Period]
) -> Column:
    """Build a predicate for orders that enter or leave a period as the ranges advance."""
    created_at = F.col("created_at")
    crosses = F.lit(False)
    for old, new in zip(old_periods, new_periods):
        for low, high in (
            (old.start, new.start),
            (old.previous_start, new.previous_start),
        ):
            if low < high:
                crosses |= (created_at >= timestamp_literal(low)) & (
                    created_at < timestamp_literal(high)
                )
    return crosses
