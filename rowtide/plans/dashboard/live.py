"""Dashboard jobs. They read the raw logs, so they see the latest data without a model build."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.defaults import LANDED_AS_OF
from rowtide.operators.frames import explode_matching_labels
from rowtide.operators.versions import (
    IGNORE_DELETES,
    resolve_latest_state,
    filter_row_images,
)
from rowtide.plans.dashboard import figures
from rowtide.plans.dashboard.periods import FALLBACK_RANGE, RANGE_KEYS, periods_at
from rowtide.shop import CUSTOMERS, ORDER_FACT_COLUMNS, ORDERS, PENDING
from rowtide.sources.dataset import read_raw


def _orders(spark: SparkSession, data_dir: str, deletes: str) -> DataFrame:
    # Date filters are applied after this step: filtering the log first would expose stale versions.
    return resolve_latest_state(
        read_raw(spark, data_dir, ORDERS), ORDERS, deletes, ORDER_FACT_COLUMNS
    )


def _read_customers(spark: SparkSession, data_dir: str, deletes: str) -> DataFrame:
    log = read_raw(spark, data_dir, CUSTOMERS)
    if deletes == IGNORE_DELETES:
        return filter_row_images(log).select("id").distinct()
    return resolve_latest_state(log, CUSTOMERS, deletes, columns=[])


def live_dashboard(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[str] = RANGE_KEYS,
    as_of: datetime = LANDED_AS_OF,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Return each range's KPIs, deltas, status breakdown, daily revenue and recent orders."""
    orders = _orders(spark, data_dir, deletes)
    customers = _read_customers(spark, data_dir, deletes)
    return figures.build_dashboard(orders, customers, periods_at(as_of, ranges))


def live_kpis(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[str] = RANGE_KEYS,
    as_of: datetime = LANDED_AS_OF,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Return revenue, order, delivery and customer KPIs per range, with previous-period values."""
    totals = figures.compute_period_totals(
        _orders(spark, data_dir, deletes), periods_at(as_of, ranges)
    )
    return figures.compute_kpis(
        figures.with_customer_count(totals, _read_customers(spark, data_dir, deletes))
    )


def kpi_deltas(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[str] = RANGE_KEYS,
    as_of: datetime = LANDED_AS_OF,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Return period-over-period percent changes and the delivered share of booked revenue."""
    return figures.compute_deltas(
        _orders(spark, data_dir, deletes), periods_at(as_of, ranges)
    )


def live_by_status(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[str] = RANGE_KEYS,
    as_of: datetime = LANDED_AS_OF,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Return order count and revenue by range and status, including unknown and null statuses."""
    return figures.compute_breakdown(
        _orders(spark, data_dir, deletes), periods_at(as_of, ranges), "status"
    )


def live_status_mix(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[str] = RANGE_KEYS,
    as_of: datetime = LANDED_AS_OF,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Return each range's order count and revenue for the four statuses in `STATUS_FLOW`."""
    return figures.compute_status_mix(
        live_by_status(spark, data_dir, ranges, as_of, deletes)
    )


def live_revenue_by_day(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[str] = RANGE_KEYS,
    as_of: datetime = LANDED_AS_OF,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Return the daily revenue series for each range. A range's first day may be partial."""
    return figures.compute_breakdown(
        _orders(spark, data_dir, deletes), periods_at(as_of, ranges), "date"
    )


def conversion_funnel(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[str] = RANGE_KEYS,
    as_of: datetime = LANDED_AS_OF,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Count each range's orders that reached each stage, with conversion and drop-off rates."""
    by_status = live_by_status(spark, data_dir, ranges, as_of, deletes)
    return figures.compute_funnel(by_status, periods_at(as_of, ranges))


def recent_orders_drill_down(
    spark: SparkSession,
    data_dir: str,
    range_key: str = FALLBACK_RANGE,
    as_of: datetime = LANDED_AS_OF,
    status: str = PENDING,
    day: date | None = None,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Return recent orders unfiltered and filtered by status, by day and by both.

    `day` defaults to the `as_of` date. Filters are applied after ranking and limiting, so they
    never change positions or pull in older orders.
    """
    day = day or as_of.date()
    filters = {
        "none": figures.build_drill_down_filter(),
        "status": figures.build_drill_down_filter(status=status),
        "day": figures.build_drill_down_filter(day=day),
        "both": figures.build_drill_down_filter(status, day),
    }
    recent_df = figures.recent_orders(
        _orders(spark, data_dir, deletes), periods_at(as_of, range_key)
    )
    return explode_matching_labels(recent_df.drop("range_key"), "filter_name", filters)
