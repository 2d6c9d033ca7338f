"""Tests that sketch-based jobs stay within their error bounds of the exact result."""

import itertools
from collections import defaultdict
from datetime import timedelta

import pytest

from rowtide.plans.analytics.customers import approx_buying_customers
from rowtide.plans.monitoring.delivery import approx_latency_percentiles
from rowtide.plans.monitoring.profiles import raw_column_profile
from tests.support import expected_rows


@pytest.fixture(params=["large_shop", "awkward_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def is_close(estimate: int, values) -> bool:
    exact = len(set(values) - {None})
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (
        exact > 0 or estimate == 0
    )


def test_rolling_distinct_buyer_counts(spark, shop):
    buyers_by_day = defaultdict(list)
    for order in expected_rows(shop, "cleaned_orders"):
        if order["created_at"]:
            buyers_by_day[order["created_at"].date()].append(order["customer_id"])
    rows = approx_buying_customers(spark, shop).collect()
    assert {row.date: row.orders for row in rows} == {
        day: len(ids) for day, ids in buyers_by_day.items()
    }
    for row, window_days in itertools.product(rows, (1, 7, 30)):
        buyers = (
            id
            for day, ids in buyers_by_day.items()
            if 0 <= (row.date - day).days < window_days
            for id in ids
        )
        assert is_close(row[f"buyers_{window_days}d"], buyers)


def test_latency_percentiles(spark, shop):
    groups = defaultdict(list)
    for row in expected_rows(shop, "all_raw_rows"):
        if row["_event_ts"]:
            latency_ms = int(
                (row["_event_ts"] - row["_source_ts"]) / timedelta(milliseconds=1)
            )
            groups[row["raw_table"], row["_source_ts"].date()].append(latency_ms)
    rows = approx_latency_percentiles(spark, shop).collect()
    assert len(rows) == len(groups)
    for row, percentile in itertools.product(rows, (50, 95, 99)):
        values, estimate = groups[row.raw_table, row.day], row[f"p{percentile}_ms"]
        assert (row.row_count, row.max_ms) == (
            len(values),
            max(values),
        ) and estimate in values
        assert 100 * sum(value < estimate for value in values) <= (
            percentile + 0.5
        ) * len(values)
        assert 100 * sum(value <= estimate for value in values) >= (
            percentile - 0.5
        ) * len(values)


def test_column_profile(spark, shop):
    raw_rows = expected_rows(shop, "all_raw_rows")
    profile = raw_column_profile(spark, shop).collect()
    assert len(profile) == 42
    for row in profile:
        values = [
            change[row.column_name]
            for change in raw_rows
            if change["raw_table"] == row.raw_table
        ]
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert is_close(row.est_distinct, values)
