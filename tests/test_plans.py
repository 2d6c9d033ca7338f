"""Check that physical plans scale to large tables: few scans and shuffles, and filter pushdown."""

import re

import pytest

from rowtide.defaults import MONTH_STARTS
from rowtide.operators import decode, feed
from rowtide.operators.versions import filter_by_arrival_time
from rowtide.plans.dashboard.live import live_dashboard
from rowtide.plans.models.rankings import top_customers
from rowtide.plans.replication.history import order_field_changes
from rowtide.plans.replication.replicas import (
    current_orders,
    net_order_changes,
    orders_as_of,
)
from rowtide.shop import ORDERS
from rowtide.sources.dataset import read_messages, read_raw


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    lines, skipped_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skipped_depth is None or depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            lines.append(line)
    return "\n".join(lines)


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.mark.parametrize("job", [current_orders, orders_as_of, net_order_changes])
def test_state_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    session, small_shop, job
):
    plan = get_executed_plan(job(session, small_shop))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, 1)
    assert "partial_max" in plan.split("Exchange ")[1]


def test_history_without_hot_keys_uses_one_shuffle(session, small_shop):
    assert (
        get_executed_plan(order_field_changes(session, small_shop)).count("Exchange ")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(session, small_shop):
    scan = get_executed_plan(net_order_changes(session, small_shop)).split("FileScan")[
        1
    ]
    assert "LessThanOrEqual(_source_lsn,900000000000000)" in scan
    assert not re.search("updated_at|_source_ts|_deleted", scan.split("ReadSchema")[1])


def test_arrival_time_filters_are_pushed_down(session, small_shop):
    batch_df = filter_by_arrival_time(
        read_raw(session, small_shop, ORDERS), *MONTH_STARTS[:2]
    )
    pushed_filters = get_executed_plan(batch_df).split("PushedFilters")[1]
    assert (
        "GreaterThanOrEqual(_event_ts" in pushed_filters
        and "LessThan(_source_ts" in pushed_filters
    )


def test_dashboard_scans_order_log_once(session, small_shop):
    assert (
        get_executed_plan(live_dashboard(session, small_shop)).count(
            "orders_raw.parquet"
        )
        == 1
    )


def test_ranking_avoids_global_sort(session, small_shop):
    plan = get_executed_plan(top_customers(session, small_shop))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_payloads_are_parsed_in_jvm_and_not_reparsed_for_filters(session, small_shop):
    messages = read_messages(session, small_shop)
    for result in (
        decode.decode_changes(messages, ORDERS).filter("id > 0"),
        feed.parse_feed_events(messages),
    ):
        plan = get_executed_plan(result)
        assert "Python" not in plan
        # One typed parse, plus one fallback for payloads that fail it.
        assert plan.count("from_json(") == 2
