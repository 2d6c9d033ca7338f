"""Amounts that overflow 64 bits do not fail jobs, and rankings are exact to the cent."""

import pytest

from rowtide.plans.analytics.revenue import revenue_rollup
from rowtide.plans.audits.integrity import order_total_audit
from rowtide.plans.models.rankings import top_cities, top_customers, top_n_products
from rowtide.plans.replication.totals import DailyRevenue
from rowtide.shop import ORDERS
from rowtide.streaming.orders import stream_order_item_match
from tests.support import (
    change,
    make_df,
    make_message,
    collect_sorted_tuples,
    write_shop,
)

OVERFLOW_LINE_ITEM = {"quantity": 2**32, "price_cents": 2**32}


def test_overflowing_orphan_line_item_is_ignored(spark, tmp_path):
    orphan = change(2, 1, order_id=9, **OVERFLOW_LINE_ITEM)
    items = [change(1, 1, order_id=1, quantity=2, price_cents=3), orphan]
    data_dir = write_shop(
        tmp_path, orders_raw=[change(1, 1, total_cents=7)], order_items_raw=items
    )
    assert collect_sorted_tuples(order_total_audit(spark, data_dir)) == [
        (1, 7, 1, 6, 1)
    ]
    assert set(
        collect_sorted_tuples(revenue_rollup(spark, data_dir), "units", "revenue_cents")
    ) == {(2, 6)}


def test_overflowing_line_item_does_not_fail_stream(spark, tmp_path):
    items = [
        (1, {"quantity": 2, "price_cents": 3}),
        (2, OVERFLOW_LINE_ITEM),
        (9, OVERFLOW_LINE_ITEM),
    ]
    messages = [
        make_message("orders", n, {"id": n, "total_cents": 6, "__op": "c"})
        for n in (1, 2)
    ]
    for n, item in items:
        messages.append(
            make_message(
                "order_items", n, {"id": n, "order_id": n, "__op": "c", **item}
            )
        )
    matches = stream_order_item_match(
        spark, write_shop(tmp_path, change_messages=messages)
    )
    assert collect_sorted_tuples(matches, "id", "items_cents", "complete") == [
        (1, 6, True),
        (2, None, False),
    ]


def test_running_total_recovers_from_bigint_overflow(spark, target):
    revenue = DailyRevenue(spark, target, ["status"])
    for lsn, cents, expected_total in [(1, -(2**63), None), (2, 5, 10)]:
        changes = [change(order_id, lsn, total_cents=cents) for order_id in (1, 2)]
        revenue.apply(make_df(spark, changes, ORDERS.raw_schema))
        assert collect_sorted_tuples(revenue.read()) == [(None, 2, expected_total)]


@pytest.mark.parametrize(
    "job, key",
    [(top_customers, "id"), (top_n_products, "product_id"), (top_cities, "city")],
)
def test_ranking_is_exact_beyond_double_precision(spark, tmp_path, job, key):
    amounts = {1: 2**53, 2: 2**53 + 1}
    data_dir = write_shop(
        tmp_path,
        customers_raw=[change(n, 1, city=str(n)) for n in amounts],
        products_raw=[change(n, 1) for n in amounts],
        orders_raw=[
            change(n, 1, customer_id=n, status="delivered", total_cents=amounts[n])
            for n in amounts
        ],
        order_items_raw=[
            change(n, 1, product_id=n, quantity=1, price_cents=amounts[n])
            for n in amounts
        ],
    )
    assert [
        int(value)
        for _, value in collect_sorted_tuples(job(spark, data_dir), "position", key)
    ] == [2, 1]
