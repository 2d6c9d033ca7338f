"""Tests that compare job output with hand-computed results for a small synthetic shop dataset.

Ann moves from Oslo to Lima, Bo closes an account, and Cy signs up with Ann's email address. The
price of tea increases. Order 1 skips a status, order 2 is cancelled, order 3 reverts a status and
has its total corrected, and order 4 is missing both its insert event and its customer record.
"""

from datetime import date, datetime, timedelta

import pytest

from rowtide.catalog import jobs
from rowtide.functions.times import EPOCH
from tests.support import (
    change,
    make_message,
    run_cases_concurrently,
    collect_sorted_tuples,
    write_shop,
)

JAN6, JAN7, JAN8 = (datetime(2025, 1, day) for day in (6, 7, 8))
FEB3 = datetime(2025, 2, 3)
FEB4 = datetime(2025, 2, 4)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
MAY1 = datetime(2025, 5, 1)
MAY2 = datetime(2025, 5, 2)
HOUR = timedelta(hours=1)
MILLISECOND = timedelta(milliseconds=1)
DAY_MS = 86_400_000
MAY1_MS = (MAY1 - EPOCH) // MILLISECOND
ORDER_TOPIC = "shop.public.orders"
PRODUCT_TOPIC = "shop.public.products"


def at(ts: datetime, id: int, lsn: int, op: str, **columns) -> dict:
    return change(id, lsn, op, **{"_source_ts": ts, "_event_ts": ts, **columns})


def order(
    ts: datetime, id: int, lsn: int, op: str, status: str, cents: int, **columns
) -> dict:
    customer_id, created_at = {1: (1, JAN6), 2: (2, JAN6), 3: (1, FEB3), 4: (9, FEB3)}[
        id
    ]
    fields = {
        "customer_id": customer_id,
        "status": status,
        "total_cents": cents,
        "created_at": created_at,
    }
    return at(ts, id, lsn, op, **fields, **columns)


def make_payload(id: int, lsn: int, op: str, **fields) -> dict:
    return {
        "id": id,
        "__source_lsn": lsn,
        "__op": op,
        "__source_ts_ms": MAY1_MS - 500,
        **fields,
    }


def envelope(id: int, lsn: int, op: str) -> dict:
    return {
        "op": op,
        "before": {"id": id},
        "after": {"id": id},
        "source": {"txId": 7, "lsn": lsn},
    }


def commit(id: int, table: str, ts: datetime, kind: str, added_files: int) -> dict:
    summary = {"added_records": 10, "added_files": added_files, "added_bytes": 600}
    metadata = {
        "commit_id": id,
        "table_name": table,
        "committed_at": ts,
        "commit_kind": kind,
    }
    return metadata | {"summary": summary}


SHIPPED_PAYLOAD = make_payload(
    3, 30, "u", customer_id=1, status="shipped", total_cents=40, created_at="2025-02-03"
)
TABLES = {
    "customers_raw": [
        at(JAN6, 1, 1, "c", name="Ann", email="a@example.test", city="Oslo"),
        at(JAN7, 1, 11, "u", name="Ann", email="a@example.test", city="Oslo"),
        at(JAN8, 1, 14, "u", name="Ann", email="a@example.test", city="Lima"),
        at(JAN6, 2, 2, "c", name="Bo", email="b@example.test", city="Oslo"),
        at(JAN8, 2, 15, "d"),
        at(JAN8, 3, 16, "c", email=" A@example.test"),
    ],
    "products_raw": [
        at(JAN6, 1, 3, "c", sku="T", name="Tea", category="Drinks", price_cents=50),
        at(JAN8, 1, 17, "u", sku="T", name="Tea", category="Drinks", price_cents=60),
    ],
    "orders_raw": [
        *[order(JAN6, 1, 4, "c", "pending", 100)] * 2,
        order(JAN7, 1, 12, "u", "shipped", 100, _event_ts=FEB3),
        order(JAN8, 1, 18, "u", "delivered", 100),
        order(JAN6, 2, 6, "c", "pending", 300),
        at(JAN7, 2, 13, "d"),
        order(FEB3, 3, 20, "c", "processing", 45),
        order(FEB4, 3, 22, "u", "pending", 40),
        order(FEB4, 4, 23, "u", "pending", 5),
    ],
    "order_items_raw": [
        at(JAN6, 1, 5, "c", order_id=1, product_id=1, quantity=2, price_cents=50),
        at(FEB3, 2, 21, "c", order_id=3, product_id=1, quantity=1, price_cents=45),
    ],
    "change_messages": [
        make_message("orders", 0, make_payload(2, 13, "d"), msg_ts=MAY1),
        make_message("orders", 1, None, msg_ts=MAY1),
        make_message(
            "orders", 4, SHIPPED_PAYLOAD, msg_ts=MAY1 + 2 * HOUR, msg_key=b'{"id":3}'
        ),
        make_message("orders", 0, b"{", msg_ts=MAY2, msg_partition=1),
        make_message(
            "products", 0, make_payload(1, 10, "u", price_cents=55), msg_ts=MAY2
        ),
    ],
    "change_envelopes": [
        make_message("orders", 0, envelope(1, 40, "c"), msg_ts=MAY1),
        make_message("orders", 1, envelope(1, 40, "c"), msg_ts=MAY2),
        make_message(
            "order_items", 0, envelope(1, 41, "d"), msg_ts=MAY1 + 3 * MILLISECOND
        ),
    ],
    "events": [
        {"user_id": 1, "event_type": "view", "event_id": 9, "ts": JAN6, "value": 1.0},
        {"user_id": 1, "event_type": "view", "event_id": 2, "ts": JAN7, "value": 2.0},
        {"user_id": 1, "event_type": "view", "event_id": 3, "ts": JAN7, "value": 0.5},
        {
            "user_id": None,
            "event_type": "view",
            "event_id": 4,
            "ts": None,
            "value": 4.0,
        },
    ],
    "table_commits": [
        commit(1, "orders_raw", JAN6, "append", 1),
        commit(2, "orders_raw", JAN6, "append", 3),
        commit(3, "orders_raw", JAN7, "replace", 1),
        commit(4, "orders", JAN7, "append", 1),
    ],
}

WEEK_AND_ALL = {"ranges": ["7d", "all"], "as_of": FEB4}
ARGUMENTS = {
    "live_by_status": WEEK_AND_ALL,
    "live_status_mix": WEEK_AND_ALL,
    "live_revenue_by_day": WEEK_AND_ALL,
    "recent_orders_drill_down": {"as_of": FEB4, "day": JAN6.date()},
    "change_volume_anomalies": dict(
        start=JAN8, end=JAN8 + HOUR, baseline_days=2, tolerance=1.0
    ),
    "incremental_daily_revenue": {"refreshed_at": JAN7},
    "daily_order_backlog": {"first_day": JAN6.date(), "last_day": date(2025, 1, 9)},
    "sql_across_layers": {"time_limit": 600},
    "net_order_changes": {"from_lsn": 6, "to_lsn": 20},
    "orders_as_of": {"moments": [JAN7, FEB4]},
}
# Job name -> (columns to compare, expected rows). An empty string compares all columns.
EXPECTED = {
    "current_orders": ("id status", [(1, "delivered"), (3, "pending"), (4, "pending")]),
    "cleaned_orders": ("id total_usd", [(1, 1.0), (2, 3.0), (3, 0.4), (4, 0.05)]),
    "daily_revenue": (
        "",
        [(JAN6.date(), 2, 4.0, 2.0, 2, 1), (FEB3.date(), 2, 0.45, 0.225, 2, 0)],
    ),
    "order_funnel": ("", [("delivered", 1, 1.0, 4), ("pending", 3, 3.45, 1)]),
    "customer_ltv": ("id city total_orders lifetime_value_usd", [(1, "Lima", 1, 1.0)]),
    "revenue_by_city": ("", [("Lima", 2, 1.4), ("Oslo", 1, 3.0)]),
    "top_products": ("", [(1, "Tea", "Drinks", 3, 1.45)]),
    "customer_history": (
        "id version city from_lsn to_lsn valid_to is_current",
        [
            (1, 1, "Oslo", 1, 14, JAN8, False),
            (1, 2, "Lima", 14, None, None, True),
            (2, 1, "Oslo", 2, 15, JAN8, False),
            (3, 1, None, 16, None, None, True),
        ],
    ),
    "orders_as_of": (
        "as_of id status",
        [
            (JAN7, 1, "pending"),
            (JAN7, 2, "pending"),
            (FEB4, 1, "delivered"),
            (FEB4, 3, "processing"),
        ],
    ),
    "net_order_changes": (
        "id change_type old_status new_status",
        [
            (1, "update", "pending", "delivered"),
            (2, "delete", "pending", None),
            (3, "insert", None, "processing"),
        ],
    ),
    "order_field_changes": (
        "",
        [
            (1, 12, "status", "pending", "shipped", JAN7),
            (1, 18, "status", "shipped", "delivered", JAN8),
            (3, 22, "status", "processing", "pending", FEB4),
            (3, 22, "total_cents", "45", "40", FEB4),
        ],
    ),
    "orphan_orders": ("", [(4, 9, "pending", FEB3)]),
    "source_constraint_audit": (
        "",
        [
            ("customers", "not_null", "name", 3),
            ("orders", "foreign_key", "customer_id", 4),
        ],
    ),
    "order_total_audit": ("", [(3, 40, 1, 45, -5), (4, 5, 0, 0, 5)]),
    "item_price_audit": ("", [(2, 1, 21, 1, 45, 60, 15)]),
    "status_flow_audit": (
        "",
        [
            (1, 12, JAN7, "pending", "shipped", "skip"),
            (3, 22, FEB4, "processing", "pending", "backward"),
        ],
    ),
    "missing_change_audit": ("", [("orders_raw", 4, "insert", None, 23)]),
    "deleted_revenue_gap": (
        "",
        [(JAN6.date(), 2, 400, 1, 300, 0.75), (FEB3.date(), 2, 45, 0, 0, 0.0)],
    ),
    "revenue_by_city_at_order_time": (
        "",
        [(None, 1, 5), ("Lima", 1, 40), ("Oslo", 1, 100)],
    ),
    "revenue_rollup": (
        "",
        [
            (0, JANUARY, "Drinks", "Lima", 1, 2, 100),
            (0, FEBRUARY, "Drinks", "Lima", 1, 1, 45),
            (1, JANUARY, "Drinks", None, 1, 2, 100),
            (1, FEBRUARY, "Drinks", None, 1, 1, 45),
            (2, JANUARY, None, "Lima", 1, 2, 100),
            (2, FEBRUARY, None, "Lima", 1, 1, 45),
            (3, JANUARY, None, None, 1, 2, 100),
            (3, FEBRUARY, None, None, 1, 1, 45),
            (4, None, "Drinks", "Lima", 2, 3, 145),
            (5, None, "Drinks", None, 2, 3, 145),
            (6, None, None, "Lima", 2, 3, 145),
            (7, None, None, None, 2, 3, 145),
        ],
    ),
    "cohort_retention": (
        "",
        [
            (JANUARY, 0, 1, 1, 100, 1.0, 100.0),
            (JANUARY, 1, 1, 1, 40, 1.0, 140.0),
            (FEBRUARY, 0, 1, 1, 5, 1.0, 5.0),
        ],
    ),
    "order_stage_durations": (
        "week from_status to_status orders p90_ms",
        [
            (JAN6.date(), "pending", "delivered", 1, 2 * DAY_MS),
            (JAN6.date(), "shipped", "delivered", 1, DAY_MS),
        ],
    ),
    "linked_customer_accounts": ("", [(1, 1, 2), (2, 2, 1), (3, 1, 2)]),
    "order_documents": (
        "id customer_name city lines",
        [
            (1, "Ann", "Lima", [(1, 1, "Tea", 2, 50)]),
            (3, "Ann", "Lima", [(2, 1, "Tea", 1, 45)]),
            (4, None, None, []),
        ],
    ),
    "commit_activity": (
        "",
        [
            ("orders_raw", JAN6.date(), 2, 2, 2, 20, 4, 1200, 300.0),
            ("orders_raw", JAN7.date(), 1, 3, 0, 0, 0, 0, None),
        ],
    ),
    "offset_gap_audit": ("", [(ORDER_TOPIC, 0, 2, 3, 2, MAY1, MAY1 + 2 * HOUR)]),
    "key_partition_audit": (
        "",
        [
            (ORDER_TOPIC, 0, 3, 2, 2, 1),
            (ORDER_TOPIC, 1, 1, 1, 1, 1),
            (PRODUCT_TOPIC, 0, 1, 1, 1, 0),
        ],
    ),
    "message_outcomes": (
        "topic day messages tombstones bad_json",
        [
            (ORDER_TOPIC, MAY1.date(), 3, 1, 0),
            (ORDER_TOPIC, MAY2.date(), 1, 0, 1),
            (PRODUCT_TOPIC, MAY2.date(), 1, 0, 0),
        ],
    ),
    "unlanded_changes": (
        "",
        [(ORDER_TOPIC, 0, 1, 1, 4, MAY1 + 2 * HOUR), (PRODUCT_TOPIC, 0, 0, 1, 0, MAY2)],
    ),
    "source_transactions": (
        "",
        [(7, 2, 1, 0, 1, ["order_items", "orders"], 40, 41, 3)],
    ),
    "events_by_operation": (
        "filter_name table_name label",
        [
            ("ALL", "orders", "DELETE"),
            ("ALL", "orders", "UPDATE"),
            ("ALL", "products", "UPDATE"),
            ("DELETE", "orders", "DELETE"),
            ("UPDATE", "orders", "UPDATE"),
            ("UPDATE", "products", "UPDATE"),
        ],
    ),
    "event_counters_stream": (
        "",
        [
            (MAY1.date(), 2, 2, MAY1_MS + 7_200_000, 7_200_500),
            (MAY2.date(), 1, 3, MAY1_MS + DAY_MS, DAY_MS + 500),
        ],
    ),
    "stream_capture_silences": (
        "silent_from silent_ms status",
        [(MAY1, 7_200_000, "warn"), (MAY1 + 2 * HOUR, DAY_MS - 7_200_000, "error")],
    ),
    "stream_price_history": (
        "from_lsn to_lsn price_cents",
        [(3, 10, 50), (10, 17, 55), (17, None, 60)],
    ),
    "stream_daily_revenue": ("", [(FEB3.date(), "shipped", 1, 40)]),
    "cleaned_customers": (
        "id name city _source_lsn",
        [(1, "Ann", "Lima", 14), (2, "Bo", "Oslo", 2), (3, None, None, 16)],
    ),
    "export_query_csv": (
        "id name email",
        [
            (1, "Ann", "a@example.test"),
            (2, "Bo", "b@example.test"),
            (3, None, " A@example.test"),
        ],
    ),
    "model_test_report": (
        "failures test status",
        [
            *[(0, "not_null", "pass")] * 7,
            *[(0, "unique", "pass")] * 6,
            (1, "relationships", "fail"),
        ],
    ),
    "sql_across_layers": (
        "",
        [(JAN6.date(), 2, 4.0, 6, 2), (FEB3.date(), 2, 0.45, 3, 1)],
    ),
    "recent_daily_revenue": (
        "position date revenue_usd",
        [(1, FEB3.date(), 0.45), (2, JAN6.date(), 4.0)],
    ),
    "live_by_status": (
        "range_key status orders",
        [("7d", "pending", 2), ("all", "delivered", 1), ("all", "pending", 3)],
    ),
    "live_status_mix": (
        "range_key stage orders revenue",
        [("7d", 1, 2, 0.45), ("all", 1, 3, 3.45), ("all", 4, 1, 1.0)],
    ),
    "live_revenue_by_day": (
        "range_key orders revenue",
        [("7d", 2, 0.45), ("all", 2, 0.45), ("all", 2, 4.0)],
    ),
    "recent_orders_drill_down": (
        "filter_name position id",
        [
            ("both", 4, 2),
            *[("day", 3, 1), ("day", 4, 2)],
            *[("none", 1, 3), ("none", 2, 4), ("none", 3, 1), ("none", 4, 2)],
            *[("status", 1, 3), ("status", 2, 4), ("status", 4, 2)],
        ],
    ),
    "replay_and_lateness_report": (
        "",
        [
            ("customers_raw", JAN6.date(), 2, 0, 0, 0),
            ("customers_raw", JAN7.date(), 1, 0, 0, 0),
            ("customers_raw", JAN8.date(), 3, 0, 0, 0),
            ("order_items_raw", JAN6.date(), 1, 0, 0, 0),
            ("order_items_raw", FEB3.date(), 1, 0, 0, 0),
            ("orders_raw", JAN6.date(), 3, 1, 0, 0),
            ("orders_raw", JAN7.date(), 2, 0, 1, 1),
            ("orders_raw", JAN8.date(), 1, 0, 0, 0),
            ("orders_raw", FEB3.date(), 1, 0, 0, 0),
            ("orders_raw", FEB4.date(), 2, 0, 0, 0),
            ("products_raw", JAN6.date(), 1, 0, 0, 0),
            ("products_raw", JAN8.date(), 1, 0, 0, 0),
        ],
    ),
    "change_volume_anomalies": (
        "",
        [
            ("customers_raw", JAN8, 3, 1.5, 0.5, "burst"),
            ("order_items_raw", JAN8, 0, 0.5, 0.5, "normal"),
            ("orders_raw", JAN8, 1, 2.0, 1.0, "normal"),
            ("products_raw", JAN8, 1, 0.5, 0.5, "normal"),
        ],
    ),
    "incremental_daily_revenue": (
        "",
        [(JAN6.date(), 2, 400, 1, 100, True), (FEB3.date(), 0, 0, 2, 45, True)],
    ),
    "latest_state_any_log": ("user_id event_id value", [(None, 4, 4.0), (1, 3, 0.5)]),
    "daily_order_backlog": (
        "",
        [
            (JAN6.date(), "pending", 2, 400),
            (JAN7.date(), "shipped", 1, 100),
            (JAN8.date(), "delivered", 1, 100),
            (date(2025, 1, 9), "delivered", 1, 100),
        ],
    ),
    "approx_hot_keys": (
        "",
        [
            *[
                ("customers_raw", id, 6, row_count)
                for id, row_count in {1: 3, 2: 2, 3: 1}.items()
            ],
            *[("order_items_raw", id, 2, 1) for id in (1, 2)],
            *[
                ("orders_raw", id, 9, row_count)
                for id, row_count in {1: 4, 2: 2, 3: 2, 4: 1}.items()
            ],
            ("products_raw", 1, 2, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_shop(tmp_path_factory.mktemp("worked"), **TABLES)
    jobs_by_name = jobs()

    def make_case(name):
        job = jobs_by_name[name]
        columns = EXPECTED[name][0].split()
        return lambda: collect_sorted_tuples(
            job(spark, data_dir, **ARGUMENTS.get(name, {})), *columns
        )

    yield from run_cases_concurrently(request, make_case)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(results, name):
    assert results(name=name) == EXPECTED[name][1]


def test_product_sets_count_each_current_basket_once(spark, tmp_path):
    baskets = {1: [1, 2, 3], 2: [1, 1, 2], 3: [1], 4: [1, 2], 5: [3]}
    order_lines = [
        (order_id, product)
        for order_id, products in baskets.items()
        for product in products
    ]
    items = [
        change(n, n, "c", order_id=o, product_id=p)
        for n, (o, p) in enumerate(order_lines)
    ]
    orders = [*(change(id, id, "c") for id in baskets), change(4, 9, "d")]
    data_dir = write_shop(tmp_path, orders_raw=orders, order_items_raw=items)
    itemsets_df = jobs()["frequent_product_sets"](spark, data_dir, min_baskets=2)
    assert collect_sorted_tuples(itemsets_df) == [
        ([1, 2], 2, pytest.approx((2 / 4) / (3 / 4 * 2 / 4)))
    ]
