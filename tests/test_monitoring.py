"""Edge cases for the monitoring event feeds and health metrics."""

from datetime import timedelta

import pytest

from rowtide.plans.monitoring.events import recent_events
from rowtide.plans.monitoring.health import source_freshness
from rowtide.sources.dataset import MESSAGES
from rowtide.sources.event_store import EventStore
from rowtide.streaming.subscribers import events_since_cursor
from tests.support import (
    MESSAGE_SCHEMA,
    NOON,
    add_file,
    assert_same_rows,
    change,
    make_df,
    make_message,
    collect_sorted_tuples,
    write_shop,
)


def test_recent_events_skips_long_run_of_tombstones(spark, tmp_path):
    messages = [
        make_message(
            "orders",
            n,
            {"id": n} if n < 3 else None,
            msg_ts=NOON + timedelta(seconds=n),
        )
        for n in range(100)
    ]
    events = recent_events(
        spark, write_shop(tmp_path, change_messages=messages), count=2
    )
    assert collect_sorted_tuples(events, "position", "data") == [
        (1, '{"id": 2}'),
        (2, '{"id": 1}'),
    ]


def test_cursor_resumes_without_gap_or_overlap(spark, awkward_shop):
    new_events = events_since_cursor(spark, awkward_shop)
    seq_nums = [seq for (seq,) in collect_sorted_tuples(new_events, "seq")]
    assert_same_rows(
        events_since_cursor(spark, awkward_shop, cursor=seq_nums[0] - 1), new_events
    )
    assert events_since_cursor(spark, awkward_shop, cursor=seq_nums[-1]).isEmpty()


def test_second_poll_reads_only_new_messages(spark, tmp_path, target):
    data_dir = write_shop(
        tmp_path / "data", change_messages=[make_message("orders", 5, {})]
    )
    assert collect_sorted_tuples(
        events_since_cursor(spark, data_dir, target, cursor=0), "seq"
    ) == [(1,)]
    add_file(
        data_dir,
        MESSAGES,
        [make_message("orders", 3, {}), make_message("orders", 4, None)],
    )
    # Corrupt the already processed file to verify that it is not read again.
    (tmp_path / "data/change_messages.parquet/part-000.parquet").write_bytes(b"damaged")
    new_events = events_since_cursor(spark, data_dir, target, cursor=1)
    assert collect_sorted_tuples(new_events, "seq", "msg_offset") == [(2, 3)]


def test_subscribers_get_events_exactly_once_and_read_only_new_batches(spark, target):
    def reopen_store() -> EventStore:
        return EventStore(spark, target, MESSAGE_SCHEMA)

    def append_batch(commit_id: str, *offsets: int) -> None:
        events = make_df(
            spark, (make_message("orders", n, {}) for n in offsets), MESSAGE_SCHEMA
        )
        reopen_store().append(events, commit_id)

    reopen_store().join("a/b")
    for commit_id, offsets in [("first", (8, 7)), ("first", (8, 7)), ("empty", ())]:
        append_batch(commit_id, *offsets)
    for subscriber in ("a/b", "c"):
        reopen_store().join(subscriber)
    append_batch("second", 1)

    latest_df = reopen_store().poll("c", request="monday")
    assert (
        collect_sorted_tuples(latest_df, "seq", "msg_offset") == [(3, 1)]
        and len(latest_df.inputFiles()) == 1
    )
    assert collect_sorted_tuples(reopen_store().poll("a/b"), "seq", "msg_offset") == [
        (1, 7),
        (2, 8),
        (3, 1),
    ]
    assert reopen_store().poll("a/b").isEmpty() and reopen_store().poll("c").isEmpty()
    append_batch("third", 2)
    assert_same_rows(reopen_store().poll("c", request="monday"), latest_df)
    assert collect_sorted_tuples(reopen_store().poll("c"), "seq") == [(4,)]
    with pytest.raises(KeyError):
        reopen_store().poll("stranger")


def test_freshness_thresholds_are_exclusive_at_millisecond_precision(spark, tmp_path):
    ages = {
        "orders_raw": timedelta(hours=1, microseconds=999),
        "products_raw": timedelta(hours=6),
        "customers_raw": timedelta(hours=6, milliseconds=1),
    }
    logs = {name: [change(1, 1, _source_ts=NOON - age)] for name, age in ages.items()}
    freshness = source_freshness(spark, write_shop(tmp_path, **logs), as_of=NOON)
    assert collect_sorted_tuples(freshness, "raw_table", "status") == [
        ("customers_raw", "error"),
        ("order_items_raw", "error"),
        ("orders_raw", "pass"),
        ("products_raw", "warn"),
    ]
