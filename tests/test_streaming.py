"""Tests for how the streaming jobs process incoming messages."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest

from rowtide.functions.times import EPOCH
from rowtide.plans.dashboard.live import live_kpis
from rowtide.plans.landing.capture import unwrap_change_envelopes
from rowtide.plans.landing.lake import Lake
from rowtide.plans.models import definitions
from rowtide.plans.monitoring.health import commit_activity, ingest_health_stats
from rowtide.plans.replication.replicas import current_orders
from rowtide.shop import CUSTOMERS, ORDERS
from rowtide.sources.broker import StreamOptions, from_kafka_records, kafka_settings
from rowtide.sources.dataset import MESSAGES
from rowtide.sources.day_log import open_dead_letter_log
from rowtide.streaming.ingest import (
    ingest_change_stream,
    ingest_commit_record,
    ingest_with_schema_evolution,
)
from rowtide.streaming.kpis import LiveKpis, live_kpis_refresh
from rowtide.streaming.monitor import event_feed_stream
from rowtide.streaming.orders import stream_stalled_orders
from rowtide.streaming.publishing import (
    changes_to_published_models,
    read_published_metrics,
)
from rowtide.streaming.replicas import stream_drop_replays
from tests.support import (
    NOON,
    add_file,
    assert_same_rows,
    change,
    list_data_files,
    expected_rows,
    make_df,
    make_message,
    collect_dicts,
    fail_on_nth_call,
    collect_sorted_tuples,
    write_shop,
)


def order(offset, id, op, status, hours):
    source_ts_ms = (NOON + timedelta(hours=hours) - EPOCH) // timedelta(milliseconds=1)
    payload = {"id": id, "status": status, "__op": op, "__source_ts_ms": source_ts_ms}
    return make_message("orders", offset, payload | {"__source_lsn": offset})


def envelope(after_image):
    return {"op": "u", "after": after_image, "source": {"lsn": 9}}


def test_every_message_is_ingested_dead_lettered_or_skipped(
    spark, awkward_shop, target
):
    ingested_count = ingest_change_stream(spark, awkward_shop, target).count()
    dead_letters_df = open_dead_letter_log(spark, target).read()
    expected = expected_rows(awkward_shop, "dead_letter_messages")
    assert_same_rows(dead_letters_df.select(*expected[0]), expected)
    outcomes = expected_rows(awkward_shop, "message_outcomes")
    assert ingested_count + len(expected) == sum(
        row["messages"] - row["tombstones"] for row in outcomes
    )


def test_each_stage_reads_upstream_output(spark, tmp_path):
    envelopes = [
        {"op": "c", "after": {"id": 1, "status": "pending"}, "source": {"lsn": 1}},
        {"op": "c", "after": {"id": 2, "status": "pending"}, "source": {"lsn": 2}},
        {"op": "d", "before": {"id": 1}, "source": {"lsn": 3}},
        None,
    ]
    records = [
        make_message("orders", offset, value) for offset, value in enumerate(envelopes)
    ]
    data_dir = write_shop(tmp_path / "data", change_envelopes=records)
    unwrap_change_envelopes(spark, data_dir, str(tmp_path))
    ingest_change_stream(spark, f"{tmp_path}/unwrapped", f"{tmp_path}/lake")
    assert collect_sorted_tuples(
        current_orders(spark, f"{tmp_path}/lake"), "id", "status"
    ) == [(2, "pending")]


def test_unwrap_overwrites_only_its_own_output(spark, tmp_path, target):
    envelope = make_message("orders", 0, {"op": "c", "after": {"id": 1}})
    data_dir = write_shop(tmp_path / "data", change_envelopes=[envelope])
    for _ in range(2):
        unwrap_change_envelopes(spark, data_dir, target)
    assert spark.read.parquet(f"{target}/unwrapped/{MESSAGES}.parquet").count() == 1

    add_file(tmp_path / "other/unwrapped", MESSAGES, [make_message("orders", 7, None)])
    with pytest.raises(FileExistsError):
        unwrap_change_envelopes(spark, data_dir, str(tmp_path / "other"))
    existing_df = spark.read.parquet(f"{tmp_path}/other/unwrapped/{MESSAGES}.parquet")
    assert collect_sorted_tuples(existing_df, "msg_offset") == [(7,)]


def test_continuous_ingest_picks_up_new_messages(spark, tmp_path, target):
    data_dir = write_shop(
        tmp_path / "data", change_messages=[order(1, 1, "c", "pending", 0)]
    )
    session = spark.newSession()

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while (
            len(list((tmp_path / "target/_checkpoints/ingest/commits").glob("[0-9]*")))
            < count
        ):
            assert time.monotonic() < deadline and not ingest_future.done()
            time.sleep(0.2)

    options = StreamOptions(continuous=True, flush_seconds=1)
    with ThreadPoolExecutor() as pool:
        ingest_future = pool.submit(
            ingest_change_stream, session, data_dir, target, options
        )
        try:
            wait_for_batches(1)
            add_file(data_dir, MESSAGES, [order(2, 2, "c", "pending", 0)])
            wait_for_batches(2)
        finally:
            for query in session.streams.active:
                query.stop()
    assert collect_sorted_tuples(ingest_future.result(), "id") == [(1,), (2,)]


def test_feed_can_start_from_latest_offset(spark, tmp_path, target):
    data_dir = write_shop(
        tmp_path / "data", change_messages=[make_message("orders", 5, {})]
    )
    assert event_feed_stream(spark, data_dir, target, from_newest=True).isEmpty()
    add_file(
        data_dir,
        MESSAGES,
        [make_message("orders", 6, {}), make_message("refunds", 0, {})],
    )
    feed_df = event_feed_stream(spark, data_dir, target, from_newest=True)
    assert collect_sorted_tuples(feed_df, "table_name", "msg_offset") == [
        ("orders", 6),
        ("refunds", 0),
    ]


def test_alert_fires_on_timeout_and_is_retracted_by_late_change(
    spark, tmp_path, target
):
    data_dir = write_shop(
        tmp_path / "data", change_messages=[order(1, 1, "c", "pending", 0)]
    )

    def get_alerts_after(*messages):
        add_file(data_dir, MESSAGES, messages)
        return collect_sorted_tuples(
            stream_stalled_orders(spark, data_dir, target), "id", "moved_at"
        )

    assert get_alerts_after(order(2, 2, "u", "pending", 24)) == []
    assert get_alerts_after(order(3, 2, "u", "pending", 25)) == [(1, None)]
    assert get_alerts_after(order(4, 1, "u", "shipped", 30)) == [
        (1, NOON + timedelta(hours=30))
    ]
    assert get_alerts_after(order(5, 1, "u", "processing", 24)) == []


def test_persisted_kpis_advance_with_as_of_time(spark, small_shop, tmp_path, target):
    logs = {
        name: collect_dicts(spark.read.parquet(f"{small_shop}/{name}.parquet"))
        for name in ("orders_raw", "customers_raw")
    }
    data_dir = write_shop(tmp_path / "data", **logs)
    for as_of in (datetime(2025, 4, 20, 23), datetime(2025, 4, 29, 1, 30)):
        refreshed_df = live_kpis_refresh(spark, data_dir, target, as_of=as_of)
        assert_same_rows(refreshed_df, live_kpis(spark, data_dir, as_of=as_of))
    with pytest.raises(ValueError, match="cannot go back"):
        live_kpis_refresh(spark, data_dir, target, as_of=datetime(2025, 1, 1))


def test_delayed_kpi_batch_retry_does_not_skip_elapsed_time(spark, target):
    orders_df = make_df(spark, [change(1, 1, created_at=NOON)], ORDERS.raw_schema)
    customers_df = make_df(spark, [], CUSTOMERS.raw_schema)
    LiveKpis(spark, target, NOON).apply(orders_df, customers_df, "first")

    restarted = LiveKpis(spark, target, NOON + timedelta(days=1))
    restarted.apply(orders_df, customers_df, "first")
    restarted.apply(orders_df.limit(0), customers_df, "second")
    today_df = restarted.published.read().filter("range_key = 'today'")
    assert collect_sorted_tuples(today_df, "total_orders", "prev_orders") == [(0, 1)]


def test_schema_evolution_adds_columns_and_rescues_incompatible_fields(
    spark, tmp_path, target
):
    first_batch = [
        {"id": 1},
        {"id": 2, "points": 5, "kg": 1, "gift": True, "note": 'a "b"', "later": None},
        {"id": 3, "kg": 1.5, "note": {"x": [1.0]}, "STATUS": "x", "two words": 1},
    ]
    second_batch = [{"id": 4, "points": "many", "gift": 1, "later": "now", "kg": 2}]
    data_dir = write_shop(
        tmp_path / "data",
        change_messages=[make_message("orders", v["id"], v) for v in first_batch],
    )
    assert "later" not in ingest_with_schema_evolution(spark, data_dir, target).columns
    add_file(
        data_dir,
        MESSAGES,
        [
            make_message("orders", 4, second_batch[0]),
            make_message("products", 1, {"kg": "x"}),
        ],
    )

    orders_df = ingest_with_schema_evolution(spark, data_dir, target).filter(
        "raw_table = 'orders_raw'"
    )
    assert collect_sorted_tuples(
        orders_df, "id", "points", "orders__kg", "gift", "note", "later", "_rescued"
    ) == [
        (1, None, None, None, None, None, None),
        (2, 5, 1.0, True, 'a "b"', None, None),
        (3, None, 1.5, None, '{"x": [1.0]}', None, '{"STATUS": "x","two words": 1}'),
        (4, None, 2.0, None, None, "now", '{"points": "many","gift": 1}'),
    ]


def test_schema_evolution_adds_hundreds_of_columns_unless_over_limit(
    spark, tmp_path, target
):
    fields = {f"column_{n}_{'x' * (n % 100)}": n for n in range(300)}
    data_dir = write_shop(
        tmp_path / "data", change_messages=[make_message("orders", 1, fields)]
    )
    with pytest.raises(Exception, match="over 200 columns"):
        ingest_with_schema_evolution(spark, data_dir, target, max_columns=200)
    (row,) = collect_dicts(ingest_with_schema_evolution(spark, data_dir, target))
    assert fields.items() <= row.items() and row["_rescued"] is None


def test_commit_record_matches_lake_after_failure(
    spark, awkward_shop, target, monkeypatch
):
    fail_on_nth_call(monkeypatch, Lake, "_record", 2)
    with pytest.raises(Exception, match="stopped for the test"):
        ingest_commit_record(spark, awkward_shop, target)
    commits = collect_dicts(ingest_commit_record(spark, awkward_shop, target))
    assert_same_rows(ingest_commit_record(spark, awkward_shop, target), commits)

    expected = expected_rows(awkward_shop, "commits_per_batch")
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in commits], expected
    )
    assert len({row["commit_id"] for row in commits}) == len(commits)
    files = [path for path in list_data_files(target) if "_raw.parquet/" in str(path)]
    assert sum(row["added_files"] for row in commits) == len(files)
    assert sum(row["added_bytes"] for row in commits) == sum(
        path.stat().st_size for path in files
    )

    assert sum(row.commits for row in commit_activity(spark, target).collect()) == len(
        commits
    )
    health = ingest_health_stats(spark, target, broker_dir=awkward_shop).first()
    assert health.snapshot_count == len(commits) and health.events_total > 0


def test_model_builds_publish_ingested_data_after_failure(
    spark, tmp_path, target, monkeypatch
):
    order_fields = {"customer_id": 7, "status": "delivered", "created_at": NOON}
    payload = order_fields | {"created_at": NOON.isoformat(), "__op": "c"}
    tables = {
        "orders_raw": [change(1, 1, total_cents=100, **order_fields)],
        "customers_raw": [change(7, 1, city="Oslo")],
        "products_raw": [change(3, 1)],
        "change_messages": [
            make_message(
                "orders", 1, {"id": 1, "total_cents": 100, "__source_lsn": 1, **payload}
            ),
            make_message(
                "orders", 2, {"id": 2, "total_cents": 250, "__source_lsn": 2, **payload}
            ),
            make_message("orders", 3, {"id": "x"}),
        ],
        "change_envelopes": [
            make_message("customers", 1, envelope({"id": 7, "city": "Lima"})),
            make_message(
                "order_items",
                2,
                envelope({"product_id": 3, "quantity": 2, "price_cents": 5}),
            ),
            make_message("orders", 3, b"[]"),
        ],
    }
    data_dir = write_shop(tmp_path / "data", **tables)
    fail_on_nth_call(monkeypatch, definitions, "order_funnel", 2)
    with pytest.raises(InterruptedError):
        changes_to_published_models(spark, data_dir, target)
    assert read_published_metrics(spark, target).count() == 4

    def make_build_rows(
        build_number: int, city: str, order_count: int, usd: float
    ) -> list[tuple]:
        keys = ("7", "2025-04-30", "delivered", city)
        models = ("customer_ltv", "daily_revenue", "order_funnel", "revenue_by_city")
        return [
            (build_number, model, key, order_count, usd)
            for model, key in zip(models, keys)
        ]

    assert collect_sorted_tuples(
        changes_to_published_models(spark, data_dir, target)
    ) == [
        *make_build_rows(1, "Oslo", 1, 1.0),
        *make_build_rows(2, "Oslo", 2, 3.5),
        *make_build_rows(3, "Lima", 2, 3.5),
        (3, "top_products", "3", 2, 0.1),
    ]
    for name, row_count in {
        "orders_raw": 3,
        "dead_letters": 1,
        "invalid_envelopes": 1,
    }.items():
        assert spark.read.parquet(f"{target}/{name}.parquet").count() == row_count


def test_deduplication_state_stores_each_change_once(spark, tmp_path, target):
    update = {"__op": "u", "__source_lsn": 1}
    replayed_messages = [
        make_message("orders", n, {"id": n % 3, **update}) for n in range(900)
    ]
    data_dir = write_shop(tmp_path / "data", change_messages=replayed_messages)
    assert collect_sorted_tuples(
        stream_drop_replays(spark, data_dir, target), "id"
    ) == [(0,), (1,), (2,)]
    assert (
        len(list((tmp_path / "target/_checkpoints/unique_changes/state").iterdir()))
        == 1
    )


def test_schema_evolution_preserves_declared_columns(spark, awkward_shop):
    expected = expected_rows(awkward_shop, "ingest_change_stream")
    ingested_df = ingest_with_schema_evolution(spark, awkward_shop)
    assert_same_rows(ingested_df.select(*expected[0]), expected)
    assert {"parcel", "vip"} <= set(ingested_df.columns)


def test_kafka_records_are_converted_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    record = {
        "key": b'{"id":1}',
        "value": None,
        "topic": "shop.public.orders",
        "partition": 0,
    }
    kafka_df = make_df(
        spark,
        [record | {"offset": 7, "timestamp": NOON.replace(tzinfo=timezone.utc)}],
        schema,
    )
    assert_same_rows(from_kafka_records(kafka_df), [make_message("orders", 7, None)])
    settings = kafka_settings(
        StreamOptions(kafka_servers="broker.test:9092"), from_newest=False
    )
    assert settings["subscribePattern"] == r"shop\.public\..*"
    assert settings["startingOffsets"] == "earliest"
