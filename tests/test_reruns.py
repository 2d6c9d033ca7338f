"""Jobs that write output are idempotent and rewrite only the affected data."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from rowtide.catalog import jobs
from rowtide.operators.running import RunningAggregate
from rowtide.plans.landing.dead_letters import dead_letter_messages, redrive
from rowtide.plans.landing.lake import Lake
from rowtide.plans.maintenance.upkeep import (
    compact_raw_logs,
    erase_deleted_pii,
    erase_closed_accounts,
    expire_raw_history,
)
from rowtide.plans.replication.replicas import current_orders
from rowtide.plans.replication.totals import DailyRevenue
from rowtide.shop import CAPTURED_TABLES, CUSTOMERS, ORDERS, REFUNDS
from rowtide.sources.day_log import (
    DatePartitionedLog,
    open_dead_letter_log,
    open_raw_log,
)
from rowtide.specs import STRING
from rowtide.streaming.ingest import ingest_change_stream, messages_to_daily_revenue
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
    run_cases_concurrently,
    collect_sorted_tuples,
    write_shop,
)

IDEMPOTENT_JOBS = [
    "snapshot_initial_load",
    "dead_letter_messages",
    "redrive_dead_letters",
    "messages_to_daily_revenue",
    "rebuild_models",
    "incremental_cleaned_orders",
    "upsert_order_state",
    "resync_from_snapshot",
    "compact_raw_logs",
    "expire_raw_history",
    "erase_closed_accounts",
    "export_revenue_csv",
    "repair_logs_from_dumps",
    "stored_feed_subscribers",
]


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def second_run(request, spark, awkward_shop, tmp_path_factory):
    def make_case(job_name):
        job = jobs()[job_name]
        target = str(tmp_path_factory.mktemp(job_name))

        def run_twice():
            job(spark, awkward_shop, target)
            return collect_dicts(job(spark, awkward_shop, target))

        return run_twice

    yield from run_cases_concurrently(request, make_case)


def test_maintenance_preserves_current_state(spark, awkward_shop, tmp_path):
    compacted_dir = str(tmp_path / "compacted")
    expired_dir = str(tmp_path / "expired")
    compact_raw_logs(spark, awkward_shop, compacted_dir)
    assert (
        compact_raw_logs(spark, compacted_dir)
        .filter("rows_before <> rows_after")
        .isEmpty()
    )
    expire_raw_history(
        spark, compacted_dir, expired_dir, horizon=datetime(2025, 4, 23, 12)
    )
    assert_same_rows(
        current_orders(spark, expired_dir),
        expected_rows(awkward_shop, "current_orders"),
    )


def test_maintenance_preserves_columns_added_by_schema_evolution(spark, tmp_path):
    lake_dir, compacted_dir, expired_dir = (
        str(tmp_path / name) for name in ("lake", "compacted", "expired")
    )
    log = Lake(spark, lake_dir, CAPTURED_TABLES).logs[ORDERS]
    log.widen({"coupon": STRING})
    log.append(
        make_df(spark, [change(1, 1), change(1, 2, coupon="MAY")], log.schema), "first"
    )
    compact_raw_logs(spark, lake_dir, compacted_dir)
    retained_df = expire_raw_history(
        spark, compacted_dir, expired_dir, horizon=datetime(2026, 1, 1)
    )
    assert collect_sorted_tuples(retained_df, "_source_lsn", "coupon") == [(2, "MAY")]


def test_maintenance_rejects_input_directory_as_target(spark, empty_shop):
    for job in (compact_raw_logs, expire_raw_history):
        with pytest.raises(ValueError, match="must differ"):
            job(spark, empty_shop, f"file:{empty_shop}/")


def test_erasure_removes_pii_and_skips_unaffected_partitions(spark, target):
    # Synthetic customer data.
    earlier = datetime(2025, 1, 1)
    rows = [
        change(1, 1, email="gone@example.test"),
        change(1, 2, None, email="gone@example.test"),
        change(1, 3, "d", email="gone@example.test"),
        change(2, 1, "d"),
        change(2, 2, "c", email="back@example.test", _source_ts=earlier),
    ]
    log = open_raw_log(spark, target, CUSTOMERS)
    log.append(make_df(spark, rows, CUSTOMERS.raw_schema), "first")
    unaffected_files = list_data_files(f"{log.path}/{log.day_column}=2025-01-01")

    erase_deleted_pii(log, CUSTOMERS, ["email"])
    files = list_data_files(target)
    emails = {
        email
        for file in files
        for email in pq.ParquetFile(file).read()["email"].to_pylist()
    }
    assert emails == {None, "back@example.test"}
    assert unaffected_files and unaffected_files <= files
    erase_deleted_pii(log, CUSTOMERS, ["email"])
    assert list_data_files(target) == files


def test_erasure_processes_changes_added_since_last_run(spark, tmp_path, target):
    # Synthetic customer data.
    customer_to_erase = change(1, 1, "c", name="Ann", _source_ts=datetime(2025, 1, 1))
    active_customer = change(3, 1, "c", name="Cy", _source_ts=datetime(2025, 2, 1))
    data_dir = write_shop(
        tmp_path / "data", customers_raw=[customer_to_erase, active_customer]
    )
    erase_closed_accounts(spark, data_dir, target)
    unaffected_files = {
        path for path in list_data_files(target) if "2025-02-01" in str(path)
    }
    add_file(
        data_dir, "customers_raw", [change(1, 2, "d"), change(2, 3, "c", name="Bo")]
    )
    erased_df = erase_closed_accounts(spark, data_dir, target)
    assert collect_sorted_tuples(erased_df, "id", "name") == [
        (1, None),
        (1, None),
        (2, "Bo"),
        (3, "Cy"),
    ]
    assert unaffected_files and unaffected_files <= list_data_files(target)


def test_retention_processes_changes_added_since_last_run(spark, tmp_path, target):
    old_changes = [
        change(1, lsn, _source_ts=datetime(2025, 1, lsn)) for lsn in (1, 2, 3)
    ]
    data_dir = write_shop(tmp_path / "data", orders_raw=old_changes[:2])
    assert collect_sorted_tuples(
        expire_raw_history(spark, data_dir, target), "_source_lsn"
    ) == [(2,)]
    add_file(data_dir, "orders_raw", [old_changes[2], change(1, 4)])
    assert collect_sorted_tuples(
        expire_raw_history(spark, data_dir, target), "_source_lsn"
    ) == [(3,), (4,)]


def test_revenue_is_rebuilt_only_when_log_has_new_changes(spark, tmp_path, target):
    data_dir = write_shop(tmp_path / "data", orders_raw=[change(1, 1, total_cents=100)])
    messages_to_daily_revenue(spark, data_dir, target)
    files = list_data_files(target)
    messages_to_daily_revenue(spark, data_dir, target)
    assert list_data_files(target) == files
    add_file(data_dir, "orders_raw", [change(2, 2, total_cents=50)])
    assert collect_sorted_tuples(
        messages_to_daily_revenue(spark, data_dir, target), "revenue_usd"
    ) == [(1.5,)]
    assert open_raw_log(spark, target, ORDERS).read().count() == 2


def test_refund_is_redriven_once_after_both_validation_and_ingest(
    spark, tmp_path, target
):
    refunds = [make_message("refunds", offset, {"id": 1}) for offset in (1, 2)]
    data_dir = write_shop(tmp_path / "data", change_messages=refunds)
    dead_letter_messages(spark, data_dir, target)
    ingest_change_stream(spark, data_dir, target)
    assert collect_sorted_tuples(redrive(spark, target, REFUNDS), "msg_offset") == [
        (1,),
        (2,),
    ]
    assert open_dead_letter_log(spark, target).read().isEmpty()


def test_redrive_keeps_failed_messages_and_recovers_from_crash(
    spark, tmp_path, target, monkeypatch
):
    payloads = [{"id": 1, "reason": "late"}, None, {"id": "x"}, b"{"]
    messages = [
        make_message("refunds", offset, payload)
        for offset, payload in enumerate(payloads)
    ]
    data_dir = write_shop(
        tmp_path / "data", change_messages=[*messages, make_message("coupons", 9, {})]
    )
    dead_letter_messages(spark, data_dir, target)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedLog, "rewrite_days", stop)
        redrive(spark, target, REFUNDS)

    assert collect_sorted_tuples(
        redrive(spark, target, REFUNDS), "msg_offset", "reason"
    ) == [(0, "late")]
    assert collect_sorted_tuples(
        open_dead_letter_log(spark, target).read(), "msg_offset", "reason"
    ) == [
        (2, "bad_field"),
        (3, "bad_json"),
        (9, "unmapped_topic"),
    ]


def test_daily_revenue_applies_corrections_after_crash(spark, target, monkeypatch):
    def make_batch(*rows):
        return make_df(spark, rows, ORDERS.raw_schema)

    revenue = DailyRevenue(spark, target, ["date"])
    next_day = datetime(2025, 5, 1)
    revenue.apply(make_batch(change(1, 1, total_cents=100, created_at=NOON)))
    correction_df = make_batch(change(1, 2, total_cents=70, created_at=next_day))
    with monkeypatch.context() as patch:
        patch.setattr(RunningAggregate, "follow", lambda *_: None)
        revenue.apply(correction_df)
    assert collect_sorted_tuples(revenue.read()) == [(NOON.date(), 1, 100)]

    revenue.apply(make_batch(change(2, 3, total_cents=5)))
    revenue.apply(correction_df)
    assert collect_sorted_tuples(revenue.read()) == [
        (None, 1, 5),
        (next_day.date(), 1, 70),
    ]
