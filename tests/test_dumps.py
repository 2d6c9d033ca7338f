"""Tests for reconciling change logs against source dumps and repairing them."""

from datetime import timedelta

import pytest

from rowtide.defaults import DUMP_LSN
from rowtide.plans.audits.dumps import (
    repair_logs_from_dumps,
    replica_range_checksums,
    snapshot_reconciliation,
)
from rowtide.plans.replication.replicas import current_orders
from rowtide.shop import ORDERS
from tests.support import (
    NOON,
    assert_same_rows,
    change,
    expected_rows,
    collect_sorted_tuples,
    write_shop,
)


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop", "empty_shop"])
def test_range_checksums_agree_with_row_level_comparison(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    actual_df = replica_range_checksums(spark, data_dir).drop(
        "dump_checksum", "replica_checksum"
    )
    assert_same_rows(actual_df, expected_rows(data_dir, "matching_id_ranges"))


def test_checksums_detect_subtle_differences(spark, tmp_path):
    # Synthetic customers, as id -> (dump row, change log row).
    row_pairs = {
        -1: ({"name": "Ann"}, {"name": "Ann"}),
        0: ({"name": "Ann"}, {"name": "Bo"}),
        1: ({"name": "Bo"}, {"name": "Ann"}),
        2: ({"name": "Ann"}, {"city": "Ann"}),
        4: ({"city": ""}, {}),
        6: ({"name": "a", "email": "bc"}, {"name": "ab", "email": "c"}),
        8: ({"created_at": NOON}, {"created_at": NOON + timedelta(microseconds=1)}),
    }
    data_dir = write_shop(
        tmp_path,
        customers_dump=[
            {"id": id, **dump_row} for id, (dump_row, _) in row_pairs.items()
        ],
        customers_raw=[
            change(id, 1, **log_row) for id, (_, log_row) in row_pairs.items()
        ]
        * 2,
    )
    actual = collect_sorted_tuples(
        replica_range_checksums(spark, data_dir, width=2), "range_no", "matches"
    )
    assert actual == [(-1, True), *((range_no, False) for range_no in range(5))]


def test_log_repair_is_idempotent_and_preserves_later_changes(spark, tmp_path, target):
    change_log = [change(id, 1, total_cents=1) for id in (1, 2, 3, 5)]
    change_log.append(change(5, DUMP_LSN + 1, total_cents=9))
    dump = [
        {"id": id, "total_cents": cents}
        for id, cents in {1: 1, 2: 7, 4: 7, 5: 7}.items()
    ]
    data_dir = write_shop(tmp_path / "data", orders_raw=change_log, orders_dump=dump)
    assert collect_sorted_tuples(snapshot_reconciliation(spark, data_dir)) == [
        (2, "different", ["total_cents"], 7, 1),
        (3, "missing_in_dump", [], None, 1),
        (4, "missing_in_log", [], 7, None),
        (5, "different", ["total_cents"], 7, 1),
    ]
    for _ in range(2):
        repairs_df = repair_logs_from_dumps(spark, data_dir, target, specs=[ORDERS])
        assert collect_sorted_tuples(repairs_df, "id", "_op", "effect") == [
            (2, "r", "update"),
            (3, "d", "delete"),
            (4, "r", "insert"),
            (5, "r", "none"),
        ]
    assert (
        spark.read.parquet(f"{target}/orders_raw.parquet").count()
        == len(change_log) + 4
    )
    repaired_orders = collect_sorted_tuples(
        current_orders(spark, target), "id", "total_cents"
    )
    assert repaired_orders == [(1, 1), (2, 7), (4, 7), (5, 9)]
