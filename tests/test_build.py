"""Tests for model builds, data quality checks and serving."""

import pytest

from rowtide.operators.checks import NotNull, Relationship, Unique, quality_report
from rowtide.plans.models import definitions
from rowtide.plans.models.build import build_and_test_models
from rowtide.plans.models.history import BuildHistory, BuildInProgress
from rowtide.plans.models.rankings import top_cities
from rowtide.sources.saved_table import SavedTable
from tests.support import (
    NOON,
    change,
    failing,
    make_df,
    collect_sorted_tuples,
    write_shop,
)


def shop(data_dir, *extra_orders):
    valid_order = change(
        1, 1, customer_id=7, status="delivered", total_cents=250, created_at=NOON
    )
    return write_shop(
        data_dir,
        orders_raw=[
            valid_order,
            *(valid_order | overrides for overrides in extra_orders),
        ],
        customers_raw=[change(7, 1, city="Oslo")],
    )


def step_names_with_status(result_df, status):
    return {row.name for row in result_df.collect() if row.status == status}


def test_failed_check_skips_downstream_models_and_preserves_their_tables(
    spark, tmp_path, target
):
    baseline_df = build_and_test_models(spark, shop(tmp_path / "clean"), target)
    assert baseline_df.count() == 21
    assert set(collect_sorted_tuples(baseline_df, "status", "build_status")) == {
        ("pass", "success"),
        ("success", "success"),
    }

    result_df = build_and_test_models(
        spark, shop(tmp_path / "orphan", {"id": 2, "customer_id": 8}), target
    )
    assert step_names_with_status(result_df, "fail") == {
        "relationships_orders_customer_id"
    }
    assert step_names_with_status(result_df.filter("kind = 'model'"), "skipped") == {
        "customer_ltv",
        "revenue_by_city",
    }
    assert collect_sorted_tuples(
        SavedTable(spark, f"{target}/daily_revenue").read(), "order_count"
    ) == [(2,)]
    assert collect_sorted_tuples(top_cities(spark, "unused", warehouse=target)) == [
        (1, "Oslo", 1, 2.5)
    ]

    last_build = BuildHistory(spark, target).latest()
    assert (last_build["number"], last_build["status"], len(last_build["steps"])) == (
        2,
        "error",
        21,
    )
    assert last_build["started_at"] < last_build["finished_at"]


def test_build_runs_custom_check(spark, tmp_path):
    tests = [*definitions.MODEL_TESTS, NotNull("orders", "total_usd")]
    result_df = build_and_test_models(
        spark, shop(tmp_path, {"id": 2, "total_cents": None}), tests=tests
    )
    assert step_names_with_status(result_df, "fail") == {"not_null_orders_total_usd"}
    assert step_names_with_status(result_df, "success") == {
        "orders",
        "customers",
        "top_products",
    }


def test_interrupted_build_is_recorded_and_does_not_block_the_next(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(definitions, "order_funnel", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        build_and_test_models(spark, shop(tmp_path / "data"), target)
    history = BuildHistory(spark, target)
    assert history.latest()["status"] == "error"
    assert "stopped for the test" in history.latest()["error"]
    with history.run():
        pass


def test_concurrent_build_is_rejected_while_lease_is_active(spark, empty_shop, target):
    assert BuildHistory(spark, target).latest()["status"] == "idle"
    with BuildHistory(spark, target).run():
        with pytest.raises(BuildInProgress):
            build_and_test_models(spark, empty_shop, target)
        zero_lease_history = BuildHistory(spark, target, lease_seconds=0)
        assert zero_lease_history.latest()["status"] == "abandoned"
        with zero_lease_history.run() as next_build:
            assert next_build["number"] == 2


def test_checks_detect_constraint_violations(spark):
    values = [None, None, "", "a", "a", "a", "A", "b", "b"]
    tables = {
        "child": make_df(spark, ({"code": value} for value in values), "code string"),
        "parent": make_df(spark, [{"id": "a"}, {"id": "a"}, {"id": None}], "id string"),
    }
    checks = [
        NotNull("child", "code"),
        Relationship("child", "code", "parent"),
        Unique("child", "code"),
    ]
    report_df = quality_report(spark, tables, checks)
    assert collect_sorted_tuples(report_df, "test", "failures") == [
        ("not_null", 2),
        ("relationships", 4),
        ("unique", 2),
    ]
    assert [check.offending_rows(tables).count() for check in checks] == [2, 4, 5]
