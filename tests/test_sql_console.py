"""Tests for ad hoc SQL and the command-line interface."""

import pytest

from rowtide.catalog import jobs
from rowtide.cli import build_parser, main
from rowtide.plans.landing.lake import Lake
from rowtide.plans.models import definitions
from rowtide.plans.models.definitions import model_layers
from rowtide.plans.serving.sql import SqlConsole, SqlError, adhoc_sql
from rowtide.shop import CAPTURED_TABLES, CUSTOMERS, ORDERS
from rowtide.sources.saved_table import publish
from rowtide.specs import STRING
from tests.support import (
    assert_same_rows,
    change,
    expected_rows,
    failing,
    make_df,
    collect_dicts,
)


@pytest.fixture(scope="module")
def console(spark, small_shop, tmp_path_factory):
    return SqlConsole(spark, small_shop, str(tmp_path_factory.mktemp("warehouse")))


def test_all_layers_are_queryable_without_shadowing_existing_views(
    spark, console, small_shop
):
    spark.range(3).createOrReplaceTempView("orders")
    spark.sql("CREATE OR REPLACE VIEW default.orders AS SELECT 7 AS n")
    result = console.run(
        "SELECT (SELECT count(*) FROM Orders) AS n, (SELECT count(*) FROM shop.top_products) AS n,"
        " (SELECT count(*) > 0 FROM orders_raw), (SELECT n FROM default.orders)"
    )
    counts = [
        len(expected_rows(small_shop, name))
        for name in ("cleaned_orders", "top_products")
    ]
    assert (result.error, result.row_count, tuple(result.rows.first())) == (
        None,
        1,
        (*counts, True, 7),
    )
    assert result.rows.sparkSession is spark
    assert spark.table("orders").count() == 3
    assert spark.catalog.currentDatabase() == "default"


def test_caller_views_and_udfs_are_visible_and_session_is_unchanged(spark, console):
    spark.range(3).createOrReplaceTempView("mine")
    spark.udf.register("twice", lambda n: 2 * n, "bigint")
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    sql = "SELECT sum(twice(id)), 'shop.orders'"
    assert console.run(f"{sql}, current_timezone() FROM mine").rows.first() == (
        6,
        "shop.orders",
        "UTC",
    )
    assert not spark.catalog.tableExists("orders_raw")
    assert spark.conf.get("spark.sql.session.timeZone") == time_zone != "UTC"


@pytest.mark.parametrize("sql", ["SHOW TABLES", "show tables in `shop`"])
def test_show_tables_lists_all_raw_and_model_tables(console, sql):
    tables = {spec.raw_name for spec in CAPTURED_TABLES} | {
        m.name for layer in model_layers() for m in layer
    }
    assert len(tables) == 11 and tables <= {
        r.tableName for r in console.run(sql).rows.collect()
    }


def test_only_referenced_models_are_computed(console, monkeypatch):
    monkeypatch.setattr(definitions, "order_funnel", failing)
    assert console.run("SELECT 1 AS order_funnel").error is None
    assert (
        "stopped for the test"
        in console.run("SELECT * FROM Shop . `order_funnel`").error
    )
    assert "past its limit" in console.run("SELECT 1", time_limit=0.001).error


def test_queries_empty_and_schema_evolved_raw_tables(spark, target):
    log = Lake(spark, target, [ORDERS, CUSTOMERS]).logs[ORDERS]
    log.append(make_df(spark, [change(1, 1)], log.schema), "narrow")
    log.widen({"coupon": STRING})
    log.append(make_df(spark, [change(2, 2, coupon="MAY")], log.schema), "wide")
    sql = "SELECT max(coupon), count(*), (SELECT count(*) FROM shop.customers) FROM shop.orders_raw"
    assert adhoc_sql(spark, target, sql=sql).first() == ("MAY", 2, 0)
    with pytest.raises(SqlError, match="NOT_FOUND"):
        adhoc_sql(spark, target, sql="SELECT * FROM top_products")


@pytest.mark.parametrize(
    "sql, error",
    [
        ("SELEC 1", "PARSE_SYNTAX"),
        ("FROM nowhere", "NOT_FOUND"),
        ("SELECT 1 / 0", "DIVIDE_BY_ZERO"),
    ],
)
def test_errors_are_reported(console, sql, error):
    result = console.run(sql)
    assert result.rows is None and error in result.error


def test_query_is_cancelled_on_timeout(console):
    result = console.run(
        "SELECT sum(crc32(sha2(string(id), 512))) FROM range(10000000000)", time_limit=1
    )
    assert "limit of 1 seconds" in result.error and result.duration_ms < 20_000
    assert console.run("SELECT 1").error is None


def test_published_model_is_queried_without_recomputing(spark, small_shop, target):
    publish(spark.range(2), target, "orders")
    sql = (
        "SELECT (SELECT count(*) FROM orders), (SELECT count(*) > 2 FROM daily_revenue)"
    )
    assert adhoc_sql(spark, small_shop, target, sql).first() == (2, True)


def test_adhoc_sql_preserves_row_order_and_leaves_databases_unchanged(
    spark, small_shop
):
    databases_before = spark.catalog.listDatabases()
    rows = collect_dicts(adhoc_sql(spark, small_shop))
    assert_same_rows(rows, expected_rows(small_shop, "daily_revenue"))
    dates = [row["date"] for row in rows if row["date"]]
    assert dates == sorted(dates, reverse=True)
    with pytest.raises(SqlError):
        adhoc_sql(spark, small_shop, sql="SELECT nothing")
    assert spark.catalog.listDatabases() == databases_before


def test_every_job_has_a_cli_command():
    parser = build_parser()
    assert all(parser.parse_args([name, "data"]).job == name for name in jobs())


def test_cli_forwards_options_and_exits_nonzero_on_failure(
    spark, small_shop, target, capsys
):
    assert (
        main(
            [
                "live_kpis",
                small_shop,
                "--ranges",
                "7d",
                "--as-of",
                "2025-02-01T00:00+01:00",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "7d" in stdout and "30d" not in stdout
    assert (
        main(
            [
                "event_counters_stream",
                small_shop,
                "--files-per-batch",
                "1",
                "--csv",
                target,
            ]
        )
        == 0
    )
    assert main(["adhoc_sql", small_shop, "--sql", "SELEC"]) == 1
    assert main(["build_and_test_models", small_shop, "--target", target]) == 1
