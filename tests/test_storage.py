"""Tests that retried or interrupted log, table and CSV writes cause no data loss or duplicates."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.functions.folds import SUM
from rowtide.operators.running import RunningAggregate
from rowtide.runtime import create_scratch_folder
from rowtide.shop import CUSTOMERS, ORDERS
from rowtide.sources.csv_files import read_csv, write_csv
from rowtide.sources.day_log import DatePartitionedLog, open_raw_log
from rowtide.sources.files import Files
from rowtide.sources.keyed_table import KeyedTable
from rowtide.sources.saved_table import SavedTable
from rowtide.sources.staging import StagingArea
from tests.support import (
    NOON,
    assert_same_rows,
    change,
    list_data_files,
    failing,
    make_df,
    fail_on_nth_call,
    collect_sorted_tuples,
)


def make_three_day_log(spark):
    rows = [change(n, n, _source_ts=NOON - timedelta(days=n % 3)) for n in range(6)]
    return make_df(spark, rows, ORDERS.raw_schema)


def test_append_recovers_from_write_and_move_failures(spark, target, monkeypatch):
    log = open_raw_log(spark, target, ORDERS)
    changes_df = make_three_day_log(spark)
    with pytest.raises(Exception, match="stopped for the test"):
        log.append(failing(changes_df), "first")
    assert log.read().isEmpty()
    fail_on_nth_call(monkeypatch, Files, "move_contents", 2)
    with pytest.raises(InterruptedError):
        log.append(changes_df, "first")
    assert list(log.commits()) == []

    for commit_id in ("first", "first", "second"):
        log.append(changes_df, commit_id)
    assert list(log.commits()) == ["first", "second"]
    assert_same_rows(
        spark.read.parquet(log.path).drop(log.day_column), changes_df.union(changes_df)
    )


def test_stream_retains_only_latest_commit_marker(spark, target):
    log = open_raw_log(spark, target, ORDERS)
    for commit_id in ("snapshot", "stream@1", "stream@2", "stream@3", "stream@3"):
        log.append(make_three_day_log(spark), commit_id)
    assert list(log.commits()) == ["snapshot", "stream@3"] and log.read().count() == 24


def test_existing_log_keeps_its_schema_and_rows(spark, target):
    log = open_raw_log(spark, target, ORDERS)
    log.append(make_three_day_log(spark), "first")
    reopened = DatePartitionedLog(spark, log.path, CUSTOMERS.raw_schema, "_source_ts")
    assert reopened.schema == ORDERS.raw_schema
    assert reopened.read().count() == 6


def test_interrupted_rewrite_completes_before_next_write(spark, target, monkeypatch):
    log = open_raw_log(spark, target, ORDERS)
    log.append(make_three_day_log(spark), "first")
    unaffected_files = list_data_files(f"{log.path}/{log.day_column}=2025-04-28")
    fail_on_nth_call(monkeypatch, DatePartitionedLog, "days_of", 1)
    with pytest.raises(InterruptedError):
        log.rewrite_days(["2025-04-29", "2025-04-30"], log.read().filter("id = 3"))

    log.append(make_df(spark, [change(9, 9)], ORDERS.raw_schema), "second")
    assert collect_sorted_tuples(log.read(), "id") == [(2,), (3,), (5,), (9,)]
    assert unaffected_files and unaffected_files <= list_data_files(log.path)


def test_readers_see_single_version_after_failed_and_repeated_replacements(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    table = SavedTable(spark, path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    for version in range(3):
        with pytest.raises(Exception, match="stopped for the test"):
            table.replace(failing(spark.range(5)))
        assert collect_sorted_tuples(spark.read.parquet(path)) == [(version,)]
        table.replace(table.read().withColumn("id", F.col("id") + 1))
    assert collect_sorted_tuples(
        spark.read.option("recursiveFileLookup", True).parquet(path)
    ) == [(3,)]
    assert pq.read_table(path).to_pylist() == [{"id": 3}]
    assert not (tmp_path / "_retired").exists()


@pytest.mark.parametrize("rename", [1, 2])
def test_replace_leaves_table_intact_on_rename_failure(
    spark, tmp_path, monkeypatch, rename
):
    path = str(tmp_path / "table")
    SavedTable(spark, path).replace(spark.range(1))
    fail_on_nth_call(monkeypatch, Files, "move", rename)
    with pytest.raises(InterruptedError):
        SavedTable(spark, path).replace(spark.range(2))
    assert spark.read.parquet(path).count() == 1
    SavedTable(spark, path).replace(spark.range(3))
    assert spark.read.parquet(path).count() == 3
    (retired_path,) = (tmp_path / "_retired").glob("table/*/table")
    assert pq.read_table(retired_path).num_rows == 1


def test_replace_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "table").mkdir()
    with pytest.raises(FileExistsError):
        SavedTable(spark, str(tmp_path / "table")).replace(spark.range(1))


def test_upsert_matches_dict_model_and_skips_unaffected_key_ranges(as_if_large, target):
    table, model, rng = KeyedTable(as_if_large, target, ["key"]), {}, random.Random(1)
    table.replace(as_if_large.range(640, 1000).selectExpr("id AS key", "-1 AS value"))
    unaffected_files = list_data_files(target)
    keys = [None, -(2**63), 2**63 - 1, *range(0, 240, 40)]
    for step in range(8):
        rows = [
            {"key": key, "value": step, "_removed": rng.random() < 0.3}
            for key in rng.sample(keys, 4)
        ]
        table.upsert(
            make_df(as_if_large, rows, "key bigint, value int, _removed boolean")
        )
        model |= {row["key"]: None if row["_removed"] else step for row in rows}
        expected = [
            {"key": key, "value": value}
            for key, value in model.items()
            if value is not None
        ]
        lookup_keys = rng.sample(keys[1:], 3)
        matched_df = table.lookup(
            make_df(as_if_large, ({"key": key} for key in lookup_keys), "key bigint")
        )
        assert_same_rows(
            matched_df, [row for row in expected if row["key"] in lookup_keys]
        )
        assert_same_rows(table.read().filter("value >= 0"), expected)
    assert as_if_large.read.parquet(target).count() == 360 + len(expected)
    assert len(unaffected_files) == 6 and unaffected_files <= list_data_files(target)
    table.replace(table.read().filter("key = 700"))
    assert collect_sorted_tuples(table.read()) == [(700, -1)]


def test_upsert_is_atomic(as_if_large, spark, target, monkeypatch):
    def make_constant_df(value: int):
        return as_if_large.range(200).withColumn("value", F.lit(value))

    KeyedTable(as_if_large, target, ["id"]).upsert(make_constant_df(0))
    for cls, method, nth_call, value in [
        (StagingArea, "commit", 1, 0),
        (Files, "move", 4, 1),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            fail_on_nth_call(patch, cls, method, nth_call)
            KeyedTable(as_if_large, target, ["id"]).upsert(make_constant_df(1))
        # The table's stored key range setting overrides this session's different value.
        reopened = KeyedTable(spark, target, ["id"])
        assert_same_rows(reopened.lookup(spark.range(200)), make_constant_df(value))


def test_aggregate_reads_each_batch_once(spark, target):
    totals = RunningAggregate(spark, target, ["id"], {"n": SUM})
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count_read(_):
        rows_read.add(1)
        return 1

    for batch_number in (1, 2):
        totals.advance(spark.range(10).withColumn("n", count_read("id"))).collect()
        assert rows_read.value == 10 * batch_number


def test_large_aggregate_writes_only_changed_rows(as_if_large, target):
    totals = RunningAggregate(
        as_if_large, target, ["id"], {"n": SUM}, is_spent=F.col("n") == 0
    )
    totals.advance(as_if_large.range(1000).withColumn("n", F.lit(1)), "first")
    batch_df = make_df(
        as_if_large,
        [{"id": 1, "n": -1}, {"id": 2, "n": 0}, {"id": -1, "n": 5}],
        "id long, n long",
    )
    for _ in range(2):
        assert collect_sorted_tuples(totals.advance(batch_df, "second")) == [
            (-1, None, (5,)),
            (1, (1,), (0,)),
        ]
    assert totals.table.written_by("second").count() == 2
    assert totals.table.read().agg(F.count("*"), F.sum("n")).first() == (1000, 1004)


def test_csv_round_trip(spark, target):
    # Generate strings that exercise CSV quoting, escaping and parsing edge cases.
    rng = random.Random(11)
    tokens = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "a",
        "#",
        "'",
        "\x00",
        "﻿",
        "\U0001f33f",
    ]
    texts = ["NULL", "null", '""', "\\N", "x" * 200_000, "", None]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(4000)]
    timestamps = [datetime.min, datetime.max, datetime(2025, 3, 9, 2, 30, 0, 1), None]
    rows = [
        {
            "first": text,
            "id": 2**63 - 1 - n,
            "at": timestamps[n % 4],
            "last": rng.choice(texts[5:]),
        }
        for n, text in enumerate(texts)
    ]
    rows += [dict.fromkeys(rows[0])]
    source_df = make_df(
        spark, rows, "first string, id bigint, at timestamp_ntz, last string"
    )
    write_csv(source_df.limit(3), target)
    write_csv(source_df, target)
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]
    assert_same_rows(read_csv(spark, target, source_df.schema), expected)


def test_csv_rejects_nested_columns(spark, target):
    with pytest.raises(ValueError, match="nested"):
        write_csv(spark.range(1).select(F.array("id")), target)


def test_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_scratch_folder_is_unique_and_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_folder(spark, "step")
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
    )
    assert scratch_dir != create_scratch_folder(spark, "step")
