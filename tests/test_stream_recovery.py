"""Streams give the same result however they are cut into batches and wherever they are stopped."""

import itertools
from collections import Counter

import pytest

from rowtide.catalog import jobs
from rowtide.sources.broker import StreamOptions
from rowtide.sources.dataset import MESSAGES
from rowtide.sources.files import Files
from rowtide.streaming.ingest import ingest_change_stream
from rowtide.streaming.monitor import event_feed_stream
from rowtide.streaming.replicas import stream_drop_replays
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    list_data_files,
    expected_rows,
    collect_dicts,
    run_cases_concurrently,
    write_shop,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)

# Each job is stopped at these of its writes, counted over all its starts. Together they fall
# between every two tables of each chain, while seeding as well as in a batch.
FAILURE_POINTS = {
    "ingest_change_stream": {7, 9, 30},
    "messages_to_daily_revenue": {4, 27},
    "bootstrap_all_tables": {9, 24, 62, 85},
    "live_kpis_refresh": {2, 7, 9, 11},
    "event_counters_stream": {2},
    "stream_capture_silences": {2},
    "stream_latency_windows": {2},
    "stream_replica_upsert": {3, 8, 18},
    "stream_price_history": {2, 5},
    "stream_daily_revenue": {2, 5},
    "stream_revenue_by_city": {3, 6, 8},
    "stream_order_item_match": {2, 5},
    "stream_stalled_orders": {3, 6, 8},
}


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def tables():
    return generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def shop_in_batches(tmp_path_factory, tables):
    """The messages lie in three files in random order, so that most of them come late."""
    data_dir = tmp_path_factory.mktemp("batches")
    messages = tables[MESSAGES]
    write_shop(data_dir, **tables | {MESSAGES: messages[0::3]})
    add_file(data_dir, MESSAGES, messages[1::3])
    add_file(data_dir, MESSAGES, messages[2::3])
    return str(data_dir)


@pytest.fixture(scope="module")
def interrupted(request, as_if_large, shop_in_batches, tmp_path_factory):
    root = tmp_path_factory.mktemp("interrupted")
    counters = {name: itertools.count(1) for name in FAILURE_POINTS}

    def stopping(write):
        def checked(files, path, *rest):
            for name, counter in counters.items():
                if f"{root / name}/" in path and next(counter) in FAILURE_POINTS[name]:
                    raise Stopped(Stopped.__name__)
            return write(files, path, *rest)

        return checked

    def run(name):
        for stops in itertools.count():
            try:
                result = jobs()[name](
                    as_if_large, shop_in_batches, str(root / name), ONE_FILE_PER_BATCH
                )
                return stops, collect_dicts(result)
            except Exception as error:
                if Stopped.__name__ not in str(error):
                    raise

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Files, "write_json", stopping(Files.write_json))
        patch.setattr(Files, "move_contents", stopping(Files.move_contents))
        yield from run_cases_concurrently(request, lambda name: lambda: run(name))


def test_ingest_without_new_messages_writes_nothing(spark, shop_in_batches, target):
    ingest_change_stream(spark, shop_in_batches, target)
    before = list_data_files(target)
    ingest_change_stream(spark, shop_in_batches, target)
    assert list_data_files(target) == before


def test_feed_continues_where_it_left_off(spark, tables, tmp_path, target):
    data_dir = write_shop(tmp_path / "data", change_messages=tables[MESSAGES][:500])
    event_feed_stream(spark, data_dir, target)
    add_file(data_dir, MESSAGES, tables[MESSAGES][500:])
    feed = event_feed_stream(spark, data_dir, target)
    assert_same_rows(feed, expected_rows(data_dir, "event_feed_stream"))


def test_replays_are_dropped_across_restarts(spark, tables, tmp_path, target):
    data_dir = write_shop(tmp_path / "data", change_messages=tables[MESSAGES][:500])
    stream_drop_replays(spark, data_dir, target)
    add_file(data_dir, MESSAGES, tables[MESSAGES][500:])
    kept = collect_dicts(stream_drop_replays(spark, data_dir, target))

    changes = [
        {name: row[name] for name in kept[0]}
        for row in expected_rows(data_dir, "streamed_changes")
    ]
    copies = Counter(tuple(row.values())[:4] for row in changes)
    assert max(copies.values()) > 1
    expected = {
        change: count if None in change else 1 for change, count in copies.items()
    }
    assert Counter(tuple(row.values())[:4] for row in kept) == expected
    assert all(row in changes for row in kept)
    assert "total_cents" in spark.read.parquet(f"{target}/unique_changes").columns
