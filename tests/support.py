"""Helpers for building small test datasets and comparing results."""

import itertools
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from rowtide.equivalent_sql import get_equivalent_sql
from rowtide.shop import CAPTURED_TABLES, TOPIC_PREFIX
from rowtide.sources.dataset import COMMIT_COLUMNS, ENVELOPES, MESSAGE_COLUMNS, MESSAGES
from rowtide.specs import BIGINT, STRING, TIMESTAMP, build_schema

NOON = datetime(2025, 4, 30, 12)
MESSAGE_SCHEMA = build_schema(MESSAGE_COLUMNS)
SCHEMAS = {
    **{spec.raw_name: spec.raw_schema for spec in CAPTURED_TABLES},
    MESSAGES: MESSAGE_SCHEMA,
    ENVELOPES: MESSAGE_SCHEMA,
    **{f"{spec.name}_dump": spec.schema for spec in CAPTURED_TABLES},
    "table_commits": build_schema(COMMIT_COLUMNS),
    "events": build_schema(
        {
            "event_id": BIGINT,
            "ts": TIMESTAMP,
            "user_id": BIGINT,
            "event_type": STRING,
            "value": DoubleType(),
            "props": STRING,
        }
    ),
}
JSON_COLUMNS = ("data", "flat_value")


def change(id: int | None, lsn: int | None, op: str | None = "u", **columns) -> dict:
    """Build a raw CDC row. Omitted columns are null, except `_source_ts` and `_deleted`."""
    metadata = {
        "_source_lsn": lsn,
        "_op": op,
        "_source_ts": NOON,
        "_deleted": op == "d",
    }
    return {"id": id, **metadata, **columns}


def make_message(
    table: str, offset: int, value: Mapping | bytes | None, **columns
) -> dict:
    """Build a broker record for the given table's topic."""
    return {
        "msg_key": b'{"id":1}',
        "msg_value": (
            json.dumps(value).encode() if isinstance(value, Mapping) else value
        ),
        "topic": TOPIC_PREFIX + table,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_ts": NOON,
        **columns,
    }


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def add_file(data_dir: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a table in `data_dir`."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table]), table_dir / f"part-{index:03d}.parquet"
    )


def write_shop(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a shop dataset with the given rows and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_cases_concurrently(
    request, make_task: Callable[..., Callable]
) -> Iterator[Callable]:
    """Run a fixture's test cases concurrently, since a single case leaves most cores idle.

    Use with `yield from` in a fixture. `make_task` takes a test's parameters and returns a
    callable to run. The yielded function takes the same parameters and returns that task's
    result or raises its exception.
    """
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = [(params, pool.submit(make_task(**params))) for params in selected_params]
    yield lambda **params: next(
        future for key, future in futures if key == params
    ).result()
    pool.shutdown(cancel_futures=True)


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def list_data_files(directory: Path | str) -> set[Path]:
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def failing(rows: DataFrame) -> DataFrame:
    """Return `rows` with a filter that raises on evaluation, simulating a job killed mid-run."""
    return rows.where(F.raise_error("stopped for the test").isNull() & (F.rand() >= 0))


def fail_on_nth_call(monkeypatch, target_class: type, method_name: str, n: int) -> None:
    """Patch a method to raise `InterruptedError` on its nth call (1-based)."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == n:
            raise InterruptedError("stopped for the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target_class, method_name, wrapper)


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def expected_rows(data_dir: str, query_name: str) -> list[dict]:
    """Run the library's equivalent SQL for `query_name` in DuckDB and return the rows."""
    return query_duckdb(data_dir, get_equivalent_sql(query_name))


def _normalize_value(value, floats: list[float]):
    """Canonicalize JSON columns and extract finite floats into `floats`, leaving placeholders."""
    if isinstance(value, dict):
        return [
            (
                (name, json.dumps(json.loads(item), sort_keys=True))
                if name in JSON_COLUMNS and item is not None
                else (name, _normalize_value(item, floats))
            )
            for name, item in value.items()
        ]
    if isinstance(value, list):
        return [_normalize_value(item, floats) for item in value]
    if isinstance(value, float) and math.isfinite(value):
        floats.append(value)
        return float
    return bytes(value) if isinstance(value, bytearray) else value


def _normalize_and_sort(rows: Iterable[dict]) -> list[tuple[str, list[float]]]:
    def normalize_row(row: dict) -> tuple[str, list[float]]:
        floats = []
        return repr(_normalize_value(row, floats)), floats

    return sorted(map(normalize_row, rows))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both results have the same columns and rows, ignoring row order.

    Floats are compared to 12 significant digits (or within 1e-9); other values must match exactly.
    """
    actual, expected = (
        _normalize_and_sort(
            collect_dicts(result) if isinstance(result, DataFrame) else result
        )
        for result in (actual, expected)
    )
    for (row, floats), (expected_row, expected_floats) in zip(actual, expected):
        assert row == expected_row, f"got {row}, expected {expected_row}"
        for value, expected_value in zip(floats, expected_floats):
            assert math.isclose(value, expected_value, rel_tol=1e-12, abs_tol=1e-9), (
                row,
                value,
                expected_value,
            )
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
