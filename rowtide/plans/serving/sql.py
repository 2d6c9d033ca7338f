"""Ad hoc Spark SQL over the raw, cleaned and metric tables, with a timeout."""

import copy
import re
import threading
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.frames import create_empty_df
from rowtide.plans.models.definitions import CENTS, model_layers
from rowtide.runtime import checkpoint_rows
from rowtide.shop import CAPTURED_TABLES
from rowtide.sources.dataset import table_path
from rowtide.sources.day_log import read_evolved_raw
from rowtide.sources.files import Files
from rowtide.sources.saved_table import SavedTable

DEFAULT_SCHEMA = "shop"
TIME_LIMIT_SECONDS = 30.0

# The initial query shown in the SQL explorer.
DEFAULT_QUERY = "SELECT * FROM daily_revenue ORDER BY date DESC"

CHANGES_AND_CITIES_PER_DAY_SQL = """
WITH changes AS (
    SELECT CAST(o.created_at AS DATE) AS date, sum(r.changes) AS raw_changes
    FROM orders o
    JOIN (SELECT id, count(*) AS changes FROM orders_raw GROUP BY id) r ON r.id = o.id
    GROUP BY 1
),
cities AS (
    SELECT b.date, count(DISTINCT c.city) AS cities
    FROM (SELECT DISTINCT CAST(created_at AS DATE) AS date, customer_id FROM orders) b
    JOIN customers c ON c.id = b.customer_id
    GROUP BY 1
)
SELECT date, order_count, revenue_usd,
       coalesce(raw_changes, 0) AS raw_changes, coalesce(cities, 0) AS cities
FROM daily_revenue
LEFT JOIN changes USING (date)
LEFT JOIN cities USING (date)
WHERE date IS NOT NULL
"""


class SqlError(RuntimeError):
    """Raised when a statement is invalid, fails or times out."""


@dataclass(frozen=True)
class QueryResult:
    """A statement's materialized result (still distributed, with order preserved) or its error."""

    rows: DataFrame | None
    row_count: int
    duration_ms: int
    error: str | None

    def rows_or_raise(self) -> DataFrame:
        if self.error is not None:
            raise SqlError(self.error)
        return self.rows


class SqlConsole:
    """Runs SQL over the raw, cleaned and metric tables, referenced as `NAME` or `schema.NAME`.

    Each statement runs in a clone of the caller's session, with the tables registered as lazy
    temporary views. The caller's tables, views and functions stay visible, and the temporary views
    do not leak into its session or the catalog. A model is read from `warehouse` if it is published
    there, and is otherwise computed from the change logs as part of the statement.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: str | None = None,
        schema: str = DEFAULT_SCHEMA,
    ):
        self._caller = spark
        self._data_dir = data_dir
        self._warehouse = warehouse
        self._schema = schema

    def run(self, sql: str, time_limit: float = TIME_LIMIT_SECONDS) -> QueryResult:
        """Execute one statement eagerly. All work counts toward the `time_limit`, in seconds."""
        start_time = time.monotonic()
        df, row_count, error = None, 0, None
        with _cancel_on_timeout(self._caller, time_limit) as timed_out:
            try:
                session = _clone_session(self._caller)
                tables = self._tables(session)
                for name, table in tables.items():
                    table.createOrReplaceTempView(name)
                result = checkpoint_rows(
                    session.sql(_strip_schema_prefix(sql, self._schema, tables))
                )
                row_count = result.count()
                # A union uses its left side's session, so this rebinds the result to the caller's.
                df = create_empty_df(self._caller, result.schema).union(result)
            except (PySparkException, Py4JJavaError) as exc:
                error = str(exc)
        if timed_out.is_set():
            df, row_count = None, 0
            error = f"the statement ran past its limit of {time_limit:g} seconds"
        return QueryResult(
            df, row_count, int((time.monotonic() - start_time) * 1000), error
        )

    def _tables(self, session: SparkSession) -> dict[str, DataFrame]:
        """Return the existing raw tables and the models that are published or derivable from them."""
        fs = Files(session, self._data_dir)
        tables = {
            spec.raw_name: read_evolved_raw(session, self._data_dir, spec)
            for spec in CAPTURED_TABLES
            if fs.exists(table_path(self._data_dir, spec.raw_name))
        }
        exact_tables = dict(tables)
        for model in chain.from_iterable(model_layers()):
            if exact_tables.keys() >= set(model.inputs):
                exact_tables[model.name] = model.exactly(exact_tables)
                tables[model.name] = exact_tables[model.name].drop(CENTS)
            saved_table = self._warehouse and SavedTable(
                session, f"{self._warehouse}/{model.name}"
            )
            if saved_table and saved_table.exists():
                tables[model.name] = saved_table.read()
        return tables


def _clone_session(spark: SparkSession) -> SparkSession:
    """Clone `spark` with its views, functions and settings, and set the clone's time zone to UTC.

    The original session stays active. PySpark has no API for cloning, and its constructor would
    make the clone the default session.
    """
    session = copy.copy(spark)
    session._jsparkSession = spark._jsparkSession.cloneSession()
    for cached_attr in ("conf", "catalog", "streams"):
        vars(session).pop(cached_attr, None)
    session.sql("SET TIME ZONE 'UTC'")
    return session


def _strip_schema_prefix(sql: str, schema: str, table_names: Iterable[str]) -> str:
    """Strip `schema` from references to `table_names` and from SHOW TABLES; temp views have none."""
    literal_or_comment = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
    schema_ref = rf"(?<![\w.`])`?{re.escape(schema)}\b`?"
    prefix = rf"{schema_ref}\s*\.\s*(?=`?(?:{'|'.join(table_names)})\b)"
    pattern = rf"({literal_or_comment})|{prefix}|(\bSHOW\s+(?:TABLES|VIEWS))\s+(?:IN|FROM)\s+{schema_ref}"
    return re.sub(pattern, r"\1\2", sql, flags=re.IGNORECASE | re.DOTALL)


@contextmanager
def _cancel_on_timeout(
    spark: SparkSession, seconds: float
) -> Iterator[threading.Event]:
    """Cancel the block's Spark jobs after `seconds`. Yields an event that is set on timeout.

    Tasks stop at their next cancellation check; `spark.task.reaper` kills those that never check.
    """
    sc = spark.sparkContext
    tag = f"rowtide-sql-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def enforce_timeout() -> None:
        # A statement runs as several jobs and may be between two of them, so keep cancelling.
        while not finished.wait(0.1 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=enforce_timeout, daemon=True).start()
    try:
        yield timed_out
    finally:
        finished.set()
        sc.removeJobTag(tag)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    sql: str = DEFAULT_QUERY,
    time_limit: float = TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Run a SQL statement over the raw, cleaned and metric tables, raising `SqlError` on failure.

    `target` is the warehouse whose published models are queried. If it is omitted, the models that
    the statement uses are computed from the change logs.
    """
    return SqlConsole(spark, data_dir, target).run(sql, time_limit).rows_or_raise()


def sql_across_layers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    time_limit: float = TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Query daily revenue with the raw change count and distinct city count of each day's orders."""
    return adhoc_sql(
        spark, data_dir, target, CHANGES_AND_CITIES_PER_DAY_SQL, time_limit
    )
