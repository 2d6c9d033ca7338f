"""Helpers for Spark sessions, shared scratch folders and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rowtide.sources.files import Files

T = TypeVar("T")

# Performance and reliability settings. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/rowtide/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output folder: `target`, or a new scratch folder for a one-off run."""
    return target.rstrip("/") if target else create_scratch_folder(spark, "run")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on file sizes, without running a job.

    Useful for skipping work that only benefits large inputs; never treat it as a bound.
    """
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` to shared Parquet files that are deleted when the application exits."""
    path = create_scratch_folder(rows.sparkSession, prefix)
    rows.write.parquet(path)
    Files(rows.sparkSession, path).remove_own_at_exit(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`.

    Unlike `materialize`, this preserves row order and supports duplicate column names and all types.
    """
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(create_scratch_folder(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost blocks are recomputed from lineage."""
    already_cached = rows.is_cached
    try:
        yield rows if already_cached else rows.persist()
    finally:
        if not already_cached:
            rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers do not leave the cluster idle."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
