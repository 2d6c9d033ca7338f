"""Build and test all models, skipping those downstream of a failed test."""

import time
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.money import dollars_to_cents, cents_to_dollars, widen_to_decimal
from rowtide.operators.checks import Check, count_failures, quality_report
from rowtide.operators.frames import create_labels_df, union_all
from rowtide.operators.versions import APPLY_DELETES, IGNORE_DELETES
from rowtide.plans.models.definitions import MODEL_TESTS, Layers, Model, model_layers
from rowtide.plans.models.history import BuildHistory
from rowtide.plans.models.tables import derive_table
from rowtide.runtime import (
    run_concurrently,
    resolve_output_folder,
    create_scratch_folder,
)
from rowtide.shop import CAPTURED_TABLES
from rowtide.sources.dataset import read_raw
from rowtide.sources.saved_table import publish

_AMOUNT_COLUMNS = ("total_usd", "revenue_usd", "lifetime_value_usd")


class StepResult(NamedTuple):
    """The result of one model or test. `row_count` is the number of rows written or failures found.

    A layer's tests run together, so each reports their combined duration.
    """

    name: str
    kind: str
    status: str
    row_count: int | None = None
    seconds: float = 0.0


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {spec.raw_name: read_raw(spark, data_dir, spec) for spec in CAPTURED_TABLES}


def publish_models(
    spark: SparkSession, data_dir: str, warehouse: str, layers: Layers
) -> dict[str, DataFrame]:
    """Publish models without testing them. Downstream layers read the published upstream tables."""
    published = {}

    def build_model(model: Model) -> None:
        inputs = {
            name: (
                published[name]
                if name in published
                else derive_table(spark, data_dir, name)
            )
            for name in model.inputs
        }
        published[model.name] = publish(model.over(inputs), warehouse, model.name)

    for layer in layers:
        run_concurrently(spark, (partial(build_model, model) for model in layer))
    return published


def rebuild_models(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    delete_modes: Sequence[str] = (IGNORE_DELETES, APPLY_DELETES),
) -> DataFrame:
    """Rebuild all seven models under `target/MODE` and report row counts and total amounts."""
    target = resolve_output_folder(spark, target)

    def rebuild(mode: str) -> dict[str, DataFrame]:
        with BuildHistory(spark, f"{target}/{mode}").run():
            return publish_models(
                spark, data_dir, f"{target}/{mode}", model_layers(mode)
            )

    build_tasks = (partial(rebuild, mode) for mode in delete_modes)
    labels, amounts = [], []
    for mode, tables in zip(delete_modes, run_concurrently(spark, build_tasks)):
        for name, table in tables.items():
            usd = next(
                (F.col(c) for c in _AMOUNT_COLUMNS if c in table.columns), F.lit(None)
            )
            labels.append({"deletes": mode, "model": name})
            amounts.append(
                table.select(
                    F.lit(mode).alias("deletes"),
                    F.lit(name).alias("model"),
                    F.lit(True).alias("is_row"),
                    widen_to_decimal(dollars_to_cents(usd.cast("double"))).alias(
                        "cents"
                    ),
                )
            )
    return (
        union_all([create_labels_df(spark, labels), *amounts])
        .groupBy("deletes", "model")
        .agg(
            F.count("is_row").alias("row_count"),
            cents_to_dollars(F.sum("cents")).alias("amount_usd"),
        )
    )


def model_test_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deletes: str = IGNORE_DELETES,
    tests: Sequence[Check] = MODEL_TESTS,
) -> DataFrame:
    """Run every test on a scratch build, skipping none, and save the failure count per test."""
    models = publish_models(
        spark, data_dir, create_scratch_folder(spark, "trial"), model_layers(deletes)
    )
    report = quality_report(spark, _read_raw_tables(spark, data_dir) | models, tests)
    return publish(report, target, "model_test_report")


def build_and_test_models(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deletes: str = IGNORE_DELETES,
    tests: Sequence[Check] = MODEL_TESTS,
) -> DataFrame:
    """Build and test the models in dependency order, skipping those downstream of a failed test.

    A skipped model keeps its existing table. The run is recorded in the target's `BuildHistory`,
    and `BuildInProgress` is raised if another build is running there. Returns one row per step.
    """
    warehouse = resolve_output_folder(spark, target)
    with BuildHistory(spark, warehouse).run() as run:
        tables = _read_raw_tables(spark, data_dir)
        for step in _build(spark, tables, warehouse, model_layers(deletes), tests):
            run["steps"].append(step._asdict())
            if step.status == "fail":
                run["status"] = "error"
    return create_labels_df(spark, run["steps"]).select(
        "name",
        "kind",
        "status",
        F.col("row_count").cast("bigint"),
        F.lit(run["status"]).alias("build_status"),
    )


def _build(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: str,
    layers: Layers,
    tests: Sequence[Check],
) -> Iterator[StepResult]:
    def build_model(model: Model) -> StepResult:
        start_time = time.monotonic()
        tables[model.name] = publish(model.over(tables), warehouse, model.name)
        row_count = tables[model.name].count()
        return StepResult(
            model.name, "model", "success", row_count, time.monotonic() - start_time
        )

    def can_build(model: Model) -> bool:
        # A failed test on two tables blocks only the models that read both.
        inputs = set(model.inputs)
        return inputs <= tables.keys() and not any(
            test.reads <= inputs for test in failed_tests
        )

    pending_tests, failed_tests = list(tests), []
    for layer in layers:
        yield from (
            StepResult(model.name, "model", "skipped")
            for model in layer
            if not can_build(model)
        )
        yield from run_concurrently(
            spark, [partial(build_model, m) for m in layer if can_build(m)]
        )
        ready_tests = [test for test in pending_tests if test.reads <= tables.keys()]
        start_time = time.monotonic()
        for test, failures in zip(ready_tests, count_failures(tables, ready_tests)):
            pending_tests.remove(test)
            if failures:
                failed_tests.append(test)
            status = "fail" if failures else "pass"
            yield StepResult(
                test.name, "test", status, failures, time.monotonic() - start_time
            )
    yield from (StepResult(test.name, "test", "skipped") for test in pending_tests)
