"""The raw layer: one append-only log per captured table, a dead-letter log and a commit log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.structs import named_struct
from rowtide.functions.times import timestamp_literal, utc_now
from rowtide.operators import decode
from rowtide.operators.frames import create_labels_df, union_all
from rowtide.runtime import cached, run_concurrently
from rowtide.sources.day_log import (
    DEAD_LETTERS,
    open_commit_log,
    open_dead_letter_log,
    open_raw_log,
)
from rowtide.specs import TableSpec


class Lake:
    """The raw tables for `specs` in `folder`. Tables are created only if they do not exist."""

    def __init__(self, spark: SparkSession, folder: str, specs: Sequence[TableSpec]):
        self.spark = spark
        self.folder = folder
        self.specs = list(specs)
        self.logs = {spec: open_raw_log(spark, folder, spec) for spec in specs}
        self.dead_letters = open_dead_letter_log(spark, folder)
        self.commits = open_commit_log(spark, folder)

    def land(
        self, classified: DataFrame, commit: str, batch: int | None = None
    ) -> None:
        """Append each classified message to its table or the dead-letter log, skipping tombstones.

        Tables with no new rows are skipped. Each table written gets a row in `table_commits`,
        tagged with `batch`. Retrying a `commit` is idempotent: it completes any unfinished writes
        without duplicating rows or commit records.
        """
        with cached(classified):
            accepted_topic = F.when(decode.is_accepted(), F.col("topic"))
            count_exprs = (
                F.count_if(accepted_topic == spec.topic) for spec in self.specs
            )
            rejected_count, *counts = classified.agg(
                F.count("reason"), *count_exprs
            ).first()
            record_counts = {
                spec: count for spec, count in zip(self.specs, counts) if count
            }
            append_tasks = [
                partial(self._append, spec, classified, commit)
                for spec in record_counts
            ]
            if rejected_count:
                rejected = decode.dead_letters(classified)
                append_tasks.append(partial(self.dead_letters.append, rejected, commit))
            write_stats = run_concurrently(self.spark, append_tasks)
        summaries = [
            {"table_name": spec.raw_name, "added_records": record_counts[spec], **stats}
            for spec, stats in zip(record_counts, write_stats)
        ]
        if summaries:
            self._record(summaries, commit, batch)

    def contents(self) -> DataFrame:
        """Count rows per `target` table and `day`, with distinct ids and max LSN for raw logs."""
        row_count = F.count("*").alias("row_count")
        ingested = union_all(
            log.read().select(
                F.lit(spec.raw_name).alias("target"),
                F.col(log.day_column).alias("day"),
                "id",
                "_source_lsn",
            )
            for spec, log in self.logs.items()
        )
        rejected = self.dead_letters.read().select(
            F.lit(DEAD_LETTERS).alias("target"),
            F.col(self.dead_letters.day_column).alias("day"),
        )
        log_stats = ingested.groupBy("target", "day").agg(
            row_count,
            F.count_distinct("id").alias("distinct_ids"),
            F.max("_source_lsn").alias("max_lsn"),
        )
        return union_all([log_stats, rejected.groupBy("target", "day").agg(row_count)])

    def _append(
        self, spec: TableSpec, classified: DataFrame, commit: str
    ) -> dict[str, int]:
        return self.logs[spec].append(decode.raw_rows(classified, spec), commit)

    def _record(
        self, summaries: Sequence[dict], commit: str, batch: int | None
    ) -> None:
        fields = self.commits.schema["summary"].dataType.names
        commit_rows = create_labels_df(self.spark, summaries).select(
            F.xxhash64(F.lit(commit), "table_name").alias("commit_id"),
            "table_name",
            timestamp_literal(utc_now()).alias("committed_at"),
            F.lit("append").alias("commit_kind"),
            named_struct(**{name: F.col(name).cast("bigint") for name in fields}).alias(
                "summary"
            ),
            F.lit(batch).cast("int").alias("batch"),
        )
        self.commits.append(commit_rows, commit, single_day=True)
