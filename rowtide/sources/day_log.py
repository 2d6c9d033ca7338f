"""Append-only Parquet tables partitioned by day, with idempotent writes.

Each table is a standard partitioned folder readable by `spark.read.parquet`, which skips the
metadata subfolders. A table supports only one writer at a time.
"""

import hashlib
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StructType

from rowtide.operators.frames import create_empty_df
from rowtide.runtime import estimate_size_bytes
from rowtide.sources.dataset import (
    COMMIT_COLUMNS,
    COMMITS,
    MESSAGE_COLUMNS,
    read_table,
    table_path,
)
from rowtide.sources.files import Files
from rowtide.specs import STRING, TableSpec, build_schema

DEAD_LETTERS = "dead_letters"
_SMALL_INPUT_BYTES = 8 * 2**20
_MAX_CONCURRENT_MOVES = 8


class DatePartitionedLog:
    """A log table at `path`, partitioned by the date of `time_column`.

    It is created with `schema` if it does not exist. An existing table keeps its schema and rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_column: str
    ):
        self.spark = spark
        self.path = path
        self.day_column = f"{time_column}_day"
        self._day = F.col(time_column).cast("date").alias(self.day_column)
        self._files = Files(spark, path)
        self._own_commits = {}
        self.schema = _read_saved_schema(self._files, path) or self._save_schema(schema)

    def read(self) -> DataFrame:
        """Read all rows, with the partition column last. Filters on it enable partition pruning."""
        return self._read(self.path)

    def append(
        self, df: DataFrame, commit: str, single_day: bool = False
    ) -> dict[str, int]:
        """Append `df` exactly once, using `commit` as the idempotency key.

        Rows are written to a staging folder and then moved into the table. A retry redoes an
        incomplete write or finishes an incomplete move. Columns missing from `df` read as null. Set
        `single_day` to skip the shuffle when all rows belong to one partition. Returns
        `added_files` and `added_bytes`.

        A commit name of the form STREAM@BATCH means that the stream's earlier batches will not be
        replayed, so this writer's commit marker for the previous batch is removed.
        """
        self.finish_rewrite()
        staging_path = f"{self.path}/_commits/{commit}"

        def list_partitions() -> list[str]:
            return [
                n
                for n in self._files.names(staging_path)
                if n.startswith(f"{self.day_column}=")
            ]

        def move_partition(partition: str) -> None:
            self._files.move_contents(
                f"{staging_path}/{partition}", f"{self.path}/{partition}"
            )

        write_stats = self._files.read_json(f"{staging_path}/_written")
        if write_stats is None:
            output_df = self._conform(df) if single_day else self._by_day(df)
            self._write(output_df, staging_path, overwrite_mode="static")
            sizes = [
                size
                for p in list_partitions()
                for size in self._files.file_sizes(f"{staging_path}/{p}")
            ]
            write_stats = {"added_files": len(sizes), "added_bytes": sum(sizes)}
            self._files.write_json(f"{staging_path}/_written", write_stats)
            self._supersede(commit)
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(move_partition, list_partitions()))
        self._files.claim(f"{staging_path}/_landed")
        return write_stats

    def commits(self) -> Iterator[str]:
        """Return the commit names of completed appends, excluding superseded streaming batches."""
        folder = f"{self.path}/_commits"
        return (
            n
            for n in self._files.names(folder)
            if self._files.exists(f"{folder}/{n}/_landed")
        )

    def overwrite_days(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which must not be derived from this table."""
        self._write(self._by_day(df), self.path, overwrite_mode="dynamic")

    def mirror(self, df: DataFrame) -> None:
        """Sync the partitions of `df` that were added, changed or removed since the last call.

        Partitions are compared by row count and a sum of row hashes. Unchanged ones keep their files.
        """
        self.finish_rewrite()
        checksums_path = f"{self.path}/_mirrored.json"
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
            "decimal(28,0)"
        )
        checksums_df = df.groupBy(self._day).agg(
            F.concat_ws("/", F.count("*"), F.sum(row_hash))
        )
        checksums = {str(day): checksum for day, checksum in checksums_df.collect()}
        previous_checksums = self._files.read_json(checksums_path) or {}
        if changed_days := [
            day for day in checksums if checksums[day] != previous_checksums.get(day)
        ]:
            self.overwrite_days(
                df.filter(self._day.isin(changed_days)) if previous_checksums else df
            )
        self.rewrite_days(
            previous_checksums.keys() - checksums.keys(),
            create_empty_df(self.spark, self.schema),
        )
        self._files.write_json(checksums_path, checksums)

    def rewrite_days(self, days: Collection[str], df: DataFrame) -> None:
        """Replace the partitions for `days` with `df`, which may be derived from this table.

        The new rows are fully staged before any partition is modified. If the rewrite is interrupted
        after that, `finish_rewrite` completes it without data loss.
        """
        if not days:
            return
        self._conform(df).write.mode("overwrite").parquet(f"{self.path}/_rewrite/rows")
        self._files.write_json(f"{self.path}/_rewrite/days.json", sorted(days))
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending rewrite. Call this before planning another one."""
        days = self._files.read_json(f"{self.path}/_rewrite/days.json")
        if not days:
            return
        staged_df = self._read(f"{self.path}/_rewrite/rows")
        self.overwrite_days(staged_df)
        empty_writer = create_empty_df(self.spark, self.schema).write.mode("overwrite")
        for day in set(days) - set(self.days_of(staged_df)):
            empty_writer.parquet(f"{self.path}/{self.day_column}={day}")
        self._files.write_json(f"{self.path}/_rewrite/days.json", [])
        empty_writer.parquet(f"{self.path}/_rewrite/rows")

    def days_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct days in a subset of this table as ISO strings, one per partition."""
        return [str(row[0]) for row in df.select(self.day_column).distinct().collect()]

    def widen(self, columns: Mapping[str, DataType]) -> None:
        """Add any new `columns` to the schema. Existing files are unchanged and read them as null."""
        new_columns = {
            name: dtype
            for name, dtype in columns.items()
            if name not in self.schema.names
        }
        if new_columns:
            self.schema = self._save_schema(
                StructType([*self.schema, *build_schema(new_columns)])
            )

    def _supersede(self, commit: str) -> None:
        stream = commit.partition("@")[0]
        previous_commit = self._own_commits.get(stream, commit)
        if previous_commit != commit:
            self._files.remove_own(f"{self.path}/_commits/{previous_commit}")
        self._own_commits[stream] = commit

    def _read(self, path: str) -> DataFrame:
        read_schema = StructType(list(self.schema)).add(self.day_column, DateType())
        return self.spark.read.schema(read_schema).parquet(path)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(name for name in self.schema.names if name in df.columns), self._day
        )

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Repartition by day to reduce the number of files per partition.

        The rebalance hint splits a day that is too large for one task. Small inputs skip it because
        it would coalesce them into a single task that opens every output file sequentially.
        """
        if estimate_size_bytes(df) < _SMALL_INPUT_BYTES:
            parallelism = self.spark.sparkContext.defaultParallelism
            return self._conform(df).repartition(min(parallelism, 64), self.day_column)
        return self._conform(df).hint("rebalance", self.day_column)

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = df.write.partitionBy(self.day_column).mode("overwrite")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(path)

    def _save_schema(self, schema: StructType) -> StructType:
        version = len(self._files.names(f"{self.path}/_schema")) + 1
        self._files.write_json(
            f"{self.path}/_schema/{version:06d}.json", schema.jsonValue()
        )
        return schema


def _read_saved_schema(fs: Files, path: str) -> StructType | None:
    for name in reversed(fs.names(f"{path}/_schema")):
        if schema_json := fs.read_json(f"{path}/_schema/{name}"):
            return StructType.fromJson(schema_json)
    return None


def open_raw_log(spark: SparkSession, lake: str, spec: TableSpec) -> DatePartitionedLog:
    """Open a source table's change log in the `lake` folder, partitioned by commit day."""
    return DatePartitionedLog(
        spark, table_path(lake, spec.raw_name), spec.raw_schema, "_source_ts"
    )


def read_evolved_raw(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table's change log, including any columns added by schema evolution."""
    fs = Files(spark, data_dir)
    path = table_path(data_dir, spec.raw_name)
    evolved_schema = None if fs.is_file(path) else _read_saved_schema(fs, path)
    return read_table(spark, data_dir, spec.raw_name, evolved_schema or spec.raw_schema)


def prepare_copy(
    spark: SparkSession, data_dir: str, lake: str, spec: TableSpec
) -> tuple[DataFrame, DatePartitionedLog]:
    """Return the source rows in `data_dir` and a target log in `lake`, both with evolved columns."""
    if Files(spark, data_dir).qualified(data_dir) == Files(spark, lake).qualified(lake):
        raise ValueError(f"the target must differ from the data folder {data_dir}")
    source_df = read_evolved_raw(spark, data_dir, spec)
    log = open_raw_log(spark, lake, spec)
    log.widen({field.name: field.dataType for field in source_df.schema})
    return source_df, log


def copy_of_raw_log(
    spark: SparkSession, data_dir: str, lake: str, spec: TableSpec
) -> DatePartitionedLog:
    """Return an appendable log in `lake` containing at least the rows of the log in `data_dir`.

    If the source files have changed, rows missing from the copy are appended.
    """
    source_df, log = prepare_copy(spark, data_dir, lake, spec)
    source_bytes = Files(spark, data_dir).size(table_path(data_dir, spec.raw_name))
    fingerprint = hashlib.sha256(
        f"{sorted(source_df.inputFiles())}{source_bytes}".encode()
    )
    commit = f"copy-{fingerprint.hexdigest()[:32]}"
    if commit not in log.commits():
        existing_df = log.read().select(*source_df.columns)
        log.append(
            source_df.exceptAll(existing_df) if existing_df.inputFiles() else source_df,
            commit,
        )
    return log


def sync_raw_log_mirror(
    spark: SparkSession, data_dir: str, lake: str, spec: TableSpec
) -> DatePartitionedLog:
    """Sync and return a rewritable log in `lake`, recopying partitions that changed in `data_dir`."""
    source_df, log = prepare_copy(spark, data_dir, lake, spec)
    log.mirror(source_df)
    return log


def open_commit_log(spark: SparkSession, lake: str) -> DatePartitionedLog:
    """Open the log of the ingest job's commits to the raw tables in the `lake` folder."""
    schema = build_schema({**COMMIT_COLUMNS, "batch": IntegerType()})
    return DatePartitionedLog(spark, table_path(lake, COMMITS), schema, "committed_at")


def open_dead_letter_log(spark: SparkSession, lake: str) -> DatePartitionedLog:
    """Open the log of rejected messages in the `lake` folder, partitioned by arrival day."""
    schema = build_schema({**MESSAGE_COLUMNS, "reason": STRING})
    return DatePartitionedLog(spark, table_path(lake, DEAD_LETTERS), schema, "msg_ts")
