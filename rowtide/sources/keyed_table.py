"""Plain Parquet tables that support upserts by rewriting only the affected partitions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampNTZType

from rowtide.operators.frames import join_null_safe, create_empty_df
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.sources.files import Files
from rowtide.sources.staging import StagingArea, StagedWrite

# Spark config key for the number of consecutive IDs per partition. Applies only to new tables.
KEYS_PER_RANGE_SETTING = "spark.rowtide.table.keysPerRange"
DEFAULT_KEYS_PER_RANGE = 2**18

_RANGE_COLUMN = "key_range"
_DAYS_PER_RANGE = 32
_STRING_HASH_BUCKETS = 4
# Range IDs wrap at this value, which caps the number of partitions when keys are sparse.
_PARTITIONS = 4099


class KeyedTable:
    """A table with one row per key, using null-safe key comparison.

    It is partitioned by `key_range`, derived from the first key column: a range of IDs or dates,
    or a hash bucket for strings. Source IDs are sequential and changes affect recent rows, so a
    batch touches few partitions. Only the writer uses this class; consumers read plain Parquet.
    """

    # Optional upsert columns: a delete flag, and a pass-through value that `written_by` returns
    # but that is not stored in the table.
    REMOVED = "_removed"
    REPLACED = "_replaced"

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.keys = list(keys)
        self._files = Files(spark, path)
        self.path = self._files.qualified(path)
        self._staging = StagingArea(spark, self.path, self.path)
        last_write = self._staging.last()
        configured_size = int(
            spark.conf.get(KEYS_PER_RANGE_SETTING, str(DEFAULT_KEYS_PER_RANGE))
        )
        self._keys_per_range = (
            last_write.note["keys_per_range"] if last_write else configured_size
        )

    def exists(self) -> bool:
        return self._staging.last() is not None

    def last_commit(self) -> str | None:
        """Return the commit ID of the latest upsert, if it had one."""
        last_write = self._staging.last()
        return last_write and last_write.note["commit"]

    def written_by(self, commit_id: str) -> DataFrame | None:
        """Return the rows of the latest upsert if it matches `commit_id`, otherwise None."""
        last_write = self._staging.last()
        return (
            self._changes(last_write)
            if last_write and last_write.note["commit"] == commit_id
            else None
        )

    def read(self) -> DataFrame:
        return self._partitions(None)

    def around(self, probe_df: DataFrame) -> DataFrame:
        """Read all rows from the partitions that the first key column of `probe_df` maps to."""
        ranges = probe_df.select(self._range_of(probe_df)).distinct().collect()
        return self._partitions(f"{_RANGE_COLUMN}={row[0]}" for row in ranges)

    def lookup(self, probe_df: DataFrame) -> DataFrame:
        """Inner join on the first key column, which must be unique and non-null in `probe_df`."""
        existing_df = self.around(probe_df)
        join_key = self.keys[:1]
        return lookup_join(
            existing_df,
            probe_df,
            join_key,
            "inner",
            find_hot_keys(existing_df, join_key),
        )

    def upsert(self, df: DataFrame, commit_id: str | None = None) -> DataFrame:
        """Insert, update or delete the rows in `df` and read them back. Keys must be unique."""
        return self._write(df, commit_id, keep_others=True)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self._write(df, None, keep_others=False)

    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the rows in `old_df`, previously read from this table, with `new_df`."""
        row = F.struct(
            *(name for name in new_df.columns if name not in self.keys)
        ).alias("_row")
        combined_df = new_df.select(*self.keys, row).unionByName(
            old_df.select(*self.keys), True
        )
        merged_df = combined_df.groupBy(*self.keys).agg(F.max("_row").alias("_row"))
        self.upsert(
            merged_df.select(*self.keys, "_row.*", F.isnull("_row").alias(self.REMOVED))
        )

    def _write(
        self, df: DataFrame, commit_id: str | None, keep_others: bool
    ) -> DataFrame:
        metadata = {"commit": commit_id, "keys_per_range": self._keys_per_range}
        write = StagedWrite(
            self._staging.begin(), metadata | {"schema": df.schema.jsonValue()}
        )
        partitioned_df = df.withColumn(_RANGE_COLUMN, self._range_of(df))
        partitioned_df.write.partitionBy(_RANGE_COLUMN).parquet(
            f"{write.folder}/changes"
        )
        changes_df = self._changes(write)
        affected_partitions = self._ranges_in(f"{write.folder}/changes")

        output_df = changes_df
        if self.REMOVED in changes_df.columns:
            output_df = changes_df.filter(~F.col(self.REMOVED).eqNullSafe(True))
        output_df = output_df.drop(self.REMOVED, self.REPLACED)
        if self._settled() and keep_others:
            existing_df = self._partitions(affected_partitions)
            changed_keys = changes_df.select(*self.keys)
            output_df = output_df.unionByName(
                join_null_safe(existing_df, changed_keys, self.keys, "anti")
            )
        if affected_partitions:
            rebalanced_df = output_df.withColumn(
                _RANGE_COLUMN, self._range_of(df)
            ).hint("rebalance", _RANGE_COLUMN)
            writer = rebalanced_df.sortWithinPartitions(
                _RANGE_COLUMN, *self.keys
            ).write.partitionBy(_RANGE_COLUMN)
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            writer.parquet(f"{write.folder}/new")
        # Replace partitions that have no remaining rows with empty directories.
        for name in affected_partitions if keep_others else self._ranges_in(self.path):
            self._files.make_folder(f"{write.folder}/new/{name}")
        self._staging.commit(write.folder, write.note)
        return changes_df

    def _settled(self) -> StagedWrite | None:
        """Return the latest committed write after completing any of its pending renames."""
        if last_write := self._staging.last():
            self._staging.finish(last_write)
        return last_write

    def _partitions(self, names: Iterable[str] | None) -> DataFrame:
        """Read the named partitions without listing the others, or all if `names` is None."""
        last_write = self._settled()
        if last_write is None:
            raise FileNotFoundError(f"no table has been saved at {self.path}")
        write_schema = StructType.fromJson(last_write.note["schema"])
        schema = StructType(
            [f for f in write_schema if f.name not in (self.REMOVED, self.REPLACED)]
        )
        folders = (
            [self.path] if names is None else [f"{self.path}/{name}" for name in names]
        )
        return self._rows(
            schema, [folder for folder in folders if self._files.exists(folder)]
        )

    def _changes(self, write: StagedWrite) -> DataFrame:
        return self._rows(
            StructType.fromJson(write.note["schema"]), [f"{write.folder}/changes"]
        )

    def _rows(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders).drop(_RANGE_COLUMN)

    def _ranges_in(self, folder: str) -> list[str]:
        return [
            name
            for name in self._files.names(folder)
            if name.startswith(f"{_RANGE_COLUMN}=")
        ]

    def _range_of(self, df: DataFrame) -> Column:
        key = F.col(self.keys[0])
        key_type = df.schema[self.keys[0]].dataType
        if isinstance(key_type, IntegralType):
            range_id = F.floor(key / self._keys_per_range)
        elif isinstance(key_type, DateType | TimestampNTZType):
            range_id = F.floor(F.unix_date(key.cast("date")) / _DAYS_PER_RANGE)
        else:
            range_id = F.pmod(F.hash(key), F.lit(_STRING_HASH_BUCKETS))
        return F.coalesce(F.pmod(range_id, F.lit(_PARTITIONS)), F.lit(0))
