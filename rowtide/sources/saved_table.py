"""Published tables: plain Parquet directories that are fully overwritten at a stable path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.runtime import resolve_output_folder
from rowtide.sources.files import Files
from rowtide.sources.staging import StagingArea


class SavedTable:
    """A table that exposes exactly one version at `path` to any Parquet reader.

    Readers that listed its files before an overwrite must reload the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = Files(spark, path)
        self.path = self._files.qualified(path)
        parent, _, self._name = self.path.rpartition("/")
        self._staging = StagingArea(spark, self.path, parent)

    def exists(self) -> bool:
        return self._staging.last() is not None

    def built_from(self) -> str | None:
        """Return the source version recorded by the latest overwrite, if any."""
        last_write = self._staging.last()
        return last_write and last_write.note["built_from"]

    def read(self) -> DataFrame:
        last_write = self._staging.last()
        if last_write is None:
            raise FileNotFoundError(f"no table has been saved at {self.path}")
        staged_path = f"{last_write.folder}/new/{self._name}"
        reader = self.spark.read.schema(StructType.fromJson(last_write.note["schema"]))
        return reader.parquet(
            staged_path if self._files.exists(staged_path) else self.path
        )

    def replace(self, df: DataFrame, built_from: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and read it back. `df` may be derived from this table."""
        if self._files.exists(self.path) and not self.exists():
            raise FileExistsError(f"{self.path} is not a table that was saved here")
        staging_dir = self._staging.begin()
        df.write.parquet(f"{staging_dir}/new/{self._name}")
        self._staging.commit(
            staging_dir, {"schema": df.schema.jsonValue(), "built_from": built_from}
        )
        return self.spark.read.schema(df.schema).parquet(self.path)


def publish(df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Overwrite table `name` in the job's output directory with `df` and read it back."""
    spark = df.sparkSession
    return SavedTable(spark, f"{resolve_output_folder(spark, target)}/{name}").replace(
        df
    )
