"""Read the tables of a data folder, each stored as `NAME.parquet` (a file or a folder).

The ingest job writes its raw tables under the same names, so its target is also a data folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from rowtide.operators.frames import union_all
from rowtide.runtime import estimate_size_bytes
from rowtide.specs import (
    BIGINT,
    METADATA_COLUMNS,
    STRING,
    TIMESTAMP,
    TableSpec,
    build_schema,
)

MESSAGES = "change_messages"
ENVELOPES = "change_envelopes"
COMMITS = "table_commits"
_SPLIT_BYTES = 64 * 2**20

MESSAGE_COLUMNS = {
    "msg_key": BinaryType(),
    "msg_value": BinaryType(),
    "topic": STRING,
    "msg_partition": IntegerType(),
    "msg_offset": BIGINT,
    "msg_ts": TIMESTAMP,
}

COMMIT_COLUMNS = {
    "commit_id": BIGINT,
    "table_name": STRING,
    "committed_at": TIMESTAMP,
    "commit_kind": STRING,
    "summary": build_schema(
        {"added_records": BIGINT, "added_files": BIGINT, "added_bytes": BIGINT}
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with exactly the columns in `schema`, or infer the schema if none is given."""
    if schema is None:
        return spark.read.parquet(table_path(data_dir, name))
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


def read_raw(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table's full change log, including deletes and replayed changes."""
    return read_table(spark, data_dir, spec.raw_name, spec.raw_schema)


def read_change_metadata(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec]
) -> DataFrame:
    """Union the key and metadata columns of several change logs, labeled by `raw_table`."""
    return union_all(
        read_raw(spark, data_dir, spec).select(
            F.lit(spec.raw_name).alias("raw_table"), *spec.keys, *METADATA_COLUMNS
        )
        for spec in specs
    )


def read_dump(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a full export of a source table."""
    return read_table(spark, data_dir, f"{spec.name}_dump", spec.schema)


def read_messages(
    spark: SparkSession, data_dir: str, name: str = MESSAGES
) -> DataFrame:
    """Read a broker log, one row per message."""
    return read_table(spark, data_dir, name, build_schema(MESSAGE_COLUMNS))


def read_payloads(
    spark: SparkSession, data_dir: str, name: str = MESSAGES
) -> DataFrame:
    """Read a broker log, repartitioning it if needed to parse its payloads in parallel."""
    messages = read_messages(spark, data_dir, name)
    return repartition_for_parsing(messages, estimate_size_bytes(messages))


def repartition_for_parsing(messages: DataFrame, input_bytes: int) -> DataFrame:
    """Repartition messages if their files are too small to give every core an input split.

    JSON compresses well and parsing costs ten times as much as a shuffle, so a few row groups would
    otherwise bottleneck the job on a few cores. Large inputs are parsed without a shuffle.
    """
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    if input_bytes >= parallelism * _SPLIT_BYTES:
        return messages
    return messages.repartition("msg_partition", "msg_offset")


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the storage layer's commit log, one row per commit."""
    return read_table(spark, data_dir, COMMITS, build_schema(COMMIT_COLUMNS))
