"""Helpers to configure triggers, start streaming queries and await their termination."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowtide.operators import decode
from rowtide.runtime import cached
from rowtide.sources.broker import StreamOptions, read_message_stream
from rowtide.specs import TableSpec

# Commit ID for the initial load of a job's state tables from the raw logs.
SEED = "seed"


def checkpoint_path(folder: str, job_name: str) -> str:
    """Return the checkpoint location for a job that writes to `folder`."""
    return f"{folder}/_checkpoints/{job_name}"


def run_stream(
    writer: DataStreamWriter, checkpoint: str, options: StreamOptions
) -> None:
    """Run until the source is drained or, if continuous, until the query is stopped."""
    if options.continuous:
        writer = writer.trigger(processingTime=f"{options.flush_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Call `process_batch(batch_df, commit_id)` on each micro-batch, then checkpoint its progress.

    A failed batch is replayed with the same commit ID, so tables can skip writes they have already
    committed. The commit ID includes the query ID, so batches from a new checkpoint cannot be
    mistaken for retries from an old one.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}@{batch_id:010d}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    run_stream(writer, checkpoint, options)


def consume_changes(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    apply_changes: Callable[..., None],
    folder: str,
    options: StreamOptions,
) -> None:
    """For each batch, call `apply_changes` with one raw DataFrame per spec, then the commit ID.

    Each batch is decoded once. Rejected messages are skipped; the ingest job dead-letters them.
    """

    def apply_batch(classified_df: DataFrame, commit_id: str) -> None:
        with cached(classified_df):
            apply_changes(
                *(decode.raw_rows(classified_df, spec) for spec in specs), commit_id
            )

    messages = decode.filter_captured_tables(
        read_message_stream(spark, data_dir, options), specs
    )
    checkpoint = checkpoint_path(folder, "changes")
    for_each_batch(
        decode.classify_messages(messages, specs), apply_batch, checkpoint, options
    )


def append_to_files(
    stream: DataFrame, path: str, checkpoint: str, options: StreamOptions
) -> DataFrame:
    """Append a stream to Parquet using Spark's exactly-once file sink, then read the files back."""
    run_stream(
        stream.writeStream.format("parquet").option("path", path), checkpoint, options
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)
