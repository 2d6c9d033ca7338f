"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its output
is materialized as Parquet, so a failure only loses the work of the current stage.
Cheap filters run first to reduce the input to the expensive stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.jobs import build_document_chunks, build_weighted_mix
from rowtide.llm.mixing import schedule_whole_documents
from rowtide.llm.packing import pack_best_fit
from rowtide.llm.quality import drop_low_quality
from rowtide.llm.secret_scan import redact_secrets
from rowtide.llm.simhash import drop_near_duplicates
from rowtide.runtime import materialize
from rowtide.sources.dataset import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. All rows are kept, including those with null text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, preserving their ids.

    Rows are ordered by the mixing schedule, which interleaves the sources.
    """
    return schedule_whole_documents(docs, build_weighted_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including repeated rows, into 2,048-token sequences.

    Each chunk keeps its token `ids`, so training does not need the original text.
    Use `assemble_sequences` to get one row per sequence.
    """
    return pack_best_fit(build_document_chunks(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
