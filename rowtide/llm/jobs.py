"""Jobs that run the corpus operators on the tables of a data folder, with production settings.

Each job reports counts and checksums instead of large outputs, so two runs are easy to compare.
Call the operators directly to get the texts, spans and token ids.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.embeddings import find_near_duplicate_vectors
from rowtide.llm.licenses import scan_licenses
from rowtide.llm.mixing import Mix, list_sources, mix_sources
from rowtide.llm.packing import pack_best_fit, chunk_documents
from rowtide.llm.quality import evaluate_quality
from rowtide.llm.secret_scan import scan_secrets
from rowtide.llm.simhash import find_near_duplicates
from rowtide.llm.token_files import read_token_files, write_token_files
from rowtide.llm.tokens import Encoder, vocabulary_path
from rowtide.llm.urls import ALLOW, BLOCK, Rule, filter_urls, extract_visible_text
from rowtide.runtime import resolve_output_folder
from rowtide.sources.dataset import read_table

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or whose notices it contains.

    `score` is the highest containment of any notice, or 1 if a license is mentioned by name.
    """

    def join_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    mention_score = (F.size("mentions") > 0).cast("double")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.first_word").cast("bigint").alias("first_word"),
        F.array_max("mentions.first_word").cast("bigint").alias("last_word"),
        join_labels(F.col("mentions.label")).alias("base_labels"),
        join_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.greatest(mention_score, F.array_max("notices.containment")).alias("score"),
    )


def build_weighted_mix(docs: DataFrame) -> Mix:
    """Build a source mix the same size as the corpus, weighted by `SOURCE_WEIGHTS`."""
    return mix_sources(docs, dict(zip(list_sources(docs), cycle(SOURCE_WEIGHTS))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the source mix."""
    documents = build_weighted_mix(read_table(spark, data_dir, "documents")).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def build_document_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split each document into chunks, with their token `ids` and a checksum of those ids."""
    encoder = Encoder(
        docs.sparkSession, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return chunk_documents(docs, encoder, end_id=0).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's placement in the packed sequences, with a checksum of its token ids."""
    return pack_best_fit(build_document_chunks(docs, tokenizer_dir).drop("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. A page is labelled bad if its text fails a quality rule."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", extract_visible_text(F.col("html")).alias("text")
    )
    is_bad = F.when(F.isnotnull("text"), ~F.col("kept")).alias("is_bad")
    labelled = evaluate_quality(texts).select("page_id", "url", is_bad)
    verdicts = filter_urls(labelled, F.col("is_bad"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def tokenized_documents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read them back and report each one's checksum."""
    output_dir = resolve_output_folder(spark, target)
    encoder = Encoder(spark, vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder, end_id=1
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality; `base_failed` flags documents that are too short or repetitive."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["n_words", "repeat_word_ratio"])
    )
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's plaintext secrets, and list both plaintext and encoded ones."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    def count_plaintext(kind: str) -> Column:
        return F.size(F.filter(plaintext, lambda secret: secret["kind"] == kind)).cast(
            "bigint"
        )

    plaintext = F.filter("secrets", lambda secret: F.size(secret["encodings"]) == 0)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_plaintext(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
