"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.folds import SUM
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.operators.timeline import Timeline

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# A key is split once it exceeds its fair share of a shuffle partition, down to this many rows.
_MIN_ROWS_PER_SPLIT = 128


def document_text() -> Column:
    """Return the `text` column, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def text_key() -> Column:
    """Hash `text` to distinguish rows with the same `doc_id` but different texts."""
    return F.xxhash64("text").alias("text_key")


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except `names` (case-insensitive), quoted to allow special characters."""
    excluded = {name.lower() for name in names}
    escaped = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [F.col(f"`{name}`") for name in escaped]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, replacing same-named ones. It is evaluated once per row."""
    names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, *names), F.inline(F.array(struct_col)))


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` with one row per key, salting hot keys.

    Hot keys are found by sampling `facts` or, if that is expensive, a `proxy_df` with similar keys.
    """
    hot_keys = find_hot_keys(
        facts if proxy_df is None else proxy_df, keys, min_share=_MIN_ROWS_PER_SPLIT
    )
    return lookup_join(facts, dimension, keys, how, hot_keys)


def with_group_count(df: DataFrame, output_col: str, keys: Sequence[str]) -> DataFrame:
    """Add the row count of each group of `keys` in one shuffle. Keys must be non-null.

    Rows with a hot key are not shuffled. The number of hot keys is bounded, so their counts are
    broadcast.
    """
    group_count = F.count("*").over(Window.partitionBy(*keys))
    hot_keys = find_hot_keys(df, keys, min_share=_MIN_ROWS_PER_SPLIT)
    if not hot_keys:
        return df.withColumn(output_col, group_count)
    hot_df = df.filter(hot_keys.holds(keys))
    cold_df = df.filter(~hot_keys.holds(keys))
    counts = F.broadcast(hot_df.groupBy(*keys).agg(F.count("*").alias(output_col)))
    return cold_df.withColumn(output_col, group_count).unionByName(
        hot_df.join(counts, list(keys))
    )


def with_offset(
    df: DataFrame,
    output_col: str,
    size: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of `size` per key, range-partitioning hot keys by `order_by`."""
    timeline = Timeline(df, keys, order_by, _MIN_ROWS_PER_SPLIT)
    summed = timeline.scan(df, before={output_col: (SUM, size.cast("bigint"))})
    return summed.withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def select_documents(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return one row of `docs` per (`doc_id`, `text_key`) in `selection`, which lists each once.

    Rows that match on both are duplicates, and a hash of the other columns breaks the tie. They
    are partially deduplicated before the texts are shuffled, and the join reuses that shuffle.
    """
    # Keep the join keys non-null, since a null-safe join would add another shuffle.
    doc_id = F.col("doc_id").cast("bigint")
    id_cols = [
        doc_id.isNull().alias("unnamed"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
    ]
    keys = ["unnamed", "id", "text_key"]
    df = docs.select(
        *id_cols,
        text_key(),
        F.xxhash64(F.to_json(F.struct(*columns_except(docs, "text")))).alias("draw"),
        F.struct(*columns_except(docs)).alias("row"),
    )
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy("draw"))
    )
    selected_keys = selection.select(*id_cols, "text_key")
    return ranked.filter(F.col("rank") == 1).join(selected_keys, keys).select("row.*")
