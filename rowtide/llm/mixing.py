"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, concatenated and split into blocks with a fixed
word count. Slot `n` is assigned to the source whose cumulative weight interval contains the
fractional part of `n` times the golden ratio, so any range of consecutive slots approximates the
target mix. A source's `k`th slot receives its `k`th block.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.batches import sizes_to_offsets
from rowtide.llm.frames import (
    WHITESPACE_CHARS,
    document_text,
    columns_except,
    text_key,
    with_offset,
    split_words,
)
from rowtide.operators.frames import join_null_safe
from rowtide.runtime import materialize

MAX_EPOCHS = 3
BLOCK_WORDS = 2048
# Per-source weights are set on the driver, so the number of sources must be bounded.
MAX_SOURCES = 1_000_000

# The golden ratio's fractional part, in units of 2^-64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_key", "source")

Source = str | None


@dataclass(frozen=True)
class Mix:
    """The sampling plan and training order for a mix of sources.

    `documents` has one row per input row: `doc_id`, `text_key`, `source`, `size` in words,
    `source_size`, the source's `target` and `whole_epochs`, `taken` (words sampled, including
    repeats) and `first_slot`.

    `schedule` has one row per document segment in a block: `slot`, `offset` in the block, `doc_id`,
    `source`, `epoch`, `first_word` and `words`. Sort by slot and offset for training.

    `copies` has one row per epoch in which at least half of a document is sampled: `doc_id`,
    `text_key`, `source`, `epoch`, and its starting `slot` and `offset`.
    """

    documents: DataFrame
    schedule: DataFrame
    copies: DataFrame
    seed: int


def list_sources(docs: DataFrame) -> list[Source]:
    """Return the distinct `source` values sorted by code point, nulls last."""
    sources = [
        row["source"] for row in _collect_per_source(docs.select("source").distinct())
    ]
    return sorted(sources, key=lambda source: (source is None, source))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate `total` by weight, capping sources at `max_epochs` and redistributing the excess."""
    if min(weights, default=0) < 0:
        raise ValueError("a weight must not be negative")
    weights = [Fraction(weight) for weight in weights]
    targets = [0.0] * len(sizes)
    budget = Fraction(total)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / weights[i]):
        target = min(budget * weights[i] / remaining_weight, max_epochs * sizes[i])
        targets[i], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - weights[i],
        )
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Sample `fraction` of the corpus's word count, allocated to each `source` by weight.

    Each source meets its target to the nearest word and uses all its documents before repeating
    any. Null is a valid source; sources without a weight contribute nothing. Null or empty text has
    size 0 and is never sampled. Null ids and duplicate rows count as separate documents. Other
    columns are ignored. The result depends on the rows and `seed`, not on their partitioning.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint"),
        text_key(),
        F.col("source").cast("string"),
        F.size(split_words(document_text())).cast("bigint").alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")

    totals = _collect_per_source(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    )
    totals.sort(key=lambda row: (row["source"] is None, row["source"]))
    sources = [row["source"] for row in totals]
    sizes = [row["size"] for row in totals]
    source_weights = [weights.get(source, 0) for source in sources]
    targets = compute_capped_targets(
        sizes, source_weights, Fraction(fraction) * sum(sizes), max_epochs
    )
    quotas = [round(target) for target in targets]
    block_offsets = sizes_to_offsets(
        [math.ceil(quota / block_words) for quota in quotas]
    )
    plan = {
        "source": pa.array(sources, pa.string()),
        "lane": pa.array(range(len(sources)), pa.int32()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(targets, pa.float64()),
        "quota": pa.array(quotas, pa.int64()),
        "whole_epochs": pa.array(
            [q // max(size, 1) for q, size in zip(quotas, sizes)], pa.int64()
        ),
        "spare_slot": pa.array(block_offsets[-1] + block_offsets[:-1], pa.int64()),
    }
    source_plan = F.broadcast(spark.createDataFrame(pa.table(plan)))
    planned_docs = join_null_safe(doc_sizes, source_plan, ["source"], "inner")

    # The sequence can leave a source a slot or two short. Append those blocks to the schedule.
    slot = F.coalesce("slot", F.col("spare_slot") + F.col("block"))
    segments = _split_into_blocks(planned_docs, block_words, seed)
    segments = segments.join(_slots(spark, block_offsets), ["lane", "block"], "left")
    segments = segments.withColumn("slot", slot)

    doc_usage = segments.groupBy("row").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("slot")
    )
    documents = planned_docs.join(doc_usage, "row", "left").select(
        *(
            "doc_id",
            "text_key",
            "source",
            "size",
            "source_size",
            "target",
            "whole_epochs",
        ),
        F.coalesce("taken", F.lit(0)).alias("taken"),
        F.col("slot").alias("first_slot"),
    )
    schedule = segments.select(
        "slot", "offset", "doc_id", "source", "epoch", "first_word", "words"
    )
    at_least_half_sampled = 2 * (F.col("end") - F.col("start")) >= F.col("size")
    copies = segments.filter((F.col("first_word") == 0) & at_least_half_sampled)
    return Mix(
        documents,
        schedule,
        copies.select(*_DOCUMENT_KEY_COLUMNS, "epoch", "slot", "offset"),
        seed,
    )


def schedule_whole_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the same rows as `take_whole_documents`, sorted by starting slot and offset.

    This interleaves the sources and spreads a document's repeats over its source's epochs, at the
    cost of shuffling the text. When written, the output files follow this order by file name.
    """
    rows = _with_document_keys(docs)
    copies = materialize(mix.copies, "copies")
    join_keys = list(_DOCUMENT_KEY_COLUMNS)
    key_counts = mix.documents.filter(F.col("size") > 0).groupBy(*join_keys).count()
    if not key_counts.filter(F.col("count") > 1).isEmpty():
        # Rank rows with the same id, text and source so they join one-to-one within each epoch.
        tie_breakers = _tie_breakers()
        rows = materialize(rows.withColumns(tie_breakers), "twins")
        rows = with_offset(rows, "rank", F.lit(1), join_keys, list(tie_breakers))
        copies = with_offset(
            copies, "rank", F.lit(1), [*join_keys, "epoch"], ["slot", "offset"]
        )
        join_keys = [*join_keys, "rank"]
    return (
        join_null_safe(rows, copies, join_keys, "inner")
        .orderBy("slot", "offset")
        .select("row.*")
    )


def take_whole_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `mix` samples it.

    `mix` must be built from `docs`. A source's last document may be partially sampled; it is
    included if at least half is sampled. Only the counts follow the mix; to also apply its order,
    use `schedule_whole_documents`.

    Each source contributes a number of full epochs, then its documents up to a shuffle key cutoff
    in the next epoch. Both values are broadcast per source, so rows are replicated without a
    shuffle. Rows with the same id and text are shuffled and ranked only if a cutoff splits them.
    """
    cutoffs = materialize(_compute_source_cutoffs(mix), "endings")
    rows = join_null_safe(
        _with_document_keys(docs), F.broadcast(cutoffs), ["source"], "inner"
    )
    shuffle_key = _shuffle_key(mix.seed, "whole_epochs")
    num_copies = F.col("whole_epochs") + F.when(
        shuffle_key <= F.col("last_draw"), 1
    ).otherwise(0)
    sampled = rows.select(F.inline(F.array_repeat("row", num_copies.cast("int"))))
    if cutoffs.filter(F.isnotnull("tie")).isEmpty():
        return sampled

    tie_breakers = _tie_breakers()
    tied = materialize(
        rows.filter(shuffle_key == F.col("tie.draw")).withColumns(tie_breakers), "ties"
    )
    ranked = with_offset(tied, "rank", F.lit(1), ["source"], list(tie_breakers))
    return sampled.union(
        ranked.filter(F.col("rank") < F.col("tie.chosen")).select("row.*")
    )


def _with_document_keys(docs: DataFrame) -> DataFrame:
    """Return each non-blank document as a `row` struct alongside its join keys."""
    return docs.filter(document_text().rlike(f"[^{WHITESPACE_CHARS}]")).select(
        F.col("doc_id").cast("bigint"),
        text_key(),
        F.col("source").cast("string"),
        F.struct(*columns_except(docs)).alias("row"),
    )


def _tie_breakers() -> dict[str, Column]:
    return {
        "content": F.xxhash64(F.to_json("row")),
        "place": F.monotonically_increasing_id(),
    }


def _shuffle_key(seed: int, epoch_column: str) -> Column:
    """Return the pseudorandom sort key that orders documents within an epoch."""
    return F.xxhash64(F.lit(seed), epoch_column, "doc_id", "text_key")


def _compute_source_cutoffs(mix: Mix) -> DataFrame:
    """Compute the cutoff for each `source` in the partial epoch after its `whole_epochs`.

    Rows with a shuffle key up to `last_draw` are sampled once more. If the cutoff falls among rows
    with the same key, `tie.chosen` of the rows with key `tie.draw` are also sampled.
    """
    extra_words = F.col("taken") - F.col("whole_epochs") * F.col("size")
    key_counts = (
        mix.documents.filter(F.col("size") > 0)
        .groupBy(
            "source",
            "whole_epochs",
            _shuffle_key(mix.seed, "whole_epochs").alias("draw"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(2 * extra_words >= F.col("size")).alias("chosen"),
        )
    )
    num_sampled = F.col("chosen")
    num_rows = F.col("rows")
    return key_counts.groupBy("source", "whole_epochs").agg(
        F.max(F.when(num_sampled == num_rows, F.col("draw"))).alias("last_draw"),
        F.max(
            F.when(num_sampled.between(1, num_rows - 1), F.struct("draw", "chosen"))
        ).alias("tie"),
    )


def _collect_per_source(df: DataFrame) -> list:
    rows = df.take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    return rows


def _slots(spark: SparkSession, block_offsets: np.ndarray) -> DataFrame:
    """Generate one `slot` per block, with its source index (`lane`) and rank in it (`block`)."""
    num_blocks = int(block_offsets[-1])

    @F.arrow_udf("int")
    def assign_source(slots: pa.Array) -> pa.Array:
        points = (
            slots.to_numpy().astype(np.uint64) * _GOLDEN_GAMMA >> np.uint64(11)
        ) / 2.0**53
        return pa.array(
            np.searchsorted(block_offsets[1:] / num_blocks, points, "right"), pa.int32()
        )

    slots = spark.range(num_blocks).select(
        F.col("id").alias("slot"), assign_source("id").alias("lane")
    )
    return with_offset(
        materialize(slots, "slots"), "block", F.lit(1), ["lane"], ["slot"]
    )


def _split_into_blocks(
    planned_docs: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source per epoch, truncate at its quota and split at block boundaries."""
    epochs = F.sequence(F.lit(0), F.expr("(quota - 1) div source_size"))
    shuffled = (
        planned_docs.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", _shuffle_key(seed, "epoch"))
    )
    spans = with_offset(
        shuffled, "start", F.col("size"), ["lane"], ["epoch", "draw", "row"]
    )
    spans = spans.filter(F.col("start") < F.col("quota"))
    spans = spans.withColumn("end", F.least(F.col("start") + F.col("size"), "quota"))
    blocks = F.expr(
        f"sequence(start div {block_words:d}, (end - 1) div {block_words:d})"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("start", block_start)
    end = F.least("end", block_start + block_words)
    return spans.withColumn("block", F.explode(blocks)).withColumns(
        {
            "offset": start - block_start,
            "first_word": start - F.col("start"),
            "words": end - start,
        }
    )
