"""Heuristic quality filters: a table of thresholds compiled into a single projection.

Every signal is a built-in Spark expression over the text, so evaluating a corpus takes one scan,
with no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.structs import let, named_struct
from rowtide.llm.frames import (
    WHITESPACE_CHARS,
    document_text,
    with_struct_fields,
    split_words,
)

REPEAT_WINDOW = 5

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec",
    "es": "de la que el en y los del se las por un para con no una su al es lo",
}


@dataclass(frozen=True)
class Threshold:
    """A text of at least `min_words` words fails if its `signal` is below `low` or above `high`."""

    signal: str
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0

    def broken(self, signals: Column) -> Column:
        out_of_range = ~signals[self.signal].between(self.low, self.high)
        return out_of_range & (signals["n_words"] >= self.min_words)


THRESHOLDS = (
    Threshold("n_words", low=10),
    Threshold("mean_word_length", low=2, high=20),
    Threshold("symbol_ratio", high=0.2),
    Threshold("capitals_ratio", high=0.5),
    Threshold("stop_word_ratio", low=0.02, min_words=100),
    Threshold("repeat_word_ratio", high=0.2),
    Threshold("dup_line_ratio", high=0.5, min_words=50),
    Threshold("bullet_line_ratio", high=0.9, min_words=50),
    Threshold("ellipsis_line_ratio", high=0.5, min_words=50),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add quality counts and ratios, `failed_rules`, and `kept` (true if no rule failed).

    Null text is treated as empty. Ratios with a zero denominator are null, and a null signal never
    fails a rule. `stop_word_ratio` is null unless a `lang` column holds a language in `stop_words`.
    Rows are evaluated independently and without truncation. Existing columns with the same names as
    the output columns are overwritten.
    """
    return with_struct_fields(docs, _build_quality_result(docs, thresholds, stop_words))


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, without adding columns."""
    return docs.filter(_build_quality_result(docs, thresholds, stop_words)["kept"])


def _build_quality_result(
    docs: DataFrame, thresholds: Sequence[Threshold], stop_words: Mapping[str, str]
) -> Column:
    language = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")

    def apply_thresholds(signals: Column) -> Column:
        violations = F.array(
            *(F.when(rule.broken(signals), rule.signal) for rule in thresholds)
        )
        failed = F.array_compact(violations.cast("array<string>"))
        return signals.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    def split_text(text: Column) -> Column:
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        )
        return named_struct(text=text, words=split_words(text), lines=lines)

    counts = let(
        let(document_text(), split_text),
        lambda parts: _compute_counts(parts, language, stop_words),
    )
    return let(let(counts, _compute_signals), apply_thresholds)


def _compute_counts(
    parts: Column, language: Column, stop_words: Mapping[str, str]
) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    # Count stop words from all configured languages so a wrong language label doesn't fail a text.
    all_stop_words = sorted(
        {word for word_list in stop_words.values() for word in word_list.split()}
    )
    stop_word_count = F.size(F.filter(words, lambda word: word.isin(all_stop_words)))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]{2,}")),
        "n_stop_words": F.when(language.isin(list(stop_words)), stop_word_count),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda s: s.endswith("...") | s.endswith("…"))
        ),
    }
    return named_struct(
        **{name: count.cast("bigint") for name, count in counts.items()}
    )


def _compute_signals(counts: Column) -> Column:
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbol_ratio": ("n_symbols", "n_words"),
        "capitals_ratio": ("n_capitals", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    return named_struct(
        **{name: counts[name] for name in count_fields},
        **{
            name: F.try_divide(counts[num], counts[denom])
            for name, (num, denom) in ratios.items()
        },
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once, in O(n log n).

    Each n-gram is packed into a bigint (hash in the high bits, start index in the low bits), so
    sorting makes duplicates adjacent. Only n-grams that share a hash are then expanded to strings
    and compared exactly.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def pack_key(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(get_ngram(start)).cast("bigint"), 32) + start

    def expand_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return named_struct(window=F.array_join(get_ngram(start), " "), start=start)

    def count_covered_words(starts: Column) -> Column:
        strides = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(strides, F.lit(0), lambda total, stride: total + stride)

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = _find_duplicates_by_key(
        F.transform(start_words, pack_key), lambda key: F.shiftright(key, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, expand_key), lambda ngram: ngram["window"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate `key`. Sorting the items must order them by `key` first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
