"""Find license notices by an exact set-similarity join of text blocks with templates.

Tokens are word bigrams. A block matches a template if it contains a given fraction of the
template's tokens. Blocks overlap by half and are twice as long as the longest template, so every
notice is fully contained in some block, regardless of line wrapping or start position.

Tokens are ranked by ascending corpus frequency. To match, a block must contain one of the
template's rarest tokens (prefix filter), have enough tokens (length filter) and have enough
remaining after the first shared one (positional filter). Candidates are verified by exact overlap.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.structs import let, named_struct
from rowtide.llm.frames import document_text
from rowtide.llm.license_texts import PHRASES, TEMPLATES
from rowtide.runtime import materialize

MIN_CONTAINMENT = 0.8

# A sequence of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NOTICES_SCHEMA = "array<struct<first_word: int, label: string, containment: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `mentions` and `notices` per row, with matches in text order.

    A mention holds the `first_word` and `label` of an occurrence of one of `phrases`. A notice
    holds a template's `label` and its `containment` in a matching block, plus that block's
    `first_word`. Word positions are zero-based, and matching is case-insensitive for A-Z.

    Null or empty text has no words or matches. Null ids and duplicate rows are scanned normally,
    and other columns are ignored. Only template tokens, whose count is independent of the corpus,
    are collected or broadcast, and document text is never shuffled.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    tokenized = [(label, _tokenize(text)) for label, text in templates]
    if not tokenized or any(len(words) < 2 for _, words in tokenized):
        raise ValueError("there must be templates, each of two words or more")
    token_sets = [
        (label, {" ".join(pair) for pair in pairwise(words)})
        for label, words in tokenized
    ]
    vocabulary = sorted(set().union(*(tokens for _, tokens in token_sets)))

    matches = F.inline(
        F.array(
            let(
                _tokenize_text_column(), lambda w: _find_matches(w, vocabulary, phrases)
            )
        )
    )
    scanned = docs.select("doc_id", matches).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scanned = materialize(scanned, "license-tokens")

    hits = scanned.select("row", F.inline("hits"))
    token_counts = dict(hits.groupBy("token").count().collect())
    vocabulary.sort(key=lambda token: token_counts.get(token, 0))
    blocks = _build_candidate_blocks(
        hits, vocabulary, stride=max(len(words) for _, words in tokenized)
    )
    notice = named_struct(
        first_word=F.col("start"), label=F.col("label"), containment=F.col("share")
    )
    notices = (
        _join_templates(blocks, token_sets, vocabulary, min_containment)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )
    return scanned.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("notices", F.array().cast(_NOTICES_SCHEMA)).alias("notices"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        _WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _tokenize_text_column() -> Column:
    lowercased = F.translate(document_text(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _find_matches(
    words: Column, vocabulary: Sequence[str], phrases: Mapping[str, str]
) -> Column:
    """Return a struct of the word count, phrase mentions and template token positions.

    Other tokens cannot contribute to an overlap, so the rest of the text is dropped here.
    """
    phrase_labels = {
        " ".join(_tokenize(phrase)): label for phrase, label in phrases.items()
    }
    first_words = sorted(
        {text.partition(" ")[0] for text in (*vocabulary, *phrase_labels)}
    )

    def get_ngram(pos: Column, length: int) -> Column:
        return F.array_join(F.slice(words, pos + 1, length), " ")

    def find_mentions(pos: Column) -> Column:
        labels = (
            F.when(get_ngram(pos, phrase.count(" ") + 1) == phrase, label)
            for phrase, label in phrase_labels.items()
        )
        labels = F.array_compact(F.array(*labels).cast("array<string>"))
        return F.transform(
            labels, lambda label: named_struct(first_word=pos, label=label)
        )

    def build_result(positions: Column) -> Column:
        phrase_first_words = [phrase.partition(" ")[0] for phrase in phrase_labels]
        phrase_positions = F.filter(
            positions, lambda pos: words[pos].isin(phrase_first_words)
        )
        tokens = F.transform(
            positions, lambda pos: named_struct(place=pos, token=get_ngram(pos, 2))
        )
        return named_struct(
            n_words=F.size(words).cast("bigint"),
            mentions=F.flatten(F.transform(phrase_positions, find_mentions)),
            hits=F.filter(tokens, lambda hit: hit["token"].isin(list(vocabulary))),
        )

    positions = F.transform(
        words, lambda word, pos: F.when(word.isin(first_words), pos)
    )
    return let(F.array_compact(positions), build_result)


def _build_candidate_blocks(
    hits: DataFrame, ranked_tokens: Sequence[str], stride: int
) -> DataFrame:
    """Return `row`, `start` and ascending token `ranks` for each block containing a hit."""
    ranks = pa.table(
        {
            "token": ranked_tokens,
            "rank": pa.array(range(len(ranked_tokens)), pa.int32()),
        }
    )
    block_start = F.col("place") - F.col("place") % stride
    return (
        hits.join(F.broadcast(hits.sparkSession.createDataFrame(ranks)), "token")
        .withColumn("start", F.explode(F.array(block_start - stride, block_start)))
        .filter(F.col("start") >= 0)
        .groupBy("row", "start")
        .agg(F.sort_array(F.collect_set("rank")).alias("ranks"))
    )


def _join_templates(
    blocks: DataFrame,
    token_sets: Sequence[tuple[str, set[str]]],
    ranked_tokens: Sequence[str],
    min_containment: float,
) -> DataFrame:
    """Return one row per matching block-template pair, with `label` and containment (`share`)."""
    rank_by_token = {token: rank for rank, token in enumerate(ranked_tokens)}
    templates, prefixes = [], []
    for template_id, (label, tokens) in enumerate(token_sets):
        ranks = sorted(rank_by_token[token] for token in tokens)
        min_overlap = math.ceil(Fraction(str(min_containment)) * len(ranks))
        templates.append({"template": template_id, "label": label, "wanted": ranks})
        prefix = ranks[: len(ranks) - min_overlap + 1]
        prefixes += [
            {"rank": rank, "template": template_id, "needed": min_overlap}
            for rank in prefix
        ]
    templates, prefixes = (
        F.broadcast(blocks.sparkSession.createDataFrame(pa.Table.from_pylist(rows)))
        for rows in (templates, prefixes)
    )

    length_filter = F.size("ranks") >= F.col("needed")
    positional_filter = F.size("ranks") - F.col("position") >= F.col("needed")
    probes = blocks.select("*", F.posexplode("ranks").alias("position", "rank"))
    candidates = probes.join(prefixes, "rank").filter(length_filter & positional_filter)
    overlap = F.array_intersect("ranks", F.col("wanted").cast("array<int>"))
    # Emit each pair only for its rarest shared token, so no deduplication is needed.
    return (
        candidates.join(templates, "template")
        .filter(
            (F.array_min(overlap) == F.col("rank"))
            & (F.size(overlap) >= F.col("needed"))
        )
        .withColumn("share", F.size(overlap) / F.size("wanted"))
    )
