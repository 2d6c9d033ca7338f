"""Filter URLs with explicit rules, falling back to a learned tree of path templates.

Each host has a tree of path segments, which is generalised from the root down:

1. Variable segments become wildcards: identifiers and numbers are detected by pattern, and rare
   segments by low support.
2. Branches whose bad-label rate does not differ significantly from their siblings' are merged,
   along with their subtrees.

Each leaf is a template. It is blocked if nearly all its labels are bad, with smoothing so that a
small sample cannot block it. Each level is one aggregation across all hosts, so no task holds a
host's whole tree and large hosts are distributed across partitions.

There is no depth limit. Each pass reads only paths with remaining segments and consumes all levels
at which a template cannot split in one step, so path length alone adds no passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.structs import named_struct
from rowtide.llm.frames import lookup, columns_except
from rowtide.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_IDENTIFIER = "(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
_COUNTS = ("urls", "labelled", "bad")
_OUTPUT_COLUMNS = ("host", "path", "rule", "template", "purity", "verdict")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching on the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring templates.

    A segment needs `min_support` URLs to stay literal, and as many labels to be tested against its
    siblings; it is merged if its z-score is within `min_z`. Purity is the bad-label rate smoothed
    with `prior_labels` pseudo-counts, half of them bad. A template is blocked if its purity is at
    least `min_purity`.
    """

    min_support: int = 5
    min_z: float = 2.58
    prior_labels: float = 4.0
    min_purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `template`, `purity` and `verdict` to rows with a `url`.

    `is_bad` is the label, or null if unknown. The longest matching rule takes precedence, with ties
    going to the block rule. If no rule matches, the template determines the verdict, and templates
    without labels are allowed. A null URL, or one without `://`, has an empty host and path.
    Duplicate rows are each counted and get the same verdict. Existing columns with the same names
    as the output columns are overwritten. All other columns go through the shuffle, so drop wide
    ones first.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.select(
        F.struct(*columns_except(pages, *_OUTPUT_COLUMNS)).alias("row"),
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    )
    shape = F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    parsed = materialize(parsed.withColumn("shape", shape), "urls")

    shapes = parsed.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    scored = lookup(
        parsed, _learn_templates(shapes, settings), ["host", "shape"], "inner"
    )
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("fitting", _match_longest_rule(rules)).select(
        *("row.*", "host", "path", "fitting.rule", "template", "purity"),
        F.coalesce("fitting.verdict", template_verdict).alias("verdict"),
    )


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles and comments from HTML, and replace each tag with a newline."""
    hidden_pattern = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    stripped = F.regexp_replace(html, f"{hidden_pattern}|<[^<>]*+>", "\n")
    return F.regexp_replace(
        F.regexp_replace(stripped, r"&(?!amp;)#?\w+;", " "), "&amp;", "&"
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        result = named_struct(
            rule=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_match)


def _learn_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the `template` and `purity` for each `host` and `shape` (normalised path)."""
    # Paths start with a slash, so drop the empty first segment.
    segments = _drop_leading_segments(F.split("shape", "/"), F.lit(1))
    shapes = materialize(
        shapes.withColumns({"rest": segments, "template": F.lit("")}), "shapes"
    )
    is_complete = F.size("rest") == 0
    passes = [shapes]
    while not (pending := passes[-1].filter(~is_complete)).isEmpty():
        passes.append(materialize(_extend_templates(pending, settings), "templates"))
    shapes = reduce(DataFrame.union, passes).filter(is_complete)
    leaf_keys = ["host", "template"]
    purity = (F.sum("bad") + settings.prior_labels / 2) / (
        F.sum("labelled") + settings.prior_labels
    )
    leaves = shapes.groupBy(*leaf_keys).agg(
        F.when(F.sum("labelled") > 0, purity).alias("purity")
    )
    return lookup(shapes.select(*leaf_keys, "shape"), leaves, leaf_keys, "inner")


def _drop_leading_segments(segments: Column, count: Column) -> Column:
    return F.slice(segments, count + 1, F.size(segments))


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move the next segment of `rest` onto each template, as a literal or a wildcard.

    When no test is needed, several segments move at once: all remaining segments as wildcards if
    too few URLs extend the template, and otherwise their longest common prefix.
    """
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    with_segment = shapes.withColumn("segment", F.get("rest", 0))

    def sum_counts(keys: Sequence[str], alias: str, *extra_aggs: Column) -> DataFrame:
        sums = named_struct(**{count: F.sum(count).cast("double") for count in _COUNTS})
        return with_segment.groupBy(*keys).agg(sums.alias(alias), *extra_aggs)

    # The common prefix of the lexicographic min and max paths is common to the whole group.
    segment_matches = F.zip_with(
        F.min("rest"), F.max("rest"), lambda a, b: a.eqNullSafe(b)
    )
    prefix_length = (
        F.array_position(F.array_append(segment_matches, False), False).cast("int") - 1
    )
    parent_totals = sum_counts(parent_keys, "family", prefix_length.alias("shared"))

    branch, parent = F.col("own"), F.col("family")
    sibling_labels = parent["labelled"] - branch["labelled"]
    rate = F.try_divide(parent["bad"], parent["labelled"])
    # Two-proportion z-test of a branch against its siblings, squared and without division.
    residual = branch["bad"] - branch["labelled"] * rate
    variance = (
        rate
        * (1 - rate)
        * branch["labelled"]
        * F.try_divide(sibling_labels, parent["labelled"])
    )
    is_testable = (branch["labelled"] >= settings.min_support) & (
        sibling_labels >= settings.min_support
    )
    is_similar = is_testable & (residual * residual <= settings.min_z**2 * variance)
    segment = F.when(
        (branch["urls"] < settings.min_support) | is_similar, "*"
    ).otherwise(F.col("segment"))

    branches = lookup(
        sum_counts(branch_keys, "own"),
        parent_totals,
        parent_keys,
        "inner",
        with_segment,
    ).select(
        *branch_keys,
        segment.alias("name"),
        "shared",
        (parent["urls"] < settings.min_support).alias("rare"),
    )
    next_segments = (
        F.when(F.col("rare"), F.array_repeat(F.lit("*"), F.size("rest")))
        .when(F.col("shared") > 0, F.slice("rest", 1, F.col("shared")))
        .otherwise(F.array("name"))
    )
    updates = {
        "template": F.concat_ws("/", "template", next_segments),
        "rest": _drop_leading_segments(F.col("rest"), F.size(next_segments)),
    }
    return (
        lookup(with_segment, branches, branch_keys, "inner")
        .withColumns(updates)
        .select(shapes.columns)
    )
