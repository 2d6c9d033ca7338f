"""Detect and redact credentials, including in nested URL, Unicode, base64 and compressed layers.

Each text is decoded with a worklist until no new layers appear (`layers.py`). Every layer is
scanned, and matches are mapped back to code point offsets in the original text. This takes one scan
and no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowtide.llm.frames import document_text
from rowtide.llm.layers import decode_layers

# The `kind` reported for a span that exceeds the decode budget and so cannot be verified as safe.
UNDECODED = "undecoded"
PLACEHOLDER = "[REDACTED]"
# Base limit on decoded characters per text; a multiple of the text's length is added to it.
DECODE_BUDGET = 2**24

_EXPANSION_FACTOR = 16
_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encodings": pa.list_(pa.string()),
        }
    )
)


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of secret.

    Reports leftmost, non-overlapping matches of `pattern` whose capture `group` has at least
    `min_chars` characters.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


DETECTORS = (
    Detector(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=12,
        group=2,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)


def find_secrets(
    text: str, detectors: Sequence[Detector], decode_budget: int
) -> list[dict]:
    """Return the secrets in `text`, ordered by start offset, detector and end offset.

    A secret found in several layers is reported once, with its shortest chain of encodings.
    """
    kinds = [*(detector.kind for detector in detectors), UNDECODED]
    findings = {}
    for layer in decode_layers(text, decode_budget + _EXPANSION_FACTOR * len(text)):
        spans = [
            (kind_idx, match.span())
            for kind_idx, detector in enumerate(detectors)
            for match in re.finditer(detector.pattern, layer.text)
            if len(match[detector.group]) >= detector.min_chars
        ]
        if layer.oversized:
            spans.append((len(detectors), (0, len(layer.text))))
        for kind_idx, span in spans:
            start, end, encodings = layer.trace(*span)
            key = (start, kind_idx, end)
            findings[key] = min(findings.get(key, encodings), encodings, key=len)
    return [
        {"kind": kinds[kind_idx], "start": start, "end": end, "encodings": encodings}
        for (start, kind_idx, end), encodings in sorted(findings.items())
    ]


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    decode_budget: int = DECODE_BUDGET,
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start`, `end` and `encodings` of matches in `text`.

    Spans cover the whole match and use zero-based, end-exclusive code point offsets. `encodings` is
    empty for a plaintext match. A match inside compressed data spans the entire compressed payload.
    Decompression bombs are reported as `UNDECODED` rather than skipped.

    Null or empty text has no secrets. Rows are scanned independently and without truncation, and an
    existing `secrets` column is overwritten.
    """

    @F.arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(t.as_py(), detectors, decode_budget) for t in texts],
            _SECRETS_TYPE,
        )

    return docs.withColumn("secrets", scan_batch(document_text()))


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    placeholder: str = PLACEHOLDER,
    decode_budget: int = DECODE_BUDGET,
) -> DataFrame:
    """Replace each span of `text` reported by `scan_secrets` with `placeholder`, merging overlaps.

    Texts without secrets (including nulls) and all other columns are unchanged.
    """

    def redact_text(text: str) -> str | None:
        clean_parts, position = [], 0
        for secret in find_secrets(text, detectors, decode_budget):
            if secret["start"] >= position:
                clean_parts.append(text[position : secret["start"]])
            position = max(position, secret["end"])
        return (
            placeholder.join([*clean_parts, text[position:]]) if clean_parts else None
        )

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array([redact_text(text.as_py()) for text in texts], pa.string())

    return docs.withColumn("text", F.coalesce(redact_batch(document_text()), "text"))
