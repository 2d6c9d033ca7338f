"""Format conversations for fine-tuning by assembling them from token ids.

Each role and text is tokenized separately, and reserved ids beyond the vocabulary are inserted
between them. As a result, no token spans a boundary, content cannot inject a marker, and the loss
mask is computed from prefix sums of the segment lengths rather than by searching a rendered string.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.structs import named_struct
from rowtide.llm.batches import sizes_to_offsets, iter_batch_ranges
from rowtide.llm.frames import document_text, with_offset
from rowtide.llm.tokens import TEXT_BYTES_PER_BATCH, Encoder

TURNS_PER_ROW = 256

_TOKENS_PER_BATCH = 2**18
_ROWS_PER_BATCH = 4096
# The six segments of a turn, in order.
_BEGIN, _OPEN_ROLE, _ROLE, _CLOSE_ROLE, _TEXT, _END_TURN = range(6)
_MARKERS = (_BEGIN, _OPEN_ROLE, _CLOSE_ROLE, _END_TURN)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: `begin`, then `open_role`, role, `close_role`, text, `end_turn` for each turn.

    Marker ids are assigned after the vocabulary's, in this order. A marker string that occurs in
    content is escaped with a backslash after its first character, in addition to any already there.
    Nothing else changes, so removing one backslash restores the content.
    """

    begin: str = "<s>"
    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    end_turn: str = "</s>"

    def __post_init__(self):
        markers = astuple(self)
        suffixes = "".join(marker[1:] for marker in markers)
        if any(
            len(marker) < 2 or "\\" in marker or marker[0] in suffixes
            for marker in markers
        ):
            raise ValueError(
                "markers need a first character found inside none, and no backslash"
            )

    def escape(self, text: Column) -> Column:
        pattern = "|".join(rf"\Q{m[0]}\E(?=\\*+\Q{m[1:]}\E)" for m in astuple(self))
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        pattern = "|".join(
            rf"(?<=\Q{m[0]}\E\\)(?=\\*+\Q{m[1:]}\E)" for m in astuple(self)
        )
        return F.regexp_replace(text, rf"\\(?:{pattern})", "")

    def render(self, role: Column, text: Column) -> Column:
        open_role, close_role, end_turn = map(
            F.lit, (self.open_role, self.close_role, self.end_turn)
        )
        return F.concat(open_role, role, close_role, text, end_turn)


def format_conversations(
    turns: DataFrame,
    encoder: Encoder,
    template: ChatTemplate = ChatTemplate(),
    train_on_role: str = "assistant",
    train_on_end_turn: bool = True,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Assemble rows of `conv_id`, `turn`, `role` and `text` into training examples.

    Returns `conv_id`, `part`, the rendered `text`, `ids` and `loss_mask`. The mask is true for the
    texts of `train_on_role` and, with `train_on_end_turn`, the marker after each. A conversation is
    one row with `part` 0, unless it exceeds `turns_per_row` turns. It is then split into
    consecutive parts, which are built in parallel.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    Other columns are ignored.
    """
    order_by = ["unnumbered", "turn", "role", "text"]
    role = F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role")
    df = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role,
        document_text().alias("text"),
    )
    numbered = with_offset(df, "position", F.lit(1), ["conv_id"], order_by)
    turn_struct = named_struct(
        position=F.col("position"),
        role=template.escape(F.col("role")),
        text=template.escape(F.col("text")),
        learned=F.col("role") == train_on_role,
    )
    part = F.expr(f"position div {turns_per_row:d}").alias("part")
    parts = numbered.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("said")
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, stop in iter_batch_ranges(sizes, TEXT_BYTES_PER_BATCH):
                chunk = batch[start:stop]
                ids, mask = _encode_turns(chunk, encoder, train_on_end_turn)
                chunk = chunk.drop_columns("said").append_column("ids", ids)
                yield chunk.append_column("loss_mask", mask)

    rendered = F.transform(
        "said", lambda turn: template.render(turn["role"], turn["text"])
    )
    text = F.concat_ws("", F.when(F.col("part") == 0, template.begin), rendered)
    parts = parts.select("conv_id", "part", text.alias("text"), "said")
    schema = (
        parts.drop("said").schema.toDDL() + ", ids array<int>, loss_mask array<boolean>"
    )
    return parts.mapInArrow(encode_partition, schema)


def parse_conversations(
    formatted: DataFrame, encoder: Encoder, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Invert `format_conversations` using only the ids and masks, to inspect the model's input.

    Returns `conv_id`, `part`, `formatted_chars`, the `turns` as roles and texts, and `loss_text`:
    all text selected by the loss mask. With a byte-level vocabulary the round trip is lossless.
    """

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).to_numpy()
            for start, stop in iter_batch_ranges(sizes, _TOKENS_PER_BATCH):
                chunk = batch[start:stop]
                turns = _decode_turns(chunk, encoder)
                yield chunk.drop_columns(["ids", "loss_mask"]).append_column(
                    "heard", turns
                )

    def unescape_turn(turn: Column) -> Column:
        return named_struct(
            role=template.unescape(turn["role"]), text=template.unescape(turn["text"])
        )

    length = F.length("text").cast("bigint").alias("formatted_chars")
    df = formatted.select("conv_id", "part", length, "ids", "loss_mask")
    turns_ddl = "heard array<struct<role: string, text: string, masked: string>>"
    decoded = df.mapInArrow(
        decode_partition, f"{df.drop('ids', 'loss_mask').schema.toDDL()}, {turns_ddl}"
    )
    loss_texts = F.transform("heard", lambda turn: template.unescape(turn["masked"]))
    return decoded.withColumns(
        {
            "turns": F.transform("heard", unescape_turn),
            "loss_text": F.array_join(loss_texts, ""),
        }
    ).drop("heard")


def digest_conversations(
    parsed: DataFrame, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Compute sizes and SHA-256 digests per `conv_id` to audit `parse_conversations` output.

    `turns_sha256` covers each role and text followed by a newline, and `loss_sha256` the text
    selected by the loss mask. A single-row conversation is hashed before the shuffle. The parts of
    a longer one must be hashed in order, so they are streamed through an incremental hash.
    """
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    texts = {"turns_sha256": F.array_join(lines, ""), "loss_sha256": F.col("loss_text")}
    sizes = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("loss_text"),
        "formatted_chars": F.col("formatted_chars"),
    }
    digest_cols, size_cols = list(texts), list(sizes)
    is_single_part = (F.col("part") == 0) & (F.size("turns") < turns_per_row)
    parts = parsed.select(
        *("conv_id", "part", is_single_part.alias("whole")),
        *(size.cast("bigint").alias(name) for name, size in sizes.items()),
        *(
            F.when(is_single_part, F.sha2(text, 256)).otherwise(text).alias(n)
            for n, text in texts.items()
        ),
    )

    def combine_parts(rows: Iterator[dict]) -> dict:
        first = next(rows)
        if first["whole"]:
            return first
        hashers = {name: hashlib.sha256(first[name].encode()) for name in digest_cols}
        for row in rows:
            for name in digest_cols:
                hashers[name].update(row[name].encode())
            first.update({name: first[name] + row[name] for name in size_cols})
        return first | {name: hasher.hexdigest() for name, hasher in hashers.items()}

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in islice(batches, 1):
            schema = first_batch.drop_columns(["part", "whole"]).schema
            rows = (
                row
                for batch in chain([first_batch], batches)
                for row in batch.to_pylist()
            )
            combined = (
                combine_parts(group)
                for _, group in groupby(rows, lambda row: row["conv_id"])
            )
            while chunk := list(islice(combined, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(digest_partition, parts.drop("part", "whole").schema)


def _encode_turns(
    batch: pa.RecordBatch, encoder: Encoder, train_on_end_turn: bool
) -> tuple[pa.Array, pa.Array]:
    """Encode each row's turns into token ids and a loss mask."""
    turns = batch["said"].flatten()
    turn_offsets = sizes_to_offsets(pc.list_value_length(batch["said"]).to_numpy())
    interleaved = np.arange(2 * len(turns)).reshape(2, -1).T.ravel()
    segments = pa.concat_arrays([turns.field("role"), turns.field("text")]).take(
        interleaved
    )
    content_ids, content_offsets = encoder.encode(segments)

    lengths = np.ones((len(turns), 6), np.int64)
    lengths[:, [_ROLE, _TEXT]] = np.diff(content_offsets).reshape(-1, 2)
    lengths[:, _BEGIN] = 0
    lengths[turn_offsets[:-1], _BEGIN] = batch["part"].to_numpy() == 0
    segment_offsets = sizes_to_offsets(lengths.ravel())
    starts = segment_offsets[:-1].reshape(-1, 6)

    ids = np.full(segment_offsets[-1], -1, np.int32)
    for index, marker in enumerate(_MARKERS):
        ids[starts[lengths[:, marker] > 0, marker]] = encoder.vocabulary_size + index
    ids[ids < 0] = content_ids

    loss_starts = starts[turns.field("learned").to_numpy(zero_copy_only=False)]
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[loss_starts[:, _TEXT]] += 1
    mask_deltas[loss_starts[:, _END_TURN] + train_on_end_turn] -= 1
    mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

    row_offsets = pa.array(segment_offsets[6 * turn_offsets], pa.int32())
    return pa.ListArray.from_arrays(row_offsets, ids), pa.ListArray.from_arrays(
        row_offsets, mask
    )


def _decode_turns(batch: pa.RecordBatch, encoder: Encoder) -> pa.Array:
    """Split each row's ids at the markers and decode every turn's role, text and loss text."""
    ids = batch["ids"].flatten().to_numpy()
    mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    mask = mask & (ids < encoder.vocabulary_size)
    opens, closes, ends = (
        np.flatnonzero(ids == encoder.vocabulary_size + n) for n in (1, 2, 3)
    )
    fields = {
        "role": [ids[start + 1 : stop] for start, stop in zip(opens, closes)],
        "text": [ids[start + 1 : stop] for start, stop in zip(closes, ends)],
        "masked": [ids[a:b][mask[a:b]] for a, b in pairwise([*opens, len(ids)])],
    }
    decoded = [
        pa.array(
            encoder.tokenizer.decode_batch([span.tolist() for span in spans], False),
            pa.string(),
        )
        for spans in fields.values()
    ]
    row_offsets = sizes_to_offsets(pc.list_value_length(batch["ids"]).to_numpy())
    turn_offsets = pa.array(np.searchsorted(opens, row_offsets), pa.int32())
    return pa.ListArray.from_arrays(
        turn_offsets, pa.StructArray.from_arrays(decoded, list(fields))
    )
