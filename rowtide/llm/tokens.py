"""Tokenize text in Spark tasks using a vocabulary file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise
from operator import itemgetter
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rowtide.llm.batches import binary_slices, sizes_to_offsets, iter_batch_ranges

# The dtype of token ids in binary columns.
ID_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_BATCH = 2**20

_CACHE_SLOTS = 2**21
_MAX_CACHED_WORDS = _CACHE_SLOTS // 2
_MAX_CACHE_BYTES = 2**25
_MAX_CACHED_WORD_LENGTH = 32
_TEXTS_PER_CALL = 32
_WORDS_PER_LINE = 32
# Byte class flags. C2, E1, E2 and E3 are the UTF-8 lead bytes of non-ASCII whitespace, so
# characters that start with one of them are left unclassified.
_BLANK = 1
_LETTER = 2
_PUNCTUATION = 4
_VISIBLE = 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[
    [b for b in range(0x21, 256) if b not in (0xC2, 0xE1, 0xE2, 0xE3)]
] |= _VISIBLE
_BYTE_CLASSES[list(b" \n")] |= _BLANK
_BYTE_CLASSES[list(ascii_letters.encode())] |= _LETTER
_BYTE_CLASSES[list(punctuation.encode())] |= _PUNCTUATION
_PROBE_TEXT = "It's one of the U.S.A.'s 1,024  Größen.\n\n 's \u0301x\t 中文 and so on.\nDon't (say) so. "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory` (default: the TOKENIZER_DIR env variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer that is loaded on the driver and broadcast to executors.

    Special tokens are neither added nor recognised: their strings are encoded as ordinary text.

    Most tokenizers never merge across the whitespace before a word or into the punctuation after
    it. For these, texts are split at those boundaries and each worker encodes only uncached words,
    which gives the same ids several times faster. If splitting changes the ids of a probe text, the
    encoder falls back to encoding whole texts.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        probe = np.frombuffer(_PROBE_TEXT.encode(), np.uint8)
        words = binary_slices(
            probe, np.r_[0, np.flatnonzero(_word_starts(probe)), len(probe)]
        )
        text_ids, word_ids = (
            _encode_each(tokenizer, texts) for texts in (pa.array([_PROBE_TEXT]), words)
        )
        self._by_word = b"".join(word_ids.to_pylist()) == text_ids[0].as_py()
        self._in_lines = self._by_word and _encode_in_lines(tokenizer, words).equals(
            word_ids
        )
        # Workers reuse broadcast values across tasks, so this dict also acts as a per-worker cache.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    @property
    def tokenizer(self) -> Tokenizer:
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = _load_tokenizer(state["definition"])
        return state["tokenizer"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. `texts` must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        bounds = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            bounds[0] : bounds[-1]
        ]
        bounds = bounds - bounds[0]
        is_split = (
            _word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        # Trailing whitespace never starts a word, regardless of how the next text begins.
        is_split[bounds[bounds > 0] - 1] = False
        is_split[bounds] = True
        split_offsets = np.flatnonzero(is_split)

        words = binary_slices(data, split_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = (
            sizes_to_offsets(pc.binary_length(encoded).to_numpy()) // ID_TYPE.itemsize
        )
        ids = np.frombuffer(encoded.buffers()[2] or b"", ID_TYPE, token_offsets[-1])
        return ids, token_offsets[np.searchsorted(split_offsets, bounds)]

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield `(doc_ids, ids, offsets)` chunks of a few MB, with `end_id` after each `text`."""
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, stop in iter_batch_ranges(sizes, TEXT_BYTES_PER_BATCH):
                ids, offsets = self.encode(batch["text"][start:stop])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield batch["doc_id"][start:stop], terminated_ids, offsets + np.arange(
                    len(offsets)
                )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        state = self._shared.value
        if "words" not in state:
            state["words"] = _WordCache()
        cache = state["words"]
        slots, is_cached = cache.find(words)
        is_short = pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        hits, short_misses, long_misses = map(
            np.flatnonzero, (is_cached, ~is_cached & is_short, ~is_cached & ~is_short)
        )
        new_words = words.take(short_misses)
        new_ids = self._encode_short(new_words)
        encoded = _merge_by_position(
            (hits, cache.ids(slots[hits])),
            (short_misses, new_ids),
            (long_misses, _encode_each(self.tokenizer, words.take(long_misses))),
        )
        cache.add(slots[short_misses], new_words, new_ids)
        return encoded

    def _encode_short(self, words: pa.Array) -> pa.Array:
        if not self._in_lines:
            return _encode_each(self.tokenizer, words)
        is_packable = _starts_with_separator(words)
        packable = np.flatnonzero(is_packable)
        standalone = np.flatnonzero(~is_packable)
        return _merge_by_position(
            (packable, _encode_in_lines(self.tokenizer, words.take(packable))),
            (standalone, _encode_each(self.tokenizer, words.take(standalone))),
        )


class _WordCache:
    """A hash table from words to token ids that uses at most 48 MiB, a third of a dict's memory.

    Each word is followed by its ids in a single buffer. A slot holds the word's entry index in that
    buffer, or 0 if empty.
    """

    def __init__(self):
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._data = np.empty(_MAX_CACHE_BYTES, np.uint8)
        self._offsets = np.zeros(_CACHE_SLOTS + 2, np.int32)
        self._count = 0

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's slot and whether it is cached. On a miss, the slot is empty."""
        hashes = map(hash, words.to_numpy(zero_copy_only=False))
        slots = np.fromiter(hashes, np.int64, len(words)) % len(self._slots)
        pending = np.flatnonzero(self._slots[slots])
        while len(pending):
            is_collision = pc.not_equal(
                self._entries(self._slots[slots[pending]]), words.take(pending)
            )
            pending = pending[is_collision.to_numpy(zero_copy_only=False)]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
            pending = pending[self._slots[slots[pending]] > 0]
        return slots, self._slots[slots] > 0

    def ids(self, slots: np.ndarray) -> pa.Array:
        return self._entries(self._slots[slots] + 1).cast(pa.large_binary())

    def add(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        """Insert into empty slots just returned by `find`. If words collide, only one is cached."""
        interleaved = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        entries = pa.concat_arrays([words.cast(ids.type), ids]).take(interleaved)
        first_entry = 2 * self._count + 1
        offsets = self._offsets[first_entry] + sizes_to_offsets(
            pc.binary_length(entries).to_numpy()
        )
        num_fitting = np.count_nonzero(offsets[2::2] <= len(self._data))
        num_added = min(num_fitting, max(_MAX_CACHED_WORDS - self._count, 0))
        start, end = offsets[0], offsets[2 * num_added]
        self._data[start:end] = np.frombuffer(
            entries.buffers()[2] or b"", np.uint8, end - start
        )
        self._offsets[first_entry : first_entry + 2 * num_added + 1] = offsets[
            : 2 * num_added + 1
        ]
        self._slots[slots[:num_added]] = first_entry + 2 * np.arange(num_added)
        self._count += num_added
        if num_added < len(words):
            # Frequent words tend to be seen first, so evict the newer half of the cache.
            self._count = min(self._count, _MAX_CACHED_WORDS) // 2
            self._slots[self._slots > 2 * self._count] = 0

    def _entries(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), 2 * self._count + 1, buffers).take(
            indices
        )


def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # With no special tokens to add, a post-processor would only trim token offsets.
    tokenizer.post_processor = None
    tokenizer.encode_special_tokens = True
    return tokenizer


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries over UTF-8 byte offsets, including the end offset."""
    classes = _BYTE_CLASSES[data]
    starts = np.zeros(len(data) + 1, bool)
    first, second = classes[:-1], classes[1:]
    starts[:-2] = np.logical_and(first & _BLANK, second & _VISIBLE)
    starts[1:-1] |= np.logical_and(first & _LETTER, second & _PUNCTUATION)
    return starts


def _starts_with_separator(words: pa.Array) -> np.ndarray:
    """Return whether each word starts with whitespace that splits it from any preceding text."""
    prefixes = pc.binary_slice(words, 0, 2).to_numpy(zero_copy_only=False).astype("S2")
    classes = _BYTE_CLASSES[prefixes.view(np.uint8)]
    return np.logical_and(classes[::2] & _BLANK, classes[1::2] & _VISIBLE)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids, offsets = array(ID_TYPE.char), [0]
    for batch in _iter_text_batches(texts):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
    return _id_slices(ids, np.array(offsets))


def _encode_in_lines(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's token ids, assuming tokens never merge across words.

    The tokenizer's per-text overhead exceeds the cost of encoding a word, so words are packed into
    lines and each token is assigned to the word in which it starts.
    """
    line_offsets = np.r_[0 : len(words) : _WORDS_PER_LINE, len(words)]
    words = words.cast(pa.string())
    lines = pc.binary_join(pa.ListArray.from_arrays(line_offsets, words), "")
    ids = array(ID_TYPE.char)
    starts = array("q")
    counts = array("q")
    for batch in _iter_text_batches(lines):
        for encoding in tokenizer.encode_batch(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            starts.fromlist(list(map(itemgetter(0), encoding.offsets)))
            counts.append(len(encoding))
    bounds = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    return _id_slices(
        ids,
        np.searchsorted(np.repeat(bounds[line_offsets[:-1]], counts) + starts, bounds),
    )


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False)
    for start in range(0, len(strings), _TEXTS_PER_CALL):
        yield strings[start : start + _TEXTS_PER_CALL].tolist()


def _id_slices(ids: array, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * ID_TYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _merge_by_position(*parts: tuple[np.ndarray, pa.Array]) -> pa.Array:
    """Merge `(positions, values)` pairs into a single array ordered by position."""
    positions, values = zip(*parts)
    return pa.concat_arrays(values).take(
        np.argsort(np.concatenate(positions), kind="stable")
    )
