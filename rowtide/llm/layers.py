"""Recursively decode nested encodings in a text, mapping offsets back to the original.

Decoded bytes are stored as strings with one character per byte, so every decoder and detector works
on every layer, and character offsets in a decoded layer equal its byte offsets.
"""

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import zstandard

Span = tuple[int, int]

_URL_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")
# JSON, source code and HTML escapes, followed by full-width and zero-width characters, both as
# code points and as UTF-8 byte sequences.
_UNICODE_ESCAPE = re.compile(
    r"""\\(?:u[0-9A-Fa-f]{4}|U00[0-9A-Fa-f]{6}|x[0-9A-Fa-f]{2}|["'/\\])|%u[0-9A-Fa-f]{4}"""
    r"|&#(?:[xX][0-9A-Fa-f]{1,6}|[0-9]{1,7});"
    "|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff]|\xef[\xbc\xbd][\x80-\xbf]|\xe2\x80[\x8b-\x8d]"
)
_MAY_HOLD_UNICODE_ESCAPE = re.compile(
    "[\\\\%&\xbc\xbd\x80\u200b-\u200d\u2060\ufeff-\uff5e]"
)
_FULL_WIDTH_SHIFT = 0xFF01 - ord("!")
# At least 16 bytes in the standard or URL-safe alphabet, on one line or with MIME line wrapping.
_BASE64 = re.compile(r"[\w+/-]{22,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
# Base64 that spans multiple lines, with any line width and indentation.
_MULTILINE_BASE64 = re.compile(
    r"(?<![\w+/-])[\w+/-]+(?:[ \t\r]*\n[ \t]*[\w+/-]+)+={0,2}", re.ASCII
)
_BASE64_CHARS = re.compile(r"[\w+/-]+", re.ASCII)
_MIN_BASE64_CHARS = 22
_STANDARD_ALPHABET = str.maketrans("-_", "+/", " \t\r\n=")
# A possible interior line of a wrapped block, with or without escapes.
_SINGLE_TOKEN_LINE = re.compile(r"[ \t]*[^ \t\r]+[ \t\r]*")
# ASCII text encoded as UTF-16, where every other byte is zero.
_UTF16 = re.compile(rb"\0(?:[^\0]\0){7,}")
# The magic numbers of gzip, zlib, bzip2, xz and Zstandard.
_COMPRESSION_MAGIC = re.compile(
    "\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00|\\(\xb5/\xfd"
)
_INPUT_CHUNK_BYTES = 64


@dataclass(frozen=True)
class Layer:
    """The original text, or a decoded span of `parent` whose offsets `to_parent` maps back.

    An `oversized` layer exceeded the size budget: it may be truncated and is not decoded further.
    """

    text: str
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None
    oversized: bool = False

    def trace(self, start: int, end: int) -> tuple[int, int, list[str]]:
        """Return a span's offsets in the original text and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return start, end, encodings[::-1]


def decode_layers(text: str, budget: int) -> Iterator[Layer]:
    """Yield the original text and every layer that can be recursively decoded from it.

    Layers are deduplicated by text and original span, which breaks cycles. Depth is unlimited.
    Each outermost compressed stream, including its nested layers, may decode to `budget`
    characters, and so may the rest of the text. A large stream therefore cannot starve the others.
    """
    return _traverse_layers(Layer(text), budget)


def _traverse_layers(root: Layer, budget: int) -> Iterator[Layer]:
    """Yield `root` (the original text or an outermost stream) and its descendant layers."""
    in_stream = root.parent is not None
    pending, seen, remaining = deque([root]), {_dedup_key(root)}, budget

    def get_stream_budget() -> int:
        return remaining if in_stream else budget

    while pending:
        layer = pending.popleft()
        yield layer
        for child in chain(
            _decode_escapes(layer),
            _decode_base64(layer),
            _decompress_streams(layer, get_stream_budget),
        ):
            if not child.text:
                continue
            is_stream = child.encoding == "compressed"
            if (key := _dedup_key(child)) in seen:
                continue
            seen.add(key)
            if len(child.text) > (get_stream_budget() if is_stream else remaining):
                yield replace(child, oversized=True)
                # Halving bounds work on nested zip bombs while leaving budget for small layers.
                if is_stream and in_stream:
                    remaining //= 2
            elif is_stream and not in_stream:
                yield from _traverse_layers(child, budget - len(child.text))
            else:
                remaining -= len(child.text)
                pending.append(child)


def _dedup_key(layer: Layer) -> tuple[int, int, bytes]:
    digest = hashlib.blake2b(
        layer.text.encode("utf-8", "surrogatepass"), digest_size=16
    ).digest()
    return *layer.trace(0, len(layer.text))[:2], digest


def _decode_escapes(layer: Layer) -> Iterator[Layer]:
    """Yield an unescaped layer for each group of consecutive lines containing escapes.

    Detectors match within one line, but base64 can span several. A group therefore also includes
    adjacent lines that may be inside a wrapped block, plus its possible first and last lines.
    """
    text = layer.text
    schemes = [("url", _URL_ESCAPE, lambda escape: chr(int(escape[1:], 16)))]
    if _MAY_HOLD_UNICODE_ESCAPE.search(text):
        schemes.append(("unicode", _UNICODE_ESCAPE, _decode_escape_char))
    for encoding, pattern, unescape in schemes:
        stop = 0
        while first_match := pattern.search(text, stop):
            position, stop = _surrounding_lines_span(first_match)
            # Corresponding offsets in the decoded and parent text, at both ends of every escape.
            segments = []
            decoded_offsets = [0]
            parent_offsets = [position]
            for escape in pattern.finditer(text, first_match.start(), stop):
                for segment in (text[position : escape.start()], unescape(escape[0])):
                    segments.append(segment)
                    decoded_offsets.append(decoded_offsets[-1] + len(segment))
                parent_offsets += escape.span()
                position = escape.end()
            decoded = "".join(segments) + text[position:stop]
            yield Layer(
                decoded,
                encoding,
                layer,
                partial(_map_unescaped_span, decoded_offsets, parent_offsets),
            )


def _surrounding_lines_span(escape: re.Match) -> Span:
    text = escape.string
    start = _line_start(text, escape.start())
    stop = _line_end(text, escape.end())
    while start > 0:
        start, end = _line_start(text, start - 1), start - 1
        if not _SINGLE_TOKEN_LINE.fullmatch(text, start, end):
            break
    while stop < len(text):
        begin, stop = stop + 1, _line_end(text, stop + 1)
        if not (
            _SINGLE_TOKEN_LINE.fullmatch(text, begin, stop)
            or escape.re.search(text, begin, stop)
        ):
            break
    return start, stop


def _line_start(text: str, end: int) -> int:
    return text.rfind("\n", 0, end) + 1


def _line_end(text: str, start: int) -> int:
    end = text.find("\n", start)
    return len(text) if end < 0 else end


def _decode_escape_char(escape: str) -> str:
    if escape[0] in "\xe2\xef":
        escape = escape.encode("latin-1").decode()
    if len(escape) == 1:
        return chr(ord(escape) - _FULL_WIDTH_SHIFT) if escape >= "\uff00" else ""
    if len(escape) == 2:
        return escape[1]
    is_decimal = escape[0] == "&" and escape[2].isdigit()
    code_point = int(escape[2:].strip("xX;"), 10 if is_decimal else 16)
    return chr(code_point) if code_point <= 0x10FFFF else "\ufffd"


def _map_unescaped_span(new: list[int], old: list[int], start: int, end: int) -> Span:
    start_index = bisect_right(new, start) - 1
    end_index = bisect_left(new, end)
    if end_index == len(new) or new[end_index] > end:
        end_index -= 1
    return (
        old[start_index] + start - new[start_index],
        old[end_index] + end - new[end_index],
    )


def _find_base64_spans(text: str) -> list[Span]:
    """Return candidate spans, treating adjacent lines both as one block and as separate values."""
    matches = chain(
        _BASE64.finditer(text), _MULTILINE_BASE64.finditer(text) if "\n" in text else ()
    )
    return sorted(
        {match.span() for match in matches if len(match[0]) >= _MIN_BASE64_CHARS}
    )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each span at all four alignments, since a name or path may prefix the payload."""
    for start, end in _find_base64_spans(layer.text):
        encoded = layer.text[start:end].translate(_STANDARD_ALPHABET)
        if len(encoded) < _MIN_BASE64_CHARS:
            continue
        # Corresponding offsets in `encoded` and the layer's text, at both ends of every line.
        encoded_offsets, parent_offsets, count = [], [], 0
        for line in _BASE64_CHARS.finditer(layer.text, start, end):
            encoded_offsets += count, (count := count + len(line[0]))
            parent_offsets += line.span()
        across_lines = partial(_map_unescaped_span, encoded_offsets, parent_offsets)
        for skip in range(4):
            aligned = encoded[skip : len(encoded) - ((len(encoded) - skip) % 4 == 1)]
            data = binascii.a2b_base64(aligned + "==")
            for part in _find_text_slices(data):
                to_parent = partial(_map_base64_span, across_lines, skip, part)
                yield Layer(data[part].decode("latin-1"), "base64", layer, to_parent)


def _find_text_slices(data: bytes) -> list[slice]:
    """Return slices selecting the character bytes. Adjacent words may add noise around UTF-16."""
    if not any(data[1::2]):
        return [slice(0, len(data) // 2 * 2, 2)]
    utf16_slices = (
        slice(abs(match.start() - 1), match.end(), 2) for match in _UTF16.finditer(data)
    )
    return [slice(0, len(data), 1), *utf16_slices]


def _map_base64_span(
    across_lines: Callable[[int, int], Span],
    skip: int,
    part: slice,
    start: int,
    end: int,
) -> Span:
    byte_start = part.start + start * part.step
    byte_end = part.start + end * part.step
    return across_lines(skip + byte_start * 4 // 3, skip - (-byte_end * 4 // 3))


def _map_to_full_span(span: Span, *_: int) -> Span:
    return span


def _decompress_streams(layer: Layer, get_budget: Callable[[], int]) -> Iterator[Layer]:
    """Decompress each stream until it ends, hits corrupt data or exceeds the size budget."""
    for magic in _COMPRESSION_MAGIC.finditer(layer.text):
        decompressor = _create_decompressor(magic[0])
        output = bytearray()
        position = magic.start()
        max_output = get_budget() + 1
        try:
            while (
                position < len(layer.text)
                and not decompressor.eof
                and len(output) < max_output
            ):
                data = layer.text[position : position + _INPUT_CHUNK_BYTES].encode(
                    "latin-1", "replace"
                )
                position += len(data)
                # Zstandard accepts no output limit; the small input chunks bound its output.
                limit_args = () if magic[0][0] == "(" else (max_output - len(output),)
                output += decompressor.decompress(data, *limit_args)
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            pass
        end = position - len(decompressor.unused_data)
        to_parent = partial(_map_to_full_span, (magic.start(), end))
        yield Layer(output.decode("latin-1"), "compressed", layer, to_parent)


def _create_decompressor(magic: str):
    if magic.startswith("B"):
        return bz2.BZ2Decompressor()
    if magic.startswith("\xfd"):
        return lzma.LZMADecompressor()
    if magic.startswith("("):
        return zstandard.ZstdDecompressor().decompressobj()
    return zlib.decompressobj(zlib.MAX_WBITS | 32)
