import random
from itertools import pairwise, product
from string import ascii_lowercase
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from rowtide.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from rowtide.llm.tokens import Encoder, vocabulary_path

SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()]
COMMON_CHARS = [*" " * 20, *"\n" * 6, *"aZse.,'=" * 3]
FRAGMENTS = [
    *SPACES,
    *COMMON_CHARS,
    *"9Σİé\u0301\u0338\x00\u200b中😀",
    "'re",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(
        pa.array(["not part of the slice ", *texts])[1:]
    )
    return [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def capture_tokenizer_inputs(encoder: Encoder, texts: list[str]) -> list[str]:
    """Encode the texts one at a time and return the strings passed to the tokenizer."""
    spy = Mock(wraps=encoder.tokenizer)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Encoder, "tokenizer", spy)
        for text in texts:
            encoder.encode(pa.array([text]))
    return [text for call in spy.method_calls for text in call.args[0]]


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def vocabulary(request, spark) -> tuple[str, Encoder]:
    path = vocabulary_path(request.param)
    return path, Encoder(spark, path)


def test_encoder_cache_avoids_retokenizing_large_vocabulary(spark):
    encoder = Encoder(spark, vocabulary_path(WORD_VOCABULARY))
    suffixes = list(map("".join, product(ascii_lowercase, repeat=3)))
    texts = [
        " ".join(prefix + suffix for suffix in suffixes)
        for prefix in ascii_lowercase[:20]
    ]
    cold_chars, warm_chars = (
        len("".join(capture_tokenizer_inputs(encoder, texts))) for _ in range(2)
    )
    assert warm_chars < cold_chars / 50
