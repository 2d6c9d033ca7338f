import math
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm.elias_fano import EliasFano, encode


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trip(values):
    decoder = EliasFano(b"pad" + encode(np.array(values, np.uint64)), start=3)
    assert decoder.values(0, len(values)).tolist() == values == list(decoder)


def test_elias_fano_supports_random_access_in_near_optimal_space():
    rng = np.random.default_rng(1)
    values = np.cumsum(rng.lognormal(11, 2, 50_000).astype(np.uint64))
    encoded = encode(values)
    assert values[-1] > 2**32
    assert 8 * len(encoded) / len(values) < 2.2 + math.log2(values[-1] / len(values))
    decoder = EliasFano(encoded)
    for start in (0, 255, 256, 257, 49_400, *rng.integers(0, 49_400, 100).tolist()):
        assert decoder[start] == values[start]
        assert np.array_equal(
            decoder.values(start, start + 600), values[start : start + 600]
        )


def test_elias_fano_rejects_unsorted_input():
    with pytest.raises(ValueError):
        encode(np.array([2, 1]))
