import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rowtide.llm import simhash


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**10, 10**12])
def test_near_duplicate_fingerprints_share_a_bucket_at_any_corpus_size(fingerprints):
    rng = random.Random(2)
    masks = simhash._block_masks(4, fingerprints, 1024)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in masks)
