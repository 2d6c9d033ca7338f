import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from rowtide.llm.packing import OpenBins, pack_best_fit
from tests.support import assert_same_rows, make_df, collect_dicts


def count_sequences(packed: list[dict], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity.

    Removes `sequence_id` and `offset` from the rows in place.
    """
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.pop("sequence_id")].append((row.pop("offset"), row["length"]))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    bins, free_spaces, used_by_bin = OpenBins(20, max_open_bins), [], defaultdict(int)
    for length in lengths:
        free = min((space for space in free_spaces if space >= length), default=20)
        if free < 20:
            free_spaces.remove(free)
        elif len(free_spaces) == max_open_bins and length < 20:
            free_spaces.remove(min(free_spaces))
        free_spaces += [free - length] * (free > length)
        bin_id, offset = bins.place(length)
        assert offset == 20 - free == used_by_bin[bin_id]
        assert bins.open == len(free_spaces) <= max_open_bins
        used_by_bin[bin_id] += length


@pytest.mark.parametrize("length", [0, 21, None])
def test_place_rejects_invalid_length(length):
    with pytest.raises(ValueError):
        OpenBins(20, 2).place(length)


def test_packing_distributes_equal_lengths_across_tasks_and_preserves_columns(spark):
    rng = random.Random(1)
    lengths = [7] * 1000 + [rng.randint(1, 32) for _ in range(2000)]
    rows = [{"length": length, "row": "a", "arrival": "b"} for length in lengths]
    pieces_df = make_df(
        spark, rows, "length int, row string, arrival string, offset string"
    )
    packed = collect_dicts(
        pack_best_fit(pieces_df, 32, open_sequences=8, pieces_per_task=500)
    )
    assert len({row["sequence_id"] >> 32 for row in packed if row["length"] == 7}) == 6
    assert count_sequences(packed, 32) < 1.15 * sum(lengths) / 32
    assert_same_rows(packed, rows)


def test_padding_stays_low_when_sequences_far_exceed_open_limit(spark):
    rng = random.Random(2)
    rows = [
        {"length": min(256, 1 + int(rng.expovariate(1 / 110)))} for _ in range(20_000)
    ]
    packed = collect_dicts(
        pack_best_fit(make_df(spark, rows, "length int"), 256, open_sequences=512)
    )
    assert (
        count_sequences(packed, 256) < 1.003 * sum(row["length"] for row in rows) / 256
    )
