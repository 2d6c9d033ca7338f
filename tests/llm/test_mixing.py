import pytest
from hypothesis import given
from hypothesis import strategies as st
from rowtide.llm.mixing import (
    compute_capped_targets,
)

WEIGHTS = {"web": 1, "books": 2, None: 5}


def reference_capped_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Cap targets at 3x source size, redistributing the excess by weight until all are in range."""
    capped = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[i] for i in capped)
        uncapped_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [
            3 * sizes[i] if i in capped else remaining_budget * w / uncapped_weight
            for i, w in enumerate(weights)
        ]
        if not (
            over_cap := {i for i, target in enumerate(targets) if target > 3 * sizes[i]}
        ):
            return targets
        capped |= over_cap


@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), max_size=8))
def test_capped_targets_match_iterative_redistribution(sources):
    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]
    assert compute_capped_targets(sizes, weights, sum(sizes), 3) == pytest.approx(
        reference_capped_targets(sizes, weights)
    )
