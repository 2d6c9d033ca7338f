"""Spherical-cap filters from a random product code.

A filter is a direction, and a vector matches it if their inner product reaches a threshold. Given
many narrow filters, similar vectors tend to share a filter and unrelated ones rarely do. The full
filter set is never materialized. Instead, the coordinates are split into blocks, each with a small
random codebook, and a filter consists of one codeword per block. Its inner product is a sum over
the blocks, so a vector's matching filters are enumerated in time proportional to their count. See
Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching", SODA 2016.

Within one code, a vector's matching filters share most of their codewords, so their false negatives
are correlated. Several independent codes with a few filters each reach the same recall with a
fraction of the filters.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rowtide.llm.batches import sizes_to_offsets

_DIMENSIONS = (64, 256)
_MAX_CODEBOOK = 1024
_ROTATION_PASSES = 3
# Target for the expected number of unrelated vectors that a vector collides with per filter.
_RANDOM_COLLISION_BUDGET = 0.05
_FILTERS_PER_CODE = 4
_MAX_CODES = 1000
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class ProductCode:
    """A set of `words ** blocks` filters on the unit sphere in `dimensions`, derived from `seed`.

    A vector matches every filter whose score reaches `threshold`. Where the code is sparse, the
    vector's threshold is lowered until it matches `min_filters`, so every vector is indexed.
    """

    dimensions: int
    blocks: int
    words: int
    min_filters: int
    threshold: float
    seed: int

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the code's sphere using random sign flips and Hadamard transforms.

        Any input dimension is accepted. The transform is a rotation and preserves angles exactly.
        Higher-dimensional vectors are then truncated, which preserves angles approximately.
        """
        padded_dim = max(self.dimensions, 1 << (vectors.shape[1] - 1).bit_length())
        rotated = np.pad(vectors, [(0, 0), (0, padded_dim - vectors.shape[1])]).T
        signs = np.random.default_rng([self.seed, 0]).choice(
            [-1, 1], (_ROTATION_PASSES, padded_dim, 1)
        )
        for flips in signs:
            rotated = rotated * flips
            for _ in range(padded_dim.bit_length() - 1):
                rotated = np.concatenate(
                    [rotated[::2] + rotated[1::2], rotated[::2] - rotated[1::2]]
                )
        return _l2_normalize(rotated[: self.dimensions].T)

    def block_scores(self, points: np.ndarray) -> list[np.ndarray]:
        """Return, for each block, the inner product of every point with every codeword."""
        rng = np.random.default_rng([self.seed, 1])
        return [
            block
            @ _l2_normalize(rng.normal(size=(self.words, block.shape[1]))).T
            / self.blocks**0.5
            for block in np.array_split(points, self.blocks, axis=1)
        ]

    def decode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching filter ids, ascending per point, and each point's start offset."""
        scores = self.block_scores(points)
        top_scores = [
            _top_k_scores(block, min(self.min_filters, self.words)) for block in scores
        ]
        cutoff = np.minimum(self.threshold, self._last_needed(top_scores))
        # Slack is how far a filter may score below the best one. Each block consumes part of it,
        # and every choice within the slack leads to a match, so the search has no dead ends.
        slack = max_slack = sum(block[:, 0] for block in top_scores) - cutoff + 1e-9
        point_ids = np.arange(len(points))
        filters = np.zeros(len(points), np.int64)
        for block, block_top in zip(scores, top_scores):
            rows, codewords, losses = _scores_within_slack(
                block, block_top[:, 0], max_slack
            )
            starts = np.searchsorted(rows, point_ids)
            # Loss and slack are below 4, so offsetting points by 4 allows one vectorized search.
            counts = (
                np.searchsorted(4.0 * rows + losses, 4.0 * point_ids + slack, "right")
                - starts
            )
            parent = np.repeat(np.arange(len(point_ids)), counts)
            selected = (
                starts[parent]
                + np.arange(len(parent))
                - sizes_to_offsets(counts)[parent]
            )
            point_ids = point_ids[parent]
            slack = slack[parent] - losses[selected]
            filters = filters[parent] * self.words + codewords[selected]
        offsets = sizes_to_offsets(np.bincount(point_ids, minlength=len(points)))
        return filters[np.lexsort((filters, point_ids))], offsets

    def _last_needed(self, top_scores: list[np.ndarray]) -> np.ndarray:
        """Return each point's inner product with its `min_filters`th best filter."""
        best = top_scores[0][:, : self.min_filters]
        for block in top_scores[1:]:
            # At least i * j sums match or exceed the sum of the ith and jth best scores.
            min_rank = np.outer(
                np.arange(best.shape[1]) + 1, np.arange(block.shape[1]) + 1
            )
            i, j = np.nonzero(min_rank <= self.min_filters)
            best = -np.sort(-best[:, i] - block[:, j], axis=1)[:, : self.min_filters]
        return best[:, -1]


def find_matching_filters(
    codes: Sequence[ProductCode], vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `ProductCode.decode`, but for vectors of any dimension and several equal-sized codes."""
    decoded = [code.decode(code.embed(vectors)) for code in codes]
    code_size = codes[0].words ** codes[0].blocks
    filters = np.concatenate(
        [i * code_size + ids for i, (ids, _) in enumerate(decoded)]
    )
    vector_ids = np.concatenate(
        [np.repeat(np.arange(len(vectors)), np.diff(offsets)) for _, offsets in decoded]
    )
    return filters[np.argsort(vector_ids, kind="stable")], sum(
        offsets for _, offsets in decoded
    )


def design_codes(
    input_dim: int, num_vectors: int, cosine: float, recall: float, seed: int
) -> list[ProductCode]:
    """Generate enough codes to reach `recall` for pairs with similarity `cosine`.

    Caps are sized so that random collisions among `num_vectors` vectors are rare. A code has no
    preferred direction, so recall is measured on random pairs at exactly that angle and holds for
    any data. More similar pairs have higher recall.
    """
    rng = np.random.default_rng(seed)
    dimensions = int(np.clip(1 << (input_dim - 1).bit_length(), *_DIMENSIONS))
    cap_fraction = _RANDOM_COLLISION_BUDGET / max(num_vectors, 1)
    code_size = _FILTERS_PER_CODE / cap_fraction
    num_blocks = max(2, math.ceil(math.log(code_size, _MAX_CODEBOOK)))
    shape = (
        dimensions,
        num_blocks,
        math.ceil(code_size ** (1 / num_blocks)),
        _FILTERS_PER_CODE,
    )
    threshold = _cap_threshold(dimensions, cap_fraction)

    anchors, orthogonal = rng.normal(
        size=(2, _TRIAL_PAIRS, int(np.clip(input_dim, 2, 8 * dimensions)))
    )
    anchors = _l2_normalize(anchors)
    orthogonal = _l2_normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    missed_pairs = np.stack(
        [anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal]
    )
    codes = []
    while not codes or missed_pairs.shape[1] > (1 - recall) * _TRIAL_PAIRS:
        if len(codes) == _MAX_CODES:
            raise ValueError(
                f"a recall of {recall} is out of reach at a cosine of {cosine}"
            )
        codes.append(ProductCode(*shape, threshold, seed=int(rng.integers(2**63))))
        decoded = (find_matching_filters(codes[-1:], side) for side in missed_pairs)
        left, right = (np.split(filters, offsets[1:-1]) for filters, offsets in decoded)
        missed_pairs = missed_pairs[
            :, [set(a.tolist()).isdisjoint(b.tolist()) for a, b in zip(left, right)]
        ]
    return codes


def _top_k_scores(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's `k` largest scores in descending order."""
    return np.sort(np.partition(scores, -k, axis=1)[:, -k:], axis=1)[:, ::-1]


def _scores_within_slack(
    scores: np.ndarray, best: np.ndarray, slack: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, column and loss of scores within `slack` of the row's best, by row then loss."""
    flat_indices = np.flatnonzero(scores >= (best - slack)[:, None])
    rows, columns = np.divmod(flat_indices, scores.shape[1])
    losses = best[rows] - scores[rows, columns]
    order = np.lexsort((losses, rows))
    return rows[order], columns[order], losses[order]


def _cap_threshold(dimensions: int, cap_fraction: float) -> float:
    """Return the inner product threshold of a cap covering `cap_fraction` of the sphere."""
    heights = np.linspace(1, 0, 10_001)
    area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(np.interp(2 * cap_fraction * area[-1], area, heights))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
