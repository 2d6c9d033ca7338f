from functools import reduce

import numpy as np
import pytest

from rowtide.llm.embeddings import find_near_duplicate_vectors
from rowtide.llm.product_code import ProductCode, design_codes, find_matching_filters
from tests.support import make_df, collect_sorted_tuples


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def to_embedding_rows(vectors: np.ndarray, num_labels: int = 1) -> list[dict]:
    indexed_vectors = enumerate(vectors.astype(np.float32).tolist())
    return [
        {"vec_id": i, "embedding": vector, "label": i % num_labels}
        for i, vector in indexed_vectors
    ]


def test_near_duplicate_search_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(120, [1.0, 2.0], None), (121, [1.0, 2.0], None), (122, [1.0, 2.0], 2)]
    rows += [(123, [1.0, 2.0, 0.0], 1), (124, [-1.0, -2.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 2.0], 1),
        *[(5, [1e300, 2e300], 1)] * 2,
        (6, [1e-300, 2e-300], 1),
    ]
    rows += [(7, [4.0], 1), (8, [0.5], 1)]
    schema = "vec_id bigint, embedding array<double>, label int"
    vectors = make_df(
        spark,
        (dict(zip(("vec_id", "embedding", "label"), row)) for row in rows),
        schema,
    )
    duplicates = [
        (None, 3, 5, False),
        (5, 3, 5, True),
        (5, 3, 5, True),
        (6, 3, 5, False),
    ]
    expected = [*duplicates, (7, 1, 7, True), (8, 1, 7, False), *singletons]
    assert collect_sorted_tuples(find_near_duplicate_vectors(vectors)) == expected


def test_list_decoding_matches_brute_force():
    code = ProductCode(
        dimensions=64, blocks=3, words=20, min_filters=5, seed=1, threshold=0.36
    )
    points = code.embed(np.random.default_rng(3).normal(size=(50, 40)))
    filters, offsets = code.decode(points)
    for i, block_scores in enumerate(zip(*code.block_scores(points))):
        filter_scores = reduce(np.add.outer, block_scores).ravel()
        expected = np.flatnonzero(
            filter_scores >= min(code.threshold, np.sort(filter_scores)[-5])
        )
        assert filters[offsets[i] : offsets[i + 1]].tolist() == expected.tolist()
    assert min(np.diff(offsets)) == 5 < max(np.diff(offsets))


def test_embedding_preserves_cosine_similarity():
    vectors = l2_normalize(np.random.default_rng(4).normal(size=(20, 50)))
    points = ProductCode(64, 2, 10, 1, 0.5, seed=0).embed(vectors)
    assert np.allclose(points @ points.T, vectors @ vectors.T)


def test_billion_scale_codes_maintain_recall_on_sparse_data():
    rng = np.random.default_rng(5)
    codes = design_codes(64, 10**9, cosine=0.93, recall=0.95, seed=0)
    base_vectors = l2_normalize(rng.normal(size=(400, 64)) ** 7)
    decoded = (
        find_matching_filters(codes, vectors)
        for vectors in (base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.93))
    )
    matched_filters = [np.split(filters, offsets[1:-1]) for filters, offsets in decoded]
    assert (
        np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(*matched_filters)])
        >= 0.9
    )
