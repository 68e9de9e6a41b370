import math

import numpy as np
import pytest

from hexloom.llm import queries
from hexloom.llm.binary_codes import BinaryCoder
from hexloom.llm.embedding_dedup import link_near_duplicates
from tests.helpers import assert_same_rows, data_dir, collect_tuples
from tests.llm.corpus import find_component_ids, make_documents

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )


def brute_force_dedup(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    return [
        (n, int(row.sum()) - 1, min_id, n == min_id)
        for n, row, min_id in zip(ids, adjacency, find_component_ids(ids, adjacency))
    ]


@pytest.mark.parametrize(
    ("dimension", "cosine"), [(8, 0.9), (64, 0.9), (64, 0.2), (300, 0.9)]
)
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimension, cosine):
    rng = np.random.default_rng(0)
    coder = BinaryCoder(dimension, seed=1)
    base = l2_normalise(rng.normal(size=(1500, dimension)))
    codes, factors = coder.encode(
        np.vstack([base, rotate_to_cosine(base, cosine, rng)])
    )
    errors = (
        coder.estimates(codes, factors, slice(0, 1500), slice(1500, 3000)).diagonal()
        - cosine
    )
    std_devs = np.sqrt(coder.variances(factors, cosine).reshape(2, -1).sum(axis=0))
    assert abs(errors.mean()) < 0.004 and errors.std() < std_devs.mean() < 0.08
    assert (np.abs(errors) < 4.4 * std_devs).all()


def test_near_threshold_pairs_and_skewed_groups_match_brute_force(spark, no_broadcasts):
    rng = np.random.default_rng(0)
    base = l2_normalise(rng.normal(size=(400, 64)))
    near_threshold = rotate_to_cosine(
        base, rng.choice([0.85, 0.9 - 1e-9, 0.9 + 1e-9, 0.95], (400, 1)), rng
    )
    dense_cluster = rotate_to_cosine(np.tile(base[0], (300, 1)), 0.95, rng)
    vectors = np.vstack(
        [base, 7 * near_threshold, dense_cluster, np.tile(base[1], (300, 1))]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings = make_documents(spark, zip(ids, vectors.tolist()), VECTORS_SCHEMA)
    assert_same_rows(
        link_near_duplicates(embeddings, bucket_vectors=32, block_vectors=64),
        brute_force_dedup(ids, vectors),
    )


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    near_parallel = [[1.0, 0.0], [1e300, 1e298], [1e-300, -0.0]]
    unmatched = [[-1.0, 0.0], [1.0, 0.0, 0.0], [2.0], [0.5] * 700]
    rows = [
        *enumerate([*invalid, *unmatched]),
        *enumerate(near_parallel, 20),
        (20, [1.0, 0.0]),
        (None, [3.0, 0.1]),
    ]
    expected = [(n, 0, n, True) for n in range(12)] + [
        (n, 4, 20, n == 20) for n in (20, 20, 21, 22, None)
    ]
    assert_same_rows(
        link_near_duplicates(make_documents(spark, rows, VECTORS_SCHEMA)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        link_near_duplicates(make_documents(spark, [], VECTORS_SCHEMA)).collect() == []
    )


def test_query_matches_brute_force(spark):
    ids, vectors = zip(
        *collect_tuples(
            queries.read(spark, data_dir("sf0.001"), "embeddings").select(
                "vec_id", "embedding"
            )
        )
    )
    assert_same_rows(
        queries.near_duplicate_embeddings(spark, data_dir("sf0.001")),
        brute_force_dedup(ids, np.array(vectors)),
    )
