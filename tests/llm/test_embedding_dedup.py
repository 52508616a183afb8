"""Test binary-code similarity estimates, and synthetic vector components against brute force."""

from math import sqrt
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpus import index_by_id, create_df, min_component_ids
from tests.support import INF, NAN, assert_rows
from wickline.llm import embedding_dedup
from wickline.llm.binary_codes import Quantizer, estimate_inner_products
from wickline.llm.embedding_dedup import embedding_components


def make_vector_pairs(cosine, count, dimensions=32, seed=0):
    """Return two arrays of unit vectors whose paired rows have the given cosine similarity."""
    bases = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(count, dimensions, 2))
    )[0]
    return bases[:, :, 0], bases @ [cosine, sqrt(1 - cosine**2)]


def run_embedding_dedup(spark, rows):
    return embedding_components(create_df(spark, "embeddings", rows))


@pytest.mark.parametrize("cosine", [0.0, 0.9, 1.0])
def test_estimates_are_unbiased_and_within_error_bounds(cosine):
    pair = np.concatenate(make_vector_pairs(cosine, 1, dimensions=8))
    errors = []
    for seed in range(300):
        quantizer = Quantizer(8, seed)
        codes, factors = quantizer.encode(pair)
        decoded = quantizer.decode(codes, factors)
        errors.append(estimate_inner_products(decoded, decoded)[0, 1] - cosine)
        assert abs(errors[-1]) < 4 * quantizer.standard_error(
            *factors.min(axis=1), cosine
        )
    assert abs(np.mean(errors)) < 4 * np.std(errors) / sqrt(len(errors))


def test_error_bounds_prune_nearly_all_unrelated_pairs():
    quantizer = Quantizer(64, 0)
    codes, factors = quantizer.encode(make_vector_pairs(0, 1000, 64)[0])
    decoded = quantizer.decode(codes, factors)
    lower_bound = 0.9 - 4 * quantizer.standard_error(factors.min(), factors.min(), 0.9)
    assert (
        np.triu(estimate_inner_products(decoded, decoded) >= lower_bound, 1).sum() < 5
    )


def test_edges_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 64)
    rng = np.random.default_rng(1)
    noise_scale = np.repeat([0.33, 0.08], 250)[:, None]
    cluster = rng.normal(size=32) + noise_scale * rng.normal(size=(500, 32))
    angles = np.arange(6) * 0.4
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 30)]
    )
    above = make_vector_pairs(0.900001, 50)
    below = make_vector_pairs(0.899999, 50, seed=2)
    vectors = rng.permutation(
        np.concatenate([cluster, cluster[[0] * 40], chain, *above, *below])
    )

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = min_component_ids(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), root, n == root) for n, root in roots.items()
    ]
    assert_rows(run_embedding_dedup(spark, enumerate(vectors.tolist())), expected)


def test_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 64)
    cells_spy = mock.Mock(wraps=embedding_dedup._cells)
    monkeypatch.setattr(embedding_dedup, "_cells", cells_spy)
    cluster = 1 + 0.02 * np.random.default_rng(0).normal(size=(3000, 16))
    expected = [(n, 2999, 0, n == 0) for n in range(3000)]
    assert_rows(run_embedding_dedup(spark, enumerate(cluster.tolist())), expected)
    assert cells_spy(*cells_spy.call_args.args).count() < len(cluster)


def test_invalid_vectors_are_isolated_and_extreme_magnitudes_still_match(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2 + [
        [1.0, 1.0, 0.0]
    ]
    similar = [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), *[(22, [1.0, 1.0])] * 2]
    actual = index_by_id(
        run_embedding_dedup(spark, [*enumerate(invalid), *similar, (None, [1.0, 1.0])])
    )
    assert [tuple(actual.pop(n))[1:3] for n in (20, 21, 22)] == [(2, 20)] * 3
    assert sorted(map(tuple, actual.values())) == [
        (n, 0, n, True) for n in range(len(invalid))
    ]


def test_empty_input_produces_no_components(spark):
    assert_rows(run_embedding_dedup(spark, []), [])
