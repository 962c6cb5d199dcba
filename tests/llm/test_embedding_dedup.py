"""Tests for spherical cap filters and embedding deduplication against a brute-force all-pairs reference."""

import math
from collections import Counter

import numpy as np
import pytest

from powermarket.llm import embedding_dedup, queries
from powermarket.llm.cap_filters import (
    CapFilters,
    build_filters,
    sample_pairs_at_cosine,
    normalize_rows,
)
from powermarket.llm.support import tiles
from tests.llm.corpus import find_component_roots, with_conflicting_columns
from tests.support.tables import create_dataframe, read_rows

EMBEDDINGS = "vec_id long, embedding array<double>"


def brute_force_deduplicate(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_rows(vectors)
    edges = [
        (ids[a], ids[b])
        for a, b in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))
    ]
    roots = find_component_roots(ids, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    )


def test_list_decode_returns_exactly_the_filters_above_threshold():
    rng = np.random.default_rng(0)
    codewords = normalize_rows(rng.standard_normal((2, 3, 6, 12))) / 3
    vectors = normalize_rows(rng.standard_normal((40, 12)))
    directions = (
        codewords[:, 0, :, None, None]
        + codewords[:, 1, None, :, None]
        + codewords[:, 2, None, None, :]
    )
    row_ids, filter_ids, _ = CapFilters(codewords, 0.3).list_decode(vectors)
    expected = np.argwhere(vectors @ directions.reshape(-1, 12).T >= 0.3)
    assert len(expected) > 40 and sorted(
        zip(row_ids, filter_ids, strict=True)
    ) == sorted(map(tuple, expected))


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(4, 10**9), (64, 5000), (64, 10**6), (384, 10**5)]
)
def test_filters_meet_target_recall_across_sizes(dimension, n_vectors):
    filters = build_filters(dimension, n_vectors, 0.9, 0.99, seed=0)
    pairs = sample_pairs_at_cosine(0.9, dimension, 500, np.random.default_rng(5))
    left_matches, right_matches = (
        set(zip(*filters.list_decode(vectors)[:2], strict=True)) for vectors in pairs
    )
    assert len({row_id for row_id, _ in left_matches & right_matches}) >= 0.97 * 500


def test_high_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate(
        [
            *sample_pairs_at_cosine(0.9001, 64, 400, rng),
            *sample_pairs_at_cosine(0.8999, 64, 200, rng),
        ]
    )
    vectors *= rng.uniform(0.01, 100, (len(vectors), 1))
    rows = embedding_dedup.near_duplicates(
        create_dataframe(spark, enumerate(vectors.tolist()), EMBEDDINGS)
    ).collect()
    matched_rows = [row for row in rows if row.n_links]
    assert len(matched_rows) >= 0.97 * 800
    assert all(
        row.vec_id < 800 and row[1:] == (1, row.vec_id % 400, row.vec_id < 400)
        for row in matched_rows
    )


def test_link_counts_are_exact_within_and_across_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE_SIDE", 32)
    rng = np.random.default_rng(2)
    centroids = np.concatenate(
        [
            *sample_pairs_at_cosine(0.9, 64, 1, rng),
            *sample_pairs_at_cosine(0.97, 64, 1, rng),
        ]
    )
    vectors = np.repeat(centroids, 150, axis=0) + rng.normal(0, 0.004, (600, 64))
    vectors = np.concatenate(
        [vectors, vectors[[0] * 100], rng.standard_normal((100, 64))]
    )
    ids = rng.permutation(len(vectors)).tolist()
    actual = embedding_dedup.near_duplicates(
        create_dataframe(spark, zip(ids, vectors.tolist(), strict=True), EMBEDDINGS)
    )
    assert sorted(actual.collect()) == brute_force_deduplicate(ids, vectors)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings")
    expected = brute_force_deduplicate(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert sorted(queries.embedding_components(spark, sample_dir).collect()) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300]),
        (None, [1e-300, 0.0, 0.0]),
        (22, [-1.0, 0.0]),
    ]
    df = with_conflicting_columns(
        create_dataframe(spark, [*enumerate(invalid_vectors), *valid_rows], EMBEDDINGS),
        "kept",
        "signs",
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22)
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert Counter(
        map(tuple, embedding_dedup.near_duplicates(df).collect())
    ) == Counter(expected)


def test_empty_table(spark):
    assert (
        embedding_dedup.near_duplicates(
            create_dataframe(spark, [], EMBEDDINGS)
        ).collect()
        == []
    )
