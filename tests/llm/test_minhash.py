"""Tests for MinHash signatures and near-duplicate clusters against exact pairwise Jaccard similarity."""

from itertools import combinations
from random import Random

import pytest

from powermarket.llm import minhash
from powermarket.llm.support import tiles
from tests.llm import corpus
from tests.support.tables import create_dataframe


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def test_minhash_estimate_approximates_exact_jaccard(spark):
    rng = Random(0)
    text = corpus.generate_text(rng, 3000)
    pairs = [
        (text, corpus.apply_random_edits(rng, text, n_edits))
        for n_edits in range(0, 900, 30)
    ]
    pairs += [
        (None, ""),
        (None, "a"),
        ("Two WORDS", "two\twords"),
        (text, corpus.generate_text(rng, 100)),
    ]
    signatures = {f"of_{side}": minhash.DEFAULT_FAMILY.signature(side) for side in "ab"}
    signatures_df = create_dataframe(spark, pairs, "a string, b string").withColumns(
        signatures
    )
    similarity_df = signatures_df.select(
        "a", "b", minhash.estimate_jaccard("of_a", "of_b"), minhash.jaccard("a", "b")
    )
    errors = []
    for a, b, estimate, exact in similarity_df.collect():
        assert exact == jaccard_similarity(
            set(corpus.get_shingles(a, 5)), set(corpus.get_shingles(b, 5))
        )
        assert estimate == pytest.approx(exact, abs=0 if exact in (0, 1) else 0.15)
        errors.append(estimate - exact)
    assert abs(sum(errors) / len(errors)) < 0.03


def test_clusters_match_brute_force_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE_SIDE", 16)
    rng = Random(1)
    original = corpus.generate_text(rng, 200)
    passage = corpus.generate_text(rng, 70)
    chain = [corpus.generate_text(rng, 150)]
    for _ in range(30):
        chain.append(corpus.apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(
            corpus.apply_random_edits(rng, original, rng.randint(0, 8))
            for _ in range(120)
        ),
        *(
            f"{passage} {corpus.generate_text(rng, rng.randint(1, 40))}"
            for _ in range(120)
        ),
        *chain,
        *(corpus.generate_text(rng, 30) for _ in range(30)),
    ]
    rng.shuffle(texts)
    shingle_sets = [set(corpus.get_shingles(text, 5)) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    clusters_df = minhash.near_duplicates(corpus.documents(spark, texts).repartition(3))
    assert dict(clusters_df.collect()) == corpus.find_component_roots(
        range(len(texts)), edges
    )


def test_near_duplicates_handles_edge_case_rows(spark):
    long_text = corpus.generate_text(Random(2), 80_000)
    other_text = corpus.generate_text(Random(3), 40)
    cases = [
        (1, None, 1),
        (2, " ", 1),
        (None, long_text, None),
        (3, long_text, 3),
        *[(4, f"{long_text} tail", 3)] * 2,
    ]
    cases += [
        (6, other_text, 5),
        (6, "few words", 5),
        (5, "FEW words", 5),
        (7, other_text, 5),
        (8, "few other words", 8),
    ]
    docs = corpus.documents(spark, [(doc_id, text, None) for doc_id, text, _ in cases])
    rows = minhash.near_duplicates(
        corpus.with_conflicting_columns(docs, "class_id")
    ).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        ((doc_id, root) for doc_id, _, root in cases), key=str
    )


def test_near_duplicates_handles_empty_input(spark):
    assert minhash.near_duplicates(corpus.documents(spark, [])).collect() == []
