"""Tests for source mixing against a reference that sorts each source by its sampling hash."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import lit

from powermarket.llm import mixing, queries
from powermarket.llm.support.tables import shuffle_key
from tests.llm import corpus
from tests.support.tables import read_rows


def compute_reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return targets | shares
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )
    return targets


def group_by_source(rows: list) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_thresholds_match_sorted_reference_and_copies_are_monotonic_in_budget(spark):
    rng = Random(0)
    sources = ["a"] * 20 + ["Z"] * 4000 + ["é"] * 700 + ["😀"] * 250 + [None] * 600
    docs = corpus.documents(
        spark,
        [(n, "w " * rng.randint(0, 40), source) for n, source in enumerate(sources)],
    )
    budgets = (0.01, 0.5, 1.0, 4.0)
    weights = {"Z": 5, "a": 2, "é": 1, "😀": 5, None: 2}
    allocated_df = mixing.allocate_budgets(docs, (5, 2, 1), budgets)
    groups = group_by_source(
        allocated_df.withColumn("key", mixing._sampling_key(shuffle_key(0, "mix")))
        .orderBy("key")
        .collect()
    )
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}

    for index, budget in enumerate(budgets):
        for source, target in compute_reference_targets(sizes, weights, budget).items():
            rows = groups[source]
            copies = [row.allotments[index].copies for row in rows]
            assert {row.source_size for row in rows} == {sizes[source]}
            assert rows[0].allotments[index].target == pytest.approx(target)
            assert copies == sorted(copies, reverse=True) and copies[0] <= min(
                copies[-1] + 1, 3
            )
            cumulative_sizes = accumulate(
                (row.size for row in rows),
                initial=round(target) // sizes[source] * sizes[source],
            )
            sampled_size = sum(
                row.size * n for row, n in zip(rows, copies, strict=True)
            )
            assert abs(sampled_size - round(target)) == min(
                abs(total - round(target)) for total in cumulative_sizes
            )
    copies_per_budget = [
        [allocation.copies for allocation in row.allotments]
        for rows in groups.values()
        for row in rows
    ]
    assert all(copies == sorted(copies) for copies in copies_per_budget)


def test_query_approximates_source_targets_on_sample_data(spark, sample_dir, capsys):
    result_df = queries.source_mixture(spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Sort", "Exchange hash")
    )
    groups = group_by_source(result_df.collect())
    word_counts = {
        doc["doc_id"]: len(corpus.split_words(doc["text"]))
        for doc in read_rows(sample_dir, "documents")
    }
    assert {
        row.doc_id: row.size for rows in groups.values() for row in rows
    } == word_counts
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(groups))
    }
    sizes = {source: rows[0].source_size for source, rows in groups.items()}
    for source, target in compute_reference_targets(sizes, weights, 1).items():
        rows = groups[source]
        assert rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )


def test_mix_upsamples_and_drops_edge_case_rows(spark):
    input_rows = [
        (1, "a b", "up"),
        (1, "a b", "up"),
        (None, None, "up"),
        (2, "w " * 500_000, "unnamed"),
        (3, "", "void"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*input_rows, (4, "c", None)]), "size", "copies"
    )
    mixed_df = mixing.mix(docs, {"up": 1, "void": 1, None: 1})
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in rows) == {1: 6, None: 3, 4: 3}
    corpus.assert_conflicting_columns_preserved(rows)
    assert mixing.mix(docs.limit(0), (1,)).collect() == []


def test_mix_meets_targets_when_source_has_only_duplicate_rows(spark):
    input_rows = (
        [(7, "a b", "repeated")] * 900
        + [(None, "c d", "no ids")] * 900
        + [(n, "e f", "web") for n in range(900)]
    )
    docs = corpus.documents(spark, input_rows)
    weights = {"repeated": 1, "no ids": 4, "web": 4}
    rows = mixing.mix(docs, weights).collect()
    assert Counter(row.source for row in rows) == {
        "repeated": 300,
        "no ids": 1200,
        "web": 1200,
    }
    assert Counter(mixing.mix(docs.repartition(5), weights).collect()) == Counter(rows)


def test_mix_accepts_custom_size_and_rejects_negative_weights(spark):
    docs = corpus.documents(spark, [(n, None, "ab"[n % 2]) for n in range(400)])
    mixed_df = mixing.mix(docs, {"a": 3, "b": 1}, budget=0.5, size=lit(10))
    assert dict(mixed_df.groupBy("source").count().collect()) == {"a": 150, "b": 50}
    with pytest.raises(ValueError, match="negative"):
        mixing.mix(docs, {"a": -1})
