"""Tests for token attribution against Hugging Face tokenizers offsets for the same vocabulary."""

from random import Random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from powermarket.llm import queries, token_counts
from powermarket.llm.support.vocabularies import get_tokenizer_path
from tests.llm import corpus
from tests.support.tables import create_dataframe, read_rows

SPANS_SCHEMA = "text string, given array<struct<name: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def ranks():
    return get_tokenizer_path(queries.BYTE_BPE_RANKS)


@pytest.fixture(scope="module")
def tokenizer():
    reference = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    reference.post_processor, reference.encode_special_tokens = None, True
    return reference


def compute_reference_counts(
    offsets: list[tuple], sections: list, rule: str
) -> tuple[list[float], list[int], int]:
    counts = [0.0] * len(sections)
    crossing_counts = [0] * len(sections)
    n_unattributed = 0
    for start, end in offsets:
        overlaps = {
            i: n
            for i, s in enumerate(sections)
            if (n := min(end, s.end) - max(start, s.start)) > 0
        }
        n_unattributed += not overlaps
        for index, overlap in overlaps.items():
            section_by_rule = {
                "first": min(overlaps),
                "last": max(overlaps),
                "largest": max(overlaps, key=overlaps.get),
            }
            counts[index] += (
                overlap / sum(overlaps.values())
                if rule == "proportional"
                else index == section_by_rule[rule]
            )
            crossing_counts[index] += overlap < end - start
    return counts, crossing_counts, n_unattributed


@pytest.mark.parametrize("rule", token_counts.ATTRIBUTION_RULES)
def test_attribution_rule_matches_brute_force(spark, ranks, tokenizer, rule):
    rng, rows = Random(0), []
    for _ in range(120):
        text = f"{corpus.generate_text(rng, 8)} 😀日本\n\ninternational <|endoftext|>  {corpus.generate_text(rng, 4)}"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=14))
        rows.append(
            (
                text,
                [
                    ("part", a, b)
                    for a, b in zip(boundaries, boundaries[1:], strict=False)
                    if rng.random() < 0.8
                ],
            )
        )
    for row in token_counts.count_tokens(
        create_dataframe(spark, rows, SPANS_SCHEMA), col("given"), ranks, rule
    ).collect():
        offsets = tokenizer.encode(row.text, add_special_tokens=False).offsets
        counts, crossing_counts, n_unattributed = compute_reference_counts(
            offsets, row.given, rule
        )
        assert (row.n_tokens, row.n_unattributed) == (len(offsets), n_unattributed)
        assert [section.n_tokens for section in row.sections] == pytest.approx(counts)
        assert [section.n_crossing for section in row.sections] == crossing_counts


def test_query_attributes_every_token_in_sample_data(spark, sample_dir, tokenizer):
    texts = {
        doc["doc_id"]: doc["text"] or "" for doc in read_rows(sample_dir, "documents")
    }
    rows = queries.line_token_counts(spark, sample_dir).collect()
    encodings = tokenizer.encode_batch_fast(
        [texts[row.doc_id] for row in rows], add_special_tokens=False
    )
    assert len(rows) == len(texts)
    for row, encoding in zip(rows, encodings, strict=True):
        assert (
            row.n_tokens
            == len(encoding)
            == sum(section.n_tokens for section in row.sections)
        )
        assert (
            "".join(
                texts[row.doc_id][section.start : section.end]
                for section in row.sections
            )
            == texts[row.doc_id]
        )


def test_fields_are_concatenated_before_tokenizing(spark, ranks):
    text, sections = token_counts.concat_fields_with_sections(
        {"title": "title", "note": "note", "body": "body"}, ""
    )
    pages_df = create_dataframe(
        spark,
        [("the inter", None, "national day")],
        "title string, note string, body string",
    )
    (row,) = token_counts.count_tokens(
        pages_df.withColumn("text", text), sections, ranks
    ).collect()
    assert row.sections == [
        ("title", 0, 9, 1, 1),
        ("note", 9, 9, 0, 0),
        ("body", 9, 21, 2, 1),
    ]


def test_count_tokens_handles_edge_case_rows_and_sections(spark, ranks):
    cases = [
        (None, [("a", 0, 5)], 0, [("a", 0, 0, 0, 0)]),
        ("", [], 0, []),
        ("one two", None, 2, []),
        (
            "one two",
            [("b", 2, 99), None, (None, -4, 3)],
            2,
            [(None, 0, 3, 1, 0), ("b", 3, 7, 1, 0)],
        ),
        (
            "one two",
            [("all", None, None), ("backwards", 5, 1)],
            2,
            [("all", 0, 7, 2, 0), ("backwards", 7, 7, 0, 0)],
        ),
        (
            " " * 1_100_000 + "a",
            [("end", 1_100_000, None)],
            1_100_000,
            [("end", 1_100_000, 1_100_001, 1, 1)],
        ),
    ]
    docs = create_dataframe(
        spark,
        [(index, *case[:2]) for index, case in enumerate(cases)],
        f"place int, {SPANS_SCHEMA}",
    )
    docs = corpus.with_conflicting_columns(docs, "sections", "n_tokens")
    rows = sorted(token_counts.count_tokens(docs, col("given"), ranks).collect())
    assert [(row.n_tokens, row.sections) for row in rows] == [
        case[2:] for case in cases
    ]
    corpus.assert_conflicting_columns_preserved(rows)
    for subset_df in (docs.limit(0), docs.filter("place = 1")):
        assert (
            len(token_counts.count_tokens(subset_df, col("given"), ranks).collect())
            == subset_df.count()
        )
