"""Tests for the deleted-interpolation language model against a dictionary-based n-gram reference."""

import math
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, isnull, lit, spark_partition_id, when

from powermarket.llm import language_model, queries
from powermarket.llm.support.workspace import keep_result
from tests.llm import corpus
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


class ReferenceModel:
    def __init__(self, texts: list) -> None:
        ngrams = [
            trigram[-order:]
            for text in texts
            for trigram in self.trigrams(text)
            for order in (1, 2, 3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.n_tokens, self.vocabulary = self.contexts[()], [
            ngram[0] for ngram in self.counts if len(ngram) == 1
        ]

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        tokens = ["START", "START", *corpus.split_words(text), "END"]
        return list(zip(tokens, tokens[1:], tokens[2:], strict=False))

    def probability(self, trigram: tuple, weights: list) -> float:
        interpolated = 1 / (len(self.vocabulary) + 1)
        for order, bucket_weights in enumerate(weights, 1):
            if context_count := self.contexts[trigram[-order:-1]]:
                weight = bucket_weights[1 if order == 1 else context_count.bit_length()]
                interpolated = (
                    weight * self.counts[trigram[-order:]] / context_count
                    + (1 - weight) * interpolated
                )
        return interpolated

    def log_probability(self, text: str | None, weights: list) -> float:
        return sum(
            math.log10(self.probability(trigram, weights))
            for trigram in self.trigrams(text)
        )

    def yardstick(self, text: str | None) -> tuple:
        counts = [self.counts[trigram[-1:]] for trigram in self.trigrams(text)]
        base_score = sum(
            math.log10((n + 0.5) / (self.n_tokens + 0.5 * (len(self.vocabulary) + 1)))
            for n in counts
        )
        return len(counts), sum(n > 0 for n in counts), self.n_tokens, base_score


def generate_markov_text(rng: Random) -> str:
    """Generate text in which most words are determined by the previous two."""
    words = [0, 1]
    for _ in range(rng.randint(0, 60)):
        words.append(
            (words[-1] * 3 + words[-2]) % 23
            if rng.random() < 0.7
            else int(rng.paretovariate(0.6))
        )
    return " ".join(f"W{word}" for word in words[2:])


def test_scores_match_brute_force_and_weights_maximise_validation_likelihood(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "BYTES_PER_BLOCK", 2000)
    rng = Random(0)
    texts = [generate_markov_text(rng) for _ in range(600)]
    docs = corpus.documents(spark, texts).repartition(3)
    scored = language_model.score_documents(
        docs, col("doc_id") % 5 > 0, deleted_share=0.3
    )

    model = ReferenceModel([text for n, text in enumerate(texts) if n % 5])
    expected = [
        (
            doc_id,
            doc_id % 5 > 0,
            *model.yardstick(text),
            model.log_probability(text, scored.weights),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(scored.documents, expected)
    held_out = expected[::5]
    assert sum(row[-1] for row in held_out) > 0.75 * sum(row[-2] for row in held_out)
    for context in (
        ("START", "START"),
        ("w3", "w10"),
        ("never", "w1"),
        ("never", "seen"),
    ):
        total = sum(
            model.probability((*context, word), scored.weights)
            for word in [*model.vocabulary, "unknown"]
        )
        assert total == pytest.approx(1)

    split = (
        docs.filter("doc_id % 5 > 0")
        .select("text", language_model.is_held_out(0.3, 0))
        .collect()
    )
    train_model = ReferenceModel([text for text, is_val in split if not is_val])
    val_texts = [text for text, is_val in split if is_val]
    for order in (1, 2, 3):
        *lower_orders, fitted = scored.weights[:order]
        candidates = (fitted, fitted * 0.9, fitted + (1 - fitted) * 0.3)
        best, *others = (
            sum(
                train_model.log_probability(text, [*lower_orders, w])
                for text in val_texts
            )
            for w in candidates
        )
        assert best > max(others)


def test_query_computes_baseline_and_outperforms_it_on_held_out_documents(
    spark, sample_dir
):
    docs = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs}
    model = ReferenceModel(
        [text for doc_id, text in docs.items() if not held_out[doc_id]]
    )
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [(n, held_out[n], *model.yardstick(text)) for n, text in docs.items()],
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \t",
        " END end\x0bÉ é\xa0x ",
        "same text",
        "same text",
        corpus.generate_text(Random(1), 60_000),
    ]
    docs = corpus.documents(
        spark, [(None, text, None) for text in texts] + [(1, "unseen text", None)]
    )
    docs = corpus.with_conflicting_columns(docs, "role", "block", "score")
    scored = language_model.score_documents(docs, when(isnull("doc_id"), True), order=2)
    model = ReferenceModel(texts)
    rows = [(None, True, text) for text in texts] + [(1, False, "unseen text")]
    expected = [
        (
            *row[:2],
            *model.yardstick(row[2]),
            model.log_probability(row[2], scored.weights),
        )
        for row in rows
    ]
    assert_same_rows(scored.documents, expected)


def test_handles_empty_training_set_and_empty_input(spark):
    docs = corpus.documents(spark, ["two words"])
    untrained = language_model.score_documents(docs, lit(False), order=2)
    assert untrained.documents.collect() == [(0, False, 3, 0, 0, 0, 0)]
    assert (
        language_model.score_documents(
            docs.limit(0), lit(True), order=1
        ).documents.collect()
        == []
    )


def test_blocks_are_evenly_distributed_across_scoring_tasks(spark, monkeypatch):
    def with_partition_id(scores_df):
        return keep_result(scores_df.withColumn("task", spark_partition_id()))

    monkeypatch.setattr(language_model, "keep_result", with_partition_id)
    docs = spark.range(0, 1200, 1, 12).select(
        col("id").alias("doc_id"), lit("a b c").alias("text")
    )
    scored = language_model.score_documents(
        docs, col("doc_id") % 5 != 1, order=1
    ).documents
    partition_sizes = [row["count"] for row in scored.groupBy("task").count().collect()]
    assert len(partition_sizes) == 12 and max(partition_sizes) < 120
