"""Tests for the compression-based quality classifier, evaluated on held-out labels."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from powermarket.llm import quality, queries
from tests.llm import corpus
from tests.support.compare import assert_same_rows
from tests.support.tables import create_dataframe, read_rows

LABELS = "doc_id long, quality int"


def generate_low_quality_text(rng: Random, n_words: int) -> str:
    # Synthetic test data, deliberately garbled.
    return "!! ".join(corpus.generate_text(rng, n_words).upper().split())


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [
        (labels[row.doc_id], row.score, row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_score, y_pred = np.array(held_out_rows).T
    assert y_pred[y_true == 1].mean() > 0.98 and y_pred[y_true == 0].mean() < 0.1
    assert (
        abs(y_score.mean() - y_true.mean()) < 0.02
        and np.mean((y_score - y_true) ** 2) < 0.02
    )


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    labels = read_rows(data_dir, "labels")
    for row in labels:
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
            row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_rows(data_dir, "documents")[::-1]),
        tmp_path / "documents.parquet",
    )
    scores = [
        sorted(queries.quality_scores(spark, directory).collect())
        for directory in (data_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_classify_scores_full_text_and_handles_edge_case_rows(spark):
    rng = Random(0)
    texts = [
        corpus.generate_text(rng, 150) if n % 4 else generate_low_quality_text(rng, 150)
        for n in range(2, 160)
    ]
    train_df = corpus.documents(spark, [None, "", *texts])
    labels = [(n, int(n % 4 > 0)) for n in range(160)] + [
        (None, 1),
        (5, None),
        (5, 1),
        (7, 3),
        (999, 0),
    ]
    model = quality.fit(
        train_df, create_dataframe(spark, labels, LABELS), max_per_label=100
    )

    good_text = corpus.generate_text(rng, 100_000)
    good_prefix_text = (
        f"{corpus.generate_text(rng, 1000)} {generate_low_quality_text(rng, 50_000)}"
    )
    input_rows = [
        (1, good_text, "a"),
        (1, good_text, "b"),
        (2, good_prefix_text, None),
        (None, None, None),
        (3, "", None),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, input_rows), "score")
    rows = quality.classify(docs, model).collect()
    scores = {row.text: row.score for row in rows}
    assert (
        scores[good_text] > 0.9
        and scores[good_prefix_text] < 0.2
        and scores[None] == scores[""] > 0.3
    )
    corpus.assert_conflicting_columns_preserved(rows)
    assert_same_rows(
        quality.filter_by_quality(docs, model), docs.filter("NOT doc_id <=> 2")
    )
    assert quality.classify(docs.limit(0), model).collect() == []


def test_fit_handles_no_labels_or_single_class(spark):
    docs = corpus.documents(spark, ["some text", "other text", None])
    no_labels_model = quality.fit(docs.limit(0), create_dataframe(spark, [], LABELS))
    assert {row.score for row in quality.classify(docs, no_labels_model).collect()} == {
        0.5
    }
    single_class_model = quality.fit(
        docs, create_dataframe(spark, [(0, 1), (1, 1)], LABELS)
    )
    assert all(
        0.5 < row.score < 1
        for row in quality.classify(docs, single_class_model).collect()
    )
