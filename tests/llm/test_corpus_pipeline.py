"""End-to-end tests for the corpus pipeline. The injected documents and their PII are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from powermarket.llm import queries
from powermarket.llm.support.vocabularies import get_tokenizer_path
from powermarket.llm.support.workspace import keep_result
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def planted_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("planted")
    source_dir = data_root / "sf0.001"
    docs, labels = read_rows(source_dir, "documents"), read_rows(source_dir, "labels")
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    text = max(
        (doc["text"] for doc in docs if doc["doc_id"] in high_quality_ids), key=len
    )
    injected = {
        1001: text,
        1002: f"{text} and",
        1003: "!! ".join(text.upper().split()),
        1004: f"{' '.join(text.split()[::-2])} jo@example.org",
        1005: None,
        1006: "",
        None: " ".join(text.split()[::3] * 150),
    }
    docs += [
        {"doc_id": n, "text": t, "lang": None, "source": None, "n_chars": None}
        for n, t in injected.items()
    ] * 2
    docs = [doc | dict.fromkeys(CONFLICTING_COLUMNS, "mine") for doc in docs]
    pq.write_table(pa.Table.from_pylist(docs), output_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), output_dir / "labels.parquet")
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, planted_dir):
    docs = queries.read_table(spark, planted_dir)
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = keep_result(stage(spark, docs, planted_dir))
        outputs[name] = docs.collect()

    def count_injected(stage: str) -> Counter:
        return Counter(row.doc_id for row in outputs[stage] if row.source is None)

    assert count_injected("quality") == dict.fromkeys(
        [1001, 1002, 1004, 1005, 1006, None], 2
    )
    assert (
        count_injected("near_duplicates")
        == count_injected("personal_data")
        == dict.fromkeys([1004, 1005, None], 1)
    )
    redacted = {row.doc_id: row for row in outputs["personal_data"]}
    assert redacted[1004].text.endswith(" <EMAIL>") and redacted[1004].n_chars == len(
        redacted[1004].text
    )
    assert (redacted[1005].text, redacted[1005].n_chars) == (None, None)

    copy_counts = Counter(row.doc_id for row in outputs["mixing"])
    assert {copy_counts[doc_id] for doc_id in redacted} == {0, 1, 2, 3}
    assert all(row == redacted[row.doc_id] for row in outputs["mixing"])

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(get_tokenizer_path(queries.SENTENCEPIECE_MODEL))
    )
    assert Counter(row.doc_id for row in outputs["encoding"]) == copy_counts
    assert all(
        row.token_ids == tokenizer.encode(redacted[row.doc_id].text or "")
        for row in outputs["encoding"]
    )
    assert sorted(
        map(str, corpus_pipeline.run(spark, planted_dir).collect())
    ) == sorted(map(str, outputs["encoding"]))


def test_empty_input_returns_empty_result(spark, data_root, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(data_root / "sf0.001" / table)[:0], tmp_path / table
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "token_ids" in result.columns
