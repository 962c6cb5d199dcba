"""Parity tests for the rebuilt SentencePiece models against the reference sentencepiece library."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from powermarket.llm import queries, sentence_pieces
from powermarket.llm.sentence_pieces import SentencePieceCodec, parse_model
from powermarket.llm.support.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.tables import create_dataframe, read_rows

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "  two  spaces ",
        "tab\tand\nline\r\n",
        "<s> <unk> <0x41></s>",
        "\x00 𝔘 😀 日本語 ﬁ Ａ",
        "a▁b ▁",
        "x" * 5000,
    ),
    *(f"a{' ' * length}b{' ' * length}" for length in range(1, 70)),
]


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(
    scope="module", params=["as published", "unigram", "normalising", "without bytes"]
)
def variant(request, model_path):
    """Return the codec and reference processor for the published model or a variant with different settings."""
    model = parse_model(model_path.read_bytes())
    if request.param == "unigram":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for index, piece in enumerate(model.pieces):
            piece.score = (
                -5 - index * 7919 % 10007 / 1024 if piece.type == piece.NORMAL else 0
            )
    if request.param == "normalising":
        model.normalizer_spec.remove_extra_whitespaces = True
    if request.param == "without bytes":
        model.trainer_spec.byte_fallback = model.normalizer_spec.add_dummy_prefix = (
            False
        )
        del model.pieces[3:259]
    model_bytes = model.SerializeToString()
    return SentencePieceCodec(model_bytes), sentencepiece.SentencePieceProcessor(
        model_proto=model_bytes
    )


def assert_parity(variant, texts: list[str]) -> None:
    codec, reference = variant
    token_ids, has_parity = codec.encode(pa.array(texts), recheck_share=1).flatten()
    assert token_ids.to_pylist() == reference.encode(texts)
    assert all(has_parity.to_pylist())
    assert codec.decode(token_ids).to_pylist() == [
        reference.decode(ids) for ids in token_ids.to_pylist()
    ]


def test_parity_on_edge_case_texts(variant):
    assert_parity(variant, EDGE_CASE_TEXTS)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from("the an \n.é1") | st.characters(codec="utf-8")),
        min_size=1,
        max_size=8,
    )
)
def test_parity_on_arbitrary_text(variant, texts):
    assert_parity(variant, texts)


def test_rebuilds_normalization_map_and_flags_mismatches(model_path):
    model = parse_model(model_path.read_bytes())
    nfkc_proto = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    model.normalizer_spec.precompiled_charsmap = (
        type(model).FromString(nfkc_proto).normalizer_spec.precompiled_charsmap
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    model_bytes = model.SerializeToString()
    codec = SentencePieceCodec(model_bytes)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    assert_parity(
        (codec, reference), ["ﬁne Ａ ①\u00a0x\t y", "e\u0301 ｶ ㌔", "  plain  "]
    )

    grapheme_clusters = ["Ａ\u0301\u0302", "ﬁ\u0301", "a\r\nb", "x\u200d\u00a0\u0301"]
    token_ids, has_parity = codec.encode(
        pa.array(grapheme_clusters), recheck_share=0
    ).flatten()
    assert has_parity.to_pylist() == list(
        map(list.__eq__, token_ids.to_pylist(), reference.encode(grapheme_clusters))
    )


def test_incorrect_merges_are_flagged_and_full_cache_does_not_change_output(
    model_path, monkeypatch
):
    texts = pa.array(["a", "unbelievable", "", "so unbelievable"])
    expected = SentencePieceCodec(model_path.read_bytes()).encode(texts, 0)
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_WORDS", 2)
    monkeypatch.setattr(sentence_pieces, "_BYTES_PER_STEP", 4)
    assert SentencePieceCodec(model_path.read_bytes()).encode(texts, 0) == expected

    monkeypatch.setattr(sentence_pieces, "_merges", lambda _scores: [("▁", "a")])
    assert SentencePieceCodec(model_path.read_bytes()).encode(texts, 0).field(
        "has_parity"
    ).to_pylist() == [True, False, True, False]


def peak_arrow_bytes(model_bytes: bytes) -> int:
    """Encode 4 MB of text and return this process's peak Arrow memory usage in bytes."""
    SentencePieceCodec(model_bytes).encode(pa.array(["a b c d " * 500] * 1000), 0)
    return pa.default_memory_pool().max_memory()


def test_encodes_large_batch_with_bounded_memory(model_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert (
            pool.submit(peak_arrow_bytes, model_path.read_bytes()).result() < 32 << 20
        )


def test_cache_memory_is_bounded_for_long_words():
    cache = sentence_pieces._BoundedCache(lambda words: words)
    baseline_bytes = pa.total_allocated_bytes()
    for start in range(0, 64, 4):
        words = pa.array(
            [
                bytes([byte_value]) * 2**20
                for byte_value in (0, *range(start, start + 4), 1)
            ]
        )
        assert cache(words) == words
    assert pa.total_allocated_bytes() - baseline_bytes < 40 << 20


def test_token_ids_stay_aligned_with_rows_when_batch_is_chunked(
    spark, model_path, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "_BYTES_PER_STEP", 64)
    monkeypatch.setattr(sentence_pieces, "_IDS_PER_STEP", 16)
    reference = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    texts = [None, "", *(f"row {index} " * (index % 7) for index in range(60)), None]
    docs = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    ).coalesce(1)
    rows = sentence_pieces.decode(
        sentence_pieces.encode_with_round_trip(docs, model_path), model_path
    ).collect()
    expected = [
        (doc_id, reference.encode(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert sorted((row.doc_id, row.token_ids, row.decoded) for row in rows) == expected
    assert all(row.has_parity and row.round_trips for row in rows)


def test_query_encodes_every_sample_document(spark, sample_dir, model_path):
    reference = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    expected_ids = {
        doc["doc_id"]: reference.encode(doc["text"] or "")
        for doc in read_rows(sample_dir, "documents")
    }
    rows = queries.sentence_piece_ids(spark, sample_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in rows} == expected_ids
    assert all(
        row["has_parity"]
        and row["round_trips"]
        and row["n_tokens"] == len(row["token_ids"])
        for row in rows
    )


def test_edge_case_rows_round_trip(spark, model_path):
    texts = [None, "", "same", "same", " lead and trail ", "é😀 " * 200_000]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, None) for text in texts]), "token_ids", "decoded"
    )
    rows = sentence_pieces.decode(
        sentence_pieces.encode(docs, model_path), model_path
    ).collect()
    assert sorted(row.decoded for row in rows) == sorted(text or "" for text in texts)
    assert_conflicting_columns_preserved(rows)
    assert (
        sentence_pieces.encode_with_round_trip(docs.limit(0), model_path).collect()
        == []
    )


def test_decode_handles_null_special_and_invalid_token_ids(spark, model_path):
    cases = [
        (None, ""),
        ([], ""),
        ([1, 264, 2], "a"),
        ([264, None, -1, 10**6], "a ⁇  ⁇  ⁇ "),
        ([3 + 0xFF], "�"),
    ]
    rows = sentence_pieces.decode(
        create_dataframe(spark, cases, "token_ids array<long>, expected string"),
        model_path,
    ).collect()
    assert [row.decoded for row in rows] == [row.expected for row in rows]


def test_rejects_word_level_model(model_path):
    model = parse_model(model_path.read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.WORD
    with pytest.raises(ValueError, match="unigram and BPE"):
        SentencePieceCodec(model.SerializeToString())
