"""SentencePiece encoding and decoding backed by the ``tokenizers`` library.

The model file is parsed and converted to ``tokenizers`` components: the normaliser, the whitespace
marker, byte fallback, and either the unigram scores or the BPE merges derived from the scores.

In typical models a piece never crosses a word boundary, so each batch is split into words and only
distinct, uncached words are encoded, on multiple threads. Decoding works the same way. To check parity,
the reference ``sentencepiece`` library also encodes each of those words and a sample of the full texts.
"""

import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from powermarket.llm.support.batches import (
    lengths_to_offsets,
    once_per_worker,
    pack_runs,
    sum_runs,
    slices_by_weight,
    unpack_runs,
    iter_utf8_bytes,
)
from powermarket.llm.support.tables import with_struct_fields
from powermarket.session import apply_default_settings

MARKER = "▁"

REMEMBERED_WORDS = 500_000
# A document without spaces is a single word, so the cache needs a byte limit as well as an entry limit.
REMEMBERED_BYTES = 24 << 20

# A sub-batch needs about 30x its text size in working memory, per core and outside the JVM heap.
_BYTES_PER_STEP = 1 << 20
_IDS_PER_STEP = 1 << 19
_WORDS_PER_CALL = 4_000


def encode(
    docs: DataFrame,
    model_path: str | Path,
    threads: int = 2,
    recheck_share: float = 1 / 32,
) -> DataFrame:
    """Encode each text, adding ``token_ids`` (without BOS or EOS tokens) and ``has_parity`` to ``docs``.

    ``has_parity`` is true if ``sentencepiece`` produces the same normalised text and the same ids for each
    word. For a ``recheck_share`` fraction of the texts, sampled by checksum, the ids for the full text must
    also match. A null or empty text has no ids. Strings such as ``<s>`` are treated as plain text. Rows are
    encoded independently, so null document ids and duplicate rows do not affect the result.
    """
    get_codec = _broadcast_codec(docs, model_path, threads)

    @arrow_udf("struct<token_ids: array<int>, has_parity: boolean>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_sub_batches(batches, _split_text_batch):
            yield get_codec().encode(texts, recheck_share)

    return with_struct_fields(docs, encode_udf("text"), ["token_ids", "has_parity"])


def decode(df: DataFrame, model_path: str | Path, threads: int = 2) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` text column.

    A null or empty list decodes to an empty string, and control tokens are skipped. A null or out-of-range
    id decodes as the unknown piece, and each byte of an invalid UTF-8 sequence as U+FFFD.
    """
    get_codec = _broadcast_codec(df, model_path, threads)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in _iter_sub_batches(batches, _split_id_batch):
            yield get_codec().decode(token_ids)

    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_with_round_trip(
    docs: DataFrame,
    model_path: str | Path,
    threads: int = 2,
    recheck_share: float = 1 / 32,
) -> DataFrame:
    """Like :func:`encode`, but also decode in the same pass and set ``round_trips`` if the result equals the input.

    The round trip fails if normalisation changes the text, the model cannot represent one of its
    characters, or the text contains the marker U+2581, which decodes to a space.
    """
    get_codec = _broadcast_codec(docs, model_path, threads)
    field_names = ["token_ids", "has_parity", "round_trips"]

    @arrow_udf(
        "struct<token_ids: array<int>, has_parity: boolean, round_trips: boolean>"
    )
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_sub_batches(batches, _split_text_batch):
            token_ids, has_parity = get_codec().encode(texts, recheck_share).flatten()
            round_trips = pc.equal(get_codec().decode(token_ids), texts.fill_null(""))
            yield pa.StructArray.from_arrays(
                [token_ids, has_parity, round_trips], field_names
            )

    return with_struct_fields(docs, round_trip_udf("text"), field_names)


class SentencePieceCodec:
    """Encoder and decoder for Arrow arrays, built from a serialised SentencePiece model."""

    def __init__(self, model_bytes: bytes, threads: int = 1) -> None:
        # The tokenizers library sizes its thread pool from this variable on first use.
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        model = parse_model(model_bytes)
        self._spec = model.normalizer_spec
        self._normalizer = _build_normalizer(self._spec)
        self._tokenizer = _build_tokenizer(model)
        self._original = SentencePieceProcessor(model_proto=model_bytes)
        self._original_for_words = SentencePieceProcessor(
            model_proto=_strip_normalizer(model_bytes)
        )

        pieces = [piece.piece for piece in model.pieces]
        has_multiword_pieces = any(
            re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces
        )
        self._splits_at_words = MARKER in pieces and not has_multiword_pieces
        self._starts_word = np.array([piece.startswith(MARKER) for piece in pieces])
        self._is_control = np.array(
            [piece.type == piece.CONTROL for piece in model.pieces]
        )
        self._encoded_words, self._decoded_words = _BoundedCache(
            self._encode_words
        ), _BoundedCache(self._decode_words)

    def encode(self, texts: pa.Array, recheck_share: float) -> pa.StructArray:
        """Return each text's token ids and whether they match the ``sentencepiece`` reference."""
        sub_batches = _split_text_batch(texts.cast(pa.string()).fill_null(""))
        return pa.concat_arrays(
            [self._encode_texts(batch, recheck_share) for batch in sub_batches]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.concat_arrays(
            [
                self._decode_texts(batch.flatten(), _count_ids(batch))
                for batch in _split_id_batch(token_ids)
            ]
        )

    def _encode_texts(self, texts: pa.Array, recheck_share: float) -> pa.StructArray:
        normalized = self._normalized(texts)
        text_bytes, text_offsets = unpack_runs(normalized, np.uint8)
        is_space = text_bytes == ord(" ")
        is_word_start = is_space & ~np.roll(is_space, 1) & self._splits_at_words
        words, word_offsets = _split_into_words(text_bytes, text_offsets, is_word_start)

        word_ids, word_has_parity = self._encoded_words(words).flatten()
        token_ids = pa.ListArray.from_arrays(
            word_ids.offsets.take(word_offsets), word_ids.values
        )
        has_parity = (
            sum_runs(~word_has_parity.to_numpy(zero_copy_only=False), word_offsets) == 0
        )
        for row, utf8 in enumerate(iter_utf8_bytes(texts)):
            if self._normalizer:
                expected = self._original.normalize(utf8.decode()).replace(MARKER, " ")
                has_parity[row] &= normalized[row].as_py() == expected
            if zlib.crc32(utf8) < recheck_share * 2**32:
                has_parity[row] &= np.array_equal(
                    token_ids[row].values, self._original.encode(utf8.decode())
                )
        return pa.StructArray.from_arrays(
            [token_ids, pa.array(has_parity)], ["token_ids", "has_parity"]
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._normalizer:
            texts = pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()), pa.string()
            )
        if self._spec.add_dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        return pc.replace_substring(texts, MARKER, " ")

    def _encode_words(self, packed: pa.Array) -> pa.StructArray:
        words = packed.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        has_parity = list(
            map(list.__eq__, ids, self._original_for_words.encode(words, num_threads=1))
        )
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.list_(pa.int32())), pa.array(has_parity)],
            ["ids", "agrees"],
        )

    def _decode_texts(self, flat_ids: pa.Array, lengths: np.ndarray) -> pa.Array:
        unk_id = self._original.unk_id()
        ids = flat_ids.fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._is_control)), ids, unk_id).astype(
            np.int32
        )
        keep_mask = ~self._is_control[ids]
        ids = ids[keep_mask]
        text_offsets = lengths_to_offsets(keep_mask)[lengths_to_offsets(lengths)]

        is_word_start = self._starts_word[ids]
        words, word_offsets = _split_into_words(ids, text_offsets, is_word_start)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(word_offsets, self._decoded_words(words)), ""
        )
        if self._spec.remove_extra_whitespaces:
            return pc.utf8_ltrim(texts, " ")
        has_prefix = (
            np.append(is_word_start, False)[text_offsets[:-1]]
            & self._spec.add_dummy_prefix
        )
        return pc.if_else(has_prefix, pc.binary_replace_slice(texts, 0, 1, ""), texts)

    def _decode_words(self, packed: pa.Array) -> pa.Array:
        ids, offsets = (part.tolist() for part in unpack_runs(packed, np.int32))
        words = [ids[start:end] for start, end in pairwise(offsets)]
        return pa.array(
            self._tokenizer.decode_batch(words, skip_special_tokens=False), pa.string()
        )


def parse_model(model_bytes: bytes):
    """Parse a model file into its protobuf message. Raise ``ValueError`` if the model is unsupported."""
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    spec = model.trainer_spec
    if spec.model_type not in (spec.UNIGRAM, spec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if spec.treat_whitespace_as_suffix or not model.normalizer_spec.escape_whitespaces:
        raise ValueError("only models that mark the start of a word are supported")
    return model


class _BoundedCache:
    """Memoises an expensive function per distinct key, up to an entry limit and a byte limit."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._keys = pa.array([b""])
        self._results = compute(self._keys)

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded_keys = keys.dictionary_encode()
        # Look up the cached keys in the input keys to avoid building a hash table over the whole cache.
        match_indices = pc.index_in(self._keys, encoded_keys.dictionary)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(encoded_keys.dictionary)), hit_indices)
        cached_results = self._results.filter(match_indices.is_valid())
        results = pa.concat_arrays(
            [cached_results, self._learn(encoded_keys.dictionary.take(miss_indices))]
        )
        return results.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))[
                encoded_keys.indices.to_numpy()
            ]
        )

    def _learn(self, keys: pa.Array) -> pa.Array:
        key_batches = (
            keys.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(keys), _WORDS_PER_CALL)
        )
        results = pa.concat_arrays(
            [self._results[:0], *map(self._compute, key_batches)]
        )
        n_to_cache = min(REMEMBERED_WORDS - len(self._keys), len(keys))
        all_keys = [self._keys, keys[:n_to_cache]]
        all_results = [self._results, results[:n_to_cache]]
        if (
            n_to_cache > 0
            and sum(part.nbytes for part in all_keys + all_results) <= REMEMBERED_BYTES
        ):
            self._keys, self._results = pa.concat_arrays(all_keys), pa.concat_arrays(
                all_results
            )
        return results


def _iter_sub_batches(
    batches: Iterator[pa.Array], split_batch: Callable[[pa.Array], Iterator[pa.Array]]
) -> Iterator[pa.Array]:
    """Yield the sub-batches of each batch, releasing unused Arrow memory to the OS after each one.

    Arrow's memory pool would otherwise retain it, and an executor reuses its Python workers across jobs.
    """
    for batch in batches:
        for sub_batch in split_batch(batch):
            yield sub_batch
            pa.default_memory_pool().release_unused()


def _split_text_batch(texts: pa.Array) -> Iterator[pa.Array]:
    n_bytes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        texts[row_slice] for row_slice in slices_by_weight(n_bytes, _BYTES_PER_STEP)
    )


def _split_id_batch(token_ids: pa.Array) -> Iterator[pa.Array]:
    return (
        token_ids[row_slice]
        for row_slice in slices_by_weight(_count_ids(token_ids), _IDS_PER_STEP)
    )


def _count_ids(token_ids: pa.Array) -> np.ndarray:
    return pc.list_value_length(token_ids).fill_null(0).to_numpy()


def _broadcast_codec(
    df: DataFrame, model_path: str | Path, threads: int
) -> Callable[[], SentencePieceCodec]:
    model_bytes = Path(model_path).read_bytes()
    parse_model(model_bytes)
    return once_per_worker(
        apply_default_settings(df.sparkSession),
        SentencePieceCodec,
        model_bytes,
        threads,
    )


def _split_into_words(
    values: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of concatenated texts as binary keys, and each text's offset into the word array."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_runs(values, boundaries), np.searchsorted(
        boundaries, text_offsets
    ).astype(np.int32)


def _build_normalizer(spec) -> normalizers.Normalizer | None:
    steps = (
        [normalizers.Precompiled(spec.precompiled_charsmap)]
        if spec.precompiled_charsmap
        else []
    )
    if spec.remove_extra_whitespaces:
        steps += [
            normalizers.Replace(Regex(" +"), " "),
            normalizers.Replace(Regex(rf"\A |[ {MARKER}]+\z"), ""),
        ]
    return normalizers.Sequence(steps) if steps else None


def _build_tokenizer(model) -> Tokenizer:
    spec = model.trainer_spec
    unk_id = next(
        index for index, piece in enumerate(model.pieces) if piece.type == piece.UNKNOWN
    )
    # The model's input never contains a space, so prefixing a piece with one stops it from matching text.
    tokens = [
        (
            piece.piece
            if piece.type in (piece.NORMAL, piece.USER_DEFINED, piece.BYTE)
            else f" {piece.piece}"
        )
        for piece in model.pieces
    ]
    scores = {
        piece.piece: piece.score for piece in model.pieces if piece.type == piece.NORMAL
    }
    if spec.model_type == spec.UNIGRAM:
        # Low enough that literal text like "<0x41>" is not matched as a byte token.
        fallback_score = 10 * min([-1.0, *scores.values()])
        subword_model = models.Unigram(
            [(token, scores.get(token, fallback_score)) for token in tokens],
            unk_id,
            spec.byte_fallback,
        )
    else:
        vocab = {token: index for index, token in enumerate(tokens)}
        merges = _merges(scores)
        subword_model = models.BPE(
            vocab,
            merges,
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=spec.byte_fallback,
        )

    tokenizer = Tokenizer(subword_model)
    tokenizer.add_tokens(
        [piece.piece for piece in model.pieces if piece.type == piece.USER_DEFINED]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        MARKER, prepend_scheme="never", split=False
    )
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.Replace(tokens[unk_id], spec.unk_surface),
            decoders.Replace(MARKER, " "),
            decoders.ByteFallback(),
        ]
    )
    return tokenizer


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Return the BPE merges: all pairs of pieces that concatenate to another piece, highest score first.

    Ties, such as between runs of spaces, go to the longer left piece so that runs merge from left to right.
    """
    splits = [(piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))]
    valid_pairs = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    return sorted(valid_pairs, key=lambda pair: (-scores["".join(pair)], -len(pair[0])))


def _strip_normalizer(model_bytes: bytes) -> bytes:
    model = parse_model(model_bytes)
    spec = model.normalizer_spec
    spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = (
        b"",
        False,
        False,
    )
    model.DiscardUnknownFields()
    return model.SerializeToString()
