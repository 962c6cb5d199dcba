"""Token counts for the fields or sections of a document, attributed by character offsets.

Encoding sections separately produces different tokens from those a model sees, and the counts do not add up.
Instead, each document is encoded once in full, token spans are joined to section spans,
and an attribution rule allocates tokens that overlap multiple sections.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    concat_ws,
    explode,
    length,
    lit,
    transform,
)

from powermarket.functions.columns import ColumnOrName, as_column, struct_of
from powermarket.llm.support.batches import (
    expand_ranges,
    lengths_to_offsets,
    once_per_worker,
    sum_runs,
    slices_by_weight,
    unpack_runs,
)
from powermarket.llm.support.spans import find_matches
from powermarket.llm.support.tables import get_unused_column_name, with_struct_fields
from powermarket.session import apply_default_settings

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ATTRIBUTION_RULES = ("largest", "first", "last", "proportional")

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = """struct<n_tokens: long, n_unattributed: long,
    sections: array<struct<name: string, start: long, end: long, n_tokens: double, n_crossing: long>>>"""
_BYTES_PER_STEP = 256 << 10


def count_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_path: str | Path,
    rule: str = "largest",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``n_tokens``, ``n_unattributed`` (tokens outside all sections) and ``sections`` with counts to ``docs``.

    ``sections`` is an array of ``(name, start, end)`` in code points, and ``ranks_path`` is a byte-level BPE
    vocabulary in tiktoken's format. Sections are returned sorted by start, each with ``n_tokens`` and
    ``n_crossing``, the number of tokens that cross its boundaries. Section and unattributed counts
    sum to the document total. ``rule`` determines where a token that overlaps multiple sections is counted:

    * ``largest``: the section with the largest character overlap, with ties going to the first;
    * ``first`` or ``last``: the first or last overlapping section;
    * ``proportional``: all overlapping sections, weighted by character overlap.

    Sections are clipped to the text. Where they overlap, the one that starts first keeps the shared part.
    A null start or end defaults to that of the text, and a null array means no sections. A null or empty text has
    no tokens. Rows are processed independently, so null ids and duplicate rows do not affect the counts.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    get_encoder = once_per_worker(
        apply_default_settings(docs.sparkSession),
        _BpeEncoder,
        Path(ranks_path).read_bytes(),
        pattern,
    )

    @arrow_udf(_COUNTS_SCHEMA)
    def count_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        slices = slices_by_weight(pc.binary_length(texts).to_numpy(), _BYTES_PER_STEP)
        return pa.concat_arrays(
            [_attribute_tokens(get_encoder(), texts[s], spans[s], rule) for s in slices]
        )

    # Spark cannot pass nested lambda expressions to a Python UDF. A single-row explode keeps them separate in the plan.
    temp_col = get_unused_column_name(docs)
    df = docs.withColumn(
        temp_col, explode(array(array_compact(sections.cast(_SECTIONS_SCHEMA))))
    )
    return with_struct_fields(
        df, count_udf("text", temp_col), ["n_tokens", "n_unattributed", "sections"]
    ).drop(temp_col)


def sections_from_pattern(text: ColumnOrName, pattern: str, name: str) -> Column:
    """Build a section called ``name`` for each match of ``pattern``, such as each line or sentence."""
    spans = find_matches(as_column(text), pattern)
    return transform(
        spans,
        lambda span: struct_of(name=lit(name), start=span["start"], end=span["end"]),
    )


def concat_fields_with_sections(
    fields: Mapping[str, ColumnOrName], separator: str
) -> tuple[Column, Column]:
    """Concatenate fields with ``separator``, treating nulls as empty. Returns the text and one section per field."""
    texts = [coalesce(field, lit("")) for field in fields.values()]
    sections, start = [], lit(0)
    for name, text in zip(fields, texts, strict=True):
        sections.append(
            struct_of(name=lit(name), start=start, end=start + length(text))
        )
        start = start + length(text) + len(separator)
    return concat_ws(separator, *texts), array(*sections)


class _BpeEncoder:
    """A byte-level BPE encoder. Tokens cover the input bytes contiguously, so offsets follow from token lengths."""

    def __init__(self, rank_file: bytes, pattern: str) -> None:
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._pattern = pattern
        self._encoding = self._encoding_with(pattern)
        self._n_bytes = np.zeros(max(self._ranks.values()) + 1, np.int32)
        self._n_bytes[list(self._ranks.values())] = list(map(len, self._ranks))

    def token_lengths(self, text: str) -> np.ndarray:
        try:
            return self._n_bytes[
                self._encoding.encode_to_numpy(text, disallowed_special=())
            ]
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million spaces. The regex module splits identically.
            no_split_encoding = self._encoding_with("(?s).+")
            pieces = regex.findall(self._pattern, text)
            return self._n_bytes[
                [
                    token
                    for piece in pieces
                    for token in no_split_encoding.encode_ordinary(piece)
                ]
            ]

    def _encoding_with(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _attribute_tokens(
    encoder: _BpeEncoder, texts: pa.Array, spans: pa.Array, rule: str
) -> pa.StructArray:
    """Count and attribute tokens for a batch of texts, using offsets into their concatenation."""
    token_lengths = [encoder.token_lengths(text) for text in texts.to_pylist()]
    doc_token_offsets = lengths_to_offsets([len(lengths) for lengths in token_lengths])
    data, doc_byte_offsets = unpack_runs(texts, np.uint8)
    byte_to_char = lengths_to_offsets((data & 0xC0) != 0x80)
    token_byte_offsets = lengths_to_offsets(np.concatenate(token_lengths))
    # A token containing only part of a multi-byte character spans that whole character.
    token_starts = byte_to_char[token_byte_offsets[:-1] + 1] - 1
    token_ends = byte_to_char[token_byte_offsets[1:]]

    doc_char_offsets = byte_to_char[doc_byte_offsets]
    names, doc_idx, starts, ends = _normalize_spans(spans, doc_char_offsets)
    first_tokens = np.searchsorted(token_ends, starts, "right")
    section_idx, token_idx = expand_ranges(
        first_tokens,
        np.where(ends > starts, np.searchsorted(token_starts, ends) - first_tokens, 0),
    )
    token_starts = token_starts[token_idx]
    token_ends = token_ends[token_idx]
    overlaps = np.minimum(token_ends, ends[section_idx]) - np.maximum(
        token_starts, starts[section_idx]
    )

    sections_per_token = np.bincount(token_idx, minlength=doc_token_offsets[-1])
    weights = np.ones(len(token_idx))
    shared_idx = np.flatnonzero(sections_per_token[token_idx] > 1)
    weights[shared_idx] = _attribution_weights(
        token_idx[shared_idx], overlaps[shared_idx], rule
    )
    section_counts = {
        "name": names,
        "start": starts - doc_char_offsets[doc_idx],
        "end": ends - doc_char_offsets[doc_idx],
        "n_tokens": np.bincount(section_idx, weights, len(starts)).astype(float),
        "n_crossing": np.bincount(
            section_idx[overlaps < token_ends - token_starts], minlength=len(starts)
        ),
    }
    doc_section_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    sections = pa.ListArray.from_arrays(
        doc_section_offsets, pa.record_batch(section_counts).to_struct_array()
    )
    totals = {
        "n_tokens": np.diff(doc_token_offsets),
        "n_unattributed": sum_runs(sections_per_token == 0, doc_token_offsets),
    }
    return pa.record_batch(totals | {"sections": sections}).to_struct_array()


def _normalize_spans(
    spans: pa.Array, char_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Clip and sort sections and remove overlaps. Returns their names, document indices, starts and ends."""
    doc_idx = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    names, starts, ends = spans.flatten().flatten()
    doc_starts = char_offsets[doc_idx]
    n_chars = np.diff(char_offsets)[doc_idx]
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, n_chars)
    ends = np.clip(ends.fill_null(int(char_offsets[-1])).to_numpy(), starts, n_chars)
    order = np.lexsort([starts, doc_idx])
    ends = np.maximum.accumulate(doc_starts + ends[order])
    return (
        names.take(order),
        doc_idx,
        np.maximum(doc_starts + starts[order], np.append(0, ends)[:-1]),
        ends,
    )


def _attribution_weights(
    token_idx: np.ndarray, overlaps: np.ndarray, rule: str
) -> np.ndarray:
    """Return per-section weights for tokens that overlap multiple sections. Inputs must be in section order."""
    _, token_idx = np.unique(token_idx, return_inverse=True)
    if rule == "proportional":
        return overlaps / np.bincount(token_idx, overlaps)[token_idx]
    positions = np.arange(len(token_idx))
    order = np.lexsort(
        [
            {"largest": -overlaps, "first": positions, "last": -positions}[rule],
            token_idx,
        ]
    )
    return np.isin(positions, order[np.diff(token_idx[order], prepend=-1) > 0])
