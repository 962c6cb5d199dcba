"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order's maximum-likelihood estimate is interpolated with the smoothed lower-order estimate, down
to a uniform distribution. Interpolation weights depend on the context count, bucketed by powers of
two. They are fitted by expectation-maximization on a held-out (deleted) split of the training
documents, using counts from the retained split. The final estimates use counts from both splits.

N-grams are not pruned, so the counts grow with the corpus and are never collected to the driver.
Texts are tokenized once into materialized blocks. For each order, every block sends its distinct
n-grams and local counts to hash-partitioned shards, which return the global counts. A block sends
each n-gram only once, regardless of its frequency. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
)
from xxhash import xxh64_intdigest

from powermarket.functions.frames import union_by_name
from powermarket.llm.support.batches import (
    coalesce_batches,
    lengths_to_offsets,
    pack_runs,
    sum_runs,
    slices_by_weight,
    unpack_runs,
)
from powermarket.llm.support.tables import decode_row_id, shuffle_key
from powermarket.llm.support.words import splitmix64_finalize
from powermarket.llm.support.workspace import keep_result, workspace

# Document roles: retained training, held-out training and scoring only. All documents in a block share a role.
RETAINED, DELETED, UNSEEN = range(3)

BYTES_PER_BLOCK = 8 << 20
TOKENS_PER_SHARD = 1 << 20

_N_BUCKETS = 64
_RATIO_STEPS_PER_OCTAVE = 32
_LEAST_RATIO = 2.0**-64
_TOLERANCE = 1e-7

# End-of-text token. It is uppercase, so it cannot collide with any lowercased word.
_END = "END"

_BLOCKS = "role int, n_docs long, n_tokens long, doc_ids array<long>, offsets binary, vocabulary binary, tokens binary"
_REQUESTS = "shard int, block long, role int, keys binary, counts binary"
_REPLIES = "block long, shard int, totals binary, retained_totals binary, n_types long, n_retained_types long"
_SCORES = """doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""

Block = pa.RecordBatch | pa.Table
Estimates = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ScoringResult:
    """Document scores and per-order interpolation weights, indexed by the bit length of the context count."""

    documents: DataFrame
    weights: list[np.ndarray]


@dataclass(frozen=True)
class _CorpusStats:
    """Size statistics for a corpus, and the name of the reply column that holds its n-gram counts."""

    n_docs: int
    n_tokens: int
    n_types: int
    counts: str


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    deleted_share: float = 0.1,
    seed: int = 0,
) -> ScoringResult:
    """Train on the rows where ``is_training`` is true, then score every row.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token; a null or empty text has
    only that token. ``documents`` has one row per row of ``docs``, including duplicates and null IDs:

    * ``doc_id``, ``is_training`` and ``n_tokens``;
    * ``n_known``, the in-vocabulary token count, and ``train_tokens``, the total training token count;
    * ``score``, the text's log10 probability, with all out-of-vocabulary words treated as one unknown token;
    * ``base_score``, the log10 probability under a unigram baseline with add-0.5 smoothing.

    Training texts contribute to the counts that score them, so their scores are not comparable with those
    of other texts. Without training rows, all scores are 0. A ``deleted_share`` fraction of the training
    rows is held out by hash.
    """
    if order < 1 or not 0 < deleted_share < 1:
        raise ValueError("order must be at least 1, and deleted_share between 0 and 1")
    spark = docs.sparkSession
    role = (
        when(is_training & is_held_out(deleted_share, seed), DELETED)
        .when(is_training, RETAINED)
        .otherwise(UNSEEN)
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        role.alias("role"),
    )

    with workspace(spark) as ws:
        blocks = ws.keep(
            texts.mapInArrow(_tokenize_batches, _BLOCKS).withColumn(
                "block", monotonically_increasing_id()
            )
        )
        sizes_by_role = np.zeros((3, 2), np.int64)
        for role_id, *role_sizes in (
            blocks.groupBy("role").sum("n_docs", "n_tokens").collect()
        ):
            sizes_by_role[role_id] = role_sizes
        n_shards = max(
            int(sizes_by_role[:, 1].sum()) // TOKENS_PER_SHARD,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

        counts_by_order = [
            ws.keep(_lookup_ngram_counts(blocks, length, n_shards))
            for length in range(1, order + 1)
        ]
        n_types, n_retained_types = (
            counts_by_order[0].groupBy().sum("n_types", "n_retained_types").first()
        )
        retained_stats = _CorpusStats(
            *sizes_by_role[RETAINED].tolist(), n_retained_types or 0, "retained_totals"
        )
        training_stats = _CorpusStats(
            *(sizes_by_role[RETAINED] + sizes_by_role[DELETED]).tolist(),
            n_types or 0,
            "totals"
        )

        weights: list[np.ndarray] = []
        for length in range(1, order + 1):
            weights.append(
                _fit_interpolation_weights(
                    blocks.filter(col("role") == DELETED),
                    counts_by_order[:length],
                    retained_stats,
                    weights,
                )
            )
        return ScoringResult(
            keep_result(
                _score_blocks(blocks, counts_by_order, training_stats, weights)
            ),
            weights,
        )


def is_held_out(deleted_share: float, seed: int) -> Column:
    """Return whether a training document is in the held-out split used to fit the interpolation weights."""
    return shiftrightunsigned(shuffle_key(seed, "delete"), 32) < deleted_share * 2**32


def fit_em_weights(
    buckets: np.ndarray, ratios: np.ndarray, n_tokens: np.ndarray
) -> np.ndarray:
    """Fit each bucket's interpolation weight by running expectation-maximization to convergence.

    ``n_tokens`` counts held-out tokens per bucket and ratio of the current order's estimate to the smoothed
    lower-order one. A pseudocount of 1 per mixture component keeps weights below 1, so no text has zero
    probability. Empty buckets are forward-filled, and unseen contexts get weight 0.
    """
    tokens_per_bucket = np.bincount(buckets, n_tokens, _N_BUCKETS)
    weights, max_delta = np.full(_N_BUCKETS, 0.5), 1.0
    while max_delta > _TOLERANCE:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            n_tokens * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            _N_BUCKETS,
        )
        new_weights = (expected_counts + 1) / (tokens_per_bucket + 2)
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    weights = weights[
        np.maximum.accumulate(np.arange(_N_BUCKETS) * (tokens_per_bucket > 0))
    ]
    weights[0] = 0
    return weights


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches, BYTES_PER_BLOCK):
        for role in sorted(pc.unique(table["role"]).to_pylist()):
            docs = table.filter(pc.equal(table["role"], role))
            for doc_slice in slices_by_weight(
                pc.binary_length(docs["text"]).to_numpy(), 2 * BYTES_PER_BLOCK
            ):
                yield _build_token_block(docs[doc_slice], role)


def _build_token_block(docs: pa.Table, role: int) -> pa.RecordBatch:
    """Dictionary-encode documents into a single row holding a hashed vocabulary and token indices into it."""
    texts = pc.ascii_lower(docs["text"].cast(pa.string()).combine_chunks())
    words = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(texts, _END, " "))
    )
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "role": pa.array([role], pa.int32()),
            "n_docs": [len(docs)],
            "n_tokens": [len(encoded)],
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(docs)], docs["doc_id"].combine_chunks()
            ),
            "offsets": [words.offsets.to_numpy().tobytes()],
            "vocabulary": [
                np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64).tobytes()
            ],
            # Byte-shuffle the indices (one byte plane at a time) for much better compression.
            "tokens": [
                encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
            ],
        }
    )


def _read_block_array(block: Block, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(block[name][0].as_py(), dtype)


def _hash_ngrams(block: Block, order: int) -> Iterator[np.ndarray]:
    """For each length up to ``order``, yield hashes of the n-grams ending at each token, left-padded per document."""
    token_ids = (
        np.ascontiguousarray(
            _read_block_array(block, "tokens", np.uint8).reshape(4, -1).T
        )
        .view(np.int32)
        .ravel()
    )
    ngram_hashes = token_hashes = _read_block_array(block, "vocabulary", np.uint64)[
        token_ids
    ]
    yield ngram_hashes
    for _ in range(1, order):
        ngram_hashes = splitmix64_finalize(
            splitmix64_finalize(_lag_token_values(ngram_hashes, block, 1))
            + token_hashes
        )
        yield ngram_hashes


def _lag_token_values(values: np.ndarray, block: Block, fill_value: int) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
    shifted = np.roll(values, 1)
    shifted[_read_block_array(block, "offsets", np.int32)[:-1]] = fill_value
    return shifted


def _lookup_ngram_counts(blocks: DataFrame, length: int, n_shards: int) -> DataFrame:
    """Return the training counts of each block's distinct n-grams, one row per block and shard, in hash order."""

    def emit_count_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            *_, ngram_hashes = _hash_ngrams(block, length)
            keys, counts = np.unique(ngram_hashes, return_counts=True)
            shards = (
                (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
            ).astype(np.int32)
            offsets = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
            block_metadata = {
                name: pa.repeat(block[name][0], len(offsets) - 1)
                for name in ("block", "role")
            }
            payload = {
                "keys": pack_runs(keys, offsets),
                "counts": pack_runs(counts.astype(np.int32), offsets),
            }
            yield pa.record_batch(
                {"shard": shards[offsets[:-1]]} | block_metadata | payload
            )

    requests = blocks.drop("doc_ids").mapInArrow(emit_count_requests, _REQUESTS)
    return (
        requests.groupBy("shard")
        .applyInArrow(_resolve_count_requests, _REPLIES)
        .withColumn("length", lit(length))
    )


def _resolve_count_requests(requests: pa.Table) -> pa.Table:
    keys, offsets = unpack_runs(requests["keys"], np.uint64)
    counts, _ = unpack_runs(requests["counts"], np.int32)
    _, ngram_idx = np.unique(keys, return_inverse=True)
    roles = np.repeat(requests["role"].to_numpy(), np.diff(offsets))
    totals = np.bincount(ngram_idx, counts * (roles != UNSEEN)).astype(np.int64)
    retained_totals = np.bincount(ngram_idx, counts * (roles == RETAINED)).astype(
        np.int64
    )
    held_out_mask = roles == DELETED
    is_first_row = np.arange(len(requests)) == 0
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "totals": pack_runs(totals[ngram_idx], offsets),
            "retained_totals": pack_runs(
                retained_totals[ngram_idx[held_out_mask]],
                lengths_to_offsets(held_out_mask)[offsets],
            ),
            "n_types": is_first_row * np.count_nonzero(totals),
            "n_retained_types": is_first_row * np.count_nonzero(retained_totals),
        }
    )


def _map_blocks_with_counts(
    blocks: DataFrame,
    counts_by_order: list[DataFrame],
    stats: _CorpusStats,
    map_fn: Callable[[Block, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``map_fn`` with each block and the per-order counts of the n-grams ending at each of its tokens."""
    order = len(counts_by_order)

    def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        counts = []
        for length, ngram_hashes in enumerate(_hash_ngrams(block, order), 1):
            sorted_replies = replies.filter(
                pc.equal(replies["length"], length)
            ).sort_by("shard")
            totals, _ = unpack_runs(sorted_replies[stats.counts], np.int64)
            counts.append(totals[np.unique(ngram_hashes, return_inverse=True)[1]])
        return map_fn(block, counts)

    # Blocks are few and large, so hash partitioning would cause skew. Distribute each input partition's blocks round-robin.
    partition_id, row_idx = decode_row_id("block")
    n_partitions = (
        blocks.agg(F.max(greatest(partition_id, row_idx))).first()[0] or 0
    ) + 1

    def group_by_block(df: DataFrame) -> GroupedData:
        repartitioned = df.withColumn(
            "turn", (partition_id + row_idx).cast("int")
        ).repartitionById(n_partitions, "turn")
        return repartitioned.groupBy("turn", "block")

    replies = (
        union_by_name(counts_by_order)
        .select("block", "length", "shard", stats.counts)
        .filter(F.length(stats.counts) > 0)
    )
    return (
        group_by_block(blocks)
        .cogroup(group_by_block(replies))
        .applyInArrow(process_block, schema)
    )


def _iter_ml_estimates(
    block: Block, counts: list[np.ndarray], stats: _CorpusStats
) -> Estimates:
    """For each order, yield per-token maximum-likelihood estimates and context-count buckets (0 if unseen)."""
    yield counts[0] / max(stats.n_tokens, 1), np.full(
        len(counts[0]), min(stats.n_tokens, 1)
    )
    for lower_order_counts, ngram_counts in pairwise(counts):
        # Every token except end-of-text has a successor, so a context's count equals its (n-1)-gram count.
        context_counts = _lag_token_values(lower_order_counts, block, stats.n_docs)
        yield ngram_counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]


def _interpolate_probabilities(
    estimates: Estimates, weights: list[np.ndarray], stats: _CorpusStats
) -> np.ndarray | float:
    """Interpolate token probabilities over the first ``len(weights)`` orders, leaving later estimates unconsumed."""
    probability = 1 / (stats.n_types + 1)
    for bucket_weights, (estimate, bucket) in zip(weights, estimates, strict=False):
        probability = probability + bucket_weights[bucket] * (estimate - probability)
    return probability


def _fit_interpolation_weights(
    held_out_blocks: DataFrame,
    counts_by_order: list[DataFrame],
    stats: _CorpusStats,
    lower_order_weights: list,
) -> np.ndarray:
    """Fit the highest order's interpolation weights, given ``lower_order_weights``.

    EM needs only each token's bucket and the ratio of this order's estimate to the smoothed lower-order one.
    Held-out tokens are therefore aggregated into a fixed-bin 2D histogram, and only that is collected.
    """

    def build_histogram(block: Block, counts: list[np.ndarray]) -> pa.Table:
        estimates = _iter_ml_estimates(block, counts, stats)
        smoothed = _interpolate_probabilities(estimates, lower_order_weights, stats)
        estimate, bucket = next(estimates)
        ratio_bin = np.rint(
            np.log2(np.maximum(estimate / smoothed, _LEAST_RATIO))
            * _RATIO_STEPS_PER_OCTAVE
        )
        token_bins = pa.table(
            {"bucket": bucket.astype(np.int32), "step": ratio_bin.astype(np.int32)}
        )
        return token_bins.group_by(["bucket", "step"], use_threads=False).aggregate(
            [([], "count_all")]
        )

    block_histograms = _map_blocks_with_counts(
        held_out_blocks,
        counts_by_order,
        stats,
        build_histogram,
        "bucket int, step int, count_all long",
    )
    histogram = (
        block_histograms.filter("bucket > 0")
        .groupBy("bucket", "step")
        .sum("count_all")
        .collect()
    )
    buckets, ratio_bins, n_tokens = (
        np.array(sorted(histogram), np.int64).reshape(-1, 3).T
    )
    return fit_em_weights(
        buckets, np.exp2(ratio_bins / _RATIO_STEPS_PER_OCTAVE), n_tokens
    )


def _score_blocks(
    blocks: DataFrame,
    counts_by_order: list[DataFrame],
    stats: _CorpusStats,
    weights: list[np.ndarray],
) -> DataFrame:
    def score_block(block: Block, counts: list[np.ndarray]) -> pa.Table:
        offsets = _read_block_array(block, "offsets", np.int32).astype(np.int64)
        doc_ids = block["doc_ids"][0].values
        baseline_probs = (counts[0] + 0.5) / (
            stats.n_tokens + 0.5 * (stats.n_types + 1)
        )
        interpolated_probs = _interpolate_probabilities(
            _iter_ml_estimates(block, counts, stats), weights, stats
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "is_training": np.full(
                    len(doc_ids), block["role"][0].as_py() != UNSEEN
                ),
                "n_tokens": np.diff(offsets),
                "n_known": sum_runs(counts[0] > 0, offsets),
                "train_tokens": np.full(len(doc_ids), stats.n_tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), offsets[:-1]),
                "score": np.add.reduceat(np.log10(interpolated_probs), offsets[:-1]),
            }
        )

    return _map_blocks_with_counts(blocks, counts_by_order, stats, score_block, _SCORES)
