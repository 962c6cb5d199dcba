"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction; a unit vector matches it if their inner product is at least the cap height.
Similar vectors tend to match the same filters. Each direction concatenates one short codeword from
each block of a code, so list decoding can find a vector's matches without scanning every filter.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from powermarket.llm.support.batches import expand_ranges

N_CODES = 8
FILTERS_PER_STORED_VECTOR = 16
MAX_WORDS_PER_BLOCK = 512

_CALIBRATION_PAIRS = 2000

FilterMatches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes, indexed as ``words[code, block, word]``, and the minimum inner product ``height``."""

    words: np.ndarray
    height: float

    def list_decode(self, unit_vectors: np.ndarray) -> FilterMatches:
        """Return the row indices, filter IDs and inner products of all vector-filter matches."""
        matches = [
            self._decode(unit_vectors, code_idx) for code_idx in range(len(self.words))
        ]
        return tuple(np.concatenate(column) for column in zip(*matches, strict=True))

    def _decode(self, unit_vectors: np.ndarray, code_idx: int) -> FilterMatches:
        """Extend codeword prefixes block by block, pruning those whose upper bound is below the cap height."""
        products = unit_vectors @ self.words[code_idx].transpose(0, 2, 1)
        n_words = products.shape[2]
        max_products = products.max(axis=2)
        rows = np.arange(len(unit_vectors))
        filter_ids = np.full(len(unit_vectors), code_idx)
        scores = np.zeros(len(unit_vectors))
        # Inner products lie in [-1, 1], so offsetting rows by 4 lets them be searched as one sorted array.
        row_offsets = 4.0 * rows
        for block, block_products in enumerate(products):
            order = np.argsort(-block_products, axis=1)
            sorted_products = np.take_along_axis(block_products, order, axis=1)
            min_required = np.clip(
                self.height - scores - max_products[block + 1 :].sum(axis=0)[rows],
                -2,
                2,
            )
            ends = np.searchsorted(
                (row_offsets[:, None] - sorted_products).ravel(),
                row_offsets[rows] - min_required,
                "right",
            )
            prefix_idx, flat_idx = expand_ranges(rows * n_words, ends - rows * n_words)
            rows = rows[prefix_idx]
            scores = scores[prefix_idx] + sorted_products.ravel()[flat_idx]
            filter_ids = filter_ids[prefix_idx] * n_words + order.ravel()[flat_idx]
        return rows, filter_ids, scores


def build_filters(
    dimension: int, n_vectors: int, threshold: float, recall: float, seed: int
) -> CapFilters:
    """Build filters that achieve ``recall`` at cosine similarity ``threshold``, and higher recall above it.

    The filter count grows with ``n_vectors`` to limit collisions between unrelated vectors. Each code is
    randomly rotated, so recall is data-independent and can be calibrated on simulated pairs.
    """
    rng = np.random.default_rng(seed)
    # Filters beyond the number of caps needed to cover the sphere are redundant.
    log_caps = -(dimension - 1) / 2 * math.log(1 - threshold**2)
    log_code_size = math.log(FILTERS_PER_STORED_VECTOR / N_CODES) + min(
        math.log(max(n_vectors, 1000)), log_caps
    )
    n_blocks = min(
        max(2, math.ceil(log_code_size / math.log(MAX_WORDS_PER_BLOCK))), dimension // 2
    )
    n_words = max(4, round(math.exp(log_code_size / n_blocks)))
    codewords = np.stack(
        [_build_product_code(dimension, n_blocks, n_words, rng) for _ in range(N_CODES)]
    )
    return _calibrate_to_recall(
        CapFilters(codewords, 1.0),
        *sample_pairs_at_cosine(threshold, dimension, _CALIBRATION_PAIRS, rng),
        recall
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows must be nonzero."""
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def sample_pairs_at_cosine(
    cosine: float, dimension: int, n_pairs: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample pairs of random unit vectors with exactly the given cosine similarity."""
    anchors, directions = normalize_rows(rng.standard_normal((2, n_pairs, dimension)))
    orthogonal = normalize_rows(
        directions - anchors * (anchors * directions).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _build_product_code(
    dimension: int, n_blocks: int, n_words: int, rng: np.random.Generator
) -> np.ndarray:
    subspaces = np.array_split(
        np.linalg.qr(rng.standard_normal((dimension, dimension)))[0], n_blocks
    )
    blocks = [
        normalize_rows(rng.standard_normal((n_words, len(basis)))) @ basis
        for basis in subspaces
    ]
    return np.stack(blocks) / math.sqrt(n_blocks)


def _calibrate_to_recall(
    filters: CapFilters, left: np.ndarray, right: np.ndarray, recall: float
) -> CapFilters:
    """Return ``filters`` with the largest height at which a ``recall`` fraction of the pairs share a filter."""
    height = float(
        np.median((left @ filters.words[0].transpose(0, 2, 1)).max(axis=2).sum(axis=0))
    )
    step = abs(height) / 16
    while True:
        candidate = replace(filters, height=height)
        (left_rows, left_filters, left_scores), (
            right_rows,
            right_filters,
            right_scores,
        ) = candidate.list_decode(left), candidate.list_decode(right)
        _, left_idx, right_idx = np.intersect1d(
            left_filters * len(left) + left_rows,
            right_filters * len(left) + right_rows,
            True,
            True,
        )
        max_shared_heights = np.full(len(left), -np.inf)
        np.maximum.at(
            max_shared_heights,
            left_rows[left_idx],
            np.minimum(left_scores[left_idx], right_scores[right_idx]),
        )
        calibrated_height = np.quantile(max_shared_heights, 1 - recall, method="lower")
        if np.isfinite(calibrated_height):
            return replace(filters, height=float(calibrated_height))
        height -= step
