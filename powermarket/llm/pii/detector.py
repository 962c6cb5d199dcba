"""Train a classifier on candidate spans and use it to detect and redact PII."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    exp,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from powermarket.functions.columns import lookup, struct_of
from powermarket.llm.pii.boosting import BoostedTrees, fit_trees
from powermarket.llm.pii.candidates import (
    BASE_GENERATORS,
    KINDS,
    WIDE_GENERATORS,
    find_candidate_spans,
    compute_prefilters,
)
from powermarket.llm.pii.examples import generate_synthetic_examples
from powermarket.llm.pii.features import extract_features
from powermarket.llm.support.calibration import Calibration, calibrate, sigmoid
from powermarket.llm.support.spans import between, exclusive_scan, to_fixed_width, let

# One in this many texts is held out from training, for calibration and threshold selection.
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree span classifier, with a redaction probability threshold for each PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability that a candidate with these features is PII of its kind."""
        return 1 / (
            1 + exp(-self.calibration.log_odds(let(features, self.trees.margin)))
        )


def fit(
    annotated: DataFrame,
    max_candidates: int = 50_000,
    miss_cost: float = 2.0,
    n_trees: int = 60,
    depth: int = 5,
) -> SpanModel:
    """Train a model on rows of ``text`` and ground-truth ``spans``, an array of ``(kind, start, end)``.

    A candidate is labelled positive if it exactly matches a ground-truth span. At most ``max_candidates``
    candidates, sampled by hash, are collected to the driver. Each kind gets the threshold with the lowest
    cost on held-out texts, where a false negative costs ``miss_cost`` times as much as a false positive.
    """
    candidates = _build_labelled_candidates(annotated)
    sample = candidates.orderBy(candidates.columns).limit(max_candidates).collect()
    is_holdout = np.array([row.key % _CALIBRATION_FOLDS == 0 for row in sample], bool)
    if is_holdout.all():
        raise ValueError(
            "the annotated texts hold too few candidate spans to learn from"
        )

    _, kinds, labels, features = map(np.array, zip(*sample, strict=True))
    trees = fit_trees(features[~is_holdout], labels[~is_holdout], n_trees, depth)
    kinds, labels, margins = (
        kinds[is_holdout],
        labels[is_holdout],
        trees.margins_of(features[is_holdout]),
    )
    calibration = calibrate(margins, labels)
    probabilities = sigmoid(calibration.log_odds(margins))
    thresholds = {
        kind: _find_min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


@lru_cache(maxsize=1)
def default_model(spark: SparkSession) -> SpanModel:
    """Return the model trained on synthetic examples. It is corpus-independent and fitted once per session."""
    return fit(generate_synthetic_examples(spark))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, is_base, probability)`` sorted by start, then kind.

    Offsets are in code points, and ends are exclusive. Every base span is included with probability 1.
    The model adds each candidate that meets its threshold and is not contained in another returned span.
    Spans can overlap. A null or empty text has none. Rows are scored independently, so null ids and
    duplicate rows do not affect the result.
    """
    return docs.withColumn("spans", _detect_pii_spans(col("text"), model))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a placeholder for its kind, such as ``<EMAIL>``.

    Texts without spans, including null texts, are left unchanged.
    """
    text = col("text")
    return docs.withColumn(
        "text",
        let(_detect_pii_spans(text, model), lambda spans: _redact_spans(text, spans)),
    )


def _get_span_fields(span: Column) -> dict[str, Column]:
    return {name: span[name] for name in ("kind", "start", "end")}


def _build_labelled_candidates(annotated: DataFrame) -> DataFrame:
    text = col("text")

    def build_examples(characters: Column) -> Column:
        def to_example(span: Column) -> Column:
            has_match = exists(
                "spans",
                lambda true_span: struct_of(**_get_span_fields(true_span))
                == struct_of(**_get_span_fields(span)),
            )
            label = coalesce(has_match, lit(False))
            return struct_of(
                kind=span["kind"],
                is_right=label,
                features=extract_features(span, characters),
            )

        return transform(
            let(
                compute_prefilters(text),
                lambda prefilters: find_candidate_spans(
                    text, prefilters, WIDE_GENERATORS
                ),
            ),
            to_example,
        )

    return annotated.select(
        xxhash64(text).alias("key"), inline(let(to_fixed_width(text), build_examples))
    )


def _detect_pii_spans(text: Column, model: SpanModel) -> Column:
    def to_base_span(span: Column) -> Column:
        return struct_of(
            **_get_span_fields(span), is_base=lit(True), probability=lit(1.0)
        )

    def score_span(span: Column, characters: Column) -> Column:
        probability = model.probability(extract_features(span, characters))
        return struct_of(
            **_get_span_fields(span), is_base=lit(False), probability=probability
        )

    def score_and_filter(candidates: Column) -> Column:
        encoded = when(size(candidates) > 0, to_fixed_width(text))
        scored = let(
            encoded,
            lambda characters: transform(
                candidates, lambda span: score_span(span, characters)
            ),
        )
        return F.filter(
            scored,
            lambda span: span["probability"] >= lookup(model.thresholds, span["kind"]),
        )

    def find_spans(prefilters: Column) -> Column:
        base_spans = transform(
            find_candidate_spans(text, prefilters, BASE_GENERATORS), to_base_span
        )
        return concat(
            base_spans,
            let(
                find_candidate_spans(text, prefilters, WIDE_GENERATORS),
                score_and_filter,
            ),
        )

    def overlap_sort_key(span: Column) -> Column:
        return struct(
            span["start"], -span["end"], ~span["is_base"], -span["probability"]
        )

    def output_sort_key(span: Column) -> Column:
        return struct(span["start"], array_position(lit(list(KINDS)), span["kind"]))

    return _sort_spans(
        let(
            _sort_spans(let(compute_prefilters(text), find_spans), overlap_sort_key),
            _remove_overlaps,
        ),
        output_sort_key,
    )


def _sort_spans(spans: Column, key_fn: Callable[[Column], Column]) -> Column:
    keyed = transform(spans, lambda span: struct_of(key=key_fn(span), span=span))
    return transform(sort_array(keyed), lambda item: item["span"])


def _max_preceding_end(spans: Column) -> Column:
    """Return, for each span, the maximum end offset of the preceding spans."""
    return exclusive_scan(transform(spans, lambda span: span["end"]), greatest)


def _remove_overlaps(spans: Column) -> Column:
    def drop_contained(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, index: span["is_base"] | (span["end"] > max_ends[index])
        )

    return let(_max_preceding_end(spans), drop_contained)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(characters: Column) -> Column:
        def build_segment(span: Column, max_end: Column) -> Column:
            prefix = between(characters, max_end, greatest(max_end, span["start"]))
            return when(
                span["end"] > max_end,
                concat(prefix, lit("<"), upper(span["kind"]), lit(">")),
            )

        suffix = between(
            characters, array_max(transform(spans, lambda span: span["end"]))
        )
        return concat(
            array_join(zip_with(spans, _max_preceding_end(spans), build_segment), ""),
            suffix,
        )

    return when(
        size(spans) > 0, let(to_fixed_width(text), build_redacted_text)
    ).otherwise(text)


def _find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum under perfect calibration."""
    thresholds = np.arange(5, 100, 5) / 100
    predictions = probabilities >= thresholds[:, None]
    costs = (predictions & ~labels).sum(axis=1) + miss_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        thresholds[np.lexsort([np.abs(thresholds - 1 / (1 + miss_cost)), costs])[0]]
    )
