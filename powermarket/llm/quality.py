"""Compression-based text quality classifier using two zstandard dictionaries.

One dictionary is trained on good texts and one on bad. The difference in compressed size, per byte
of input, is calibrated into a probability. Texts are compressed in short chunks, because
back-references within a long text would dominate and mask the difference between the dictionaries.

The labelled sample is split into folds. Each fold calibrates a dictionary pair trained on the other
folds, and a text's score is computed from the mean log odds across all pairs.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from powermarket.llm.support.batches import iter_utf8_bytes
from powermarket.llm.support.calibration import Calibration, calibrate, sigmoid
from powermarket.llm.support.workspace import Workspace, workspace
from powermarket.session import apply_default_settings

CHUNK_BYTES = 1024
COMPRESSION_LEVEL = 3

# Low-quality text is less varied, so its dictionary is smaller: a large one would also learn common words.
GOOD_DICTIONARY_BYTES = 256 << 10
BAD_DICTIONARY_BYTES = 32 << 10

# Smoothing prior: score each text as if it included this many bytes of average text, since short texts are noisy.
PRIOR_BYTES = 128


@dataclass(frozen=True)
class DictionaryPair:
    """Good and bad dictionaries, with their mean saving per byte and probability calibration."""

    good: bytes
    bad: bytes
    usual_saving: float
    calibration: Calibration


QualityModel = tuple[DictionaryPair, ...]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 6000,
    n_folds: int = 3,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents that ``labels`` (``doc_id``, ``quality``) marks as good (1) or bad (0).

    At most ``max_per_label`` documents per label are sampled by hash. Calibration uses their full text,
    and up to ``max_per_label`` chunks per label are collected to train the dictionaries. Null, invalid
    and unmatched labels are ignored; a document with both labels is treated as bad.
    Without any labels, every text scores 0.5.
    """
    if n_folds < 2:
        raise ValueError("n_folds must be at least 2")
    with workspace(docs.sparkSession) as ws:
        sample, label_counts = _sample_labelled_texts(
            docs, labels, max_per_label, seed, ws
        )
        sample = sample.withColumn(
            "fold", pmod(xxhash64(lit(seed), "text"), lit(n_folds))
        )
        chunks = [
            _sample_chunks(sample.filter(col("quality") == label), max_per_label)
            for label in (1, 0)
        ]
        dictionaries = [
            _train_fold_dictionaries(fold, *chunks) for fold in range(n_folds)
        ]
        calibration_rows = sample.select(
            "fold",
            "quality",
            _compute_out_of_fold_savings(dictionaries),
            octet_length("text"),
        ).collect()

    folds, quality, bytes_saved, n_bytes = (
        np.array(sorted(calibration_rows), np.int64).reshape(-1, 4).T
    )
    # Weight by the inverse sampling rate to restore the original class balance.
    weights = (
        np.array([label_counts.get(0, 0), label_counts.get(1, 0)])[quality]
        / np.bincount(quality)[quality]
    )
    pairs = []
    for fold, (good_dict, bad_dict) in enumerate(dictionaries):
        in_fold = folds == fold
        mean_saving = (
            float(
                np.average(
                    bytes_saved[in_fold] / np.maximum(n_bytes[in_fold], 1),
                    weights=weights[in_fold],
                )
            )
            if in_fold.any()
            else 0.0
        )
        calibration = calibrate(
            _compute_smoothed_margin(
                bytes_saved[in_fold], n_bytes[in_fold], mean_saving
            ),
            quality[in_fold],
            weights[in_fold],
        )
        pairs.append(DictionaryPair(good_dict, bad_dict, mean_saving, calibration))
    return tuple(pairs)


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (the probability that the text is good) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text, so identical texts get identical scores. A null or empty text
    falls back to the prior, the score of an average text.
    """
    apply_default_settings(docs.sparkSession)
    return docs.withColumn("score", _score_text(model)).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`classify` predicts to be good, without adding columns."""
    apply_default_settings(docs.sparkSession)
    return docs.filter(_score_text(model) >= threshold)


def _score_text(model: QualityModel) -> Column:
    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        chunked_texts = [_split_into_chunks(utf8) for utf8 in iter_utf8_bytes(texts)]
        n_bytes = np.array([sum(map(len, chunks)) for chunks in chunked_texts])
        margins = [
            _compute_smoothed_margin(
                _compute_bytes_saved(chunked_texts, pair.good, pair.bad),
                n_bytes,
                pair.usual_saving,
            )
            for pair in model
        ]
        log_odds = [
            pair.calibration.log_odds(margin)
            for pair, margin in zip(model, margins, strict=True)
        ]
        return pa.array(sigmoid(np.mean(log_odds, axis=0)))

    return score_udf("text")


def _compute_out_of_fold_savings(dictionaries: list[tuple[bytes, bytes]]) -> Column:
    @arrow_udf("long")
    def bytes_saved_udf(texts: pa.Array, folds: pa.Array) -> pa.Array:
        savings = np.zeros(len(texts), np.int64)
        for fold, (good_dict, bad_dict) in enumerate(dictionaries):
            in_fold = folds.to_numpy() == fold
            savings[in_fold] = _compute_bytes_saved(
                [
                    _split_into_chunks(utf8)
                    for utf8 in iter_utf8_bytes(texts.filter(in_fold))
                ],
                good_dict,
                bad_dict,
            )
        return pa.array(savings)

    return bytes_saved_udf("text", "fold")


def _compute_smoothed_margin(
    bytes_saved: np.ndarray, n_bytes: np.ndarray, mean_saving: float
) -> np.ndarray:
    return (bytes_saved + PRIOR_BYTES * mean_saving) / (n_bytes + PRIOR_BYTES)


def _split_into_chunks(utf8: bytes) -> list[bytes]:
    n_chunks = max(-(-len(utf8) // CHUNK_BYTES), 1)
    return [
        utf8[start:end]
        for start, end in pairwise(
            len(utf8) * i // n_chunks for i in range(n_chunks + 1)
        )
    ]


def _compute_bytes_saved(
    chunked_texts: list[list[bytes]], good_dict: bytes, bad_dict: bytes
) -> np.ndarray:
    """Return each text's compressed size with the bad dictionary minus its size with the good one."""

    def compute_compressed_sizes(dictionary: bytes) -> np.ndarray:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
        ).compress
        return np.array(
            [sum(map(len, map(compress, chunks))) for chunks in chunked_texts], np.int64
        )

    return compute_compressed_sizes(bad_dict) - compute_compressed_sizes(good_dict)


def _train_fold_dictionaries(
    fold: int, good_chunks: list[Row], bad_chunks: list[Row]
) -> tuple[bytes, bytes]:
    """Train the good and bad dictionaries on the chunks outside ``fold``.

    Lines that appear in more than one chunk are dropped. Otherwise a dictionary would memorise this
    boilerplate and inflate the score of any low-quality text that contains it.
    """
    good_chunks, bad_chunks = (
        [bytes(row.chunk).split(b"\n") for row in rows if row.fold != fold]
        for rows in (good_chunks, bad_chunks)
    )
    chunks_per_line = Counter(
        line for lines in good_chunks + bad_chunks for line in set(lines)
    )

    def drop_boilerplate(chunks: list[list[bytes]]) -> list[bytes]:
        return [
            text
            for lines in chunks
            if (
                text := b"\n".join(line for line in lines if chunks_per_line[line] == 1)
            )
        ]

    return _train_dictionary(
        drop_boilerplate(good_chunks), GOOD_DICTIONARY_BYTES
    ), _train_dictionary(drop_boilerplate(bad_chunks), BAD_DICTIONARY_BYTES)


def _train_dictionary(chunks: list[bytes], n_bytes: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            n_bytes, chunks, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few chunks. Fall back to using their raw content as the dictionary.
        return b"".join(chunks)[:n_bytes]


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int, ws: Workspace
) -> tuple[DataFrame, dict]:
    """Return up to ``limit`` sampled texts per label, and the document count per label before sampling."""
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        col("quality").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    doc_labels = ws.keep(
        doc_labels.join(docs.select("doc_id").hint("merge"), "doc_id", "semi")
    )
    sample_key = xxhash64(lit(seed), "doc_id")
    good_labels, bad_labels = (
        doc_labels.filter(col("quality") == label)
        .orderBy(sample_key, "doc_id")
        .limit(limit)
        for label in (1, 0)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    labelled_texts = texts.join(broadcast(good_labels.union(bad_labels)), "doc_id")
    sample = labelled_texts.groupBy("doc_id", "quality").agg(
        F.max("text").alias("text")
    )
    return ws.keep(sample), dict(doc_labels.groupBy("quality").count().collect())


def _sample_chunks(sample: DataFrame, limit: int) -> list[Row]:
    """Sample at most ``limit`` chunks, weighted so that long texts are not overrepresented."""
    text_bytes = col("text").cast("binary")
    starts = sequence(lit(1), length(text_bytes), lit(CHUNK_BYTES))
    chunks = (
        sample.filter(length(text_bytes) > 0)
        .select(
            "doc_id", "fold", text_bytes.alias("data"), explode(starts).alias("start")
        )
        .withColumn("n_chunks", ceil(length("data") / CHUNK_BYTES))
        .withColumn(
            "draw",
            shiftrightunsigned(xxhash64("doc_id", "start"), 32) * col("n_chunks"),
        )
        .select(
            "draw", "fold", substring("data", col("start"), CHUNK_BYTES).alias("chunk")
        )
    )
    return chunks.orderBy("draw", "chunk").limit(limit).collect()
