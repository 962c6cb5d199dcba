"""Queries that run each corpus operator on a full input table with production settings.

Each query takes ``(spark, data_dir)``. The directory contains ``documents.parquet`` (doc_id, text, lang,
source, n_chars), ``labels.parquet`` (doc_id, quality) and ``embeddings.parquet`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from powermarket.llm import (
    embedding_dedup,
    language_model,
    mixing,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    token_counts,
)
from powermarket.llm.pii import detector
from powermarket.llm.pii.candidates import BASE_GENERATORS
from powermarket.llm.support.vocabularies import get_tokenizer_path
from powermarket.session import apply_default_settings
from powermarket.sources.filesystem import escape_glob

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
N_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)

# Documents are hashed into five folds by id. Each model holds out one fold for evaluation.
N_FOLDS = 5
QUALITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet input table from ``data_dir``."""
    return apply_default_settings(spark).read.parquet(
        escape_glob(f"{data_dir}/{table}.parquet")
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents outside its test fold."""
    return quality.fit(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            ~_is_in_fold(QUALITY_TEST_FOLD)
        ),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a SHA-256 digest of the base-format spans."""

    def serialize_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = detector.find_personal_data(
        read_table(spark, data_dir), detector.default_model(spark)
    )
    return detections.select(
        "doc_id", "spans", F.filter("spans", lambda span: span["is_base"]).alias("base")
    ).select(
        "doc_id",
        *(count_base_spans(generator.kind) for generator in BASE_GENERATORS),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with the results of the parity and round-trip checks."""
    encoded = sentence_pieces.encode_with_round_trip(
        read_table(spark, data_dir), get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "has_parity", "round_trips")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 3."""
    components = simhash.near_duplicates(read_table(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 16 shards balanced by row count, with each document's shard, slot, size and checksum."""
    utf8 = coalesce("text", lit("")).cast("binary")
    return sharding.assign_shards(
        read_table(spark, data_dir).select("doc_id", "text", "source"), N_SHARDS
    ).select(
        "doc_id",
        (length(utf8).cast("long") + 1).alias("size"),
        crc32(utf8).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its component and a representative flag."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a corpus-sized mixture, cycling through source weights 5, 2, 1."""
    allocation = col("allotments")[0]
    return mixing.allocate_budgets(read_table(spark, data_dir), SOURCE_WEIGHTS).select(
        "doc_id",
        "size",
        "source_size",
        allocation["target"].alias("target"),
        (col("size") * allocation["copies"]).alias("taken"),
        allocation["copies"].alias("copies"),
        "source",
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's byte-level BPE tokens per line. A line includes its trailing newline."""
    lines = token_counts.sections_from_pattern("text", r"[^\n]++\n?|\n", "line")
    counts = token_counts.count_tokens(
        read_table(spark, data_dir), lines, get_tokenizer_path(BYTE_BPE_RANKS)
    )
    return counts.select("doc_id", "n_tokens", "n_unattributed", "sections")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    docs = read_table(spark, data_dir)
    scored = quality.classify(docs, fit_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_in_fold(QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a trigram model trained on four of five folds."""
    scored = language_model.score_documents(
        read_table(spark, data_dir), ~_is_in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )
    return scored.documents.select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _is_in_fold(fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == fold
