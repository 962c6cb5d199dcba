"""Prepare raw documents for training: filter, deduplicate, redact PII, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from powermarket.llm import mixing, quality, sentence_pieces, simhash
from powermarket.llm.pii import detector
from powermarket.llm.queries import (
    SENTENCEPIECE_MODEL,
    SOURCE_WEIGHTS,
    fit_quality_model,
    read_table,
)
from powermarket.llm.support.tables import get_unused_column_name
from powermarket.llm.support.vocabularies import get_tokenizer_path
from powermarket.llm.support.workspace import keep_result, workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier. Nothing is dropped if there are no labels.

    Null and empty texts are scored as average. Duplicate rows all get the same result.
    """
    return quality.filter_by_quality(docs, fit_quality_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 3 and keep the lowest id per cluster.

    Texts with no words, including nulls, form one cluster. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_length=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed.

    No rows are dropped. Rows without PII, including those with null or empty text, are unchanged.
    """
    original_text_col = get_unused_column_name(docs)
    redacted_df = detector.redact(
        docs.withColumn(original_text_col, col("text")), detector.default_model(spark)
    )
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights at the same total word count. Each row appears 0 to 3 times.

    A null source is treated as a separate source. Null or empty text counts as zero words.
    """
    return mixing.mix(docs, SOURCE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its round-trip-verified SentencePiece ids. Null or empty text has no tokens."""
    encoded_df = sentence_pieces.encode_with_round_trip(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return keep_result(final_stage(spark, docs, sf_dir))
